"""Incremental refresh of stored tables: per-entity replacement, keep-last upserts, the daily
refresh ledger and the guard against truncated price histories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions import clean_upper, empty_to_null, strip_leading_zeros
from pitlane.operators.documents import flatten_company_facts


def upsert_keep_last(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """New rows win; keys missing from the refresh keep their stored rows."""
    return old.join(new.select(*key).distinct(), list(key), "left_anti").unionByName(new)


def replace_entities(stored: DataFrame, fresh: DataFrame, stored_key, fresh_key: str) -> DataFrame:
    """Stored rows of entities absent from `fresh`, then every fresh row.

    An entity that the refresh did not return keeps its rows, so an empty fetch changes nothing.
    """
    fresh_ids = fresh.select(F.col(fresh_key).alias("_id")).distinct()
    kept = stored.join(fresh_ids, stored_key == F.col("_id"), "left_anti")
    return kept.unionByName(fresh)


def ingest_company_facts(docs: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Replace the stored facts of every issuer that a fetched document yields kept facts for.

    Documents carry an issuer's whole history, so its older stored rows go too. Matching uses the
    cleaned id; stored rows otherwise keep their own text and repeats.
    """
    fresh = flatten_company_facts(docs)
    return replace_entities(stored_facts, fresh, strip_leading_zeros(stored_facts["cik"]), "cik")


def history_truncation_guard(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Tickers whose refreshed bars lack a day that the stored history holds (reject those)."""
    refreshed = fresh.select("ticker").distinct()
    old = stored.join(refreshed, "ticker", "left_semi").select("ticker", "trade_date")
    missing = old.join(fresh.select("ticker", "trade_date"), ["ticker", "trade_date"], "left_anti")
    return missing.groupBy("ticker").agg(F.count(F.lit(1)).cast("bigint").alias("missing_days"))


def refresh_worklist(members: DataFrame, history: DataFrame) -> DataFrame:
    """Current plus former members, one row per cleaned ticker, with the current issuer id."""
    current = members.select(
        clean_upper("Ticker").alias("ticker"), empty_to_null(strip_leading_zeros("CIK")).alias("cik")
    ).groupBy("ticker").agg(F.max("cik").alias("cik"))
    former = history.select(clean_upper("ticker").alias("ticker")).distinct()
    return former.join(current, "ticker", "left_anti").withColumn("cik", F.lit(None).cast("string")).unionByName(
        current
    ).where(F.col("ticker").isNotNull())


def plan_daily_refresh(
    ledger: DataFrame, fetch_log: DataFrame, members: DataFrame, history: DataFrame, as_of
) -> DataFrame:
    """Which tickers still need a refresh on `as_of`, and the ledger after that run.

    A ticker advances only when its prices and its issuer's facts both succeeded in the run of
    `as_of` (a retry counts); a ticker without an issuer id never advances. Tickers already done on
    `as_of` are skipped, so a stopped run restarts where it left off.
    """
    day = F.lit(as_of).cast("date")
    work = refresh_worklist(members, history)
    led = ledger.select(clean_upper("ticker").alias("ticker"), "last_updated").groupBy("ticker").agg(
        F.max("last_updated").alias("last_updated")
    )
    run = fetch_log.where((F.col("run_date") == day) & (F.col("status") == "ok"))
    prices_ok = run.where(F.col("source") == "prices").select(clean_upper("entity").alias("ticker")).distinct()
    facts_ok = run.where(F.col("source") == "facts").select(F.col("entity").alias("cik")).distinct()
    j = (
        work.join(led, "ticker", "left")
        .join(prices_ok.withColumn("_p", F.lit(True)), "ticker", "left")
        .join(facts_ok.withColumn("_f", F.lit(True)), "cik", "left")
    )
    done = F.coalesce(F.col("last_updated") == day, F.lit(False))
    ok = F.coalesce(F.col("_p"), F.lit(False)) & F.coalesce(F.col("_f"), F.lit(False)) & F.col("cik").isNotNull()
    return j.select(
        "ticker",
        F.when(done | ok, day).otherwise(F.col("last_updated")).alias("last_updated"),
        (~done & ~ok).alias("pending"),
    )
