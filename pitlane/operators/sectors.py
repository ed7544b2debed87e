"""Sector fetch validation, the refresh gate and the merged sector map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions import clean_upper, empty_to_null
from pitlane.operators.refresh import upsert_keep_last
from pitlane.policy import DEFAULT_POLICY, Policy


def validate_sector_records(raw: DataFrame) -> DataFrame:
    """Normalise raw sector records and flag each valid (has a sector) or failed."""
    sector = empty_to_null(clean_upper("sector"))
    return raw.select(
        clean_upper("ticker").alias("ticker"),
        sector.alias("sector"),
        empty_to_null(clean_upper("industry")).alias("industry"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        sector.isNotNull().alias("is_valid"),
    )


def requested_tickers(members: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct cleaned tickers of the current list and of the membership history."""
    return (
        members.select(clean_upper("Ticker").alias("ticker"))
        .unionByName(history.select(clean_upper("ticker").alias("ticker")))
        .where(F.col("ticker").isNotNull())
        .distinct()
    )


def _with_batch(validated: DataFrame) -> DataFrame:
    newest = validated.agg(F.max(F.to_date("fetched_at")).alias("_newest_day"))
    return validated.crossJoin(F.broadcast(newest)).withColumn(
        "_is_newest", F.to_date("fetched_at") == F.col("_newest_day")
    )


def sector_refresh_gate(
    raw: DataFrame, members: DataFrame, history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """One row: requested, fetched, ratio and status (rejected, partial or complete)."""
    req = requested_tickers(members, history)
    newest_ok = (
        _with_batch(validate_sector_records(raw))
        .where(F.col("_is_newest") & F.col("is_valid"))
        .select("ticker")
        .distinct()
        .withColumn("_ok", F.lit(True))
    )
    counts = req.join(newest_ok, "ticker", "left").agg(
        F.count(F.lit(1)).alias("requested"), F.count("_ok").alias("fetched")
    )
    ratio = F.col("fetched") / F.when(F.col("requested") > 0, F.col("requested")).cast("double")
    return counts.select(
        "requested",
        "fetched",
        ratio.alias("ratio"),
        F.when((F.col("requested") == 0) | (ratio < policy.min_refresh_ratio), "rejected")
        .when(F.col("fetched") < F.col("requested"), "partial")
        .otherwise("complete")
        .alias("status"),
    )


def _latest_per_ticker(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy(
        F.col("fetched_at").desc(), F.col("sector").desc_nulls_last(), F.col("industry").desc_nulls_last()
    )
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("ticker", "sector", "industry", "fetched_at")
    )


def refresh_sector_map(
    raw: DataFrame, members: DataFrame, history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Merge the newest fetch into the map built from earlier fetches, new records winning.

    The newest calendar day of fetched_at is the refresh. When the gate rejects it the stored map is
    returned unchanged; otherwise tickers with a refresh record take it and the rest keep theirs.
    """
    valid = _with_batch(validate_sector_records(raw)).where("is_valid")
    stored = _latest_per_ticker(valid.where(~F.col("_is_newest")))
    fresh = _latest_per_ticker(valid.where("_is_newest"))
    gate = sector_refresh_gate(raw, members, history, policy)
    accepted = fresh.crossJoin(F.broadcast(gate.select("status"))).where(
        F.col("status") != "rejected"
    ).drop("status")
    return upsert_keep_last(stored, accepted, ["ticker"]).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
