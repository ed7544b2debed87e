"""Membership windows, the rebalance grid and per-date issuer share-class counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions import empty_to_null
from pitlane.policy import DEFAULT_POLICY, Policy

TIMELINE_COLUMNS = (
    "ticker", "cik", "company", "valid_from", "valid_to",
    "membership_quality", "identifier_quality", "source_url",
)


def _midnight(c) -> F.Column:
    return F.to_date(c).cast("timestamp_ntz")


def membership_timeline(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Dated history plus live observations from the type 2 member versions.

    A live window starts at the later of the capture day + 1 and the table-wide end of history, so
    live observations never overlap the curated history; it ends on the close day + 1.
    """
    hist = history.select(
        "ticker",
        empty_to_null("cik").alias("cik"),
        "company",
        _midnight("valid_from").alias("valid_from"),
        _midnight("valid_to").alias("valid_to"),
        "membership_quality",
        "identifier_quality",
        "source_url",
    )
    history_end = hist.agg(F.max("valid_to").alias("_history_end"))
    # greatest() skips NULL, so without any end of history the day after the capture remains.
    start = F.greatest(F.date_add(F.to_date("valid_from"), 1).cast("timestamp_ntz"), F.col("_history_end"))
    live = (
        versions.crossJoin(F.broadcast(history_end))
        .select(
            F.col("Ticker").alias("ticker"),
            empty_to_null("CIK").alias("cik"),
            F.col("Company").alias("company"),
            start.alias("valid_from"),
            F.date_add(F.to_date("valid_to"), 1).cast("timestamp_ntz").alias("valid_to"),
            F.lit("live_observation").alias("membership_quality"),
            F.lit("current_mapping").alias("identifier_quality"),
            F.concat(F.lit("member_versions/"), F.col("version_id")).alias("source_url"),
        )
        .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    )
    return hist.unionByName(live)


def rebalance_grid(
    calendar: DataFrame,
    timeline: DataFrame,
    sector_map: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """One row per rebalance date and covered member, with id, labels, window and sector.

    A window covers D when valid_from < D + 1 day and (valid_to > D or open). The calendar has one
    row per month, so it is broadcast into the interval join. When several windows cover, the latest
    start wins, then the latest end (open latest), then the smallest id.
    """
    covered = covered_windows(calendar, timeline, policy)
    w = Window.partitionBy("rebalance_date", "ticker").orderBy(
        F.col("valid_from").desc(),
        F.col("valid_to").desc_nulls_first(),
        F.col("cik").asc_nulls_last(),
    )
    best = covered.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return best.join(sector_map.select("ticker", "sector"), "ticker", "left").select(
        "rebalance_date",
        "ticker",
        "cik",
        "membership_quality",
        "identifier_quality",
        F.col("valid_from").alias("membership_valid_from"),
        F.col("valid_to").alias("membership_valid_to"),
        "sector",
    )


def covered_windows(calendar: DataFrame, timeline: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every (rebalance_date, window) pair where an allowed window covers the date.

    The calendar holds at most one row per day, a bound that does not grow with the data, so it is
    broadcast into the interval join.
    """
    d_ts = F.col("rebalance_date").cast("timestamp_ntz")
    windows = timeline.where(F.col("membership_quality").isin(*policy.membership_labels))
    return windows.join(
        F.broadcast(calendar.select("rebalance_date")),
        (F.col("valid_from") < d_ts + F.expr("INTERVAL 1 DAY"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > d_ts)),
        "inner",
    )


def issuer_ticker_count(grid: DataFrame) -> DataFrame:
    """Distinct tickers sharing each (rebalance_date, cik); NULL ids are not counted together."""
    return (
        grid.where(F.col("cik").isNotNull())
        .groupBy("rebalance_date", "cik")
        .agg(F.countDistinct("ticker").alias("issuer_ticker_count"))
    )


def multi_class_issuers(grid: DataFrame) -> DataFrame:
    """Per grid row, how many distinct tickers share its issuer id on that date (0 without id)."""
    counts = issuer_ticker_count(grid)
    return grid.join(counts, ["rebalance_date", "cik"], "left").select(
        "rebalance_date",
        "ticker",
        "cik",
        F.coalesce("issuer_ticker_count", F.lit(0)).cast("bigint").alias("issuer_ticker_count"),
    )


def market_breadth(adjusted: DataFrame, timeline: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per session, the share of index members whose adjusted close stands above its 50-day and 200-day average.

    An average takes the ticker's own latest bars, also those from before its membership. Members without a bar on
    the day, or with too few so far, count as members only.
    """
    close = F.col("adjusted_close_price")
    above = {}
    for days in (50, 200):
        latest = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(1 - days, 0)
        # Adjusted closes carry rounding errors, so a flat price must not count as above its average.
        above[f"ma{days}"] = F.when(F.count(close).over(latest) == days, close > F.avg(close).over(latest) * (1 + 1e-9))
    bars = adjusted.select("ticker", F.col("trade_date").alias("rebalance_date"), *(c.alias(name) for name, c in above.items()))
    sessions = adjusted.select(F.col("trade_date").alias("rebalance_date")).distinct()
    members = covered_windows(sessions, timeline, policy).select("rebalance_date", "ticker").distinct()
    share = [
        column
        for name in above
        for column in (
            F.count(name).cast("bigint").alias(f"with_{name}"),
            F.avg(F.col(name).cast("int") * 100.0).alias(f"pct_above_{name}"),
        )
    ]
    return (
        members.join(bars, ["rebalance_date", "ticker"], "left")
        .groupBy(F.col("rebalance_date").alias("trade_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("member_count"), *share)
    )
