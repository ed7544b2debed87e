"""Typing and cleaning of landed facts and bars, and the point-in-time fact views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions import clean_upper, strip_leading_zeros
from pitlane.policy import DEFAULT_POLICY, Policy

# Original annual and quarterly filing forms, matched against the form exactly as landed.
ORIGINAL_FORMS = ("10-K", "10-Q", "20-F", "40-F")


def stage_company_facts(raw: DataFrame) -> DataFrame:
    """Type and clean landed facts; only original annual or quarterly filings are kept.

    The form filter tests the form as landed, so lower-case forms and amendments drop out.
    Repeated rows are kept: a fact repeats in every filing that reports it.
    """
    return raw.where(F.col("form").isin(*ORIGINAL_FORMS)).select(
        strip_leading_zeros("cik").alias("cik"),
        F.trim("tag").alias("metric_tag"),
        F.col("value").try_cast("double").alias("metric_value"),
        clean_upper("unit").alias("unit_of_measure"),
        clean_upper("form").alias("filing_type"),
        F.col("fy").try_cast("int").alias("fiscal_year"),
        F.col("fp").alias("fiscal_period"),
        F.col("period_start").try_cast("date").alias("period_start_date"),
        F.col("period_end").try_cast("date").alias("period_end_date"),
        F.col("filing_date").try_cast("date").alias("filing_date"),
    )


FACT_KEY = ("cik", "metric_tag", "unit_of_measure", "period_start_date", "period_end_date")
_FACT_PAYLOAD = (
    "metric_value", "filing_type", "fiscal_year", "fiscal_period", "filing_date",
)


def _reporting_order(by_date: Column) -> Column:
    """By date (NULL last), then a 10-K, then the smallest value (NULL last); the rest settles equal rows."""
    return F.struct(
        by_date.isNull(), by_date, F.col("filing_type") != "10-K", F.col("metric_value").isNull(), "metric_value",
        F.col("fiscal_year").isNull(), "fiscal_year", "fiscal_period",
    )


def first_reported_facts(staged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keep each fact's first-reported value, usable from the day after filing.

    One row per (cik, tag, unit, start, end); NULL keys group together. The earliest filing wins
    (NULL last), then a 10-K, then the smallest value (NULL last). Written as a grouped
    min-by so the many re-reports of a fact collapse map-side before the shuffle.
    """
    payload = F.struct(*_FACT_PAYLOAD)
    first = staged.groupBy(*FACT_KEY).agg(F.min_by(payload, _reporting_order(F.col("filing_date"))).alias("_p"))
    return first.select(
        "cik",
        "metric_tag",
        "_p.metric_value",
        "unit_of_measure",
        "_p.filing_type",
        "_p.fiscal_year",
        "_p.fiscal_period",
        "period_start_date",
        "period_end_date",
        "_p.filing_date",
        F.date_add("_p.filing_date", policy.filing_lag_days).alias("available_date"),
        F.datediff("period_end_date", "period_start_date").cast("bigint").alias("period_duration_days"),
    )


def fact_restatements(staged: DataFrame) -> DataFrame:
    """Facts whose first-reported value a later filing changed for good.

    Compares each fact's first-reported value with the one of its latest filing that gives a value. A backtest that
    used the latest values would know these changes too early.
    """
    report = F.struct("metric_value", "filing_date")
    latest_first = _reporting_order(-F.unix_date("filing_date"))
    facts = staged.groupBy(*FACT_KEY).agg(
        F.min_by(report, _reporting_order(F.col("filing_date"))).alias("_first"),
        F.min_by(report, F.when(F.col("metric_value").isNotNull(), latest_first)).alias("_latest"),
        F.size(F.collect_set("filing_date")).cast("bigint").alias("filing_days"),
    )
    first, latest = F.col("_first.metric_value"), F.col("_latest.metric_value")
    return facts.where(first != latest).select(
        *FACT_KEY,
        first.alias("first_value"), F.col("_first.filing_date").alias("first_filing_date"),
        latest.alias("latest_value"), F.col("_latest.filing_date").alias("latest_filing_date"),
        "filing_days", F.try_divide(latest - first, F.abs(first)).alias("relative_change"),
    )


def with_hindsight(first_reported: DataFrame, restatements: DataFrame) -> DataFrame:
    """First-reported facts with the values that later filings changed them to, as if these had been known at once."""
    later = restatements.select(*(F.col(c).alias(f"_{c}") for c in FACT_KEY), "latest_value")
    same = [first_reported[c].eqNullSafe(later[f"_{c}"]) for c in FACT_KEY]
    joined = first_reported.join(later, same, "left").withColumn("metric_value", F.coalesce("latest_value", "metric_value"))
    return joined.select(first_reported.columns)


def changed_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct (cik, available_date, period_end_date) of facts that only one of two tables holds, or holds otherwise."""
    sides = before.withColumn("_side", F.lit(1)).unionByName(after.withColumn("_side", F.lit(-1)))
    differ = sides.groupBy(*before.columns).agg(F.sum("_side").alias("_side")).where("_side != 0")
    return differ.select("cik", "available_date", "period_end_date").distinct()


def annual_usd_flows(pit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """USD flows lasting 330-400 days, whatever the fiscal-period label says."""
    return pit.where(
        (F.col("unit_of_measure") == "USD")
        & F.col("period_start_date").isNotNull()
        & F.col("period_duration_days").between(policy.annual_min_days, policy.annual_max_days)
    )


def facts_known_at(pit: DataFrame, as_of) -> DataFrame:
    """Every first-reported fact available by `as_of` (what the market could know that day)."""
    return pit.where(F.col("available_date") <= F.lit(as_of).cast("date"))


def type_price_bars(raw: DataFrame) -> DataFrame:
    """Type and clean vendor bars that have a close and a non-negative volume. Repeats stay."""
    return (
        raw.where(F.col("close_price").isNotNull() & (F.col("volume") >= 0))
        .select(
            clean_upper("ticker").alias("ticker"),
            F.col("bar_date").alias("trade_date"),
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            F.col("adj_close").alias("adj_close_price"),
            "volume",
            F.col("dividends").alias("dividend_amount"),
            F.col("stock_splits").alias("split_ratio"),
        )
    )


def stage_price_bars(raw: DataFrame) -> DataFrame:
    """Typed vendor bars without exact repeats."""
    return type_price_bars(raw).dropDuplicates()
