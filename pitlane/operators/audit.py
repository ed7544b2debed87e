"""Coverage flags, input ages, missing-input statuses, research eligibility and audit summaries.

Every audit output keeps exactly the composite's rows. Existence tests (a substitute concept
exists, a stale input exists) are computed per (cik, rebalance_date) with the same month-bucketed
joins as the factor lookups, or, for open-ended staleness, from one per-issuer minimum date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.factors import (
    COVER_SHARES_TAG,
    FACTOR_TAGS,
    SHARES_TAG,
    issuer_keys,
    quarter_income_facts,
    shares_candidates,
)
from pitlane.operators.prices import bars_on
from pitlane.operators.temporal import D, latest_usable, same_period
from pitlane.policy import DEFAULT_POLICY, Policy

MISSING_SECTOR = "__MISSING_SECTOR__"
KEY = [D, "ticker"]

FLAG_COLUMNS = (
    "missing_cik", "missing_price", "missing_sector", "missing_ocf", "missing_capex", "missing_shares",
    "unavailable_market_cap", "multi_class_issuer", "unavailable_sbc_revenue", "missing_sbc",
    "missing_fcf_score", "missing_sbc_score", "missing_growth_score", "missing_momentum_score",
    "missing_quality_proxy_score",
)

OCF_CONTINUING_TAG = "NetCashProvidedByUsedInOperatingActivitiesContinuingOperations"
PRODUCTIVE_ASSETS_TAG = "PaymentsToAcquireProductiveAssets"
GROSS_REVENUE_TAG = "RevenueFromContractWithCustomerIncludingAssessedTax"
ALLOCATED_SBC_TAG = "AllocatedShareBasedCompensationExpense"
#: Every concept that the factors or the reasons for missing inputs look up.
LOOKED_UP_TAGS = (*FACTOR_TAGS, OCF_CONTINUING_TAG, PRODUCTIVE_ASSETS_TAG, GROSS_REVENUE_TAG, ALLOCATED_SBC_TAG)


@dataclass(frozen=True)
class AuditLimits:
    """Age limits (days) a research signal's inputs must respect; each must be at least 1."""

    annual: int = 550
    shares: int = 400
    quarter: int = 200

    def __post_init__(self):
        for name in ("annual", "shares", "quarter"):
            if getattr(self, name) < 1:
                raise ValueError(f"audit age limit '{name}' must be at least 1, got {getattr(self, name)}")

    @classmethod
    def from_policy(cls, policy: Policy) -> "AuditLimits":
        return cls(policy.max_age_annual, policy.max_age_shares, policy.max_age_quarter)


def sector_label(col: str = "sector") -> F.Column:
    return F.coalesce(F.col(col), F.lit(MISSING_SECTOR))


def price_exists(grid_like: DataFrame, adjusted: DataFrame) -> DataFrame:
    """(rebalance_date, ticker, _has_price, signal_price) for every row of grid_like."""
    bars = bars_on(adjusted, grid_like).select(
        "ticker", F.col("trade_date").alias(D), F.col("nominal_close_price").alias("signal_price"),
        F.lit(True).alias("_bar"),
    )
    return grid_like.select(*KEY).join(bars, KEY, "left").select(
        *KEY, F.coalesce("_bar", F.lit(False)).alias("_has_price"), "signal_price"
    )


def coverage_flags(composite: DataFrame, fcf: DataFrame, sbc: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Fifteen overlapping, never-NULL reasons why a composite row lacks inputs or scores."""
    f = fcf.select(
        *KEY, "ocf", "capex", "reported_shares_outstanding", "market_cap", "issuer_ticker_count",
        "fcf_yield_zscore",
    )
    s = sbc.select(*KEY, "revenue", "sbc", "sbc_zscore")
    c = (
        composite.join(f, KEY, "left")
        .join(s, KEY, "left")
        .join(price_exists(composite, adjusted).select(*KEY, "_has_price"), KEY, "left")
    )
    flags = {
        "missing_cik": F.col("cik").isNull(),
        "missing_price": ~F.col("_has_price"),
        "missing_sector": F.col("sector").isNull(),
        "missing_ocf": F.col("ocf").isNull(),
        "missing_capex": F.col("capex").isNull(),
        "missing_shares": F.col("reported_shares_outstanding").isNull(),
        "unavailable_market_cap": F.col("market_cap").isNull() | (F.col("market_cap") <= 0),
        "multi_class_issuer": F.col("issuer_ticker_count") > 1,
        "unavailable_sbc_revenue": F.col("revenue").isNull() | (F.col("revenue") == 0),
        "missing_sbc": F.col("sbc").isNull(),
        "missing_fcf_score": F.col("fcf_yield_zscore").isNull(),
        "missing_sbc_score": F.col("sbc_zscore").isNull(),
        "missing_growth_score": F.col("growth_score").isNull(),
        "missing_momentum_score": F.col("momentum_score").isNull(),
        "missing_quality_proxy_score": F.col("quality_score").isNull(),
    }
    return c.select(
        *KEY,
        sector_label().alias("sector_label"),
        *[F.coalesce(expr, F.lit(False)).alias(name) for name, expr in flags.items()],
    )


def _coverage_summary(composite: DataFrame, flags: DataFrame, groups: list) -> DataFrame:
    c = composite.join(flags, KEY, "inner")
    n = F.count(F.lit(1))
    return c.groupBy(*groups).agg(
        n.cast("bigint").alias("universe_count"),
        F.count("growth_score").cast("bigint").alias("growth_count"),
        F.count("momentum_score").cast("bigint").alias("momentum_count"),
        F.count("value_score").cast("bigint").alias("value_count"),
        F.count("quality_score").cast("bigint").alias("quality_proxy_count"),
        F.count("composite_score").cast("bigint").alias("composite_count"),
        F.round(100.0 * F.count("composite_score") / n, 2).alias("composite_coverage_pct"),
        *[F.count_if(F.col(x)).cast("bigint").alias(f"{x}_count") for x in FLAG_COLUMNS],
    )


def coverage_report(composite: DataFrame, flags: DataFrame) -> DataFrame:
    """Coverage per rebalance date; percent rounded half away from zero."""
    return _coverage_summary(composite, flags, [D])


def coverage_report_by_sector(composite: DataFrame, flags: DataFrame) -> DataFrame:
    """Coverage per rebalance date and sector label (missing sector is its own bucket)."""
    out = _coverage_summary(composite, flags, [D, F.col("sector_label").alias("sector")])
    return out


def input_ages(
    composite: DataFrame, fcf: DataFrame, sbc: DataFrame, growth: DataFrame, earnings: DataFrame,
    adjusted: DataFrame,
) -> DataFrame:
    """Days from each scored input's period end to the rebalance date, and the signal price."""
    def age(c: str) -> F.Column:
        return F.datediff(F.col(D), F.col(c)).cast("bigint")

    c = (
        composite.select(*KEY)
        .join(fcf.select(*KEY, F.col("period_end_date").alias("_fcf_end"), "shares_measurement_date",
                         "shares_source_tag"), KEY, "left")
        .join(sbc.select(*KEY, F.col("period_end_date").alias("_sbc_end")), KEY, "left")
        .join(growth.select(*KEY, F.col("period_end_curr").alias("_growth_end")), KEY, "left")
        .join(earnings.select(*KEY, F.col("period_end_curr").alias("_quarter_end")), KEY, "left")
        .join(price_exists(composite, adjusted).select(*KEY, "signal_price"), KEY, "left")
    )
    return c.select(
        *KEY,
        age("_fcf_end").alias("fcf_age_days"),
        age("_sbc_end").alias("sbc_age_days"),
        age("_growth_end").alias("growth_age_days"),
        age("shares_measurement_date").alias("shares_age_days"),
        age("_quarter_end").alias("quarter_age_days"),
        "signal_price",
        "shares_source_tag",
    )


def _exists_usable(keys, cand, max_age, name) -> DataFrame:
    hit = latest_usable(keys, cand, max_age, [F.col("period_end_date")], ("period_end_date",), "_x_")
    return hit.select("cik", D, F.lit(True).alias(name))


def _exists_stale(keys, cand, max_age, name) -> DataFrame:
    """True when some candidate is available by D and older than max_age days at D.

    Once both hold they hold for every later D, so each issuer needs only the earliest date at
    which any of its candidates becomes available-and-stale.
    """
    first = cand.groupBy("cik").agg(
        F.min(F.greatest("available_date", F.date_add("period_end_date", max_age + 1))).alias("_t")
    )
    return keys.join(first, "cik", "inner").where(F.col("_t") <= F.col(D)).select(
        "cik", D, F.lit(True).alias(name)
    )


def _exists_same_period(anchors, facts, start_col, end_col, name) -> DataFrame:
    hit = same_period(anchors, facts, start_col, end_col, ("available_date",), "_x_")
    return hit.where(F.col("_x_available_date").isNotNull()).select("cik", D, F.lit(True).alias(name))


def input_statuses(
    composite: DataFrame,
    grid: DataFrame,
    annual: DataFrame,
    pit: DataFrame,
    fcf: DataFrame,
    sbc: DataFrame,
    growth: DataFrame,
    earnings: DataFrame,
    adjusted: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """First reason, in a fixed order, why each factor's score is missing, or 'available'.

    Existence tests use the build's age limits. Substitute concepts only explain a gap.
    """
    keys = issuer_keys(grid)
    ocf_anchor = fcf.join(grid.select(*KEY, "cik"), KEY).where(F.col("cik").isNotNull()).select(
        "cik", D, "period_start_date", "period_end_date"
    ).distinct()
    rev_anchor = sbc.join(grid.select(*KEY, "cik"), KEY).where(F.col("cik").isNotNull()).select(
        "cik", D, "period_start_date", "period_end_date"
    ).distinct()
    ex = [
        _exists_usable(keys, annual.where(F.col("metric_tag") == OCF_CONTINUING_TAG),
                       policy.max_age_annual, "_ocf_cont"),
        _exists_same_period(ocf_anchor, annual.where(F.col("metric_tag") == PRODUCTIVE_ASSETS_TAG),
                            "period_start_date", "period_end_date", "_broad_capex"),
        _exists_stale(keys, shares_candidates(pit), policy.max_age_shares, "_stale_shares"),
        _exists_usable(keys, annual.where(F.col("metric_tag") == GROSS_REVENUE_TAG),
                       policy.max_age_annual, "_gross_rev"),
        _exists_same_period(rev_anchor, annual.where(F.col("metric_tag") == ALLOCATED_SBC_TAG),
                            "period_start_date", "period_end_date", "_alloc_sbc"),
        _exists_stale(keys, quarter_income_facts(pit, policy), policy.max_age_quarter, "_stale_quarter"),
    ]
    c = (
        composite.select(*KEY, "cik", "sector", "growth_score", "quality_score")
        .join(fcf.select(*KEY, "fcf_yield_zscore", "issuer_ticker_count", "ocf", "capex",
                         "reported_shares_outstanding"), KEY, "left")
        .join(sbc.select(*KEY, "sbc_zscore", "revenue", "sbc"), KEY, "left")
        .join(growth.select(*KEY, F.col("period_end_curr").alias("_g_end"), "rev_growth_yoy", "net_margin"),
              KEY, "left")
        .join(earnings.select(*KEY, "ni_curr", "ni_prev"), KEY, "left")
        .join(price_exists(composite, adjusted).select(*KEY, "_has_price"), KEY, "left")
    )
    for e in ex:
        c = c.join(e, ["cik", D], "left")
    def flag(n: str) -> F.Column:
        return F.coalesce(F.col(n), F.lit(False))

    fcf_status = (
        F.when(F.col("fcf_yield_zscore").isNotNull(), "available")
        .when(F.col("issuer_ticker_count") > 1, "multi_class_market_cap_unsupported")
        .when(~F.col("_has_price"), "missing_signal_price")
        .when(F.col("ocf").isNull() & flag("_ocf_cont"), "continuing_operations_ocf_only")
        .when(F.col("ocf").isNull(), "missing_annual_ocf")
        .when(F.col("capex").isNull() & flag("_broad_capex"), "broader_productive_assets_only")
        .when(F.col("capex").isNull(), "missing_same_period_ppe_capex")
        .when(F.col("reported_shares_outstanding").isNull() & flag("_stale_shares"), "stale_instant_shares")
        .when(F.col("reported_shares_outstanding").isNull(), "missing_instant_shares")
        .when(F.col("sector").isNull(), "missing_sector")
        .otherwise("invalid_ratio_or_normalization")
    )
    sbc_status = (
        F.when(F.col("sbc_zscore").isNotNull(), "available")
        .when(F.col("revenue").isNull() & flag("_gross_rev"), "gross_revenue_including_tax_only")
        .when(F.col("revenue").isNull(), "missing_annual_revenue")
        .when(F.col("sbc").isNull() & flag("_alloc_sbc"), "allocated_sbc_not_equivalent")
        .when(F.col("sbc").isNull(), "missing_same_period_reported_sbc")
        .when(F.col("sector").isNull(), "missing_sector")
        .otherwise("invalid_ratio_or_normalization")
    )
    growth_status = (
        F.when(F.col("growth_score").isNotNull(), "available")
        .when(F.col("sector").isNull(), "missing_sector")
        .when(F.col("_g_end").isNull(), "missing_supported_annual_revenue")
        .when(F.col("rev_growth_yoy").isNull(), "missing_comparable_revenue_pair")
        .when(F.col("net_margin").isNull(), "missing_same_period_income")
        .otherwise("invalid_ratio_or_normalization")
    )
    quality_status = (
        F.when(F.col("quality_score").isNotNull(), "available")
        .when(F.col("ni_curr").isNull() & flag("_stale_quarter"), "stale_or_missing_current_quarter_income")
        .when(F.col("ni_curr").isNull(), "missing_supported_current_quarter_income")
        .when(F.col("ni_prev").isNull(), "missing_prior_year_quarter_income")
        .when(F.col("ni_prev") == 0, "zero_prior_year_income_denominator")
        .when(F.col("sector").isNull(), "missing_sector")
        .otherwise("invalid_ratio_or_normalization")
    )
    return c.select(
        *KEY,
        fcf_status.alias("fcf_status"),
        sbc_status.alias("sbc_status"),
        growth_status.alias("growth_status"),
        quality_status.alias("quality_status"),
    )


def research_eligibility(composite: DataFrame, ages: DataFrame, limits: AuditLimits) -> DataFrame:
    """A usable research signal: all pillars, id, sector, positive price, every input young enough."""
    c = composite.select(*KEY, "is_score_eligible", "cik", "sector").join(ages, KEY, "left")
    ok = (
        F.col("is_score_eligible")
        & F.col("cik").isNotNull()
        & F.col("sector").isNotNull()
        & (F.col("signal_price") > 0)
        & F.col("fcf_age_days").between(0, limits.annual)
        & F.col("sbc_age_days").between(0, limits.annual)
        & F.col("growth_age_days").between(0, limits.annual)
        & F.col("shares_age_days").between(0, limits.shares)
        & F.col("quarter_age_days").between(0, limits.quarter)
    )
    return c.select(*KEY, F.coalesce(ok, F.lit(False)).alias("is_research_signal_eligible"))


def reporting_scope(composite: DataFrame, profiles: DataFrame) -> DataFrame:
    """'ifrs_not_mapped' for issuers whose documents carry ifrs-full but not us-gaap facts."""
    only_ifrs = F.array_contains("namespaces", "ifrs-full") & ~F.array_contains("namespaces", "us-gaap")
    ifrs_only = profiles.groupBy("cik").agg(F.bool_or(only_ifrs).alias("_ifrs_only"))
    c = composite.select(*KEY, "cik").join(ifrs_only, "cik", "left")
    return c.select(
        *KEY,
        F.when(F.col("_ifrs_only"), "ifrs_not_mapped").otherwise("us_gaap_or_unknown").alias("reporting_scope"),
    )


AUDIT_COLUMNS = (
    "signal_price", "shares_source_tag", "fcf_age_days", "sbc_age_days", "growth_age_days",
    "shares_age_days", "quarter_age_days", "fcf_status", "sbc_status", "growth_status",
    "quality_status", "is_research_signal_eligible", "reporting_scope",
)


def audit_research_signals(
    composite: DataFrame, ages: DataFrame, statuses: DataFrame, eligibility: DataFrame, scope: DataFrame
) -> DataFrame:
    """Every composite row with its ages, statuses, research eligibility and reporting scope.

    The scope has a row per member and date, too many to be broadcast, which the planner would do for its few columns.
    """
    out = (
        composite.join(ages, KEY, "left")
        .join(statuses, KEY, "left")
        .join(eligibility, KEY, "left")
        .join(scope.hint("merge"), KEY, "left")
    )
    return out.select(*composite.columns, *AUDIT_COLUMNS)


def audit_period_summary(signals: DataFrame) -> DataFrame:
    """Per rebalance date: members, five score counts, research signals, composite percent."""
    n = F.count(F.lit(1))
    return signals.groupBy(D).agg(
        n.cast("bigint").alias("universe_count"),
        F.count("value_score").cast("bigint").alias("value_count"),
        F.count("growth_score").cast("bigint").alias("growth_count"),
        F.count("momentum_score").cast("bigint").alias("momentum_count"),
        F.count("quality_score").cast("bigint").alias("quality_count"),
        F.count("composite_score").cast("bigint").alias("composite_count"),
        F.count_if("is_research_signal_eligible").cast("bigint").alias("research_signal_count"),
        F.bround(100.0 * F.count("composite_score") / n, 2).alias("composite_coverage_pct"),
    )


def audit_sector_summary(signals: DataFrame) -> DataFrame:
    """Per rebalance date and sector label: members, composites and research signals."""
    return signals.groupBy(D, sector_label().alias("sector")).agg(
        F.count(F.lit(1)).cast("bigint").alias("universe_count"),
        F.count("composite_score").cast("bigint").alias("composite_count"),
        F.count_if("is_research_signal_eligible").cast("bigint").alias("research_signal_count"),
    )


def momentum_status(col: str = "momentum_score") -> F.Column:
    return F.when(F.col(col).isNotNull(), "available").otherwise("missing_momentum_input_or_normalization")


def input_status_counts(signals: DataFrame, period=None, include_available: bool = True) -> DataFrame:
    """Rows of one period per factor and status (the latest period by default)."""
    s = signals
    if period is None:
        latest = signals.agg(F.max(D).alias("_p"))
        s = s.join(F.broadcast(latest), F.col(D) == F.col("_p")).drop("_p")
    else:
        s = s.where(F.col(D) == F.lit(period).cast("date"))
    s = s.withColumn("momentum_status", momentum_status())
    long = s.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("factor"), F.col(f"{f}_status").alias("status"))
                    for f in ("fcf", "sbc", "growth", "quality", "momentum")
                ]
            )
        ).alias("x")
    ).select("x.factor", "x.status")
    if not include_available:
        long = long.where(F.col("status") != "available")
    return long.groupBy("factor", "status").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def audit_totals(signals: DataFrame, composite: DataFrame) -> DataFrame:
    """One row: rows, duplicate composite keys, rows per membership label, rows lacking inputs."""
    dup = (
        composite.groupBy("ticker", D).count().where("count > 1")
        .agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_gold_keys"))
    )
    labels = (
        signals.where(F.col("membership_quality").isNotNull()).groupBy("membership_quality").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .agg(F.map_from_entries(F.collect_list(F.struct("membership_quality", "n"))).alias("membership_qualities"))
    )
    totals = signals.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("cik").isNull()).cast("bigint").alias("missing_cik_rows"),
        F.count_if(F.col("sector").isNull()).cast("bigint").alias("missing_sector_rows"),
        F.count_if(F.col("signal_price").isNull()).cast("bigint").alias("missing_signal_price_rows"),
    )
    return totals.crossJoin(dup).crossJoin(labels).select(
        "rows", "duplicate_gold_keys", "membership_qualities", "missing_cik_rows", "missing_sector_rows",
        "missing_signal_price_rows",
    )


def price_gaps(grid: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Per ticker: grid dates without a bar that day, first and last; most gaps first."""
    bars = adjusted.select("ticker", F.col("trade_date").alias(D))
    gaps = grid.select(*KEY).join(bars, KEY, "left_anti")
    return (
        gaps.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("missing_rebalances"),
            F.min(D).alias("first_missing"),
            F.max(D).alias("last_missing"),
        )
        .orderBy(F.col("missing_rebalances").desc(), F.col("ticker").asc())
    )
