"""The five factor tables, the pillar scores and the equal-weight composite.

Every factor keeps exactly the grid's rows and keys; issuer-level lookups are computed once per
distinct (cik, rebalance_date) and joined back, so share classes of one issuer reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions import safe_div
from pitlane.operators.normalize import sector_zscore
from pitlane.operators.prices import bars_on
from pitlane.operators.temporal import D, latest_usable, prior_period, same_period
from pitlane.policy import DEFAULT_POLICY, Policy

# Revenue tags in priority order (earlier wins among facts with the same period end).
REVENUE_TAGS = ("Revenues", "RevenueFromContractWithCustomerExcludingAssessedTax", "SalesRevenueNet")
NET_INCOME_TAG = "NetIncomeLoss"
SBC_TAG = "ShareBasedCompensation"
OCF_TAG = "NetCashProvidedByUsedInOperatingActivities"
CAPEX_TAG = "PaymentsToAcquirePropertyPlantAndEquipment"
SHARES_TAG = "CommonStockSharesOutstanding"
COVER_SHARES_TAG = "dei:EntityCommonStockSharesOutstanding"
FACTOR_TAGS = (*REVENUE_TAGS, NET_INCOME_TAG, SBC_TAG, OCF_TAG, CAPEX_TAG, SHARES_TAG, COVER_SHARES_TAG)


def issuer_keys(grid: DataFrame) -> DataFrame:
    """Distinct (cik, rebalance_date) pairs of the grid; NULL ids match no fact."""
    return grid.where(F.col("cik").isNotNull()).select("cik", D).distinct()


# ---------------------------------------------------------------- momentum


def momentum_factor(grid: DataFrame, month_end: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """12-1 momentum: month-end close one calendar month back over twelve months back, minus one.

    A missing month gives NULL; no other month is tried. Prices from before membership count.
    """
    m = month_end.select("ticker", "month", "month_end_close")
    month = F.trunc(D, "month")
    g = grid.select(D, "ticker", "sector").withColumns(
        {"_m1": F.add_months(month, -1), "_m12": F.add_months(month, -12)}
    )
    p1 = m.select("ticker", F.col("month").alias("_m1"), F.col("month_end_close").alias("price_1"))
    p12 = m.select("ticker", F.col("month").alias("_m12"), F.col("month_end_close").alias("price_12"))
    out = (
        g.join(p1, ["ticker", "_m1"], "left")
        .join(p12, ["ticker", "_m12"], "left")
        .withColumn("momentum_12_1_raw", safe_div("price_1", "price_12") - 1)
    )
    out = sector_zscore(out, "momentum_12_1_raw", "momentum_zscore", policy)
    return out.select(D, "ticker", "sector", "price_1", "price_12", "momentum_12_1_raw", "momentum_zscore")


# ---------------------------------------------------------------- revenue, growth, compensation


def _tag_priority():
    expr = F.lit(len(REVENUE_TAGS))
    for i, tag in reversed(list(enumerate(REVENUE_TAGS))):
        expr = F.when(F.col("metric_tag") == tag, F.lit(i)).otherwise(expr)
    return expr


def _revenue_order():
    return [F.col("period_end_date"), -_tag_priority(), F.col("available_date"), F.col("period_start_date")]


_REV_PAYLOAD = ("metric_value", "metric_tag", "period_start_date", "period_end_date", "available_date")


def revenue_lookup(keys: DataFrame, annual: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per (cik, D): the usable annual revenue; latest end, then tag priority, availability, start."""
    cand = annual.where(F.col("metric_tag").isin(*REVENUE_TAGS))
    return latest_usable(keys, cand, policy.max_age_annual, _revenue_order(), _REV_PAYLOAD, "rev_")


def growth_factor(
    grid: DataFrame, annual: DataFrame, revenue: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rule-of-40 growth: revenue growth over the comparable prior year plus net margin."""
    anchors = revenue.select("cik", D, "rev_period_start_date", "rev_period_end_date")
    income = same_period(
        anchors,
        annual.where(F.col("metric_tag") == NET_INCOME_TAG),
        "rev_period_start_date",
        "rev_period_end_date",
        ("metric_value", "available_date"),
        "ni_",
    )
    prior = prior_period(
        anchors,
        annual.where(F.col("metric_tag").isin(*REVENUE_TAGS)),
        "rev_period_end_date",
        (policy.prior_annual_min_days, policy.prior_annual_max_days),
        _revenue_order(),
        ("metric_value", "period_end_date", "available_date"),
        "prev_",
        start_col="rev_period_start_date",
        start_gap=(policy.prior_annual_min_days, policy.prior_annual_max_days),
    )
    g = (
        grid.select(D, "ticker", "cik", "sector")
        .join(revenue, ["cik", D], "left")
        .join(income, ["cik", D], "left")
        .join(prior, ["cik", D], "left")
    )
    growth = safe_div(F.col("rev_metric_value") - F.col("prev_metric_value"), F.abs("prev_metric_value"))
    margin = safe_div("ni_metric_value", "rev_metric_value")
    g = g.withColumns(
        {"rev_growth_yoy": growth, "net_margin": margin}
    ).withColumn("rule_of_40_raw", F.col("rev_growth_yoy") + F.col("net_margin"))
    g = sector_zscore(g, "rule_of_40_raw", "growth_zscore", policy)
    return g.select(
        D,
        "ticker",
        "sector",
        F.col("rev_period_start_date").alias("period_start_curr"),
        F.col("rev_period_end_date").alias("period_end_curr"),
        F.col("prev_period_end_date").alias("previous_period_end_date"),
        F.col("rev_available_date").alias("revenue_available_date"),
        F.col("ni_available_date").alias("income_available_date"),
        F.col("prev_available_date").alias("previous_revenue_available_date"),
        F.col("rev_metric_value").alias("rev_curr"),
        F.col("prev_metric_value").alias("rev_prev"),
        F.col("ni_metric_value").alias("net_income_curr"),
        "rev_growth_yoy",
        "net_margin",
        "rule_of_40_raw",
        "growth_zscore",
    )


def sbc_factor(
    grid: DataFrame, annual: DataFrame, revenue: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Stock-compensation intensity: same-year compensation over revenue, z-scored and negated.

    The allocated-compensation substitute never fills a missing value.
    """
    anchors = revenue.select("cik", D, "rev_period_start_date", "rev_period_end_date")
    sbc = same_period(
        anchors,
        annual.where(F.col("metric_tag") == SBC_TAG),
        "rev_period_start_date",
        "rev_period_end_date",
        ("metric_value", "available_date"),
        "sbc_",
    )
    g = (
        grid.select(D, "ticker", "cik", "sector")
        .join(revenue, ["cik", D], "left")
        .join(sbc, ["cik", D], "left")
        .withColumn("sbc_ratio_raw", safe_div("sbc_metric_value", "rev_metric_value"))
    )
    g = sector_zscore(g, "sbc_ratio_raw", "sbc_zscore", policy, negate=True)
    return g.select(
        D,
        "ticker",
        "sector",
        F.col("rev_period_start_date").alias("period_start_date"),
        F.col("rev_period_end_date").alias("period_end_date"),
        F.col("rev_available_date").alias("revenue_available_date"),
        F.col("sbc_available_date").alias("sbc_available_date"),
        F.col("sbc_metric_value").alias("sbc"),
        F.col("rev_metric_value").alias("revenue"),
        "sbc_ratio_raw",
        "sbc_zscore",
    )


# ---------------------------------------------------------------- free-cash-flow yield


def ocf_lookup(keys: DataFrame, annual: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    cand = annual.where(F.col("metric_tag") == OCF_TAG)
    order = [F.col("period_end_date"), F.col("available_date"), F.col("period_start_date")]
    payload = ("metric_value", "period_start_date", "period_end_date", "available_date")
    return latest_usable(keys, cand, policy.max_age_annual, order, payload, "ocf_")


def shares_candidates(pit: DataFrame) -> DataFrame:
    return pit.where(
        F.col("period_start_date").isNull()
        & (F.col("unit_of_measure") == "SHARES")
        & (F.col("metric_value") > 0)
        & F.col("metric_tag").isin(SHARES_TAG, COVER_SHARES_TAG)
    )


def shares_lookup(keys: DataFrame, pit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Latest usable share count: latest end, latest availability, then the non-cover-page tag."""
    order = [F.col("period_end_date"), F.col("available_date"), F.col("metric_tag") != COVER_SHARES_TAG]
    payload = ("metric_value", "period_end_date", "metric_tag", "available_date")
    return latest_usable(keys, shares_candidates(pit), policy.max_age_shares, order, payload, "sh_")


def split_factor_between(rows: DataFrame, adjusted: DataFrame, start_col: str) -> DataFrame:
    """Product of positive split ratios of the row's ticker dated in (start, D]; 1 if none.

    rows: (rebalance_date, ticker, start_col). Split days are rare, so the split-day table is small
    per ticker and the equi-join on ticker stays cheap.
    """
    splits = adjusted.where(F.col("split_ratio") > 0).select(
        "ticker", F.col("trade_date").alias("_sd"), F.col("split_ratio").alias("_sr")
    )
    r = rows.where(F.col(start_col).isNotNull()).select(D, "ticker", start_col)
    hits = r.join(splits, "ticker", "inner").where(
        (F.col("_sd") > F.col(start_col)) & (F.col("_sd") <= F.col(D))
    )
    return hits.groupBy(D, "ticker").agg(F.product("_sr").alias("_split_factor"))


#: The columns of the published factor table.
FCF_YIELD_COLUMNS = (
    D, "ticker", "sector", "period_start_date", "period_end_date", "ocf", "capex", "reported_shares_outstanding",
    "shares_measurement_date", "shares_source_tag", "shares_split_factor", "price", "issuer_ticker_count",
    "free_cash_flow", "shares_outstanding", "market_cap", "fcf_yield_raw", "fcf_yield_zscore",
)


def fcf_yield_factor(
    grid: DataFrame,
    annual: DataFrame,
    pit: DataFrame,
    adjusted: DataFrame,
    ticker_counts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Free-cash-flow yield: the published columns of `fcf_yield_detail`."""
    return fcf_yield_detail(grid, annual, pit, adjusted, ticker_counts, policy).select(*FCF_YIELD_COLUMNS)


def fcf_yield_detail(
    grid: DataFrame,
    annual: DataFrame,
    pit: DataFrame,
    adjusted: DataFrame,
    ticker_counts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Free-cash-flow yield: (operating cash flow - |capex|) over market cap.

    Market cap is the as-traded close on D times split-adjusted shares, and exists only for a
    positive price and an issuer with exactly one ticker on D. Beside the published columns come the dates
    from which each input was available, for the look-ahead gate.
    """
    keys = issuer_keys(grid)
    ocf = ocf_lookup(keys, annual, policy)
    capex = same_period(
        ocf.select("cik", D, "ocf_period_start_date", "ocf_period_end_date"),
        annual.where(F.col("metric_tag") == CAPEX_TAG),
        "ocf_period_start_date",
        "ocf_period_end_date",
        ("metric_value", "available_date"),
        "capex_",
    )
    shares = shares_lookup(keys, pit, policy)
    price = bars_on(adjusted, grid).select(
        "ticker", F.col("trade_date").alias(D), F.col("nominal_close_price").alias("price")
    )
    g = (
        grid.select(D, "ticker", "cik", "sector")
        .join(ocf, ["cik", D], "left")
        .join(capex, ["cik", D], "left")
        .join(shares, ["cik", D], "left")
        .join(price, ["ticker", D], "left")
        .join(ticker_counts.select(D, "ticker", "issuer_ticker_count"), [D, "ticker"], "left")
    )
    share_dates = grid.select(D, "ticker", "cik").join(shares.select("cik", D, "sh_period_end_date"), ["cik", D])
    splits = split_factor_between(share_dates, adjusted, "sh_period_end_date")
    g = g.join(splits, [D, "ticker"], "left").withColumn(
        "shares_split_factor", F.coalesce("_split_factor", F.lit(1.0))
    )
    fcf = F.col("ocf_metric_value") - F.abs("capex_metric_value")
    shares_out = F.col("sh_metric_value") * F.col("shares_split_factor")
    mcap = F.when(
        (F.col("issuer_ticker_count") == 1) & (F.col("price") > 0),
        F.col("price") * F.col("shares_outstanding"),
    )
    g = (
        g.withColumn("free_cash_flow", fcf)
        .withColumn("shares_outstanding", shares_out)
        .withColumn("market_cap", mcap)
        .withColumn("fcf_yield_raw", safe_div("free_cash_flow", "market_cap"))
    )
    g = sector_zscore(g, "fcf_yield_raw", "fcf_yield_zscore", policy)
    return g.withColumnsRenamed({
        "ocf_period_start_date": "period_start_date",
        "ocf_period_end_date": "period_end_date",
        "ocf_metric_value": "ocf",
        "capex_metric_value": "capex",
        "sh_metric_value": "reported_shares_outstanding",
        "sh_period_end_date": "shares_measurement_date",
        "sh_metric_tag": "shares_source_tag",
        "sh_available_date": "shares_available_date",
    }).withColumn("issuer_ticker_count", F.col("issuer_ticker_count").cast("bigint")).select(
        *FCF_YIELD_COLUMNS, "ocf_available_date", "capex_available_date", "shares_available_date"
    )


# ---------------------------------------------------------------- quarterly earnings growth


def quarter_income_facts(pit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return pit.where(
        (F.col("metric_tag") == NET_INCOME_TAG)
        & (F.col("unit_of_measure") == "USD")
        & F.col("period_duration_days").between(policy.quarter_min_days, policy.quarter_max_days)
    )


def earnings_growth_factor(grid: DataFrame, pit: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Year-over-year growth of first-reported quarterly net income (the quality pillar)."""
    q = quarter_income_facts(pit, policy)
    order = [F.col("period_end_date"), F.col("available_date"), F.col("period_start_date")]
    keys = issuer_keys(grid)
    cur = latest_usable(
        keys, q, policy.max_age_quarter, order,
        ("metric_value", "period_start_date", "period_end_date", "available_date"), "cur_",
    )
    prev = prior_period(
        cur.select("cik", D, "cur_period_end_date"),
        q,
        "cur_period_end_date",
        (policy.prior_quarter_min_days, policy.prior_quarter_max_days),
        order,
        ("metric_value", "period_end_date", "available_date"),
        "prev_",
    )
    g = (
        grid.select(D, "ticker", "cik", "sector")
        .join(cur, ["cik", D], "left")
        .join(prev, ["cik", D], "left")
        .withColumn(
            "earnings_surprise_raw",
            safe_div(F.col("cur_metric_value") - F.col("prev_metric_value"), F.abs("prev_metric_value")),
        )
    )
    g = sector_zscore(g, "earnings_surprise_raw", "earnings_surprise_zscore", policy)
    return g.select(
        D,
        "ticker",
        "sector",
        F.col("cur_metric_value").alias("ni_curr"),
        F.col("prev_metric_value").alias("ni_prev"),
        F.col("cur_period_start_date").alias("period_start_curr"),
        F.col("cur_period_end_date").alias("period_end_curr"),
        F.col("prev_period_end_date").alias("period_end_prev"),
        F.col("cur_available_date").alias("current_income_available_date"),
        F.col("prev_available_date").alias("previous_income_available_date"),
        "earnings_surprise_raw",
        "earnings_surprise_zscore",
    )


# ---------------------------------------------------------------- pillars and composite


def pillar_scores(
    grid: DataFrame,
    fcf: DataFrame,
    sbc: DataFrame,
    growth: DataFrame,
    momentum: DataFrame,
    earnings: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Four pillars per grid row; value is the blend of cash-flow and compensation scores."""
    w_fcf, w_sbc = policy.value_weights
    keys = [D, "ticker"]
    g = (
        grid.select(D, "ticker", "sector")
        .join(fcf.select(*keys, "fcf_yield_zscore"), keys, "left")
        .join(sbc.select(*keys, "sbc_zscore"), keys, "left")
        .join(growth.select(*keys, F.col("growth_zscore").alias("growth_score")), keys, "left")
        .join(momentum.select(*keys, F.col("momentum_zscore").alias("momentum_score")), keys, "left")
        .join(earnings.select(*keys, F.col("earnings_surprise_zscore").alias("quality_score")), keys, "left")
    )
    value = F.lit(w_fcf) * F.col("fcf_yield_zscore") + F.lit(w_sbc) * F.col("sbc_zscore")
    return g.select(
        D, "ticker", "sector", value.alias("value_score"), "growth_score", "momentum_score", "quality_score"
    )


PILLARS = ("value_score", "growth_score", "momentum_score", "quality_score")


def composite_scores(grid: DataFrame, pillars: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Equal-weight composite, only when all four pillars exist, with the pillar count."""
    keys = [D, "ticker"]
    g = grid.select(D, "ticker", "cik", "sector", "membership_quality", "identifier_quality").join(
        pillars.select(*keys, *PILLARS), keys, "left"
    )
    count = sum(F.col(p).isNotNull().cast("int") for p in PILLARS)
    score = sum(F.lit(w) * F.col(p) for w, p in zip(policy.composite_weights, PILLARS))
    return g.select(
        D,
        "ticker",
        "cik",
        "sector",
        "membership_quality",
        "identifier_quality",
        *PILLARS,
        count.cast("int").alias("available_pillar_count"),
        F.when(count == 4, score).alias("composite_score"),
        (count == 4).alias("is_score_eligible"),
    )


def sector_momentum_leaders(momentum: DataFrame, k: int = 5) -> DataFrame:
    """Top k members per sector by sector-neutral momentum in the latest rebalance period."""
    scored = momentum.where(F.col("momentum_zscore").isNotNull() & F.col("sector").isNotNull())
    latest = scored.agg(F.max(D).alias("_d"))
    rows = scored.join(F.broadcast(latest), F.col(D) == F.col("_d"))
    w = Window.partitionBy("sector").orderBy(F.col("momentum_zscore").desc(), F.col("ticker").asc())
    return (
        rows.withColumn("rank_in_sector", F.row_number().over(w).cast("int"))
        .where(F.col("rank_in_sector") <= k)
        .select(D, "sector", "ticker", F.col("momentum_12_1_raw").alias("momentum"), "momentum_zscore",
                "rank_in_sector")
    )
