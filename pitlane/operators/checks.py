"""Data-quality gates. Each returns its violating rows; no rows means the gate passes.

They run on the production layers before a build is published, so they are product features,
and each is a plain filter, anti-join or grouped count that scales with the tables it reads.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.functions import clean_upper
from pitlane.operators.audit import price_exists
from pitlane.operators.staging import ORIGINAL_FORMS
from pitlane.policy import DEFAULT_POLICY, Policy
from pitlane.sources.readers import CURATED_TABLES, path_exists, read_raw, table_path

D = "rebalance_date"
KEY = [D, "ticker"]
MEMBERSHIP_LABELS = ("effective", "monthly_observation", "live_observation")
SCORE_TOLERANCE = 1e-9
PILLAR_MODELS = {
    "growth_pillar": "growth_score",
    "momentum_pillar": "momentum_score",
    "value_pillar": "value_score",
    "quality_pillar": "quality_score",
}


def _offending(df: DataFrame, table: str, column: str, allowed) -> DataFrame:
    bad = df.where(~F.coalesce(F.col(column).isin(*allowed), F.lit(False)))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count"
    )


def unknown_label_values(timeline: DataFrame, staged_facts: DataFrame) -> DataFrame:
    """Label values outside their accepted sets (exact comparison; NULL offends)."""
    return _offending(timeline, "membership_timeline", "membership_quality", MEMBERSHIP_LABELS).unionByName(
        _offending(staged_facts, "stage_company_facts", "filing_type", ORIGINAL_FORMS)
    )


def _dups(df: DataFrame, table: str, ticker: str, date_col: str | None) -> DataFrame:
    keys = [ticker] + ([date_col] if date_col else [])
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).where("row_count > 1")
    key_date = F.col(date_col) if date_col else F.lit(None).cast("date")
    return g.select(F.lit(table).alias("table_name"), F.col(ticker).alias("ticker"), key_date.alias("key_date"),
                    "row_count")


def _of_every_pillar(rows: DataFrame, column: str) -> DataFrame:
    """Rows found in the pillar table, once for each of its models, whose name goes into `column`."""
    model = F.explode(F.array(*map(F.lit, PILLAR_MODELS)))
    return rows.select(*(model.alias(c) if c == column else c for c in rows.columns))


def duplicate_key_report(
    staged_prices: DataFrame, sector_map: DataFrame, pillars: DataFrame, composite: DataFrame
) -> DataFrame:
    """Keys occurring more than once in staged prices, the sector map and the gold tables."""
    parts = [_dups(staged_prices, "staged_prices", "ticker", "trade_date"), _dups(sector_map, "sector_map", "ticker", None)]
    parts.append(_of_every_pillar(_dups(pillars, "", "ticker", D), "table_name"))
    parts.append(_dups(composite, "composite", "ticker", D))
    return union(parts)


def nonpositive_adjusted_prices(adjusted: DataFrame) -> DataFrame:
    return adjusted.where(F.col("adjusted_close_price") <= 0).select("ticker", "trade_date", "adjusted_close_price")


def vendor_price_mismatch(adjusted: DataFrame, staged_prices: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Days where our dividend-adjusted close is more than 0.5% from the vendor's adjusted close."""
    v = staged_prices.select("ticker", "trade_date", "adj_close_price")
    j = adjusted.select("ticker", "trade_date", "adjusted_close_price").join(v, ["ticker", "trade_date"], "inner")
    pct = F.abs(F.col("adjusted_close_price") - F.col("adj_close_price")) / F.col("adj_close_price")
    return j.where((F.col("adj_close_price") != 0) & (pct > tolerance)).select(
        "ticker", "trade_date", "adjusted_close_price", "adj_close_price", pct.alias("pct_diff")
    )


def annual_fact_violations(annual: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    bad = (
        ~F.coalesce(F.col("period_duration_days").between(policy.annual_min_days, policy.annual_max_days), F.lit(False))
        | ~F.coalesce(F.col("unit_of_measure") == "USD", F.lit(False))
        | F.col("period_start_date").isNull()
        | ~F.coalesce(F.col("available_date") > F.col("filing_date"), F.lit(False))
    )
    return annual.where(bad).select(
        "cik", "metric_tag", "unit_of_measure", "period_start_date", "period_end_date", "filing_date",
        "available_date", "period_duration_days",
    )


def window_violations(windows: DataFrame, key: str = "ticker") -> DataFrame:
    """First problem of each window: no start, empty, overlapping the previous one, repeated start.

    A NULL end is open, so an earlier open window overlaps every later one.
    """
    order = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_last(), F.col("valid_to").asc_nulls_last())
    same_start = Window.partitionBy(key, "valid_from").orderBy(F.col("valid_to").asc_nulls_last())
    w = windows.withColumns(
        {
            "_has_prev": F.lag(F.lit(1)).over(order).isNotNull(),
            "_prev_to": F.lag("valid_to").over(order),
            "_start_rank": F.row_number().over(same_start),
        }
    )
    problem = (
        F.when(F.col("valid_from").isNull(), "no_start")
        .when(F.col("valid_to") <= F.col("valid_from"), "empty_window")
        .when(F.col("_has_prev") & (F.col("_prev_to").isNull() | (F.col("_prev_to") > F.col("valid_from"))), "overlap")
        .when(F.col("valid_from").isNotNull() & (F.col("_start_rank") > 1), "repeated_start")
    )
    return w.withColumn("problem", problem).where(F.col("problem").isNotNull()).drop("_has_prev", "_prev_to", "_start_rank")


def membership_window_violations(timeline: DataFrame) -> DataFrame:
    return window_violations(timeline).select("ticker", "valid_from", "valid_to", "membership_quality", "problem")


def members_missing_sector(members: DataFrame, sector_map: DataFrame) -> DataFrame:
    tickers = members.select(clean_upper("Ticker").alias("ticker")).distinct()
    return tickers.join(sector_map.select("ticker"), "ticker", "left_anti")


def grid_input_gaps(grid: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Warn-only: grid rows without id, price on the date, or sector (rows are never dropped)."""
    g = grid.join(price_exists(grid, adjusted).select(*KEY, "_has_price"), KEY, "left")
    out = g.select(
        "ticker", D, F.col("cik").isNull().alias("missing_cik"), (~F.col("_has_price")).alias("missing_price"),
        F.col("sector").isNull().alias("missing_sector"),
    )
    return out.where(F.col("missing_cik") | F.col("missing_price") | F.col("missing_sector"))


def grid_violations(grid: DataFrame, covered: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    d_ts = F.col(D).cast("timestamp_ntz")
    outside = grid.where(
        (F.col("membership_valid_from") >= d_ts + F.expr("INTERVAL 1 DAY"))
        | (F.col("membership_valid_to") <= d_ts)
    ).select("ticker", D, F.lit("outside_membership_window").alias("problem"))
    parts = [outside]
    if not policy.allow_observed:
        parts.append(
            grid.where(~F.coalesce(F.col("membership_quality") == "effective", F.lit(False))).select(
                "ticker", D, F.lit("observed_in_strict_mode").alias("problem")
            )
        )
    parts.append(
        covered.groupBy("ticker", D).count().where("count > 1").select("ticker", D, F.lit("duplicate_grain").alias("problem"))
    )
    empty = grid.agg(F.count(F.lit(1)).alias("_n")).where("_n = 0").select(
        F.lit(None).cast("string").alias("ticker"), F.lit(None).cast("date").alias(D),
        F.lit("no_verified_universe_coverage").alias("problem"),
    )
    parts.append(empty)
    return union(parts)


def gold_key_violations(grid: DataFrame, pillars: DataFrame, composite: DataFrame) -> DataFrame:
    g = grid.select(*KEY).distinct()

    def differing(table: DataFrame) -> DataFrame:
        k = table.select(*KEY).distinct()
        return union([
            left.join(right, KEY, "left_anti").select(F.lit("composite").alias("model_name"), "ticker", D, F.lit(problem).alias("problem"))
            for left, right, problem in ((g, k, "missing_gold_key"), (k, g, "extra_gold_key"))
        ])

    return _of_every_pillar(differing(pillars), "model_name").unionByName(differing(composite))


def gold_provenance_violations(grid: DataFrame, pillars: DataFrame, composite: DataFrame) -> DataFrame:
    g = grid.select(*KEY, *[F.col(c).alias(f"_g_{c}") for c in ("sector", "cik", "membership_quality", "identifier_quality")],
                    F.lit(True).alias("_g"))

    def differing(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        differs = F.col("_g").isNull()
        for c in columns:
            differs = differs | ~F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        rows = table.select(*KEY, *columns).join(g, KEY, "left").where(differs)
        return rows.select(F.lit("composite").alias("model_name"), "ticker", D)

    return _of_every_pillar(differing(pillars, ("sector",)), "model_name").unionByName(
        differing(composite, ("sector", "cik", "membership_quality", "identifier_quality"))
    )


def score_bound_violations(pillars: DataFrame, composite: DataFrame) -> DataFrame:
    def beyond(table: DataFrame, models: Mapping[str, str]) -> DataFrame:
        scores = F.explode(F.array(*(F.struct(F.lit(m).alias("model_name"), F.col(c).alias("bad_score")) for m, c in models.items())))
        s = F.col("bad_score")
        bad = s.isNotNull() & (F.isnan(s) | (F.abs(s) == float("inf")) | (F.abs(s) > 3 + SCORE_TOLERANCE))
        return table.select(*KEY, scores.alias("_s")).select("_s.model_name", "ticker", D, "_s.bad_score").where(bad)

    return beyond(pillars, PILLAR_MODELS).unionByName(beyond(composite, {"composite": "composite_score"}))


def _problems(rows: DataFrame, checks: Sequence[tuple[str, str, F.Column]]) -> DataFrame:
    """One row per failed check of (model, problem, condition), from one pass over the rows."""
    found = F.array(*(F.when(failed, F.struct(F.lit(m).alias("model_name"), F.lit(p).alias("problem"))) for m, p, failed in checks))
    return rows.select(*KEY, F.explode(found).alias("_f")).where("_f is not null").select("_f.model_name", "ticker", D, "_f.problem")


def _differs(a, b) -> F.Column:
    return (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > SCORE_TOLERANCE, F.lit(False))


def gold_formula_violations(
    pillars: DataFrame,
    composite: DataFrame,
    fcf: DataFrame,
    sbc: DataFrame,
    growth: DataFrame,
    momentum: DataFrame,
    earnings: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Recompute the pillar and composite rules from the factor tables; report rows that differ."""
    f = (
        pillars.join(growth.select(*KEY, "growth_zscore"), KEY, "left")
        .join(momentum.select(*KEY, "momentum_zscore"), KEY, "left")
        .join(earnings.select(*KEY, "earnings_surprise_zscore"), KEY, "left")
        .join(fcf.select(*KEY, "fcf_yield_zscore"), KEY, "left")
        .join(sbc.select(*KEY, "sbc_zscore"), KEY, "left")
    )
    w_fcf, w_sbc = policy.value_weights
    value = w_fcf * F.col("fcf_yield_zscore") + w_sbc * F.col("sbc_zscore")
    pillar_problems = _problems(f, (
        ("growth_pillar", "passthrough", _differs(F.col("growth_score"), F.col("growth_zscore"))),
        ("momentum_pillar", "passthrough", _differs(F.col("momentum_score"), F.col("momentum_zscore"))),
        ("quality_pillar", "passthrough", _differs(F.col("quality_score"), F.col("earnings_surprise_zscore"))),
        ("value_pillar", "value_formula", _differs(F.col("value_score"), value)),
    ))
    pillar_cols = ("value_score", "growth_score", "momentum_score", "quality_score")
    p = pillars.select(*KEY, *[F.col(c).alias(f"_p_{c}") for c in pillar_cols])
    c = composite.join(p, KEY, "left")
    count = sum(F.col(f"_p_{x}").isNotNull().cast("int") for x in pillar_cols)
    expected = sum(w * F.col(f"_p_{x}") for w, x in zip(policy.composite_weights, pillar_cols))
    expected = F.when(count == 4, expected)
    copied = F.lit(False)
    for x in pillar_cols:
        copied = copied | _differs(F.col(x), F.col(f"_p_{x}"))
    return pillar_problems.unionByName(_problems(c, (
        ("composite", "pillar_count", ~F.coalesce(F.col("available_pillar_count") == count, F.lit(False))),
        ("composite", "eligibility", ~F.coalesce(F.col("is_score_eligible") == (count == 4), F.lit(False))),
        ("composite", "copied_pillar", copied),
        ("composite", "composite_value", _differs(F.col("composite_score"), expected)),
    )))


# Gates and their severity: error gates fail on any row; warn-only gates never fail.
ERROR_GATES = (
    "unknown_label_values", "duplicate_key_report", "nonpositive_adjusted_prices", "annual_fact_violations",
    "membership_window_violations", "members_missing_sector", "grid_violations", "gold_key_violations",
    "gold_provenance_violations", "score_bound_violations", "gold_formula_violations",
)
WARN_GATES = ("grid_input_gaps",)
VENDOR_GATE = "vendor_price_mismatch"
VENDOR_ERROR_ROWS = 500


def gate_summary(violations: Mapping[str, DataFrame]) -> DataFrame:
    """One row per gate: violation count and pass, warn or error (all counted in one job)."""
    parts = []
    for name, df in violations.items():
        n = F.count(F.lit(1)).cast("bigint")
        if name == VENDOR_GATE:
            severity = "error"
            status = F.when(n > VENDOR_ERROR_ROWS, "error").when(n > 0, "warn").otherwise("pass")
        elif name in WARN_GATES:
            severity = "warn"
            status = F.when(n > 0, "warn").otherwise("pass")
        else:
            severity = "error"
            status = F.when(n > 0, "error").otherwise("pass")
        parts.append(
            df.agg(n.alias("violations"), status.alias("status")).select(
                F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "violations", "status"
            )
        )
    return union(parts)


def table_census(spark: SparkSession, base_dir: str, tables) -> DataFrame:
    """Row count of each named raw table; absent tables count 0 and are flagged."""
    parts = []
    for name in tables:
        present = path_exists(spark, table_path(base_dir, name)) or (
            name in CURATED_TABLES and path_exists(spark, os.path.join(base_dir, f"{name}.csv"))
        )
        if present:
            counted = read_raw(spark, base_dir, name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        else:
            counted = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"), F.lit(bool(present)).alias("present"), "row_count",
                (F.col("row_count") == 0).alias("is_empty"),
            )
        )
    return union(parts)


def union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def factor_availability_violations(
    growth: DataFrame, fcf: DataFrame, sbc: DataFrame, earnings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Factor rows whose inputs break point-in-time rules: available after the rebalance date, too
    old, of the wrong length, free cash flow without capex, or a multi-class market cap.
    `fcf` is the detailed frame, which says when each of its inputs was available.

    A correct build gives no rows; it is the build's own look-ahead test.
    """

    def days(a: str, b: str) -> F.Column:
        return F.datediff(F.col(b), F.col(a))

    def outside(c: F.Column, lo: int, hi: int) -> F.Column:
        return ~c.between(lo, hi)

    def after(c: str) -> F.Column:
        return F.col(c) > F.col(D)

    rules = {
        "growth": (growth, after("revenue_available_date") | after("income_available_date")
                   | after("previous_revenue_available_date")
                   | outside(days("period_start_curr", "period_end_curr"), policy.annual_min_days, policy.annual_max_days)
                   | outside(days("previous_period_end_date", "period_end_curr"), policy.prior_annual_min_days,
                             policy.prior_annual_max_days)
                   | (days("period_end_curr", D) > policy.max_age_annual)),
        "fcf": (fcf, after("ocf_available_date") | after("capex_available_date") | after("shares_available_date")
                | after("shares_measurement_date")
                | outside(days("period_start_date", "period_end_date"), policy.annual_min_days, policy.annual_max_days)
                | (F.col("capex").isNull() & F.col("free_cash_flow").isNotNull())
                | ((F.col("issuer_ticker_count") != 1) & F.col("market_cap").isNotNull())
                | (days("period_end_date", D) > policy.max_age_annual)
                | (days("shares_measurement_date", D) > policy.max_age_shares)),
        "sbc": (sbc, after("revenue_available_date") | after("sbc_available_date")
                | outside(days("period_start_date", "period_end_date"), policy.annual_min_days, policy.annual_max_days)
                | (days("period_end_date", D) > policy.max_age_annual)),
        "quality_proxy": (earnings, after("current_income_available_date") | after("previous_income_available_date")
                          | outside(days("period_start_curr", "period_end_curr"), policy.quarter_min_days,
                                    policy.quarter_max_days)
                          | outside(days("period_end_prev", "period_end_curr"), policy.prior_quarter_min_days,
                                    policy.prior_quarter_max_days)
                          | (days("period_end_curr", D) > policy.max_age_quarter)),
    }
    return union([
        df.where(cond).select("ticker", D, F.lit(name).alias("factor")) for name, (df, cond) in rules.items()
    ])


def required_null_report(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Required columns that hold NULLs, with how many. Each table is scanned once for all its columns."""
    parts = []
    for name, (df, columns) in tables.items():
        counts = df.agg(F.array(*(F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count")) for c in columns)).alias("_c"))
        parts.append(counts.select(F.lit(name).alias("table_name"), F.explode("_c").alias("_c")).select("table_name", "_c.*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where("null_count > 0")
