"""Exploration of audited signals: coverage, distributions, ranks, screens and forward returns.

All functions take the audited signals S (one row per rebalance date and member) and plain
parameters. A period of None means the latest period of S; it is resolved inside the plan (a
one-row aggregate), never by collecting to the driver. Cross-sections are one index's members
per period, a bound that does not grow with history, so per-period windows stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions import finite_or_null
from pitlane.operators.audit import MISSING_SECTOR, momentum_status

D = "rebalance_date"
SCORES = ("value_score", "growth_score", "momentum_score", "quality_score", "composite_score")
PILLAR_SCORES = SCORES[:4]
#: Scores are clipped to this range; values beyond it rank right too, but share the outermost slices.
SCORE_RANGE, SLICES_PER_UNIT = 3.0, 100


def with_sector_label(signals: DataFrame) -> DataFrame:
    if "sector_label" in signals.columns:
        return signals
    return signals.withColumn("sector_label", F.coalesce(F.col("sector"), F.lit(MISSING_SECTOR)))


def filter_sectors(signals: DataFrame, sectors: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose sector label is selected; an empty selection keeps every row."""
    s = with_sector_label(signals)
    if not sectors:
        return s
    return s.where(F.col("sector_label").isin(*sectors))


def period_frame(signals: DataFrame, period=None) -> DataFrame:
    """One row, column _period: the given period or the latest period of the signals."""
    if period is None:
        return signals.agg(F.max(D).alias("_period"))
    return signals.sparkSession.range(1).select(F.lit(period).cast("date").alias("_period"))


def previous_period_frame(signals: DataFrame, period=None) -> DataFrame:
    """One row, columns _period and _previous: the greatest date of (unfiltered) S before _period."""
    p = period_frame(signals, period)
    before = signals.select(D).join(F.broadcast(p), F.col(D) < F.col("_period"))
    prev = before.agg(F.max(D).alias("_previous"))
    return p.crossJoin(prev)


def at_period(signals: DataFrame, period_df: DataFrame, col: str = "_period") -> DataFrame:
    return signals.join(F.broadcast(period_df.select(col)), F.col(D) == F.col(col)).drop(col)


def _finite_long(signals: DataFrame, keys: Sequence[str], scores: Sequence[str] = SCORES) -> DataFrame:
    """(keys..., pillar, value) with value NULL when not finite; every row keeps every pillar."""
    arr = F.array(*[F.struct(F.lit(c).alias("pillar"), finite_or_null(F.col(c)).alias("value")) for c in scores])
    return signals.select(*keys, F.explode(arr).alias("_x")).select(*keys, "_x.pillar", "_x.value")


def sector_pillar_medians(signals: DataFrame) -> DataFrame:
    """Per sector label and score: exact median of finite values, counts and coverage."""
    long = _finite_long(with_sector_label(signals), ["sector_label"])
    return long.groupBy("sector_label", "pillar").agg(
        F.median("value").alias("median_score"),
        F.count("value").cast("bigint").alias("available_count"),
        F.count(F.lit(1)).cast("bigint").alias("universe_count"),
        (100.0 * F.count("value") / F.count(F.lit(1))).alias("coverage_pct"),
    )


def average_rank(value: str, partition: Sequence[str]) -> F.Column:
    """Ascending rank with ties given their average rank (1-based)."""
    order = Window.partitionBy(*partition).orderBy(F.col(value).asc())
    ties = Window.partitionBy(*partition, value)
    return F.rank().over(order) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def rank_correlation(df: DataFrame, left: str, right: str, groups: Sequence[str]) -> DataFrame:
    """Spearman correlation per group on rows where both sides are non-NULL: (groups..., rho, n).

    NULL when fewer than 3 rows or a side has a single distinct value. Each group is sorted in one task; for
    groups that grow with the data, take `panel_ranks`.
    """
    both = df.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    ranked = both.withColumns(
        {"_rl": average_rank(left, groups), "_rr": average_rank(right, groups)}
    )
    return _correlation(ranked, "_rl", "_rr", groups)


def _correlation(df: DataFrame, left: str, right: str, groups: Sequence[str]) -> DataFrame:
    agg = df.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.covar_samp(left, right).alias("_cov"),
        F.stddev_samp(left).alias("_sl"),
        F.stddev_samp(right).alias("_sr"),
    )
    valid = (F.col("n") >= 3) & (F.col("_sl") > 0) & (F.col("_sr") > 0)
    rho = F.when(valid, F.col("_cov") / (F.col("_sl") * F.col("_sr")))
    return agg.select(*groups, rho.alias("rho"), "n")


def panel_ranks(df: DataFrame, value: str, groups: Sequence[str], name: str) -> DataFrame:
    """Add the average ascending rank of a finite score within groups of any size.

    Equal values are counted before the shuffle. Running totals go over slices of the score's range first, then
    over the distinct values of a slice, so no task sorts a whole group.
    """
    slice_of = F.floor(F.greatest(F.least(F.col(value), F.lit(SCORE_RANGE)), F.lit(-SCORE_RANGE)) * SLICES_PER_UNIT)
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_slice", slice_of)
    earlier = lambda keys, by: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    slices = counts.groupBy(*groups, "_slice").agg(F.sum("_n").alias("_size"))
    starts = slices.select(*groups, "_slice", F.coalesce(F.sum("_size").over(earlier(groups, "_slice")), F.lit(0)).alias("_start"))
    below = F.coalesce(F.sum("_n").over(earlier([*groups, "_slice"], value)), F.lit(0))
    ranks = counts.withColumn("_below", below).join(starts, [*groups, "_slice"]).select(
        *groups, value, (F.col("_start") + F.col("_below") + (F.col("_n") + 1) / 2.0).alias(name)
    )
    return df.join(ranks, [*groups, value])


def score_correlations(signals: DataFrame, columns: Sequence[str] = SCORES) -> DataFrame:
    """Spearman correlation of every ordered pair of scores on their jointly finite rows."""
    spark = signals.sparkSession
    pairs = [(a, b) for a in columns for b in columns]
    arr = F.array(
        *[
            F.struct(F.lit(a).alias("left"), F.lit(b).alias("right"),
                     finite_or_null(F.col(a)).alias("lv"), finite_or_null(F.col(b)).alias("rv"))
            for a, b in pairs
        ]
    )
    keys = ["left", "right"]
    long = signals.select(F.explode(arr).alias("_p")).select("_p.*").where("lv is not null and rv is not null")
    rho = _correlation(panel_ranks(panel_ranks(long, "lv", keys, "_rl"), "rv", keys, "_rr"), "_rl", "_rr", keys)
    all_pairs = spark.createDataFrame(pairs, "left string, right string")
    return all_pairs.join(rho, keys, "left").select(
        "left", "right", "rho", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def score_distribution(signals: DataFrame, column: str = "composite_score") -> DataFrame:
    """Totals, missing count, mean, median, quartiles (linear), min and max of one score."""
    if column not in SCORES:
        raise ValueError(f"unknown score column {column!r}")
    v = finite_or_null(F.col(column))
    s = signals.select(v.alias("v"))
    n = F.count(F.lit(1)).cast("bigint")
    # One list of the values serves all quartiles.
    quartile = F.percentile("v", [0.25, 0.5, 0.75])
    return s.agg(
        n.alias("universe_count"),
        F.count("v").cast("bigint").alias("available_count"),
        (n - F.count("v")).cast("bigint").alias("missing_count"),
        F.avg("v").alias("mean"),
        quartile[1].alias("median"),
        quartile[0].alias("q25"),
        quartile[2].alias("q75"),
        F.min("v").alias("minimum"),
        F.max("v").alias("maximum"),
    )


HISTOGRAM_BINS = 20
HISTOGRAM_LOW = -3.0
HISTOGRAM_WIDTH = 0.3


def composite_histogram(signals: DataFrame, period=None, sectors: Sequence[str] | None = None) -> DataFrame:
    """Counts of finite composite scores in 20 bins of width 0.3 from -3 to 3 (3 in the last)."""
    s = at_period(filter_sectors(signals, sectors), period_frame(signals, period))
    c = finite_or_null(F.col("composite_score"))
    b = F.least(F.floor((c - F.lit(HISTOGRAM_LOW)) / F.lit(HISTOGRAM_WIDTH)), F.lit(HISTOGRAM_BINS - 1))
    counts = s.where(c.isNotNull()).groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )
    bins = signals.sparkSession.range(HISTOGRAM_BINS).select(F.col("id").cast("int").alias("bin"))
    start = F.lit(HISTOGRAM_LOW) + F.lit(HISTOGRAM_WIDTH) * F.col("bin")
    return bins.join(counts, "bin", "left").select(
        "bin", start.alias("bin_start"), (start + F.lit(HISTOGRAM_WIDTH)).alias("bin_end"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )


def eligibility_by_period(signals: DataFrame, sectors: Sequence[str] | None = None) -> DataFrame:
    """Per period: members, research-eligible, composite and excluded counts, eligible percent."""
    s = filter_sectors(signals, sectors)
    n = F.count(F.lit(1))
    e = F.count_if("is_research_signal_eligible")
    return s.groupBy(D).agg(
        n.cast("bigint").alias("universe_count"),
        e.cast("bigint").alias("eligible_count"),
        F.count("composite_score").cast("bigint").alias("composite_count"),
        (n - e).cast("bigint").alias("excluded_count"),
        (100.0 * e / n).alias("coverage_pct"),
    )


def eligibility_by_sector(signals: DataFrame) -> DataFrame:
    """Per sector label: members, eligible, excluded and eligible percent; best coverage first."""
    s = with_sector_label(signals)
    n = F.count(F.lit(1))
    e = F.count_if("is_research_signal_eligible")
    return (
        s.groupBy("sector_label")
        .agg(
            n.cast("bigint").alias("universe_count"),
            e.cast("bigint").alias("eligible_count"),
            (n - e).cast("bigint").alias("excluded_count"),
            (100.0 * e / n).alias("coverage_pct"),
        )
        .orderBy(F.col("coverage_pct").desc(), F.col("sector_label").asc())
    )


def exclusion_groups(signals: DataFrame) -> DataFrame:
    """Four exclusive value-pillar groups by which of the two inputs are available."""
    fcf = F.coalesce(F.col("fcf_status") == "available", F.lit(False))
    sbc = F.coalesce(F.col("sbc_status") == "available", F.lit(False))
    group = (
        F.when(fcf & sbc, "has_value")
        .when(sbc, "missing_fcf")
        .when(fcf, "missing_sbc")
        .otherwise("missing_fcf_and_sbc")
    )
    return signals.groupBy(group.alias("group")).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def pillar_coverage(signals: DataFrame) -> DataFrame:
    """Per period and score: members with a finite value, out of all members."""
    long = _finite_long(signals, [D])
    return long.groupBy(D, "pillar").agg(
        F.count("value").cast("bigint").alias("available_count"),
        F.count(F.lit(1)).cast("bigint").alias("universe_count"),
        (100.0 * F.count("value") / F.count(F.lit(1))).alias("coverage_pct"),
    )


def period_kpis(signals: DataFrame, period=None, sectors: Sequence[str] | None = None) -> DataFrame:
    """Members, eligible, excluded and percent of one period and selection, with their changes."""
    pp = previous_period_frame(signals, period)
    s = filter_sectors(signals, sectors)

    def stats(col: str, prefix: str) -> DataFrame:
        rows = at_period(s, pp, col)
        return rows.agg(
            F.count(F.lit(1)).cast("bigint").alias(f"{prefix}u"),
            F.count_if("is_research_signal_eligible").cast("bigint").alias(f"{prefix}e"),
        )

    j = pp.crossJoin(stats("_period", "c_")).crossJoin(stats("_previous", "p_"))
    def pct(u: str, e: str) -> F.Column:
        return F.when(F.col(u) > 0, 100.0 * F.col(e) / F.col(u))

    has_prev = F.col("_previous").isNotNull()
    cur_pct, prev_pct = pct("c_u", "c_e"), pct("p_u", "p_e")
    return j.select(
        F.col("c_u").alias("universe_count"),
        F.col("c_e").alias("eligible_count"),
        (F.col("c_u") - F.col("c_e")).alias("excluded_count"),
        cur_pct.alias("coverage_pct"),
        F.when(has_prev, F.col("c_u") - F.col("p_u")).alias("universe_change"),
        F.when(has_prev, F.col("c_e") - F.col("p_e")).alias("eligible_change"),
        F.when(has_prev, (F.col("c_u") - F.col("c_e")) - (F.col("p_u") - F.col("p_e"))).alias("excluded_change"),
        F.when(has_prev, cur_pct - prev_pct).alias("coverage_pct_change"),
    )


def _competition_rank(rows: DataFrame, column: str) -> DataFrame:
    """Adds `score` and `rank` = 1 + rows with a strictly greater finite score; NULL if not finite."""
    r = rows.withColumn("score", F.col(column)).withColumn("_f", finite_or_null(F.col(column)))
    w = Window.partitionBy(D).orderBy(F.col("_f").desc())
    scored = r.where(F.col("_f").isNotNull()).withColumn("rank", F.rank().over(w).cast("int"))
    unscored = r.where(F.col("_f").isNull()).withColumn("rank", F.lit(None).cast("int"))
    return scored.unionByName(unscored).drop("_f")


def rank_movement(
    signals: DataFrame, period=None, sectors: Sequence[str] | None = None, column: str = "composite_score"
) -> DataFrame:
    """Rank of each selected member in a period and its change from the previous period.

    The previous period is the latest date of the unfiltered signals before `period`; a rank never
    carries over a skipped period.
    """
    pp = previous_period_frame(signals, period)
    s = filter_sectors(signals, sectors)
    cur = _competition_rank(at_period(s, pp, "_period"), column)
    prev = _competition_rank(at_period(s, pp, "_previous"), column).select(
        "ticker", F.col("rank").alias("previous_rank")
    )
    out = cur.join(prev, "ticker", "left").crossJoin(F.broadcast(pp.select("_previous")))
    return out.select(
        D, "ticker", "score", "rank", "previous_rank",
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("rank_change"),
        F.col("_previous").alias("previous_period"),
    ).orderBy(F.col("rank").asc_nulls_last(), F.col("ticker"))


def entity_history(signals: DataFrame, ticker: str | None = None, periods: Sequence | None = None) -> DataFrame:
    """One ticker on every reviewed period; absence is told apart from membership without scores.

    Without a ticker, the first ticker (in text order) of the signals is shown.
    """
    spark = signals.sparkSession
    if periods is None:
        dates = signals.select(D).distinct()
    else:
        dates = spark.createDataFrame([(p,) for p in periods], f"{D} date").distinct()
    if ticker is None:
        focus = signals.agg(F.min("ticker").alias("_focus"))
    else:
        focus = spark.range(1).select(F.lit(ticker).alias("_focus"))
    row = signals.join(F.broadcast(focus), F.col("ticker") == F.col("_focus")).select(
        D, *SCORES, "available_pillar_count", "is_research_signal_eligible", F.lit(True).alias("_present")
    )
    out = dates.crossJoin(F.broadcast(focus)).join(row, D, "left")
    return out.select(
        D, F.col("_focus").alias("ticker"), F.coalesce("_present", F.lit(False)).alias("present_in_universe"),
        *SCORES, "available_pillar_count", "is_research_signal_eligible",
    ).orderBy(D)


ELIGIBILITY_CHOICES = ("all", "eligible", "ineligible")
SCREENER_COLUMNS = (
    D, "ticker", "sector", *PILLAR_SCORES, "composite_score", "available_pillar_count",
    "is_research_signal_eligible", "fcf_status", "sbc_status", "growth_status", "momentum_status",
    "quality_status", "fcf_age_days", "sbc_age_days", "growth_age_days", "shares_age_days",
    "quarter_age_days", "membership_quality", "identifier_quality", "rank", "previous_rank", "rank_change",
)


def screener(
    signals: DataFrame,
    period=None,
    sectors: Sequence[str] | None = None,
    eligibility: str = "all",
    search: str = "",
) -> DataFrame:
    """One period's members with ranks computed before the eligibility and ticker-search filters."""
    if eligibility not in ELIGIBILITY_CHOICES:
        raise ValueError(f"eligibility must be one of {ELIGIBILITY_CHOICES}")
    pp = previous_period_frame(signals, period)
    rows = at_period(filter_sectors(signals, sectors), pp, "_period")
    ranks = rank_movement(signals, period, sectors, "composite_score").select(
        "ticker", "rank", "previous_rank", "rank_change"
    )
    out = rows.join(ranks, "ticker", "left").withColumn("momentum_status", momentum_status())
    if eligibility == "eligible":
        out = out.where(F.col("is_research_signal_eligible"))
    elif eligibility == "ineligible":
        out = out.where(~F.col("is_research_signal_eligible"))
    needle = (search or "").strip().upper()
    if needle:
        out = out.where(F.instr(F.col("ticker"), F.lit(needle)) > 0)
    return out.select(*SCREENER_COLUMNS).orderBy(F.col("composite_score").desc_nulls_last(), F.col("ticker"))


def _positions(df: DataFrame, order: Sequence[F.Column], k: int) -> DataFrame:
    """First k rows in `order` (a distributed top-k), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_signals(signals: DataFrame, period=None, sectors: Sequence[str] | None = None, k: int = 8) -> DataFrame:
    """The k best research-eligible members of a period by composite score."""
    rows = at_period(filter_sectors(signals, sectors), period_frame(signals, period))
    order = [F.col("composite_score").desc(), F.col("ticker").asc()]
    return _positions(rows.where(F.col("is_research_signal_eligible")), order, k).select(
        "position", "ticker", "sector_label", "composite_score"
    )


def default_peers(
    signals: DataFrame, ticker: str | None = None, period=None, sectors: Sequence[str] | None = None, k: int = 3
) -> DataFrame:
    """The chosen ticker first (by default the first ticker of the period), then the best other
    members of the period by composite score."""
    rows = at_period(filter_sectors(signals, sectors), period_frame(signals, period))
    cands = rows.groupBy("ticker").agg(F.max("composite_score").alias("_c"))
    if ticker is None:
        focus = cands.agg(F.min("ticker").alias("_focus"))
    else:
        focus = signals.sparkSession.range(1).select(F.lit(ticker).alias("_focus"))
    others = cands.crossJoin(F.broadcast(focus)).where(F.col("ticker") != F.col("_focus"))
    limit = cands.agg(F.least(F.count(F.lit(1)), F.lit(k)).alias("_k"))
    chosen = focus.select(F.col("_focus").alias("ticker"), F.lit(1).alias("position"))
    order = [F.col("_c").desc_nulls_last(), F.col("ticker").asc()]
    rest = _positions(others, order, max(k - 1, 0)).select("ticker", (F.col("position") + 1).alias("position"))
    out = chosen.unionByName(rest).crossJoin(F.broadcast(limit)).where(F.col("position") <= F.col("_k"))
    return out.select(F.col("position").cast("int"), "ticker")


def paired_scores(signals: DataFrame, period=None, x: str = "value_score", y: str = "growth_score") -> DataFrame:
    """Rows of a period having both chosen pillar scores, with paired and total counts."""
    if x == y or x not in PILLAR_SCORES or y not in PILLAR_SCORES:
        raise ValueError("x and y must be two different pillar score columns")
    rows = at_period(with_sector_label(signals), period_frame(signals, period))
    ok = F.col(x).isNotNull() & ~F.isnan(x) & F.col(y).isNotNull() & ~F.isnan(y)
    total = rows.agg(F.count(F.lit(1)).cast("bigint").alias("total_count"))
    pairs = rows.where(ok)
    paired = pairs.agg(F.count(F.lit(1)).cast("bigint").alias("paired_count"))
    return pairs.crossJoin(paired).crossJoin(total).select(
        "ticker", "sector_label", F.col(x).alias("x_value"), F.col(y).alias("y_value"), "paired_count", "total_count"
    )


def signal_history_window(
    signals: DataFrame, period=None, last_n: int | None = 12, sectors: Sequence[str] | None = None
) -> DataFrame:
    """Signals of the last 12, 24 or all (None) periods up to `period`, for one selection."""
    if last_n not in (12, 24, None):
        raise ValueError("last_n must be 12, 24 or None (all)")
    p = period_frame(signals, period)
    dates = signals.select(D).distinct().join(F.broadcast(p), F.col(D) <= F.col("_period")).select(D)
    if last_n is not None:
        w = Window.orderBy(F.col(D).desc())
        dates = dates.withColumn("_i", F.row_number().over(w)).where(F.col("_i") <= last_n).select(D)
    rows = filter_sectors(signals, sectors).join(F.broadcast(dates), D)
    return rows.select(D, "ticker", "sector_label", "composite_score", "is_research_signal_eligible")


def _compared(signals: DataFrame, tickers: Sequence[str] | DataFrame | None, period) -> DataFrame:
    """(position, ticker) of the members to compare."""
    if tickers is None:
        return default_peers(signals, None, period, None, 4)
    if isinstance(tickers, DataFrame):
        return tickers.select("position", "ticker")
    if not 2 <= len(tickers) <= 4 or len(set(tickers)) != len(tickers):
        raise ValueError("compare two to four distinct tickers")
    return signals.sparkSession.createDataFrame([(i + 1, t) for i, t in enumerate(tickers)], "position int, ticker string")


def compare_entities(signals: DataFrame, tickers: Sequence[str] | DataFrame | None = None, period=None) -> DataFrame:
    """Side-by-side scores of two to four tickers in one period, in the requested order.

    `tickers` is an ordered list, or a (position, ticker) frame such as default_peers gives; by
    default the period's default peer set of four is compared.
    """
    rows = at_period(signals, period_frame(signals, period))
    return (
        F.broadcast(_compared(signals, tickers, period))
        .join(rows, "ticker", "inner")
        .select("position", "ticker", *SCORES, "available_pillar_count", "is_research_signal_eligible")
        .orderBy("position")
    )


def comparison_history(signals: DataFrame, tickers: Sequence[str] | DataFrame | None = None, period=None) -> DataFrame:
    """Scores of the tickers that `compare_entities` compares, on every period up to this one."""
    until = signals.join(F.broadcast(period_frame(signals, period)), F.col(D) <= F.col("_period"))
    return (
        until.join(F.broadcast(_compared(signals, tickers, period)), "ticker")
        .select(D, "position", "ticker", *SCORES)
        .orderBy(D, "position")
    )


def approx_composite_quantiles(composite: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of finite composite scores per date (exact count)."""
    c = composite.select(D, finite_or_null(F.col("composite_score")).alias("c")).where(F.col("c").isNotNull())
    q = F.percentile_approx("c", [0.25, 0.5, 0.75], accuracy)
    return c.groupBy(D).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        D, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75")
    )


def holding_periods(adjusted: DataFrame, calendar: DataFrame, horizons: Sequence[int] = (1,)) -> DataFrame:
    """Per rebalance date D and horizon: in at the session after D, out at the session after the rebalance date that comes
    so many steps later. A day that does not exist yet is NULL.

    Rebalance dates are sessions themselves, so the session after one is found by its date. Sessions
    are one row a day (small).
    """
    sessions = adjusted.select(F.col("trade_date").alias("_s")).distinct()
    after = sessions.withColumn("_after", F.lead("_s").over(Window.orderBy("_s")))
    ends = {f"_end{h}": F.lead(D, h).over(Window.orderBy(D)) for h in horizons}
    steps = F.explode(F.array(*(F.struct(F.lit(h).alias("horizon_months"), F.col(f"_end{h}").alias("_end")) for h in horizons)))
    cal = calendar.select(D).withColumns(ends).select(D, steps.alias("_h")).select(D, "_h.*")
    entry = after.select(F.col("_s").alias(D), F.col("_after").alias("entry_date"))
    exit_ = after.select(F.col("_s").alias("_end"), F.col("_after").alias("exit_date"))
    return cal.join(entry, D, "left").join(exit_, "_end", "left").drop("_end")


def forward_returns(signals: DataFrame, adjusted: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return of each signal over its holding period up to the next rebalance. Prices join by (ticker, day)."""
    px = adjusted.select("ticker", "trade_date", "adjusted_close_price")
    s = signals.select(D, "ticker").join(F.broadcast(holding_periods(adjusted, calendar)), D, "left")
    s = s.join(
        px.select("ticker", F.col("trade_date").alias("entry_date"), F.col("adjusted_close_price").alias("_in")),
        ["ticker", "entry_date"], "left",
    ).join(
        px.select("ticker", F.col("trade_date").alias("exit_date"), F.col("adjusted_close_price").alias("_out")),
        ["ticker", "exit_date"], "left",
    )
    status = (
        F.when(F.col("exit_date").isNull(), "pending")
        .when(F.col("_in").isNull(), "missing_entry_price")
        .when(F.col("_out").isNull(), "missing_exit_price")
        .otherwise("complete")
    )
    return s.select(
        D, "ticker", "entry_date", "exit_date",
        F.when(status == "complete", F.try_divide("_out", "_in") - 1).alias("forward_return"),
        status.alias("status"),
    )


def _complete_eligible(signals: DataFrame, returns: DataFrame) -> DataFrame:
    s = signals.where(F.col("is_research_signal_eligible")).select(D, "ticker", "composite_score")
    r = returns.where(F.col("status") == "complete").select(D, "ticker", "forward_return")
    return s.join(r, [D, "ticker"], "inner")


def quintile_returns(signals: DataFrame, returns: DataFrame) -> DataFrame:
    """Mean next-period return per composite quintile and date, with the top-minus-bottom spread."""
    rows = _complete_eligible(signals, returns)
    w = Window.partitionBy(D).orderBy(F.col("composite_score").asc(), F.col("ticker").asc())
    n = F.count(F.lit(1)).over(Window.partitionBy(D))
    q = rows.withColumn("_n", n).where(F.col("_n") >= 5).withColumn("quintile", F.ntile(5).over(w))
    agg = q.groupBy(D, "quintile").agg(
        F.count(F.lit(1)).cast("bigint").alias("members"), F.avg("forward_return").alias("mean_return")
    )
    spread = agg.groupBy(D).agg(
        (F.max(F.when(F.col("quintile") == 5, F.col("mean_return")))
         - F.max(F.when(F.col("quintile") == 1, F.col("mean_return")))).alias("top_minus_bottom")
    )
    return agg.join(spread, D).select(D, F.col("quintile").cast("int"), "members", "mean_return", "top_minus_bottom")


def rank_ic(signals: DataFrame, returns: DataFrame) -> DataFrame:
    """Spearman correlation between composite score and next-period return per date."""
    rows = _complete_eligible(signals, returns)
    return rank_correlation(rows, "composite_score", "forward_return", [D]).select(D, "n", F.col("rho").alias("ic"))


def export_csv(df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Write a report as one CSV with a header into a new folder: ISO dates, NULL as empty, zero kept."""
    out = df.orderBy(*order) if order else df
    (
        out.coalesce(1)
        .write
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss")
        .csv(path)
    )


def screener_export(screen: DataFrame) -> DataFrame:
    """The screener columns fit for export: no raw price column is ever written."""
    return screen.select([c for c in screen.columns if "price" not in c])


def compare_to_baseline(summary: DataFrame, baseline: DataFrame) -> DataFrame:
    """An audit period summary beside an earlier build's composite and value counts.

    A date that the baseline lacks has NULL counts; one that it holds without scores has 0.
    """
    before = baseline.groupBy(D).agg(
        F.count("composite_score").alias("before_composite_count"), F.count("value_score").alias("before_value_count")
    )
    return summary.join(before, D, "left")


def compare_scores(scores: DataFrame, others: DataFrame, prefix: str) -> DataFrame:
    """The scores of one build beside those of another, whose columns get a prefix, and `is_changed`.

    A row is changed if a pillar score is NULL in only one of the builds or differs by more than a billionth.
    """
    beside = others.select(D, "ticker", *(F.col(s).alias(prefix + s) for s in SCORES))
    same = [F.coalesce(F.abs(F.col(s) - F.col(prefix + s)) <= 1e-9, F.col(s).isNull() & F.col(prefix + s).isNull()) for s in PILLAR_SCORES]
    changed = ~(same[0] & same[1] & same[2] & same[3])
    return scores.join(beside, [D, "ticker"], "left").withColumn("is_changed", changed)


def score_matrix(signals: DataFrame, period=None, sectors: Sequence[str] | None = None) -> DataFrame:
    """Coverage by period and medians by sector as two matrices with one column per score.

    Every period keeps its row; where the chosen sectors have no members then, its cells are NULL.
    """
    chosen = filter_sectors(signals, sectors)
    finite = {c: finite_or_null(F.col(c)) for c in SCORES}
    counts = [F.count(v).alias(f"{c}_count") for c, v in finite.items()]
    members = F.count(F.lit(1))
    coverage = chosen.groupBy(D).agg(members.alias("universe_count"), *((100.0 * F.count(v) / members).alias(c) for c, v in finite.items()), *counts)
    coverage = signals.select(D).distinct().join(coverage, D, "left").withColumn("row_label", F.date_format(D, "yyyy-MM-dd"))
    medians = at_period(chosen, period_frame(signals, period)).groupBy(F.col("sector_label").alias("row_label")).agg(
        members.alias("universe_count"), *(F.median(v).alias(c) for c, v in finite.items()), *counts
    )
    columns = ["row_label", "universe_count", *SCORES, *(f"{c}_count" for c in SCORES)]
    return coverage.select(F.lit("coverage").alias("matrix"), *columns).unionByName(medians.select(F.lit("median").alias("matrix"), *columns))


def entity_profile(signals: DataFrame, annual_limit: int, shares_limit: int, quarter_limit: int, ticker: str | None = None, period=None, sectors: Sequence[str] | None = None) -> DataFrame:
    """One member's composite rank among its scored peers, and a row per input with its status, age and limit.

    `signals` carry their momentum status. The default member is the first of the selection by ticker.
    """
    peers = filter_sectors(at_period(signals, period_frame(signals, period)), sectors)
    by_score = Window.partitionBy(D).orderBy(F.desc_nulls_last("composite_score"))
    ranked = peers.withColumns({
        "composite_rank": F.when(F.col("composite_score").isNotNull(), F.rank().over(by_score)),
        "scored_count": F.count("composite_score").over(Window.partitionBy(D)),
        "_first": F.min("ticker").over(Window.partitionBy(D)),
    })
    inputs = [
        ("fcf", "fcf_status", "fcf_age_days", annual_limit), ("sbc", "sbc_status", "sbc_age_days", annual_limit),
        ("growth", "growth_status", "growth_age_days", annual_limit), ("shares", None, "shares_age_days", shares_limit),
        ("quality", "quality_status", "quarter_age_days", quarter_limit), ("momentum", "momentum_status", None, None),
    ]
    rows = F.array(*(
        F.struct(
            F.lit(name).alias("input"), (F.col(status) if status else F.lit(None)).cast("string").alias("status"),
            (F.col(age) if age else F.lit(None)).cast("bigint").alias("age_days"), F.lit(limit).cast("int").alias("limit_days"),
        )
        for name, status, age, limit in inputs
    ))
    member = ranked.where(F.col("ticker") == (F.lit(ticker) if ticker else F.col("_first")))
    return member.select(D, "ticker", "composite_score", "composite_rank", "scored_count", F.explode(rows).alias("_i")).select(
        D, "ticker", "composite_score", "composite_rank", "scored_count", "_i.*"
    )
