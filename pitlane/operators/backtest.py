"""Backtests of the audited signals: equal-weight portfolios with trading cost, their performance, and how long each
score stays informative.

Portfolios hold one index's members, and there is one period a month: both bounds do not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.analytics import PILLAR_SCORES, SCORES, D, holding_periods, rank_correlation
from pitlane.operators.prices import bars_on

LEAST_HOLDINGS = 5


def _period_closes(adjusted: DataFrame, periods: DataFrame) -> DataFrame:
    """Per ticker and holding period, its first and last close and their days.

    Each period's days travel to the bars, so a bar meets only the one or two periods that it lies in.
    """
    days = periods.where("entry_date is not null").select(
        D, "entry_date", "exit_date", F.explode(F.sequence("entry_date", F.coalesce("exit_date", "entry_date"))).alias("trade_date")
    )
    close = F.col("adjusted_close_price")
    return adjusted.where(close.isNotNull()).join(F.broadcast(days), "trade_date").groupBy("ticker", D, "entry_date", "exit_date").agg(
        F.min("trade_date").alias("first_day"), F.min_by(close, "trade_date").alias("first_close"),
        F.max("trade_date").alias("last_day"), F.max_by(close, "trade_date").alias("last_close"),
    )


def portfolio_holdings(signals: DataFrame, adjusted: DataFrame, calendar: DataFrame) -> DataFrame:
    """What each portfolio holds from each rebalance date on: quintiles of the composite, Q1 the lowest, and ALL.

    Holds research-eligible members with a price on the entry day. A member without a close on the exit day is sold at
    its last one (`is_stale`). Dates with fewer than five such members hold nothing.
    """
    closes = _period_closes(adjusted, holding_periods(adjusted, calendar)).where("first_day = entry_date and first_close > 0")
    eligible = signals.where("is_research_signal_eligible").select(D, "ticker", F.col("composite_score").alias("score"))
    held = eligible.join(closes, [D, "ticker"]).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(D)))
    by_score = Window.partitionBy(D).orderBy("score", "ticker")
    has_exit = F.col("exit_date").isNotNull()
    return (
        held.where(F.col("_n") >= LEAST_HOLDINGS)
        .withColumn("_quintile", F.concat(F.lit("Q"), F.ntile(5).over(by_score)))
        .withColumn("portfolio", F.explode(F.array("_quintile", F.lit("ALL"))))
        .select(
            D, "portfolio", "ticker", "score", (1 / F.count(F.lit(1)).over(Window.partitionBy(D, "portfolio"))).alias("weight"),
            "entry_date", "exit_date",
            F.when(has_exit, F.col("last_close") / F.col("first_close") - 1).alias("holding_return"),
            F.when(has_exit, F.col("last_day") < F.col("exit_date")).alias("is_stale"),
        )
    )


def portfolio_periods(holdings: DataFrame, calendar: DataFrame, cost_bps: float = 10.0) -> DataFrame:
    """Return, turnover and return after trading cost of each portfolio and rebalance date.

    Trades lead from the weights that the previous date's holdings have grown to (none if it held nothing of value) to
    the new ones. Old and new weights meet in one aggregation. Returns are NULL until the exit day exists.
    """
    following = calendar.select(D, F.lead(D).over(Window.orderBy(D)).alias("_next"))
    grown = F.col("weight") * (1 + F.col("holding_return"))
    old_weight = F.try_divide(grown, F.sum(grown).over(Window.partitionBy(D, "portfolio")))
    old = holdings.withColumn("old_weight", old_weight).join(F.broadcast(following), D).select(
        F.col("_next").alias(D), "portfolio", "ticker", "old_weight"
    )
    tickers = holdings.unionByName(old, allowMissingColumns=True).groupBy(D, "portfolio", "ticker").agg(
        F.max("entry_date").alias("entry_date"), F.max("exit_date").alias("exit_date"), F.max("weight").alias("weight"),
        F.max("old_weight").alias("old_weight"), F.max("holding_return").alias("holding_return"), F.max("is_stale").alias("is_stale"),
    )
    traded = F.abs(F.coalesce("weight", F.lit(0.0)) - F.coalesce("old_weight", F.lit(0.0)))
    periods = tickers.groupBy(D, "portfolio").agg(
        F.max("entry_date").alias("entry_date"), F.max("exit_date").alias("exit_date"),
        F.count("weight").cast("bigint").alias("positions"), F.sum(F.col("is_stale").cast("bigint")).alias("stale_exits"),
        F.avg("holding_return").alias("gross_return"), F.sum(traded).alias("traded_weight"),
    )
    return periods.where("positions > 0").select(
        D, "portfolio", "entry_date", "exit_date", "positions", "stale_exits", "gross_return", "traded_weight",
        (F.col("traded_weight") / 2).alias("one_way_turnover"),
        (F.col("gross_return") - F.col("traded_weight") * cost_bps / 10000).alias("net_return"),
    )


def portfolio_performance(periods: DataFrame) -> DataFrame:
    """Compounded and annualised return, volatility, Sharpe ratio, worst drawdown and mean turnover per portfolio.

    Takes monthly rows with a net return, in date order; missing months are not filled. Drawdowns count from the start.
    """
    def grow(state, period):
        equity = state["equity"] * (1 + period["net_return"])
        peak = F.greatest(state["peak"], equity)
        return F.struct(equity.alias("equity"), peak.alias("peak"), F.least(state["drawdown"], equity / peak - 1).alias("drawdown"))

    start = F.struct(F.lit(1.0).alias("equity"), F.lit(1.0).alias("peak"), F.lit(0.0).alias("drawdown"))
    curve = F.aggregate(F.sort_array(F.collect_list(F.struct(D, "net_return"))), start, grow)
    equity, volatility = F.col("_curve.equity"), F.col("volatility")
    return (
        periods.where("net_return is not null").groupBy("portfolio")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("periods"), curve.alias("_curve"), F.avg("net_return").alias("_mean"),
            (F.stddev_samp("net_return") * 12**0.5).alias("volatility"), F.avg("one_way_turnover").alias("mean_turnover"),
        )
        .select(
            "portfolio", "periods", (equity - 1).alias("total_return"),
            F.when(equity >= 0, F.pow(equity, 12 / F.col("periods")) - 1).alias("annualized_return"),
            "volatility", F.when(volatility >= 1e-9, 12 * F.col("_mean") / volatility).alias("sharpe"),
            F.col("_curve.drawdown").alias("max_drawdown"), "mean_turnover",
        )
    )


def _held_scores(signals: DataFrame, adjusted: DataFrame, periods: DataFrame) -> DataFrame:
    """Eligible members with their scores and return (`holding_return`) over each holding period.

    Members without a close on the entry or exit day are left out.
    """
    # An exit day is the entry day of a later rebalance, so these days hold every price needed.
    closes = bars_on(adjusted, periods.select(F.col("entry_date").alias(D))).select("ticker", "trade_date", "adjusted_close_price")
    entry = closes.toDF("ticker", "entry_date", "_in").where("_in != 0")
    exit_ = closes.toDF("ticker", "exit_date", "_out")
    return (
        signals.where("is_research_signal_eligible").join(F.broadcast(periods), D)
        .join(entry, ["ticker", "entry_date"]).join(exit_, ["ticker", "exit_date"])
        .select(D, "ticker", "horizon_months", "exit_date", *SCORES, (F.col("_out") / F.col("_in") - 1).alias("holding_return"))
    )


def _by_score(rows: DataFrame, scores: Sequence[str] = SCORES) -> DataFrame:
    """One row per score: its name as `score` and its `value`."""
    kept = [c for c in rows.columns if c not in SCORES]
    return rows.select(*kept, F.explode(F.array(*(F.struct(F.lit(s).alias("score"), F.col(s).alias("value")) for s in scores))).alias("_s")).select(*kept, "_s.*")


def factor_ic_decay(
    signals: DataFrame, adjusted: DataFrame, calendar: DataFrame, horizons: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Mean rank correlation of each score with the returns over the next months, its spread over dates, and their ratio.

    Members without a close on the entry or exit day are left out. Every score and horizon has a row, also
    without any date to judge by.
    """
    rows = _by_score(_held_scores(signals, adjusted, holding_periods(adjusted, calendar, horizons)))
    found = rank_correlation(rows, "value", "holding_return", ["score", "horizon_months", D]).groupBy("score", "horizon_months").agg(
        F.count("rho").alias("periods"), F.avg("rho").alias("mean_ic"), F.stddev_samp("rho").alias("ic_std")
    )
    every = signals.sparkSession.createDataFrame([(s, h) for s in SCORES for h in horizons], "score string, horizon_months int")
    return every.join(found, ["score", "horizon_months"], "left").select(
        "score", "horizon_months", F.coalesce("periods", F.lit(0)).cast("bigint").alias("periods"), "mean_ic", "ic_std",
        F.when(F.col("ic_std") >= 1e-9, F.col("mean_ic") / F.col("ic_std")).alias("ic_ir"),
    )


def walk_forward_weights(signals: DataFrame, adjusted: DataFrame, calendar: DataFrame, min_periods: int = 12) -> DataFrame:
    """Pillar weights per rebalance date from past rank correlations only, and how both weightings then ranked returns.

    A pillar weighs as much as its mean correlation over all holding periods that had ended by the date, or nothing if that is
    negative. Weights are equal as long as a pillar has fewer than `min_periods` of them, or if no pillar had success.
    """
    periods = holding_periods(adjusted, calendar)
    held = _held_scores(signals, adjusted, periods)
    # One row per month and score: the tables of dates joined below do not grow with the members.
    success = rank_correlation(_by_score(held), "value", "holding_return", ["score", D]).where("rho is not null")
    past = success.join(F.broadcast(periods.select(D, "exit_date")), D).select("score", "exit_date", "rho")
    dates = signals.select(D).distinct()
    strengths, counts = [], []
    for score in PILLAR_SCORES:
        own = F.when(F.col("score") == score, F.col("rho"))
        strengths.append(F.greatest(F.coalesce(F.avg(own), F.lit(0.0)), F.lit(0.0)).alias(f"_{score}"))
        counts.append(F.count(own))
    known = dates.join(F.broadcast(past), F.col("exit_date") <= F.col(D), "left").groupBy(D).agg(*strengths, F.least(*counts).alias("history_periods"))
    total = sum(F.col(f"_{s}") for s in PILLAR_SCORES)
    learned = (F.col("history_periods") >= min_periods) & (total >= 1e-9)
    names = {s: s.replace("_score", "_weight") for s in PILLAR_SCORES}
    weights = known.select(D, "history_periods", *(F.when(learned, F.col(f"_{s}") / total).otherwise(F.lit(0.25)).alias(w) for s, w in names.items()))
    weighted = held.join(F.broadcast(weights), D).withColumn("value", sum(F.col(w) * F.col(s) for s, w in names.items()))
    weighted_ic = rank_correlation(weighted, "value", "holding_return", [D]).select(D, F.col("rho").alias("weighted_ic"))
    equal_ic = success.where("score = 'composite_score'").select(D, F.col("rho").alias("equal_ic"))
    return weights.join(weighted_ic, D, "left").join(equal_ic, D, "left").select(
        D, *names.values(), F.col("history_periods").cast("bigint").alias("history_periods"), "weighted_ic", "equal_ic"
    )


def benchmark_comparison(periods: DataFrame, benchmark: str = "ALL") -> DataFrame:
    """Active return, tracking error, information ratio, beta and alpha of each quintile against all members together.

    Portfolios count after trading cost, the benchmark before it, as for an index. Values are annualised from monthly periods.
    """
    market = periods.where(F.col("portfolio") == benchmark).select(D, F.col("gross_return").alias("_market"))
    rows = periods.where((F.col("portfolio") != benchmark) & F.col("net_return").isNotNull()).join(market, D)
    active = F.col("net_return") - F.col("_market")
    moved = F.stddev_samp("_market") >= 1e-9
    beta = F.when(moved, F.covar_samp("net_return", "_market") / F.var_samp("_market"))
    return rows.groupBy("portfolio").agg(
        F.count(F.lit(1)).cast("bigint").alias("periods"), (12 * F.avg(active)).alias("active_return"),
        (F.stddev_samp(active) * 12**0.5).alias("tracking_error"), beta.alias("beta"), F.avg("net_return").alias("_own"), F.avg("_market").alias("_mean"),
    ).select(
        "portfolio", "periods", "active_return", "tracking_error",
        F.when(F.col("tracking_error") >= 1e-9, F.col("active_return") / F.col("tracking_error")).alias("information_ratio"),
        "beta", (12 * (F.col("_own") - F.col("beta") * F.col("_mean"))).alias("alpha"),
    )


def score_spreads(signals: DataFrame, returns: DataFrame) -> DataFrame:
    """Per score and rebalance date, the mean next return of the highest fifth of members less that of the lowest."""
    complete = returns.where("status = 'complete'").select(D, "ticker", "forward_return")
    rows = _by_score(signals.where("is_research_signal_eligible").select(D, "ticker", *SCORES).join(complete, [D, "ticker"]))
    group = Window.partitionBy("score", D)
    fifths = rows.withColumns({"_n": F.count(F.lit(1)).over(group), "_fifth": F.ntile(5).over(group.orderBy("value", "ticker"))}).where(F.col("_n") >= LEAST_HOLDINGS)
    mean = lambda fifth: F.avg(F.when(F.col("_fifth") == fifth, F.col("forward_return")))
    return fifths.groupBy("score", D).agg((mean(5) - mean(1)).alias("spread")).where("spread is not null")


def bootstrap_spread(spreads: DataFrame, resamples: int = 10000, seed: int = 7, block: int = 3, least_periods: int = 12) -> DataFrame:
    """Mean spread of each score with the range in which 95 % of the means of resampled histories lie.

    A resample joins blocks of consecutive dates, which keeps the dependence between neighbours; the first date follows the last. Its
    random starts come from the seed and its number, so resamples are spread over tasks and runs agree. Without 12 dates there is no range.
    """
    history = F.transform(F.array_sort(F.collect_list(F.struct(D, "spread"))), lambda x: x["spread"])
    scores = spreads.sparkSession.createDataFrame([(s,) for s in SCORES], "score string")
    known = scores.join(spreads.groupBy("score").agg(history.alias("_spreads")), "score", "left")
    known = known.withColumn("_spreads", F.coalesce("_spreads", F.array().cast("array<double>"))).withColumn("periods", F.size("_spreads").cast("bigint"))
    mean = lambda values: F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, x: total + x), F.col("periods"))  # in order, so that runs agree

    start = lambda draw: F.pmod(F.xxhash64(F.lit(seed), F.col("_resample"), draw), F.col("periods"))
    blocks = F.sequence(F.lit(0), F.ceil(F.col("periods") / block).cast("int") - 1)
    places = F.flatten(F.transform(blocks, lambda draw: F.transform(F.sequence(F.lit(0), F.lit(block - 1)), lambda step: (start(draw) + step) % F.col("periods"))))
    drawn = F.transform(F.slice(places, 1, F.col("periods").cast("int")), lambda place: F.element_at("_spreads", (place + 1).cast("int")))
    numbers = spreads.sparkSession.range(resamples).withColumnRenamed("id", "_resample")
    means = numbers.join(F.broadcast(known.where(F.col("periods") >= least_periods))).select(
        "score", mean(drawn).alias("_mean")
    )
    ranges = means.groupBy("score").agg(F.percentile("_mean", F.lit(0.025)).alias("low"), F.percentile("_mean", F.lit(0.975)).alias("high"))
    return known.join(ranges, "score", "left").select("score", "periods", mean("_spreads").alias("mean_spread"), "low", "high")
