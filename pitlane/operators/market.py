"""The equal-weight index of the members: its daily return, what each member adds to it, and how members move with it.

Sessions are the days with a price of any ticker. There is one row a day for the index, a bound that does not grow with the
number of tickers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.universe import covered_windows
from pitlane.policy import DEFAULT_POLICY, Policy

BETA_SESSIONS = 60


def daily_returns(adjusted: DataFrame) -> DataFrame:
    """Return of each ticker over the session before: ``ticker``, ``trade_date``, ``previous_date``, ``daily_return``.

    Only where it has a finite close above 0 on both days, so a gap gives no return.
    """
    days = adjusted.select("trade_date").distinct()
    days = days.withColumn("previous_date", F.lag("trade_date").over(Window.orderBy("trade_date")))
    close = F.col("adjusted_close_price")
    usable = adjusted.where((close > 0) & (close < float("inf"))).select("ticker", "trade_date", close.alias("_close"))
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    before = {"_last_date": F.lag("trade_date").over(by_date), "_last_close": F.lag("_close").over(by_date)}
    return usable.withColumns(before).join(F.broadcast(days), "trade_date").where("_last_date = previous_date").select(
        "ticker", "trade_date", "previous_date", (F.col("_close") / F.col("_last_close") - 1).alias("daily_return")
    )


def members_on(days: DataFrame, timeline: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct (trade_date, ticker) of the index members on each day."""
    sessions = days.select(F.col("trade_date").alias("rebalance_date")).distinct()
    return covered_windows(sessions, timeline, policy).select(F.col("rebalance_date").alias("trade_date"), "ticker").distinct()


def index_holdings(returns: DataFrame, members: DataFrame) -> DataFrame:
    """What the index holds on each session: members of the session before that have a return, at equal weight.

    Columns: ``trade_date``, ``ticker``, ``weight``, ``daily_return`` and ``weighted_return``, their product.
    """
    held = returns.join(members.withColumnRenamed("trade_date", "previous_date"), ["previous_date", "ticker"]).drop("previous_date")
    counts = held.groupBy("trade_date").agg((1 / F.count(F.lit(1))).alias("weight"))
    return held.join(F.broadcast(counts), "trade_date").select(
        "trade_date", "ticker", "weight", "daily_return", (F.col("weight") * F.col("daily_return")).alias("weighted_return")
    )


def index_returns(holdings: DataFrame) -> DataFrame:
    """One row a session that holds anything: ``trade_date`` and ``index_return``."""
    return holdings.groupBy("trade_date").agg(F.sum("weighted_return").alias("index_return"))


def _compounded(over: Window) -> Column:
    return F.coalesce(F.product(1 + F.col("index_return")).over(over), F.lit(1.0))


def index_contribution(holdings: DataFrame) -> DataFrame:
    """Each member's part in the monthly index return; the parts of a month add up to it.

    A day's weighted return counts as much as the index has grown since the start of the month, which is what makes daily
    parts add up to a compounded return.
    """
    month = F.trunc("trade_date", "month").alias("month")
    by_day = Window.partitionBy("month").orderBy("trade_date")
    days = index_returns(holdings).select("*", month).select(
        "trade_date", "month",
        _compounded(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("level"),
        (_compounded(Window.partitionBy("month")) - 1).alias("month_return"),
    )
    return holdings.join(F.broadcast(days), "trade_date").groupBy("month", "ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.sum(F.col("level") * F.col("weighted_return")).alias("contribution"), F.first("month_return").alias("month_return"),
    )


def rolling_beta(returns: DataFrame, members: DataFrame, index: DataFrame, sessions: int = BETA_SESSIONS) -> DataFrame:
    """Beta and correlation of each member with the index over its latest daily returns, one row per session and member.

    A ticker's returns from before its membership count, and gaps aren't filled. Both values are NULL on a session without a return, with too
    few returns so far, or where the index did not move; the correlation also where the member did not.
    """
    # A ticker's returns are cut into blocks of `sessions`. The latest returns are the block so far and the end of the one before,
    # so each return is counted twice, and not once for every frame that holds it.
    pairs = returns.join(F.broadcast(index), "trade_date").select(
        "trade_date", "ticker", F.col("daily_return").alias("_x"), F.col("index_return").alias("_y"),
        (F.row_number().over(Window.partitionBy("ticker").orderBy("trade_date")) - 1).alias("_i"),
    ).withColumn("_block", F.floor(F.col("_i") / sessions))
    block = Window.partitionBy("ticker", "_block").rowsBetween(Window.unboundedPreceding, 0)
    moments = {"n": F.count(F.lit(1)), "x": F.avg("_x"), "y": F.avg("_y"), "xx": F.var_pop("_x"), "yy": F.var_pop("_y"), "xy": F.covar_pop("_x", "_y")}
    pairs = pairs.withColumns({f"_end_{name}": c.over(block.orderBy(F.desc("_i"))) for name, c in moments.items()})
    before = Window.partitionBy("ticker").orderBy("_block", "_i")
    pairs = pairs.select(
        "trade_date", "ticker", "_i", *(c.over(block.orderBy("_i")).alias(f"_{name}") for name, c in moments.items()),
        *(F.lag(f"_end_{name}", sessions - 1).over(before).alias(f"_end_{name}") for name in moments),
    )

    def together(a: str, b: str) -> Column:
        """Sample covariance of the latest returns."""
        n, rest = F.col("_n"), F.col("_end_n")
        both = n * F.col(f"_{a}{b}") + rest * F.col(f"_end_{a}{b}")
        apart = n * rest / sessions * (F.col(f"_{a}") - F.col(f"_end_{a}")) * (F.col(f"_{b}") - F.col(f"_end_{b}"))
        return F.when(n == sessions, n * F.col(f"_{a}{b}")).otherwise(both + apart) / max(1, sessions - 1)

    pairs = pairs.select("trade_date", "ticker", "_i", together("x", "x").alias("_own"), together("y", "y").alias("_market"), together("x", "y").alias("_both"))
    spread, market_spread = F.sqrt("_own"), F.sqrt("_market")
    moved = (F.col("_i") >= sessions - 1) & (market_spread >= 1e-6)
    pairs = pairs.select(
        "trade_date", "ticker",
        F.when(moved, F.col("_both") / F.col("_market")).alias("beta"),
        F.when(moved & (spread >= 1e-6), F.col("_both") / (spread * market_spread)).alias("correlation"),
    )
    return members.join(pairs, ["trade_date", "ticker"], "left").select("trade_date", "ticker", "beta", "correlation")


def income_surprises(first_reported: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Quarterly net incomes that differ from those a year before: ``cik``, ``available_date`` and ``direction`` (up or down).

    Each issuer and quarter counts once, by its earliest report. The year-ago quarter must have been known by then.
    """
    quarters = (
        first_reported.where((F.col("metric_tag") == "NetIncomeLoss") & (F.col("unit_of_measure") == "USD"))
        .where(F.col("period_duration_days").between(policy.quarter_min_days, policy.quarter_max_days) & F.col("available_date").isNotNull())
        .groupBy("cik", "period_end_date")
        .agg(F.min_by(F.struct("available_date", "metric_value"), F.struct("available_date", -F.unix_date("period_start_date"))).alias("_q"))
        .select("cik", "period_end_date", "_q.*")
    )
    prior = quarters.select("cik", F.col("period_end_date").alias("_end"), F.col("available_date").alias("_known"), F.col("metric_value").alias("_value"))
    gap = F.datediff("period_end_date", "_end").between(policy.prior_quarter_min_days, policy.prior_quarter_max_days)
    pairs = quarters.join(prior, "cik").where(gap & (F.col("_known") <= F.col("available_date")))
    latest = pairs.groupBy("cik", "period_end_date", "available_date", "metric_value").agg(F.max_by("_value", "_end").alias("_value"))
    change = F.col("metric_value") - F.col("_value")
    return latest.where(change != 0).select("cik", "available_date", F.when(change > 0, "up").otherwise("down").alias("direction"))


def filing_drift(
    events: DataFrame, returns: DataFrame, index: DataFrame, adjusted: DataFrame, timeline: DataFrame, policy: Policy = DEFAULT_POLICY, days: int = 60
) -> DataFrame:
    """Mean return against the index on the sessions after results became known, by their direction.

    Day 0 is the first session on or after the day from which the results were usable. An issuer's event counts for each
    of its tickers that is in the index on day 0, also after it has left.
    """
    number = F.row_number().over(Window.orderBy("trade_date"))
    sessions = adjusted.select("trade_date").distinct().withColumn("_session", number)
    opened = sessions.select(
        "_session", F.col("trade_date").alias("rebalance_date"), F.coalesce(F.lag("trade_date").over(Window.orderBy("trade_date")), F.date_sub("trade_date", 1)).alias("_before")
    ).withColumn("available_date", F.explode(F.sequence(F.date_add("_before", 1), "rebalance_date")))
    order = Window.partitionBy("rebalance_date", "ticker").orderBy(F.desc("valid_from"), F.desc_nulls_first("valid_to"), F.asc_nulls_last("cik"))
    on_day = events.join(F.broadcast(opened.drop("_before")), "available_date")
    members = covered_windows(on_day.select("rebalance_date").distinct(), timeline, policy).withColumn("_row", F.row_number().over(order)).where("_row = 1")
    held = on_day.join(members.select("rebalance_date", "ticker", "cik"), ["rebalance_date", "cik"])
    moves = returns.join(F.broadcast(index), "trade_date").join(F.broadcast(sessions), "trade_date").select(
        "ticker", F.col("_session").alias("_on"), (F.col("daily_return") - F.col("index_return")).alias("_abnormal")
    )
    later = held.select("ticker", "direction", "_session", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day")).withColumn("_on", F.col("_session") + F.col("day"))
    by_day = later.join(moves, ["ticker", "_on"]).groupBy("direction", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"), F.avg("_abnormal").alias("mean_abnormal_return")
    )
    return by_day.withColumn("cumulative_return", F.sum("mean_abnormal_return").over(Window.partitionBy("direction").orderBy("day")))
