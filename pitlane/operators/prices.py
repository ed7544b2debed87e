"""Dividend adjustment, as-traded prices, month-end closes and the rebalance calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.policy import DEFAULT_POLICY, Policy


def one_bar_per_day(staged: DataFrame) -> DataFrame:
    """One bar per (ticker, day): the greatest close, then the greatest volume.

    Remaining ties (same close and volume) are broken on the other columns, so the choice never
    depends on row order.
    """
    order = ("close_price", "volume", "adj_close_price", "dividend_amount", "split_ratio", "open_price",
             "high_price", "low_price")
    present = [c for c in order if c in staged.columns]
    w = Window.partitionBy("ticker", "trade_date").orderBy(*[F.col(c).desc_nulls_last() for c in present])
    return staged.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def bars_on(bars: DataFrame, dates: DataFrame) -> DataFrame:
    """The bars of the given rebalance dates. There is one date a month, so the dates travel to the bars."""
    days = dates.select(F.col("rebalance_date").alias("trade_date")).distinct()
    return bars.join(F.broadcast(days), "trade_date", "left_semi")


def adjusted_prices(typed: DataFrame) -> DataFrame:
    """Dividend-adjusted and as-traded closes from split-adjusted vendor closes.

    Per ticker in date order, a day's dividend factor is 1 - dividend / previous close when
    0 < dividend < previous close, else 1. The adjusted close multiplies the close by the factors
    of all strictly later days; the as-traded (nominal) close multiplies it by the positive split
    ratios of strictly later days. The window holds one ticker's history, which stays small even
    at full scale (a few thousand bars per ticker). One shuffle by ticker serves every window here.
    """
    bars = one_bar_per_day(typed.repartition("ticker"))
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    # Strictly later days as a running frame over descending dates: linear per ticker, where a
    # frame reaching to the unbounded end would recompute the product for every row.
    later = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_close = F.lag("close_price").over(by_date)
    div = F.col("dividend_amount")
    factor = F.when(
        prev_close.isNotNull() & (div > 0) & (div < prev_close), 1 - div / prev_close
    ).otherwise(F.lit(1.0))
    split = F.when(F.col("split_ratio") > 0, F.col("split_ratio")).otherwise(F.lit(1.0))
    return (
        bars.withColumn("_factor", factor)
        .withColumn("_split", split)
        .select(
            "ticker",
            "trade_date",
            F.col("close_price").alias("raw_close_price"),
            "split_ratio",
            (F.col("close_price") * F.coalesce(F.product("_split").over(later), F.lit(1.0))).alias(
                "nominal_close_price"
            ),
            F.coalesce(F.product("_factor").over(later), F.lit(1.0)).alias("dividend_adjustment_factor"),
            "volume",
        )
        .withColumn("adjusted_close_price", F.col("raw_close_price") * F.col("dividend_adjustment_factor"))
        .select(
            "ticker",
            "trade_date",
            "raw_close_price",
            "split_ratio",
            "nominal_close_price",
            "dividend_adjustment_factor",
            "adjusted_close_price",
            "volume",
        )
    )


def month_end_close(adjusted: DataFrame) -> DataFrame:
    """Each ticker's own last non-NULL adjusted close in each calendar month (partial aggregate)."""
    return (
        adjusted.where(F.col("adjusted_close_price").isNotNull())
        .groupBy("ticker", F.trunc("trade_date", "month").alias("month"))
        .agg(
            F.max_by(F.struct("adjusted_close_price", "trade_date"), F.col("trade_date")).alias("_last")
        )
        .select(
            "ticker",
            "month",
            F.col("_last.adjusted_close_price").alias("month_end_close"),
            F.col("_last.trade_date").alias("last_trade_date"),
        )
    )


def rebalance_calendar(bars: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Last trading day of each completed month (before as_of's month), across all tickers."""
    first_of_month = F.trunc(F.lit(policy.as_of).cast("date"), "month")
    return (
        bars.where(F.col("trade_date") < first_of_month)
        .groupBy(F.trunc("trade_date", "month").alias("rebalance_month"))
        .agg(F.max("trade_date").alias("rebalance_date"))
    )
