"""Least squares over the members of each date: do the pillar scores overlap, and what did each earn on its own?

Spark sums one small table of covariances per date; only these are solved in Python, a date at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.analytics import PILLAR_SCORES, D

LEAST_MEMBERS = 6
#: How many dates apart errors may still depend on each other.
LAGS = 3


def covariances(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per rebalance date its number of rows, ``members``, and the covariances of ``columns``, row by row, as ``matrix``."""
    cells = {(a, b): F.covar_pop(a, b) for i, a in enumerate(columns) for b in columns[i:]}
    matrix = F.array(*(F.col(f"{a}|{b}" if (a, b) in cells else f"{b}|{a}") for a in columns for b in columns))
    sums = rows.groupBy(D).agg(F.count(F.lit(1)).cast("bigint").alias("members"), *(cell.alias(f"{a}|{b}") for (a, b), cell in cells.items()))
    return sums.select(D, "members", matrix.alias("matrix"))


def explained_shares(matrix: np.ndarray) -> np.ndarray:
    """For each column, the share of its variance that the best linear fit by the others explains; NaN if it has none."""
    spread = np.sqrt(np.maximum(np.diag(matrix), 0))
    moves = spread >= 1e-9
    scale = np.where(moves, spread, 1)
    correlation = np.where(moves[:, None] & moves, matrix / scale[:, None] / scale, 0)
    shares = np.full(len(matrix), np.nan)
    for own in np.flatnonzero(moves):
        others = np.arange(len(matrix)) != own
        link = correlation[own, others]
        shares[own] = np.clip(link @ np.linalg.pinv(correlation[np.ix_(others, others)], 1e-9, hermitian=True) @ link, 0, 1)
    return shares


def _inflation(shares: np.ndarray) -> np.ndarray:
    free = np.where(1 - shares < 1e-6, np.nan, 1 - shares)
    return 1 / free


def _per_score(solve: Callable[[int, np.ndarray], dict[str, np.ndarray]], scores: Sequence[str]) -> Callable:
    """Turn each date's covariances into one row per score."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for day, members, matrix in zip(batch[D], batch["members"], batch["matrix"]):
                size = int(len(matrix) ** 0.5)
                found = solve(members, np.array(matrix, float).reshape(size, size))
                yield pd.DataFrame({D: day, "score": list(scores), "members": members, **found})

    return run


def score_collinearity(composite: DataFrame, scores: Sequence[str] = PILLAR_SCORES) -> DataFrame:
    """Variance inflation of each pillar score per date, over the members that have all pillars.

    ``r_squared`` is NULL with fewer than six members or for a score that doesn't vary; ``vif`` also where the other scores explain it wholly.
    """

    def solve(members: int, matrix: np.ndarray) -> dict[str, np.ndarray]:
        shares = explained_shares(matrix) if members >= LEAST_MEMBERS else np.full(len(matrix), np.nan)
        return {"r_squared": shares, "vif": _inflation(shares)}

    per_date = covariances(composite.where("is_score_eligible"), scores)
    return per_date.mapInPandas(_per_score(solve, scores), f"{D} date, score string, members bigint, r_squared double, vif double")


def factor_returns(signals: DataFrame, returns: DataFrame, scores: Sequence[str] = PILLAR_SCORES) -> DataFrame:
    """What one more point of each pillar score earned per date with the other pillars held equal, and on average.

    Takes research-eligible members with a finite return. Dates with fewer than six, or on which a score doesn't vary or follows from the others, are
    left out. The standard error of the mean allows for errors that depend on those of up to three dates before, with falling weight.
    """

    def solve(members: int, matrix: np.ndarray) -> dict[str, np.ndarray]:
        pillars = matrix[:-1, :-1]
        sound = members >= LEAST_MEMBERS and np.isfinite(_inflation(explained_shares(pillars))).all()
        return {"factor_return": np.linalg.solve(pillars, matrix[:-1, -1]) if sound else np.full(len(pillars), np.nan)}

    complete = returns.where((F.col("status") == "complete") & (F.abs("forward_return") < float("inf"))).select(D, "ticker", "forward_return")
    rows = signals.where("is_research_signal_eligible").select(D, "ticker", *scores).join(complete, [D, "ticker"])
    per_date = covariances(rows, [*scores, "forward_return"])
    found = per_date.mapInPandas(_per_score(solve, scores), f"{D} date, score string, members bigint, factor_return double").where("factor_return is not null")

    every, in_order = Window.partitionBy("score"), Window.partitionBy("score").orderBy(D)
    found = found.withColumns({"mean_return": F.avg("factor_return").over(every), "_dates": F.count(F.lit(1)).over(every)})
    error = F.col("factor_return") - F.col("mean_return")
    products = error * error
    for lag in range(1, LAGS + 1):
        products = products + 2 * (1 - lag / (LAGS + 1)) * error * F.coalesce(F.lag("factor_return", lag).over(in_order) - F.col("mean_return"), F.lit(0.0))
    found = found.withColumn("_products", products)
    std_error = F.when(F.col("_dates") >= 2, F.sqrt(F.greatest(F.sum("_products").over(every), F.lit(0.0))) / F.col("_dates"))
    return found.withColumn("std_error", std_error).select(
        D, "score", "members", "factor_return", "mean_return", "std_error",
        F.when(F.col("std_error") >= 1e-9, F.col("mean_return") / F.col("std_error")).alias("t_stat"),
    )
