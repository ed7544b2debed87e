"""Helpers for tables of vectors (``vec_id``, ``embedding`` and perhaps ``label``)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(embedding: str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return (F.size(embedding) > 0) & F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def one_per_id(vectors: DataFrame, *columns: str) -> DataFrame:
    """``vec_id`` and ``columns``, one row per id. Of rows that share an id the smallest counts; those without one go."""
    least = F.min(F.struct(*columns)).alias("row")
    return vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(least).select("vec_id", "row.*")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_first(rows: DataFrame, keys: list[str], most: int, by: str = "vec_id") -> DataFrame:
    """The first ``most`` rows of each group with their ``rank``: highest score first, ties by the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), by)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
