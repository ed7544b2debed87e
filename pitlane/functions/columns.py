"""Scalar column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = float("inf")


def clean_upper(c: Column | str) -> Column:
    """Trim surrounding white space and upper-case."""
    return F.upper(F.trim(_col(c)))


def empty_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL."""
    c = _col(c)
    return F.when(c != "", c)


def strip_leading_zeros(c: Column | str) -> Column:
    """Trim, then drop leading zeros of an issuer id; an all-zero id becomes '0'."""
    return F.regexp_replace(F.trim(_col(c)), r"^0+(?=.)", "")


def finite_or_null(c: Column | str) -> Column:
    """NaN and infinities become NULL so they cannot poison an aggregate."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when either is NULL or den is zero (never an error)."""
    den = _col(den)
    return _col(num) / F.when(den != 0, den)


def clip(c: Column | str, bound: float) -> Column:
    """Clip to [-bound, bound]; NULL stays NULL (greatest/least alone would skip it)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.greatest(F.lit(-bound), F.least(F.lit(bound), c)))


def no_negative_zero(c: Column | str) -> Column:
    """Adding 0.0 turns -0.0 into 0.0 and leaves everything else alone."""
    return _col(c) + F.lit(0.0)


def explode_months(df: DataFrame, lo: Column, hi: Column, name: str = "_month") -> DataFrame:
    """One row per calendar month (first day) between the months of lo and hi, inclusive.

    Rows with lo > hi or a NULL bound are dropped. Used to turn a date-range join into an
    equi-join on (key, month): each side carries at most a few months, so the join key spreads
    a hot issuer over many tasks instead of one.
    """
    lo_m, hi_m = F.trunc(lo, "month"), F.trunc(hi, "month")
    return df.where(lo.isNotNull() & hi.isNotNull() & (lo <= hi)).withColumn(
        name, F.explode(F.sequence(lo_m, hi_m, F.expr("INTERVAL 1 MONTH")))
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
