"""Point-in-time lookups: the best fact usable at a date, its same-period companion, and the
comparable prior period.

Date-range joins are rewritten as equi-joins on (issuer, calendar month): each candidate fact is
expanded to the few months in which it can be used (at most age-limit / 30 + 1), so a hot issuer's
facts spread over as many join keys as it has months instead of landing in one task. The winner is
then a grouped max-by whose grouping keys include the join keys, so no second shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions import explode_months

D = "rebalance_date"


def latest_usable(
    keys: DataFrame,
    candidates: DataFrame,
    max_age_days: int,
    order: Sequence[Column],
    payload: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Best candidate per (cik, rebalance_date): available by D and 0 <= D - end <= max_age.

    keys: (cik, rebalance_date), NULL ids already removed. candidates: facts with cik,
    period_end_date, available_date and `payload` columns. `order` ranks candidates, greatest
    wins. Returns cik, rebalance_date and `prefix + column` for each payload column.
    """
    lo = F.greatest("available_date", "period_end_date")
    hi = F.date_add("period_end_date", max_age_days)
    cand = explode_months(candidates, lo, hi).select(
        "cik", "_month", "available_date", "period_end_date",
        F.struct(*[F.col(c).alias(c) for c in payload]).alias("_p"),
        F.struct(*order).alias("_o"),
    )
    k = keys.select("cik", D).withColumn("_month", F.trunc(D, "month"))
    hits = k.join(cand, ["cik", "_month"], "inner").where(
        (F.col("available_date") <= F.col(D))
        & F.datediff(F.col(D), F.col("period_end_date")).between(0, max_age_days)
    )
    best = hits.groupBy("cik", "_month", D).agg(F.max_by("_p", "_o").alias("_b"))
    return best.select("cik", D, *[F.col(f"_b.{c}").alias(prefix + c) for c in payload])


def same_period(
    anchors: DataFrame,
    facts: DataFrame,
    start_col: str,
    end_col: str,
    payload: Sequence[str],
    prefix: str,
) -> DataFrame:
    """The companion fact with exactly the anchor's start and end, available by D.

    anchors: (cik, rebalance_date, start_col, end_col). facts: one tag and unit, so unique per
    (cik, start, end). Returns cik, rebalance_date and the prefixed payload (left join).
    """
    f = facts.select(
        F.col("cik").alias("_fcik"),
        F.col("period_start_date").alias("_fs"),
        F.col("period_end_date").alias("_fe"),
        F.col("available_date").alias("_fa"),
        *[F.col(c).alias(prefix + c) for c in payload],
    )
    a = anchors.select("cik", D, start_col, end_col)
    cond = (
        (a["cik"] == f["_fcik"])
        & (a[start_col] == f["_fs"])
        & (a[end_col] == f["_fe"])
        & (f["_fa"] <= a[D])
    )
    return a.join(f, cond, "left").select("cik", D, *[prefix + c for c in payload])


def prior_period(
    anchors: DataFrame,
    candidates: DataFrame,
    end_col: str,
    end_gap: tuple[int, int],
    order: Sequence[Column],
    payload: Sequence[str],
    prefix: str,
    start_col: str | None = None,
    start_gap: tuple[int, int] | None = None,
) -> DataFrame:
    """Best comparable earlier period per anchor: its end (and start) lie a gap before the anchor's.

    anchors: (cik, rebalance_date, end_col[, start_col]). Candidates must be available by D; there
    is no age limit. Each candidate is expanded to the months its matching anchor end can fall in.
    """
    lo_gap, hi_gap = end_gap
    cand = explode_months(
        candidates,
        F.date_add("period_end_date", lo_gap),
        F.date_add("period_end_date", hi_gap),
    ).select(
        "cik", "_month", "available_date", "period_end_date", "period_start_date",
        F.struct(*[F.col(c).alias(c) for c in payload]).alias("_p"),
        F.struct(*order).alias("_o"),
    )
    cols = ["cik", D, end_col] + ([start_col] if start_col else [])
    a = anchors.select(*cols).withColumn("_month", F.trunc(end_col, "month"))
    cond = (F.col("available_date") <= F.col(D)) & F.datediff(
        F.col(end_col), F.col("period_end_date")
    ).between(lo_gap, hi_gap)
    if start_col:
        cond = cond & F.datediff(F.col(start_col), F.col("period_start_date")).between(*start_gap)
    hits = a.join(cand, ["cik", "_month"], "inner").where(cond)
    best = hits.groupBy("cik", "_month", D).agg(F.max_by("_p", "_o").alias("_b"))
    return best.select("cik", D, *[F.col(f"_b.{c}").alias(prefix + c) for c in payload])
