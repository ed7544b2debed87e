"""Sector-neutral z-scores with a whole-date fallback, from ordered windows.

Statistics come from windows over one date's members (and one sector of them), in the order of the
values, so the floating-point sums are the same on every run whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions import clip, finite_or_null, no_negative_zero
from pitlane.policy import DEFAULT_POLICY, Policy


def sector_zscore(
    df: DataFrame,
    raw_col: str,
    out_col: str,
    policy: Policy = DEFAULT_POLICY,
    negate: bool = False,
    date_col: str = "rebalance_date",
    sector_col: str = "sector",
) -> DataFrame:
    """Add `out_col`: the sector-neutral, clipped sample z-score of `raw_col`.

    NULL when the value (NaN and infinities count as NULL) or the sector is NULL. The sector's
    mean and deviation are used when it has at least `min_sector_size` values with positive
    deviation; otherwise the whole date's, rows without sector included; otherwise NULL. The
    score, not the input, is clipped, and only after that decision.

    Statistics come from windows over one date's members (and one sector of them), so the input
    is read once and never joined back to itself.
    """
    v = "_zv"
    base = df.withColumn(v, finite_or_null(F.col(raw_col)))
    in_sector = F.when(F.col(sector_col).isNotNull(), F.col(v))
    by_sector, by_date = (
        Window.partitionBy(*keys).orderBy(v).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        for keys in ([date_col, sector_col], [date_col])
    )
    stats = base.withColumns(
        {
            "_n_s": F.count(in_sector).over(by_sector),
            "_m_s": F.avg(in_sector).over(by_sector),
            "_sd_s": F.stddev_samp(in_sector).over(by_sector),
            "_m_d": F.avg(v).over(by_date),
            "_sd_d": F.stddev_samp(v).over(by_date),
        }
    )
    n_s, m_s, sd_s, m_d, sd_d = map(F.col, ("_n_s", "_m_s", "_sd_s", "_m_d", "_sd_d"))
    use_sector = (n_s >= policy.min_sector_size) & (sd_s > 0)
    z = (
        F.when(F.col(v).isNull() | F.col(sector_col).isNull(), F.lit(None).cast("double"))
        .when(use_sector, (F.col(v) - m_s) / sd_s)
        .when(sd_d > 0, (F.col(v) - m_d) / sd_d)
    )
    score = clip(z, policy.zscore_clip)
    if negate:
        score = no_negative_zero(-score)
    return stats.withColumn(out_col, score).drop(v, "_n_s", "_m_s", "_sd_s", "_m_d", "_sd_d")
