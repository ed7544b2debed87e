"""Content-addressed, versioned snapshots of audited signals for the dashboard.

The snapshot id hashes every row (order-independent: per-row digests summed as a decimal) and the
policy, never paths or run time, so equal content gives an equal id. A version is written under its
id, then the latest copy, and the pointer to it last, so a reader never sees a half-written copy.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from pitlane.operators.analytics import SCORES, with_sector_label
from pitlane.operators.audit import AuditLimits, momentum_status

SNAPSHOT_VERSION = 1
D = "rebalance_date"
POINTER = "CURRENT"


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def non_finite_count(df: DataFrame) -> DataFrame:
    cols = _double_columns(df)
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.coalesce(F.isnan(c) | (F.abs(F.col(c)) == float("inf")), F.lit(False))
    return df.agg(F.count_if(bad).cast("bigint").alias("non_finite_rows"))


def content_digest(df: DataFrame, policy_text: str) -> DataFrame:
    """One row: a 64-hex SHA-256 over the policy and the multiset of rows (row order is ignored)."""
    row_text = F.to_json(F.struct(*[F.col(c) for c in sorted(df.columns)]))
    row_hash = F.conv(F.substring(F.sha2(row_text, 256), 1, 15), 16, 10).cast("decimal(38,0)")
    agg = df.agg(F.sum(row_hash).alias("_s"), F.count(F.lit(1)).alias("_n"))
    return agg.select(
        F.sha2(F.concat_ws("|", F.lit(policy_text), F.coalesce(F.col("_s").cast("string"), F.lit("0")),
                           F.col("_n").cast("string")), 256).alias("digest")
    )


def snapshot_summary(signals: DataFrame, snapshot_id) -> DataFrame:
    latest = signals.agg(F.max(D).alias("latest_rebalance_date"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
    at_latest = signals.join(F.broadcast(latest.select("latest_rebalance_date")),
                             F.col(D) == F.col("latest_rebalance_date"))
    counts = at_latest.agg(
        F.count(F.lit(1)).cast("bigint").alias("universe_count"),
        F.count("composite_score").cast("bigint").alias("composite_count"),
        F.count_if("is_research_signal_eligible").cast("bigint").alias("research_signal_count"),
    )
    sid = snapshot_id if isinstance(snapshot_id, F.Column) else F.lit(snapshot_id)
    return latest.crossJoin(counts).select(
        sid.alias("snapshot_id"), "row_count", "latest_rebalance_date", "universe_count", "composite_count",
        "research_signal_count",
    )


def describe_snapshot(signals: DataFrame, policy_text: str) -> DataFrame:
    """The one-row description of the snapshot these signals would publish."""
    digest = content_digest(signals, policy_text).select(F.substring("digest", 1, 20).alias("_id"))
    return snapshot_summary(signals, F.lit(None).cast("string")).drop("snapshot_id").crossJoin(digest).select(
        F.col("_id").alias("snapshot_id"), "row_count", "latest_rebalance_date", "universe_count",
        "composite_count", "research_signal_count",
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def publish_snapshot(signals: DataFrame, root: str, policy_text: str, limits: AuditLimits) -> DataFrame:
    """Write the signals under their content id and as the latest copy; return the description row.

    Refuses to publish NaN or infinite values. Each copy's pointer is written after it, that of the latest copy last.
    """
    spark = signals.sparkSession
    if non_finite_count(signals).first()[0]:
        raise ValueError("refusing to publish non-finite values")
    desc = describe_snapshot(signals, policy_text).first()
    sid = desc["snapshot_id"]
    manifest = {
        "version": SNAPSHOT_VERSION,
        "snapshot_id": sid,
        "row_count": desc["row_count"],
        "latest_rebalance_date": desc["latest_rebalance_date"].isoformat() if desc["latest_rebalance_date"] else None,
        "universe_count": desc["universe_count"],
        "composite_count": desc["composite_count"],
        "research_signal_count": desc["research_signal_count"],
        "audit_age_limits_days": {"annual": limits.annual, "shares": limits.shares, "quarter": limits.quarter},
    }
    copy = f"{sid}-{uuid.uuid4().hex[:12]}"  # publishing the same rows again leaves earlier copies alone
    for home in (os.path.join(root, "versions", sid), os.path.join(root, "latest")):
        signals.write.parquet(os.path.join(home, copy, "data"))
        _write_text(spark, os.path.join(home, copy, "manifest.json"), json.dumps(manifest, sort_keys=True))
        _write_text(spark, os.path.join(home, POINTER), copy)
    return spark.createDataFrame([tuple(desc)], describe_snapshot(signals, policy_text).schema)


def read_snapshot(spark: SparkSession, root: str, snapshot_id: str | None = None) -> tuple[DataFrame, dict] | None:
    """The rows and manifest of the latest snapshot, or of the version with this id; None if there is none."""
    home = os.path.join(root, "versions", snapshot_id) if snapshot_id else os.path.join(root, "latest")
    current = _read_text(spark, os.path.join(home, POINTER))
    if not current:
        return None
    folder = os.path.join(home, current.strip())
    manifest = json.loads(_read_text(spark, os.path.join(folder, "manifest.json")) or "{}")
    return spark.read.parquet(os.path.join(folder, "data")), manifest


def snapshot_violations(snapshot: DataFrame, manifest: dict, expected_schema, limits: AuditLimits) -> DataFrame:
    """Every problem found in a published snapshot: schema, keys, values, rules and manifest."""
    spark = snapshot.sparkSession
    problems: list[DataFrame] = []

    def table_level(name: str) -> DataFrame:
        return spark.range(1).select(F.lit(name).alias("problem"), F.lit(1).cast("bigint").alias("row_count"))

    have = {f.name: f.dataType for f in snapshot.schema.fields}
    if manifest.get("version") != SNAPSHOT_VERSION:
        problems.append(table_level("wrong_version"))
    if any(f.name not in have for f in expected_schema.fields):
        problems.append(table_level("missing_column"))
    if any(f.name in have and have[f.name] != f.dataType for f in expected_schema.fields):
        problems.append(table_level("wrong_type"))
    if problems:
        return _union(problems)
    n = F.count(F.lit(1))
    dup = snapshot.groupBy("ticker", D).agg(n.alias("_n")).where("_n > 1").agg(
        F.sum("_n").cast("bigint").alias("row_count")
    ).where(F.col("row_count") > 0).select(F.lit("duplicate_key").alias("problem"), "row_count")
    problems.append(dup)
    nf = non_finite_count(snapshot.select(*SCORES)).where("non_finite_rows > 0").select(
        F.lit("non_finite").alias("problem"), F.col("non_finite_rows").alias("row_count")
    )
    problems.append(nf)
    pillars = SCORES[:4]
    count = sum(F.col(p).isNotNull().cast("int") for p in pillars)
    expected = F.when(count == 4, sum(0.25 * F.col(p) for p in pillars))
    mismatch = (
        (F.col("composite_score").isNull() != expected.isNull())
        | F.coalesce(F.abs(F.col("composite_score") - expected) > 1e-9, F.lit(False))
        | ~F.coalesce(F.col("is_score_eligible") == (count == 4), F.lit(False))
        | ~F.coalesce(F.col("available_pillar_count") == count, F.lit(False))
    )
    problems.append(_count_problem(snapshot, mismatch, "composite_mismatch"))
    too_old = F.col("is_research_signal_eligible") & ~F.coalesce(
        F.col("fcf_age_days").between(0, limits.annual) & F.col("sbc_age_days").between(0, limits.annual)
        & F.col("growth_age_days").between(0, limits.annual) & F.col("shares_age_days").between(0, limits.shares)
        & F.col("quarter_age_days").between(0, limits.quarter),
        F.lit(False),
    )
    problems.append(_count_problem(snapshot, too_old, "eligible_too_old"))
    summary = snapshot_summary(snapshot, F.lit(None).cast("string"))
    expect = F.struct(
        *[F.lit(manifest.get(k)).cast(t).alias(k) for k, t in (
            ("row_count", "bigint"), ("latest_rebalance_date", "date"), ("universe_count", "bigint"),
            ("composite_count", "bigint"), ("research_signal_count", "bigint"))]
    )
    got = F.struct("row_count", "latest_rebalance_date", "universe_count", "composite_count", "research_signal_count")
    problems.append(
        summary.where(~got.eqNullSafe(expect)).select(F.lit("manifest_mismatch").alias("problem"),
                                                      F.lit(1).cast("bigint").alias("row_count"))
    )
    return _union(problems)


def _count_problem(df: DataFrame, cond, name: str) -> DataFrame:
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias("row_count")).where(
        "row_count > 0"
    ).select(F.lit(name).alias("problem"), "row_count")


def with_display_labels(snapshot: DataFrame) -> DataFrame:
    return with_sector_label(snapshot).withColumn("momentum_status", momentum_status())


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
