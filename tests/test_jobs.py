"""The writing jobs over a small folder of tables: what they write can be read back, and gates stop them."""

import copy
import glob
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pitlane.operators import snapshot
from pitlane.plans import FactorBuild, jobs, queries
from pitlane.policy import Policy
from pitlane.sources import RAW_SCHEMAS, read_raw


@pytest.fixture(scope="module")
def build(spark, data_dir):
    b = FactorBuild(spark, os.path.join(data_dir, "sf0.001"))
    yield b
    b.release()


def same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_audit_writes_signals_and_summaries(spark, build, scratch):
    signals = jobs.run_audit(build, scratch, stop_on_error=False)
    assert signals.count() == build.grid.count() > 0
    (summary,) = glob.glob(os.path.join(scratch, "audit", "*", "period_summary"))
    periods = spark.read.csv(summary, header=True, inferSchema=True)
    assert periods.agg(F.sum("universe_count")).first()[0] == signals.count()
    assert jobs.read_current(spark, scratch, "audit_totals").first()["rows"] == signals.count()


def test_audit_without_signals_keeps_the_stored_table(spark, build, scratch):
    jobs.write_version(spark.range(3), scratch, "audit_research_signals", "earlier")
    none = SimpleNamespace(spark=spark, policy=build.policy, composite=build.composite,
                           signals=build.signals.withColumn("is_research_signal_eligible", F.lit(False)))
    with pytest.raises(jobs.GateError, match="no research signals"):
        jobs.run_audit(none, scratch)
    assert jobs.read_current(spark, scratch, "audit_research_signals").count() == 3


def test_a_failed_build_is_written_but_never_current(spark, build, scratch):
    jobs.write_version(spark.range(3), scratch, "composite_scores", "earlier")
    failing = copy.copy(build)
    failing.gates = build.gates.withColumn("status", F.lit("error"))
    with pytest.raises(jobs.GateError, match="build gates failed"):
        jobs.run_build(failing, scratch)
    assert jobs.read_current(spark, scratch, "composite_scores").count() == 3
    (reports,) = glob.glob(os.path.join(scratch, "reports", "*"))
    assert {"coverage_report", "coverage_report_by_sector", "gate_summary", "manifest"} <= set(os.listdir(reports))
    assert spark.read.json(os.path.join(reports, "manifest")).first()["selected_build_validation"] == "failed"


def test_factors_never_use_inputs_before_they_are_available(build):
    assert build.look_ahead.isEmpty()


def test_snapshots_load_by_id_and_show_tampering(spark, build, scratch):
    first = jobs.publish(build, scratch).first()
    data, problems = jobs.load_snapshot(build, scratch)
    assert data.count() == first.row_count and problems.isEmpty()
    jobs.publish(build, scratch)  # once more: both copies stay, and the id still finds the rows
    assert os.listdir(os.path.join(scratch, "versions")) == [first.snapshot_id]
    assert jobs.load_snapshot(build, scratch, first.snapshot_id)[0].count() == first.row_count
    assert snapshot.read_snapshot(spark, scratch, "never published") is None
    rows, manifest = snapshot.read_snapshot(spark, scratch)
    check = lambda df: {r.problem for r in snapshot.snapshot_violations(df, manifest, build.signals.schema, build.audit_limits).collect()}
    assert check(rows.union(rows.limit(1))) == {"duplicate_key", "manifest_mismatch"}
    assert check(rows.withColumn("available_pillar_count", F.lit(9))) == {"composite_mismatch"}
    assert check(rows.drop("cik")) == {"missing_column"}


def bars(spark, closes, vendor=None):
    """One ticker's invented bars on the first days of March 2026."""
    rows = [(f"2026-03-0{i + 2}", c, c, c, c, vendor or c, 10, 0.0, 0.0, "LUM") for i, c in enumerate(closes)]
    first, *rest = RAW_SCHEMAS["price_bars"].names
    return spark.createDataFrame(rows, ", ".join([f"{first} string", *(f"{c} {RAW_SCHEMAS['price_bars'][c].dataType.simpleString()}" for c in rest)])).withColumn(first, F.col(first).cast("date"))


def price_build(spark, folder, raw):
    b = FactorBuild(spark, folder, Policy())
    b.raw._cache["price_bars"] = raw
    return b


def test_price_load_warns_and_refuses(spark, scratch):
    jobs.run_price_load(price_build(spark, scratch, bars(spark, [5.0, 6.0, 7.0], vendor=9.0)), scratch)
    outcome = {r.check_name: (r.violations, r.status) for r in jobs.read_current(spark, scratch, "price_gates").collect()}
    assert outcome == {"nonpositive_adjusted_prices": (0, "pass"), "vendor_price_mismatch": (3, "warn")}
    stored = jobs.read_current(spark, scratch, "adjusted_prices")
    with pytest.raises(jobs.GateError, match="lack days"):
        jobs.run_price_load(price_build(spark, scratch, bars(spark, [5.0])), scratch)
    with pytest.raises(jobs.GateError, match="nonpositive"):
        jobs.run_price_load(price_build(spark, scratch, bars(spark, [5.0, 6.0, -7.0])), scratch)
    assert same(stored, jobs.read_current(spark, scratch, "adjusted_prices"))


def test_adjusting_prices_shuffles_once(spark, data_dir):
    plan = queries.adjusted_prices(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_curated_lists_may_be_csv(spark, data_dir, scratch):
    stored = read_raw(spark, os.path.join(data_dir, "sf0.001"), "identifier_registry").where("company is not null")
    stored.coalesce(1).write.csv(os.path.join(scratch, "identifier_registry.csv"), header=True, escape='"')
    assert same(read_raw(spark, scratch, "identifier_registry"), stored)
    with open(os.path.join(scratch, "index_members.csv"), "w") as f:
        f.write('Company,Ticker,CIK\n"Lumen, Yards ""& Sons""",LUM,0042\n')
    assert tuple(read_raw(spark, scratch, "index_members").first()) == ('Lumen, Yards "& Sons"', "LUM", "0042")


def test_released_layers_are_gone_and_others_stay(spark, scratch):
    b, other = FactorBuild(spark, scratch), FactorBuild(spark, scratch)
    mine, theirs = b._cut(spark.range(3)), other._cut(spark.range(4))
    path = mine.inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path)
    b.release()
    assert not os.path.exists(path) and theirs.count() == 4
