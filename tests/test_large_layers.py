"""Plans over large layers: what is shuffled instead of broadcast, and what is done only once."""

import random
from datetime import date, timedelta
from statistics import correlation, linear_regression
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pitlane.operators import audit, checks, documents, market
from pitlane.operators.analytics import SCORES, score_correlations, score_distribution
from pitlane.plans import jobs
from pitlane.plans.build import FactorBuild
from pitlane.plans.storage import LayerStore
from pitlane.policy import DEFAULT_POLICY


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _scores(spark, rows=20_000):
    """Random scores, made up for the test."""
    values = [F.rand(seed).alias(name) for seed, name in enumerate(SCORES)]
    return spark.range(rows).select(
        F.lit("2024-01-31").cast("date").alias("rebalance_date"), F.col("id").cast("string").alias("ticker"), F.lit("Energy").alias("sector"),
        F.lit("1").alias("cik"), F.lit("effective").alias("membership_quality"), F.lit("current_mapping").alias("identifier_quality"), *values,
    )


def test_correlations_do_not_broadcast_the_scores(spark):
    out = score_correlations(LayerStore(spark).cut(_scores(spark)))
    initial = _plan(out)
    # Only the list of the pairs, or its correlations, may travel whole.
    assert initial.count("BroadcastHashJoin") <= 1
    assert {r.n for r in out.collect()} == {20_000}


def test_small_layers_may_be_broadcast(spark):
    small, large = LayerStore(spark).cut(_scores(spark, 20)), LayerStore(spark).cut(_scores(spark))
    assert "BroadcastHashJoin" in _plan(small.join(small.select("ticker"), "ticker"))
    assert "BroadcastHashJoin" not in _plan(large.join(large.select("ticker"), "ticker"))


def test_manifest_computes_the_coverage_once(spark):
    scores = _scores(spark, 20)
    gates = spark.createDataFrame([("keys", "pass")], "check_name string, status string")
    coverage = scores.groupBy(F.date_add("rebalance_date", F.length("ticker")).alias("rebalance_date")).agg(
        F.count(F.lit(1)).alias("universe_count"), F.count("composite_score").alias("composite_count"), F.lit(100.0).alias("composite_coverage_pct")
    )
    out = jobs.build_run_manifest(SimpleNamespace(policy=DEFAULT_POLICY, composite=scores, coverage=coverage), gates)
    assert _optimized(out).count("Range (") == 2  # for the labels and for the coverage
    assert [r.universe_count for r in out.collect()] == [10]


def test_gates_are_finished_one_after_the_other(spark, scratch):
    build = FactorBuild(spark, scratch)
    build.gate_violations = lambda: {"grid_violations": lambda: spark.range(2), "grid_input_gaps": lambda: spark.range(3), "gold_key_violations": lambda: spark.range(0)}
    assert "Range (" not in _optimized(build.gates)
    assert [(r.check_name, r.violations, r.status) for r in build.gates.orderBy("check_name").collect()] == [
        ("gold_key_violations", 0, "pass"), ("grid_input_gaps", 3, "warn"), ("grid_violations", 2, "error")
    ]


def test_audit_does_not_broadcast_the_reporting_scope(spark):
    scores = LayerStore(spark).cut(_scores(spark))
    profiles = spark.createDataFrame([("1", ["ifrs-full"])], "cik string, namespaces array<string>")
    inputs = scores.select("rebalance_date", "ticker", *(F.lit(None).cast("string").alias(c) for c in audit.AUDIT_COLUMNS if c != "reporting_scope"))
    none = LayerStore(spark).cut(inputs.limit(0)).select("rebalance_date", "ticker")
    out = audit.audit_research_signals(scores, inputs, none, none, audit.reporting_scope(scores, profiles))
    assert {(r.reporting_scope, r["count"]) for r in out.groupBy("reporting_scope").count().collect()} == {("ifrs_not_mapped", 20_000)}
    assert "rightHint=(strategy=merge)" in out._jdf.queryExecution().optimizedPlan().toString().split("\n")[1]


def test_only_facts_that_are_looked_up_are_kept_for_the_factors(spark, scratch):
    rows = [("1", "Revenues", "10-K", 5.0), ("1", "Revenues", "10-Q", 4.0), ("1", audit.ALLOCATED_SBC_TAG, "10-K", 3.0), ("1", "Assets", "10-K", 2.0), ("2", "Revenues", "10-K", 1.0)]
    day = lambda text, name: F.lit(text).cast("date").alias(name)
    staged = spark.createDataFrame(rows, "cik string, metric_tag string, filing_type string, metric_value double").select(
        "*", F.lit("USD").alias("unit_of_measure"), F.lit(2023).alias("fiscal_year"), F.lit("FY").alias("fiscal_period"),
        day("2023-01-01", "period_start_date"), day("2023-12-31", "period_end_date"), day("2024-02-01", "filing_date"),
    )
    build = FactorBuild(spark, scratch)
    build.staged_facts = staged
    build.keys = spark.createDataFrame([("1",)], "cik string")
    assert {(r.cik, r.metric_tag, r.metric_value) for r in build.member_facts.collect()} == {("1", "Revenues", 5.0), ("1", audit.ALLOCATED_SBC_TAG, 3.0)}
    assert build.first_reported.count() == 4  # the published layer keeps every concept


def test_key_gate_does_not_broadcast_the_grid(spark):
    scores = LayerStore(spark).cut(_scores(spark))
    out = checks.gold_key_violations(scores, scores, scores)
    assert "BroadcastHashJoin" not in _plan(out)
    assert out.isEmpty()


def test_gates_check_all_pillars_in_one_pass(spark):
    scores = _scores(spark, 20)
    out = checks.gold_key_violations(scores.where("ticker != '3'"), scores, scores)
    assert _optimized(out).count("LeftAnti") == 4
    assert sorted(r.model_name for r in out.collect()) == ["composite", "growth_pillar", "momentum_pillar", "quality_pillar", "value_pillar"]


def test_tables_written_by_jobs_are_not_broadcast(spark, scratch):
    written = jobs.write_unless([], _scores(spark), scratch, "scores", "1")
    assert "BroadcastHashJoin" not in _plan(written.join(written.select("ticker"), "ticker"))
    stored = jobs.read_current(spark, scratch, "scores")
    assert "BroadcastHashJoin" not in _plan(stored.join(stored.select("ticker"), "ticker"))


def _documents(spark):
    """Fetched documents, made up for the test."""
    body = '{"cik": %d, "entityName": "A", "facts": {"%s": {}}}'
    rows = [("1", body % (1, "ifrs-full")), ("2", body % (2, "us-gaap")), ("3", "{")]
    return spark.createDataFrame(rows, "cik string, body string")


def test_reporting_scope_parses_a_document_once(spark):
    members = _scores(spark, 3).withColumn("cik", (F.col("ticker") + 1).cast("int").cast("string"))
    out = audit.reporting_scope(members, documents.profile_fact_documents(_documents(spark)))
    assert _optimized(out).count("from_json(") == 1
    assert {r.ticker: r.reporting_scope for r in out.collect()} == {"0": "ifrs_not_mapped", "1": "us_gaap_or_unknown", "2": "us_gaap_or_unknown"}


def test_flattening_parses_a_document_once(spark):
    out = documents.flatten_company_facts(_documents(spark))
    assert _optimized(out).count("from_json(") == 1
    assert out.isEmpty()


def test_distribution_keeps_one_list_of_values(spark):
    out = score_distribution(spark.createDataFrame([(float(v),) for v in range(5)], "composite_score double"))
    assert _plan(out).count("partial_percentile(") == 1
    row = out.first()
    assert (row.q25, row.median, row.q75) == (1.0, 2.0, 3.0)


def test_beta_keeps_one_statistic_of_each_kind(spark):
    days = spark.range(70).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("trade_date"), F.lit("A").alias("ticker"), (F.col("id") % 7 / 100).alias("daily_return"))
    index = days.select("trade_date", (F.col("daily_return") / 2).alias("index_return"))
    out = market.rolling_beta(days, days.select("trade_date", "ticker"), index)
    assert "stddev_samp(" not in _optimized(out)
    assert {round(r.beta, 9) for r in out.where("beta is not null").collect()} == {2.0}


def test_beta_counts_each_return_twice_at_most(spark):
    r = random.Random(5)
    days = [(date(2024, 1, 1) + timedelta(i), r.gauss(0, 0.02), r.gauss(0, 0.01)) for i in range(200)]  # made up for the test
    rows = spark.createDataFrame(days, "trade_date date, daily_return double, index_return double").withColumn("ticker", F.lit("A"))
    out = market.rolling_beta(rows.drop("index_return"), rows.select("trade_date", "ticker"), rows.select("trade_date", "index_return"))
    assert "specifiedwindowframe(RowFrame, -59, currentrow" not in _optimized(out)
    found = {x.trade_date: (x.beta, x.correlation) for x in out.collect()}
    for i, (day, _, _) in enumerate(days):
        own, index = zip(*((x, y) for _, x, y in days[max(0, i - 59) : i + 1]))
        assert found[day] == (pytest.approx((linear_regression(index, own).slope, correlation(index, own))) if i >= 59 else (None, None))
