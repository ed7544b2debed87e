"""Refreshing stored scores gives what a full build over the new facts gives, and a second refresh changes nothing."""

import os

from pitlane.operators import analytics, refresh, staging
from pitlane.plans import FactorBuild, jobs


def test_refresh_equals_a_full_build_and_then_rests(spark, data_dir, scratch):
    build = FactorBuild(spark, os.path.join(data_dir, "sf0.001"), reuse_factors=False)
    columns = ["rebalance_date", "ticker", *analytics.SCORES]
    first = jobs.run_incremental_build(build, scratch)
    landed = refresh.ingest_company_facts(build.raw.fact_documents, build.raw.company_facts)
    facts = staging.first_reported_facts(staging.stage_company_facts(landed), build.policy)
    full = {tuple(r) for r in build.with_facts(facts).composite.select(columns).collect()}
    assert {tuple(r) for r in first.select(columns).collect()} == full and not first.where("is_changed").isEmpty()

    second = jobs.run_incremental_build(build, scratch)
    assert {tuple(r) for r in second.select(columns).collect()} == full and second.where("is_changed").isEmpty()
    assert jobs.read_current(spark, scratch, "recomputed_dates").isEmpty()
