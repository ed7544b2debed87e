"""Jobs that write: the monthly build, the daily price load, the sector and facts refreshes, the
research audit and snapshot publishing.

Every written table goes to a new version folder under the given output root, and a pointer file
naming the version is written last, so a job never overwrites a table that its own plan reads and
a reader never sees a half-written version.

When a gate fails, a job leaves the current version in place, writes down why, and raises `GateError`. With
`stop_on_error` off it puts the refused rows aside and returns them, for looking into them.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import analytics, audit, backtest, checks, documents, market, membership, refresh, sectors, snapshot, staging
from pitlane.operators.snapshot import _read_text, _write_text
from pitlane.plans.build import FactorBuild
from pitlane.plans.storage import read_layer
from pitlane.policy import Policy
from pitlane.sources.readers import read_typed_csv


class GateError(RuntimeError):
    """A gate of severity error failed; nothing downstream was written."""


def policy_text(policy: Policy) -> str:
    return json.dumps({k: (str(v) if not isinstance(v, (int, float, bool, tuple)) else v)
                       for k, v in asdict(policy).items()}, sort_keys=True)


def run_id(policy: Policy) -> F.Column:
    return F.substring(F.sha2(F.lit(policy_text(policy)), 256), 1, 16)


def write_version(df: DataFrame, root: str, name: str, version: str, current: bool = True) -> str:
    """Write `df` to a folder of its own, named by `version` and a run id; make it current unless told not to."""
    path = os.path.join(root, name, f"version={version}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    if current:
        make_current(df.sparkSession, path)
    return path


def make_current(spark: SparkSession, path: str) -> None:
    """Point the table at this version."""
    _write_text(spark, os.path.join(os.path.dirname(path), "CURRENT"), os.path.basename(path))


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    current = _read_text(spark, os.path.join(root, name, "CURRENT"))
    return read_layer(spark, os.path.join(root, name, current.strip())) if current else None


def write_unless(
    reasons: list[str], df: DataFrame, root: str, name: str, version: str, stop_on_error: bool = True
) -> DataFrame:
    """Make `df` the current version of the table, unless there are reasons against it. Returns its rows as written.

    The table's `refused` folder keeps the reasons and, unless the job stops, the refused rows."""
    if not reasons:
        return read_layer(df.sparkSession, write_version(df, root, name, version))
    refused = os.path.join(root, name, "refused", f"{version}-{uuid.uuid4().hex[:12]}")
    _write_text(df.sparkSession, os.path.join(refused, "reasons.json"), json.dumps(reasons))
    if stop_on_error:
        raise GateError(f"{name} not written: " + "; ".join(reasons))
    df.write.parquet(os.path.join(refused, "rows"))
    return read_layer(df.sparkSession, os.path.join(refused, "rows"))


def has_rows(df: DataFrame) -> bool:
    return not df.isEmpty()


def new_folder(root: str, name: str, version: str) -> str:
    """A folder for the reports of one run; reports of earlier runs stay."""
    return os.path.join(root, name, f"version={version}-{uuid.uuid4().hex[:12]}")


def build_run_manifest(b: FactorBuild, gates: DataFrame) -> DataFrame:
    """One row: mode, validation outcome, warnings, age limits, labels used, latest coverage."""
    p = b.policy
    outcome = gates.agg(
        F.when(F.count_if(F.col("status") == "error") > 0, "failed").otherwise("passed").alias(
            "selected_build_validation"
        ),
        F.count_if(F.col("status") == "warn").cast("bigint").alias("warning_test_count"),
    )
    labels = b.composite.agg(
        F.array_join(F.sort_array(F.collect_set("membership_quality")), ",").alias("membership_qualities")
    )
    latest = b.coverage.orderBy(F.desc("rebalance_date")).limit(1)
    limits = F.struct(
        F.lit(p.max_age_annual).cast("int").alias("annual_flows"),
        F.lit(p.max_age_shares).cast("int").alias("instant_shares"),
        F.lit(p.max_age_quarter).cast("int").alias("quarterly_income"),
    )
    return outcome.crossJoin(labels).crossJoin(latest).select(
        run_id(p).alias("run_id"),
        F.lit(p.allow_observed).alias("allow_observed_universe"),
        "selected_build_validation",
        "warning_test_count",
        limits.alias("input_age_limits_days"),
        "membership_qualities",
        "rebalance_date",
        "universe_count",
        "composite_count",
        "composite_coverage_pct",
    )


LAYERS = (
    ("stage_company_facts", "staged_facts"), ("first_reported_facts", "first_reported"),
    ("adjusted_prices", "adjusted"), ("membership_timeline", "timeline"), ("rebalance_grid", "grid"),
    ("momentum_factor", "momentum"), ("growth_factor", "growth"), ("sbc_factor", "sbc"),
    ("fcf_yield_factor", "fcf"), ("earnings_growth_factor", "earnings"), ("pillar_scores", "pillars"),
    ("composite_scores", "composite"),
)


def run_build(b: FactorBuild, out_root: str, stop_on_error: bool = True) -> DataFrame:
    """The whole monthly build: write every layer, run the gates, write the coverage reports and, last of the data, the run
    manifest. Returns the composite scores as written.

    Only a build without a failing gate becomes current; readers of the stored layers else keep seeing the last one
    that passed. A failed build is written in full all the same, and raises unless told not to."""
    version = b.policy.as_of.isoformat()
    written = {name: write_version(getattr(b, attr), out_root, name, version, current=False) for name, attr in LAYERS}
    late = checks.gate_summary({"factor_availability_violations": b.look_ahead})
    written["gate_summary"] = write_version(b.gates.unionByName(late), out_root, "gate_summary", version, current=False)
    gates = read_layer(b.spark, written["gate_summary"])
    reports = new_folder(out_root, "reports", version)
    analytics.export_csv(gates, os.path.join(reports, "gate_summary"), ["check_name"])
    analytics.export_csv(b.coverage, os.path.join(reports, "coverage_report"), ["rebalance_date"])
    analytics.export_csv(b.coverage_by_sector, os.path.join(reports, "coverage_report_by_sector"),
                         ["rebalance_date", "sector"])
    build_run_manifest(b, gates).coalesce(1).write.json(os.path.join(reports, "manifest"))
    failed = [r.check_name for r in gates.where(F.col("status") == "error").collect()]
    if not failed:
        for path in written.values():
            make_current(b.spark, path)
    elif stop_on_error:
        raise GateError("build gates failed: " + ", ".join(failed))
    return read_layer(b.spark, written["composite_scores"])


def run_price_load(b: FactorBuild, out_root: str, stop_on_error: bool = True) -> DataFrame:
    """Daily price load: write staged bars, gate the adjusted prices, then write them.

    Bars are refused when they lack a day that the stored ones hold. The table `price_gates` keeps the outcome of
    the other gates, with warnings about prices that differ from the vendor's."""
    version = b.policy.as_of.isoformat()
    stored = read_current(b.spark, out_root, "stage_price_bars")
    reasons = []
    if stored is not None and has_rows(refresh.history_truncation_guard(stored, b.staged_prices)):
        reasons.append("bars lack days that are stored")
    write_unless(reasons, b.staged_prices, out_root, "stage_price_bars", version, stop_on_error)
    names = ("nonpositive_adjusted_prices", "vendor_price_mismatch")
    gates = b.gate_violations()
    outcome = read_layer(
        b.spark,
        write_version(checks.gate_summary({n: gates[n]() for n in names}), out_root, "price_gates", version)
    )
    reasons += [r.check_name for r in outcome.where("status = 'error'").collect()]
    return write_unless(reasons, b.adjusted, out_root, "adjusted_prices", version, stop_on_error)


def run_sector_refresh(b: FactorBuild, out_root: str) -> DataFrame:
    """Gate the newest sector fetch and keep its status; write the merged map unless the gate rejects it."""
    raw = b.raw
    version = b.policy.as_of.isoformat()
    gate = sectors.sector_refresh_gate(raw.sector_records, raw.index_members, raw.membership_history, b.policy)
    status = read_layer(b.spark, write_version(gate, out_root, "sector_refresh_gate", version)).first()["status"]
    reasons = ["too few sectors were fetched"] if status == "rejected" else []
    return write_unless(reasons, b.sector_map, out_root, "sector_map", version, stop_on_error=False)


def run_document_profile(b: FactorBuild, out_root: str) -> DataFrame:
    """Profile the fetched documents and write the profiles and their totals per status."""
    version = b.policy.as_of.isoformat()
    profiles = read_layer(b.spark, write_version(b.profiles, out_root, "fact_document_profiles", version))
    write_version(documents.profile_status_totals(profiles), out_root, "fact_document_totals", version)
    return profiles


def run_facts_ingest(b: FactorBuild, out_root: str) -> DataFrame:
    """Replace refreshed issuers' facts; set aside unreadable or mismatched documents with a reason."""
    version = b.policy.as_of.isoformat()
    failed = b.profiles.where(F.col("status") == "failed")
    write_version(failed.withColumn("reason", F.lit("unreadable_or_mismatched_id")), out_root, "rejected_fact_documents", version)
    facts = refresh.ingest_company_facts(b.raw.fact_documents, b.raw.company_facts)
    return write_unless([], facts, out_root, "company_facts", version)


def run_member_refresh(b: FactorBuild, out_root: str) -> DataFrame:
    """Write the current member list, and its type 2 versions with this list as the newest capture."""
    raw = b.raw
    version = b.policy.as_of.isoformat()
    members = membership.refresh_index_members(raw.member_lists, raw.ticker_directory, raw.identifier_registry, b.policy)
    members = write_unless([], members, out_root, "index_members", version)
    history = membership.member_version_history(
        raw.member_versions, members.withColumn("CIK", F.coalesce("CIK", F.lit(""))), b.policy.as_of
    )
    write_version(history, out_root, "member_versions", version)
    return members


def run_ledger_update(b: FactorBuild, out_root: str) -> DataFrame:
    """Write the refresh ledger as it is after the day's run. Returns it with the tickers that are still pending."""
    raw = b.raw
    version = b.policy.as_of.isoformat()
    plan = refresh.plan_daily_refresh(
        raw.refresh_ledger, raw.fetch_log, raw.index_members, raw.membership_history, b.policy.as_of
    )
    plan = read_layer(b.spark, write_version(plan, out_root, "refresh_plan", version))
    write_version(plan.where("last_updated is not null").select("ticker", "last_updated"), out_root, "refresh_ledger", version)
    return plan


def run_backfill(b: FactorBuild, out_root: str, stop_on_error: bool = True) -> DataFrame:
    """Backfill observation windows from archived lists. They are written only if every list is usable, no issuer id
    conflicts with the registry, and the history that they would replace holds no effective rows."""
    raw = b.raw
    problems = membership.observation_list_violations(raw.member_lists, b.policy).select("problem").distinct().collect()
    reasons = sorted(f"archived lists: {r.problem}" for r in problems)
    if has_rows(raw.membership_history.where(F.col("membership_quality") == "effective")):
        reasons.append("the stored history holds effective rows")
    enriched = membership.backfill_membership_history(raw.member_lists, raw.index_members, raw.identifier_registry, b.policy)
    if has_rows(enriched.where("conflict")):
        reasons.append("issuer ids conflict with the registry")
    return write_unless(
        reasons, enriched.drop("conflict"), out_root, "membership_history", b.policy.as_of.isoformat(), stop_on_error
    )


def run_history_import(b: FactorBuild, csv_path: str, out_root: str, stop_on_error: bool = True) -> DataFrame:
    """Import a curated CSV of membership windows. It replaces the stored history only if it has rows and all are valid.

    Returns every row of the file with `is_valid`; the table `history_import` keeps them, with the invalid ones to mend."""
    version = b.policy.as_of.isoformat()
    rows = membership.checked_history(read_typed_csv(b.spark, csv_path, "membership_history"))
    checked = read_layer(b.spark, write_version(rows, out_root, "history_import", version))
    reasons = ["the file has no rows"] if checked.isEmpty() else []
    if has_rows(checked.where("not is_valid")):
        reasons.append("rows are invalid")
    write_unless(reasons, checked.drop("is_valid"), out_root, "membership_history", version, stop_on_error)
    return checked


def run_backtest(b: FactorBuild, out_root: str, cost_bps: float = 10.0) -> DataFrame:
    """Backtest the composite score: write the holdings, then the rows per period, and the manifest with the parameters last."""
    version = b.policy.as_of.isoformat()
    holdings = read_layer(
        b.spark,
        write_version(backtest.portfolio_holdings(b.signals, b.adjusted, b.calendar), out_root, "backtest_holdings", version)
    )
    path = write_version(backtest.portfolio_periods(holdings, b.calendar, cost_bps), out_root, "backtest_portfolios", version)
    manifest = {"cost_bps": cost_bps, "policy": json.loads(policy_text(b.policy)), "periods": os.path.basename(path)}
    _write_text(b.spark, os.path.join(new_folder(out_root, "backtest", version), "manifest.json"), json.dumps(manifest, sort_keys=True))
    return read_layer(b.spark, path)


def run_index_contribution(b: FactorBuild, out_root: str) -> DataFrame:
    """Write what the index held each session and what that added to its return, then the parts per month."""
    version = b.policy.as_of.isoformat()
    holdings = read_layer(b.spark, write_version(b.index_holdings, out_root, "daily_contributions", version))
    return write_unless([], market.index_contribution(holdings), out_root, "index_contribution", version)


def facts_change_dates(b: FactorBuild, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rebalance dates with a member whose scores the difference between two tables of first-reported facts can reach.

    A fact serves from its available date, and no longer than the age limit after its period, or after the one that it is compared with.
    """
    reach = b.policy.max_age_annual + max(b.policy.prior_annual_max_days, b.policy.prior_quarter_max_days)
    facts = staging.changed_facts(before, after).where("available_date is not null")
    # Days serve as months here: few distinct rows per issuer, and a date too many is only recomputed.
    spans = facts.select("cik", F.trunc("available_date", "month").alias("_from"), F.last_day(F.date_add("period_end_date", reach)).alias("_until")).distinct()
    members = b.grid.select("cik", "rebalance_date").distinct()
    return members.join(spans, "cik").where("rebalance_date between _from and _until").select("rebalance_date").distinct()


def run_incremental_build(b: FactorBuild, out_root: str, known_through: str = "2025-12-31") -> DataFrame:
    """Refresh the stored scores with newly ingested facts: only dates that these can change are computed again.

    The first run below `out_root` stores the scores of all facts filed up to `known_through`; later ones start from the scores and facts that
    the last one left. Each run writes the dates that it recomputed, and makes the refreshed scores current last. Returns one
    row per grid row with the composite score from before and whether a pillar score changed.
    """
    version = b.policy.as_of.isoformat()
    key = ["rebalance_date", "ticker"]
    columns = [*key, *analytics.SCORES]
    if read_current(b.spark, out_root, "scores") is None:
        known = b.raw.company_facts.where(F.col("filing_date") <= F.lit(known_through).cast("date"))
        facts = staging.first_reported_facts(staging.stage_company_facts(known), b.policy)
        write_version(facts, out_root, "scored_facts", known_through)
        write_version(b.with_facts(read_current(b.spark, out_root, "scored_facts")).composite.select(columns), out_root, "scores", known_through)
    stored, old_facts = (read_current(b.spark, out_root, name) for name in ("scores", "scored_facts"))

    landed = refresh.ingest_company_facts(b.raw.fact_documents, b.raw.company_facts)
    facts_path = write_version(staging.first_reported_facts(staging.stage_company_facts(landed), b.policy), out_root, "scored_facts", version, current=False)
    new_facts = read_layer(b.spark, facts_path)
    dates = read_layer(b.spark, write_version(facts_change_dates(b, old_facts, new_facts), out_root, "recomputed_dates", version))
    again = b.with_facts(new_facts, b.grid.join(F.broadcast(dates), "rebalance_date", "left_semi")).composite.select(columns)
    scores_path = write_version(stored.join(F.broadcast(dates), "rebalance_date", "left_anti").unionByName(again), out_root, "scores", version, current=False)
    refreshed = read_layer(b.spark, scores_path)
    out = analytics.compare_scores(refreshed, stored, "previous_").select(*columns, "previous_composite_score", "is_changed")
    out = read_layer(b.spark, write_version(out, out_root, "score_changes", version))
    make_current(b.spark, facts_path)
    make_current(b.spark, scores_path)
    return out


def run_audit(b: FactorBuild, out_root: str, stop_on_error: bool = True) -> DataFrame:
    """Research audit: write the audited signals and their summaries, unless keys repeat or no signal is left."""
    version = b.policy.as_of.isoformat()
    totals = read_layer(b.spark, write_version(audit.audit_totals(b.signals, b.composite), out_root, "audit_totals", version))
    reasons = ["repeated keys"] if totals.first()["duplicate_gold_keys"] else []
    if not has_rows(b.signals.where("is_research_signal_eligible")):
        reasons.append("no research signals")
    signals = write_unless(reasons, b.signals, out_root, "audit_research_signals", version, stop_on_error)
    reports = new_folder(out_root, "audit", version)
    for name, df, order in (
        ("period_summary", audit.audit_period_summary(signals), ["rebalance_date"]),
        ("sector_summary", audit.audit_sector_summary(signals), ["rebalance_date", "sector"]),
        ("input_status_counts", audit.input_status_counts(signals), ["factor", "status"]),
        ("price_gaps", audit.price_gaps(b.grid, b.rebalance_bars), []),
    ):
        analytics.export_csv(df, os.path.join(reports, name), order)
    _write_text(b.spark, os.path.join(reports, "assessment.json"),
                json.dumps({"audit_age_limits_days": asdict(b.audit_limits), "refused": reasons}, sort_keys=True))
    return signals


def publish(b: FactorBuild, root: str) -> DataFrame:
    return snapshot.publish_snapshot(b.signals, root, policy_text(b.policy), b.audit_limits)


def load_snapshot(b: FactorBuild, root: str, snapshot_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The latest snapshot, or the version with this id, with display labels; and its violations (no rows when it is sound)."""
    found = snapshot.read_snapshot(b.spark, root, snapshot_id)
    if found is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    data, manifest = found
    violations = snapshot.snapshot_violations(data, manifest, b.signals.schema, b.audit_limits)
    return snapshot.with_display_labels(data), violations
