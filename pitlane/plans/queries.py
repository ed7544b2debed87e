"""Named queries over a folder of raw tables: each takes (spark, base_dir) and returns a DataFrame.

These are the entry points a data team runs: staging views, point-in-time layers, the grid, the
factor tables and scores, and the reports built on them. Parameters take the build defaults
(as_of 2026-11-02, strict membership, age limits 550/400/200 days) unless given.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import analytics, audit, backtest, checks, documents, market, membership, regression, sectors, snapshot
from pitlane.operators import factors as fx
from pitlane.operators import staging as stg
from pitlane.operators import universe
from pitlane.plans import jobs
from pitlane.plans.storage import cut_lineage, ensure_checkpoint_dir
from pitlane.sources.readers import table_path
from pitlane.streaming import stream_first_reported_facts as _stream_first_reported
from pitlane.sources.schemas import RAW_SCHEMAS
from pitlane.plans.build import FactorBuild
from pitlane.policy import DEFAULT_POLICY, Policy


def _build(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> FactorBuild:
    return FactorBuild(spark, base_dir, policy)


def _scores(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> FactorBuild:
    """A build read only up to the factor tables or the composite (each factor read once)."""
    return FactorBuild(spark, base_dir, policy, reuse_factors=False)


def _one_layer(spark: SparkSession, base_dir: str) -> FactorBuild:
    """A build asked for one early layer, which then needs no copy for reuse."""
    return FactorBuild(spark, base_dir, materialize=False)


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run, inside the session's shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), "pitlane-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _reported(b: FactorBuild, name: str, df: DataFrame, order: Sequence) -> DataFrame:
    """The rows of a report in order, which is also written as CSV."""
    out = cut_lineage(df, name)
    analytics.export_csv(out, os.path.join(work_root(b.spark, "reports"), name), order)
    b.release()
    return out.orderBy(*order)


def _job(spark: SparkSession, base_dir: str, name: str, job: Callable[..., DataFrame], **options) -> DataFrame:
    """The rows that a job leaves, from a run into a fresh folder."""
    b = _build(spark, base_dir)
    out = job(b, work_root(spark, name), **options)
    b.release()
    return out


def stage_company_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, cleaned facts of original annual and quarterly filings."""
    return _build(spark, base_dir).staged_facts


def first_reported_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fact's first-reported value, usable from the day after filing."""
    return _one_layer(spark, base_dir).first_reported


def annual_usd_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-reported USD flows lasting 330-400 days."""
    return _one_layer(spark, base_dir).annual


def stage_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed vendor bars with a close and a non-negative volume."""
    return _build(spark, base_dir).staged_prices


def adjusted_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dividend-adjusted and as-traded closes per ticker and day."""
    return _one_layer(spark, base_dir).adjusted


def month_end_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's last adjusted close per calendar month."""
    return _one_layer(spark, base_dir).month_end


def rebalance_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last trading day of each completed month."""
    return _one_layer(spark, base_dir).calendar


def validate_sector_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised sector fetch records flagged valid or failed."""
    return sectors.validate_sector_records(_build(spark, base_dir).raw.sector_records)


def sector_refresh_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success ratio and status of the newest sector fetch."""
    b = _build(spark, base_dir)
    return sectors.sector_refresh_gate(
        b.raw.sector_records, b.raw.index_members, b.raw.membership_history, b.policy
    )


def refresh_sector_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored sector map merged with the newest fetch when the gate allows it."""
    return _job(spark, base_dir, "sectors", jobs.run_sector_refresh)


def membership_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated membership history plus live observations."""
    return _build(spark, base_dir).timeline


def rebalance_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per rebalance date and index member."""
    return _scores(spark, base_dir).grid


def multi_class_issuers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickers sharing each grid row's issuer id on its date."""
    return _scores(spark, base_dir).ticker_counts


def momentum_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """12-1 momentum, z-scored within sector."""
    return _scores(spark, base_dir).momentum


def growth_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-of-40 growth from first-reported annual facts."""
    return _scores(spark, base_dir).growth


def sbc_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock-compensation intensity, z-scored and negated."""
    return _scores(spark, base_dir).sbc


def fcf_yield_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free-cash-flow yield on split-adjusted, as-traded market cap."""
    return _scores(spark, base_dir).fcf


def earnings_growth_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year growth of first-reported quarterly net income."""
    return _scores(spark, base_dir).earnings


def pillar_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value, growth, momentum and quality scores per grid row."""
    return _scores(spark, base_dir).pillars


def composite_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-weight composite of the four pillars."""
    return _scores(spark, base_dir).composite


# ---------------------------------------------------------------- documents
def flatten_company_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept facts of fetched company-facts documents, one row per fact."""
    return documents.flatten_company_facts(_build(spark, base_dir).raw.fact_documents)


def profile_fact_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetched document: issuer name, namespaces, kept fact count and refresh status."""
    return _job(spark, base_dir, "documents", jobs.run_document_profile)


def flatten_ticker_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One issuer id and title per ticker of the fetched directory."""
    return documents.flatten_ticker_directory(_build(spark, base_dir).raw.ticker_directory)


# ---------------------------------------------------------------- coverage and audit
def coverage_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen reasons why a composite row lacks inputs or scores."""
    return _build(spark, base_dir).flags


def coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage per rebalance date."""
    b = _build(spark, base_dir)
    return _reported(b, "coverage_report", b.coverage, ["rebalance_date"])


def coverage_report_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage per rebalance date and sector."""
    b = _build(spark, base_dir)
    return _reported(b, "coverage_report_by_sector", b.coverage_by_sector, ["rebalance_date", "sector"])


def input_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age of each scored input at the rebalance date, with the signal price."""
    return _build(spark, base_dir).ages


def _status(spark, base_dir, column):
    return _build(spark, base_dir).statuses.select("rebalance_date", "ticker", column)


def fcf_input_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why a row's cash-flow-yield score is missing."""
    return _status(spark, base_dir, "fcf_status")


def sbc_input_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why a row's stock-compensation score is missing."""
    return _status(spark, base_dir, "sbc_status")


def growth_input_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why a row's growth score is missing."""
    return _status(spark, base_dir, "growth_status")


def quality_input_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why a row's quality score is missing."""
    return _status(spark, base_dir, "quality_status")


def research_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each composite row is a usable research signal."""
    return _build(spark, base_dir).eligibility


def reporting_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issuers reporting only in the IFRS taxonomy."""
    return _build(spark, base_dir).scope


def audit_research_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite rows with ages, statuses, eligibility and reporting scope."""
    return _job(spark, base_dir, "audit", jobs.run_audit, stop_on_error=False)


def audit_period_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit coverage per rebalance date."""
    b = _build(spark, base_dir)
    return _reported(b, "audit_period_summary", audit.audit_period_summary(b.signals), ["rebalance_date"])


def audit_sector_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit counts per rebalance date and sector."""
    b = _build(spark, base_dir)
    return _reported(b, "audit_sector_summary", audit.audit_sector_summary(b.signals), ["rebalance_date", "sector"])


def input_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per factor and input status in the latest period."""
    return audit.input_status_counts(_build(spark, base_dir).signals)


def audit_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row audit totals."""
    b = _build(spark, base_dir)
    return audit.audit_totals(b.signals, b.composite)


def price_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members whose rebalance dates lack a price bar."""
    b = _build(spark, base_dir)
    gaps = audit.price_gaps(b.grid, b.rebalance_bars)
    return _reported(b, "price_gaps", gaps, [F.desc("missing_rebalances"), "ticker"])


# ---------------------------------------------------------------- gates
def _gate(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return _build(spark, base_dir).gate_violations()[name]()


def unknown_label_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the unknown label values gate."""
    return _gate(spark, base_dir, "unknown_label_values")


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the duplicate key report gate."""
    return _gate(spark, base_dir, "duplicate_key_report")


def nonpositive_adjusted_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the nonpositive adjusted prices gate."""
    return _gate(spark, base_dir, "nonpositive_adjusted_prices")


def vendor_price_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the vendor price mismatch gate."""
    return _gate(spark, base_dir, "vendor_price_mismatch")


def annual_fact_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the annual fact violations gate."""
    return _gate(spark, base_dir, "annual_fact_violations")


def membership_window_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the membership window violations gate."""
    return _gate(spark, base_dir, "membership_window_violations")


def members_missing_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the members missing sector gate."""
    return _gate(spark, base_dir, "members_missing_sector")


def grid_input_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the grid input gaps gate."""
    return _gate(spark, base_dir, "grid_input_gaps")


def grid_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the grid violations gate."""
    return _gate(spark, base_dir, "grid_violations")


def gold_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the gold key violations gate."""
    return _gate(spark, base_dir, "gold_key_violations")


def gold_provenance_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the gold provenance violations gate."""
    return _gate(spark, base_dir, "gold_provenance_violations")


def score_bound_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the score bound violations gate."""
    return _gate(spark, base_dir, "score_bound_violations")


def gold_formula_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating rows of the gold formula violations gate."""
    return _gate(spark, base_dir, "gold_formula_violations")


def gate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation count and pass, warn or error for every build gate."""
    return _build(spark, base_dir).gates


def table_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every raw input table, flagging absent or empty ones."""
    return checks.table_census(spark, base_dir, tuple(RAW_SCHEMAS))


# ---------------------------------------------------------------- exploration (default parameters)
def _signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _build(spark, base_dir).signals


def sector_pillar_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sector and score over all audited rows: median of finite values and coverage."""
    return analytics.sector_pillar_medians(_signals(spark, base_dir))


def score_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank correlations between every pair of scores over all audited rows."""
    return analytics.score_correlations(_signals(spark, base_dir))


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of the composite score over all audited rows."""
    return analytics.score_distribution(_signals(spark, base_dir))


def composite_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite score histogram of the latest period."""
    return analytics.composite_histogram(_signals(spark, base_dir))


def period_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline counts of the latest period with changes from the previous one."""
    return analytics.period_kpis(_signals(spark, base_dir))


def rank_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite rank of each member in the latest period and its change."""
    return analytics.rank_movement(_signals(spark, base_dir))


def entity_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ticker's scores on every period (the first ticker by default)."""
    return analytics.entity_history(_signals(spark, base_dir))


def eligibility_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Research-eligible coverage per period."""
    return analytics.eligibility_by_period(_signals(spark, base_dir))


def eligibility_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Research-eligible coverage per sector over all audited rows."""
    return analytics.eligibility_by_sector(_signals(spark, base_dir))


def exclusion_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value-pillar input groups over all audited rows."""
    return analytics.exclusion_groups(_signals(spark, base_dir))


def pillar_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finite-score coverage per period and score."""
    return analytics.pillar_coverage(_signals(spark, base_dir))


def screener(spark: SparkSession, base_dir: str) -> DataFrame:
    """All members of the latest period, best composite first, with ranks."""
    b = _build(spark, base_dir)
    rows = analytics.screener_export(analytics.screener(b.signals))
    return _reported(b, "screener", rows, [F.desc_nulls_last("composite_score"), "ticker"])


def top_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight best research-eligible members of the latest period."""
    return analytics.top_signals(_signals(spark, base_dir))


def default_peers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default comparison set of the latest period's first ticker."""
    return analytics.default_peers(_signals(spark, base_dir))


def paired_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value against growth scores in the latest period."""
    return analytics.paired_scores(_signals(spark, base_dir))


def signal_history_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signals of the last 12 periods."""
    return analytics.signal_history_window(_signals(spark, base_dir))


def compare_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side-by-side scores of the default peer set in the latest period."""
    return analytics.compare_entities(_signals(spark, base_dir))


def comparison_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the default peer set on every period up to the latest."""
    return analytics.comparison_history(_signals(spark, base_dir))


def approx_composite_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate composite quartiles per rebalance date."""
    return analytics.approx_composite_quantiles(_build(spark, base_dir).composite)


def _returns(b: FactorBuild) -> DataFrame:
    return analytics.forward_returns(b.signals, b.adjusted, b.calendar)


def forward_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-period return of every audited signal."""
    return _returns(_build(spark, base_dir))


def quintile_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean next-period return of composite quintiles per date."""
    b = _build(spark, base_dir)
    return analytics.quintile_returns(b.signals, _returns(b))


def rank_ic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank correlation of composite score and next-period return per date."""
    b = _build(spark, base_dir)
    return analytics.rank_ic(b.signals, _returns(b))


def backtest_portfolios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return, turnover and trading cost of quintile portfolios and of all eligible members, per holding period."""
    return _job(spark, base_dir, "backtest", jobs.run_backtest)


def portfolio_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of the backtest per portfolio."""
    return backtest.portfolio_performance(backtest_portfolios(spark, base_dir))


def factor_ic_decay(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each score ranks returns over 1, 3, 6 and 12 months."""
    b = _build(spark, base_dir)
    return backtest.factor_ic_decay(b.signals, b.adjusted, b.calendar)


def market_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of index members above their 50-day and 200-day average price."""
    b = _build(spark, base_dir)
    return universe.market_breadth(b.adjusted, b.timeline, b.policy)


def index_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's part in the monthly return of the equal-weight index."""
    return _job(spark, base_dir, "contribution", jobs.run_index_contribution)


def rolling_beta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beta and correlation of each member with the equal-weight index over its latest 60 daily returns."""
    b = _build(spark, base_dir)
    return market.rolling_beta(b.returns, b.daily_members, cut_lineage(b.index, "index"))


def filing_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How prices moved against the index in the 60 sessions after quarterly profits rose or fell."""
    b = _build(spark, base_dir)
    events = market.income_surprises(b.first_reported, b.policy)
    return market.filing_drift(events, b.returns, cut_lineage(b.index, "index"), b.adjusted, b.timeline, b.policy)


def score_collinearity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance inflation of each pillar score per rebalance date."""
    return regression.score_collinearity(_scores(spark, base_dir).composite)


def factor_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """What one more point of each pillar score earned, the other pillars held equal."""
    b = _build(spark, base_dir)
    return regression.factor_returns(b.signals, _returns(b))


def walk_forward_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pillar weights from past success only, tested on the next return."""
    b = _build(spark, base_dir)
    return backtest.walk_forward_weights(b.signals, b.adjusted, b.calendar)


def benchmark_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The backtested quintiles against the equal-weight universe."""
    return backtest.benchmark_comparison(backtest_portfolios(spark, base_dir))


def bootstrap_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confidence range of the mean return gap between the best and worst fifth, for every score."""
    b = _build(spark, base_dir)
    return backtest.bootstrap_spread(cut_lineage(backtest.score_spreads(b.signals, _returns(b)), "spreads"))


def restated_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scores beside those of a build that already knew all later restatements."""
    b = _scores(spark, base_dir)
    hindsight = b.with_facts(stg.with_hindsight(b.first_reported, stg.fact_restatements(b.staged_facts)))
    both = analytics.compare_scores(b.composite, hindsight.composite, "hindsight_")
    pairs = [c for s in analytics.SCORES if s != "momentum_score" for c in (s, f"hindsight_{s}")]
    return both.select("rebalance_date", "ticker", *pairs, "is_changed")


def incremental_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores refreshed after new filings, computed again only on dates that these can change."""
    return _job(spark, base_dir, "incremental", jobs.run_incremental_build)


# ---------------------------------------------------------------- membership upkeep and refresh
def fact_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts whose first-reported value a later filing changed."""
    return stg.fact_restatements(_build(spark, base_dir).staged_facts)


def facts_known_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-reported facts available by as_of (what the market could know that day)."""
    b = _one_layer(spark, base_dir)
    return stg.facts_known_at(b.first_reported, b.policy.as_of)


def enrich_membership_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership history with empty ids filled from containing registry windows."""
    raw = _build(spark, base_dir).raw
    return membership.enrich_membership_history(raw.membership_history, raw.identifier_registry)


def history_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems of the membership history table."""
    return membership.history_violations(_build(spark, base_dir).raw.membership_history)


def registry_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems of the identifier registry."""
    return membership.registry_violations(_build(spark, base_dir).raw.identifier_registry)


def observation_list_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived member lists that are too short or repeat a symbol."""
    b = _build(spark, base_dir)
    return membership.observation_list_violations(b.raw.member_lists, b.policy)


def backfill_membership_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation windows from archived monthly member lists."""
    return _job(spark, base_dir, "backfill", jobs.run_backfill, stop_on_error=False)


def member_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 history of the current member list as of the build date."""
    b = _build(spark, base_dir)
    return membership.member_version_history(b.raw.member_versions, b.raw.index_members, b.policy.as_of)


def refresh_index_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current member list from the newest archived list, with resolved issuer ids."""
    return _job(spark, base_dir, "members", jobs.run_member_refresh)


def plan_daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh ledger after the run of as_of, with the tickers still pending."""
    return _job(spark, base_dir, "ledger", jobs.run_ledger_update)


def ingest_company_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored facts with refreshed issuers replaced by their fetched documents."""
    return _job(spark, base_dir, "facts", jobs.run_facts_ingest)


def sector_momentum_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five members per sector by sector-neutral momentum in the latest period."""
    return fx.sector_momentum_leaders(_scores(spark, base_dir).momentum)


# ---------------------------------------------------------------- jobs that write
def build_factor_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole monthly build; writes every layer, the gates, the coverage reports and the manifest."""
    b = _build(spark, base_dir)
    scores = jobs.run_build(b, work_root(spark, "build"), stop_on_error=False)
    b.release()
    return scores


def build_run_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row manifest of the build."""
    b = _build(spark, base_dir)
    manifest = cut_lineage(jobs.build_run_manifest(b, cut_lineage(b.gates, "gates")), "manifest")
    manifest.write.json(os.path.join(work_root(spark, "reports"), "manifest"))
    b.release()
    return manifest


def load_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily price load with its gates; returns the adjusted prices."""
    return _job(spark, base_dir, "prices", jobs.run_price_load, stop_on_error=False)


def publish_signal_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the audited signals as a versioned snapshot; returns its description."""
    return jobs.publish(_build(spark, base_dir), work_root(spark, "snapshots"))


def _published(spark: SparkSession, base_dir: str):
    b = _build(spark, base_dir)
    root = work_root(spark, "snapshots")
    jobs.publish(b, root)
    return jobs.load_snapshot(b, root)


LOADED_SNAPSHOT_COLUMNS = (
    "rebalance_date", "ticker", "cik", "sector", "membership_quality", "identifier_quality", "value_score",
    "growth_score", "momentum_score", "quality_score", "available_pillar_count", "composite_score",
    "is_score_eligible", "sector_label", "momentum_status",
)


def load_signal_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest snapshot with display labels; empty when it fails validation."""
    data, violations = _published(spark, base_dir)
    if violations.limit(1).count():
        return data.select(*LOADED_SNAPSHOT_COLUMNS).limit(0)
    return data.select(*LOADED_SNAPSHOT_COLUMNS)


def snapshot_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems found in the latest published snapshot."""
    return _published(spark, base_dir)[1]


def stream_first_reported_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-reported facts maintained by a stream over the landed facts."""
    state = work_root(spark, "facts-stream")
    return _stream_first_reported(spark, table_path(base_dir, "company_facts"), state)


def factor_availability_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factor rows whose inputs break the point-in-time rules (no rows in a correct build)."""
    b = _build(spark, base_dir)
    return b.look_ahead


def compare_to_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit coverage per date beside the counts of an earlier build; also written as CSV."""
    b = _build(spark, base_dir)
    baseline = spark.read.parquet(table_path(base_dir, "baseline_scores"))
    out = analytics.compare_to_baseline(audit.audit_period_summary(b.signals), baseline)
    return _reported(b, "compare_to_baseline", out, ["rebalance_date"])


def score_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score coverage by period and score medians by sector, one column per score."""
    return analytics.score_matrix(_signals(spark, base_dir))


def entity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first member of the latest period: rank among peers, and status and age of each input."""
    b = _build(spark, base_dir)
    limits = b.audit_limits
    return analytics.entity_profile(snapshot.with_display_labels(b.signals), limits.annual, limits.shares, limits.quarter)


def required_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs in required columns of the raw tables and of every build layer."""
    b = _build(spark, base_dir)
    key = ("ticker", "rebalance_date")
    return checks.required_null_report({
        "company_facts": (b.raw.company_facts, ("cik", "filing_date", "period_end")),
        "price_bars": (b.raw.price_bars, ("ticker", "bar_date")),
        "index_members": (b.raw.index_members, ("Ticker", "CIK")),
        "membership_history": (b.raw.membership_history, ("ticker", "valid_from", "valid_to", "source_url")),
        "stage_company_facts": (b.staged_facts, ("cik", "filing_date", "period_end_date")),
        "stage_price_bars": (b.staged_prices, ("ticker", "trade_date")),
        "refresh_sector_map": (b.sector_map, ("ticker", "sector")),
        "first_reported_facts": (b.first_reported, ("cik", "metric_tag", "period_end_date", "available_date")),
        "adjusted_prices": (b.adjusted, ("ticker", "trade_date", "adjusted_close_price")),
        "rebalance_grid": (b.grid, key),
        "momentum_factor": (b.momentum, key),
        "growth_factor": (b.growth, key),
        "fcf_yield_factor": (b.fcf, key),
        "sbc_factor": (b.sbc, key),
        "earnings_growth_factor": (b.earnings, key),
        "pillar_scores": (b.pillars, key),
        "composite_scores": (b.composite, (*key, "membership_quality", "identifier_quality", "available_pillar_count", "is_score_eligible")),
    })
