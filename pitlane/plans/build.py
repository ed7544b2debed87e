"""The monthly factor build as one lazily composed set of layers.

Each property is a DataFrame built from the raw tables of one folder and one Policy. Layers are
built once per FactorBuild and shared, so the five factors reuse one grid and one revenue lookup.
Layers that later stages read several times are written when they are first asked for, which also
cuts the plan's lineage; `release` removes them. With `materialize` off, nothing is written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import audit as au
from pitlane.operators import checks as ck
from pitlane.operators import documents
from pitlane.operators import factors as fx
from pitlane.operators import market, prices, sectors, staging, universe
from pitlane.policy import DEFAULT_POLICY, Policy
from pitlane.plans.storage import LayerStore
from pitlane.sources import RawTables


class FactorBuild:
    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        policy: Policy = DEFAULT_POLICY,
        audit_limits: au.AuditLimits | None = None,
        materialize: bool = True,
        reuse_factors: bool = True,
    ):
        self.materialize = materialize
        self.reuse_factors = reuse_factors
        self.spark = spark
        self.base_dir = base_dir
        self.policy = policy
        self.audit_limits = audit_limits or au.AuditLimits.from_policy(policy)
        self.raw = RawTables(spark, base_dir)
        self._layers = LayerStore(spark)

    def release(self) -> None:
        """Remove the layers that this build wrote for reuse, once nothing reads them any more."""
        self._layers.release()

    def with_facts(self, first_reported: DataFrame, grid: DataFrame | None = None) -> FactorBuild:
        """The same build over other facts, and perhaps over fewer grid rows. Layers without facts are shared."""
        other = FactorBuild(self.spark, self.base_dir, self.policy, self.audit_limits, self.materialize, self.reuse_factors)
        other._layers = self._layers
        for layer in ("typed_prices", "adjusted", "month_end", "calendar", "timeline", "grid", "ticker_counts", "momentum"):
            setattr(other, layer, getattr(self, layer))
        other.first_reported = first_reported
        if grid is not None:
            other.grid = grid
        return other

    def _cut(self, df: DataFrame) -> DataFrame:
        """Materialise a reused layer and cut its lineage, so later plans stay small."""
        return self._layers.cut(df) if self.materialize else df

    def _cut_if_reused(self, df: DataFrame) -> DataFrame:
        """Materialise a factor-level layer only when later stages read it several times.

        A build that stops at the composite reads each factor once, so a write there would only
        add a job; the audit, gates and analytics read the factors again and again.
        """
        return self._cut(df) if self.reuse_factors else df

    # ------------------------------------------------------------ staging and silver
    @cached_property
    def staged_facts(self) -> DataFrame:
        return staging.stage_company_facts(self.raw.company_facts)

    @cached_property
    def first_reported(self) -> DataFrame:
        return staging.first_reported_facts(self.staged_facts, self.policy)

    @cached_property
    def annual(self) -> DataFrame:
        return staging.annual_usd_flows(self.first_reported, self.policy)

    @cached_property
    def member_facts(self) -> DataFrame:
        """First-reported facts of the grid's issuers and of the concepts that the factors and the audit look up.

        The concept is part of a fact's key, so the filter applies before the first reports are sought.
        """
        issuers = self.keys.select("cik").distinct()
        facts = self.first_reported.where(F.col("metric_tag").isin(*au.LOOKED_UP_TAGS))
        return self._cut(facts.join(issuers, "cik", "left_semi"))

    @cached_property
    def member_annual(self) -> DataFrame:
        return staging.annual_usd_flows(self.member_facts, self.policy)

    @cached_property
    def typed_prices(self) -> DataFrame:
        return staging.type_price_bars(self.raw.price_bars)

    @cached_property
    def staged_prices(self) -> DataFrame:
        return staging.stage_price_bars(self.raw.price_bars)

    @cached_property
    def adjusted(self) -> DataFrame:
        return self._cut(
            prices.adjusted_prices(self.typed_prices)
        )

    @cached_property
    def month_end(self) -> DataFrame:
        return prices.month_end_close(self.adjusted)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._cut_if_reused(prices.rebalance_calendar(self.typed_prices, self.policy))

    @cached_property
    def rebalance_bars(self) -> DataFrame:
        """Adjusted bars of the rebalance dates only."""
        return self._cut_if_reused(prices.bars_on(self.adjusted, self.calendar))

    # ------------------------------------------------------------ the index as a market
    @cached_property
    def returns(self) -> DataFrame:
        return self._cut(market.daily_returns(self.adjusted))

    @cached_property
    def daily_members(self) -> DataFrame:
        return self._cut(market.members_on(self.adjusted, self.timeline, self.policy))

    @cached_property
    def index_holdings(self) -> DataFrame:
        return market.index_holdings(self.returns, self.daily_members)

    @cached_property
    def index(self) -> DataFrame:
        return market.index_returns(self.index_holdings)

    # ------------------------------------------------------------ universe
    @cached_property
    def sector_map(self) -> DataFrame:
        return self._cut_if_reused(
            sectors.refresh_sector_map(
                self.raw.sector_records, self.raw.index_members, self.raw.membership_history, self.policy
            )
        )

    @cached_property
    def timeline(self) -> DataFrame:
        return universe.membership_timeline(self.raw.membership_history, self.raw.member_versions)

    @cached_property
    def grid(self) -> DataFrame:
        return self._cut(
            universe.rebalance_grid(self.calendar, self.timeline, self.sector_map, self.policy)
        )

    @cached_property
    def ticker_counts(self) -> DataFrame:
        return self._cut_if_reused(
            universe.multi_class_issuers(self.grid)
        )

    # ------------------------------------------------------------ factors
    @cached_property
    def keys(self) -> DataFrame:
        return fx.issuer_keys(self.grid)

    @cached_property
    def revenue(self) -> DataFrame:
        return self._cut(
            fx.revenue_lookup(self.keys, self.member_annual, self.policy)
        )

    @cached_property
    def momentum(self) -> DataFrame:
        return self._cut_if_reused(
            fx.momentum_factor(self.grid, self.month_end, self.policy)
        )

    @cached_property
    def growth(self) -> DataFrame:
        return self._cut_if_reused(
            fx.growth_factor(self.grid, self.member_annual, self.revenue, self.policy)
        )

    @cached_property
    def sbc(self) -> DataFrame:
        return self._cut_if_reused(
            fx.sbc_factor(self.grid, self.member_annual, self.revenue, self.policy)
        )

    @cached_property
    def fcf_detail(self) -> DataFrame:
        return self._cut_if_reused(
            fx.fcf_yield_detail(
                self.grid, self.member_annual, self.member_facts, self.adjusted, self.ticker_counts, self.policy
            )
        )

    @cached_property
    def fcf(self) -> DataFrame:
        return self.fcf_detail.select(*fx.FCF_YIELD_COLUMNS)

    @cached_property
    def earnings(self) -> DataFrame:
        return self._cut_if_reused(
            fx.earnings_growth_factor(self.grid, self.member_facts, self.policy)
        )

    @cached_property
    def pillars(self) -> DataFrame:
        return self._cut_if_reused(
            fx.pillar_scores(self.grid, self.fcf, self.sbc, self.growth, self.momentum, self.earnings, self.policy)
        )

    @cached_property
    def composite(self) -> DataFrame:
        return self._cut_if_reused(
            fx.composite_scores(self.grid, self.pillars, self.policy)
        )

    # ------------------------------------------------------------ coverage and audit
    @cached_property
    def flags(self) -> DataFrame:
        return self._cut(
            au.coverage_flags(self.composite, self.fcf, self.sbc, self.rebalance_bars)
        )

    @cached_property
    def coverage(self) -> DataFrame:
        return au.coverage_report(self.composite, self.flags)

    @cached_property
    def coverage_by_sector(self) -> DataFrame:
        return au.coverage_report_by_sector(self.composite, self.flags)

    @cached_property
    def ages(self) -> DataFrame:
        return self._cut(
            au.input_ages(self.composite, self.fcf, self.sbc, self.growth, self.earnings, self.rebalance_bars)
        )

    @cached_property
    def statuses(self) -> DataFrame:
        return au.input_statuses(
            self.composite, self.grid, self.member_annual, self.member_facts, self.fcf, self.sbc,
            self.growth, self.earnings, self.rebalance_bars, self.policy,
        )

    @cached_property
    def eligibility(self) -> DataFrame:
        return au.research_eligibility(self.composite, self.ages, self.audit_limits)

    @cached_property
    def profiles(self) -> DataFrame:
        return documents.profile_fact_documents(self.raw.fact_documents)

    @cached_property
    def scope(self) -> DataFrame:
        return au.reporting_scope(self.composite, self.profiles)

    @cached_property
    def signals(self) -> DataFrame:
        return self._cut(
            au.audit_research_signals(self.composite, self.ages, self.statuses, self.eligibility, self.scope)
        )

    # ------------------------------------------------------------ gates
    @cached_property
    def covered(self) -> DataFrame:
        return universe.covered_windows(self.calendar, self.timeline, self.policy)

    def gate_violations(self) -> dict[str, Callable[[], DataFrame]]:
        """Builders of the violating rows of every build gate, by gate name.

        Builders are called on demand, so one gate only builds the layers it reads.
        """
        return {
            "unknown_label_values": lambda: ck.unknown_label_values(self.timeline, self.staged_facts),
            "duplicate_key_report": lambda: ck.duplicate_key_report(
                self.staged_prices, self.sector_map, self.pillars, self.composite
            ),
            "nonpositive_adjusted_prices": lambda: ck.nonpositive_adjusted_prices(self.adjusted),
            "vendor_price_mismatch": lambda: ck.vendor_price_mismatch(self.adjusted, self.staged_prices),
            "annual_fact_violations": lambda: ck.annual_fact_violations(self.annual, self.policy),
            "membership_window_violations": lambda: ck.membership_window_violations(self.timeline),
            "members_missing_sector": lambda: ck.members_missing_sector(self.raw.index_members, self.sector_map),
            "grid_input_gaps": lambda: ck.grid_input_gaps(self.grid, self.rebalance_bars),
            "grid_violations": lambda: ck.grid_violations(self.grid, self.covered, self.policy),
            "gold_key_violations": lambda: ck.gold_key_violations(self.grid, self.pillars, self.composite),
            "gold_provenance_violations": lambda: ck.gold_provenance_violations(
                self.grid, self.pillars, self.composite
            ),
            "score_bound_violations": lambda: ck.score_bound_violations(self.pillars, self.composite),
            "gold_formula_violations": lambda: ck.gold_formula_violations(
                self.pillars, self.composite, self.fcf, self.sbc, self.growth, self.momentum,
                self.earnings, self.policy,
            ),
        }

    @cached_property
    def look_ahead(self) -> DataFrame:
        """Factor rows that used an input before it was available, or one that is too old."""
        return ck.factor_availability_violations(self.growth, self.fcf_detail, self.sbc, self.earnings, self.policy)

    @cached_property
    def gates(self) -> DataFrame:
        """Outcome of every gate. Each is finished before the next is planned, so their joins never run side by side."""
        return ck.union([self._cut(ck.gate_summary({name: build()})) for name, build in self.gate_violations().items()])
