"""Input gates, audit summaries and return statistics on invented rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitlane.operators import analytics as an
from pitlane.operators import audit, checks, factors, sectors, staging
from pitlane.policy import Policy

d = dt.date
JAN, FEB = d(2026, 1, 30), d(2026, 2, 27)
BAR = "ticker string, trade_date date, nominal_close_price double, adjusted_close_price double"


def grid(spark, rows):
    """Grid rows of (date, ticker, cik, sector), each in an effective window over 2026 unless more is given."""
    full = [(*r[:4], *(r[4:] or (d(2026, 1, 1), d(2027, 1, 1), "effective"))) for r in rows]
    return spark.createDataFrame(full, "rebalance_date date, ticker string, cik string, sector string, membership_valid_from date, "
                                       "membership_valid_to date, membership_quality string")


def test_grid_gates(spark):
    g = grid(spark, [
        (JAN, "LUM", "1", "Energy"), (JAN, "ORB", None, None), (FEB, "LUM", "1", "Energy"),
        (FEB, "VEX", "2", "Energy", d(2026, 1, 1), FEB, "effective"),
        (FEB, "ZIP", "3", "Energy", d(2026, 1, 1), None, "live_observation"),
    ])
    bars = spark.createDataFrame([(t, day, 1.0, 1.0) for t, day in (("LUM", JAN), ("ORB", JAN), ("VEX", FEB), ("ZIP", FEB))], BAR)
    gaps = {(r.ticker, r.rebalance_date): (r.missing_cik, r.missing_price, r.missing_sector) for r in checks.grid_input_gaps(g, bars).collect()}
    assert gaps == {("ORB", JAN): (True, False, True), ("LUM", FEB): (False, True, False)}
    (gap,) = audit.price_gaps(g, bars).collect()
    assert tuple(gap) == ("LUM", 1, FEB, FEB)
    covered = g.select("ticker", "rebalance_date").union(g.where("ticker = 'ORB'").select("ticker", "rebalance_date"))
    found = {(r.ticker, r.problem) for r in checks.grid_violations(g, covered).collect()}
    assert found == {("VEX", "outside_membership_window"), ("ZIP", "observed_in_strict_mode"), ("ORB", "duplicate_grain")}
    assert checks.grid_violations(g.limit(0), covered.limit(0)).first().problem == "no_verified_universe_coverage"


def test_price_gates_and_their_limits(spark):
    adjusted = spark.createDataFrame([("LUM", JAN, 1.0, 100.0), ("ORB", JAN, 1.0, 0.0), ("VEX", JAN, 1.0, 100.0)], BAR)
    vendor = spark.createDataFrame([("LUM", JAN, 100.4), ("ORB", JAN, 0.0), ("VEX", JAN, 101.0)], "ticker string, trade_date date, adj_close_price double")
    assert [r.ticker for r in checks.nonpositive_adjusted_prices(adjusted).collect()] == ["ORB"]
    assert [r.ticker for r in checks.vendor_price_mismatch(adjusted, vendor).collect()] == ["VEX"]
    gates = {"vendor_price_mismatch": 500, "grid_input_gaps": 900, "grid_violations": 0, "gold_key_violations": 1}
    status = lambda sizes: {r.check_name: r.status for r in checks.gate_summary({n: spark.range(k) for n, k in sizes.items()}).collect()}
    assert status(gates) == {"vendor_price_mismatch": "warn", "grid_input_gaps": "warn", "grid_violations": "pass", "gold_key_violations": "error"}
    assert status({"vendor_price_mismatch": 501}) == {"vendor_price_mismatch": "error"}


def test_labels_sectors_annual_facts_and_nulls(spark):
    timeline = spark.createDataFrame([("effective",), ("Effective ",), (None,), (None,)], "membership_quality string")
    staged = spark.createDataFrame([("10-K",), ("8-K",)], "filing_type string")
    found = {(r.table_name, r.value, r.row_count) for r in checks.unknown_label_values(timeline, staged).collect()}
    assert found == {("membership_timeline", "Effective ", 1), ("membership_timeline", None, 2), ("stage_company_facts", "8-K", 1)}
    members = spark.createDataFrame([(" lum",), ("ORB",)], "Ticker string")
    assert [r.ticker for r in checks.members_missing_sector(members, spark.createDataFrame([("LUM",)], "ticker string")).collect()] == ["ORB"]
    fact = lambda cik, unit="USD", start=d(2025, 1, 1), days=364, available=d(2026, 2, 2): (cik, "Revenues", unit, start, d(2025, 12, 31), d(2026, 2, 1), available, days)
    annual = spark.createDataFrame(
        [fact("ok"), fact("eur", unit="EUR"), fact("open", start=None), fact("short", days=329), fact("early", available=d(2026, 2, 1))],
        "cik string, metric_tag string, unit_of_measure string, period_start_date date, period_end_date date, filing_date date, available_date date, period_duration_days bigint")
    assert {r.cik for r in checks.annual_fact_violations(annual).collect()} == {"eur", "open", "short", "early"}
    assert {r.cik for r in staging.facts_known_at(annual, d(2026, 2, 1)).collect()} == {"early"}
    nulls = checks.required_null_report({"annual": (annual, ("cik", "period_start_date")), "timeline": (timeline, ("membership_quality",))})
    assert {tuple(r) for r in nulls.collect()} == {("annual", "period_start_date", 1), ("timeline", "membership_quality", 2)}


def test_repeated_keys_are_counted_per_table(spark):
    prices = spark.createDataFrame([("LUM", JAN), ("LUM", JAN), ("ORB", JAN)], "ticker string, trade_date date")
    sector_map = spark.createDataFrame([("ORB",)] * 3, "ticker string")
    gold = prices.select(F.col("trade_date").alias("rebalance_date"), "ticker").distinct()
    found = {tuple(r) for r in checks.duplicate_key_report(prices, sector_map, gold, gold).collect()}
    assert found == {("staged_prices", "LUM", JAN, 2), ("sector_map", "ORB", None, 3)}


def test_sector_records_are_cleaned_and_flagged(spark):
    raw = spark.createDataFrame([(" lum ", "Energy ", "", dt.datetime(2026, 1, 5)), ("ORB", " ", "Wells", dt.datetime(2026, 1, 5))],
                                "ticker string, sector string, industry string, fetched_at timestamp_ntz")
    out = sectors.validate_sector_records(raw)
    assert {(r.ticker, r.sector, r.industry, r.is_valid) for r in out.collect()} == {("LUM", "ENERGY", None, True), ("ORB", None, "WELLS", False)}
    assert dict(out.dtypes)["fetched_at"] == "timestamp"


def signals(spark):
    """Six members in January and one in February; score and return rise together but for one pair."""
    rows = [(JAN, t, s, s, True, "effective", "1", None if t == "F" else "Energy", 2.0) for t, s in zip("ABCDEF", (0.1, 0.2, 0.3, 0.4, 0.5, 0.6))]
    rows.append((FEB, "A", None, None, False, "live_observation", None, "Energy", None))
    df = spark.createDataFrame(rows, "rebalance_date date, ticker string, value_score double, composite_score double, is_research_signal_eligible boolean, "
                                     "membership_quality string, cik string, sector string, signal_price double")
    scores = {c: F.col("value_score") for c in ("growth_score", "momentum_score", "quality_score")}
    status = {f"{c}_status": F.when(F.col("value_score").isNull(), "missing_sector").otherwise("available") for c in ("fcf", "sbc", "growth", "quality")}
    return df.withColumns({**scores, **status, "available_pillar_count": F.when(F.col("value_score").isNull(), 0).otherwise(4)})


def returns(spark):
    rows = [(JAN, t, r, "complete") for t, r in zip("ABCDEF", (0.01, 0.03, 0.02, 0.05, 0.06, 0.08))] + [(FEB, "A", None, "pending")]
    return spark.createDataFrame(rows, "rebalance_date date, ticker string, forward_return double, status string")


def test_quintiles_put_larger_groups_first(spark):
    out = {r.quintile: r for r in an.quintile_returns(signals(spark), returns(spark)).collect()}
    assert [out[q].members for q in range(1, 6)] == [2, 1, 1, 1, 1]
    assert out[1].mean_return == pytest.approx(0.02) and out[3].top_minus_bottom == pytest.approx(0.06)
    assert an.quintile_returns(signals(spark).where("ticker < 'E'"), returns(spark)).isEmpty()


def test_rank_correlation_of_scores_and_returns(spark):
    (row,) = an.rank_ic(signals(spark), returns(spark)).collect()
    assert (row.rebalance_date, row.n) == (JAN, 6) and row.ic == pytest.approx(1 - 6 * 2 / (6 * 35))
    assert an.rank_ic(signals(spark).where("ticker < 'C'"), returns(spark)).first().ic is None


def test_history_comparison_and_quantiles(spark):
    s = signals(spark)
    assert an.signal_history_window(s).count() == 7 and an.signal_history_window(s, JAN, 12, ["Energy"]).count() == 5
    assert [(r.position, r.ticker) for r in an.compare_entities(s, ["C", "A"], JAN).collect()] == [(1, "C"), (2, "A")]
    assert [r.ticker for r in an.compare_entities(s, None, JAN).collect()] == ["A", "F", "E", "D"]
    history = [(r.rebalance_date, r.ticker) for r in an.comparison_history(s, ["C", "A"]).collect()]
    assert history == [(JAN, "C"), (JAN, "A"), (FEB, "A")] and an.comparison_history(s, ["C", "A"], JAN).count() == 2
    (q,) = an.approx_composite_quantiles(s).collect()
    assert (q.rebalance_date, q.n, q.median) == (JAN, 6, 0.3) and q.q25 < q.median < q.q75


def test_audit_summaries(spark):
    s = signals(spark)
    period = {r.rebalance_date: r for r in audit.audit_period_summary(s.where("ticker <> 'F' or rebalance_date = date'2026-01-30'")).collect()}
    assert (period[JAN].composite_count, period[JAN].research_signal_count, period[FEB].composite_coverage_pct) == (6, 6, 0.0)
    by_sector = {(r.rebalance_date, r.sector): r.universe_count for r in audit.audit_sector_summary(s).collect()}
    assert by_sector == {(JAN, "Energy"): 5, (JAN, "__MISSING_SECTOR__"): 1, (FEB, "Energy"): 1}
    counts = {(r.factor, r.status): r.row_count for r in audit.input_status_counts(s).collect()}
    assert counts["fcf", "missing_sector"] == 1 and counts["momentum", "missing_momentum_input_or_normalization"] == 1
    assert audit.input_status_counts(s, JAN, include_available=False).isEmpty()
    total = audit.audit_totals(s, s.union(s.where("ticker = 'A'"))).first()
    assert (total.rows, total.duplicate_gold_keys, total.missing_cik_rows, total.missing_sector_rows, total.missing_signal_price_rows) == (7, 2, 1, 1, 1)
    assert total.membership_qualities == {"effective": 6, "live_observation": 1}


def test_only_issuers_without_us_gaap_are_out_of_scope(spark):
    profiles = spark.createDataFrame([("1", ["ifrs-full"]), ("2", ["ifrs-full", "us-gaap"])], "cik string, namespaces array<string>")
    rows = grid(spark, [(JAN, "LUM", "1", "x"), (JAN, "ORB", "2", "x"), (JAN, "VEX", None, "x")])
    assert {r.ticker: r.reporting_scope for r in audit.reporting_scope(rows, profiles).collect()} == {
        "LUM": "ifrs_not_mapped", "ORB": "us_gaap_or_unknown", "VEX": "us_gaap_or_unknown"}


def test_momentum_leaders_break_ties_by_ticker(spark):
    rows = [(JAN, t, "Energy", 0.1, z) for t, z in (("C", 1.0), ("A", 1.0), ("B", 2.0), ("D", None))] + [(d(2025, 12, 31), "E", "Energy", 0.1, 3.0)]
    df = spark.createDataFrame(rows, "rebalance_date date, ticker string, sector string, momentum_12_1_raw double, momentum_zscore double")
    out = factors.sector_momentum_leaders(df, 2).orderBy("rank_in_sector").collect()
    assert [r.ticker for r in out] == ["B", "A"]


def test_research_signals_need_every_input_young_enough(spark):
    ages = {"fcf_age_days": 550, "sbc_age_days": 100, "growth_age_days": 100, "shares_age_days": 400, "quarter_age_days": 200}
    key = "rebalance_date date, ticker string, "
    cases = {"OK": {}, "OLD": {"shares_age_days": 401}, "NONE": {"quarter_age_days": None}, "AHEAD": {"sbc_age_days": -1}}
    table = spark.createDataFrame([(JAN, t, 3.0, *{**ages, **c}.values()) for t, c in cases.items()],
                                  key + "signal_price double, " + ", ".join(f"{a} bigint" for a in ages))
    composite = spark.createDataFrame([(JAN, t, "1", "Energy", True, 0.5) for t in cases], key + "cik string, sector string, is_score_eligible boolean, composite_score double")
    out = audit.research_eligibility(composite, table, audit.AuditLimits.from_policy(Policy())).where("is_research_signal_eligible")
    assert [r.ticker for r in out.collect()] == ["OK"]
