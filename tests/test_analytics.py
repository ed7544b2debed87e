"""Exploration queries on a small invented panel (every score of a row is its composite)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pitlane.operators import analytics as an

d = dt.date
MAR, APR, MAY = d(2025, 3, 31), d(2025, 4, 30), d(2025, 5, 30)
SCHEMA = (
    "rebalance_date date, ticker string, sector string, value_score double, growth_score double, "
    "momentum_score double, quality_score double, composite_score double, available_pillar_count int, "
    "is_research_signal_eligible boolean, fcf_status string, sbc_status string"
)


def panel(spark):
    cells = [
        ("KLM", "Health", {MAR: -0.4, APR: 0.6, MAY: 1.1}),
        ("NOP", "Health", {MAR: 0.9, APR: 0.2, MAY: 0.5}),
        ("QRS", "Health", {APR: 0.2, MAY: -1.25}),
        ("TUV", "Utilities", {MAR: 1.4, MAY: 2.6}),
        ("WXY", "Utilities", {MAR: None, APR: -0.7, MAY: -0.35}),
        ("ZAB", None, {MAY: None}),
    ]
    rows = []
    for t, s, by_date in cells:
        for day, v in by_date.items():
            ok = v is not None
            rows.append((day, t, s, v, v, v, v, v, 4 if ok else 0, ok,
                         "available" if ok else "missing_annual_ocf", "available"))
    df = spark.createDataFrame(rows, SCHEMA)
    extra = {
        "growth_status": F.lit("available"), "quality_status": F.lit("available"),
        "membership_quality": F.lit("effective"), "identifier_quality": F.lit("current_mapping"),
        **{c: F.lit(30).cast("bigint") for c in ("fcf_age_days", "sbc_age_days", "growth_age_days",
                                                  "shares_age_days", "quarter_age_days")},
    }
    return df.withColumns(extra)


def test_pillar_coverage_counts_unscored_members(spark):
    out = an.pillar_coverage(panel(spark)).where(f"rebalance_date = '{MAY}' and pillar = 'growth_score'").first()
    assert (out.available_count, out.universe_count) == (5, 6) and out.coverage_pct == pytest.approx(500 / 6)


def test_sector_medians_keep_all_missing_groups(spark):
    rows = an.sector_pillar_medians(an.at_period(panel(spark), an.period_frame(panel(spark)))).collect()
    by = {(r.sector_label, r.pillar): r for r in rows}
    assert by["Health", "value_score"].median_score == 0.5 and by["Utilities", "value_score"].median_score == pytest.approx(1.125)
    missing = by["__MISSING_SECTOR__", "value_score"]
    assert missing.median_score is None and missing.available_count == 0 and missing.universe_count == 1


def test_rank_movement_ties_and_previous_period(spark):
    out = {r.ticker: r for r in an.rank_movement(panel(spark), MAY, ["Health"]).collect()}
    assert {t: (r.rank, r.previous_rank) for t, r in out.items()} == {"KLM": (1, 1), "NOP": (2, 2), "QRS": (3, 2)}
    assert out["KLM"].rank_change == 0 and abs(out["QRS"].rank_change) == 1


def test_rank_movement_never_skips_a_period(spark):
    p = panel(spark).where(f"not (rebalance_date = '{APR}' and sector = 'Health')")
    out = {r.ticker: r for r in an.rank_movement(p, MAY, ["Health"]).collect()}
    assert out["NOP"].previous_period == APR and out["NOP"].previous_rank is None


def test_entity_history_tells_absence_from_unscored(spark):
    history = lambda t: {r.rebalance_date: (r.present_in_universe, r.composite_score) for r in an.entity_history(panel(spark), t).collect()}
    assert history("TUV") == {MAR: (True, 1.4), APR: (False, None), MAY: (True, 2.6)}
    assert history("WXY")[MAR] == (True, None)


def test_rank_correlation_examples(spark):
    df = spark.createDataFrame(
        [(1.0, 4.0), (2.0, 3.0), (3.0, 2.0), (4.0, None), (math.inf, 0.0)], "value_score double, growth_score double"
    )
    out = {(r.left, r.right): r for r in an.score_correlations(df, ["value_score", "growth_score"]).collect()}
    assert out[("value_score", "growth_score")].rho == pytest.approx(-1.0)
    assert out[("value_score", "growth_score")].n == 3
    ties = spark.createDataFrame([(1.0, 4.0), (1.0, 3.0), (2.0, 2.0), (3.0, 1.0)], "value_score double, growth_score double")
    r = {(x.left, x.right): x for x in an.score_correlations(ties, ["value_score", "growth_score"]).collect()}
    assert r[("value_score", "growth_score")].rho == pytest.approx(-0.9486832980505138)
    const = spark.createDataFrame([(1.0, 4.0), (1.0, 3.0), (1.0, 2.0)], "value_score double, growth_score double")
    r = {(x.left, x.right): x for x in an.score_correlations(const, ["value_score", "growth_score"]).collect()}
    assert r[("value_score", "growth_score")].rho is None and r[("value_score", "growth_score")].n == 3


def test_panel_ranks_equal_ranks_of_one_sort(spark):
    values = [math.sin(i * i) * 4 for i in range(300)] + [3.0] * 40 + [-7.5, 0.0, -0.0, 0.001, 0.002]
    df = spark.createDataFrame([("a" if i % 3 else "b", v) for i, v in enumerate(values)], "g string, v double")
    both = an.panel_ranks(df, "v", ["g"], "ranked").withColumn("sorted", an.average_rank("v", ["g"]))
    assert both.count() == len(values) and both.where("ranked != sorted").isEmpty()


def test_distribution_and_histogram(spark):
    p = panel(spark)
    dist = an.score_distribution(p.where(f"rebalance_date = '{MAY}'")).first()
    assert (dist.universe_count, dist.available_count, dist.missing_count) == (6, 5, 1)
    assert (dist.q25, dist.median, dist.maximum) == (-0.35, 0.5, 2.6)
    hist = {r.bin: r.row_count for r in an.composite_histogram(p, MAY).collect()}
    assert len(hist) == 20 and {b for b, n in hist.items() if n} == {5, 8, 11, 13, 18}


def test_empty_input_gives_zero_counts(spark):
    empty = panel(spark).limit(0)
    assert an.pillar_coverage(empty).count() == 0
    dist = an.score_distribution(empty).first()
    assert dist.universe_count == 0 and dist.mean is None
    assert sum(r.row_count for r in an.composite_histogram(empty, MAY).collect()) == 0


def test_kpis_and_coverage(spark):
    k = an.period_kpis(panel(spark), MAY).first()
    assert (k.universe_count, k.eligible_count, k.excluded_count) == (6, 5, 1)
    assert k.universe_change == 2 and k.eligible_change == 1
    by_sector = an.eligibility_by_sector(panel(spark).where(f"rebalance_date = '{MAY}'")).collect()
    assert by_sector[-1].sector_label == "__MISSING_SECTOR__"


def test_screener_search_is_literal_and_ranks_come_first(spark):
    out = an.screener(panel(spark), MAY, search=" no ").collect()
    assert [(r.ticker, r.rank) for r in out] == [("NOP", 3)]
    assert an.screener(panel(spark), MAY, search="N.P").count() == 0


def test_top_signals_peers_and_pairs(spark):
    p = panel(spark)
    assert [r.ticker for r in an.top_signals(p, MAY, k=2).collect()] == ["TUV", "KLM"]
    assert [r.ticker for r in an.default_peers(p, "QRS", MAY).orderBy("position").collect()] == ["QRS", "TUV", "KLM"]
    pairs = an.paired_scores(p, MAY).collect()
    assert len(pairs) == 5 and pairs[0].paired_count == 5 and pairs[0].total_count == 6


def test_forward_returns_of_a_free_entry_are_unknown(spark):
    days = [d(2025, 3, 31), d(2025, 4, 1), d(2025, 4, 30), d(2025, 5, 1), d(2025, 5, 30), d(2025, 6, 2)]
    bars = [(t, day, p) for t, closes in {"KLM": (7, 8, 9, 10, 11, 12), "NOP": (1, 0, 2, 3, 4, 5)}.items() for day, p in zip(days, map(float, closes))]
    adjusted = spark.createDataFrame(bars, "ticker string, trade_date date, adjusted_close_price double")
    calendar = spark.createDataFrame([(MAR,), (APR,), (MAY,)], "rebalance_date date")
    out = {(r.ticker, r.rebalance_date): r.forward_return for r in an.forward_returns(panel(spark), adjusted, calendar).collect()}
    assert out["KLM", MAR] == pytest.approx(0.25) and out["NOP", MAR] is None


def test_baseline_counts_tell_absent_dates_from_unscored_ones(spark):
    summary = spark.createDataFrame([(MAR, 3), (APR, 4), (MAY, 6)], "rebalance_date date, universe_count int")
    baseline = spark.createDataFrame([(MAR, 0.0, None), (MAR, 0.0, 1.5), (APR, None, None)], "rebalance_date date, value_score double, composite_score double")
    out = {r.rebalance_date: (r.before_composite_count, r.before_value_count) for r in an.compare_to_baseline(summary, baseline).collect()}
    assert out == {MAR: (1, 2), APR: (0, 0), MAY: (None, None)}


def test_score_matrix_keeps_periods_without_members(spark):
    out = {(r.matrix, r.row_label): r for r in an.score_matrix(panel(spark), sectors=["Utilities"]).collect()}
    assert out["median", "Utilities"].growth_score == pytest.approx(1.125) and out["coverage", "2025-03-31"].value_score == 50.0
    none = {(r.matrix, r.row_label): r for r in an.score_matrix(panel(spark), sectors=["__MISSING_SECTOR__"]).collect()}
    assert none["coverage", "2025-03-31"].universe_count is None and none["coverage", "2025-05-30"].value_score == 0.0


def test_entity_profile_ranks_among_scored_peers(spark):
    signals = panel(spark).withColumn("momentum_status", F.lit("available"))
    rows = {r.input: r for r in an.entity_profile(signals, 550, 400, 200, ticker="NOP").collect()}
    assert len(rows) == 6 and (rows["fcf"].composite_rank, rows["fcf"].scored_count) == (3, 5)
    assert (rows["shares"].status, rows["shares"].age_days, rows["shares"].limit_days) == (None, 30, 400)
    assert {r.ticker for r in an.entity_profile(signals, 550, 400, 200).collect()} == {"KLM"}
