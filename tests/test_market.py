"""The equal-weight index, betas, contributions, score regressions and spreads on small invented prices and scores."""

import datetime as dt

import numpy as np
import pytest

from pitlane.operators import analytics, backtest, market, regression

d = dt.date
MEMBERS = "ticker string, cik string, company string, valid_from timestamp_ntz, valid_to timestamp_ntz, membership_quality string, identifier_quality string, source_url string"
PRICES = "ticker string, trade_date date, adjusted_close_price double"


def timeline(spark, windows):
    """windows: (ticker, first day, last day or None); an issuer's id is its ticker."""
    at = lambda day: day and dt.datetime.combine(day, dt.time())
    return spark.createDataFrame([(t, t, t, at(a), at(b), "effective", "current_mapping", "https://list") for t, a, b in windows], MEMBERS)


def build(spark, closes, windows):
    adjusted = spark.createDataFrame([(t, day, c) for t, by_day in closes.items() for day, c in by_day.items()], PRICES)
    returns, members = market.daily_returns(adjusted), market.members_on(adjusted, timeline(spark, windows))
    return adjusted, returns, members, market.index_holdings(returns, members)


def test_contributions_add_up_to_the_compounded_return(spark):
    days = [d(2025, 1, 30), d(2025, 1, 31), d(2025, 2, 3), d(2025, 2, 4), d(2025, 2, 5)]
    closes = {
        "AA": dict(zip(days, (10.0, 11.0, 22.0, 22.0, 11.0))),
        "BB": dict(zip(days, (10.0, 10.0, 10.0, 20.0, 20.0))),
        "CC": {days[0]: 5.0, days[2]: 50.0, days[3]: None, days[4]: 50.0},  # never two sessions in a row
        "DD": dict(zip(days, (1.0, 9.0, 9.0, 9.0, 90.0))),  # leaves the index before its last rise
    }
    windows = [("AA", days[0], None), ("BB", days[1], None), ("CC", days[0], None), ("DD", days[2], days[3])]
    rows = {(r.month, r.ticker): r for r in market.index_contribution(build(spark, closes, windows)[3]).collect()}
    jan, feb = d(2025, 1, 1), d(2025, 2, 1)
    assert set(rows) == {(jan, "AA"), (feb, "AA"), (feb, "BB"), (feb, "DD")}
    assert rows[jan, "AA"].contribution == pytest.approx(0.1) == rows[jan, "AA"].month_return
    # Index: +50 % (AA +100 %, BB 0), then +1/3 (AA 0, BB +100 %, DD 0), then -25 % (AA -50 %, BB 0).
    assert rows[feb, "AA"].contribution == pytest.approx(0.5 + 1.5 * 4 / 3 * -0.25)
    assert rows[feb, "BB"].contribution == pytest.approx(1.5 / 3) and rows[feb, "DD"].contribution == pytest.approx(0)
    assert rows[feb, "AA"].month_return == pytest.approx(1.5 * 4 / 3 * 0.75 - 1)
    assert [rows[feb, t].sessions for t in ("AA", "BB", "DD")] == [3, 3, 1]


def test_beta_needs_enough_returns_and_a_moving_index(spark):
    days = [d(2025, 3, 3) + dt.timedelta(i) for i in range(7)]
    steps = (0.1, -0.1, 0.2, 0.0, 0.1, 0.05)
    path = lambda size: dict(zip(days, 10 * np.cumprod([1.0, *(1 + size * s for s in steps)]).round(12).tolist()))
    closes = {"AA": path(1), "BB": path(3), "CC": dict.fromkeys(days, 4.0)}
    del closes["BB"][days[6]]
    adjusted, returns, members, holdings = build(spark, closes, [("AA", days[0], None), ("BB", days[0], None), ("LATE", days[6], None)])
    out = {(r.trade_date, r.ticker): r for r in market.rolling_beta(returns, members, market.index_returns(holdings), 4).collect()}
    assert len(out) == 15 and ("CC" not in {t for _, t in out})
    assert out[days[3], "AA"].beta is None and out[days[6], "BB"].beta is None and out[days[6], "LATE"].beta is None
    # The index moves by twice AA's step, the mean of one and three times.
    assert out[days[4], "AA"].beta == pytest.approx(0.5) and out[days[5], "BB"].beta == pytest.approx(1.5)
    assert out[days[4], "AA"].correlation == pytest.approx(1)


def test_prices_drift_after_results(spark):
    days = [d(2025, 5, 1) + dt.timedelta(i) for i in range(4)]
    closes = {"AA": dict(zip(days, (10.0, 11.0, 11.0, 12.1))), "BB": dict.fromkeys(days, 5.0)}
    adjusted, returns, _, holdings = build(spark, closes, [("AA", days[0], days[2]), ("BB", days[0], None)])
    quarter = lambda end, value, known: ("AA", "NetIncomeLoss", "USD", end - dt.timedelta(90), end, value, known, 90)
    facts = [quarter(d(2024, 3, 31), 5.0, d(2024, 4, 20)), quarter(d(2025, 3, 31), 7.0, days[1]), quarter(d(2025, 12, 31), 7.0, days[1])]
    schema = "cik string, metric_tag string, unit_of_measure string, period_start_date date, period_end_date date, metric_value double, available_date date, period_duration_days long"
    events = market.income_surprises(spark.createDataFrame(facts, schema))
    assert [tuple(x) for x in events.collect()] == [("AA", days[1], "up")]
    rows = market.filing_drift(events, returns, market.index_returns(holdings), adjusted, timeline(spark, [("AA", days[0], days[2]), ("BB", days[0], None)])).orderBy("day").collect()
    # AA rises by a tenth on day 0, half of it with the index; on day 2 it has left, and the index stands still.
    assert [(r.direction, r.day, r.events) for r in rows] == [("up", 0, 1), ("up", 1, 1), ("up", 2, 1)]
    assert [r.mean_abnormal_return for r in rows] == pytest.approx([0.05, 0, 0.1]) and rows[2].cumulative_return == pytest.approx(0.15)


def scored(spark, by_date):
    """by_date: {date: rows of the four pillar scores}; the composite is their mean."""
    rows = [(day, f"T{i:02}", True, True, *map(float, s), float(np.mean(s))) for day, scores in by_date.items() for i, s in enumerate(scores)]
    return spark.createDataFrame(rows, "rebalance_date date, ticker string, is_score_eligible boolean, is_research_signal_eligible boolean, " + ", ".join(f"{s} double" for s in analytics.SCORES))


def test_overlapping_pillars_show_in_the_regression(spark):
    r = np.random.default_rng(4)
    free = r.normal(size=(12, 4))
    copied, flat = free.copy(), free.copy()
    copied[:, 1] = 2 * copied[:, 0]
    flat[:, 3] = 1
    table = scored(spark, {d(2025, 1, 31): free, d(2025, 2, 28): copied, d(2025, 3, 31): flat, d(2025, 4, 30): free[:5]})
    out = {(x.rebalance_date.month, x.score): x for x in regression.score_collinearity(table).collect()}
    others = np.column_stack([np.ones(12), free[:, 1:]])
    left = free[:, 0] - others @ np.linalg.lstsq(others, free[:, 0], rcond=None)[0]
    assert out[1, "value_score"].vif == pytest.approx(free[:, 0].var() / left.var())
    assert out[2, "value_score"].r_squared == pytest.approx(1) and out[2, "value_score"].vif is None and out[2, "quality_score"].vif >= 1
    assert out[3, "quality_score"].r_squared is None and out[3, "value_score"].vif >= 1
    assert out[4, "value_score"].members == 5 and out[4, "value_score"].r_squared is None


def test_factor_returns_find_what_each_score_earned(spark):
    r = np.random.default_rng(5)
    dates = [d(2025, m, 28) for m in range(1, 6)]
    scores, earned = {day: r.normal(size=(9, 4)) for day in dates}, {day: r.normal(size=4) for day in dates}
    scores[dates[4]][:, 2] = 0  # a score that doesn't vary
    returns = [(day, f"T{i:02}", float(0.3 + s @ earned[day]), "complete") for day in dates for i, s in enumerate(scores[day])]
    table = spark.createDataFrame(returns, "rebalance_date date, ticker string, forward_return double, status string")
    out = {(x.rebalance_date, x.score): x for x in regression.factor_returns(scored(spark, scores), table).collect()}
    assert {day for day, _ in out} == set(dates[:4])
    for i, score in enumerate(analytics.PILLAR_SCORES):
        own = np.array([earned[day][i] for day in dates[:4]])
        assert [out[day, score].factor_return for day in dates[:4]] == pytest.approx(own)
        u = own - own.mean()
        error = np.sqrt(u @ u + 1.5 * u[1:] @ u[:-1] + u[2:] @ u[:-2] + 0.5 * u[3:] @ u[:-3]) / 4
        assert out[dates[0], score].std_error == pytest.approx(error) and out[dates[0], score].t_stat == pytest.approx(own.mean() / error)


def test_weights_follow_past_success_only(spark):
    ends = [d(2025, 1, 31), d(2025, 2, 28), d(2025, 3, 31), d(2025, 4, 30)]
    after = [d(2025, 2, 3), d(2025, 3, 3), d(2025, 4, 1)]
    ranks = np.arange(5)
    good, poor = ranks, ranks[::-1]
    table = scored(spark, {day: np.column_stack([good, poor, good, poor]) for day in ends})
    closes = [(f"T{i:02}", day, float((10 + i) ** k)) for i in range(5) for k, day in enumerate(after)] + [("X", day, 1.0) for day in ends]
    calendar = spark.createDataFrame([(x,) for x in ends], "rebalance_date date")
    out = {x.rebalance_date: x for x in backtest.walk_forward_weights(table, spark.createDataFrame(closes, PRICES), calendar, 1).collect()}
    first, third = out[ends[0]], out[ends[2]]
    assert (first.value_weight, first.growth_weight, first.history_periods) == (0.25, 0.25, 0) and first.equal_ic is None
    # The first holding period ends on March 3, so only the end of March knows it.
    assert out[ends[1]].history_periods == 0 and out[ends[1]].weighted_ic is None
    assert (third.value_weight, third.growth_weight, third.momentum_weight, third.history_periods) == (0.5, 0, 0.5, 1)
    assert third.weighted_ic is None and len(out) == 4


def test_quintiles_against_all_members(spark):
    rows = [(d(2025, m, 28), p, g, n) for m, (q, a) in enumerate([(0.1, 0.05), (-0.1, -0.05), (0.3, 0.15)], 1) for p, g, n in (("Q1", q, q), ("ALL", a, a - 1))]
    rows += [(d(2025, 4, 28), "Q1", None, None), (d(2025, 1, 28), "Q2", 0.2, 0.2)]
    periods = spark.createDataFrame(rows, "rebalance_date date, portfolio string, gross_return double, net_return double")
    out = {x.portfolio: x for x in backtest.benchmark_comparison(periods).collect()}
    assert set(out) == {"Q1", "Q2"} and out["Q1"].periods == 3
    assert out["Q1"].beta == pytest.approx(2) and out["Q1"].alpha == pytest.approx(0, abs=1e-12) and out["Q1"].active_return == pytest.approx(12 * 0.05)
    assert out["Q1"].information_ratio == pytest.approx(0.6 / (12**0.5 * np.std([0.05, -0.05, 0.15], ddof=1)))
    assert out["Q2"].active_return == pytest.approx(1.8) and (out["Q2"].tracking_error, out["Q2"].beta, out["Q2"].alpha) == (None, None, None)


def test_range_of_the_mean_spread(spark):
    r = np.random.default_rng(6)
    own = r.normal(0.02, 0.05, 24)
    rows = [("value_score", d(2024 + m // 12, m % 12 + 1, 1), float(x)) for m, x in enumerate(own)] + [("growth_score", d(2024, 1, 1), 0.5)]
    spreads = spark.createDataFrame(rows, "score string, rebalance_date date, spread double")
    out = {x.score: x for x in backtest.bootstrap_spread(spreads, 8000).collect()}
    assert set(out) == set(analytics.SCORES) and out == {x.score: x for x in backtest.bootstrap_spread(spreads.repartition(3), 8000).collect()}
    assert (out["growth_score"].periods, out["growth_score"].mean_spread, out["growth_score"].low) == (1, 0.5, None)
    assert (out["quality_score"].periods, out["quality_score"].mean_spread) == (0, None)
    starts = r.integers(0, 24, (100000, 8))
    low, high = np.quantile(own[(starts[:, :, None] + np.arange(3)) % 24].mean((1, 2)), [0.025, 0.975])
    value = out["value_score"]
    assert value.mean_spread == pytest.approx(own.mean()) and max(abs(value.low - low), abs(value.high - high)) < 0.05 * (high - low)
