"""Portfolios, their performance, score decay and market breadth on small invented prices."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pitlane.operators import analytics, backtest, universe

d = dt.date
JAN, FEB, MAR, APR = d(2025, 1, 31), d(2025, 2, 28), d(2025, 3, 31), d(2025, 4, 30)
IN = {JAN: d(2025, 2, 3), FEB: d(2025, 3, 3), MAR: d(2025, 4, 1)}
TICKERS = ["AA", "BB", "CC", "DD", "EE"]


def prices(spark, closes):
    """closes: {ticker: {day: close}}; every rebalance date is a session as well."""
    rows = [(t, day, float(c)) for t, by_day in closes.items() for day, c in by_day.items()]
    rows += [("SESSION", day, 1.0) for day in (JAN, FEB, MAR, APR, *IN.values())]
    return spark.createDataFrame(rows, "ticker string, trade_date date, adjusted_close_price double")


def signals(spark, members):
    """members: {date: tickers}, scored in their order; all are eligible."""
    rows = [(day, t, True, *[float(i)] * 5) for day, tickers in members.items() for i, t in enumerate(tickers)]
    scores = ", ".join(f"{s} double" for s in analytics.SCORES)
    return spark.createDataFrame(rows, f"rebalance_date date, ticker string, is_research_signal_eligible boolean, {scores}")


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame([(x,) for x in (JAN, FEB, MAR, APR)], "rebalance_date date")


@pytest.fixture(scope="module")
def adjusted(spark):
    flat = {day: 10 for day in IN.values()}
    return prices(spark, {
        "AA": {IN[JAN]: 10, IN[FEB]: 20, IN[MAR]: 20},
        "BB": {IN[JAN]: 10, d(2025, 2, 14): 5},  # its last close lies before the exit day
        "CC": flat, "DD": flat, "EE": flat, "FF": flat,
    })


def test_portfolios_trade_from_grown_weights(spark, calendar, adjusted):
    s = signals(spark, {JAN: TICKERS, FEB: ["AA", "CC", "DD", "EE", "FF"], MAR: ["AA", "CC", "DD", "EE"]})
    holdings = backtest.portfolio_holdings(s, adjusted, calendar)
    rows = {(r.rebalance_date, r.portfolio): r for r in backtest.portfolio_periods(holdings, calendar, 10).collect()}
    assert {day for day, _ in rows} == {JAN, FEB}  # four members are too few in March
    first, second = rows[JAN, "ALL"], rows[FEB, "ALL"]
    assert (first.entry_date, first.exit_date, first.positions, first.stale_exits) == (IN[JAN], IN[FEB], 5, 1)
    assert first.gross_return == pytest.approx((1 - 0.5) / 5) and first.traded_weight == pytest.approx(1)
    assert first.net_return == pytest.approx(0.1 - 0.001)
    # Grown to 2, 0.5, 1, 1, 1 of 5.5; BB is sold and FF bought.
    assert second.traded_weight == pytest.approx((2 / 5.5 - 0.2) + 0.5 / 5.5 + 3 * (0.2 - 1 / 5.5) + 0.2)
    assert second.one_way_turnover == pytest.approx(second.traded_weight / 2)
    assert rows[JAN, "Q1"].gross_return == pytest.approx(1) and rows[FEB, "Q1"].traded_weight == pytest.approx(0)
    assert rows[JAN, "Q2"].gross_return == pytest.approx(-0.5) and rows[FEB, "Q2"].traded_weight == pytest.approx(2)


def test_open_period_has_no_return_yet(spark, calendar, adjusted):
    s = signals(spark, {MAR: ["AA", "CC", "DD", "EE", "FF"]})
    row = backtest.portfolio_periods(backtest.portfolio_holdings(s, adjusted, calendar), calendar).where("portfolio = 'ALL'").first()
    assert (row.entry_date, row.exit_date, row.stale_exits, row.gross_return, row.net_return) == (IN[MAR], None, None, None, None)
    assert row.positions == 5 and row.traded_weight == pytest.approx(1)


def test_performance_of_a_known_curve(spark):
    rows = [(JAN, "ALL", 0.1, 0.5), (FEB, "ALL", -0.5, 0.1), (MAR, "ALL", 0.2, 0.3), (APR, "ALL", None, 0.9), (JAN, "Q1", -0.25, 1.0), (JAN, "Q5", -1.5, 1.0)]
    periods = spark.createDataFrame(rows, "rebalance_date date, portfolio string, net_return double, one_way_turnover double")
    out = {r.portfolio: r for r in backtest.portfolio_performance(periods).collect()}
    all_ = out["ALL"]
    mean = -0.2 / 3
    volatility = math.sqrt(sum((x - mean) ** 2 for x in (0.1, -0.5, 0.2)) / 2) * math.sqrt(12)
    assert (all_.periods, all_.total_return, all_.max_drawdown) == (3, pytest.approx(0.66 - 1), pytest.approx(-0.5))
    assert all_.annualized_return == pytest.approx(0.66**4 - 1) and all_.volatility == pytest.approx(volatility)
    assert all_.sharpe == pytest.approx(12 * mean / volatility) and all_.mean_turnover == pytest.approx(0.3)
    assert (out["Q1"].max_drawdown, out["Q1"].volatility, out["Q1"].sharpe) == (-0.25, None, None)
    assert out["Q5"].annualized_return is None


def test_score_decay_agrees_with_the_monthly_correlation(spark, calendar):
    closes = {t: {IN[JAN]: 10, IN[FEB]: 10 + i * (-1) ** i, IN[MAR]: 12 + i} for i, t in enumerate(TICKERS)}
    adjusted = prices(spark, closes)
    s = signals(spark, {JAN: TICKERS, FEB: TICKERS, MAR: TICKERS})
    out = {(r.score, r.horizon_months): r for r in backtest.factor_ic_decay(s, adjusted, calendar, (1, 2, 3)).collect()}
    assert len(out) == 15
    monthly = analytics.rank_ic(s, analytics.forward_returns(s, adjusted, calendar)).agg(F.avg("ic")).first()[0]
    one, two, three = (out["composite_score", h] for h in (1, 2, 3))
    assert (one.periods, one.mean_ic) == (2, pytest.approx(monthly)) and one.ic_ir == pytest.approx(one.mean_ic / one.ic_std)
    assert (two.periods, two.mean_ic, two.ic_std, two.ic_ir) == (1, pytest.approx(1), None, None)
    assert (three.periods, three.mean_ic) == (0, None)


def test_breadth_against_plain_averages(spark):
    days = [d(2024, 1, 1) + dt.timedelta(i) for i in range(230)]
    closes = {"AA": [100 + 9 * math.sin(i / 7) for i in range(230)], "BB": [50.1] * 230, "CC": [10.0 + i for i in range(60)]}
    bars = [(t, day, c) for t, values in closes.items() for day, c in zip(days, values)]
    adjusted = spark.createDataFrame(bars, "ticker string, trade_date date, adjusted_close_price double")
    windows = [(t, days[40], None, "effective") for t in closes] + [("AA", days[45], None, "effective"), ("DD", days[229], None, "effective"), ("BB", days[0], None, "live_observation")]
    timeline = spark.createDataFrame(windows, "ticker string, valid_from date, valid_to date, membership_quality string").withColumns(
        {c: F.col(c).cast("timestamp_ntz") for c in ("valid_from", "valid_to")}
    )
    out = {r.trade_date: r for r in universe.market_breadth(adjusted, timeline).collect()}
    assert set(out) == set(days[40:])
    for i, day in enumerate(days[40:], 40):
        row = out[day]
        assert row.member_count == (4 if i == 229 else 3)
        for span, count, share in ((50, row.with_ma50, row.pct_above_ma50), (200, row.with_ma200, row.pct_above_ma200)):
            known = [v for v in closes.values() if span <= i + 1 <= len(v)]
            above = sum(v[i] > sum(v[i + 1 - span : i + 1]) / span * (1 + 1e-9) for v in known)
            assert count == len(known) and share == (pytest.approx(100 * above / len(known)) if known else None)
