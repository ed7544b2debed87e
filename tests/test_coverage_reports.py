"""Coverage reports, input ages, stored-table refreshes and CSV export on three invented members, with values worked by hand."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pitlane.operators import analytics, audit, checks, refresh

DAY = dt.date(2025, 6, 30)
FULL, BARE, MIXED = "FULL", "BARE", "MIXED"  # has everything, nothing, and some of it


def frame(spark, columns, *rows):
    return spark.createDataFrame([(DAY, *row) for row in rows], f"rebalance_date date, ticker string, {columns}")


def members(spark):
    composite = frame(
        spark, "cik string, sector string, growth_score double, momentum_score double, value_score double, quality_score double, composite_score double",
        (FULL, "1", "Energy", 0.5, 0.5, 0.5, 0.5, 0.5), (BARE, None, None, None, None, None, None, None), (MIXED, "3", "Energy", 0.1, None, None, 0.2, None),
    )
    fcf = frame(
        spark, "ocf double, capex double, reported_shares_outstanding double, market_cap double, issuer_ticker_count int, fcf_yield_zscore double, "
        "period_end_date date, shares_measurement_date date, shares_source_tag string",
        (FULL, 9.0, 1.0, 10.0, 100.0, 1, 0.5, dt.date(2024, 12, 31), dt.date(2025, 4, 30), "Shares"), (MIXED, 9.0, None, 10.0, 0.0, 2, None, None, None, None),
    )
    sbc = frame(spark, "revenue double, sbc double, sbc_zscore double, period_end_date date", (FULL, 50.0, 2.0, 0.5, dt.date(2024, 12, 31)), (MIXED, 0.0, 2.0, None, dt.date(2025, 6, 30)))
    bars = spark.createDataFrame([(FULL, DAY, 12.5), (BARE, DAY - dt.timedelta(1), 3.0)], "ticker string, trade_date date, nominal_close_price double")
    return composite, fcf, sbc, bars


def test_flags_and_reports_of_coverage(spark):
    composite, fcf, sbc, bars = members(spark)
    flags = audit.coverage_flags(composite, fcf, sbc, bars)
    raised = {r.ticker: {c for c in audit.FLAG_COLUMNS if r[c]} for r in flags.collect()}
    assert raised[FULL] == set()
    assert raised[BARE] == set(audit.FLAG_COLUMNS) - {"multi_class_issuer"}
    assert raised[MIXED] == {
        "missing_price", "missing_capex", "unavailable_market_cap", "multi_class_issuer", "unavailable_sbc_revenue",
        "missing_fcf_score", "missing_sbc_score", "missing_momentum_score",
    }
    (total,) = audit.coverage_report(composite, flags).collect()
    assert (total.universe_count, total.growth_count, total.value_count, total.composite_count, total.composite_coverage_pct) == (3, 2, 1, 1, 33.33)
    assert (total.missing_price_count, total.missing_capex_count, total.missing_cik_count) == (2, 2, 1)
    by_sector = sorted((r.universe_count, r.composite_coverage_pct) for r in audit.coverage_report_by_sector(composite, flags).collect())
    assert by_sector == [(1, 0.0), (2, 50.0)]


def test_ages_of_inputs(spark):
    composite, fcf, sbc, bars = members(spark)
    later = frame(spark, "period_end_curr date", (FULL, dt.date(2025, 3, 31)))
    ages = {r.ticker: r[2:] for r in audit.input_ages(composite, fcf, sbc, later, later, bars).collect()}
    assert ages == {FULL: (181, 181, 91, 61, 91, 12.5, "Shares"), BARE: (None,) * 7, MIXED: (None, 0, None, None, None, None, None)}


def test_eligibility_and_exclusion_groups(spark):
    signals = frame(
        spark, "sector string, composite_score double, is_research_signal_eligible boolean, fcf_status string, sbc_status string",
        ("A", "Energy", 1.0, True, "available", "available"), ("B", "Energy", 1.0, False, "missing_annual_ocf", "available"),
        ("C", None, None, False, "available", None), ("D", None, None, None, None, "missing_sector"),
    )
    (row,) = analytics.eligibility_by_period(signals).collect()
    assert tuple(row) == (DAY, 4, 1, 2, 3, 25.0)
    assert {tuple(r) for r in analytics.exclusion_groups(signals).collect()} == {("has_value", 1), ("missing_fcf", 1), ("missing_sbc", 1), ("missing_fcf_and_sbc", 1)}


def test_fetched_entities_replace_their_stored_rows(spark):
    stored = spark.createDataFrame([("1", "old"), ("1", "older"), ("2", "kept"), (None, "nameless")], "cik string, v string")
    fresh = spark.createDataFrame([("1", "new"), ("3", "first")], "cik string, v string")
    found = lambda new: sorted(r.v for r in refresh.replace_entities(stored, new, F.col("cik"), "cik").collect())
    assert found(fresh) == ["first", "kept", "nameless", "new"] and found(fresh.limit(0)) == ["kept", "nameless", "old", "older"]


def test_csv_export_and_census(spark, tmp_path):
    folder = str(tmp_path / "report")
    analytics.export_csv(spark.createDataFrame([("b", None, 0.0), ("a", DAY, None)], "name string, day date, score double"), folder, ["name"])
    (part,) = [f for f in os.listdir(folder) if f.endswith(".csv")]
    with open(os.path.join(folder, part)) as file:
        assert file.read().splitlines() == ["name,day,score", "a,2025-06-30,", "b,,0.0"]
    for name, n in (("price_bars", 4), ("company_facts", 0)):
        spark.range(n).write.parquet(str(tmp_path / f"{name}.parquet"))
    census = checks.table_census(spark, str(tmp_path), ["price_bars", "company_facts", "member_lists"])
    assert {tuple(r) for r in census.collect()} == {("price_bars", True, 4, False), ("company_facts", True, 0, True), ("member_lists", False, 0, True)}
