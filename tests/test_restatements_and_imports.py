"""Restated facts, and curated membership history from CSV."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest

from pitlane.operators import staging
from pitlane.plans import jobs
from pitlane.policy import Policy

d = dt.date


def test_only_lasting_changes_are_restatements(spark):
    reports = {
        "Changed": [(100.0, 1), (90.0, 2), (None, 3), (90.0, 2)],
        "Reverted": [(100.0, 1), (90.0, 2), (100.0, 3)],
        "NeverGiven": [(None, 1), (90.0, 2)],
        "FromZero": [(0.0, 1), (5.0, 2)],
        "NotANumber": [(float("nan"), 1), (float("nan"), 2)],
        "SameDay": [(7.0, 1), (9.0, 4), (8.0, 4)],
    }
    rows = [("1", tag, v, "USD", "10-Q", 2025, "Q1", None, d(2025, 3, 31), d(2025, 5, day)) for tag, values in reports.items() for v, day in values]
    staged = spark.createDataFrame(rows, (
        "cik string, metric_tag string, metric_value double, unit_of_measure string, filing_type string, fiscal_year int, "
        "fiscal_period string, period_start_date date, period_end_date date, filing_date date"
    ))
    out = {r.metric_tag: r for r in staging.fact_restatements(staged).collect()}
    assert set(out) == {"Changed", "FromZero", "SameDay"}
    changed = out["Changed"]
    assert (changed.first_value, changed.latest_value, changed.latest_filing_date, changed.filing_days) == (100.0, 90.0, d(2025, 5, 2), 3)
    assert changed.relative_change == pytest.approx(-0.1) and out["FromZero"].relative_change is None
    assert out["SameDay"].latest_value == 8.0


HEADER = "ticker,cik,company,valid_from,valid_to,membership_quality,identifier_quality,source_url\n"


def line(ticker="AA", cik="0001", company="Plain", start="2020-01-01", end="2021-01-01", url="https://example.org/a"):
    return f"{ticker},{cik},{company},{start},{end},effective,current_mapping,{url}\n"


def load(spark, folder, text, **options):
    path = os.path.join(folder, "history.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(HEADER + text)
    return jobs.run_history_import(SimpleNamespace(spark=spark, policy=Policy()), path, folder, **options)


def test_text_survives_the_import(spark, scratch):
    names = ['"Say ""hi"", Ltd"', " outer spaces ", "back\\slash\\", '"two\nlines"', '"carriage\r\nreturn"', '"lone\rreturn"', "Żółć é", '"\\"""', ""]
    out = load(spark, scratch, "".join(line(ticker=f"T{i}", company=n) for i, n in enumerate(names))).orderBy("ticker").collect()
    expected = ['Say "hi", Ltd', " outer spaces ", "back\\slash\\", "two\nlines", "carriage\r\nreturn", "lone\rreturn", "Żółć é", '\\"', None]
    assert [r.company for r in out] == expected
    assert {(r.cik, r.valid_from, r.is_valid) for r in out} == {("0001", d(2020, 1, 1), True)}
    assert jobs.read_current(spark, scratch, "membership_history").count() == len(names)


def test_invalid_rows_keep_the_stored_history(spark, scratch):
    load(spark, scratch, line())
    bad = line() + line() + line("BB", end="") + line("CC") + line("DD", url="http://example.org") + line("EE") + line("EE", start="2020-06-01", end="2022-01-01")
    out = load(spark, scratch, bad, stop_on_error=False)
    assert sorted(r.ticker for r in out.where("not is_valid").collect()) == ["AA", "AA", "BB", "DD", "EE", "EE"]
    with pytest.raises(jobs.GateError, match="invalid"):
        load(spark, scratch, bad)
    with pytest.raises(jobs.GateError, match="no rows"):
        load(spark, scratch, "")
    assert jobs.read_current(spark, scratch, "membership_history").count() == 1


def test_hindsight_replaces_only_restated_values(spark):
    day = d
    fact = lambda tag, value, filed: ("1", tag, value, "USD", "10-K", 2024, "FY", None, day(2024, 12, 31), filed)
    rows = [fact("A", 5.0, day(2025, 2, 1)), fact("A", 7.0, day(2026, 2, 1)), fact("B", 3.0, day(2025, 2, 1)), fact("C", None, day(2025, 2, 1)), fact("C", 4.0, day(2026, 2, 1))]
    staged = spark.createDataFrame(rows, "cik string, metric_tag string, metric_value double, unit_of_measure string, filing_type string, fiscal_year int, fiscal_period string, "
                                         "period_start_date date, period_end_date date, filing_date date")
    first = staging.first_reported_facts(staged)
    later = staging.with_hindsight(first, staging.fact_restatements(staged))
    assert {r.metric_tag: (r.metric_value, r.available_date) for r in later.collect()} == {"A": (7.0, day(2025, 2, 2)), "B": (3.0, day(2025, 2, 2)), "C": (None, day(2025, 2, 2))}
    assert [r.cik for r in staging.changed_facts(first, later).collect()] == ["1"] and staging.changed_facts(first, first).isEmpty()
