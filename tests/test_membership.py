"""Membership upkeep on invented members, lists and registries."""

import datetime as dt
import json
from types import SimpleNamespace

import pytest

from pitlane.operators import membership as m
from pitlane.plans import jobs
from pitlane.policy import Policy
from pitlane.sources import RAW_SCHEMAS

d, ts = dt.date, dt.datetime
POLICY = Policy(as_of=d(2026, 5, 10), min_observation_list_size=2)


def table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def lists(spark, extra=()):
    """An April and a May list; April was revised later, when one member had already left."""
    return table(spark, "member_lists", [
        ("lists/2026/04/members.csv", ts(2026, 4, 2, 9), " lum ", "Lumen Yards"),
        ("lists/2026/04/members.csv", ts(2026, 4, 2, 9), "ORB", "Orbit Mills"),
        ("lists/2026/04/members.csv", ts(2026, 4, 20, 9), "LUM", "Lumen Yards"),
        ("lists/2026/05/members.csv", ts(2026, 5, 4, 23), "ORB", "Orbit Mills"),
        ("lists/2026/05/members.csv", ts(2026, 5, 4, 23), "VEX", "Vexil"),
        *extra,
    ])


def registry(spark, cik="0055"):
    return table(spark, "identifier_registry", [
        ("VEX", cik, "Vexil", d(2026, 1, 1), d(2027, 1, 1), "https://example.org/r", "sec_filing_crosscheck"),
    ])


def members(spark):
    return table(spark, "index_members", [("Lumen Yards", "LUM", "0011"), ("Orbit Mills", "orb", "")])


def build(spark, **tables):
    empty = {n: table(spark, n, []) for n in ("membership_history", "member_versions", "ticker_directory")}
    raw = {"member_lists": lists(spark), "index_members": members(spark), "identifier_registry": registry(spark)}
    return SimpleNamespace(spark=spark, policy=POLICY, raw=SimpleNamespace(**{**empty, **raw, **tables}))


def test_lists_become_windows_from_the_day_after_publication(spark):
    out = m.backfill_membership_history(lists(spark), members(spark), registry(spark), POLICY).collect()
    assert {(r.ticker, r.cik, r.valid_from, r.valid_to, r.identifier_quality) for r in out} == {
        ("LUM", "11", d(2026, 4, 3), d(2026, 5, 5), "current_mapping"),
        ("ORB", None, d(2026, 4, 3), d(2026, 5, 5), "unmapped"),
        ("ORB", None, d(2026, 5, 5), d(2026, 5, 11), "unmapped"),
        ("VEX", "55", d(2026, 5, 5), d(2026, 5, 11), "sec_filing_crosscheck"),
    }


def test_short_repeating_and_absent_lists_are_reported(spark):
    when = ts(2026, 3, 1)
    extra = [("lists/2026/03/members.csv", when, "ORB", "a"), ("lists/2026/03/members.csv", when, "ORB", "b"),
             ("lists/2026/02/members.csv", when, "ORB", "a")]
    out = m.observation_list_violations(lists(spark, extra), POLICY).collect()
    assert {(r.list_path[6:13], r.problem, r.row_count) for r in out} == {("2026/03", "repeated_symbol", 2), ("2026/02", "too_few_rows", 1)}
    assert m.observation_list_violations(lists(spark), POLICY.with_(as_of=d(2026, 4, 2))).first().problem == "no_usable_list"


def test_backfill_writes_only_when_nothing_speaks_against_it(spark, scratch):
    written = jobs.run_backfill(build(spark), scratch)
    assert written.count() == 4 == jobs.read_current(spark, scratch, "membership_history").count()
    effective = table(spark, "membership_history", [
        ("LUM", "11", "Lumen Yards", d(2020, 1, 1), d(2026, 1, 1), "effective", "current_mapping", "https://example.org")])
    twice = lists(spark, [("lists/2026/05/members.csv", ts(2026, 5, 4, 23), "VEX", "again")])
    other_id = table(spark, "index_members", [("Vexil", "VEX", "77")])
    for changed, reason in (({"membership_history": effective}, "effective"), ({"member_lists": twice}, "repeated_symbol"),
                            ({"index_members": other_id}, "conflict")):
        with pytest.raises(jobs.GateError, match=reason):
            jobs.run_backfill(build(spark, **changed), scratch)
    assert jobs.run_backfill(build(spark, membership_history=effective), scratch, stop_on_error=False).count() == 4
    assert jobs.read_current(spark, scratch, "membership_history").exceptAll(written).count() == 0


def test_member_refresh_writes_the_list_and_its_versions(spark, scratch):
    body = json.dumps({"1": {"cik_str": 12, "ticker": "ORB", "title": "Orbit Mills Inc"}})
    directory = table(spark, "ticker_directory", [(ts(2026, 5, 1), body)])
    versions = table(spark, "member_versions", [
        ("a", "ORBIT MILLS INC", "ORB", "12", ts(2026, 4, 1), ts(2026, 4, 1), None),
        ("b", "GONE", "GON", "", ts(2026, 4, 1), ts(2026, 4, 1), None),
    ])
    jobs.run_member_refresh(build(spark, ticker_directory=directory, member_versions=versions), scratch)
    now = jobs.read_current(spark, scratch, "index_members").collect()
    assert {(r.Ticker, r.CIK, r.Company) for r in now} == {("ORB", "12", "Orbit Mills Inc"), ("VEX", "55", "VEXIL")}
    history = {r.Ticker: r for r in jobs.read_current(spark, scratch, "member_versions").collect()}
    assert history["ORB"].version_id == "a" and history["ORB"].valid_to is None
    assert history["GON"].valid_to == history["VEX"].valid_from and history["VEX"].valid_to is None


def test_capturing_the_same_list_twice_changes_nothing(spark):
    day = ts(2026, 5, 10)
    once = m.member_version_history(table(spark, "member_versions", []), members(spark), day)
    columns = RAW_SCHEMAS["member_versions"].names
    stored = once.select(*[once[c].cast(RAW_SCHEMAS["member_versions"][c].dataType) for c in columns])
    again = m.member_version_history(stored, members(spark), day)
    assert once.count() == 2 and again.exceptAll(once).count() == 0


def test_ledger_is_written_without_tickers_that_never_succeeded(spark, scratch):
    day = POLICY.as_of
    log = table(spark, "fetch_log", [(day, s, e, "ok", 3, ts(2026, 5, 10, 7)) for s, e in (("prices", "LUM"), ("facts", "11"))])
    ledger = table(spark, "refresh_ledger", [("ORB", d(2026, 5, 1)), ("NIL", None)])
    plan = jobs.run_ledger_update(build(spark, fetch_log=log, refresh_ledger=ledger), scratch).collect()
    assert {(r.ticker, r.pending) for r in plan} == {("LUM", False), ("ORB", True)}
    stored = jobs.read_current(spark, scratch, "refresh_ledger").collect()
    assert {tuple(r) for r in stored} == {("LUM", day), ("ORB", d(2026, 5, 1))}


def test_every_problem_of_a_history_is_named(spark):
    ok, label = "https://example.org", "effective"
    history = table(spark, "membership_history", [
        ("LUM", "1", "x", d(2020, 1, 1), d(2021, 1, 1), label, "", ok),
        ("ORB", "2", "x", d(2020, 1, 1), d(2021, 6, 1), label, "", ok),
        ("ORB", "2", "x", d(2021, 1, 1), d(2022, 1, 1), label, "", ok),
        ("VEX", "3", "x", d(2020, 1, 1), None, "Effective ", "", "http://example.org"),
        ("", "4", "x", d(2020, 1, 1), d(2020, 1, 1), label, "", ok),
    ])
    found = sorted((r.ticker, r.problem) for r in m.history_violations(history).collect())
    assert found == [("", "empty_ticker"), ("", "empty_window"), ("ORB", "overlap"), ("ORB", "overlap"), ("VEX", "bad_label"),
                     ("VEX", "insecure_source"), ("VEX", "missing_end")]


def test_registry_problems_are_named(spark):
    reg = table(spark, "identifier_registry", [
        ("LUM", "01", "x", d(2020, 1, 1), d(2021, 1, 1), "https://example.org", ""),
        ("LUM", "02", "x", d(2020, 7, 1), d(2022, 1, 1), "http://example.org", ""),
        ("ORB", "03", "x", d(2020, 1, 1), d(2019, 1, 1), "https://example.org", ""),
    ])
    found = {(r.normalised_cik, r.problem) for r in m.registry_violations(reg).collect()}
    assert found == {("1", "overlap"), ("2", "overlap"), ("2", "insecure_source"), ("3", "empty_window")}
