"""Document parsing, refresh gates and ledgers on invented documents and tables."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from pitlane.operators import documents, membership, refresh, sectors, universe
from pitlane.operators.staging import first_reported_facts, stage_company_facts
from pitlane.plans import jobs
from pitlane.policy import Policy
from pitlane.sources import read_raw
from pitlane.streaming import stream_first_reported_facts

# An invented company-facts document: one kept us-gaap concept (20-F and 10-K entries, one with an
# unreadable value and one with an impossible date), a cover-page dei concept, and an IFRS concept.
DOC = {
    "cik": 1,
    "entityName": "Example Co",
    "facts": {
        "us-gaap": {
            "Revenues": {"label": "Revenues", "units": {"usd": [
                {"start": "2024-01-01", "end": "2024-12-31", "val": 100.0, "fy": 2024, "fp": "FY",
                 "form": "20-F", "filed": "2025-02-01"},
                {"start": "2023-01-01", "end": "2023-12-31", "val": "n/a", "fy": 2024, "fp": "FY",
                 "form": "10-K", "filed": "2025-02-01"},
                {"start": "2023-01-01", "end": "2023-12-31", "val": 90.0, "fy": 2024, "fp": "FY",
                 "form": "10-K", "filed": "2025-02-30"},
                {"start": "2023-01-01", "end": "2023-12-31", "val": 80.0, "fy": 2024, "fp": "FY",
                 "form": "8-K", "filed": "2025-02-01"},
            ]}},
            "Goodwill": {"label": "Goodwill", "units": {"USD": [
                {"end": "2024-12-31", "val": 5.0, "form": "10-K", "filed": "2025-02-01"}]}},
        },
        "dei": {"EntityCommonStockSharesOutstanding": {"label": "Shares", "units": {"shares": [
            {"end": "2025-01-20", "val": 1000, "form": "10-K", "filed": "2025-02-01"}]}}},
        "ifrs-full": {"Revenue": {"label": "Revenue", "units": {"EUR": [
            {"start": "2024-01-01", "end": "2024-12-31", "val": 7.0, "form": "20-F", "filed": "2025-02-01"}]}}},
    },
}


def docs(spark, bodies):
    rows = [(cik, dt.datetime(2026, 11, 1), body) for cik, body in bodies]
    return spark.createDataFrame(rows, "cik string, fetched_at timestamp_ntz, body string")


def test_flatten_keeps_listed_concepts_and_forms(spark):
    df = docs(spark, [("0000000001", json.dumps(DOC))])
    out = {(r.tag, r.form, r.unit, r.value) for r in documents.flatten_company_facts(df).collect()}
    assert out == {("Revenues", "20-F", "usd", 100.0), ("dei:EntityCommonStockSharesOutstanding", "10-K", "shares", 1000.0)}
    assert {r.cik for r in documents.flatten_company_facts(df).collect()} == {"1"}


def test_profile_statuses(spark):
    mismatched = dict(DOC, cik=99)
    only_ifrs = dict(DOC, cik=3, facts={"ifrs-full": DOC["facts"]["ifrs-full"]})
    df = docs(spark, [("0000000001", json.dumps(DOC)), ("0000000002", json.dumps(mismatched)),
                      ("0000000003", json.dumps(only_ifrs)), ("0000000004", json.dumps(DOC)[:50])])
    out = {r.cik: r for r in documents.profile_fact_documents(df).collect()}
    assert out["1"].status == "refreshed" and out["1"].namespaces == ["dei", "ifrs-full", "us-gaap"]
    assert out["2"].status == "failed" and out["4"].status == "failed" and out["4"].entity_name is None
    assert out["3"].status == "unsupported_taxonomy_or_forms" and out["3"].fact_count == 0


def test_ticker_directory_last_entry_wins(spark):
    body1 = json.dumps({"1": {"cik_str": 5, "ticker": "AAA", "title": "Old"}, "3": {"cik_str": 9, "ticker": "BBB", "title": "B"}})
    body2 = json.dumps({"10": {"cik_str": 7, "ticker": "AAA", "title": "New"}})
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1), body1), (dt.datetime(2026, 1, 2), body2)],
                               "fetched_at timestamp_ntz, body string")
    out = {r.ticker: (r.cik, r.title) for r in documents.flatten_ticker_directory(df).collect()}
    assert out == {"AAA": ("7", "New"), "BBB": ("9", "B")}


def test_upsert_keeps_unrefreshed_keys(spark):
    old = spark.createDataFrame([("A", "x"), ("B", "y")], "ticker string, sector string")
    new = spark.createDataFrame([("B", "z")], "ticker string, sector string")
    assert {tuple(r) for r in refresh.upsert_keep_last(old, new, ["ticker"]).collect()} == {("A", "x"), ("B", "z")}


def test_sector_gate_partial_and_rejected(spark):
    members = spark.createDataFrame([(f"T{i}", f"C{i}", "") for i in range(10)], "Ticker string, Company string, CIK string")
    history = spark.createDataFrame([], "ticker string")
    day = dt.datetime(2026, 11, 2, 9)
    nine = spark.createDataFrame([(f"T{i}", "Tech", None, day) for i in range(9)],
                                 "ticker string, sector string, industry string, fetched_at timestamp_ntz")
    assert sectors.sector_refresh_gate(nine, members, history).first().status == "partial"
    one = nine.limit(1)
    assert sectors.sector_refresh_gate(one, members, history).first().status == "rejected"


def test_history_truncation_guard(spark):
    stored = spark.createDataFrame([("A", dt.date(2025, 1, 2)), ("A", dt.date(2025, 1, 3))], "ticker string, trade_date date")
    fresh = stored.limit(0).unionByName(spark.createDataFrame([("A", dt.date(2025, 1, 3))], stored.schema))
    assert refresh.history_truncation_guard(stored, fresh).first().ticker == "A"


def test_enrichment_fills_conflicts_and_overhangs(spark):
    reg = spark.createDataFrame(
        [("AAA", "00042", "A", dt.date(2020, 1, 1), dt.date(2025, 1, 1), "https://x", "sec_filing_crosscheck")],
        "ticker string, cik string, company string, valid_from date, valid_to date, source_url string, identifier_quality string",
    )
    hist = spark.createDataFrame(
        [
            ("AAA", "", "A", dt.date(2021, 1, 1), dt.date(2022, 1, 1), "effective", "unmapped", "https://x"),
            ("AAA", "7", "A", dt.date(2021, 1, 1), dt.date(2022, 1, 1), "effective", "current_mapping", "https://x"),
            ("AAA", None, "A", dt.date(2021, 1, 1), dt.date(2026, 1, 1), "effective", "unmapped", "https://x"),
        ],
        "ticker string, cik string, company string, valid_from date, valid_to date, membership_quality string, "
        "identifier_quality string, source_url string",
    )
    out = sorted(membership.enrich_membership_history(hist, reg).collect(), key=lambda r: (str(r.valid_to), str(r.cik)))
    assert (out[0].cik, out[0].identifier_quality, out[0].conflict) == ("42", "sec_filing_crosscheck", False)
    assert out[1].cik == "7" and out[1].conflict
    assert out[2].cik is None and not out[2].conflict


def test_refresh_ledger_needs_prices_and_facts(spark):
    as_of = dt.date(2026, 11, 2)
    members = spark.createDataFrame([("AAA", "A", "0001"), ("BBB", "B", "2"), ("CCC", "C", "")],
                                    "Ticker string, Company string, CIK string")
    history = spark.createDataFrame([("DDD",)], "ticker string")
    ledger = spark.createDataFrame([("BBB", as_of)], "ticker string, last_updated date")
    ts = dt.datetime(2026, 11, 2, 8)
    log = spark.createDataFrame(
        [(as_of, "prices", "AAA", "failed", 0, ts), (as_of, "prices", "AAA", "ok", 5, ts), (as_of, "facts", "1", "ok", 9, ts),
         (as_of, "prices", "CCC", "ok", 5, ts)],
        "run_date date, source string, entity string, status string, row_count bigint, logged_at timestamp_ntz",
    )
    out = {r.ticker: r for r in refresh.plan_daily_refresh(ledger, log, members, history, as_of).collect()}
    assert not out["AAA"].pending and out["AAA"].last_updated == as_of
    assert not out["BBB"].pending
    assert out["CCC"].pending and out["DDD"].pending and out["DDD"].last_updated is None


def test_stream_matches_batch_in_any_arrival_order(spark, data_dir, scratch):
    raw = read_raw(spark, os.path.join(data_dir, "sf0.001"), "company_facts")
    landing = os.path.join(scratch, "landing")
    # Land the facts as four files in reverse filing order, so corrections arrive before originals.
    parts = raw.withColumn("_part", F.abs(F.hash("cik", "tag", "filing_date")) % 4)
    for i in range(4):
        parts.where(F.col("_part") == 3 - i).drop("_part").orderBy(F.col("filing_date").desc()) \
            .coalesce(1).write.parquet(os.path.join(landing, f"part={i}"))
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(landing) for f in fs if f.endswith(".parquet")]
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for i, f in enumerate(sorted(files, reverse=True)):
        os.link(f, os.path.join(flat, f"batch-{i}.parquet"))
    streamed = stream_first_reported_facts(spark, flat, os.path.join(scratch, "state"), Policy(), max_files_per_trigger=1)
    batch = first_reported_facts(stage_company_facts(raw))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_only_numbers_in_whole_documents_become_facts(spark):
    entry = {"end": "2025-03-31", "form": "10-Q", "filed": "2025-05-02"}
    body = {"cik": 8, "entityName": "Invented Mills", "facts": {"us-gaap": {"Assets": {"label": "Assets", "units": {
        "USD": [dict(entry, val=v) for v in ("NaN", "Infinity", "5d", 61.5, -7)]}}}}}
    one = dict(body, facts={"us-gaap": {"Assets": {"label": "Assets", "units": {"USD": [dict(entry, val=3)]}}}})
    df = docs(spark, [("8", json.dumps(body)), ("8", json.dumps(one)), ("8", json.dumps(body) + " and more")])
    assert sorted(r.value for r in documents.flatten_company_facts(df).collect()) == [-7.0, 3.0, 61.5]
    assert sorted((r.status, r.fact_count) for r in documents.profile_fact_documents(df).collect()) == [
        ("failed", 0), ("refreshed", 1), ("refreshed", 2)]


def test_a_second_run_on_the_same_date_reads_the_version_it_follows(spark, scratch):
    jobs.write_version(spark.range(3), scratch, "t", "2026-11-02")
    jobs.write_version(jobs.read_current(spark, scratch, "t").union(spark.range(3, 5)), scratch, "t", "2026-11-02")
    assert sorted(r.id for r in jobs.read_current(spark, scratch, "t").collect()) == [0, 1, 2, 3, 4]


def test_a_replayed_batch_keeps_every_row(spark, data_dir, scratch):
    landing, state = (os.path.join(scratch, x) for x in ("facts", "state"))
    read_raw(spark, os.path.join(data_dir, "sf0.001"), "company_facts").limit(200).coalesce(1).write.parquet(landing)
    before = stream_first_reported_facts(spark, landing, state).collect()
    commits = os.path.join(state, "checkpoint", "commits")
    for name in os.listdir(commits):  # as if the run had stopped between writing the table and committing the batch
        os.rename(os.path.join(commits, name), os.path.join(scratch, name))
    after = stream_first_reported_facts(spark, landing, state).collect()
    assert sorted(map(str, before)) == sorted(map(str, after)) and before


def test_live_windows_start_after_their_capture_without_history(spark):
    history = spark.createDataFrame([], "ticker string, cik string, company string, valid_from date, valid_to date, "
                                        "membership_quality string, identifier_quality string, source_url string")
    versions = spark.createDataFrame([("v1", "Invented Mills", "IVM", "8", dt.datetime(2026, 7, 1, 15), None)],
                                     "version_id string, Company string, Ticker string, CIK string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert universe.membership_timeline(history, versions).first().valid_from == dt.datetime(2026, 7, 2)
