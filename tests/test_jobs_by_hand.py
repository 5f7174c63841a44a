"""Jobs over a few rows made up for the test, with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from tallyline.plans import extract_jobs, gap_jobs, history_jobs, place_jobs, report_jobs, snapshot_jobs, store_jobs

REPORTS = [
    # line_no, state, city, date, deaths, confirmed, population
    (1, "SP", None, "2021-03-01", "100", "1000", 500),
    (2, "SP", "", "2021-03-02", "120.9", "1100", 500),
    (3, "SP", None, "2021-03-02", "", "1101", 500),
    (4, "SP", "Campinas", "2021-03-01", "9", "90", 1000),
    (5, "SP", "Campinas", "2021-03-02", "12", "95", 1000),
    (6, "SP", "Santos", "2021-03-01", "30", "70", 1000),
    (7, "SP", "Bauru", "2021-03-01", "3", "7", 0),
    (8, "RJ", None, "2021-02-30", "50", "500", 200),
    (9, "RJ", None, "2021-02-28\n", "50", "500", 200),
    (10, "RJ", None, "2021-02-27", "abc", "500", 200),
    (11, None, None, "2021-03-02", "7", "70", 200),
    (12, "RJ", " ", "2021-03-02", "1", "1", 200),
]
RECORD = "state string, city string, place_type string, city_code string, date string, deaths bigint, confirmed bigint, estimated_population bigint, death_rate double"


def _record(state, city, day, deaths):
    return (state, city, None, None, day, deaths, 1, None, None)


PAGES = [
    # crawl_id, page_no, status, next, results
    (1, 1, 200, "p2", [_record("SP", None, "2021-03-01", 5), _record("SP", "Santos", "2021-03-09", 1)]),
    (1, 2, 200, "p3", [_record("SP", "", "2021-03-02", 2**40), _record("RJ", None, "2021-03-01", 4)]),
    (1, 2, 200, "p3", [_record("SP", None, "2021-03-02", 8)]),
    (1, 3, 500, None, None),
    (1, 5, 200, "", [_record("SP", None, "2021-03-05", 9)]),
    (2, 1, None, None, None),
    (2, 1, 200, "p2", [_record("MG", None, "2021-03-05", 9)]),
]
STORE = [
    ("SP", "2021-03-02", 1, 200_000, ["confirmed", "date", "deaths", "state"]),
    ("SP", "2021-03-05", 2, 200_001, ["confirmed", "date", "deaths", "state"]),
    ("AC", "2021-03-01", None, 200_001, ["confirmed", "date", "state"]),
    ("AC", "2021-3-3", None, None, ["date", "state"]),
    ("AC", "2021-03-02", 4, None, ["confirmed", "date", "deaths", "state"]),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    reports = spark.createDataFrame(
        REPORTS, "line_no bigint, state string, city string, date string, deaths string, confirmed string, estimated_population bigint")
    pages = spark.createDataFrame(PAGES, f"crawl_id bigint, page_no int, status int, next string, results array<struct<{RECORD.replace(' ', ':').replace(',:', ', ')}>>")
    store = spark.createDataFrame(STORE, "state string, date string, deaths int, confirmed int, _present array<string>")
    for name, table in (("case_reports", reports), ("api_pages", pages), ("case_store", store)):
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_record_counts(spark, tables):
    assert _rows(extract_jobs.record_counts(spark, tables)) == [("extracted", 5), ("published", 3)]


def test_latest_city_rows(spark, tables):
    assert _rows(snapshot_jobs.latest_city_rows(spark, tables)) == [
        (12, "RJ", " ", 1, 1, date(2021, 3, 2)),
        (5, "SP", "Campinas", 12, 95, date(2021, 3, 2)),
        (6, "SP", "Santos", 30, 70, date(2021, 3, 1)),
        (7, "SP", "Bauru", 3, 7, date(2021, 3, 1)),
    ]


def test_pages_latest_snapshot(spark, tables):
    assert _rows(snapshot_jobs.pages_latest_snapshot(spark, tables)) == [
        (1, 2, "RJ", 4, 1, date(2021, 3, 1)),
        (1, 2, "SP", 8, 1, date(2021, 3, 2)),
        (1, 2, "SP", None, 1, date(2021, 3, 2)),
    ]


def test_snapshot_to_store(spark, tables):
    every = ["confirmed", "date", "deaths", "state"]
    assert _rows(store_jobs.snapshot_to_store(spark, tables)) == sorted([
        ("SP", "2021-03-02", None, 1101, every),  # line 3 comes last, and its empty count is an explicit null
        ("SP", "2021-03-05", 2, 200_001, every),
        ("RJ", "2021-02-27", None, 500, every),
        ("AC", "2021-03-01", None, 200_001, ["confirmed", "date", "state"]),
        ("AC", "2021-3-3", None, None, ["date", "state"]),
        ("AC", "2021-03-02", 4, None, every),
    ], key=str)


def test_confirmed_threshold_report(spark, tables):
    assert _rows(report_jobs.confirmed_threshold_report(spark, tables)) == [
        (1, "AC", None, 200_001, "2021-03-01"), (2, "SP", 2, 200_001, "2021-03-05")]


def test_reporting_gaps(spark, tables):
    assert _rows(gap_jobs.reporting_gaps(spark, tables)) == [("SP", date(2021, 3, 3), date(2021, 3, 4), 2)]


def test_page_retry_list(spark, tables):
    assert _rows(gap_jobs.page_retry_list(spark, tables)) == [(1, 3, "failed"), (1, 4, "missing")]


def test_worst_hit_cities(spark, tables):
    assert _rows(place_jobs.worst_hit_cities(spark, tables)) == [
        ("SP", 1, "Santos", date(2021, 3, 1), 30, 3000.0), ("SP", 2, "Campinas", date(2021, 3, 2), 12, 1200.0)]


def test_load_extract_sets_bad_lines_aside(spark, tables, scratch):
    extract = spark.read.parquet(f"{tables}/case_reports.parquet")
    counts = place_jobs.load_extract(extract, f"{scratch}/table", f"{scratch}/quarantine")
    assert counts == place_jobs.LoadCounts(read=12, loaded=7, quarantined=4)
    refused = spark.read.parquet(f"{scratch}/quarantine")
    assert refused.columns == [*extract.columns, "reason"]
    assert _rows(refused.select("line_no", "reason")) == [(10, "count"), (11, "state"), (8, "date"), (9, "date")]
    loaded = {r.line_no: r for r in spark.read.parquet(f"{scratch}/table").collect()}
    assert sorted(loaded) == [1, 3, 4, 5, 6, 7, 12]
    assert loaded[3].city is None and loaded[3].deaths is None and loaded[3].confirmed == 1101


def test_new_cases_within_seven_days(spark):
    rows = [
        (1, "SP", None, "2021-03-01", "100", 1000), (2, "SP", "", "2021-03-01", "110.9", 1000), (3, "SP", None, "2021-03-08", "150", 2000),
        (4, "SP", None, "2021-03-09", "160", 2000), (5, "SP", "Santos", "2021-03-08", "7", 10), (6, "SP", "Santos", "2021-03-15", "5", 0),
        (7, "SP", "Santos", "2021-03-22", "abc", 10), (8, None, None, "2021-03-08", "1", 10), (9, "SP", None, "2021-3-15", "1", 10),
    ]
    lines = spark.createDataFrame(rows, "line_no bigint, state string, city string, date string, confirmed string, estimated_population bigint")
    result = {r.line_no: (r.city, r.new_confirmed, r.incidence) for r in history_jobs.weekly_new_cases(lines).collect()}
    assert result == {
        2: (None, None, None), 3: (None, 40, 2000.0), 4: (None, None, None),
        5: ("Santos", None, None), 6: ("Santos", -2, None), 7: ("Santos", None, None),
    }
