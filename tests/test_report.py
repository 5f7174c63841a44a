"""Threshold reports, positions, display lines and the saved-query log."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyline.operators.ranking import with_position
from tallyline.operators.report import (
    above_threshold,
    nest_results,
    query_metadata,
    report_lines,
    saved_query_record,
    saved_results_long,
    sort_descending,
    threshold_report,
)
from tallyline.plans.report_jobs import run_threshold_query
from tallyline.sources.saved_queries import read_saved_queries

AT = datetime(2022, 4, 1, 12, 0, tzinfo=timezone.utc)


def _store(spark):
    # A store made up for the test: ties on deaths, case and space in keys, nulls.
    return spark.createDataFrame([
        ("SP", "2021-03-02", 125, 1100, ["confirmed", "date", "deaths", "state"]),
        ("RJ", "2021-03-01", 55, None, ["confirmed", "date", "deaths", "state"]),
        ("SP", "2021-03-01", 100, None, ["date", "deaths", "state"]),
        ("qx", "2021-03-01", 55, 3, ["confirmed", "date", "deaths", "state"]),
        (" QX", "2021-03-01", 55, 3, ["confirmed", "date", "deaths", "state"]),
        ("MG", "2021-03-01", 50, 1, ["confirmed", "date", "deaths", "state"]),
        ("BA", "2021-03-01", None, 1, ["confirmed", "date", "state"]),
    ], "state string, date string, deaths int, confirmed int, _present array<string>")


def test_strictly_above(spark):
    assert sorted(r.state for r in above_threshold(_store(spark), 55).collect()) == ["SP", "SP"]
    assert above_threshold(_store(spark), -10).count() == 6


@pytest.mark.parametrize("bad", [5.0, "5", True, None, 2**63])
def test_threshold_must_be_a_64_bit_integer(spark, bad):
    with pytest.raises((TypeError, ValueError)):
        above_threshold(_store(spark), bad)


def test_report_order_and_binary_ties(spark):
    rows = threshold_report(_store(spark), 50).collect()
    assert [(r.position, r.state, r.date) for r in rows] == [
        (1, "SP", "2021-03-02"), (2, "SP", "2021-03-01"), (3, " QX", "2021-03-01"),
        (4, "RJ", "2021-03-01"), (5, "qx", "2021-03-01"),
    ]


def test_sort_descending_puts_null_measures_last(spark):
    rows = sort_descending(_store(spark)).collect()
    assert [r.position for r in rows] == list(range(1, 8))
    assert rows[-1].state == "BA"


def test_distributed_positions_match_a_single_window(spark):
    df = spark.range(0, 500).select(
        (F.col("id") % 37).cast("int").alias("deaths"),
        F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 7).cast("int").alias("confirmed"),
        F.format_string("S%03d", F.col("id")).alias("state"),
    )
    order = [("deaths", False), ("confirmed", False), ("state", True)]
    got = with_position(df, order)
    want = df.withColumn("position", F.row_number().over(Window.orderBy(
        F.col("deaths").desc_nulls_last(), F.col("confirmed").desc_nulls_last(), F.col("state").asc_nulls_last())))
    assert sorted(got.select("state", "position").collect()) == sorted(want.select("state", "position").collect())


def test_nest_results_keeps_report_order_and_empty(spark):
    nested = nest_results(threshold_report(_store(spark), 50)).first()
    assert nested.n == 5 and [r.state for r in nested.results] == ["SP", "SP", " QX", "RJ", "qx"]
    empty = nest_results(threshold_report(_store(spark), 10**6)).first()
    assert empty.n == 0 and empty.results == []


def test_report_lines_tell_absent_from_null(spark):
    lines = [r.line for r in report_lines(threshold_report(_store(spark), 50, extra=("_present",))).orderBy("position").collect()]
    assert lines[1] == "Estado: SP, Mortes: 100, Casos Confirmados: N/A, Data: 2021-03-01"
    assert lines[3] == "Estado: RJ, Mortes: 55, Casos Confirmados: None, Data: 2021-03-01"


def test_query_metadata(spark):
    rows = query_metadata(threshold_report(_store(spark), -5), -5, at=AT).collect()
    assert {r.query_description for r in rows} == {"Estados com mais de -5 mortes"}
    assert {r.query_threshold for r in rows} == {-5}
    assert {r.timestamp for r in rows} == {datetime(2022, 4, 1, 12, 0)}


def test_saving_appends_only_non_empty_reports(spark, scratch):
    log_dir = f"{scratch}/log"
    lines = []
    run = run_threshold_query(_store(spark), 50, log_dir=log_dir, at=AT, echo=lines.append)
    assert run.saved == 1 and len(lines) == 5
    assert run_threshold_query(_store(spark), 10**6, log_dir=log_dir, at=AT, echo=None).saved == 0
    assert run_threshold_query(_store(spark), 50, log_dir=log_dir, at=AT, echo=None).saved == 1
    log = read_saved_queries(spark, log_dir).collect()
    assert len(log) == 2 and all(len(r.results) == 5 for r in log)
    long_rows = saved_results_long(read_saved_queries(spark, log_dir)).where("position = 1").collect()
    assert [r.state for r in long_rows] == ["SP", "SP"]


def test_saved_record_is_absent_for_empty_report(spark):
    assert saved_query_record(threshold_report(_store(spark), 10**6), 10**6, at=AT).count() == 0
