"""CSV extracts: exact round trips, the empty-input rule and a missing path."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from tallyline.sources.csv import csv_scan, csv_sink

# Rows made up for the test with quoting, spacing, line breaks and Unicode.
ROWS = [
    (1, 'Vila "Nova", Sul', " lead", "x\ny"),
    (2, "", " ", None),
    (3, "Ãoca Çumitá", "trail ", 'a\\"b'),
    (4, "semi;colon", "tab\there", ",,"),
]
SCHEMA = "line_no long, city string, s string, t string"


def test_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    result = csv_sink(df.select("t", "s", "city", "line_no"), f"{scratch}/x")
    assert result.written and result.rows == 4
    back = csv_scan(spark, f"{scratch}/x", {"line_no": T.LongType(), "city": T.StringType(),
                                              "s": T.StringType(), "t": T.StringType()})
    got = {r.line_no: (r.city, r.s, r.t) for r in back.collect()}
    assert got[1] == ('Vila "Nova", Sul', " lead", "x\ny")
    assert got[2] == (None, " ", None)
    assert got[3] == ("Ãoca Çumitá", "trail ", 'a\\"b')
    assert got[4] == ("semi;colon", "tab\there", ",,")


def test_empty_input_leaves_the_old_folder(spark, scratch):
    target = f"{scratch}/x"
    csv_sink(spark.createDataFrame(ROWS, SCHEMA), target)
    before = sorted(os.listdir(target))
    result = csv_sink(spark.createDataFrame([], SCHEMA), target)
    assert not result.written and result.rows == 0
    assert sorted(os.listdir(target)) == before
    assert csv_scan(spark, target).count() == 4


def test_overwrite_replaces(spark, scratch):
    target = f"{scratch}/x"
    csv_sink(spark.createDataFrame(ROWS, SCHEMA), target)
    csv_sink(spark.createDataFrame(ROWS[:1], SCHEMA), target)
    assert csv_scan(spark, target).count() == 1


def test_long_extracts_are_split_into_files_of_bounded_length(spark, scratch, monkeypatch):
    monkeypatch.setattr("tallyline.sources.csv.FILE_ROWS", 100)
    result = csv_sink(spark.range(950).coalesce(1), f"{scratch}/x")
    assert result.rows == 950 and len([f for f in os.listdir(f"{scratch}/x") if f.endswith(".csv")]) == 10
    back = csv_scan(spark, f"{scratch}/x", {"id": T.LongType()})
    assert sorted(r.id for r in back.collect()) == list(range(950))


def test_missing_path_raises(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        csv_scan(spark, f"{scratch}/missing").collect()


def test_absent_header_reads_null(spark, scratch):
    csv_sink(spark.createDataFrame(ROWS, SCHEMA).select("line_no"), f"{scratch}/x")
    back = csv_scan(spark, f"{scratch}/x", {"line_no": T.LongType(), "city": T.StringType()})
    assert back.where("city IS NOT NULL").count() == 0 and back.count() == 4


def test_files_with_another_column_order_are_refused(spark, scratch):
    import pytest

    spark.createDataFrame([("1", "2")], "a string, b string").coalesce(1).write.option("header", "true").csv(f"{scratch}/x")
    spark.createDataFrame([("3", "4")], "b string, a string").coalesce(1).write.mode("append").option("header", "true").csv(f"{scratch}/x")
    with pytest.raises(Exception, match="(?i)header"):
        csv_scan(spark, f"{scratch}/x").collect()
