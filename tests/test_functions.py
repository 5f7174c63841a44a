"""Strict dates, count parsing and the message codec."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.functions.counts import long_to_int, text_to_int
from tallyline.functions.dates import iso_date_text, strict_date
from tallyline.functions.messages import classify_messages, decode_messages, encode_json


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


DATES = {
    "2021-02-28": "2021-02-28",
    "2021-02-30": None,
    "31/12/2021": None,
    "": None,
    " 2021-01-01": None,
    "2021-01-01 ": None,
    "2201-03-04": "2201-03-04",
    "n/d": None,
    "2020-4-7": None,
    "12021-01-01": None,
    "+2021-01-01": None,
    None: None,
}


def test_strict_date_accepts_only_iso_calendar_days(spark):
    df = _one_col(spark, list(DATES))
    got = {r.v: (r.d.isoformat() if r.d else None) for r in df.select("v", strict_date("v").alias("d")).collect()}
    assert got == DATES


def test_strict_date_under_the_legacy_parser(spark):
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        df = _one_col(spark, ["2021-02-30", "2021-02-28", "2021-13-01"])
        got = [r.d for r in df.orderBy("i").select(strict_date("v").alias("d")).collect()]
    finally:
        spark.conf.unset("spark.sql.legacy.timeParserPolicy")
    assert [d.isoformat() if d else None for d in got] == [None, "2021-02-28", None]


def test_iso_text_round_trips_valid_dates(spark):
    df = _one_col(spark, ["2020-02-25", "2022-03-27", "2021-02-30", None])
    got = [r.t for r in df.orderBy("i").select(iso_date_text(strict_date("v")).alias("t")).collect()]
    assert got == ["2020-02-25", "2022-03-27", None, None]


COUNTS = {
    "12": 12, "12.0": 12, "4.75": 4, "-1": -1, "-4.75": -4, " 7 ": 7, "1e3": 1000, "1E2": 100,
    ".5": 0, "5.": 5, "+8": 8, "2147483647": 2147483647, "2147483647.9": 2147483647,
    "2147483648": None, "-2147483648": -2147483648, "-2147483649": None,
    "abc": None, "N/A": None, "1,204": None, "nan": None, "NaN": None, "inf": None, "Infinity": None,
    "": None, "1d": None, "0x1p3": None, "1e400": None, None: None,
}


def test_text_to_int_truncates_and_rejects_junk(spark):
    df = _one_col(spark, list(COUNTS))
    got = {r.v: r.n for r in df.select("v", text_to_int("v").alias("n")).collect()}
    assert got == COUNTS


def test_text_to_int_is_null_safe_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = _one_col(spark, ["abc", "2147483648", "12.5"])
        assert [r.n for r in df.orderBy("i").select(text_to_int("v").alias("n")).collect()] == [None, None, 12]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_long_to_int_range(spark):
    df = _one_col(spark, [5, 2**31, -(2**31), None], "bigint")
    assert [r.n for r in df.orderBy("i").select(long_to_int("v").alias("n")).collect()] == [5, None, -(2**31), None]


# Message bodies made up for the test, including deliberately broken ones.
MESSAGES = [
    '{"state":"SP","date":"2021-03-02","deaths":120,"confirmed":1100}',
    '{"state":"RJ","date":"2021-03-01","deaths":55,"confirmed":510}',
    '{"state":"SP","date":"2021-03-02","deaths":125}',
    '{"state":"RJ","date":"2021-03-01","confirmed":null}',
    '{"state":"SP","date":"2021-03-01","deaths":100}',
    '{"state":"","date":"2021-03-01","deaths":1}',
    '{"state":"MG","deaths":1}',
    '{not json',
    '[1,2]',
    None,
    '',
    '"texto"',
    '{}',
    "{'state':'QX','date':'2021-02-13','deaths':1}",
    '{"state":"QX","date":"2021-02-13","deaths":12.0}',
    '{"state":"QX","date":"2021-02-13","deaths":1e3}',
    '{"state":"QX","date":"2021-02-13","confirmed":"4567"}',
    '{"state":"QX","date":"2021-02-13","deaths":2147483648}',
    '{"state":0,"date":"2021-02-13","deaths":-3}',
    '{"state":" qx","date":"2021-2-1","extra":"x","deaths":null}',
    '{"state":null,"date":"2021-02-13"}',
    '{"state":"A","date":"2021-01-01","state":"B","deaths":1,"deaths":2}',
    '{"state":"QX","date":"2021-02-13"} trailing',
    ' {"state":"QX","date":"2021-02-13"}\n',
]
EXPECTED_OUTCOMES = [
    "valid", "valid", "valid", "valid", "valid", "missing_key", "missing_key", "malformed", "malformed",
    "malformed", "malformed", "malformed", "missing_key", "malformed", "malformed", "malformed", "malformed",
    "malformed", "valid", "valid", "missing_key", "valid", "malformed", "valid",
]


def _messages(spark):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(MESSAGES)], "seq long, value string")


def test_classify_outcomes(spark):
    got = [r.outcome for r in classify_messages(_messages(spark)).orderBy("seq").collect()]
    assert got == EXPECTED_OUTCOMES


def test_decoded_fields_and_presence(spark):
    rows = {r.seq: r for r in decode_messages(_messages(spark)).collect()}
    assert rows[3]._present == ["date", "deaths", "state"] and rows[3].confirmed is None
    assert rows[4]._present == ["confirmed", "date", "state"]
    assert rows[19].state == "0" and rows[19].deaths == -3
    assert rows[20].state == " qx" and rows[20].date == "2021-2-1" and rows[20]._present == ["date", "deaths", "state"]
    assert (rows[22].state, rows[22].deaths, rows[22]._present) == ("B", 2, ["date", "deaths", "state"])
    for seq in (8, 9, 10, 15, 23):
        r = rows[seq]
        assert r.malformed and r.state is None and r.deaths is None and r._present is None


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.text(min_size=0, max_size=12)),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.one_of(st.none(), st.dates().map(lambda d: d.isoformat())),
), min_size=1, max_size=8))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "seq long, state string, deaths int, confirmed int, date string")
    encoded = df.select("seq", encode_json().alias("value"))
    for r in encoded.collect():
        obj = json.loads(r.value)
        assert set(obj) == {"state", "deaths", "confirmed", "date"}
    decoded = {r.seq: r for r in decode_messages(encoded).collect()}
    for i, (state, deaths, confirmed, date) in enumerate(rows):
        d = decoded[i]
        assert not d.malformed
        assert (d.state, d.deaths, d.confirmed, d.date) == (state, deaths, confirmed, date)
        assert d._present == ["confirmed", "date", "deaths", "state"]


def test_encode_writes_explicit_nulls(spark):
    df = spark.createDataFrame([("SP", None, 3, None)], "state string, deaths int, confirmed int, date string")
    value = df.select(encode_json().alias("v")).first().v
    assert json.loads(value) == {"state": "SP", "deaths": None, "confirmed": 3, "date": None}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_classification_does_not_depend_on_ansi(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = [r.outcome for r in classify_messages(_messages(spark)).orderBy("seq").collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == EXPECTED_OUTCOMES


def test_decode_parses_each_body_once(spark):
    plan = classify_messages(_messages(spark)).where(F.col("outcome") == "valid")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 2 and plan.count("from_json(ArrayType(MapType") == 1


def test_line_breaks_and_long_fractions_do_not_slip_through(spark):
    dates = ["2021-01-01\n", "\n2021-01-01", "2021-01-01"]
    rows = spark.createDataFrame([(d,) for d in dates], "d string").select(strict_date("d").alias("d")).collect()
    assert [r.d is not None for r in rows] == [False, False, True]
    counts = {"0.99999999999999999999999": 0, "2147483647.99999999999999999999": 2147483647, "-0.9": 0, "1.999e0": 1, "12345e-2": 123,
              "-2147483648.5": -2147483648, "2147483648": None, "1e10": None, "0e99999999999": 0, "1e-99999999999": 0, "0.0012e4": 12, " +7.\n": 7}
    got = spark.createDataFrame([(c,) for c in counts], "c string").select("c", text_to_int("c").alias("n")).collect()
    assert {r.c: r.n for r in got} == counts


def test_only_one_strict_json_object_is_a_message(spark):
    good = '"date":"2021-01-01","deaths":1'
    # Deliberately damaged bodies, made up for the test.
    bad = ['{"state":"A",%s}{"state":"B"}' % good, '{"state":"A",%s} junk}' % good, '{"state":NaN,%s}' % good,
           '{"state":"A",%s}],[{"b":2}' % good, '{"state":"A",%s},{"b":2}' % good, "[1]", "null"]
    rows = [(k, b) for k, b in enumerate([*bad, '{"state":1.50,%s}' % good, ' {"state":"1.5",%s}\n' % good])]
    got = {r.seq: r for r in decode_messages(spark.createDataFrame(rows, "seq long, value string")).collect()}
    assert all(got[k].malformed for k in range(len(bad)))
    assert got[len(bad)].state == "1.50" and got[len(bad) + 1].state == "1.5"


def test_code_generated_for_counts_is_short_enough_to_compile(spark, capsys):
    """The JVM runs methods above 8000 bytes uncompiled, many times slower."""
    lines = spark.range(3).selectExpr("cast(id as string) as a", "cast(id as string) as b")
    lines.where(text_to_int("a").isNotNull() | text_to_int("b").isNull()).select(text_to_int("a"), text_to_int("b")).explain("codegen")
    sizes = [int(part.split(";")[0]) for part in capsys.readouterr().out.split("maxMethodCodeSize:")[1:]]
    assert sizes and max(sizes) < 8000
