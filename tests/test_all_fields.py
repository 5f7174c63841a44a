"""Undeclared message fields, and counts above thresholds, against plain Python."""

from __future__ import annotations

import json
import os
import random
from decimal import Decimal

from tallyline.functions.messages import OUTCOME_VALID, classify_messages
from tallyline.operators.counting import counts_above
from tallyline.plans.stream_jobs import stream_all_fields

# Bodies made up for the test: repeated names, nested objects, explicit nulls, very long and very exact numbers.
BODIES = [
    '{"state":"A","date":"d","deaths":1,"note":" é ","extra":{"k":1,"k":2},"big":%d}' % 10**45,
    '{"state":"A","date":"d","note":null,"x":1,"x":"1","rate":0.1234567890123456789012345,"flag":true}',
    '{"state":"A","date":"d","x":1e3,"list":[1,"a",null]}',
    '{"state":"B","date":"d"}', '{"state":"","date":"d","x":2}', "{", '{"state":0,"date":"d","deaths":null}',
]


def _kind(v):
    return ("null" if v is None else "boolean" if isinstance(v, bool) else "string" if isinstance(v, str)
            else "number" if isinstance(v, (int, Decimal)) else "object" if isinstance(v, dict) else "array")


def _plain(rows):
    fields = {}
    for seq, state, date, body in sorted(rows):
        for name, v in json.loads(body, parse_float=Decimal).items():
            if name not in ("state", "date"):
                fields[state, date, name] = (_kind(v), v)
    return fields


def _parsed(kind, value):
    return value if value is None or kind == "string" else json.loads(value, parse_float=Decimal)


def _check(spark, folder, got):
    valid = classify_messages(spark.read.parquet(f"{folder}/topic_messages.parquet")).where(f"outcome = '{OUTCOME_VALID}'")
    want = _plain([(r.seq, r.state, r.date, r.value) for r in valid.collect()])
    rows = {(r.state, r.date, r.field): (r.kind, _parsed(r.kind, r.value)) for r in got.collect()}
    assert rows == want and want
    return rows


def test_every_field_is_stored(spark, data_root, scratch):
    spark.createDataFrame([(n, b) for n, b in enumerate(BODIES)], "seq long, value string").write.parquet(f"{scratch}/topic_messages.parquet")
    rows = _check(spark, scratch, stream_all_fields(spark, scratch))
    assert rows["A", "d", "note"] == ("null", None) and rows["A", "d", "x"] == ("number", 1000) and rows["A", "d", "big"][1] == 10**45
    folder = os.path.join(data_root, "sf0.001")
    _check(spark, folder, stream_all_fields(spark, folder))


def test_counts_above_many_thresholds(spark):
    rng = random.Random(2)
    ends = [-(2**31), -(2**31) + 1, 2**31 - 1, 2**31 - 2, 0, -1, 1]
    values = ends + [rng.choice((rng.randint(-9, 9), rng.randint(-(2**31), 2**31 - 1))) for _ in range(300)]
    thresholds = ends + [-(2**63), 2**63 - 1, 2**31, -(2**31) - 1] + values[::9]
    got = counts_above(spark.createDataFrame([(v,) for v in [*values, None]], "value int"),
                       spark.createDataFrame([(t,) for t in thresholds], "threshold long"))
    assert {r.threshold: r.above for r in got.collect()} == {t: sum(v > t for v in values) for t in thresholds}
    assert [r.above for r in counts_above(spark.createDataFrame([], "value int"), spark.createDataFrame([(1,)], "threshold long")).collect()] == [0]
