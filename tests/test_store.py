"""The field-level upsert: explicit nulls, absent fields, batch splits and replays."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyline.functions.messages import classify_messages
from tallyline.operators.store import (
    field_presence,
    fold_store_rows,
    merge_actions,
    touched_keys,
    message_patches,
    public_view,
    store_scan,
    upsert_merge,
)
from tallyline.sources.store import STORE_SCHEMA, read_store, read_store_rows, store_at, write_batch
from tallyline.streaming.consumer import valid_of

# Message bodies made up for the test (seq is the line number, from 1).
BODIES = [
    '{"state":"SP","date":"2021-03-02","deaths":120,"confirmed":1100}',
    '{"state":"RJ","date":"2021-03-01","deaths":55,"confirmed":510}',
    '{"state":"SP","date":"2021-03-02","deaths":125}',
    '{"state":"RJ","date":"2021-03-01","confirmed":null}',
    '{"state":"SP","date":"2021-03-01","deaths":100}',
    '{"state":"","date":"2021-03-01","deaths":1}',
    '{"state":"MG","deaths":1}',
    '{not json',
    '[1,2]',
]


def _messages(spark, bodies=BODIES, first=1):
    return spark.createDataFrame([(first + i, b) for i, b in enumerate(bodies)], "seq long, value string")


def _empty_store(spark):
    return spark.createDataFrame([], "state string, date string, deaths int, confirmed int, _present array<string>")


def _patches(messages):
    return message_patches(valid_of(classify_messages(messages)))


def _as_dict(df):
    return {(r.state, r.date): (r.deaths, r.confirmed, tuple(r._present)) for r in df.collect()}


EXPECTED = {
    ("SP", "2021-03-02"): (125, 1100, ("confirmed", "date", "deaths", "state")),
    ("SP", "2021-03-01"): (100, None, ("date", "deaths", "state")),
    ("RJ", "2021-03-01"): (55, None, ("confirmed", "date", "deaths", "state")),
}


def test_upsert_field_semantics(spark):
    merged = public_view(upsert_merge(_empty_store(spark), _patches(_messages(spark))))
    assert _as_dict(merged) == EXPECTED


def test_existing_store_values_and_presence(spark):
    # A store made up for the test: a never-set field, an explicit null and extra names.
    store = spark.createDataFrame([
        ("SP", "2021-03-02", 1, 2, ["state", "date", "deaths", "confirmed", "source"]),
        ("BA", "2021-01-01", 9, None, ["state", "date", "deaths"]),
        ("PE", "2021-01-01", None, 4, ["state", "date", "confirmed", "deaths"]),
    ], "state string, date string, deaths int, confirmed int, _present array<string>")
    merged = _as_dict(public_view(upsert_merge(store, _patches(_messages(spark)))))
    assert merged[("SP", "2021-03-02")] == (125, 1100, ("confirmed", "date", "deaths", "state"))
    assert merged[("BA", "2021-01-01")] == (9, None, ("date", "deaths", "state"))
    assert merged[("PE", "2021-01-01")] == (None, 4, ("confirmed", "date", "deaths", "state"))
    statuses = {(r.state, r.date): (r.deaths_status, r.confirmed_status) for r in store_scan(store).collect()}
    assert statuses[("BA", "2021-01-01")] == ("value", "absent")
    assert statuses[("PE", "2021-01-01")] == ("null", "value")
    presence = {(r.field, r.status): r.records for r in field_presence(store).collect()}
    assert presence == {("deaths", "value"): 2, ("deaths", "null"): 1,
                        ("confirmed", "value"): 2, ("confirmed", "absent"): 1}


def test_merge_actions(spark):
    store = spark.createDataFrame([("SP", "2021-03-02", 1, 2, ["state", "date", "deaths", "confirmed"])],
                                  "state string, date string, deaths int, confirmed int, _present array<string>")
    got = {(r.state, r.date): (r.action, r.messages)
           for r in merge_actions(store, touched_keys(valid_of(classify_messages(_messages(spark))))).collect()}
    assert got == {("SP", "2021-03-02"): ("update", 2), ("RJ", "2021-03-01"): ("insert", 2),
                   ("SP", "2021-03-01"): ("insert", 1)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(1, len(BODIES) - 1), max_size=4, unique=True), st.integers(0, 10**6))
def test_any_batch_split_order_and_replay_give_the_same_store(spark, cuts, seed):
    bounds = [0, *sorted(cuts), len(BODIES)]
    batches = [list(range(a, b)) for a, b in zip(bounds, bounds[1:]) if a < b]
    order = list(range(len(batches)))
    random.Random(seed).shuffle(order)
    rows = None
    for k in order + order[:1]:
        seqs = batches[k]
        part = fold_store_rows(_patches(_messages(spark, [BODIES[i] for i in seqs], first=seqs[0] + 1)))
        rows = part if rows is None else rows.unionByName(part)
    assert _as_dict(public_view(fold_store_rows(rows))) == EXPECTED


def test_store_layout_replayed_batch_replaces_itself(spark, scratch):
    store = store_at(f"{scratch}/store")
    first = fold_store_rows(_patches(_messages(spark, BODIES[:2])))
    rest = fold_store_rows(_patches(_messages(spark, BODIES[2:], first=3)))
    write_batch(first, store, 0)
    write_batch(rest, store, 1)
    write_batch(rest, store, 1)
    assert _as_dict(read_store(spark, store)) == EXPECTED
    assert read_store(spark, store).count() == 3


def test_empty_store_reads_empty(spark, scratch):
    assert read_store(spark, store_at(f"{scratch}/nothing")).count() == 0
    assert spark.createDataFrame([], STORE_SCHEMA).count() == 0


def test_a_store_goes_on_from_a_compacted_table(spark, scratch):
    from tallyline.sources.store import compact_store, read_table_of_store

    old = store_at(f"{scratch}/old")
    write_batch(fold_store_rows(_patches(_messages(spark, BODIES[:2]))), old, 0, "first")
    write_batch(fold_store_rows(_patches(_messages(spark, BODIES[2:4], first=3))), old, 1, "first")
    compact_store(spark, old, f"{scratch}/table")
    assert _as_dict(read_table_of_store(spark, f"{scratch}/table")) == _as_dict(read_store(spark, old))
    new = store_at(f"{scratch}/new", base=f"{scratch}/table")
    # A new checkpoint starts at batch 0 again and may bring old messages once more.
    write_batch(fold_store_rows(_patches(_messages(spark))), new, 0, "second")
    assert _as_dict(read_store(spark, new)) == EXPECTED


def test_reading_some_keys_and_an_earlier_state(spark, scratch):
    store = store_at(f"{scratch}/store")
    write_batch(fold_store_rows(_patches(_messages(spark, BODIES[:2]))), store, 0)
    write_batch(fold_store_rows(_patches(_messages(spark, BODIES[2:], first=3))), store, 1)
    keys = spark.createDataFrame([("SP", "2021-03-02"), ("XX", "2021-03-02")], "state string, date string")
    assert _as_dict(public_view(read_store_rows(spark, store, keys, before=("main", 1)))) == {
        ("SP", "2021-03-02"): (120, 1100, ("confirmed", "date", "deaths", "state"))}
