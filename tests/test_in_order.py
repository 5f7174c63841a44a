"""Consumers that follow ``seq``: unordered topic files, restarts and replays."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tallyline.sources.store import read_store, store_at
from tallyline.streaming.feeds import log_changes, publish_keyed, raise_alerts, read_alerts, read_changes
from tallyline.streaming.in_order import consume_in_order, range_ends


def _unordered_topic(spark, path, bodies):
    """A topic of several files, none of them in ``seq`` order."""
    rows = [(n + 1, b) for n, b in enumerate(bodies)]
    random.Random(1).shuffle(rows)
    for part in range(3):
        spark.createDataFrame(rows[part::3], "seq long, value string").coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _forget_last_commit(checkpoint):
    """As after a stop between writing a batch and committing it."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    return last


def test_batches_follow_seq_across_unordered_files_and_restarts(spark, scratch):
    topic = _unordered_topic(spark, f"{scratch}/topic", ["{}"] * 40)
    assert range_ends(topic.where("false")) == []
    seen = []

    def handle(batch, batch_id):
        seen.append((batch_id, sorted(r.seq for r in batch.collect())))

    consume_in_order(topic.where("seq <= 25"), handle, f"{scratch}/ck", most=10)
    replayed = _forget_last_commit(f"{scratch}/ck")
    another = spark.newSession()  # with settings and sources of its own
    consume_in_order(another.read.parquet(f"{scratch}/topic"), handle, f"{scratch}/ck", most=10)
    again = [rows for n, rows in seen if n == replayed]
    assert len(again) == 2 and again[0] == again[1]
    batches = list(dict((n, rows) for n, rows in seen).values())
    assert len(batches) >= 4 and max(map(len, batches)) <= 11
    assert [seq for rows in batches for seq in rows] == list(range(1, 41))


# Message bodies made up for the test: repeated, partial, explicit nulls, one invalid.
BODIES = [
    '{"state":"A","date":"d1","deaths":10,"confirmed":5}',
    '{"state":"A","date":"d1","deaths":10}',
    '{"state":"A","date":"d1","deaths":null}',
    '{"state":"A","date":"d1","confirmed":5}',
    '{"state":"B","date":"d1"}',
    '{"state":"A","date":"d1","deaths":7000}',
    '{"state":"A","date":"","deaths":7000}',
    '{"state":"C","date":"d2","confirmed":1}',
    '{"state":"A","date":"d9","deaths":9000,"confirmed":2}',
    '{"state":"C","date":"d2","deaths":6000}',
]
CHANGES = [
    (2, "A", "d1", "update", 1, 10, 5, 5), (3, "A", "d1", "update", 10, None, 5, 5), (5, "B", "d1", "insert", None, None, None, None),
    (6, "A", "d1", "update", None, 7000, 5, 5), (9, "A", "d9", "insert", None, 9000, None, 2), (10, "C", "d2", "update", 4, 6000, 1, 1),
]


def test_change_feed_carries_values_across_batches_and_replays(spark, scratch):
    topic = _unordered_topic(spark, f"{scratch}/topic", BODIES[1:])
    topic = topic.withColumn("seq", F.col("seq") + 1)
    spark.createDataFrame([("A", "d1", 1, 5, ["deaths", "confirmed"]), ("C", "d2", 4, 1, ["deaths", "confirmed"])],
                          "state string, date string, deaths int, confirmed int, _present array<string>").write.parquet(f"{scratch}/base")
    for most in (100, 2):
        work = f"{scratch}/{most}"
        store = store_at(f"{work}/store", base=f"{scratch}/base")
        log_changes(topic.where("seq <= 6"), store, f"{work}/changes", f"{work}/ck", most=most)
        _forget_last_commit(f"{work}/ck")
        log_changes(topic, store, f"{work}/changes", f"{work}/ck", most=most)
        assert sorted(map(tuple, read_changes(spark, f"{work}/changes").collect())) == CHANGES
        stored = {(r.state, r.date): (r.deaths, r.confirmed) for r in read_store(spark, store).collect()}
        assert stored == {("A", "d1"): (7000, 5), ("B", "d1"): (None, None), ("A", "d9"): (9000, 2), ("C", "d2"): (6000, 1)}


def test_one_alert_per_state_whatever_the_batches(spark, scratch):
    topic = _unordered_topic(spark, f"{scratch}/topic", BODIES)
    for most in (100, 3):
        where = (f"{scratch}/{most}/alerts", f"{scratch}/{most}/ck")
        raise_alerts(topic.where("seq <= 7"), 5000, *where, most=most)
        _forget_last_commit(where[1])
        raise_alerts(topic, 5000, *where, most=most)
        assert sorted(map(tuple, read_alerts(spark, where[0]).collect())) == [(6, "A", "d1", 7000, None), (10, "C", "d2", 6000, None)]


def test_one_key_lies_in_one_partition_in_seq_order(spark, scratch):
    # Made-up records whose parts would run together if they were only joined.
    pairs = [("A:", "B"), ("A", ":B"), ("1:A", "B"), ("A", "B"), ("", "AB")]
    bodies = ['{"date":"%s","state":"%s","n":%d}' % (d, s, n) for n in range(6) for s, d in pairs]
    topic = _unordered_topic(spark, f"{scratch}/topic", bodies)
    publish_keyed(topic, f"{scratch}/keyed", f"{scratch}/ck", partitions=4, most=12)
    rows = spark.read.parquet(f"{scratch}/keyed").withColumn("file", F.input_file_name()).withColumn(
        "place", F.monotonically_increasing_id()).collect()
    assert len(rows) == len(bodies)
    places, record = {}, {}
    for r in sorted(rows, key=lambda r: (r.batch_id, r.file, r.place)):
        pair = pairs[(r.seq - 1) % len(pairs)]
        assert (r.key is None) == (pair[0] == "")
        if r.key is not None:
            assert record.setdefault(r.key, pair) == pair
            places.setdefault(pair, []).append((r.partition, r.seq))
    assert len(record) == len(places) == 4
    for found in places.values():
        assert len({p for p, _ in found}) == 1 and [s for _, s in found] == sorted(s for _, s in found)
