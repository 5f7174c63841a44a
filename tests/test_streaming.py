"""Structured Streaming consumers: restarts, replays and batch order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyline.functions.messages import classify_messages
from tallyline.operators.store import message_patches, public_view, upsert_merge
from tallyline.sources.store import read_store, store_at
from tallyline.sources.topic import publish, read_topic, topic_stream
from tallyline.streaming.consumer import read_rejects, run_consumer, valid_of
from tallyline.streaming.outcomes import (
    read_outcome_counts,
    start_outcome_counts,
    start_rejects_stream,
)

# Message bodies made up for the test, including deliberately broken ones.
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
    '{"state":"SP","date":"2021-03-02","deaths":130.5}',
    '{"state":"AM","date":"2021-03-02","deaths":7,"confirmed":8}',
    None,
]


def _messages(spark, lo, hi):
    return spark.createDataFrame([(i + 1, None, BODIES[i]) for i in range(lo, hi)], "seq long, key string, value string")


def _store_dict(df):
    return {(r.state, r.date): (r.deaths, r.confirmed, tuple(r._present)) for r in df.collect()}


def _batch_store(spark):
    empty = spark.createDataFrame([], "state string, date string, deaths int, confirmed int, _present array<string>")
    patches = message_patches(valid_of(classify_messages(_messages(spark, 0, len(BODIES)))))
    return _store_dict(public_view(upsert_merge(empty, patches)))


def _publish_in_parts(spark, topic_dir, parts):
    for lo, hi in parts:
        publish(_messages(spark, lo, hi), topic_dir)


def test_consumer_equals_batch_merge(spark, scratch):
    topic = f"{scratch}/topic"
    _publish_in_parts(spark, topic, [(0, 4), (4, 8), (8, 12)])
    store = store_at(f"{scratch}/store")
    query = run_consumer(topic_stream(spark, topic, 1), store, f"{scratch}/ck", f"{scratch}/rejects")
    assert query.lastProgress["batchId"] >= 2
    assert _store_dict(read_store(spark, store)) == _batch_store(spark)
    rejects = {r.seq: r.reason for r in read_rejects(spark, f"{scratch}/rejects").collect()}
    assert rejects == {6: "missing_key", 7: "missing_key", 8: "malformed", 9: "malformed",
                       10: "malformed", 12: "malformed"}


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return last


def test_restart_replays_last_batch_without_changing_the_result(spark, scratch):
    topic, ck = f"{scratch}/topic", f"{scratch}/ck"
    store = store_at(f"{scratch}/store")
    _publish_in_parts(spark, topic, [(0, 5), (5, 9)])
    run_consumer(topic_stream(spark, topic, 1), store, ck, f"{scratch}/rejects")
    replayed = _drop_last_commit(ck)
    _publish_in_parts(spark, topic, [(9, 12)])
    query = run_consumer(topic_stream(spark, topic, 1), store, ck, f"{scratch}/rejects")
    progress = [p["batchId"] for p in query.recentProgress]
    assert replayed in progress
    assert _store_dict(read_store(spark, store)) == _batch_store(spark)
    seqs = [r.seq for r in read_rejects(spark, f"{scratch}/rejects").collect()]
    assert sorted(seqs) == sorted(set(seqs)) and len(seqs) == 6


def test_rejects_stream_adds_no_copy_on_restart(spark, scratch):
    topic = f"{scratch}/topic"
    _publish_in_parts(spark, topic, [(0, 12)])
    for _ in range(2):
        start_rejects_stream(topic_stream(spark, topic), f"{scratch}/rejects", f"{scratch}/ck").awaitTermination()
    assert spark.read.parquet(f"{scratch}/rejects").count() == 6


def test_outcome_counts_run_across_restarts(spark, scratch):
    topic = f"{scratch}/topic"
    _publish_in_parts(spark, topic, [(0, 6)])
    start_outcome_counts(topic_stream(spark, topic), f"{scratch}/counts", f"{scratch}/ck").awaitTermination()
    _publish_in_parts(spark, topic, [(6, 12)])
    start_outcome_counts(topic_stream(spark, topic), f"{scratch}/counts", f"{scratch}/ck").awaitTermination()
    got = {r.outcome: r.messages for r in read_outcome_counts(spark, f"{scratch}/counts").collect()}
    assert got == {"valid": 6, "missing_key": 2, "malformed": 4}


def test_batches_follow_publish_order(spark, scratch):
    topic = f"{scratch}/topic"
    seen = []

    def record(df, batch_id):
        r = df.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        if r.lo is not None:
            seen.append((batch_id, r.lo, r.hi))

    for part in [(0, 3), (3, 7), (7, 12)]:
        _publish_in_parts(spark, topic, [part])
        (topic_stream(spark, topic).writeStream.foreachBatch(record)
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start().awaitTermination())
    seen.sort()
    assert [(lo, hi) for _, lo, hi in seen] == [(1, 3), (4, 7), (8, 12)]
    assert read_topic(spark, topic).count() == 12
