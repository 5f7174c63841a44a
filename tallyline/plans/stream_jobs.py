"""Streaming jobs: the consumers and their tables, run to completion over the topic.

Each job reads ``topic_messages`` where it lies, with a Structured Streaming query
and a checkpoint, and returns what the stream wrote.  Jobs that depend on arrival
order, or on several batches, read it in ranges of ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.messages import REPEATED_NAMES
from tallyline.plans import sql_parts as sql
from tallyline.plans.report_jobs import DEATHS_THRESHOLD
from tallyline.plans.store_jobs import STORE_OUTPUT, latest_per_state
from tallyline.session import work_dir
from tallyline.sources.store import StoreLocation, compact_store, read_store, read_table_of_store, store_at
from tallyline.sources.tables import CASE_STORE, TOPIC_MESSAGES, read_table, table_path, table_pattern
from tallyline.sources.topic import topic_stream
from tallyline.streaming.consumer import apply_message_batch, run_consumer
from tallyline.streaming.feeds import (
    log_changes,
    publish_keyed,
    raise_alerts,
    read_alerts,
    read_changes,
    read_fields,
    read_keyed,
    store_all_fields,
)
from tallyline.streaming.in_order import consume_in_order
from tallyline.streaming.outcomes import read_outcome_counts, start_outcome_counts, start_rejects_stream

# Even a short topic is read in several batches, so that what one leaves to the next is at work.
LEAST_BATCHES = 3


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_stream(spark, table_pattern(tables_dir, TOPIC_MESSAGES))


def _store(tables_dir: str, work: str) -> StoreLocation:
    return store_at(f"{work}/store", base=table_path(tables_dir, CASE_STORE))


def _ingest_in_order(messages: DataFrame, store: StoreLocation, work: str, least_batches: int = LEAST_BATCHES) -> None:
    consume_in_order(messages, lambda batch, n: apply_message_batch(batch, n, store, f"{work}/rejects"),
                     f"{work}/checkpoints/consumer", least_batches=least_batches)


def stream_ingest_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after the consumer has read the whole topic onto ``case_store``."""
    work = work_dir(spark, "ingest")
    store = _store(tables_dir, work)
    run_consumer(_topic(spark, tables_dir), store, f"{work}/checkpoints/consumer", f"{work}/rejects")
    return read_store(spark, store).select(*STORE_OUTPUT)


def stream_latest_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's latest record in the store that the consumer keeps up to date."""
    work = work_dir(spark, "latest-per-state")
    store = _store(tables_dir, work)
    _ingest_in_order(read_table(spark, tables_dir, TOPIC_MESSAGES), store, work)
    return latest_per_state(read_store(spark, store))


def store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a store of several batches, then write it as one table."""
    work = work_dir(spark, "compaction")
    store = _store(tables_dir, work)
    _ingest_in_order(read_table(spark, tables_dir, TOPIC_MESSAGES), store, work)
    compact_store(spark, store, f"{work}/table")
    return read_table_of_store(spark, f"{work}/table").select(*STORE_OUTPUT)


def stream_restart_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store of a consumer that stopped halfway and was started again on its checkpoint.

    The second run resumes after the last committed range and reads the rest.
    """
    work = work_dir(spark, "restart")
    store, messages = _store(tables_dir, work), read_table(spark, tables_dir, TOPIC_MESSAGES)
    low, high = messages.agg(F.min("seq"), F.max("seq")).first()
    _ingest_in_order(messages.where(F.col("seq") <= ((low or 0) + (high or 0)) // 2), store, work, least_batches=2)
    _ingest_in_order(messages, store, work, least_batches=2)
    return read_store(spark, store).select(*STORE_OUTPUT)


def store_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change that the topic's messages make to ``case_store``, one row per message."""
    work = work_dir(spark, "change-feed")
    log_changes(read_table(spark, tables_dir, TOPIC_MESSAGES), _store(tables_dir, work), f"{work}/changes",
                f"{work}/checkpoints/changes", least_batches=LEAST_BATCHES)
    return read_changes(spark, f"{work}/changes")


def stream_threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per state, at its first message above the deaths threshold."""
    work = work_dir(spark, "alerts")
    raise_alerts(read_table(spark, tables_dir, TOPIC_MESSAGES), DEATHS_THRESHOLD, f"{work}/alerts",
                 f"{work}/checkpoints/alerts", least_batches=LEAST_BATCHES)
    return read_alerts(spark, f"{work}/alerts")


def stream_all_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that the topic's messages ever set, one row per record and field."""
    work = work_dir(spark, "all-fields")
    tolerant = spark.newSession()  # the setting below must not reach the caller's queries
    tolerant.conf.set(REPEATED_NAMES, "true")
    store_all_fields(read_table(tolerant, tables_dir, TOPIC_MESSAGES), f"{work}/fields", f"{work}/checkpoints/fields",
                     least_batches=LEAST_BATCHES)
    return read_fields(spark, f"{work}/fields")


def keyed_topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic under routing keys that keep the order of each record's updates."""
    work = work_dir(spark, "keyed-topic")
    publish_keyed(read_table(spark, tables_dir, TOPIC_MESSAGES), f"{work}/topic", f"{work}/checkpoints/topic",
                  least_batches=LEAST_BATCHES)
    return read_keyed(spark, f"{work}/topic").select("seq", "key", "value")


def stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "rejects")
    start_rejects_stream(_topic(spark, tables_dir), f"{work}/rejects", f"{work}/checkpoints/rejects").awaitTermination()
    return spark.read.parquet(f"{work}/rejects").select("seq", "value", "reason")


def stream_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "outcome-counts")
    start_outcome_counts(_topic(spark, tables_dir), f"{work}/counts", f"{work}/checkpoints/counts").awaitTermination()
    return read_outcome_counts(spark, f"{work}/counts")


def message_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic, read from the earliest in batches that follow ``seq``."""
    work = work_dir(spark, "message-source")

    def copy(batch: DataFrame, batch_id: int) -> None:
        batch.select("seq", "key", "value").write.mode("overwrite").parquet(f"{work}/messages/batch_id={batch_id}")

    consume_in_order(read_table(spark, tables_dir, TOPIC_MESSAGES), copy, f"{work}/checkpoints/source", least_batches=LEAST_BATCHES)
    return spark.read.parquet(f"{work}/messages").select("seq", "key", "value")


# Reference SQL (DuckDB, over the tables registered as views by name).

def _value_before(m: str) -> str:
    """The measure before a write: that of the latest earlier write that carries it (a write may carry null)."""
    return f"""(SELECT arg_max(struct_pack(v := e.{m}), e.ord) FROM w e
               WHERE e.state = w.state AND e.date = w.date AND e.ord < w.ord AND list_contains(e._present, '{m}')).v"""


STORE_CHANGES_SQL = f"""
WITH w AS (
  SELECT {sql.BASE_SEQ} AS ord, NULL::BIGINT AS seq, state, date, deaths, confirmed, _present FROM case_store
  UNION ALL
  SELECT seq, seq, state, date, deaths, confirmed, _present FROM {sql.classified_messages()} c WHERE outcome = 'valid'),
b AS (
  SELECT *, row_number() OVER (PARTITION BY state, date ORDER BY ord) = 1 AS fresh,
         {_value_before('deaths')} AS deaths_before, {_value_before('confirmed')} AS confirmed_before
  FROM w),
a AS (
  SELECT *, CASE WHEN list_contains(_present, 'deaths') THEN deaths ELSE deaths_before END AS deaths_after,
         CASE WHEN list_contains(_present, 'confirmed') THEN confirmed ELSE confirmed_before END AS confirmed_after
  FROM b WHERE seq IS NOT NULL)
SELECT seq, state, date, CASE WHEN fresh THEN 'insert' ELSE 'update' END AS action,
       deaths_before, deaths_after, confirmed_before, confirmed_after
FROM a WHERE fresh OR deaths_before IS DISTINCT FROM deaths_after OR confirmed_before IS DISTINCT FROM confirmed_after
"""

FIRST_ALERTS_SQL = f"""
SELECT seq, state, date, deaths, confirmed FROM {sql.classified_messages()} c
WHERE outcome = 'valid' AND deaths > {DEATHS_THRESHOLD}
QUALIFY row_number() OVER (PARTITION BY state ORDER BY seq) = 1
"""

KEYED_TOPIC_SQL = f"""
SELECT seq, CASE WHEN outcome = 'valid' THEN length(state) || ':' || state || date END AS key, value
FROM {sql.classified_messages()} c
"""
