"""Consumers that depend on arrival order: the change feed, alerts and the keyed topic.

Each reads a message table in ``seq`` order and writes one folder per batch
(``consumer=C/batch_id=N``).  A replayed batch sees what the batches before it
wrote and replaces its own folder, so nothing is reported twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.messages import OUTCOME_VALID, classify_messages, message_fields
from tallyline.operators.changes import ALERT_COLUMNS, CHANGE_COLUMNS, first_alerts, routing_key, store_changes
from tallyline.operators.store import fold_store_rows, message_patches
from tallyline.sources.store import StoreLocation, read_if_exists, read_store_rows, write_batch
from tallyline.streaming.consumer import consumer_of, valid_of
from tallyline.streaming.in_order import BATCH_MESSAGES, consume_in_order

CHANGES_SCHEMA = ("seq long, state string, date string, action string, deaths_before int, deaths_after int, "
                  "confirmed_before int, confirmed_after int")
ALERTS_SCHEMA = "seq long, state string, date string, deaths int, confirmed int, consumer string, batch_id long"
FIELDS_SCHEMA = "state string, date string, field string, kind string, value string, seq long"
TOPIC_PARTITIONS = 64


def _folder(root: str, batch: DataFrame, batch_id: int) -> str:
    return f"{root}/consumer={consumer_of(batch)}/batch_id={batch_id}"


def log_changes(messages: DataFrame, store: StoreLocation, changes_dir: str, checkpoint: str,
                most: int = BATCH_MESSAGES, least_batches: int = 1) -> None:
    """Apply ``messages`` to ``store`` and record every change they make under ``changes_dir``.

    Each batch reads the stored records of the keys it touches.  When a store has
    gathered very many batches, compact it and go on from the new table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = valid_of(classify_messages(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            writes = fold_store_rows(message_patches(valid)).persist(StorageLevel.MEMORY_AND_DISK)
            stored = read_store_rows(batch.sparkSession, store, keys=writes, before=(consumer_of(batch), batch_id))
            store_changes(valid, stored).write.mode("overwrite").parquet(_folder(changes_dir, batch, batch_id))
            write_batch(writes, store, batch_id, consumer_of(batch))
            writes.unpersist()
        finally:
            valid.unpersist()

    consume_in_order(messages, handle, checkpoint, most, least_batches)


def read_changes(spark: SparkSession, changes_dir: str) -> DataFrame:
    return read_if_exists(spark, changes_dir, CHANGES_SCHEMA).select(*CHANGE_COLUMNS)


def raise_alerts(messages: DataFrame, threshold: int, alerts_dir: str, checkpoint: str,
                 most: int = BATCH_MESSAGES, least_batches: int = 1) -> None:
    """Append one alert per state, at its first message with deaths above ``threshold``.

    The alerts table itself remembers which states have had theirs: it holds one
    row per state at most, whatever the length of the topic.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        own = (F.col("consumer") == consumer_of(batch)) & (F.col("batch_id") >= batch_id)
        raised = read_if_exists(batch.sparkSession, alerts_dir, ALERTS_SCHEMA).where(~own)
        alerts = first_alerts(valid_of(classify_messages(batch)), threshold, raised)
        alerts.write.mode("overwrite").parquet(_folder(alerts_dir, batch, batch_id))

    consume_in_order(messages, handle, checkpoint, most, least_batches)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return read_if_exists(spark, alerts_dir, ALERTS_SCHEMA).select(*ALERT_COLUMNS)


def publish_keyed(messages: DataFrame, topic_dir: str, checkpoint: str, partitions: int = TOPIC_PARTITIONS,
                  most: int = BATCH_MESSAGES, least_batches: int = 1) -> None:
    """Send every message on under a routing key made of its record's state and date.

    Messages of one key go to one ``partition`` in ``seq`` order, one file per
    batch; messages without a valid record have a null key and are spread out.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_messages(batch)
        key = F.when(F.col("outcome") == OUTCOME_VALID, routing_key(F.col("state"), F.col("date")))
        place = F.pmod(F.xxhash64(F.coalesce("key", F.col("seq").cast("string"))), F.lit(partitions)).cast("int")
        (
            classified.select("seq", key.alias("key"), "value")
            .withColumn("partition", place)
            .repartition(partitions, "partition")
            .sortWithinPartitions("partition", "seq")
            .write.mode("overwrite").partitionBy("partition").parquet(_folder(topic_dir, batch, batch_id))
        )

    consume_in_order(messages, handle, checkpoint, most, least_batches)


def read_keyed(spark: SparkSession, topic_dir: str) -> DataFrame:
    return read_if_exists(spark, topic_dir, "seq long, key string, value string, partition int")


def _latest_fields(fields: DataFrame, order) -> DataFrame:
    """Per record and field, the kind and value of its latest write, and that write's ``seq``."""
    latest = fields.groupBy("state", "date", "field").agg(
        F.max_by(F.struct("kind", "value"), order).alias("_last"), F.max("seq").alias("seq"))
    return latest.select("state", "date", "field", "_last.kind", "_last.value", "seq")


def store_all_fields(messages: DataFrame, fields_dir: str, checkpoint: str,
                     most: int = BATCH_MESSAGES, least_batches: int = 1) -> None:
    """Keep every field that valid messages set, whatever its name or type, merged field by field.

    Each batch writes the fields it sets, folded to one row each; an explicit null is a
    value, and a field that a message lacks stays as it was.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        fields = message_fields(valid_of(classify_messages(batch))).where(~F.col("field").isin("state", "date"))
        _latest_fields(fields, F.struct("seq", "place")).write.mode("overwrite").parquet(_folder(fields_dir, batch, batch_id))

    consume_in_order(messages, handle, checkpoint, most, least_batches)


def read_fields(spark: SparkSession, fields_dir: str) -> DataFrame:
    """The store in long form, one row per record and field ever set: ``state, date, field, kind, value``."""
    return _latest_fields(read_if_exists(spark, fields_dir, FIELDS_SCHEMA), F.col("seq")).drop("seq")
