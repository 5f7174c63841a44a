"""The consumer: validate each message, quarantine rejects, upsert the rest.

Each micro-batch is decoded once (and kept for its two writes).  Its rejects and
its valid messages, folded to one row per key, go to folders named after the
checkpoint and the batch (``consumer=C/batch_id=N``).  Both writes replace
their folder, so when a restart re-runs the last uncommitted batch the store
and the rejects end up as if it ran once.  The checkpoint records which topic
files each batch read, so a restart resumes after the last committed batch; a new
checkpoint writes beside the older ones.  Bad messages never stop the stream.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.messages import OUTCOME_VALID, classify_messages
from tallyline.operators.store import fold_store_rows, message_patches
from tallyline.sources.store import DEFAULT_CONSUMER, StoreLocation, write_batch

# Spark sets this property, the same for every run on one checkpoint, while a batch is processed.
QUERY_ID = "sql.streaming.queryId"


def rejects_of(classified: DataFrame) -> DataFrame:
    """Refused messages: ``seq``, the body unchanged and the ``reason``."""
    return classified.where(F.col("outcome") != OUTCOME_VALID).select(
        "seq", "value", F.col("outcome").alias("reason")
    )


def valid_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == OUTCOME_VALID)


def consumer_of(batch: DataFrame) -> str:
    """The id of the checkpoint that ``batch`` belongs to, taken from the running query."""
    return batch.sparkSession.sparkContext.getLocalProperty(QUERY_ID) or DEFAULT_CONSUMER


def apply_message_batch(batch: DataFrame, batch_id: int, store: StoreLocation, rejects_dir: str | None = None,
                        consumer: str | None = None) -> None:
    """Apply one batch of topic rows to the store (and the rejects table)."""
    consumer = consumer or consumer_of(batch)
    classified = classify_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rejects_dir:
            rejects_of(classified).write.mode("overwrite").parquet(f"{rejects_dir}/consumer={consumer}/batch_id={batch_id}")
        write_batch(fold_store_rows(message_patches(valid_of(classified))), store, batch_id, consumer)
    finally:
        classified.unpersist()


def start_consumer(stream: DataFrame, store: StoreLocation, checkpoint: str,
                   rejects_dir: str | None = None, available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Start consuming ``stream`` into ``store``; bounded when ``available_now``."""
    writer = (
        stream.writeStream
        .foreachBatch(lambda df, batch_id: apply_message_batch(df, batch_id, store, rejects_dir))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_consumer(stream: DataFrame, store: StoreLocation, checkpoint: str,
                 rejects_dir: str | None = None) -> StreamingQuery:
    """Consume everything available now, then stop."""
    query = start_consumer(stream, store, checkpoint, rejects_dir, available_now=True)
    query.awaitTermination()
    return query


def read_rejects(spark, rejects_dir: str) -> DataFrame:
    """All quarantined messages written by consumers."""
    return spark.read.schema("seq long, value string, reason string, consumer string, batch_id long").parquet(
        rejects_dir).select("seq", "value", "reason")
