"""Streaming quarantine and running outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.messages import classify_messages
from tallyline.streaming.consumer import rejects_of

COUNTS_SCHEMA = "outcome string, messages long, batch_id long"


def start_rejects_stream(stream: DataFrame, rejects_dir: str, checkpoint: str) -> StreamingQuery:
    """Append refused messages to a Parquet table as batches arrive.

    The file sink logs which files each batch committed, so a restart or a
    replayed batch adds no second copy for readers of the table.
    """
    return (
        rejects_of(classify_messages(stream)).writeStream
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(rejects_dir)
    )


def _write_counts(counts_dir: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{counts_dir}/batch_id={batch_id}")
    return write


def start_outcome_counts(stream: DataFrame, counts_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep a running count of messages per outcome.

    The counts are streaming aggregation state in the checkpoint; each batch
    writes the full current counts (a handful of rows) to its own folder.
    """
    counts = classify_messages(stream).groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    return (
        counts.writeStream
        .outputMode("complete")
        .foreachBatch(_write_counts(counts_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_outcome_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The counts written by the latest batch."""
    all_batches = spark.read.schema(COUNTS_SCHEMA).parquet(counts_dir)
    latest = all_batches.agg(F.max("batch_id").alias("batch_id"))
    return all_batches.join(latest, "batch_id").select("outcome", "messages")
