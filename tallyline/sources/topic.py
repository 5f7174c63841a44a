"""The message topic: an append-only folder of Parquet files.

Each message is a row ``(seq, key, value, published_at)``: ``seq`` is the
arrival order (unique, growing across publishes), ``key`` an optional routing
key and ``value`` the JSON body.  A publish appends new files; a consumer reads
the folder as a Structured Streaming file source, which records the files it
has read in its checkpoint and starts from the earliest file.  Within a
publish, files are sorted by ``seq``.

Batches are bounded by bytes, in whole files.  A publish larger than that may be
split across batches in any order; the store upsert does not depend on batch
order, so it stays exact either way.

A Kafka topic can stand in for the folder (``publish_kafka``,
``kafka_stream``); the rest of the jobs only see the ``seq, key, value``
columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])
BATCH_BYTES = str(2**30)
# Messages without a key are dealt into so many parts when published by key.
KEYLESS_PARTS = 1024


def publish(messages: DataFrame, topic_dir: str, files: int | None = None) -> int:
    """Append ``messages`` (``seq, key, value`` and optionally ``published_at``) to the topic.

    ``files`` range-partitions the publish by ``seq`` into that many files.
    Returns the number of messages published, observed during the write.
    """
    cols = [F.col("seq").cast("long"), F.col("key").cast("string"), F.col("value").cast("string")]
    stamp = F.col("published_at") if "published_at" in messages.columns else F.current_timestamp()
    out = messages.select(*cols, stamp.cast("timestamp").alias("published_at"))
    if files:
        out = out.repartitionByRange(files, "seq")
    obs = Observation("publish")
    out = out.sortWithinPartitions("seq").observe(obs, F.count(F.lit(1)).alias("messages"))
    out.write.mode("append").parquet(topic_dir)
    return int(obs.get["messages"])


def read_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The whole topic as a batch table."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(topic_dir)


def highest_seq(spark: SparkSession, topic_dir: str) -> int:
    """The ``seq`` of the topic's latest message; 0 for a topic without messages."""
    try:
        return read_topic(spark, topic_dir).agg(F.max("seq")).first()[0] or 0
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return 0
        raise


def topic_stream(spark: SparkSession, topic_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream, from its earliest message, in bounded batches."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(topic_dir)


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key, value`` to a Kafka topic; the messages of a key are sent in ``seq`` order.

    Messages without a key have no order to keep and are spread out.  Needs the
    Spark Kafka connector on the classpath.
    """
    dealt = F.pmod("seq", F.lit(KEYLESS_PARTS)).cast("string")
    keyed = F.coalesce(F.concat(F.lit("key "), F.col("key").cast("string")), dealt)
    (messages.repartition(keyed).sortWithinPartitions("seq")
     .select(F.col("key").cast("string"), F.col("value").cast("string"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def broker_order(timestamp: Column, offset: Column) -> Column:
    """A ``seq`` for messages of several Kafka partitions: by arrival time, then by offset.

    Offsets of different partitions cannot be compared, so the time in
    milliseconds leads and the last 20 bits of the offset follow.
    """
    return F.shiftleft(F.unix_millis(timestamp), 20) + offset.bitwiseAND(F.lit((1 << 20) - 1))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """A Kafka topic as a stream from its earliest offset, shaped like the topic folder."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
        .select(
            broker_order(F.col("timestamp"), F.col("offset")).alias("seq"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("published_at"),
        )
    )
