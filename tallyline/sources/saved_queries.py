"""The saved-query log: an append-only Parquet folder, one saved report per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_TYPE = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("deaths", T.IntegerType()),
    T.StructField("confirmed", T.IntegerType()),
    T.StructField("date", T.StringType()),
])
SAVED_QUERY_SCHEMA = T.StructType([
    T.StructField("query_description", T.StringType()),
    T.StructField("query_threshold", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("results", T.ArrayType(RESULT_TYPE)),
])


def append_saved_queries(records: DataFrame, log_dir: str) -> int:
    """Append saved-query records to the log, never rewriting it; returns how many were appended."""
    obs = Observation("saved_queries")
    out = records.select(*[F.col(f.name).cast(f.dataType) for f in SAVED_QUERY_SCHEMA.fields])
    out.observe(obs, F.count(F.lit(1)).alias("records")).write.mode("append").parquet(log_dir)
    return int(obs.get["records"])


def read_saved_queries(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.schema(SAVED_QUERY_SCHEMA).parquet(log_dir)
