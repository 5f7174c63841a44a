"""Message decoding and validation over the topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.messages import classify_messages, decode_messages
from tallyline.plans import sql_parts as sql
from tallyline.sources.tables import TOPIC_MESSAGES, read_table
from tallyline.streaming.consumer import rejects_of, valid_of


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC_MESSAGES)


def decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_messages(_topic(spark, tables_dir)).select(
        "seq", "malformed", "state", "date", "deaths", "confirmed", "_present")


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_of(classify_messages(_topic(spark, tables_dir))).select(
        "seq", "state", "date", "deaths", "confirmed", "_present")


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects_of(classify_messages(_topic(spark, tables_dir)))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        classify_messages(_topic(spark, tables_dir))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


# Reference SQL (DuckDB, over the tables registered as views by name).

DECODED_MESSAGES_SQL = f"""
SELECT seq, malformed, state, date, deaths, confirmed, _present FROM {sql.classified_messages()} c
"""

VALID_MESSAGES_SQL = f"""
SELECT seq, state, date, deaths, confirmed, _present FROM {sql.classified_messages()} c WHERE outcome = 'valid'
"""

REJECTED_MESSAGES_SQL = f"""
SELECT seq, value, outcome AS reason FROM {sql.classified_messages()} c WHERE outcome <> 'valid'
"""

OUTCOME_COUNTS_SQL = f"""
SELECT outcome, CAST(COUNT(*) AS BIGINT) AS messages FROM {sql.classified_messages()} c GROUP BY outcome
"""

TOPIC_COPY_SQL = "SELECT seq, key, value FROM topic_messages"
