"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASE_REPORTS = "case_reports"
API_PAGES = "api_pages"
TOPIC_MESSAGES = "topic_messages"
CASE_STORE = "case_store"
SAVED_QUERIES = "saved_queries"
REPEAT_CRAWLS = "repeat_crawls"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """The table's path as a pattern that matches it alone; streams take a single file only that way."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
