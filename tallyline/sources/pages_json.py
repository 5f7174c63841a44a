"""API pages saved as JSON files, one page object per line.

A page object has a ``results`` array and an optional ``next`` link; the
crawler's own state (``crawl_id``, ``page_no``, ``status``, ``fetched_at``)
sits beside them.  The columns are declared, not inferred, so they do not depend
on what the files hold: a crawl whose pages all failed reads as pages without
results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyline.operators.pages import RECORD_FIELDS

PAGE_SCHEMA = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("next", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("results", T.ArrayType(T.StructType([T.StructField(n, t) for n, t in RECORD_FIELDS]))),
])
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_pages_json(pages: DataFrame, path: str) -> None:
    """Save each page as one JSON object, null fields left out."""
    pages.select(*PAGE_SCHEMA.names).write.option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def read_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved pages as a table with the columns of ``PAGE_SCHEMA``; fields no page holds are null."""
    return (
        spark.read.schema(PAGE_SCHEMA).option("allowSingleQuotes", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS][XXX]").json(path)
    )
