"""The extractor side: saved API pages to a flat extract, and CSV extracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.operators.pages import (
    ARRIVAL_FIELDS,
    MAX_PAGES,
    RECORD_FIELDS,
    crawl_outcomes as outcomes_of,
    page_cutoff as cutoff,
    page_records as records_of,
    record_count,
    records_to_table as table_of,
)
from tallyline.operators.ranking import with_position
from tallyline.operators.union import union_batches
from tallyline.plans import sql_parts as sql
from tallyline.plans.snapshot_jobs import latest_snapshot
from tallyline.session import work_dir
from tallyline.sources.csv import CsvWrite, csv_scan as scan_csv, csv_sink as sink_csv
from tallyline.sources.tables import API_PAGES, CASE_REPORTS, read_table

log = logging.getLogger(__name__)

RECORD_NAMES = tuple(n for n, _ in RECORD_FIELDS)
ARRIVAL_COLUMNS = tuple(n for n, _ in ARRIVAL_FIELDS)
EXTRACT_COLUMNS = {**dict(ARRIVAL_FIELDS), **dict(RECORD_FIELDS)}
# The flat extract's columns as text, the way a CSV extract holds them.
REPORT_TEXT_COLUMNS = {
    "line_no": T.LongType(),
    "state": T.StringType(),
    "city": T.StringType(),
    "place_type": T.StringType(),
    "city_code": T.StringType(),
    "date": T.StringType(),
    "deaths": T.StringType(),
    "confirmed": T.StringType(),
    "estimated_population": T.LongType(),
}


def arrived_records(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Records of the kept pages, each with the crawl, page, fetch time and place it came from.

    Sorting by these columns gives extract order: a page saved twice adds its
    records again, later.  Fetch times are text that sorts by time.
    """
    fetched = F.col("fetched_at").cast("string") if "fetched_at" in pages.columns else F.lit(None).cast("string")
    kept = cutoff(pages, max_pages).withColumn("fetched_at", fetched)
    return records_of(kept, keep=("crawl_id", "page_no", "fetched_at"), item="item")


def extract_records(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Records of the kept pages with ``line_no``, their 1-based place in extract order.

    Copies of one page tie on all that orders them; the record fields break
    those ties, so numbering is the same on every recomputation.
    """
    order = [(c, True) for c in (*ARRIVAL_COLUMNS, *RECORD_NAMES)]
    return with_position(arrived_records(pages, max_pages), order, name="line_no", kind="long").select("line_no", *RECORD_NAMES)


def extract_crawl_to_csv(pages: DataFrame, csv_dir: str, max_pages: int = MAX_PAGES) -> CsvWrite:
    """Extractor job: keep each crawl's pages, flatten their records and save them as a CSV extract.

    Every task writes its own records, unsorted; the columns that say where a
    record came from keep their order.  Writes nothing, leaving an older extract
    in place, when no record is kept.
    """
    result = sink_csv(arrived_records(pages, max_pages), csv_dir)
    if result.written:
        log.info("saved %d records to %s", result.rows, csv_dir)
    else:
        log.warning("no records kept; %s left as it was", csv_dir)
    return result


def read_extract(spark: SparkSession, csv_dir: str, text_counts: bool = False) -> DataFrame:
    """A CSV extract written by the extractor, typed by column name.

    With ``text_counts`` the measures stay text, the way the producer reads
    any flat extract.
    """
    columns = dict(EXTRACT_COLUMNS)
    if text_counts:
        columns.update(deaths=T.StringType(), confirmed=T.StringType())
    return scan_csv(spark, csv_dir, columns)


# Queries over a tables folder.

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, API_PAGES)


def page_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cutoff(_pages(spark, tables_dir), MAX_PAGES).select(
        "crawl_id", "page_no", "status", "next", record_count().cast("int").alias("n_records"))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records_of(_pages(spark, tables_dir))


def records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_of(cutoff(_pages(spark, tables_dir), MAX_PAGES))


def crawl_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes_of(_pages(spark, tables_dir), MAX_PAGES)


def union_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    csv_rows = read_table(spark, tables_dir, CASE_REPORTS).select(
        F.lit("csv").alias("source"), *REPORT_TEXT_COLUMNS)
    api_rows = records_of(_pages(spark, tables_dir), keep=(), item=None).select(
        F.lit("api").alias("source"),
        *[F.col(c).cast("string").alias(c) if c in ("deaths", "confirmed") else F.col(c) for c in RECORD_NAMES],
    )
    merged = union_batches(csv_rows, api_rows)
    return merged.select("source", *REPORT_TEXT_COLUMNS, "death_rate")


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``case_reports`` as a CSV folder; one row with ``written`` and ``rows``."""
    result = sink_csv(read_table(spark, tables_dir, CASE_REPORTS), f"{work_dir(spark, 'csv-sink')}/extract")
    return spark.createDataFrame([(result.written, result.rows)], "written boolean, rows bigint")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of ``case_reports`` through a CSV folder, read back by header."""
    csv_dir = f"{work_dir(spark, 'csv-scan')}/extract"
    sink_csv(read_table(spark, tables_dir, CASE_REPORTS), csv_dir)
    return scan_csv(spark, csv_dir, REPORT_TEXT_COLUMNS)


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records extracted from the kept pages and lines published in the latest snapshot."""
    extracted = cutoff(_pages(spark, tables_dir), MAX_PAGES).agg(
        F.lit("extracted").alias("stage"), F.coalesce(F.sum(record_count()), F.lit(0)).cast("long").alias("n"))
    published = latest_snapshot(read_table(spark, tables_dir, CASE_REPORTS)).agg(
        F.lit("published").alias("stage"), F.count(F.lit(1)).cast("long").alias("n"))
    return extracted.unionByName(published)


def crawl_extract_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extractor job over ``api_pages``; returns the saved extract as read back from CSV."""
    csv_dir = f"{work_dir(spark, 'extract')}/extract"
    result = extract_crawl_to_csv(_pages(spark, tables_dir), csv_dir)
    if not result.written:
        return spark.createDataFrame([], T.StructType([T.StructField(n, t) for n, t in RECORD_FIELDS]))
    return read_extract(spark, csv_dir).select(*RECORD_NAMES)


# Reference SQL (DuckDB, over the tables registered as views by name).

KEPT_PAGES_SQL = f"""
SELECT crawl_id, page_no, status, next, CAST(COALESCE(len(results), 0) AS INTEGER) AS n_records
FROM {sql.kept_pages()} k
"""

PAGE_RECORDS_SQL = """
SELECT crawl_id, page_no, CAST(item AS INTEGER) AS item, r.state, r.city, r.place_type, r.city_code, r.date,
       r.deaths, r.confirmed, r.estimated_population, r.death_rate
FROM (SELECT crawl_id, page_no, generate_subscripts(results, 1) AS item, unnest(results) AS r FROM api_pages) x
"""

KEPT_RECORDS_SQL = f"""
SELECT r.state, r.city, r.place_type, r.city_code, r.date, r.deaths, r.confirmed, r.estimated_population, r.death_rate
FROM (SELECT unnest(results) AS r FROM {sql.kept_pages()} k) x
"""

UNION_EXTRACTS_SQL = """
SELECT 'csv' AS source, line_no, state, city, place_type, city_code, date, deaths, confirmed,
       estimated_population, CAST(NULL AS DOUBLE) AS death_rate
FROM case_reports
UNION ALL
SELECT 'api', CAST(NULL AS BIGINT), r.state, r.city, r.place_type, r.city_code, r.date,
       CAST(r.deaths AS VARCHAR), CAST(r.confirmed AS VARCHAR), r.estimated_population, r.death_rate
FROM (SELECT unnest(results) AS r FROM api_pages) x
"""

RECORD_COUNTS_SQL = f"""
SELECT 'extracted' AS stage, CAST(COALESCE(SUM(len(results)), 0) AS BIGINT) AS n FROM {sql.kept_pages()} k
UNION ALL
SELECT 'published', CAST(COUNT(*) AS BIGINT) FROM {sql.latest_snapshot()} s
"""

CRAWL_OUTCOMES_SQL = """
WITH pg AS (
  SELECT crawl_id, page_no, bool_or(status IS NULL OR status >= 400) AS f, bool_or(next IS NULL OR next = '') AS l
  FROM api_pages GROUP BY crawl_id, page_no),
st AS (
  SELECT crawl_id, MIN(CASE WHEN f OR l THEN page_no END) AS stop_page, MAX(page_no) AS max_page
  FROM pg GROUP BY crawl_id),
sf AS (
  SELECT st.*, pg.f AS stop_failed FROM st LEFT JOIN pg ON pg.crawl_id = st.crawl_id AND pg.page_no = st.stop_page),
kept AS (
  SELECT sf.crawl_id, COUNT(pg.page_no) AS n FROM sf LEFT JOIN pg ON pg.crawl_id = sf.crawl_id AND pg.page_no <= 40
     AND (sf.stop_page IS NULL OR pg.page_no < sf.stop_page OR (pg.page_no = sf.stop_page AND NOT sf.stop_failed))
  GROUP BY sf.crawl_id)
SELECT sf.crawl_id, CAST(kept.n AS INTEGER) AS pages_kept, CAST(sf.stop_page AS INTEGER) AS stop_page,
  CASE WHEN (sf.stop_page IS NULL OR sf.stop_page > 40) AND sf.max_page >= 40 THEN 'cap'
       WHEN sf.stop_page IS NULL THEN 'truncated'
       WHEN sf.stop_failed THEN 'failed'
       ELSE 'last_page' END AS stop_reason
FROM sf JOIN kept ON kept.crawl_id = sf.crawl_id
"""

CSV_ROUND_TRIP_SQL = """
SELECT line_no, NULLIF(state, '') AS state, NULLIF(city, '') AS city, NULLIF(place_type, '') AS place_type,
       NULLIF(city_code, '') AS city_code, NULLIF(date, '') AS date, NULLIF(deaths, '') AS deaths,
       NULLIF(confirmed, '') AS confirmed, estimated_population
FROM case_reports
"""

CSV_SINK_SQL = "SELECT COUNT(*) > 0 AS written, CAST(COUNT(*) AS BIGINT) AS rows FROM case_reports"

EXTRACT_CSV_SQL = f"""
SELECT NULLIF(r.state, '') AS state, NULLIF(r.city, '') AS city, NULLIF(r.place_type, '') AS place_type,
       NULLIF(r.city_code, '') AS city_code, NULLIF(r.date, '') AS date, r.deaths, r.confirmed,
       r.estimated_population, r.death_rate
FROM (SELECT unnest(results) AS r FROM {sql.kept_pages()} k) x
"""
