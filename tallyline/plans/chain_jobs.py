"""The whole chain: saved pages to a saved threshold report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.pages import MAX_PAGES
from tallyline.plans.extract_jobs import extract_crawl_to_csv, read_extract
from tallyline.plans.report_jobs import DEATHS_THRESHOLD, FIXED_SAVE_TIME, run_threshold_query
from tallyline.plans.snapshot_jobs import publish_latest_snapshot
from tallyline.plans import sql_parts as sql
from tallyline.session import work_dir
from tallyline.sources.store import read_store, store_at
from tallyline.sources.tables import API_PAGES, read_table
from tallyline.sources.topic import topic_stream
from tallyline.streaming.consumer import run_consumer


def run_chain(spark: SparkSession, pages: DataFrame, work: str, threshold: int,
              max_pages: int = MAX_PAGES, at: datetime | None = None) -> DataFrame:
    """Extract, publish, consume into a fresh store, report and save; returns the report.

    Each stage hands the next one files, as the separate jobs do: the CSV
    extract, the topic folder, the store and the saved-query log, all under
    ``work``.
    """
    extract_dir, topic_dir = f"{work}/extract", f"{work}/topic"
    store = store_at(f"{work}/store")
    written = extract_crawl_to_csv(pages, extract_dir, max_pages)
    if written.written:
        publish_latest_snapshot(read_extract(spark, extract_dir, text_counts=True), topic_dir)
        run_consumer(topic_stream(spark, topic_dir), store, checkpoint=f"{work}/checkpoints/consumer",
                     rejects_dir=f"{work}/rejects")
    run = run_threshold_query(read_store(spark, store), threshold, log_dir=f"{work}/saved_queries",
                              at=at, echo=None)
    return run.report


def end_to_end_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_chain(spark, read_table(spark, tables_dir, API_PAGES), work_dir(spark, "end-to-end"),
                     DEATHS_THRESHOLD, at=FIXED_SAVE_TIME)


# Reference SQL (DuckDB): the chain's report computed straight from the pages.
# Records are numbered in extract order, copies of a page by their 32-bit counts
# with null first; text that the CSV stage turns from empty into null is treated as null.
CHAIN_REPORT_SQL = f"""
WITH rec AS (
  SELECT crawl_id, page_no, fetched_at, item, r.*
  FROM (SELECT crawl_id, page_no, fetched_at, generate_subscripts(results, 1) AS item, unnest(results) AS r
        FROM {sql.kept_pages()} k) x),
counts AS (
  SELECT * REPLACE (
    CASE WHEN deaths BETWEEN -2147483648 AND 2147483647 THEN CAST(deaths AS INTEGER) END AS deaths,
    CASE WHEN confirmed BETWEEN -2147483648 AND 2147483647 THEN CAST(confirmed AS INTEGER) END AS confirmed)
  FROM rec WHERE {sql.region_level()}),
t AS (
  SELECT row_number() OVER (ORDER BY crawl_id, page_no, fetched_at, item,
                                     deaths NULLS FIRST, confirmed NULLS FIRST) AS seq,
         NULLIF(state, '') AS state, {sql.strict_date('date')} AS date, deaths, confirmed
  FROM counts),
v AS (SELECT * FROM t WHERE state IS NOT NULL AND date IS NOT NULL),
m AS (SELECT state, MAX(date) AS latest FROM v GROUP BY state),
snap AS (SELECT v.* FROM v JOIN m ON v.state = m.state AND v.date = m.latest),
win AS (SELECT s.* FROM snap s JOIN (SELECT state, date, MAX(seq) AS seq FROM snap GROUP BY state, date) w
        ON s.seq = w.seq),
st AS (SELECT state, deaths, confirmed, strftime(date, '%Y-%m-%d') AS date FROM win)
{sql.threshold_report('st', DEATHS_THRESHOLD)}
"""
