"""The producer side: typed extract lines, latest region-level rows and their messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.counts import long_to_int, text_to_int
from tallyline.functions.dates import iso_date_text, strict_date
from tallyline.functions.messages import encode_json
from tallyline.operators.latest import join_on_latest as join_rows_on_latest
from tallyline.operators.latest import latest_rows
from tallyline.operators.latest import max_per_key as max_of_key
from tallyline.operators.levels import child_level_rows, parent_level_rows as parent_rows
from tallyline.operators.levels import project_columns as project
from tallyline.operators.pages import ARRIVAL_FIELDS, MAX_PAGES, page_cutoff, page_records
from tallyline.operators.ranking import with_position
from tallyline.plans import sql_parts as sql
from tallyline.session import work_dir
from tallyline.sources.tables import API_PAGES, CASE_REPORTS, read_table
from tallyline.sources.topic import highest_seq, publish, read_topic

log = logging.getLogger(__name__)


def _dated_lines(extract: DataFrame) -> DataFrame:
    return extract.select(
        F.col("line_no").alias("seq"), "state", "city", strict_date("date").alias("date"),
        F.col("deaths").alias("_deaths"), F.col("confirmed").alias("_confirmed"),
    )


def _typed_counts() -> list:
    return [text_to_int("_deaths").alias("deaths"), text_to_int("_confirmed").alias("confirmed")]


def latest_snapshot(extract: DataFrame) -> DataFrame:
    """Every region-level line on its state's latest valid date, ties included.

    ``seq, state, deaths, confirmed, date``; null states and unparseable dates
    are dropped first, and states compare as exact text.  Counts are parsed
    only on the lines that survive.
    """
    latest = latest_rows(_dated_lines(parent_rows(extract)), keys=("state",), order="date")
    return latest.select("seq", "state", *_typed_counts(), "date")


def latest_city_snapshot(extract: DataFrame) -> DataFrame:
    """Every city-level line on its place's (state, city) latest valid date."""
    latest = latest_rows(_dated_lines(child_level_rows(extract)), keys=("state", "city"), order="date")
    return latest.select("seq", "state", "city", *_typed_counts(), "date")


def snapshot_messages(snapshot: DataFrame) -> DataFrame:
    """One message per snapshot row: ``seq``, ``key`` (the state) and the JSON ``value``."""
    return snapshot.select(
        "seq",
        F.col("state").alias("key"),
        encode_json(("state", "deaths", "confirmed", iso_date_text("date").alias("date"))).alias("value"),
    )


def arrived_snapshot(extract: DataFrame) -> DataFrame:
    """The latest snapshot of an extract without line numbers.

    Only the rows that survive are numbered (``seq``), in the order in which
    their records arrived.  Copies of a page share that order; between them the
    larger deaths, then the larger confirmed count comes last, null being smallest.
    """
    arrival = [n for n, _ in ARRIVAL_FIELDS]
    lines = parent_rows(extract).select(
        *arrival, "state", strict_date("date").alias("date"), F.col("deaths").alias("_deaths"), F.col("confirmed").alias("_confirmed"))
    latest = latest_rows(lines, keys=("state",), order="date").select(*arrival, "state", *_typed_counts(), "date")
    order = [*[(c, True) for c in (*arrival, "state")], F.asc_nulls_first("deaths"), F.asc_nulls_first("confirmed")]
    return with_position(latest, order, name="seq", kind="long").select("seq", "state", "deaths", "confirmed", "date")


def publish_latest_snapshot(extract: DataFrame, topic_dir: str) -> int:
    """Producer job: publish the latest region-level snapshot of ``extract`` to the topic.

    Messages get a ``seq`` above all that the topic holds, so what is published
    last wins in the store; on a new topic ``seq`` is the line number.
    """
    snapshot = latest_snapshot(extract) if "line_no" in extract.columns else arrived_snapshot(extract)
    after = highest_seq(extract.sparkSession, topic_dir)
    messages = snapshot_messages(snapshot).withColumn("seq", F.col("seq") + F.lit(after))
    published = publish(messages, topic_dir)
    log.info("published %d snapshot messages to %s", published, topic_dir)
    return published


# Queries over a tables folder.

def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CASE_REPORTS)


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports(spark, tables_dir).select("line_no", strict_date("date").alias("date"))


def cast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports(spark, tables_dir).select(
        "line_no", text_to_int("deaths").alias("deaths"), text_to_int("confirmed").alias("confirmed"))


def format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports(spark, tables_dir).select("line_no", iso_date_text(strict_date("date")).alias("date"))


def encode_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = _reports(spark, tables_dir).select(
        "line_no", "state",
        text_to_int("deaths").alias("deaths"),
        text_to_int("confirmed").alias("confirmed"),
        iso_date_text(strict_date("date")).alias("date"),
    )
    return typed.select("line_no", encode_json(("state", "deaths", "confirmed", "date")).alias("value"))


def parent_level_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parent_rows(_reports(spark, tables_dir))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project(_reports(spark, tables_dir))


def max_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = parent_rows(_reports(spark, tables_dir)).select("state", strict_date("date").alias("date"))
    return max_of_key(lines, keys=("state",), order="date", alias="latest_date")


def join_on_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = parent_rows(_reports(spark, tables_dir)).select(
        "line_no", "state", strict_date("date").alias("date"), "deaths", "confirmed")
    maxima = max_of_key(lines, keys=("state",), order="date", alias="latest_date")
    return join_rows_on_latest(lines, maxima, keys=("state",), order="date", latest="latest_date").select(
        "line_no", "state", "date", "deaths", "confirmed", "latest_date")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot(_reports(spark, tables_dir))


def latest_city_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_city_snapshot(_reports(spark, tables_dir))


def snapshot_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer job over ``case_reports``: publish to a fresh topic and return what was published."""
    topic_dir = f"{work_dir(spark, 'snapshot-publish')}/topic"
    publish_latest_snapshot(_reports(spark, tables_dir), topic_dir)
    return read_topic(spark, topic_dir).select("seq", "key", "value")


# Reference SQL (DuckDB, over the tables registered as views by name).

PARSED_DATES_SQL = f"SELECT line_no, {sql.strict_date('date')} AS date FROM case_reports"

COUNTS_SQL = (f"SELECT line_no, {sql.text_count('deaths')} AS deaths, "
              f"{sql.text_count('confirmed')} AS confirmed FROM case_reports")

ISO_DATES_SQL = f"SELECT line_no, strftime({sql.strict_date('date')}, '%Y-%m-%d') AS date FROM case_reports"

ENCODED_LINES_SQL = f"""
SELECT line_no, CAST(to_json(struct_pack(state := state, deaths := {sql.text_count('deaths')},
       confirmed := {sql.text_count('confirmed')}, date := strftime({sql.strict_date('date')}, '%Y-%m-%d'))) AS VARCHAR) AS value
FROM case_reports
"""

REGION_LINES_SQL = f"SELECT * FROM case_reports WHERE {sql.region_level()}"

PROJECTED_SQL = "SELECT state, deaths, confirmed, date FROM case_reports"

MAX_DATE_PER_STATE_SQL = f"""
SELECT state, MAX({sql.strict_date('date')}) AS latest_date FROM case_reports WHERE {sql.region_level()} GROUP BY state
"""

LINES_ON_LATEST_SQL = f"""
WITH t AS (SELECT line_no, state, {sql.strict_date('date')} AS date, deaths, confirmed
           FROM case_reports WHERE {sql.region_level()}),
m AS (SELECT state, MAX(date) AS latest_date FROM t GROUP BY state)
SELECT t.line_no, t.state, t.date, t.deaths, t.confirmed, m.latest_date
FROM t JOIN m ON t.state = m.state AND t.date = m.latest_date
"""

LATEST_SNAPSHOT_SQL = f"SELECT * FROM {sql.latest_snapshot()} s"

LATEST_CITY_LINES_SQL = f"""
WITH t AS (SELECT line_no AS seq, state, city, {sql.strict_date('date')} AS date,
                  {sql.text_count('deaths')} AS deaths, {sql.text_count('confirmed')} AS confirmed
           FROM case_reports WHERE city IS NOT NULL AND city <> ''),
v AS (SELECT * FROM t WHERE state IS NOT NULL AND date IS NOT NULL),
m AS (SELECT state, city, MAX(date) AS latest FROM v GROUP BY state, city)
SELECT v.seq, v.state, v.city, v.deaths, v.confirmed, v.date
FROM v JOIN m ON v.state = m.state AND v.city = m.city AND v.date = m.latest
"""

SNAPSHOT_MESSAGES_SQL = f"""
SELECT seq, state AS key, CAST(to_json(struct_pack(state := state, deaths := deaths, confirmed := confirmed,
       date := strftime(date, '%Y-%m-%d'))) AS VARCHAR) AS value
FROM {sql.latest_snapshot()} s
"""


def pages_snapshot(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Latest region-level records straight from saved pages, without the CSV stage.

    Records of the pages the crawl cutoff keeps (a page saved twice counts
    twice), region-level only, with parsed dates and 32-bit counts; per state,
    every record on its latest valid date, with the page it came from.
    """
    records = page_records(page_cutoff(pages, max_pages), keep=("crawl_id", "page_no"), item=None)
    dated = parent_rows(records).select(
        "crawl_id", "page_no", "state", strict_date("date").alias("date"),
        long_to_int("deaths").alias("deaths"), long_to_int("confirmed").alias("confirmed"),
    )
    return latest_rows(dated, keys=("state",), order="date").select(
        "crawl_id", "page_no", "state", "deaths", "confirmed", "date")


def pages_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_snapshot(read_table(spark, tables_dir, API_PAGES))


PAGES_SNAPSHOT_SQL = f"""
WITH t AS (
  SELECT crawl_id, page_no, r.state, {sql.strict_date('r.date')} AS date,
         CASE WHEN r.deaths BETWEEN -2147483648 AND 2147483647 THEN CAST(r.deaths AS INTEGER) END AS deaths,
         CASE WHEN r.confirmed BETWEEN -2147483648 AND 2147483647 THEN CAST(r.confirmed AS INTEGER) END AS confirmed
  FROM (SELECT crawl_id, page_no, unnest(results) AS r FROM {sql.kept_pages()} k) x
  WHERE {sql.region_level('r.city')}),
v AS (SELECT * FROM t WHERE state IS NOT NULL AND date IS NOT NULL),
m AS (SELECT state, MAX(date) AS latest FROM v GROUP BY state)
SELECT v.crawl_id, v.page_no, v.state, v.deaths, v.confirmed, v.date
FROM v JOIN m ON v.state = m.state AND v.date = m.latest
"""
