"""The query tool: threshold reports over the store, display lines and the saved-query log."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.report import (
    above_threshold as above,
    nest_results as nest,
    query_metadata as with_metadata,
    report_lines as lines_of,
    saved_query_record,
    saved_results_long as long_form,
    sort_descending as positioned,
    threshold_report as report_of,
)
from tallyline.plans import sql_parts as sql
from tallyline.plans.store_jobs import latest_per_state
from tallyline.session import shared_root, work_dir
from tallyline.sources.saved_queries import append_saved_queries, read_saved_queries
from tallyline.sources.tables import CASE_STORE, SAVED_QUERIES, read_table

log = logging.getLogger(__name__)

DEATHS_THRESHOLD = 5000
CONFIRMED_THRESHOLD = 200000
# Save time used by the table-level queries, so their results are reproducible.
FIXED_SAVE_TIME = datetime(2022, 4, 1, 12, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class QueryRun:
    report: DataFrame
    saved: int


def run_threshold_query(store: DataFrame, threshold: int, log_dir: str | None = None,
                        at: datetime | None = None,
                        echo: Callable[[str], None] | None = print) -> QueryRun:
    """Query tool job: report stored rows above ``threshold``, show them and save the query.

    Display lines stream to ``echo`` one partition at a time; the saved-query
    record is appended to ``log_dir`` only when the report is non-empty.  The
    report is staged once with a reliable checkpoint, since showing, saving
    and returning it would otherwise each recompute it from the store.
    """
    shared_root(store.sparkSession)
    report = report_of(store, threshold, extra=("_present",)).checkpoint(eager=True)
    if echo is not None:
        for row in lines_of(report).orderBy("position").toLocalIterator():
            echo(row["line"])
    saved = 0
    if log_dir is not None:
        saved = append_saved_queries(saved_query_record(report, threshold, at=at), log_dir)
        if saved == 0:
            log.info("no state above %d deaths; nothing saved", threshold)
    return QueryRun(report=report.drop("_present"), saved=saved)


# Queries over a tables folder.

def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CASE_STORE)


def above_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return above(_store(spark, tables_dir), DEATHS_THRESHOLD).select("state", "date", "deaths", "confirmed")


def sort_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positioned(_store(spark, tables_dir)).select("position", "state", "date", "deaths", "confirmed")


def threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_of(_store(spark, tables_dir), DEATHS_THRESHOLD)


def confirmed_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_of(_store(spark, tables_dir), CONFIRMED_THRESHOLD, measure="confirmed")


def latest_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which states' latest stored report shows more than the threshold: at most one row per state."""
    return report_of(latest_per_state(_store(spark, tables_dir)), DEATHS_THRESHOLD, ties=("state",))


def nest_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nest(report_of(_store(spark, tables_dir), DEATHS_THRESHOLD))


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_of(report_of(_store(spark, tables_dir), DEATHS_THRESHOLD, extra=("_present",)))


def query_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = report_of(_store(spark, tables_dir), DEATHS_THRESHOLD)
    return with_metadata(report, DEATHS_THRESHOLD, at=FIXED_SAVE_TIME)


def saved_query_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved-query log after saving the threshold report, starting from ``saved_queries``."""
    log_dir = f"{work_dir(spark, 'saved-queries')}/log"
    append_saved_queries(read_table(spark, tables_dir, SAVED_QUERIES), log_dir)
    report = report_of(_store(spark, tables_dir), DEATHS_THRESHOLD)
    append_saved_queries(saved_query_record(report, DEATHS_THRESHOLD, at=FIXED_SAVE_TIME), log_dir)
    return read_saved_queries(spark, log_dir)


def saved_results_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_form(read_table(spark, tables_dir, SAVED_QUERIES))


def threshold_report_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query tool job over ``case_store``: print the report, save it to a fresh log, return it."""
    log_dir = f"{work_dir(spark, 'query-tool')}/saved_queries"
    run = run_threshold_query(_store(spark, tables_dir), DEATHS_THRESHOLD, log_dir=log_dir)
    return run.report


# Reference SQL (DuckDB, over the tables registered as views by name).

ABOVE_THRESHOLD_SQL = f"SELECT state, date, deaths, confirmed FROM case_store WHERE deaths > {DEATHS_THRESHOLD}"

STORE_ORDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY deaths DESC NULLS LAST, state, date) AS INTEGER) AS position,
       state, date, deaths, confirmed
FROM case_store
"""

THRESHOLD_REPORT_SQL = sql.threshold_report("case_store", DEATHS_THRESHOLD)

CONFIRMED_REPORT_SQL = sql.threshold_report("case_store", CONFIRMED_THRESHOLD, measure="confirmed")

LATEST_THRESHOLD_REPORT_SQL = sql.threshold_report(sql.latest_per_state("case_store"), DEATHS_THRESHOLD, ties="state")

NESTED_REPORT_SQL = f"""
SELECT COALESCE(list(struct_pack(state := state, deaths := deaths, confirmed := confirmed, date := date)
                     ORDER BY position), []) AS results,
       CAST(COUNT(*) AS INTEGER) AS n
FROM ({THRESHOLD_REPORT_SQL}) r
"""


def _shown(field: str) -> str:
    return (f"CASE WHEN NOT list_contains(_present, '{field}') THEN 'N/A' "
            f"WHEN {field} IS NULL THEN 'None' ELSE CAST({field} AS VARCHAR) END")


REPORT_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY deaths DESC, state, date) AS INTEGER) AS position,
       'Estado: ' || {_shown('state')} || ', Mortes: ' || {_shown('deaths')}
       || ', Casos Confirmados: ' || {_shown('confirmed')} || ', Data: ' || {_shown('date')} AS line
FROM case_store WHERE deaths > {DEATHS_THRESHOLD}
"""

REPORT_WITH_METADATA_SQL = f"""
SELECT r.*, 'Estados com mais de {DEATHS_THRESHOLD} mortes' AS query_description,
       CAST({DEATHS_THRESHOLD} AS BIGINT) AS query_threshold,
       TIMESTAMPTZ '2022-04-01 12:00:00+00' AS timestamp
FROM ({THRESHOLD_REPORT_SQL}) r
"""

LOG_AFTER_SAVE_SQL = f"""
SELECT query_description, query_threshold, timestamp, results FROM saved_queries
UNION ALL
SELECT 'Estados com mais de {DEATHS_THRESHOLD} mortes', CAST({DEATHS_THRESHOLD} AS BIGINT),
       TIMESTAMPTZ '2022-04-01 12:00:00+00', results
FROM ({NESTED_REPORT_SQL}) n WHERE n.n > 0
"""

SAVED_RESULTS_LONG_SQL = """
SELECT query_description, query_threshold, timestamp, CAST(position AS INTEGER) AS position,
       r.state, r.deaths, r.confirmed, r.date
FROM (SELECT query_description, query_threshold, timestamp,
             generate_subscripts(results, 1) AS position, unnest(results) AS r FROM saved_queries) x
"""
