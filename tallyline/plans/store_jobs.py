"""The keyed store: scans, presence counts, latest rows and batch merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import iso_date_text, strict_date
from tallyline.functions.messages import classify_messages
from tallyline.operators.latest import latest_rows
from tallyline.operators.store import (
    FIELD_NAMES,
    field_presence,
    merge_actions,
    message_patches,
    public_view,
    store_scan as scan_of,
    touched_keys,
    upsert_merge as merge_into,
)
from tallyline.plans import sql_parts as sql
from tallyline.plans.snapshot_jobs import latest_snapshot
from tallyline.session import shared_root, work_dir
from tallyline.sources.tables import CASE_REPORTS, CASE_STORE, TOPIC_MESSAGES, read_table
from tallyline.streaming.consumer import valid_of

STORE_OUTPUT = ("state", "date", "deaths", "confirmed", "_present")


def latest_per_state(store: DataFrame) -> DataFrame:
    """Per state, the record on its latest valid ``yyyy-MM-dd`` date (other date text is ignored)."""
    dated = store.withColumn("_day", strict_date("date"))
    return latest_rows(dated, keys=("state",), order="_day").select("state", "date", "deaths", "confirmed")


def snapshot_patches(snapshot: DataFrame) -> DataFrame:
    """Canonical store writes from snapshot rows: every field set, ``seq`` orders writes."""
    return message_patches(snapshot.select(
        "seq", "state", iso_date_text("date").alias("date"), "deaths", "confirmed",
        F.array(*[F.lit(n) for n in FIELD_NAMES]).alias("_present"),
    ))


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CASE_STORE)


def store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_of(_store(spark, tables_dir))


def store_field_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_presence(_store(spark, tables_dir))


def store_latest_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_state(_store(spark, tables_dir))


def _valid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_of(classify_messages(read_table(spark, tables_dir, TOPIC_MESSAGES)))


def upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All topic messages merged into ``case_store`` in one batch."""
    return public_view(merge_into(_store(spark, tables_dir), message_patches(_valid_messages(spark, tables_dir))))


def upsert_merge_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the merge; the touched keys are staged, so each message is decoded once."""
    shared_root(spark)
    touched = touched_keys(_valid_messages(spark, tables_dir)).checkpoint(eager=True)
    return merge_actions(_store(spark, tables_dir), touched)


def snapshot_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest snapshot of ``case_reports`` upserted into ``case_store``; the result is written and returned."""
    patches = snapshot_patches(latest_snapshot(read_table(spark, tables_dir, CASE_REPORTS)))
    merged = merge_into(_store(spark, tables_dir), patches)
    out = f"{work_dir(spark, 'snapshot-to-store')}/store"
    merged.write.parquet(out)
    return spark.read.parquet(out).select(*STORE_OUTPUT)


# Reference SQL (DuckDB, over the tables registered as views by name).

def _status(m: str) -> str:
    return (f"CASE WHEN NOT list_contains(_present, '{m}') THEN 'absent' "
            f"WHEN {m} IS NULL THEN 'null' ELSE 'value' END")


STORE_STATUS_SQL = f"""
SELECT state, date, deaths, confirmed, {_status('deaths')} AS deaths_status, {_status('confirmed')} AS confirmed_status
FROM case_store
"""

FIELD_PRESENCE_SQL = f"""
SELECT field, status, CAST(COUNT(*) AS BIGINT) AS records FROM (
  SELECT 'deaths' AS field, {_status('deaths')} AS status FROM case_store
  UNION ALL
  SELECT 'confirmed', {_status('confirmed')} FROM case_store) x
GROUP BY field, status
"""

STORE_LATEST_PER_STATE_SQL = f"SELECT * FROM {sql.latest_per_state('case_store')} l"

MERGED_STORE_SQL = f"SELECT * FROM {sql.merged_store()} m"

MERGE_ACTIONS_SQL = f"""
WITH v AS (SELECT state, date, CAST(COUNT(*) AS BIGINT) AS messages
           FROM {sql.classified_messages()} c WHERE outcome = 'valid' GROUP BY state, date),
s AS (SELECT DISTINCT state, date FROM case_store)
SELECT v.state, v.date, CASE WHEN s.state IS NULL THEN 'insert' ELSE 'update' END AS action, v.messages
FROM v LEFT JOIN s ON v.state = s.state AND v.date = s.date
"""

SNAPSHOT_IN_STORE_SQL = "SELECT * FROM " + sql.folded_store(
    sql.store_writes_from_case_store()
    + f""" UNION ALL SELECT state, strftime(date, '%Y-%m-%d') AS date, deaths, confirmed,
        seq AS dseq, seq AS cseq, true AS hs, true AS hd FROM {sql.latest_snapshot()} s"""
) + " m"

LATEST_OF_MERGED_STORE_SQL = f"SELECT * FROM {sql.latest_per_state(sql.merged_store())} l"
