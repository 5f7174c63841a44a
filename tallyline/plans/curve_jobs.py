"""The country's curve, curves that never fall, and the history that the store lacks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.counts import text_to_int
from tallyline.functions.dates import strict_date
from tallyline.functions.messages import encode_json
from tallyline.operators.curves import daily_totals, repaired_curves
from tallyline.operators.levels import parent_level_rows
from tallyline.operators.store import KEY, MEASURES, stored_rows
from tallyline.plans import sql_parts as sql
from tallyline.plans.revision_jobs import WHITE_SPACE
from tallyline.session import work_dir
from tallyline.sources.tables import CASE_REPORTS, CASE_STORE, read_table
from tallyline.sources.topic import highest_seq, publish

log = logging.getLogger(__name__)


def _latest_lines(lines: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Per ``key`` the ``values`` of the line with the highest ``line_no``, reduced before the shuffle."""
    last = F.max(F.struct("line_no", *values)).alias("_last")
    return lines.groupBy(*key).agg(last).select(*key, "_last.*")


def _typed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("day", strict_date("date")).where("day IS NOT NULL").withColumns({m: text_to_int(m) for m in MEASURES})


def national_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total deaths and confirmed cases on each report date, every region counting with its latest report so far."""
    region = F.upper(F.trim(F.col("state"), F.lit(WHITE_SPACE)))
    lines = _typed(parent_level_rows(read_table(spark, tables_dir, CASE_REPORTS))).select(
        "line_no", region.alias("region"), F.col("day").alias("date"), *MEASURES).where("region <> ''")
    return daily_totals(_latest_lines(lines, ["region", "date"], list(MEASURES)))


def cumulative_curve_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place's cumulative deaths, corrected so that they never fall."""
    lines = _typed(read_table(spark, tables_dir, CASE_REPORTS)).where("state <> '' AND deaths IS NOT NULL").select(
        "line_no", "state", F.nullif("city", F.lit("")).alias("city"), F.col("day").alias("date"), "deaths")
    return repaired_curves(_latest_lines(lines, ["state", "city", "date"], ["deaths"]))


def missing_history(extract: DataFrame, store: DataFrame) -> DataFrame:
    """Regions and dates of ``extract`` that ``store`` lacks or holds with other counts.

    Once they have been upserted, nothing is left to send.
    """
    lines = _typed(parent_level_rows(extract)).where("state <> ''")
    known = stored_rows(store).select(*KEY, *[F.col(m).alias(f"stored_{m}") for m in MEASURES], F.lit(True).alias("_stored"))
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"stored_{m}"))
    return _latest_lines(lines, list(KEY), list(MEASURES)).join(known, list(KEY), "left").where(F.col("_stored").isNull() | ~same).select(
        "line_no", *KEY, F.when(F.col("_stored"), "update").otherwise("insert").alias("action"), *MEASURES, *[f"stored_{m}" for m in MEASURES])


def publish_missing_history(missing: DataFrame, topic_dir: str) -> int:
    """Publish one message per row of ``missing``, after all that the topic holds; returns their number."""
    after = highest_seq(missing.sparkSession, topic_dir)
    messages = missing.select((F.col("line_no") + after).alias("seq"), F.col("state").alias("key"),
                              encode_json(("state", "deaths", "confirmed", "date")).alias("value"))
    published = publish(messages, topic_dir)
    log.info("published %d messages of missing history to %s", published, topic_dir)
    return published


def store_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the history that the store lacks; returns what was sent."""
    work = work_dir(spark, "backfill")
    missing_history(read_table(spark, tables_dir, CASE_REPORTS), read_table(spark, tables_dir, CASE_STORE)).write.parquet(f"{work}/missing")
    missing = spark.read.parquet(f"{work}/missing")
    publish_missing_history(missing, f"{work}/topic")
    return missing.drop("line_no")


# Reference SQL (DuckDB, over the tables registered as views by name).

_LINES = f"""SELECT line_no, state, NULLIF(city, '') AS city, date AS text, {sql.strict_date('date')} AS date,
       {sql.text_count('deaths')} AS deaths, {sql.text_count('confirmed')} AS confirmed FROM case_reports"""

NATIONAL_DAILY_TOTALS_SQL = rf"""
WITH l AS (SELECT *, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS region FROM ({_LINES}) x WHERE city IS NULL AND date IS NOT NULL),
r AS (SELECT * FROM l WHERE region <> '' QUALIFY row_number() OVER (PARTITION BY region, date ORDER BY line_no DESC) = 1),
d AS (SELECT DISTINCT date FROM r),
v AS (SELECT d.date, r.region, arg_max(r.deaths, r.date) AS deaths, arg_max(r.confirmed, r.date) AS confirmed
      FROM d JOIN r ON r.date <= d.date GROUP BY d.date, r.region)
SELECT date, COUNT(*) AS regions, CAST(SUM(deaths) AS BIGINT) AS deaths, CAST(SUM(confirmed) AS BIGINT) AS confirmed FROM v GROUP BY date
"""

# The closest curve that never falls is, at each date, the largest over all starts of the smallest mean up to any later end.
CUMULATIVE_CURVE_REPAIR_SQL = f"""
WITH l AS (SELECT * FROM ({_LINES}) x WHERE state <> '' AND date IS NOT NULL AND deaths IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY state, city, date ORDER BY line_no DESC) = 1),
n AS (SELECT *, row_number() OVER w AS i, SUM(CAST(deaths AS BIGINT)) OVER w AS upto, dense_rank() OVER (ORDER BY state, city) AS place
      FROM l WINDOW w AS (PARTITION BY state, city ORDER BY date)),
m AS (SELECT a.place, a.i AS first, b.i AS i, MIN((b.upto - a.upto + a.deaths) / (b.i - a.i + 1)) OVER (
        PARTITION BY a.place, a.i ORDER BY b.i DESC) AS least FROM n a JOIN n b ON a.place = b.place AND a.i <= b.i)
SELECT n.line_no, n.state, n.city, n.date, n.deaths, MAX(m.least) AS fitted
FROM n JOIN m ON m.place = n.place AND m.i = n.i GROUP BY ALL
"""

MISSING_HISTORY_SQL = f"""
WITH l AS (SELECT * FROM ({_LINES}) x WHERE city IS NULL AND state <> '' AND date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY state, date ORDER BY line_no DESC) = 1),
s AS (SELECT state, date, CASE WHEN list_contains(_present, 'deaths') THEN deaths END AS stored_deaths,
             CASE WHEN list_contains(_present, 'confirmed') THEN confirmed END AS stored_confirmed FROM case_store)
SELECT l.state, l.text AS date, CASE WHEN s.state IS NULL THEN 'insert' ELSE 'update' END AS action,
       l.deaths, l.confirmed, s.stored_deaths, s.stored_confirmed
FROM l LEFT JOIN s ON s.state = l.state AND s.date = l.text
WHERE s.state IS NULL OR l.deaths IS DISTINCT FROM s.stored_deaths OR l.confirmed IS DISTINCT FROM s.stored_confirmed
"""
