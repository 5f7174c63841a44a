"""Reports over time: changes per region, regions against their cities, saved queries, saved page files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.counts import text_to_int
from tallyline.functions.dates import strict_date
from tallyline.plans import sql_parts as sql
from tallyline.session import work_dir
from tallyline.sources.pages_json import read_pages_json, write_pages_json
from tallyline.sources.tables import API_PAGES, CASE_REPORTS, CASE_STORE, SAVED_QUERIES, read_table

log = logging.getLogger(__name__)


def daily_changes(store: DataFrame) -> DataFrame:
    """Per state and valid date, the change of each measure since the state's previous stored date.

    A state has one row per date, so its history fits one window.
    """
    by_day = Window.partitionBy("state").orderBy("_day")
    dated = store.where(F.col("state").isNotNull()).withColumn("_day", strict_date("date")).where("_day is not null")
    changes = [
        (F.col(m).cast("long") - F.lag(m).over(by_day).cast("long")).alias(f"{m}_change") for m in ("deaths", "confirmed")
    ]
    return dated.select("state", "date", F.lag("date").over(by_day).alias("previous_date"), *changes)


def regions_against_cities(extract: DataFrame) -> DataFrame:
    """Each region's reported deaths next to the sum of its cities' latest reports up to that date.

    A city's report adds its change since the city's previous one, so the sum up to
    a date is a running total per state and no date looks back at all cities.
    """
    lines = extract.select(
        "line_no", "state", F.when(F.col("city") != "", F.col("city")).alias("city"),
        strict_date("date").alias("date"), text_to_int("deaths").alias("deaths"),
    ).where((F.col("state") != "") & F.col("date").isNotNull() & F.col("deaths").isNotNull())
    lines = lines.where(F.col("city").isNull() | (F.trim("city") != ""))
    reports = lines.groupBy("state", "city", "date").agg(F.max_by("deaths", "line_no").alias("deaths"))
    before = F.lag("deaths").over(Window.partitionBy("state", "city").orderBy("date"))
    changes = reports.where("city is not null").select(
        "state", "date", F.lit(None).cast("int").alias("region_deaths"),
        (F.col("deaths").cast("long") - F.coalesce(before, F.lit(0))).alias("change"), before.isNull().cast("long").alias("new_city"),
    )
    regions = reports.where("city is null").select(
        "state", "date", F.col("deaths").alias("region_deaths"), F.lit(0).cast("long").alias("change"), F.lit(0).cast("long").alias("new_city"))
    days = regions.unionByName(changes).groupBy("state", "date").agg(
        F.max("region_deaths").alias("region_deaths"), F.sum("change").alias("change"), F.sum("new_city").alias("new_city"))
    so_far = Window.partitionBy("state").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "state", "date", "region_deaths", F.sum("new_city").over(so_far).alias("cities"), F.sum("change").over(so_far).alias("city_deaths"),
    ).where("region_deaths is not null").withColumn("difference", F.col("region_deaths") - F.col("city_deaths"))


def weekly_new_cases(extract: DataFrame) -> DataFrame:
    """New confirmed cases within seven days, also per 100,000 people, for every region and city on each report date.

    The last line of a place and date counts.  The change is null without a
    count exactly seven days earlier.  A place has one row per date, so its
    history fits one window.
    """
    lines = extract.select(
        "line_no", "state", F.when(F.col("city") != "", F.col("city")).alias("city"), strict_date("date").alias("date"),
        text_to_int("confirmed").cast("long").alias("confirmed"), F.col("estimated_population").alias("people"),
    ).where((F.col("state") != "") & F.col("date").isNotNull())
    reports = lines.groupBy("state", "city", "date").agg(F.max(F.struct("line_no", "confirmed", "people")).alias("last")).select("*", "last.*")
    week_before = Window.partitionBy("state", "city").orderBy(F.unix_date("date")).rangeBetween(-7, -7)
    return reports.withColumn("new_confirmed", F.col("confirmed") - F.first("confirmed").over(week_before)).select(
        "line_no", "state", "city", "date", "new_confirmed",
        F.when(F.col("people") > 0, F.col("new_confirmed") * 100_000 / F.col("people")).alias("incidence"),
    )


# Queries over a tables folder.

def region_daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_changes(read_table(spark, tables_dir, CASE_STORE))


def region_city_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions_against_cities(read_table(spark, tables_dir, CASE_REPORTS))


def weekly_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_new_cases(read_table(spark, tables_dir, CASE_REPORTS))


def saved_query_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved description, how many times it was saved and when first and last."""
    return read_table(spark, tables_dir, SAVED_QUERIES).groupBy("query_description").agg(
        F.count(F.lit(1)).alias("times_saved"), F.min("timestamp").alias("first_saved"), F.max("timestamp").alias("last_saved"))


def page_files_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the crawled pages as JSON files and read them back; warns when they hold no record."""
    path = f"{work_dir(spark, 'page-files')}/pages"
    write_pages_json(read_table(spark, tables_dir, API_PAGES), path)
    pages = read_pages_json(spark, path)
    if pages.where(F.size("results") > 0).isEmpty():
        log.warning("the pages in %s hold no record", path)
    return pages


# Reference SQL (DuckDB, over the tables registered as views by name).

REGION_DAILY_CHANGES_SQL = f"""
SELECT state, date, lag(date) OVER w AS previous_date,
       CAST(deaths AS BIGINT) - lag(deaths) OVER w AS deaths_change,
       CAST(confirmed AS BIGINT) - lag(confirmed) OVER w AS confirmed_change
FROM (SELECT *, {sql.strict_date('date')} AS day FROM case_store) s
WHERE day IS NOT NULL AND state IS NOT NULL
WINDOW w AS (PARTITION BY state ORDER BY day)
"""

REGION_CITY_RECONCILIATION_SQL = f"""
WITH l AS (SELECT line_no, state, NULLIF(city, '') AS city, {sql.strict_date('date')} AS date, {sql.text_count('deaths')} AS deaths
           FROM case_reports WHERE state <> ''),
p AS (SELECT state, city, date, arg_max(deaths, line_no) AS deaths FROM l
      WHERE date IS NOT NULL AND deaths IS NOT NULL AND (city IS NULL OR trim(city) <> '') GROUP BY state, city, date),
r AS (SELECT state, date, deaths FROM p WHERE city IS NULL),
c AS (SELECT r.state, r.date, p.city, arg_max(p.deaths, p.date) AS deaths
      FROM r JOIN p ON p.state = r.state AND p.city IS NOT NULL AND p.date <= r.date GROUP BY r.state, r.date, p.city),
s AS (SELECT state, date, COUNT(*) AS cities, SUM(deaths) AS deaths FROM c GROUP BY state, date)
SELECT r.state, r.date, r.deaths AS region_deaths, COALESCE(s.cities, 0) AS cities, CAST(COALESCE(s.deaths, 0) AS BIGINT) AS city_deaths,
       CAST(r.deaths - COALESCE(s.deaths, 0) AS BIGINT) AS difference
FROM r LEFT JOIN s ON s.state = r.state AND s.date = r.date
"""

WEEKLY_INCIDENCE_SQL = f"""
WITH l AS (SELECT line_no, state, NULLIF(city, '') AS city, {sql.strict_date('date')} AS date,
                  CAST({sql.text_count('confirmed')} AS BIGINT) AS confirmed, estimated_population AS people
           FROM case_reports WHERE state <> ''),
p AS (SELECT * FROM l WHERE date IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY state, city, date ORDER BY line_no DESC NULLS LAST, confirmed DESC NULLS LAST, people DESC NULLS LAST) = 1)
SELECT p.line_no, p.state, p.city, p.date, p.confirmed - w.confirmed AS new_confirmed,
       CASE WHEN p.people > 0 THEN (p.confirmed - w.confirmed) * 100000 / p.people END AS incidence
FROM p LEFT JOIN p w ON w.state = p.state AND w.city IS NOT DISTINCT FROM p.city AND w.date = p.date - 7
"""

SAVED_QUERY_HISTORY_SQL = """
SELECT query_description, COUNT(*) AS times_saved, MIN(timestamp) AS first_saved, MAX(timestamp) AS last_saved
FROM saved_queries GROUP BY query_description
"""

SAVED_PAGES_SQL = "SELECT crawl_id, page_no, status, next, fetched_at, results FROM api_pages"
