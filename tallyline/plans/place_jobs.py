"""The extract as a typed table with one row per place and date, and the worst-hit cities of each region."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.counts import text_to_int
from tallyline.functions.dates import strict_date
from tallyline.plans import sql_parts as sql
from tallyline.session import work_dir
from tallyline.sources.tables import CASE_REPORTS, read_table

log = logging.getLogger(__name__)

WORST_CITIES = 10


@dataclass(frozen=True)
class LoadCounts:
    """How many lines a load read, and how many rows it wrote to each table."""

    read: int
    loaded: int
    quarantined: int


def _bad_count(name: str) -> Column:
    return (F.col(name) != "") & text_to_int(name).isNull()


def refusal_reason() -> Column:
    """Why a line of the extract cannot be loaded: ``state``, ``date`` or ``count``; null for a good line."""
    return (
        F.when(F.col("state").isNull() | (F.col("state") == ""), "state")
        .when(strict_date("date").isNull(), "date")
        .when(F.coalesce(_bad_count("deaths"), F.lit(False)) | F.coalesce(_bad_count("confirmed"), F.lit(False)), "count")
    )


def clean_rows(good: DataFrame) -> DataFrame:
    """Per place and date, the line with the highest ``line_no``, typed.  An empty city means the whole region."""
    typed = good.select(
        "line_no", "state", F.when(F.col("city") != "", F.col("city")).alias("city"), strict_date("date").alias("date"),
        text_to_int("deaths").alias("deaths"), text_to_int("confirmed").alias("confirmed"), "estimated_population",
    )
    last = F.max(F.struct("line_no", "deaths", "confirmed", "estimated_population")).alias("last")
    return typed.groupBy("state", "city", "date").agg(last).select(
        "last.line_no", "state", "city", "date", "last.deaths", "last.confirmed", "last.estimated_population")


def load_extract(extract: DataFrame, table_path: str, quarantine_path: str) -> LoadCounts:
    """Write the good lines of ``extract`` as a clean table, and the bad ones unchanged with their ``reason``."""
    judged = extract.withColumn("reason", refusal_reason())
    judged.where("reason is not null").write.parquet(quarantine_path)
    clean_rows(judged.where("reason is null")).write.parquet(table_path)
    spark = extract.sparkSession
    counts = LoadCounts(extract.count(), spark.read.parquet(table_path).count(), spark.read.parquet(quarantine_path).count())
    log.info("read %d lines, loaded %d rows, quarantined %d lines", counts.read, counts.loaded, counts.quarantined)
    return counts


def deadliest_cities(extract: DataFrame, most: int = WORST_CITIES) -> DataFrame:
    """Up to ``most`` cities per state by deaths per 100,000 people in their latest report.

    A city whose latest report lacks deaths or a population is left out.
    """
    lines = extract.where((F.col("state") != "") & (F.trim("city") != "")).select(
        "state", "city", strict_date("date").alias("date"), "line_no", text_to_int("deaths").alias("deaths"), "estimated_population",
    ).where("date is not null")
    latest = lines.groupBy("state", "city").agg(F.max(F.struct("date", "line_no", "deaths", "estimated_population")).alias("last"))
    rates = latest.where("last.deaths is not null and last.estimated_population > 0").select(
        "state", "city", "last.date", "last.deaths",
        (F.col("last.deaths").cast("long") * 100_000 / F.col("last.estimated_population")).alias("deaths_per_100k"),
    )
    place = F.row_number().over(Window.partitionBy("state").orderBy(F.desc("deaths_per_100k"), "city"))
    return rates.withColumn("position", place).where(F.col("position") <= most).select(
        "state", "position", "city", "date", "deaths", "deaths_per_100k")


# Queries over a tables folder.

def extract_to_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``case_reports`` into a fresh clean table and return it."""
    out = work_dir(spark, "clean-table")
    load_extract(read_table(spark, tables_dir, CASE_REPORTS), f"{out}/table", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/table")


def worst_hit_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deadliest_cities(read_table(spark, tables_dir, CASE_REPORTS))


# Reference SQL (DuckDB, over the tables registered as views by name).

CLEAN_TABLE_SQL = f"""
WITH t AS (SELECT line_no, state, NULLIF(city, '') AS city, {sql.strict_date('date')} AS date, {sql.text_count('deaths')} AS deaths,
                  {sql.text_count('confirmed')} AS confirmed, estimated_population, deaths AS deaths_text, confirmed AS confirmed_text
           FROM case_reports)
SELECT line_no, state, city, date, deaths, confirmed, estimated_population FROM t
WHERE state <> '' AND date IS NOT NULL AND (deaths IS NOT NULL OR COALESCE(deaths_text, '') = '')
  AND (confirmed IS NOT NULL OR COALESCE(confirmed_text, '') = '')
QUALIFY row_number() OVER (PARTITION BY state, city, date ORDER BY line_no DESC) = 1
"""

WORST_HIT_CITIES_SQL = f"""
WITH t AS (SELECT line_no, state, city, {sql.strict_date('date')} AS date, {sql.text_count('deaths')} AS deaths, estimated_population AS people
           FROM case_reports WHERE state <> '' AND trim(city) <> ''),
l AS (SELECT * FROM t WHERE date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY date DESC, line_no DESC) = 1),
r AS (SELECT state, city, date, deaths, CAST(deaths AS BIGINT) * 100000 / people AS deaths_per_100k FROM l WHERE deaths IS NOT NULL AND people > 0)
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY deaths_per_100k DESC, city) AS INTEGER) AS position,
       city, date, deaths, deaths_per_100k
FROM r QUALIFY position <= {WORST_CITIES}
"""
