"""What is missing: days without a record in the store, and pages a crawl should fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import strict_date
from tallyline.operators.pages import MAX_PAGES, page_failed, page_is_last
from tallyline.plans import sql_parts as sql
from tallyline.sources.tables import API_PAGES, CASE_STORE, read_table


def unreported_days(store: DataFrame) -> DataFrame:
    """Per state, each unbroken run of days without a record between two reported days.

    Rows without a state or a valid date do not count.  A state has one row per
    day once repeats are gone, so its days fit one window.
    """
    reported = store.select("state", strict_date("date").alias("day")).where("state is not null and day is not null").distinct()
    following = F.lead("day").over(Window.partitionBy("state").orderBy("day"))
    return (
        reported.withColumn("next_day", following)
        .where(F.date_diff("next_day", "day") > 1)
        .select(
            "state", F.date_add("day", 1).alias("gap_start"), F.date_sub("next_day", 1).alias("gap_end"),
            (F.date_diff("next_day", "day") - 1).alias("days"),
        )
    )


def pages_to_retry(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Page numbers for which a crawl has no successful response, and whether they ``failed`` or are ``missing``.

    A crawl ends at its first successful last page or, without one, at the
    largest page saved; it is never asked for pages past ``max_pages``.  Both
    page sets of a crawl are bounded by that cap.
    """
    fetched, within = ~page_failed(), F.col("page_no").between(1, max_pages)
    crawls = pages.groupBy("crawl_id").agg(
        F.coalesce(F.min(F.when(fetched & page_is_last(), F.col("page_no"))), F.max("page_no")).alias("end"),
        F.collect_set(F.when(fetched & within, F.col("page_no"))).alias("fetched"),
        F.collect_set(F.when(page_failed() & within, F.col("page_no"))).alias("failed"),
    )
    wanted = F.sequence(F.lit(1), F.least("end", F.lit(max_pages)))
    return (
        crawls.where("end >= 1")
        .select("crawl_id", "failed", F.explode(F.array_except(wanted, "fetched")).alias("page_no"))
        .select("crawl_id", "page_no", F.when(F.array_contains("failed", F.col("page_no")), "failed").otherwise("missing").alias("reason"))
    )


# Queries over a tables folder.

def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unreported_days(read_table(spark, tables_dir, CASE_STORE))


def page_retry_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_to_retry(read_table(spark, tables_dir, API_PAGES))


# Reference SQL (DuckDB, over the tables registered as views by name).

REPORTING_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT state, {sql.strict_date('date')} AS day FROM case_store),
n AS (SELECT state, day, lead(day) OVER (PARTITION BY state ORDER BY day) AS next_day FROM d WHERE day IS NOT NULL AND state IS NOT NULL)
SELECT state, day + 1 AS gap_start, next_day - 1 AS gap_end, CAST(next_day - day - 1 AS INTEGER) AS days FROM n WHERE next_day - day > 1
"""

PAGE_RETRY_LIST_SQL = """
WITH p AS (SELECT *, COALESCE(status < 400, false) AS ok FROM api_pages),
e AS (SELECT crawl_id, COALESCE(MIN(page_no) FILTER (ok AND COALESCE(next, '') = ''), MAX(page_no)) AS last FROM p GROUP BY crawl_id),
w AS (SELECT crawl_id, CAST(n AS INTEGER) AS page_no FROM e, range(1, 41) r(n) WHERE n <= last)
SELECT w.crawl_id, w.page_no, CASE WHEN COUNT(p.page_no) > 0 THEN 'failed' ELSE 'missing' END AS reason
FROM w LEFT JOIN p ON p.crawl_id = w.crawl_id AND p.page_no = w.page_no
GROUP BY w.crawl_id, w.page_no HAVING NOT COALESCE(bool_or(p.ok), false)
"""
