"""What has changed since: saved reports against today's store, one crawl against the next, spellings of a region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.messages import classify_messages
from tallyline.operators.counting import counts_above, counts_above_at
from tallyline.operators.crawls import crawl_changes as changes_between
from tallyline.plans import sql_parts as sql
from tallyline.session import shared_root
from tallyline.sources.tables import CASE_REPORTS, CASE_STORE, REPEAT_CRAWLS, SAVED_QUERIES, TOPIC_MESSAGES, read_table
from tallyline.streaming.consumer import valid_of

WHITE_SPACE = " \t\n\r\v\f"


def report_drift(saved: DataFrame, store: DataFrame) -> DataFrame:
    """Per saved report, how many rows it had, would have now, has lost and has gained.

    Rows are ``(state, date)`` pairs as exact text.  Reports with equal threshold and
    results are compared once.  The rows now above a threshold are counted, not listed,
    and the saved ones are looked up by key, so no report meets the whole store.
    """
    content = F.sha2(F.to_json(F.struct("query_threshold", "results")), 256)
    records = saved.withColumn("_content", content)
    pairs = records.select("_content", "query_threshold", F.explode("results").alias("r")).select(
        "_content", "query_threshold", "r.state", "r.date").where("state IS NOT NULL AND date IS NOT NULL").distinct()
    looked_up = pairs.join(store.select("state", "date", "deaths"), ["state", "date"], "left").groupBy("_content").agg(
        F.count(F.lit(1)).alias("_saved"), F.count_if(F.col("deaths") > F.col("query_threshold")).alias("_kept"))
    above = counts_above(store.select(F.col("deaths").alias("value")), saved.select(F.col("query_threshold").alias("threshold")))
    saved_rows, kept = (F.coalesce(c, F.lit(0)) for c in ("_saved", "_kept"))
    return records.join(looked_up, "_content", "left").join(above, F.col("query_threshold") == F.col("threshold")).select(
        "query_description", "query_threshold", "timestamp", saved_rows.alias("saved_rows"), F.col("above").alias("current_rows"),
        (saved_rows - kept).alias("dropped_rows"), (F.col("above") - kept).alias("added_rows"))


def saved_report_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the store has moved on from each saved threshold report."""
    return report_drift(read_table(spark, tables_dir, SAVED_QUERIES), read_table(spark, tables_dir, CASE_STORE))


def report_audit(saved: DataFrame, messages: DataFrame) -> DataFrame:
    """Per saved report, how it differs from the store as messages had made it by the save time.

    A record's deaths at a time are those of the message with the highest ``seq`` among
    the ones published by then that carry the field.  Saved rows are looked up in the
    history of their record.  The rows a report should have had are counted from the
    times at which records took and gave up a value.
    """
    content = F.sha2(F.to_json(F.struct("query_threshold", F.unix_micros("timestamp"), "results")), 256)
    records = saved.withColumn("_content", content)
    lookups = records.select("_content", "query_threshold", F.col("timestamp").alias("at"), F.explode("results").alias("r")).select(
        "_content", "query_threshold", "at", "r.state", "r.date").where("state IS NOT NULL AND date IS NOT NULL").distinct()
    writes = (
        valid_of(classify_messages(messages, keep=("seq", "published_at"))).where(F.array_contains("_present", "deaths"))
        .groupBy("state", "date", F.col("published_at").alias("at")).agg(F.max(F.struct("seq", "deaths")).alias("write"))
    )
    record = Window.partitionBy("state", "date").orderBy("at")
    history = (
        writes.unionByName(lookups, allowMissingColumns=True)
        .withColumn("now", F.max("write").over(record.rangeBetween(Window.unboundedPreceding, Window.currentRow))["deaths"])
        .withColumn("before", F.max("write").over(record.rowsBetween(Window.unboundedPreceding, -1))["deaths"])
        .checkpoint(eager=True)  # read for the lookups and for the counts
    )
    looked_up = history.where("_content IS NOT NULL").groupBy("_content").agg(
        F.count(F.lit(1)).alias("_saved"), F.count_if(F.col("now") > F.col("query_threshold")).alias("_right"))
    taken_and_left = F.array(F.struct(F.col("now").alias("value"), F.lit(1).alias("change")), F.struct(F.col("before").alias("value"), F.lit(-1).alias("change")))
    steps = history.where("_content IS NULL").select("at", F.explode(taken_and_left).alias("s")).select("at", "s.*")
    true = counts_above_at(steps, saved.select(F.col("timestamp").alias("at"), F.col("query_threshold").alias("threshold")))
    saved_rows, right = (F.coalesce(c, F.lit(0)) for c in ("_saved", "_right"))
    same_question = (F.col("query_threshold") == F.col("threshold")) & (F.col("timestamp") == F.col("at"))
    return records.join(looked_up, "_content", "left").join(true, same_question).select(
        "query_description", "query_threshold", "timestamp", saved_rows.alias("saved_rows"), F.col("above").alias("true_rows"),
        (saved_rows - right).alias("unsupported_rows"), (F.col("above") - right).alias("missing_rows"))


def saved_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved threshold report against the messages published up to its save time."""
    shared_root(spark)
    return report_audit(read_table(spark, tables_dir, SAVED_QUERIES), read_table(spark, tables_dir, TOPIC_MESSAGES))


def crawl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each complete crawl added, removed and revised."""
    shared_root(spark)
    return changes_between(read_table(spark, tables_dir, REPEAT_CRAWLS))


def spellings(lines: DataFrame) -> DataFrame:
    """State texts that differ from their region's main spelling in case or outer white space only.

    Lines are counted per text first, so a window sees one row per spelling.
    """
    region = F.upper(F.trim(F.col("state"), F.lit(WHITE_SPACE)))
    texts = lines.groupBy("state").agg(F.count(F.lit(1)).alias("lines")).withColumn("_region", region).where("_region <> ''")
    whole = Window.partitionBy("_region")
    main = F.min(F.struct((-F.col("lines")).alias("n"), F.col("state").alias("text"))).over(whole)["text"]
    return texts.select("state", main.alias("region"), "lines", F.sum("lines").over(whole).alias("region_lines")).where("state <> region")


def region_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region codes of the extract that are variant spellings of another one."""
    return spellings(read_table(spark, tables_dir, CASE_REPORTS))


# Reference SQL (DuckDB, over the tables registered as views by name).

SAVED_REPORT_DRIFT_SQL = """
WITH q AS (SELECT *, row_number() OVER () AS id FROM saved_queries),
p AS (SELECT DISTINCT id, r.state AS state, r.date AS date FROM (SELECT id, unnest(results) AS r FROM q) x
      WHERE r.state IS NOT NULL AND r.date IS NOT NULL),
k AS (SELECT q.id, COUNT(p.id) AS saved_rows, COUNT(s.state) AS kept FROM q LEFT JOIN p ON p.id = q.id
      LEFT JOIN case_store s ON s.state = p.state AND s.date = p.date AND s.deaths > q.query_threshold GROUP BY q.id),
c AS (SELECT q.id, COUNT(s.state) AS current_rows FROM q LEFT JOIN case_store s ON s.deaths > q.query_threshold GROUP BY q.id)
SELECT query_description, query_threshold, timestamp, saved_rows, current_rows, saved_rows - kept AS dropped_rows,
       current_rows - kept AS added_rows
FROM q JOIN k USING (id) JOIN c USING (id)
"""

SAVED_REPORT_AUDIT_SQL = f"""
WITH q AS (SELECT *, row_number() OVER () AS id FROM saved_queries),
m AS (SELECT c.state, c.date, c.deaths, c.seq, t.published_at FROM {sql.classified_messages()} c JOIN topic_messages t USING (seq)
      WHERE outcome = 'valid' AND list_contains(_present, 'deaths')),
w AS (SELECT q.id, m.state, m.date, COALESCE(arg_max(struct_pack(v := m.deaths), m.seq).v > q.query_threshold, false) AS above
      FROM q JOIN m ON m.published_at <= q.timestamp GROUP BY q.id, q.query_threshold, m.state, m.date),
p AS (SELECT DISTINCT id, r.state AS state, r.date AS date FROM (SELECT id, unnest(results) AS r FROM q) x
      WHERE r.state IS NOT NULL AND r.date IS NOT NULL),
k AS (SELECT q.id, COUNT(p.id) AS saved_rows, COUNT(w.id) AS supported FROM q LEFT JOIN p ON p.id = q.id
      LEFT JOIN w ON w.id = p.id AND w.state = p.state AND w.date = p.date AND w.above GROUP BY q.id),
c AS (SELECT q.id, COUNT(w.id) AS true_rows FROM q LEFT JOIN w ON w.id = q.id AND w.above GROUP BY q.id)
SELECT query_description, query_threshold, timestamp, saved_rows, true_rows, saved_rows - supported AS unsupported_rows,
       true_rows - supported AS missing_rows
FROM q JOIN k USING (id) JOIN c USING (id)
"""

CRAWL_CHANGES_SQL = """
WITH c AS (SELECT * FROM repeat_crawls WHERE status < 400
           QUALIFY row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY fetch_no DESC) = 1),
e AS (SELECT crawl_id, MIN(page_no) AS last FROM c WHERE next IS NULL OR next = '' GROUP BY crawl_id),
k AS (SELECT crawl_id, last, lag(crawl_id) OVER (ORDER BY crawl_id) AS previous
      FROM e WHERE (SELECT COUNT(*) FROM c WHERE c.crawl_id = e.crawl_id AND page_no BETWEEN 1 AND last) = last),
x AS (SELECT crawl_id, page_no, generate_subscripts(results, 1) AS item, unnest(results) AS r
      FROM c JOIN k USING (crawl_id) WHERE page_no <= last),
r AS (SELECT crawl_id, r.state AS state, NULLIF(r.city, '') AS city, r.date AS date, r.deaths AS deaths, r.confirmed AS confirmed
      FROM x WHERE r.state <> '' AND r.date <> ''
      QUALIFY row_number() OVER (PARTITION BY crawl_id, r.state, NULLIF(r.city, ''), r.date ORDER BY page_no DESC, item DESC) = 1),
n AS (SELECT r.*, previous FROM r JOIN k USING (crawl_id) WHERE previous IS NOT NULL),
o AS (SELECT r.*, k.crawl_id AS following FROM r JOIN k ON k.previous = r.crawl_id)
SELECT COALESCE(n.crawl_id, o.following) AS crawl_id, COALESCE(n.previous, o.crawl_id) AS previous_crawl_id,
       COALESCE(n.state, o.state) AS state, COALESCE(n.city, o.city) AS city, COALESCE(n.date, o.date) AS date,
       CASE WHEN o.crawl_id IS NULL THEN 'added' WHEN n.crawl_id IS NULL THEN 'removed' ELSE 'revised' END AS change,
       o.deaths AS deaths_before, n.deaths AS deaths_after, o.confirmed AS confirmed_before, n.confirmed AS confirmed_after
FROM n FULL JOIN o ON n.crawl_id = o.following AND n.state = o.state AND n.city IS NOT DISTINCT FROM o.city AND n.date = o.date
WHERE n.crawl_id IS NULL OR o.crawl_id IS NULL OR n.deaths IS DISTINCT FROM o.deaths OR n.confirmed IS DISTINCT FROM o.confirmed
"""

REGION_SPELLINGS_SQL = r"""
WITH t AS (SELECT state, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS name, COUNT(*) AS lines FROM case_reports GROUP BY state)
SELECT state, first_value(state) OVER (PARTITION BY name ORDER BY lines DESC, state) AS region, lines,
       CAST(SUM(lines) OVER (PARTITION BY name) AS BIGINT) AS region_lines
FROM t WHERE name <> '' QUALIFY state <> region
"""
