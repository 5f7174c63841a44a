"""Saved API pages: the crawl stop rule and record flattening.

A crawl follows ``next`` links from page 1.  A page row *failed* when its
status is null or at least 400, and is a *last* page when ``next`` is null or
empty.  A crawl stops at the smallest page that failed (keeping the pages
before it) or is last (keeping it), and never goes past ``max_pages``.  Gaps in
page numbers do not stop a crawl; a page saved twice counts twice.

The stop of each crawl is aggregated from page metadata alone, so the record
payload is never shuffled: the per-crawl stops are tiny and are broadcast by
adaptive execution when joined back to the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_PAGES = 40

RECORD_FIELDS = (
    ("state", T.StringType()),
    ("city", T.StringType()),
    ("place_type", T.StringType()),
    ("city_code", T.StringType()),
    ("date", T.StringType()),
    ("deaths", T.LongType()),
    ("confirmed", T.LongType()),
    ("estimated_population", T.LongType()),
    ("death_rate", T.DoubleType()),
)
# Where a record came from, in the order in which records arrived.
ARRIVAL_FIELDS = (
    ("crawl_id", T.LongType()),
    ("page_no", T.IntegerType()),
    ("fetched_at", T.StringType()),
    ("item", T.IntegerType()),
)


def page_failed() -> Column:
    return F.col("status").isNull() | (F.col("status") >= 400)


def page_is_last() -> Column:
    return F.col("next").isNull() | (F.col("next") == "")


def _stop_value() -> Column:
    # A failed page keeps the pages before it; a last page keeps itself.
    return F.when(page_failed(), F.col("page_no") - 1).when(page_is_last(), F.col("page_no"))


def crawl_cutoffs(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per crawl: the highest page number the cutoff keeps (``_keep_upto``)."""
    cap = F.lit(max_pages)
    return (
        pages.select("crawl_id", "page_no", "status", "next")
        .groupBy("crawl_id")
        .agg(F.min(_stop_value()).alias("_stop"))
        .select("crawl_id", F.least(F.coalesce("_stop", cap), cap).alias("_keep_upto"))
    )


def page_cutoff(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """The page rows each crawl keeps, every column unchanged.

    Pages past the cap are left out before the join, so their records are not read.
    """
    cutoffs = crawl_cutoffs(pages, max_pages)
    return (
        pages.where(F.col("page_no") <= max_pages).join(cutoffs, on="crawl_id", how="inner")
        .where(F.col("page_no") <= F.col("_keep_upto"))
        .drop("_keep_upto")
    )


def record_count() -> Column:
    """Number of elements in ``results``; 0 when it is null."""
    return F.coalesce(F.when(F.col("results").isNotNull(), F.size("results")), F.lit(0))


def _record_field(rec: Column, rec_type: T.StructType, name: str, dtype: T.DataType) -> Column:
    if name in rec_type.fieldNames():
        return rec[name].cast(dtype).alias(name)
    return F.lit(None).cast(dtype).alias(name)


def page_records(pages: DataFrame, keep=("crawl_id", "page_no"), item: str | None = "item",
                 fields=RECORD_FIELDS) -> DataFrame:
    """One row per element of ``results``: ``keep`` columns, the element's 1-based
    position (``item``) and the record fields by name; a field missing from the
    records is null.  Null or empty ``results`` give no rows."""
    rec_type = pages.schema["results"].dataType.elementType
    exploded = pages.select(*keep, F.posexplode("results").alias("_pos", "_rec"))
    item_cols = [(F.col("_pos") + 1).cast("int").alias(item)] if item else []
    return exploded.select(
        *keep, *item_cols,
        *[_record_field(F.col("_rec"), rec_type, n, t) for n, t in fields],
    )


def records_to_table(pages: DataFrame, fields=RECORD_FIELDS) -> DataFrame:
    """The flat table of all records of ``pages``, one column per record field."""
    return page_records(pages, keep=(), item=None, fields=fields)


def crawl_outcomes(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per crawl: pages the cutoff keeps, the stop page and why the crawl stopped.

    ``stop_reason`` is ``cap`` when the crawl reached the cap without stopping
    earlier, ``truncated`` when it has no stop and ends before the cap,
    ``failed`` when its stop page failed, ``last_page`` otherwise.  One
    aggregate per crawl gives all of it; the set of page numbers it keeps is
    bounded by the cap.
    """
    # The first stopping page and whether it failed, as one number: 2 * page_no,
    # plus 1 when the page only ended the crawl.
    page_no = F.col("page_no").cast("long")
    stop_code = F.when(page_failed(), page_no * 2).when(page_is_last(), page_no * 2 + 1)
    cap = F.lit(max_pages)
    per_crawl = pages.groupBy("crawl_id").agg(
        F.min(stop_code).alias("_stop"),
        F.max("page_no").alias("_max_page"),
        F.collect_set(F.when(F.col("page_no") <= cap, F.col("page_no"))).alias("_pages"),
    ).select(
        "crawl_id",
        F.floor(F.col("_stop") / 2).cast("int").alias("stop_page"),
        (F.col("_stop") % 2 == 0).alias("_stop_failed"),
        "_max_page", "_pages",
    )
    keep_upto = F.coalesce(F.when(F.col("_stop_failed"), F.col("stop_page") - 1).otherwise(F.col("stop_page")), cap)
    kept = F.size(F.filter("_pages", lambda p: p <= keep_upto))
    reason = (
        F.when((F.col("stop_page").isNull() | (F.col("stop_page") > cap)) & (F.col("_max_page") >= cap), "cap")
        .when(F.col("stop_page").isNull(), "truncated")
        .when(F.col("_stop_failed"), "failed")
        .otherwise("last_page")
    )
    return per_crawl.select(
        "crawl_id",
        kept.cast("int").alias("pages_kept"),
        F.col("stop_page").cast("int").alias("stop_page"),
        reason.alias("stop_reason"),
    )
