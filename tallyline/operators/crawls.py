"""Repeated crawls of one data set: which crawls are complete, and what changed between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_KEY = ("state", "city", "date")


def counted_pages(pages: DataFrame) -> DataFrame:
    """Per crawl and page, the latest fetch that succeeded: ``crawl_id, page_no, fetch_no, is_end``.

    Reads page metadata only.  ``is_end``: the page names no next one.
    """
    return (
        pages.where(F.col("status") < 400).groupBy("crawl_id", "page_no")
        .agg(F.max("fetch_no").alias("fetch_no"), F.max_by(F.coalesce("next", F.lit("")) == "", "fetch_no").alias("is_end"))
    )


def complete_crawls(counted: DataFrame) -> DataFrame:
    """Crawls that have every page up to their first end: ``crawl_id, last_page, following``.

    ``following`` is the complete crawl after it, null for the latest.  Crawls are few:
    the table has one row for each.
    """
    ends = counted.where("is_end").groupBy("crawl_id").agg(F.min("page_no").alias("last_page"))
    whole = (
        counted.join(ends, "crawl_id").where(F.col("page_no").between(1, F.col("last_page")))
        .groupBy("crawl_id", "last_page").agg(F.count(F.lit(1)).alias("pages")).where("pages = last_page")
    )
    return whole.select("crawl_id", "last_page", F.lead("crawl_id").over(Window.orderBy("crawl_id")).alias("following"))


def crawl_changes(pages: DataFrame) -> DataFrame:
    """Records added, removed or revised between each complete crawl and the complete one before.

    A record is a state, city and date as exact text, an empty city counting as none.
    Of several in one crawl the last counts.  Every record is sent to its own crawl, as it
    is now, and to the following one, as it was before, so that the two versions meet
    in one aggregation.
    """
    counted = counted_pages(pages).checkpoint(eager=True)  # read for the crawls and for the pages
    crawls = complete_crawls(counted)
    kept = counted.join(crawls, "crawl_id").where(F.col("page_no") <= F.col("last_page")).select("crawl_id", "fetch_no", "following")
    records = (
        pages.select("crawl_id", "fetch_no", "page_no", F.posexplode("results").alias("item", "r"))
        .where((F.col("r.state") != "") & (F.col("r.date") != ""))
        .join(kept, ["crawl_id", "fetch_no"])
        .groupBy("crawl_id", "following", "r.state", F.nullif("r.city", F.lit("")).alias("city"), "r.date")
        .agg(F.max_by(F.struct("r.deaths", "r.confirmed"), F.struct("page_no", "item")).alias("counts"))
    )
    versions = F.explode(F.array(
        F.struct(F.col("crawl_id").alias("at"), F.lit(True).alias("is_now")),
        F.struct(F.col("following").alias("at"), F.lit(False).alias("is_now")),
    )).alias("v")
    met = (
        records.select(*RECORD_KEY, "counts", versions).where("v.at IS NOT NULL")
        .groupBy(F.col("v.at").alias("crawl_id"), *RECORD_KEY)
        .agg(F.max(F.when(~F.col("v.is_now"), F.col("counts"))).alias("before"), F.max(F.when(F.col("v.is_now"), F.col("counts"))).alias("after"))
    )
    before = crawls.where("following IS NOT NULL").select(F.col("following").alias("crawl_id"), F.col("crawl_id").alias("previous_crawl_id"))
    change = (
        F.when(F.col("before").isNull(), F.lit("added")).when(F.col("after").isNull(), F.lit("removed"))
        .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("revised"))
    )
    return met.join(before, "crawl_id").withColumn("change", change).where("change IS NOT NULL").select(
        "crawl_id", "previous_crawl_id", *RECORD_KEY, "change",
        *[F.col(f"{when}.{m}").alias(f"{m}_{when}") for m in ("deaths", "confirmed") for when in ("before", "after")])
