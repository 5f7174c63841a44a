"""Threshold reports over the store.

A threshold report keeps the records whose measure is strictly above an
integer threshold and orders them by the measure, highest first, with ties
broken on the key in binary text order.  The threshold must be a 64-bit
integer; anything else is refused before a job is built.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.ranking import with_position

REPORT_COLUMNS = ("state", "deaths", "confirmed", "date")
DESCRIPTION_TEMPLATE = "Estados com mais de {threshold} mortes"
# Display labels of a report line, in field order.
LINE_LABELS = (("state", "Estado"), ("deaths", "Mortes"), ("confirmed", "Casos Confirmados"), ("date", "Data"))
ABSENT_TEXT = "N/A"
NULL_TEXT = "None"

INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1


def require_int_threshold(threshold) -> int:
    """The threshold as an int; raises for booleans, non-integers and values outside 64 bits."""
    if isinstance(threshold, bool) or not isinstance(threshold, int):
        raise TypeError(f"threshold must be an integer, got {threshold!r}")
    if not INT64_MIN <= threshold <= INT64_MAX:
        raise ValueError(f"threshold {threshold} does not fit in 64 bits")
    return threshold


def above_threshold(df: DataFrame, threshold: int, measure: str = "deaths") -> DataFrame:
    """Rows whose ``measure`` is strictly greater than ``threshold`` (nulls never pass)."""
    t = require_int_threshold(threshold)
    return df.where(F.col(measure) > F.lit(t).cast("bigint"))


def report_order(measure: str = "deaths", ties: Sequence[str] = ("state", "date")) -> list[tuple[str, bool]]:
    return [(measure, False), *[(t, True) for t in ties]]


def sort_descending(df: DataFrame, measure: str = "deaths", ties: Sequence[str] = ("state", "date"),
                    name: str = "position") -> DataFrame:
    """``df`` in order, with its 1-based position: measure descending (nulls last), then ``ties`` ascending."""
    return with_position(df, report_order(measure, ties), name=name)


def threshold_report(store: DataFrame, threshold: int, measure: str = "deaths",
                     ties: Sequence[str] = ("state", "date"), extra: Sequence[str] = ()) -> DataFrame:
    """Positioned report rows: ``position, state, deaths, confirmed, date`` plus ``extra``."""
    rows = above_threshold(store, threshold, measure)
    return sort_descending(rows, measure, ties).select("position", *REPORT_COLUMNS, *extra)


def nest_results(report: DataFrame) -> DataFrame:
    """One row holding the whole positioned report as an ordered array, and its length.

    The array is one value by definition, so it is built in one task; use the
    long form (one row per result) for large reports.
    """
    entry = F.struct(*[F.col(c) for c in ("position", *REPORT_COLUMNS)])
    ordered = F.array_sort(F.collect_list(entry))
    results = F.transform(ordered, lambda e: F.struct(*[e[c].alias(c) for c in REPORT_COLUMNS]))
    return report.agg(results.alias("results")).select("results", F.size("results").cast("int").alias("n"))


def _display(field: str) -> Column:
    c = F.col(field)
    return (
        F.when(~F.coalesce(F.array_contains("_present", field), F.lit(False)), F.lit(ABSENT_TEXT))
        .when(c.isNull(), F.lit(NULL_TEXT))
        .otherwise(c.cast("string"))
    )


def report_lines(report: DataFrame, labels=LINE_LABELS) -> DataFrame:
    """``position, line``: one labelled display line per report row (needs ``_present``)."""
    parts = []
    for i, (field, label) in enumerate(labels):
        if i:
            parts.append(F.lit(", "))
        parts.extend([F.lit(f"{label}: "), _display(field)])
    return report.select("position", F.concat(*parts).alias("line"))


def describe(threshold: int, template: str = DESCRIPTION_TEMPLATE) -> str:
    return template.format(threshold=require_int_threshold(threshold))


def _at(at: datetime | None) -> Column:
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def query_metadata(report: DataFrame, threshold: int, template: str = DESCRIPTION_TEMPLATE,
                   at: datetime | None = None) -> DataFrame:
    """Report rows with the saved-query description, threshold and save time attached."""
    return report.select(
        *report.columns,
        F.lit(describe(threshold, template)).alias("query_description"),
        F.lit(threshold).cast("bigint").alias("query_threshold"),
        _at(at).alias("timestamp"),
    )


def saved_query_record(report: DataFrame, threshold: int, template: str = DESCRIPTION_TEMPLATE,
                       at: datetime | None = None) -> DataFrame:
    """The saved-query record of a report: one row, or none when the report is empty."""
    nested = nest_results(report).where(F.col("n") > 0)
    return nested.select(
        F.lit(describe(threshold, template)).alias("query_description"),
        F.lit(threshold).cast("bigint").alias("query_threshold"),
        _at(at).alias("timestamp"),
        "results",
    )


def saved_results_long(saved: DataFrame) -> DataFrame:
    """One row per saved result, repeating the query's description, threshold and time."""
    return saved.select(
        "query_description", "query_threshold", "timestamp",
        F.posexplode("results").alias("_pos", "_r"),
    ).select(
        "query_description", "query_threshold", "timestamp",
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col(f"_r.{c}").alias(c) for c in REPORT_COLUMNS],
    )
