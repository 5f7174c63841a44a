"""Place levels and projections.

A region-level row is one whose finer-level place column (``city``) is null or
empty text; a single space is not empty.  The source's own ``place_type`` label
plays no part, because it can contradict the place column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ("state", "deaths", "confirmed", "date")


def is_parent_level(child: str = "city") -> Column:
    c = F.col(child)
    return c.isNull() | (c == "")


def parent_level_rows(df: DataFrame, child: str = "city") -> DataFrame:
    """Rows whose finer-level column is null or empty (region-level rows)."""
    return df.where(is_parent_level(child))


def child_level_rows(df: DataFrame, child: str = "city") -> DataFrame:
    """Rows whose finer-level column holds text (city-level rows)."""
    c = F.col(child)
    return df.where(c.isNotNull() & (c != ""))


def project_columns(df: DataFrame, cols=SNAPSHOT_COLUMNS) -> DataFrame:
    """Keep only ``cols``, in that order."""
    return df.select(*cols)
