"""Concatenation of record batches whose fields may differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*batches: DataFrame) -> DataFrame:
    """Rows of all batches, matched by column name; missing columns are null, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
