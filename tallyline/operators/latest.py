"""Latest rows per key.

The latest rows of a key group are all rows on the group's maximum order value;
ties are kept, and rows whose key or order value is null never qualify.

The plan is a partial/final ``max`` aggregate joined back to the rows.  The
aggregate collapses each group map-side before its shuffle, so a key holding a
large share of the rows never lands whole in one task, and the rows themselves
are never shuffled when the per-key maxima are small: adaptive execution then
broadcasts the maxima, after measuring them, and the join becomes map-only.
When the maxima are large (many keys) the join falls back to a sort-merge join
on the full key plus the order column, which spreads even a hot key's history
across partitions.  A ``rank()`` window would instead send each key group whole
to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST = "latest_date"


def max_per_key(df: DataFrame, keys: Sequence[str] = ("state",), order: str = "date",
                alias: str = LATEST) -> DataFrame:
    """One row per distinct key (null is a group of its own) with the maximum ``order``."""
    return df.groupBy(*keys).agg(F.max(order).alias(alias))


def join_on_latest(rows: DataFrame, maxima: DataFrame, keys: Sequence[str] = ("state",),
                   order: str = "date", latest: str = LATEST) -> DataFrame:
    """Rows whose ``order`` equals their key group's ``latest``; ties kept.

    Equality on the keys and on the order column means null keys and null
    dates never match.  The result keeps ``latest``.
    """
    cond = [rows[k] == maxima[k] for k in keys] + [rows[order] == maxima[latest]]
    return rows.join(maxima, on=cond, how="inner").select(rows["*"], maxima[latest])


def latest_rows(df: DataFrame, keys: Sequence[str] = ("state",), order: str = "date") -> DataFrame:
    """All rows on their key group's maximum ``order``; null keys and orders dropped first."""
    valid = df
    for c in (*keys, order):
        valid = valid.where(F.col(c).isNotNull())
    maxima = max_per_key(valid, keys, order, alias="_latest")
    return join_on_latest(valid, maxima, keys, order, latest="_latest").drop("_latest")
