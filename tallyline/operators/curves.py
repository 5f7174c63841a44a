"""Cumulative curves: carried forward and summed over regions, and repaired where they fall."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_totals(counts: DataFrame, measures: Sequence[str] = ("deaths", "confirmed")) -> DataFrame:
    """Per date, how many regions have reported so far, and the sum of their latest values of each measure.

    ``counts`` has one row per ``region`` and ``date``.  A region changes a total only
    on dates when it reports a value, by what it adds to its value before.  The
    changes are summed per date, and only these sums are accumulated: one row per
    date, however many regions there are.  A total is null until a region has a value.
    """
    earlier = Window.partitionBy("region").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    changes = [F.when(F.count(F.lit(1)).over(earlier) == 0, 1).otherwise(0).alias("regions")]
    for m in measures:
        before = F.last(m, ignorenulls=True).over(earlier)
        changes += [
            (F.col(m).cast("long") - F.coalesce(before.cast("long"), F.lit(0))).alias(m),
            F.when(F.col(m).isNotNull() & before.isNull(), 1).otherwise(0).alias(f"_with_{m}"),
        ]
    names = ["regions", *measures, *[f"_with_{m}" for m in measures]]
    by_date = counts.select("date", *changes).groupBy("date").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = by_date.select("date", *[F.sum(n).over(so_far).alias(n) for n in names])
    return totals.select("date", "regions", *[F.when(F.col(f"_with_{m}") > 0, F.col(m)).alias(m) for m in measures])


def never_falling(values: Sequence[int]) -> list[float]:
    """The closest values by squared difference that never fall.

    Neighbours that fall are pooled at their mean until no pool is below the one before it.
    """
    pools: list[tuple[int, int]] = []  # sum and size
    for value in values:
        total, size = value, 1
        while pools and pools[-1][0] * size >= total * pools[-1][1]:
            total, size = total + pools[-1][0], size + pools[-1][1]
            pools.pop()
        pools.append((total, size))
    return [total / size for total, size in pools for _ in range(size)]


def repaired_curves(counts: DataFrame) -> DataFrame:
    """``counts`` (``line_no, state, city, date, deaths``) with ``fitted``, which never falls within a place.

    A place has one row per date, so its curve fits one task.
    """
    def repair(curve: pa.Table) -> pa.Table:
        curve = curve.sort_by("date")
        return curve.append_column("fitted", pa.array(never_falling(curve["deaths"].to_pylist()), pa.float64()))

    return counts.select("line_no", "state", "city", "date", "deaths").groupBy("state", "city").applyInArrow(
        repair, "line_no long, state string, city string, date date, deaths int, fitted double")
