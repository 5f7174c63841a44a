"""Positions in a total order, computed without funnelling rows into one task.

``with_position`` numbers rows 1..n in a total order, given as columns or as
``(name, ascending)`` pairs, which sort nulls last in both directions.

The rows are range-partitioned on the order (Spark samples split points and
places each row by binary search) and sorted within their range.  A reliable
checkpoint pins ranges and order, so that recomputation after an executor loss
cannot move a row.  A row's position is its place in its range plus the sizes of
the ranges before it, so the result needs no further shuffle or sort: its
partitions, read one after the other, are in order.

The order should be total (end with the table's key) so that ties cannot pile
up in one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import shared_root

INT32_MAX = 2**31 - 1
# Spark's row ids hold the partition above these bits and the row's place in it below.
PLACE_BITS = 33

Order = Sequence[tuple[str, bool] | Column]


def _row_order(order: Order) -> list[Column]:
    return [
        o if isinstance(o, Column) else F.col(o[0]).asc_nulls_last() if o[1] else F.col(o[0]).desc_nulls_last()
        for o in order
    ]


def with_position(df: DataFrame, order: Order, name: str = "position", kind: str = "int") -> DataFrame:
    """``df`` in ``order`` plus ``name``, the 1-based position, as ``kind`` (``int`` or ``long``).

    An ``int`` position that does not fit in 32 bits fails the job.
    """
    row_order = _row_order(order)
    shared_root(df.sparkSession)
    pinned = df.repartitionByRange(*row_order).sortWithinPartitions(*row_order).checkpoint(eager=True)
    placed = pinned.withColumn("_id", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_id", PLACE_BITS))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    position = F.col("_shift") + F.col("_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    if kind == "int":
        position = F.when(position <= INT32_MAX, position).otherwise(
            F.raise_error(F.lit(f"{name} does not fit in 32 bits")).cast("long"))
    # One row per range, so never larger than the number of shuffle partitions.
    return (
        placed.join(F.broadcast(shifts), "_range")
        .withColumn(name, position.cast(kind))
        .drop("_range", "_shift", "_id")
    )
