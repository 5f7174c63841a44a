"""How many values lie above each of many thresholds, without comparing every pair.

The 32-bit range is halved again and again.  All values above a threshold make up a few
of these halves, one at most per level, so a threshold's count is the sum of at most 32
counts that are looked up by equality.  The work grows with the number of different
values and thresholds, never with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOWEST, HIGHEST = -(2**31), 2**31 - 1
LEVELS = 32


def _halves(place: str, keep: str) -> str:
    """The parts of the range that cover ``place`` (counted from 0), from single places up to everything.

    Part ``p`` of level ``k`` covers places ``p * 2^k`` up to ``(p + 1) * 2^k - 1``.
    """
    return f"filter(transform(sequence(0, {LEVELS}), k -> struct(k AS level, shiftright({place}, k) AS part)), p -> {keep})"


def _halves_with(value: str) -> Column:
    """The upper halves that hold ``value``, and the whole range."""
    place = f"(cast({value} AS BIGINT) - ({LOWEST}))"
    return F.expr(_halves(place, f"p.part % 2 = 1 OR p.level = {LEVELS}"))


def _halves_above(threshold: str) -> Column:
    """The upper neighbour of each lower half on the way down to ``threshold``; below the range it is everything."""
    place = f"(least(greatest({threshold}, {LOWEST - 1}), {HIGHEST}) - ({LOWEST}))"
    lower = _halves(place, f"p.part % 2 = 0 AND p.level < {LEVELS}")
    return F.expr(f"CASE WHEN {place} < 0 THEN array(struct({LEVELS} AS level, 0L AS part)) WHEN {threshold} < {HIGHEST} THEN "
                  f"transform({lower}, p -> struct(p.level AS level, p.part + 1 AS part)) END")


def counts_above(values: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per distinct ``threshold`` (BIGINT, not null): ``above``, the number of ``value`` (INT) greater than it.

    Null values are not counted.
    """
    counted = (
        values.where("value IS NOT NULL").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        .select("n", F.explode(_halves_with("value")).alias("p"))
        .groupBy("p.level", "p.part").agg(F.sum("n").alias("n"))
    )
    wanted = thresholds.select("threshold").distinct().select("threshold", F.explode_outer(_halves_above("threshold")).alias("p")).select("threshold", "p.*")
    return wanted.join(counted, ["level", "part"], "left").groupBy("threshold").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("above"))


def counts_above_at(steps: DataFrame, asked: DataFrame) -> DataFrame:
    """Per distinct ``at`` and ``threshold`` in ``asked``: ``above``, how many values were greater at that time.

    ``steps`` says how values come and go: ``at``, ``value`` (INT) and ``change``, 1 or -1.
    A count is the running total of its halves: that of all days before, plus
    that of its own day up to the time asked for.
    """
    changes = (
        steps.where("value IS NOT NULL").select("at", "change", F.explode(_halves_with("value")).alias("p"))
        .groupBy("p.level", "p.part", "at").agg(F.sum("change").alias("change"))
    )
    questions = asked.select("at", "threshold").distinct().select("at", "threshold", F.explode_outer(_halves_above("threshold")).alias("p"))
    both = changes.select("level", "part", "at", "change", F.lit(None).cast("long").alias("threshold"), F.lit(False).alias("asks")).unionByName(
        questions.select("p.level", "p.part", "at", F.lit(0).cast("long").alias("change"), "threshold", F.lit(True).alias("asks"))
    ).withColumn("day", F.to_date("at"))
    half = ["level", "part"]
    earlier_days = Window.partitionBy(*half).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy(*half, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = both.groupBy(*half, "day").agg(F.sum("change").alias("_day")).select(
        *half, "day", F.coalesce(F.sum("_day").over(earlier_days), F.lit(0)).alias("_before"))
    totals = both.withColumn("_today", F.sum("change").over(until)).where("asks").join(days, [*half, "day"], "left")
    return totals.groupBy("at", "threshold").agg(F.coalesce(F.sum(F.col("_before") + F.col("_today")), F.lit(0)).alias("above"))
