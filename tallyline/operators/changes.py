"""What messages change: a feed of changes, first alerts and routing keys.

All three work on one batch of messages and on what earlier batches left behind,
so batches must follow ``seq`` (``streaming.in_order``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.report import require_int_threshold
from tallyline.operators.store import KEY, MEASURES

CHANGE_COLUMNS = ("seq", "state", "date", "action", *[f"{m}_{when}" for m in MEASURES for when in ("before", "after")])
ALERT_COLUMNS = ("seq", "state", "date", "deaths", "confirmed")


def store_changes(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per valid message that creates its key or changes one of its measures.

    ``stored`` has the records of the touched keys as they were before the batch.
    Per key, each message sees the value that the latest earlier message carrying
    the field set, else the stored one; an explicit null counts as a value.
    A key's messages of one batch are walked in one task, so the size of a batch
    bounds the work, however often a key occurs.
    """
    earlier = Window.partitionBy(*KEY).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)

    def carried(m: str) -> Column:
        return F.when(F.array_contains("_present", m), F.struct(F.col(m).alias("v")))

    known = stored.select(*KEY, *[F.col(m).alias(f"_stored_{m}") for m in MEASURES], F.lit(True).alias("_stored"))
    walked = valid.select(
        "seq", *KEY, *[carried(m).alias(f"_set_{m}") for m in MEASURES],
        F.count(F.lit(1)).over(earlier).alias("_met"),
        *[F.last(carried(m), ignorenulls=True).over(earlier).alias(f"_last_{m}") for m in MEASURES],
    ).join(known, on=list(KEY), how="left")
    values = []
    for m in MEASURES:
        before = F.when(F.col(f"_last_{m}").isNotNull(), F.col(f"_last_{m}.v")).otherwise(F.col(f"_stored_{m}"))
        after = F.when(F.col(f"_set_{m}").isNotNull(), F.col(f"_set_{m}.v")).otherwise(before)
        values += [before.alias(f"{m}_before"), after.alias(f"{m}_after")]
    is_new = F.col("_stored").isNull() & (F.col("_met") == 0)
    rows = walked.select("seq", *KEY, F.when(is_new, F.lit("insert")).otherwise(F.lit("update")).alias("action"), *values)
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
    return rows.where((F.col("action") == "insert") | ~same).select(*CHANGE_COLUMNS)


def first_alerts(valid: DataFrame, threshold: int, raised: DataFrame) -> DataFrame:
    """Per state without an alert in ``raised``, the first message with deaths above ``threshold``.

    The first message per state is an aggregate, so a state with very many
    messages is reduced before anything is shuffled.
    """
    above = valid.where(F.col("deaths") > F.lit(require_int_threshold(threshold)).cast("bigint"))
    first = above.groupBy("state").agg(F.min_by(F.struct(*ALERT_COLUMNS), "seq").alias("_first"))
    return first.join(raised.select("state"), "state", "left_anti").select("_first.*")


def routing_key(state: Column, date: Column) -> Column:
    """Text that is equal for two records exactly when both ``state`` and ``date`` are.

    The length of the state leads, so no character in either part can blur where one ends.
    """
    return F.concat(F.length(state).cast("string"), F.lit(":"), state, date)
