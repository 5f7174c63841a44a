"""A message table read as a stream whose batches follow ``seq``.

A file stream hands out files in the order of their time stamps, so messages of a
later file can come first.  Jobs that depend on arrival order read the topic here
instead.  The stream's offsets are values of ``seq``: a batch is the range between
two of them, and Spark's checkpoint records how far the consumer came.  The rows of
a range are then read from the table by an ordinary scan that skips what lies
outside, so the topic may consist of any number of files in any order.

Ranges are cut by count: each holds about ``most`` messages, however ``seq`` is
spread.  A run covers what the table held when it started; the next run on the same
checkpoint goes on after it.  ``seq`` must therefore grow with every publish.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

BATCH_MESSAGES = 5_000_000
BEFORE_ALL = -(2**63)
# The quantile sketch places a cut within this share of a range.
CUT_ERROR = 0.02


class SeqRanges(DataSource):
    """One row per batch: it covers the messages with ``after < seq <= upto``."""

    @classmethod
    def name(cls) -> str:
        return "tallyline_seq_ranges"

    def schema(self) -> str:
        return "after long, upto long"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _RangeReader(json.loads(self.options["ends"]))


class _RangeReader(DataSourceStreamReader):
    def __init__(self, ends: list[int]):
        self.ends, self.position = ends, BEFORE_ALL

    def initialOffset(self) -> dict:
        return {"seq": BEFORE_ALL}

    def latestOffset(self) -> dict:
        following = bisect_right(self.ends, self.position)
        return {"seq": self.ends[following] if following < len(self.ends) else self.position}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # Spark also calls this on a restart, with the last offset of the checkpoint.
        self.position = end["seq"]
        return [InputPartition((start["seq"], end["seq"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield partition.value


def range_ends(messages: DataFrame, most: int = BATCH_MESSAGES, least_batches: int = 1) -> list[int]:
    """Values of ``seq`` that cut ``messages`` into ranges of about ``most`` rows, in order."""
    rows, last = messages.agg(F.count("seq"), F.max("seq")).first()
    if not rows:
        return []
    parts = max(least_batches, -(-rows // most))
    shares = [F.lit(i / parts) for i in range(1, parts)]
    if not shares:
        return [last]
    cuts = messages.agg(F.percentile_approx("seq", F.array(*shares), int(parts / CUT_ERROR))).first()[0]
    return sorted({*cuts, last})


def consume_in_order(messages: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                     most: int = BATCH_MESSAGES, least_batches: int = 1) -> None:
    """Call ``handle(batch, batch_id)`` for each range of ``messages`` that ``checkpoint`` has not committed.

    ``messages`` is a table with a unique BIGINT column ``seq``.  A batch that was
    interrupted is handed over again with the same rows and id, so ``handle``
    should replace what it wrote under that id.
    """
    spark = messages.sparkSession
    # Spark looks Python sources up in the thread's active session; creating a table makes this one active.
    spark.createDataFrame([], "seq long")
    spark.dataSource.register(SeqRanges)

    def read_range(ranges: DataFrame, batch_id: int) -> None:
        bounds = ranges.first()
        handle(messages.where((F.col("seq") > bounds["after"]) & (F.col("seq") <= bounds["upto"])), batch_id)

    query = (
        spark.readStream.format(SeqRanges.name())
        .option("ends", json.dumps(range_ends(messages, most, least_batches)))
        .load()
        .writeStream.foreachBatch(read_range)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
