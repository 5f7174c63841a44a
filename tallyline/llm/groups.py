"""Links within overlapping buckets, and the components that links form.

Similarity joins put items into buckets (hash bands, filters) so that similar
items meet in at least one.  Here each bucket is compared in blocks of bounded
size, however many items it holds, and a block returns one row per linked item
rather than all pairs: how much it links to, and the smallest item it reaches
inside the block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.staging import staged

BLOCK_ROWS = 256


def shared_places(members: DataFrame) -> DataFrame:
    """The buckets in which each item meets others: ``id``, ``places`` (bucket, n).

    ``members`` has one row per ``id`` and ``bucket`` (both BIGINT), with the
    item's ``load``: 1, or more for an item that takes the room of several.  A
    bucket's ``n`` is its summed load.  Of buckets with the same items one is
    enough, so near copies that agree on most bands are compared once.
    """
    buckets = (
        members.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("members"), F.sum("load").alias("n"), F.bit_xor(F.xxhash64("id")).alias("items"))
        .where("members > 1")
        .groupBy("n", "items")
        .agg(F.min("bucket").alias("bucket"))
    )
    return (
        members.join(buckets.select("bucket", "n"), "bucket")
        .groupBy("id")
        .agg(F.collect_list(F.struct("bucket", "n")).alias("places"))
    )


def block_links(items: DataFrame, similar: Callable, payload: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links of ``items`` (``id``, ``weight``, ``places`` and ``payload`` columns).

    A bucket of load n is dealt into ``n / block_rows`` chunks, and each pair
    of chunks is one group.  ``similar(columns, i, j)`` says which of the
    pairs of row numbers ``i``, ``j`` are linked.  A pair that meets in several
    buckets counts in the smallest one only.  Returns, per block and linked
    item, ``id``, ``links`` (the summed weight of its partners) and ``root``,
    the smallest id it reaches in the block.
    """
    chunks = F.ceil(F.col("_place.n") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("id", "_place.bucket"), F.col("_chunks")).cast("int")
    dealt = (
        items.withColumn("_all", F.col("places.bucket"))
        .withColumn("_place", F.explode("places"))
        .withColumn("_chunks", chunks)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
        .select(
            "id", "weight", "_all", "_own", *payload, F.col("_place.bucket").alias("_bucket"),
            F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"),
        )
    )

    def compare(table: pa.Table) -> pa.Table:
        return _links_in_block(table, similar)

    return dealt.groupBy("_bucket", "_low", "_high").applyInArrow(compare, "id long, links long, root long")


def _links_in_block(table: pa.Table, similar: Callable) -> pa.Table:
    ids, first = np.unique(table["id"].to_numpy(), return_index=True)  # a repeated row counts once
    table = table.take(first)
    bucket, low, high = (table[c][0].as_py() for c in ("_bucket", "_low", "_high"))
    own = table["_own"].to_numpy()
    i, j = np.triu_indices(len(ids), 1)
    if low != high:
        apart = own[i] != own[j]
        i, j = i[apart], j[apart]
    fresh = ~_met_before(table["_all"].combine_chunks(), bucket, len(ids))[i, j]
    i, j = i[fresh], j[fresh]
    if len(i):
        linked = similar(table, i, j)
        i, j = i[linked], j[linked]
    weight, links, root = table["weight"].to_numpy(), np.zeros(len(ids), np.int64), ids.copy()
    np.add.at(links, i, weight[j])
    np.add.at(links, j, weight[i])
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        if (root == before).all():
            break
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some], "root": root[some]})


def _met_before(places, bucket: int, n: int) -> np.ndarray:
    """Which rows share a bucket smaller than ``bucket``."""
    if isinstance(places, pa.ChunkedArray):
        places = pa.concat_arrays(places.chunks)
    rows = np.repeat(np.arange(n), places.value_lengths().to_numpy())
    values = places.flatten().to_numpy()
    earlier = values < bucket
    _, column, count = np.unique(values[earlier], return_inverse=True, return_counts=True)
    rows, often = rows[earlier], count[column] > 1
    if not often.any():
        return np.zeros((n, n), bool)
    _, column = np.unique(column[often], return_inverse=True)
    within = np.zeros((n, column.max() + 1), np.float32)
    within[rows[often], column] = 1
    return within @ within.T > 0


def components(edges: DataFrame) -> DataFrame:
    """Connected components: ``id`` and ``component``, the smallest id it reaches.

    ``edges`` has BIGINT columns ``id`` and ``root``.  Items without an edge to
    another are absent.  Alternates two steps until nothing moves: every
    neighbour of an item moves to the item's smallest neighbour, first the
    larger neighbours, then the smaller ones.  Each step writes a minimum per
    item and joins it back, so an item with very many neighbours is never
    gathered (the join can split its rows), and the number of rounds grows with
    the logarithm of the size.
    """
    seen = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "root")))
    tree = staged(
        edges.where("id <> root").select(F.greatest("id", "root").alias("id"), F.least("id", "root").alias("root")).distinct(),
        "edges",
    )
    state = tree.agg(seen).first()[0]
    while True:
        both = tree.union(tree.select("root", "id"))
        lowest = staged(both.groupBy("id").agg(F.min("root").alias("low")).select("id", F.least("id", "low").alias("low")), "lowest")
        large = staged(
            both.join(lowest, "id").where("root > id").select(F.col("root").alias("id"), F.col("low").alias("root")).distinct(),
            "edges",
        )
        lowest = staged(large.groupBy("id").agg(F.min("root").alias("low")), "lowest")
        small = large.join(lowest, "id").select(
            F.explode(F.array(F.struct(F.col("id"), F.col("low").alias("root")), F.struct(F.col("root").alias("id"), F.col("low").alias("root")))).alias("e")
        ).select("e.*").where("id <> root").distinct()
        tree = staged(small, "edges")
        before, state = state, tree.agg(seen).first()[0]
        if state == before:
            return tree.withColumnRenamed("root", "component")
