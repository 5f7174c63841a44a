"""Mixing sources to target weights by balanced sampling.

Every source has a weight and gets its share of the mix in words.  A document is
taken as often as its source's target asks for: the whole number surely, the rest
as a probability.  The cube method turns these probabilities into decisions: it
moves them at random along directions that keep the expected number of words
and of documents, until all but a few are 0 or 1.  Blocks of documents move side
by side, and what they leave undecided moves again together.  In the end a few are
left, often large ones.  They are rounded, and decisions of the last block are turned
around, singly or in pairs, as long as that brings the source closer to its expected words.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.staging import staged
from tallyline.llm.words import WORD_PATTERN

#: Weights of the sources in order of their names, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: Size of the mix relative to all documents, and how often a document is taken at most.
MIX_SHARE, MOST_REPEATS = 1.5, 2.0
BLOCK_ROWS = 256
UNIT = "doc_id {id}, source string, size long, copies long, source_size long, target double, whole long, chance double"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source in ``sized`` (``source``, ``size``).

    Targets split ``share`` of all sizes by weight.  One that would exceed
    ``most`` times its source's size stops there, and the others share the
    excess by weight.  With sources in the order in which they reach their
    limit, all up to some point stop; the rest get equal words per weight.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    total = F.sum("source_size").over(everything) * share
    limits = (  # one row per source from here on
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place))
        .withColumn("total", total)
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("stopped", F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("stops", F.col("limit") * F.col("open") <= (F.col("total") - F.col("stopped")) * F.col("weight"))
    )
    per_weight = (F.col("total") - F.sum(F.when(F.col("stops"), F.col("limit")).otherwise(0.0)).over(everything)) / F.sum(
        F.when(F.col("stops"), 0.0).otherwise(F.col("weight"))
    ).over(everything)
    return limits.withColumn("share", F.when(~F.col("stops"), per_weight)).select(
        "source", "source_size", F.when(F.col("stops"), F.col("limit")).otherwise(F.col("weight") * F.col("share")).alias("target")
    )


def move_chances(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """``chances`` moved to 0 or 1, keeping their sum and the expected total of ``sizes``.

    Up to two stay undecided, unless ``land`` is set: then they are rounded, and
    others turned around, so that the total comes close to what was expected.
    """
    total = sizes @ chances
    chances, open_ = chances.astype(float), []
    draws = rng.random(3 * len(chances) + 3)
    waiting = iter(range(len(chances)))
    for draw in draws:
        open_ += itertools.islice(waiting, 3 - len(open_))
        if len(open_) < 3:
            break
        a, b, c = (float(sizes[k]) for k in open_)
        direction = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        here = [chances[k] for k in open_]
        up = min((1 - p) / d if d > 0 else p / -d for p, d in zip(here, direction, strict=True) if d)
        down = min(p / d if d > 0 else (1 - p) / -d for p, d in zip(here, direction, strict=True) if d)
        step = up if draw * (up + down) < down else -down
        for k, p, d in zip(open_, here, direction, strict=True):
            moved = p + step * d
            chances[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        open_ = [k for k in open_ if 0 < chances[k] < 1]
    if land and open_:
        own = sizes[open_].astype(float)
        expected = own @ chances[open_]
        chances[open_] = min(itertools.product((0.0, 1.0), repeat=len(open_)), key=lambda x: abs(own @ np.array(x) - expected))
        chances = _closer(sizes, chances, total)
    return chances


def _closer(sizes: np.ndarray, chances: np.ndarray, total: float) -> np.ndarray:
    """Decisions ``chances`` with those turned around that bring the taken ``sizes`` closer to ``total``."""
    while True:
        missing = total - sizes @ chances
        gain = sizes * (1 - 2 * chances)  # what turning each one around adds
        pairs = gain[:, None] + gain[None, :]
        np.fill_diagonal(pairs, gain)  # one alone
        i, j = np.unravel_index(np.abs(missing - pairs).argmin(), pairs.shape)
        if abs(missing - pairs[i, j]) >= abs(missing) - 1e-6:
            return chances
        chances[[i, j]] = 1 - chances[[i, j]]


def _mover(seed: int, land: bool):
    def move(table: pa.Table) -> pa.Table:
        order = table.sort_by([("_order", "ascending"), ("size", "ascending"), ("copies", "ascending")])
        sizes = order["size"].to_numpy() * order["copies"].to_numpy()
        rng = np.random.default_rng([seed, order["_order"][0].as_py() & 0xFFFFFFFF])
        chances = move_chances(sizes, order["chance"].to_numpy(), rng, land)
        kept = order.drop_columns(["_order", "_block"])
        return kept.set_column(kept.schema.get_field_index("chance"), "chance", pa.array(chances))

    return move


def _balanced(units: DataFrame, schema: str) -> DataFrame:
    """``units`` with every ``chance`` moved to 0 or 1, source by source."""
    decided = []
    while True:
        rows = staged(units.groupBy("source").count(), "mix-blocks")
        last = (rows.agg(F.max("count")).first()[0] or 0) <= BLOCK_ROWS
        seed = len(decided)
        blocks = units.join(rows.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        order = F.xxhash64("doc_id", "size", F.lit(seed))
        moved = staged(
            blocks.withColumn("_order", order)
            .withColumn("_block", F.pmod(F.xxhash64("_order"), F.ceil(F.col("count") / BLOCK_ROWS)))
            .drop("_source", "count").groupBy("source", "_block").applyInArrow(_mover(seed, last), schema),
            "mix-moved",
        )
        if last:
            return _union([*decided, moved])
        decided.append(moved.where("chance in (0, 1)"))
        units = moved.where("chance not in (0, 1)")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def mix_decisions(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    One row per distinct ``doc_id``, ``source`` and ``size`` (words), with
    ``copies`` (rows that share them, which are decided together),
    ``source_size``, ``target`` and ``times``, a whole number up to 2.  Null and
    empty texts have size 0 and are taken once per whole repeat of their
    source.  Decisions depend on the rows alone, so reruns agree.
    """
    sized = staged(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")), "sizes")
    targets = staged(source_targets(sized).withColumnRenamed("source", "_source"), "targets")
    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(MOST_REPEATS))).otherwise(0.0)
    units = staged(
        sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("copies"))
        .join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("whole", F.floor(ratio)).withColumn("chance", ratio - F.floor(ratio)),
        "units",
    )
    schema = UNIT.format(id=docs.schema["doc_id"].dataType.simpleString())
    moving = (F.col("chance") > 0) & (F.col("size") > 0)
    decided = units.where(~moving).withColumn("chance", F.lit(0.0)).union(_balanced(units.where(moving), schema).select(units.columns))
    return decided.withColumn("times", (F.col("whole") + F.col("chance")).cast("long")).drop("whole", "chance")


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, the words the mix takes of it."""
    return mix_decisions(docs).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as decided, some not at all."""
    decisions = staged(
        mix_decisions(docs).where("times > 0").select(
            F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("times").alias("_times")
        ),
        "decisions",
    )
    # One column holds the row, so its names cannot clash with those added here.
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").cast("string").alias("from"), word_count(F.col("text")).alias("words")
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("from").eqNullSafe(F.col("_source")) & (F.col("words") == F.col("_size"))
    # There are about as many decisions as documents: the same join at every size, never a broadcast.
    return rows.join(decisions.hint("merge"), same).select("row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("row.*")
