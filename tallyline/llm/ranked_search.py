"""Ranked search: the documents that match a set of queries best, found by the best position algorithm.

Documents are scored by the terms they share with a query.  A term counts more the fewer
documents hold it, and the more often it occurs in a document relative to its length.
All arithmetic is on integers, so equal inputs give equal scores on every machine.

The corpus is read once for the terms of the queries; what it holds of them is written
as a table, from which Spark counts the statistics.  Tasks then search that table in
shards of bounded size.  A shard keeps one list per term with its documents by falling
impact.  A query reads all its lists from the top.  Each document met is scored at once by direct
access to the other lists, which also marks its places there as seen.  No unseen
document can score more than the impacts at the first unseen place of each list add up to.
That bound falls faster than one from the last place read, because direct accesses
fill gaps ahead of the reading.  The search stops when the bound is strictly below the score
of the last document kept, so no tie is missed.  A task carries its best documents from
shard to shard; Spark merges those of all tasks.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.staging import staged

KEPT = 10
# Queries searched together, and documents in one shard.
BLOCK_ITEMS, SHARD_DOCUMENTS = 10_000, 50_000
FIRST_STEP = 32
# Stands for a null document id, which comes last among ties.
NO_ID = 2**63 - 1

# UTF-8 bytes: A-Z become a-z; digits, a-z and all beyond ASCII stay; everything else separates terms.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of ``text`` in order; none for a null text."""
    return text.encode("utf-8", "surrogatepass").translate(_TERMS).split() if text else []


def best_documents(docs: DataFrame, items: DataFrame, kept: int = KEPT) -> DataFrame:
    """Per item the ``kept`` best documents with a score above 0: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Equal scores are ranked by ``doc_id``.  An item whose id repeats is searched once,
    for the terms of its different texts together.  Null and empty texts match
    nothing.  Repeated document rows are documents of their own.
    """
    grouped = items.groupBy("item_id").agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).alias("text"))
    rows = grouped.toLocalIterator()
    found = []
    while block := [(r["item_id"], terms_of(r["text"])) for r in itertools.islice(rows, BLOCK_ITEMS)]:
        found.append(_search(docs, block, kept))
    if not found:
        found = [_search(docs, [], kept)]
    return functools.reduce(DataFrame.union, found)


def _search(docs: DataFrame, items: list[tuple[int, list[bytes]]], kept: int) -> DataFrame:
    vocabulary = {term: n for n, term in enumerate(sorted({t for _, terms in items for t in terms}))}
    held = staged(docs.select("doc_id", "text").mapInArrow(_holdings(vocabulary), "doc_id long, length long, terms array<int>, times array<long>"), "holdings")
    documents, length = held.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # one row per query term
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
    queries = [(item, [(vocabulary[t], n) for t, n in Counter(terms).items()]) for item, terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for shard in _shards(batches):
            lists = ImpactLists(shard, weights, documents, length)
            best = [lists.best(terms, kept, *so_far) for (_, terms), so_far in zip(queries, best)]
        sizes = [len(ids) for ids, _ in best]
        if sum(sizes):
            ids, scores = (np.concatenate(column) for column in zip(*best))
            owners = pa.array([item for (item, _), n in zip(queries, sizes) for _ in range(n)], pa.int64())
            yield pa.RecordBatch.from_arrays([owners, pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item_id", "doc_id", "score"])

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        held.where("size(terms) > 0").select("doc_id", "length", "terms", "times")
        .mapInArrow(search, "item_id long, doc_id long, score long")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
        .select("item_id", "rank", "doc_id", "score")
    )


def _holdings(vocabulary: dict[bytes, int]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found.keys()))
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "length", "terms", "times"])
    return read


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= SHARD_DOCUMENTS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


class ImpactLists:
    """One list per term with the documents of a shard by falling impact, and direct access by document."""

    def __init__(self, shard: pa.Table, weights: np.ndarray, documents: int, length: int):
        self.ids = shard["doc_id"].fill_null(NO_ID).to_numpy()
        terms, times = shard["terms"].combine_chunks(), shard["times"].combine_chunks()
        held = terms.value_lengths().to_numpy()
        doc = np.repeat(np.arange(len(held)), held)
        term, times = terms.flatten().to_numpy(), times.flatten().to_numpy()
        damping = 25 + 75 * shard["length"].to_numpy() * documents // length
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[doc]))
        order = np.lexsort((doc, -impact, term))
        term, self.doc, self.impact = term[order], doc[order], impact[order]
        bounds = np.searchsorted(term, np.arange(len(weights) + 1))
        self.bounds = list(itertools.pairwise(bounds.tolist()))
        # The places of each list once more, by document.
        self.by_doc = np.lexsort((self.doc, term))
        self.sorted_doc = self.doc[self.by_doc]

    def best(self, terms: list[tuple[int, int]], kept: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``kept`` best of this shard's documents and those given, as ids and scores.

        ``terms`` are pairs of a term and how often the query holds it.
        """
        lists = [(*self.bounds[t], times) for t, times in terms if self.bounds[t][0] < self.bounds[t][1]]
        seen = [np.zeros(end - start, bool) for start, end, _ in lists]
        unseen = [0] * len(lists)  # the first unseen place of each list
        scored = np.zeros(len(self.ids), bool)
        read, step = 0, FIRST_STEP
        while lists:
            met = np.unique(np.concatenate([self.doc[start + read:min(start + read + step, end)] for start, end, _ in lists]))
            met = met[~scored[met]]
            scored[met] = True
            total, bound = np.zeros(len(met), np.int64), 0
            for k, (start, end, times) in enumerate(lists):
                at = np.searchsorted(self.sorted_doc[start:end], met)
                holds = np.flatnonzero(at < end - start)
                holds = holds[self.sorted_doc[start:end][at[holds]] == met[holds]]
                place = self.by_doc[start:end][at[holds]]
                total[holds] += times * self.impact[place]
                seen[k][place - start] = True
                ahead = seen[k][unseen[k]:]
                unseen[k] += int(ahead.argmin()) if not ahead.all() else len(ahead)
                if unseen[k] < end - start:
                    bound += times * int(self.impact[start + unseen[k]])
            ids, scores = _top(np.concatenate([ids, self.ids[met]]), np.concatenate([scores, total]), kept)
            if bound == 0 or (len(ids) == kept and bound < scores[-1]):
                break
            read, step = read + step, step * 2
        return ids, scores


def _top(ids: np.ndarray, scores: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    order = order[scores[order] > 0][:kept]
    return ids[order], scores[order]
