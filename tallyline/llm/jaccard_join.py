"""Similarity join of texts on the Jaccard index of their word n-grams.

Texts whose MinHash values agree on a whole band become candidates.  A pair's
values are then compared a few at a time: after each step, the posterior
probability that the pair's index reaches the threshold, given the agreements
so far and a uniform prior, decides whether the pair is dropped.  The pairs
that remain are verified exactly on their n-gram sets.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.groups import block_links, components, shared_places
from tallyline.llm.staging import staged
from tallyline.llm.words import WordCache, words_of

NGRAM_WORDS = 5
THRESHOLD = 0.8
#: 20 bands of 4 values: a pair at the threshold shares none once in 40,000 times.
BANDS, BAND_VALUES = 20, 4
HASHES = BANDS * BAND_VALUES
STEP = 16
#: Pairs go once their chance of reaching the threshold is below this.
TOLERANCE = 1e-6
#: A text counts as one more row of a block for every so many n-grams, which bounds a block's memory.
LOAD_NGRAMS = 16_384

_MULTIPLIERS = np.random.default_rng(20).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_set(words: list[bytes], hashes: WordCache, n: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams; a shorter text is one n-gram, an empty one has none."""
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(h):
        return h
    size = min(n, len(h))
    mixed = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + h[k : len(h) - size + 1 + k]
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def minhashes(ngrams: np.ndarray) -> np.ndarray:
    """The MinHash values (32 bits each) of a non-empty n-gram set."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(ngrams), 4096):
        np.minimum(lowest, (_MULTIPLIERS[:, None] * ngrams[None, k : k + 4096]).min(axis=1), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32)


@functools.cache
def fewest_agreements(threshold: float, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """For each step, the fewest agreeing values with which a pair stays.

    With a uniform prior and m of n values agreeing, the index has a
    Beta(m + 1, n - m + 1) posterior; its upper tail at the threshold equals
    the chance of at most m successes in n + 1 trials.
    """
    fewest = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        fewest.append(m)
    return tuple(fewest)


def reaches(table: pa.Table, i: np.ndarray, j: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of rows have a Jaccard index of ``threshold`` or more: pruned, then exact."""
    values = np.stack([np.frombuffer(x, np.uint32) for x in table["minhash"].to_pylist()])
    open_, agreed = np.arange(len(i)), np.zeros(len(i), np.int32)
    for step, least in enumerate(fewest_agreements(threshold)):
        part = values[:, step * STEP : (step + 1) * STEP]
        agreed = agreed + (part[i[open_]] == part[j[open_]]).sum(axis=1, dtype=np.int32)
        stay = agreed >= least
        open_, agreed = open_[stay], agreed[stay]
    linked = np.zeros(len(i), bool)
    if len(open_):
        linked[open_] = exact_jaccard(table["ngrams"].to_pylist(), i[open_], j[open_]) >= threshold
    return linked


def exact_jaccard(packed: list[bytes], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The index of each pair, from one incidence matrix taken a bounded number of columns at a time."""
    rows = np.unique(np.concatenate([i, j]))
    sets = [np.frombuffer(packed[r], np.uint64) for r in rows]
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rows)), sizes)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(rows), len(rows)), np.float64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        within = np.zeros((len(rows), width), np.float32)
        within[row[a:b], column[a:b] - start] = 1
        common += within @ within.T
    a, b = np.searchsorted(rows, i), np.searchsorted(rows, j)
    return common[a, b] / (sizes[a] + sizes[b] - common[a, b])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: a digest of its n-gram set, its load in a block and one bucket number per band."""
    hashes = WordCache(xxhash.xxh3_64_intdigest)
    band = np.arange(BANDS, dtype=np.uint32)
    for batch in batches:
        digests, loads, buckets = [], [], []
        for text in batch["text"]:
            ngrams = ngram_set(words_of(text.as_py()), hashes)
            loads.append(1 + len(ngrams) // LOAD_NGRAMS)
            if not len(ngrams):
                digests.append(None)
                buckets.append(None)
                continue
            digests.append(hashlib.blake2b(ngrams.tobytes(), digest_size=16).digest())
            keyed = np.column_stack([band, minhashes(ngrams).reshape(BANDS, BAND_VALUES)])
            buckets.append([xxhash.xxh3_64_intdigest(row.tobytes()) - 2**63 for row in keyed])
            hashes.trim()
        columns = [batch["id"], pa.array(digests, pa.binary()), pa.array(loads, pa.int32()), pa.array(buckets, pa.list_(pa.int64()))]
        yield pa.record_batch(columns, ["id", "digest", "load", "buckets"])


def _payload(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per candidate: its n-gram set and MinHash values; rows whose text is not the candidate's are dropped."""
    hashes = WordCache(xxhash.xxh3_64_intdigest)
    for batch in batches:
        keep, ngrams, values = [], [], []
        for k, (text, digest) in enumerate(zip(batch["text"], batch["digest"].to_pylist(), strict=True)):
            found = ngram_set(words_of(text.as_py()), hashes)
            if len(found) and hashlib.blake2b(found.tobytes(), digest_size=16).digest() == digest:
                keep.append(k)
                ngrams.append(found.tobytes())
                values.append(minhashes(found).tobytes())
            hashes.trim()
        rows = batch.select(["id", "weight", "places"]).take(pa.array(keep, pa.int64()))
        yield pa.record_batch([*rows.columns, pa.array(ngrams, pa.binary()), pa.array(values, pa.binary())], ["id", "weight", "places", "ngrams", "minhash"])


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Groups of texts whose word 5-gram sets have a Jaccard index of ``threshold`` or more.

    Reads ``doc_id`` and ``text`` of ``docs``.  Returns one row per input row:

    * ``doc_id``;
    * ``class_id``: the smallest ``doc_id`` reachable through links, itself included;
    * ``n_links``: how many other rows it links to directly, copies included.

    Texts without words, null texts included, and rows with a null ``doc_id``
    link with nothing.  A repeated row is one more copy; texts that share an
    id share its class.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = staged(texts.mapInArrow(_sketch, "id long, digest binary, load int, buckets array<long>"), "sketches")
    named = sketches.where("id is not null and digest is not null")
    classes = staged(
        named.groupBy("digest").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("load").alias("load"), F.first("buckets").alias("buckets")
        ),
        "classes",
    )
    candidates = staged(
        shared_places(classes.select("id", "load", F.explode("buckets").alias("bucket")))
        .join(classes.select("id", "digest", "weight"), "id"),
        "candidates",
    )
    # Candidates grow with the corpus: the same join at every size, never a broadcast.
    sets = texts.join(candidates.hint("merge"), "id").mapInArrow(
        _payload, "id long, weight long, places array<struct<bucket: long, n: long>>, ngrams binary, minhash binary"
    )
    links = staged(
        block_links(sets, lambda table, i, j: reaches(table, i, j, threshold), ["ngrams", "minhash"]), "links"
    )
    grouped = (
        classes.select("digest", "id", "weight")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components(links.select("id", "root")), "id", "left")
        .select(
            "digest", F.coalesce("component", "id").alias("class_id"),
            (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        .where("n_links > 0")
    )
    return sketches.select("id", "digest").join(staged(grouped, "grouped"), "digest", "left").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_links"),
    )


def one_per_group(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each group of similar texts, the one with the smallest id.

    Documents similar to no other stay, as do texts without words and rows with
    a null id.  Of rows that repeat an id one stays.
    """
    found = staged(similar_documents(docs, threshold), "groups")
    extra = staged(found.where("doc_id <> class_id").select("doc_id").distinct(), "extra")
    repeated = staged(
        found.where("doc_id = class_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated"
    )
    single = docs.join(extra.union(repeated), "doc_id", "left_anti").select(docs.columns)
    return single.union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
