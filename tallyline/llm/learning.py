"""What text classifiers share: folds, bounded training samples, vocabularies and scoring.

A feature function takes the words of a text and returns the sorted, distinct
codes (int64) of the features that occur in it.  Training uses a bounded number
of labelled rows; scoring reads every whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import words_of

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from learning: a fifth of all ids, and rows without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_ids(labels: DataFrame, keep: Column, most: int) -> DataFrame:
    """At most ``most`` ids of labelled rows outside the held-out fold, always the same ones."""
    return (
        labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")) & keep)
        .select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``ids`` with the texts of their documents.  ``training_ids`` bounds what is broadcast here."""
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").drop("doc_id")


def vocabulary(sample: DataFrame, features: Callable, size: int, least: int) -> np.ndarray:
    """Sorted codes of the features that set groups 0 and 1 of ``sample`` apart most clearly.

    ``sample`` has ``group`` (0 or 1) and ``text``.  Features in fewer than
    ``least`` texts are left out.  The rest are ranked by the log ratio of
    their rates in the two groups, divided by its standard error.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for group, text in zip(batch["group"].to_pylist(), batch["text"], strict=True):
                counts[group].update(features(words_of(text.as_py())).tolist())
        for group, found in enumerate(counts):
            n = np.fromiter(found.values(), np.int64, len(found))
            yield pa.record_batch([pa.array(found.keys(), pa.int64()), pa.array(n * (1 - group)), pa.array(n * group)], ["code", "n0", "n1"])

    rows = {r["group"]: r["count"] for r in sample.groupBy("group").count().collect()}
    n0, n1 = F.col("n0") + 0.5, F.col("n1") + 0.5
    gap = F.log(n1 / (rows.get(1, 0) + 1)) - F.log(n0 / (rows.get(0, 0) + 1))
    best = (
        sample.select("group", "text").mapInArrow(count, "code long, n0 long, n1 long")
        .groupBy("code").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        .where(F.col("n0") + F.col("n1") >= least)
        .orderBy((F.abs(gap) / F.sqrt(1 / n0 + 1 / n1)).desc(), "code").limit(size)
    )
    return np.sort(np.array([r["code"] for r in best.select("code").collect()], np.int64))


def positions(codes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Places in the vocabulary ``codes`` of the features ``found``, unknown ones left out."""
    if not len(codes):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
    return at[codes[at] == found]


def encoded(sample: DataFrame, features: Callable, codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Groups of a bounded ``sample`` and, per text, its places in the vocabulary, in a fixed order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [positions(codes, features(words_of(t.as_py()))).astype(np.int32).tobytes() for t in batch["text"]]
            yield pa.record_batch([batch["group"], pa.array(places, pa.binary())], ["group", "places"])

    rows = sorted((r["group"], bytes(r["places"])) for r in sample.select("group", "text").mapInArrow(encode, "group int, places binary").collect())
    return np.array([g for g, _ in rows], np.int64), [np.frombuffer(p, np.int32) for _, p in rows]


def chances(texts: pa.Array, features: Callable, codes: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """Per text, the logistic function of the bias plus the weights of its features."""
    margins = np.array([bias + weights[positions(codes, features(words_of(t.as_py())))].sum() for t in texts])
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


def scored(docs: DataFrame, features: Callable, codes: np.ndarray, weights: np.ndarray, bias: float) -> DataFrame:
    """``doc_id`` and ``score`` (see ``chances``) of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(chances(batch["text"], features, codes, weights, bias))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def with_decision(scores: DataFrame, threshold: float) -> DataFrame:
    """Scores plus ``held_out`` and ``predicted`` (1 from ``threshold`` on)."""
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
