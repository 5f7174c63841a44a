"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Most toxic texts are never labelled, so the other texts cannot serve as clean
examples.  The classifier minimises a risk that corrects for this: the loss of
calling unlabelled texts clean, less the part that hidden toxic texts cause
given the share of toxic texts overall.  That difference estimates a loss, which
cannot be negative; where it is, the step goes the other way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.learning import chances, encoded, held_out, scored, texts_of, training_ids, vocabulary, with_decision
from tallyline.llm.words import WordCache

#: Most confirmed toxic and most unlabelled texts to learn from.
MOST_TOXIC, MOST_UNLABELLED = 6_000, 12_000
VOCABULARY, LEAST_TEXTS = 3_000, 5
THRESHOLD = 0.5
#: Beginnings of a word that count as features beside the word itself.
PREFIXES = (4, 5, 6)


def _word_codes(word: bytes) -> np.ndarray:
    letters = "".join(c for c in word.decode("utf-8", "replace").lower() if c.isalnum())
    parts = {f"={letters}", *(f"{letters[:n]}" for n in PREFIXES if len(letters) >= n)} if letters else ()
    return np.array([xxhash.xxh3_64_intdigest(p.encode("utf-8", "replace")) - 2**63 for p in parts], np.int64)


_codes = WordCache(_word_codes, 150_000)


def word_features(words: list[bytes]) -> np.ndarray:
    """Codes of a text's distinct words and word beginnings, case and punctuation aside."""
    _codes.trim()
    found = [_codes[w] for w in set(words)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], size: int, prior: float,
                            steps: int = 400, rate: float = 0.05, shrink: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier under the non-negative positive-unlabelled risk.

    ``positive`` and ``unlabelled`` hold each text's places among ``size``
    features; ``prior`` is the share of positives among all texts.  The loss is
    logistic, the optimiser Adam over all rows.
    """
    texts = [*positive, *unlabelled]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    column = np.concatenate(texts) if texts else np.zeros(0, np.int32)
    is_positive = np.arange(len(texts)) < len(positive)
    params = np.zeros(size + 1)
    params[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = params[-1] + np.bincount(row, params[column], len(texts))
        chance = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        clean_loss = np.logaddexp(0, margin)  # of calling a text clean
        clean_risk = clean_loss[~is_positive].mean() - prior * clean_loss[is_positive].mean()
        of_clean = np.where(is_positive, -prior * chance / len(positive), chance / len(unlabelled))
        of_toxic = np.where(is_positive, prior * (chance - 1) / len(positive), 0.0)
        by_row = of_toxic + of_clean if clean_risk >= 0 else -of_clean
        slope = np.append(np.bincount(column, by_row[row], size) + shrink * params[:-1], by_row.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        params -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return params[:-1], float(params[-1])


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Vocabulary, weights and bias learned from ``labels`` (``doc_id``, ``toxic``) outside the held-out fold.

    Learns from at most MOST_TOXIC texts marked toxic and MOST_UNLABELLED texts
    whose label is not looked at.  The prior is the toxic share of all labels
    outside the fold.  Without toxic or other texts to learn from, the weights
    are zero, so that every text scores the prior.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    share = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    prior = min(max(share, 0.001), 0.9)
    toxic = training_ids(labels, F.col("toxic") == 1, MOST_TOXIC).withColumn("group", F.lit(1))
    others = training_ids(labels, F.lit(True), MOST_UNLABELLED).withColumn("group", F.lit(0))
    sample = texts_of(docs, toxic.union(others))
    codes = vocabulary(sample, word_features, VOCABULARY, LEAST_TEXTS)
    groups, texts = encoded(sample, word_features, codes)
    if not 0 < groups.sum() < len(groups):
        return codes, np.zeros(len(codes)), float(np.log(prior / (1 - prior)))
    positive, unlabelled = ([t for g, t in zip(groups, texts, strict=True) if g == kind] for kind in (1, 0))
    return codes, *fit_positive_unlabelled(positive, unlabelled, len(codes), prior)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``.

    Null and empty texts score as texts without features.  Repeated rows and
    null ids get a row each.
    """
    return with_decision(scored(docs, word_features, *toxicity_model(docs, labels)), threshold)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more.

    Each row is judged by its own text, also where ids are null or repeat.
    """
    model = toxicity_model(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(chances(batch["text"], word_features, *model) < threshold))

    return docs.mapInArrow(keep, docs.schema)
