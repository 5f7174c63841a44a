"""Quality scores from n-gram indicators scaled by naive Bayes ratios.

A text's features are its 1- to 3-grams of word shapes: letter case, how the
word ends, and whether it repeats the word before it.  Each indicator is scaled
by the log ratio of its rates in good and poor texts.  A linear hinge-loss model
on the scaled indicators is fitted by dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.learning import encoded, scored, texts_of, training_ids, vocabulary, with_decision
from tallyline.llm.words import WordCache

#: Most labelled texts of either class to learn from.
MOST_PER_CLASS = 10_000
VOCABULARY, LEAST_TEXTS = 20_000, 5
THRESHOLD = 0.3

_SHAPES = 64


def _shape(word: str) -> int:
    """A number below 64: letter case (4) x last character (8) x whether the last two are equal marks (2)."""
    letters = [c for c in word if c.isalpha()]
    upper = sum(c.isupper() for c in letters)
    case = 0 if not letters else 1 if not upper else 3 if upper == len(letters) > 1 else 2
    last = word[-1]
    end = (0 if last.isalpha() else 1 if last.isdigit() else 2 if last == "." else 3 if last in ",;:" else 4 if last in "!?"
           else 5 if last == "|" else 6 if last in "#$%&*<>@^~=+_" else 7)
    return case * 16 + end * 2 + (end > 1 and word[-2:-1] == last)


def _hash_and_shape(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) // _SHAPES * _SHAPES + _shape(word.decode("utf-8", "replace"))


_shapes = WordCache(_hash_and_shape)


def shape_features(words: list[bytes]) -> np.ndarray:
    """Codes of the distinct 1-, 2- and 3-grams of word shapes."""
    _shapes.trim()
    h = np.fromiter(map(_shapes.__getitem__, words), np.uint64, len(words))
    shape = (h % np.uint64(_SHAPES)).astype(np.int64) + 1
    shape[1:] += _SHAPES * (h[1:] == h[:-1])
    base = 2 * _SHAPES + 1
    pairs = shape[:-1] * base + shape[1:]
    return np.unique(np.concatenate([shape, pairs, pairs[:-1] * base + shape[2:]]))


def log_count_ratios(good: np.ndarray, texts: list[np.ndarray], size: int) -> np.ndarray:
    """Per feature, the log of its smoothed share of all indicators in good texts over that in poor ones."""
    counts = [1.0 + np.bincount(np.concatenate([t for g, t in zip(good, texts, strict=True) if g == kind]), minlength=size) for kind in (1, 0)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def dual_coordinate_descent(texts: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, cost: np.ndarray,
                            rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights (for unscaled indicators) and bias of the L2-regularised hinge-loss model.

    Visits one row at a time and moves its dual variable, held between 0 and
    the row's ``cost``, to the optimum given all others.
    """
    weights, bias, alpha = np.zeros(len(scale)), 0.0, np.zeros(len(texts))
    values = [scale[t] for t in texts]
    norms = np.array([1.0 + v @ v for v in values])
    order = np.random.default_rng(6)
    for _ in range(rounds):
        for k in order.permutation(len(texts)):
            slope = signs[k] * (weights[texts[k]] @ values[k] + bias) - 1
            moved = min(max(alpha[k] - slope / norms[k], 0.0), cost[k])
            if moved != alpha[k]:
                step = (moved - alpha[k]) * signs[k]
                weights[texts[k]] += step * values[k]
                bias += step
                alpha[k] = moved
    return weights * scale, bias


def to_probability(margins: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels, by Newton's method."""
    target = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    x, params = np.column_stack([margins, np.ones_like(margins)]), np.array([1.0, 0.0])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ params, -50, 50)))
        slope = x.T @ (chance - target) + 1e-3 * params
        params = params - np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(max(params[0], 1e-6)), float(params[1])


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` for every row of ``docs``.

    Learns from at most MOST_PER_CLASS labelled texts of each class (``labels``:
    ``doc_id``, ``quality``) outside the held-out fold; a fifth of them only
    sets the curve from margin to score.  Null and empty texts score as texts
    without features.  Without texts of both classes every score is 0.5.
    """
    ids = [training_ids(labels, F.col("quality") == kind, MOST_PER_CLASS).withColumn("group", F.lit(kind)) for kind in (0, 1)]
    sample = texts_of(docs, ids[0].union(ids[1]))
    codes = vocabulary(sample, shape_features, VOCABULARY, LEAST_TEXTS)
    good, texts = encoded(sample, shape_features, codes)
    weights, bias = np.zeros(len(codes)), 0.0
    curve = np.random.default_rng(60).permutation(len(texts)) % 5 == 0
    if all(0 < good[part].sum() < part.sum() for part in (curve, ~curve)):
        learn = [t for t, c in zip(texts, curve, strict=True) if not c]
        kinds = good[~curve]
        scale = log_count_ratios(kinds, learn, len(codes))
        scale /= np.sqrt(np.mean([scale[t] @ scale[t] for t in learn]) or 1.0)
        cost = np.where(kinds == 1, len(kinds) / (2 * kinds.sum()), len(kinds) / (2 * (1 - kinds).sum()))
        weights, bias = dual_coordinate_descent(learn, scale, np.where(kinds == 1, 1.0, -1.0), cost)
        margins = np.array([bias + weights[t].sum() for t, c in zip(texts, curve, strict=True) if c])
        slope, offset = to_probability(margins, good[curve])
        weights, bias = slope * weights, slope * bias + offset
    return with_decision(scored(docs, shape_features, codes, weights, bias), threshold)
