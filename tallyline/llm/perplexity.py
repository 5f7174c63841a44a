"""Quality rules: word and line counts, and perplexity under an n-gram model of the corpus.

The model is a 4-gram modified Kneser-Ney model of characters.  Every character
stands for itself, so the model grows with what the corpus holds.  Spark counts the
n-grams of all texts and estimates them by joins.  Texts look up frequent n-grams in
sorted arrays of bounded size, and all others by a join.  A text is rejected when its
perplexity lies outside the band of its language, above it (junk) or below it
(boilerplate).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.staging import staged

#: Characters are UTF-16 code units, of which four fill a 64-bit integer.
ORDER, BITS = 4, 16
#: How far a band reaches below and above the median, in robust standard deviations of texts of the same length.
BELOW, ABOVE = 5.0, 5.0
#: Standard deviation that a single character has at least; more is assumed where a language has few texts.
LEAST_SPREAD, FEW_TEXTS = 0.6, 10
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
#: Characters of n-grams counted or looked up at a time.
SLICE = 2_000_000
#: Most n-grams that tasks keep in memory.
FREQUENT = 1 << 20


def ngrams_of(text: str) -> np.ndarray:
    """Packed 4-gram ending at each character; the text begins and ends as if after spaces."""
    units = np.frombuffer(f"   {text} ".encode("utf-16-le", "surrogatepass"), np.uint16).astype(np.int64)
    packed = units[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        packed |= units[ORDER - 1 - back : len(units) - back] << (BITS * back)
    return packed


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def counted() -> pa.RecordBatch:
        return pa.record_batch([*map(pa.array, np.unique(np.concatenate(waiting), return_counts=True))], ["ngram", "n"])

    for batch in batches:
        for text in batch["text"]:
            if text.is_valid and len(text.as_py()):
                waiting.append(ngrams_of(text.as_py()))
                size += len(waiting[-1])
            if size > SLICE:
                yield counted()
                waiting, size = [], 0
    if waiting:
        yield counted()


def _discounts(seen: Sequence[int]) -> list[float]:
    """What n-grams seen once, twice and more often give to others; ``seen`` has the numbers of those seen 1 to 4 times."""
    of_count = [max(n, 1) for n in seen]
    y = of_count[0] / (of_count[0] + 2 * of_count[1])
    return [min(max(c - (c + 1) * y * of_count[c] / of_count[c - 1], 0.1), c - 0.05) for c in (1, 2, 3)]


class KneserNey:
    """Interpolated modified Kneser-Ney estimates in sorted arrays, one pair per order.

    Holds a whole model in memory and also scores n-grams that it has not seen.
    ``corpus_model`` makes the same estimates for a corpus of any size.

    ``keys[k]`` and ``logs[k]`` hold the seen (k+1)-grams and their log
    probabilities; ``contexts[k]`` and ``backoffs[k]`` the log weight that
    a seen context of k+1 symbols gives to the next shorter estimate.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        levels = [(ngrams.astype(np.int64), counts.astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):  # lower orders count what precedes them
            suffix = levels[0][0] & ((1 << (BITS * order)) - 1)
            levels.insert(0, tuple(x.astype(t) for x, t in zip(np.unique(suffix, return_counts=True), (np.int64, np.float64), strict=True)))
        self.keys, self.logs, self.contexts, self.backoffs = [], [], [], []
        lower = None
        for keys, n in levels:
            context, group = np.unique(keys >> BITS, return_inverse=True)
            total = np.bincount(group, n)
            steps = np.array(_discounts([(n == c).sum() for c in (1, 2, 3, 4)]))
            discount = steps[np.minimum(n, 3).astype(int) - 1]
            rest = np.bincount(group, discount) / total
            below = np.full(len(keys), 1 / (1 << BITS)) if lower is None else np.exp(self.log_probability(keys & ((1 << (BITS * len(self.keys))) - 1), len(self.keys)))
            lower = (n - discount) / total[group] + rest[group] * below
            self.keys.append(keys)
            self.logs.append(np.log(lower))
            self.contexts.append(context)
            self.backoffs.append(np.log(rest))

    def log_probability(self, ngrams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log of each n-gram's last symbol's probability given the symbols before it."""
        if order == 0:
            return np.full(len(ngrams), -BITS * np.log(2))
        keys = self.keys[order - 1]
        at = np.minimum(np.searchsorted(keys, ngrams), len(keys) - 1)
        logs = self.logs[order - 1][at]
        unseen = np.flatnonzero(keys[at] != ngrams)
        if len(unseen):
            context = ngrams[unseen] >> BITS
            known = self.contexts[order - 1]
            at = np.minimum(np.searchsorted(known, context), len(known) - 1)
            weight = np.where(known[at] == context, self.backoffs[order - 1][at], 0.0)
            logs[unseen] = weight + self.log_probability(ngrams[unseen] & ((1 << (BITS * (order - 1))) - 1), order - 1)
        return logs


def corpus_model(docs: DataFrame) -> DataFrame:
    """All n-grams of the texts: ``ngram``, ``n`` and ``log``, the log probability of the last character after the others."""
    ngram, n = F.col("ngram"), F.col("n")
    levels = [staged(docs.select("text").mapInArrow(_count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n")), "ngrams")]
    for order in range(ORDER - 1, 0, -1):  # lower orders count what precedes them
        levels.insert(0, staged(levels[0].groupBy(_last(order).alias("ngram")).agg(F.count(F.lit(1)).alias("n")), "ngrams"))
    shorter = None
    for order, level in enumerate(levels):
        steps = _discounts(level.agg(*(F.count_if(n == c) for c in (1, 2, 3, 4))).first())
        discount = F.when(n == 1, steps[0]).when(n == 2, steps[1]).otherwise(steps[2])
        context = Window.partitionBy(F.shiftrightunsigned("ngram", BITS))  # at most one row per character
        total = F.sum("n").over(context)
        level = level.select("ngram", "n", _last(order).alias("suffix"), ((n - discount) / total).alias("own"), (F.sum(discount).over(context) / total).alias("rest"))
        level = level.join(shorter, "suffix") if order else level.withColumn("below", F.lit(1 / (1 << BITS)))
        chance = F.col("own") + F.col("rest") * F.col("below")
        shorter = level.select(ngram.alias("suffix"), chance.alias("below"))
    return staged(level.select("ngram", "n", F.log(chance).alias("log")), "estimates")


def _last(order: int) -> Column:
    return F.col("ngram").bitwiseAND(F.lit((1 << (BITS * order)) - 1))


def _frequent(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams in order, at most FREQUENT, and their log probabilities."""
    least, held = None, 0
    for digits, ngrams in sorted(model.groupBy(F.length(F.bin("n"))).count().collect(), reverse=True):
        held += ngrams
        if held > FREQUENT:
            break
        least = 1 << (digits - 1)
    table = model.where(F.lit(False) if least is None else F.col("n") >= least).select("ngram", "log").toArrow().sort_by("ngram")
    return table["ngram"].to_numpy(), table["log"].to_numpy()


def _look_up(ngrams: np.ndarray, keys: np.ndarray, logs: np.ndarray) -> tuple[float, np.ndarray]:
    """The summed ``logs`` of those n-grams that are among the sorted ``keys``, and the other n-grams."""
    if not len(keys):
        return 0.0, ngrams
    at = np.searchsorted(keys[1:], ngrams, "right")
    held = keys[at] == ngrams
    return float(logs[at[held]].sum()), ngrams[~held]


def rule_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated 3-word windows."""
    words = text.encode("utf-8", "surrogatepass").split()
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    lines = Counter(line for line in text.split("\n") if line and line.encode("utf-8", "surrogatepass").split())
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, covered = Counter(windows), -1
        for k, window in enumerate(windows):
            if often[window] > 1:
                repeated += k + 2 - max(covered, k - 1)
                covered = k + 2
    return len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), lines.total() - len(lines), repeated


def _bands(passed: DataFrame) -> DataFrame:
    """Per language the ``median`` log perplexity, and its variance as ``of_texts`` + ``of_chars`` / length.

    Long texts average over more characters, so they lie closer to the median.
    Both parts are measured from the quartiles of the shorter and the longer half.
    """
    middle = staged(
        passed.groupBy("lang").agg(
            F.percentile_approx("log_perplexity", 0.5, 10_000).alias("median"), F.percentile_approx("n_chars", 0.5, 10_000).alias("typical"), F.count("*").alias("n_texts")
        ),
        "medians",
    )
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    halves = (
        passed.join(middle, "lang").groupBy("lang", "median", "n_texts", (F.col("n_chars") > F.col("typical")).alias("long"))
        .agg(quartiles.alias("q"), (1 / F.percentile_approx("n_chars", 0.5, 10_000)).alias("share"))
        .withColumn("variance", F.pow((F.col("q")[1] - F.col("q")[0]) / 1.349, 2))
    )
    of = {(c, long): F.max(F.when(F.col("long") == long, F.col(c))) for c in ("variance", "share") for long in (False, True)}
    short, share = of["variance", False], of["share", False]
    long, long_share = F.coalesce(of["variance", True], short), F.coalesce(of["share", True], share)
    slope = F.when(share > long_share, F.greatest((short - long) / (share - long_share), F.lit(0.0))).otherwise(F.lit(0.0))
    least = F.pow(LEAST_SPREAD * (1 + FEW_TEXTS / F.col("n_texts")), 2)
    return (
        halves.groupBy("lang", "median", "n_texts").agg(slope.alias("slope"), long.alias("variance"), long_share.alias("share"))
        .withColumn("of_texts", F.when(F.col("slope") > 0, F.greatest(F.col("variance") - F.col("slope") * F.col("share"), F.lit(0.0))).otherwise(F.col("variance")))
        .select("lang", "median", "of_texts", F.greatest(F.when(F.col("of_texts") > 0, F.col("slope")).otherwise(F.col("variance") / F.col("share")), least).alias("of_chars"))
    )


def rule_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, perplexity and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 50 words, or
    more than half of them in repeated windows), ``kept``, ``log_perplexity``.

    A text that passes the base rules is kept if its log perplexity is within
    its language's band around the median of such texts (BELOW, ABOVE), which
    is narrower for longer texts.  Rows with a null language form a language of
    their own.  Null and empty texts have no words, fail, and have no perplexity.
    """
    model = corpus_model(docs)
    keys, logs = _frequent(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, known, rare, ends = [], [], [np.empty(0, np.int64)], [0]
            for text in batch["text"]:
                text = text.as_py() or ""
                ngrams = ngrams_of(text) if text else rare[0]
                looked_up = [_look_up(ngrams[k : k + SLICE], keys, logs) for k in range(0, len(ngrams), SLICE)]
                counts.append((*rule_counts(text), len(text), len(ngrams)))
                known.append(sum(total for total, _ in looked_up))
                rare += [missing for _, missing in looked_up]
                ends.append(ends[-1] + sum(len(missing) for _, missing in looked_up))
            columns = np.array(counts, np.int64).reshape(-1, 7).T
            others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare)))
            yield pa.record_batch([batch["doc_id"], batch["lang"], *map(pa.array, columns), pa.array(known, pa.float64()), others], [*names, "n_chars", "n_ngrams", "known", "rare"])

    names = ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang string, " + ", ".join(f"{n} long" for n in [*names[2:], "n_chars", "n_ngrams"]) + ", known double, rare array<long>"
    found = staged(
        docs.select("doc_id", F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
        .mapInArrow(score, schema)
        .withColumn("row", F.monotonically_increasing_id()),
        "frequent-ngrams",
    )
    others = found.select("row", F.explode("rare").alias("ngram")).join(model, "ngram").groupBy("row").agg(F.sum("log").alias("others"))
    total = F.col("known") + F.coalesce("others", F.lit(0.0))
    scores = staged(
        found.drop("rare").join(others, "row", "left").select(
            *names, "n_chars", (-total / F.nullif("n_ngrams", F.lit(0))).alias("log_perplexity"),
            ((F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
        ),
        "rule-scores",
    )
    bands = staged(_bands(scores.where("not base_failed")), "bands")
    away = (F.col("log_perplexity") - F.col("median")) / F.sqrt(F.col("of_texts") + F.col("of_chars") / F.greatest("n_chars", F.lit(1)))
    within = F.coalesce(away.between(-BELOW, ABOVE), F.lit(False))
    return scores.join(bands, "lang", "left").select(
        "doc_id", *names[2:], "base_failed", (~F.col("base_failed") & within).alias("kept"), "log_perplexity"
    )
