"""Spelling variants: which words of a corpus are one letter away from a more frequent one.

``word_counts`` builds the vocabulary; ``near_words`` finds, for every word, the words
that differ by exactly one inserted, deleted or replaced letter; ``spelling_forms``
names the most frequent of them as the word's form and follows forms to a root.

Two words that differ by one letter share all letters before the difference and all
after it, so they share the first half of the shorter word or the rest of it.
Words are therefore dealt by length and by each half, and meet where the half that the
difference spares is equal.

Where words meet, each pair of a position and a letter has a bitset: the words with
that letter at that position.  A query word is read letter by letter, and bitwise
operations advance four sets at once for all words: those without an error so far, and
those with one replaced, one added or one missing letter, whose later letters are
looked up at the same, the next or the previous position.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.staging import staged

LEAST_LETTERS, LEAST_COUNT = 5, 3
# One in so many words of a document loses a letter, chosen by a hash: known misspellings to find.
SLIP_EVERY = 97
# Words in one block of comparisons, and the letters above which a word gets a block of its own kind.
BLOCK_WORDS, LONG_WORD = 4096, 64
# A task passes its counts on whenever it holds so many different words.
HELD_WORDS = 300_000

# As Latin-1: A-Z become a-z; a-z and all from C0 to FF stay; everything else separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def word_counts(docs: DataFrame, slip_every: int = SLIP_EVERY, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: letter runs of all texts with their number of occurrences.

    Where ``slip_every`` divides the hash of a document's id and a word, that word
    lacks one letter throughout the document.  Each task counts its own documents first,
    so even a word that is everywhere moves once per task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                salt = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                found = Counter((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                for word, n in found.items():
                    h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), salt)
                    if h % slip_every == 0:
                        slip = h % len(word)
                        word = word[:slip] + word[slip + 1:]
                    if len(word) >= least_letters:
                        held[word] += n
                if len(held) > HELD_WORDS:
                    yield _counted(held)
                    held.clear()
        yield _counted(held)

    partial = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _counted(held: Counter) -> pa.RecordBatch:
    words = pa.array([w.decode("latin-1") for w in held], pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], ["word", "n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Per word with near words: ``word, n_near, near`` (``n`` and ``word`` of the most frequent one).

    ``vocabulary`` has unique ``word`` and ``n``.  Halves that very many words share
    are compared in blocks of bounded size, each pair of words in one block.
    """
    # A word meets words of its own length and one letter longer (it is the shorter one), or one letter shorter.
    sides = [F.struct((F.length("word") - less).alias("short"), F.lit(first).alias("first")) for less in (0, 1) for first in (True, False)]
    met = vocabulary.select("word", "n", F.explode(F.array(*sides)).alias("side")).select("word", "n", "side.*").where("short > 0")
    half = F.when(F.col("first"), F.expr("left(word, int(short / 2))")).otherwise(F.expr("right(word, short - int(short / 2))"))
    dealt = met.withColumn("half", F.xxhash64("short", "first", half))
    # Short halves are packed into groups of about a block; halves of very long words keep to themselves.
    sizes = dealt.where(F.col("short") <= LONG_WORD).groupBy("short").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("groups"))
    packed = dealt.join(F.broadcast(sizes), "short", "left").withColumn("group", F.coalesce(F.pmod("half", "groups"), "half"))
    key = ["short", "first", "group"]
    full = packed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK_WORDS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    paired = (
        packed.join(full, key).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*key, "word", "n", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    found = paired.groupBy(*key, "low", "high").applyInArrow(_near_in_block, "word string, n_near long, n long, near string")
    best = F.min(F.struct((-F.col("n")).alias("minus"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.minus")).alias("n"), F.col("best.word").alias("word")).alias("near"))


def _near_in_block(table: pa.Table) -> pa.Table:
    short, first, low, high = (table[c][0].as_py() for c in ("short", "first", "low", "high"))
    order = sorted(range(len(table)), key=lambda i: (-n[i], words[i])) if (
        (words := table["word"].to_pylist()) and (n := table["n"].to_pylist())) else []
    words, n = [words[i] for i in order], np.array([n[i] for i in order])
    own = table["own"].to_numpy()[order]
    index = PositionIndex(words)
    head = short // 2
    # Pairs inside a block are left to the group where both block numbers are the same.
    across = {b: index.pack(own != b) for b in (low, high)} if low != high else None
    lengths = np.array([len(w) for w in words])
    count, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for length in (short, short + 1):
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, max(1, len(rows) * index.width // 100_000)):
            if not len(part):
                continue
            near = index.one_letter_away([words[i] for i in part], short, head, first)
            if across:
                near &= np.stack([across[own[i]] for i in part])
            count[part] = np.bitwise_count(near).sum(axis=1)
            best[part] = index.first_in(near)
    some = np.flatnonzero(count)
    return pa.table({
        "word": pa.array([words[i] for i in some], pa.string()), "n_near": count[some],
        "n": n[best[some]], "near": pa.array([words[best[i]] for i in some], pa.string()),
    })


class PositionIndex:
    """Bitsets over a list of words: which words have a given letter at a given position."""

    def __init__(self, words: list[str]):
        self.size, self.width = len(words), -(-len(words) // 64)
        self.places: dict[tuple[int, str], int] = {}
        at, bit = [], []
        for i, word in enumerate(words):
            for position, letter in enumerate(word):
                at.append(self.places.setdefault((position, letter), len(self.places) + 1))
                bit.append(i)
        self.bits = np.zeros((len(self.places) + 1, self.width), np.uint64)  # row 0: no word has the letter there
        bit = np.array(bit, np.int64)
        np.bitwise_or.at(self.bits, (np.array(at, np.int64), bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64))
        lengths = np.array([len(w) for w in words])
        self.of_length = {int(k): self.pack(lengths == k) for k in np.unique(lengths)}

    def pack(self, mask: np.ndarray) -> np.ndarray:
        """The bitset of the words that ``mask`` marks."""
        padded = np.zeros(self.width * 64, bool)
        padded[:self.size] = mask
        return np.packbits(padded, bitorder="little").view(np.uint64)

    def letter(self, queries: list[str], query_position: int, position: int) -> np.ndarray:
        """Per query, the words that have its letter at ``query_position`` at ``position``."""
        return self.bits[[self.places.get((position, q[query_position]), 0) for q in queries]]

    def one_letter_away(self, queries: list[str], short: int, head: int, spared_first: bool) -> np.ndarray:
        """Per query, the words one letter away where the shorter of both has ``short`` letters.

        Queries have equal lengths.  Only pairs that agree on the first ``head``
        letters count if ``spared_first``, else only pairs that differ there.
        """
        length = len(queries[0])
        exact = np.full((len(queries), self.width), ~np.uint64(0))
        replaced, added, missing = (np.zeros_like(exact) for _ in range(3))
        agree = exact
        for j in range(length):
            same = self.letter(queries, j, j)
            added = (added | exact) & self.letter(queries, j, j + 1)  # the word has one more letter before this one
            missing = (missing & self.letter(queries, j, j - 1)) | exact  # the word may lack this one
            replaced = (replaced & same) | (exact & ~same)
            exact = exact & same
            if j + 1 == head:
                agree = exact
        none = np.zeros(self.width, np.uint64)
        if length == short:
            near = (replaced & self.of_length.get(length, none)) | ((added | exact) & self.of_length.get(length + 1, none))
        else:
            near = missing & self.of_length.get(length - 1, none)
        return near & agree if spared_first else near & ~agree

    @staticmethod
    def first_in(sets: np.ndarray) -> np.ndarray:
        """Per bitset, the first word in it (0 for an empty one)."""
        word = (sets != 0).argmax(axis=1)
        value = sets[np.arange(len(sets)), word]
        lowest = value & (~value + np.uint64(1))
        return word * 64 + np.bitwise_count(lowest - np.uint64(1)) * (value != 0)


def spelling_forms(docs: DataFrame) -> DataFrame:
    """Per word of the corpus: ``word, form, root, n, n_near, form_n``.

    ``form`` is the near word with the most occurrences (of equal ones the smallest by
    code points) if it has at least twice as many as the word, else null.  ``root``
    is the end of the chain of forms, the word itself if it has none.  Null and
    empty texts have no words, repeated rows count each time, and a null id counts as an empty one.
    """
    vocabulary = staged(word_counts(docs), "vocabulary")
    near = near_words(vocabulary)
    has_form = F.col("near.n") >= 2 * F.col("n")
    forms = staged(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("near.word")).alias("form"), F.when(has_form, F.col("near.n")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of the words with a form.

    Every step doubles how far a word looks ahead.  A form has at least twice the
    occurrences of its word, so chains are short and never close.
    """
    ahead = staged(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ahead
