"""Best-fit packing of documents into training sequences under several capacities.

A sequence has room for so many tokens, so many documents and so much attention
cost (squared lengths).  Sequences are filled one at a time: of the piece lengths
that still fit, the one goes in whose needs have the largest weighted dot product
with the room left.  What a piece needs depends on its length alone, so a filled
sequence is a pattern that repeats while pieces of its lengths last.  There are
never more patterns than lengths, however many documents there are, and Spark
deals the pieces of each length into the slots of the patterns.
"""

from __future__ import annotations

import functools
import os
import string
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.staging import staged
from tallyline.llm.words import WordCache, words_of

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
CLOSING_MARKS = string.punctuation
#: Weights of tokens, documents and attention cost in the dot product.
WEIGHTS = (1.0, 0.0, 0.5)


def _letter_forms(tokenizer) -> dict[str, str]:
    """What the model of ``tokenizer`` reads for each Latin letter, if it reads a word of them letter by letter."""

    def prepared(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    forms = {c: own[0] for c in map(chr, range(0x250)) if c.isalpha() and len(own := prepared(c)) == 1}
    whole = prepared("".join(forms)) == ["".join(forms.values())]
    added = any(forms.keys() >= set(token.content) for token in tokenizer.get_added_tokens_decoder().values())
    return forms if whole and not added else {}


@functools.cache
def _word_tokens(tokenizer: str) -> WordCache:
    """Token ids of words as bytes, kept for all tasks that a Python worker runs.

    Most new words are plain letters.  These go straight to the tokenizer's
    model, which takes a quarter of the time of preparing each word as a text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(tokenizer)
    forms = _letter_forms(loaded)
    letters, table = frozenset(forms), str.maketrans(forms)
    encode, split = loaded.encode, loaded.model.tokenize

    def make(word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(CLOSING_MARKS)
        if stem != text and stem.isalpha() and stem.lower().isalpha():  # letters and marks are never in one token
            return tokens[stem.encode()] + tokens[text[len(stem) :].encode()]
        ids = [token.id for token in split(text.translate(table))] if letters.issuperset(text) else encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    tokens = WordCache(make, 700_000)
    return tokens


def piece_table(docs: DataFrame, tokenizer: str, most_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Token pieces of every text: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``part``, ``nth``.

    ``tokenizer`` is the path of a ``tokenizers`` file that splits texts at white
    space and between letters and marks, so each word is encoded once and remembered.  Every document
    ends with token 0; only those longer than ``most_tokens`` are cut.  ``part``
    and ``nth`` number the pieces of each length within a task.  ``with_ids``
    adds the tokens themselves (``ids``).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _word_tokens(tokenizer)
        end, part, seen = np.array([END_OF_TEXT], "<u4").tobytes(), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, columns = [], ([], [], [], [], [])
            ids = []
            for row, text in enumerate(batch["text"]):
                tokens = b"".join(map(encoded.__getitem__, words_of(text.as_py()))) + end
                encoded.trim()
                for piece, at in enumerate(range(0, len(tokens), 4 * most_tokens)):
                    own = tokens[at : at + 4 * most_tokens]
                    length = len(own) // 4
                    rows.append(row)
                    for column, value in zip(columns, (piece, at // 4, length, zlib.crc32(own), seen[length]), strict=True):
                        column.append(value)
                    seen[length] += 1
                    if with_ids:
                        ids.append(np.frombuffer(own, "<u4").astype(np.int32))
            piece, start, length, crc, nth = columns
            made = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array([part] * len(rows), pa.int32()), pa.array(nth, pa.int64())]
            if with_ids:
                made.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.record_batch(made, ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", *["ids"] * with_ids])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


def fill_patterns(lengths: dict[int, int], capacity: tuple[float, float, float], weights: tuple[float, float, float] = WEIGHTS) -> list[tuple[int, list[int]]]:
    """How to fill sequences: ``(how many, lengths in order)`` per pattern.

    ``lengths`` counts the pieces of each length; ``capacity`` bounds tokens,
    documents and summed squared lengths of a sequence.  A piece that exceeds a
    capacity alone gets a sequence of its own.
    """
    size = np.array(sorted(lengths, reverse=True), np.float64)
    left = np.array([lengths[int(s)] for s in size], np.int64)
    room_for_all = np.array(capacity, np.float64)
    needs = np.column_stack([size, np.ones_like(size), size**2]) / room_for_all
    patterns = []
    while left.any():
        room, used = np.ones(3), np.zeros(len(size), np.int64)
        picked: list[int] = []
        while True:
            fits = (used < left) & (needs <= room + 1e-12).all(axis=1)
            if not picked and not fits.any():
                fits = left > 0
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, needs @ (np.array(weights) * np.maximum(room, 0)), -np.inf)))
            picked.append(best)
            used[best] += 1
            room = room - needs[best]
        times = int((left[used > 0] // used[used > 0]).min())
        left -= times * used
        patterns.append((times, [int(size[k]) for k in picked]))
    return patterns


def _slots(patterns: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """Per length, one row for each pattern that holds it: first rank, pieces per sequence, first sequence, offset."""
    slots, given, sequence = {}, Counter(), 0
    for times, picked in patterns:
        offset = 0
        for length, each in Counter(picked).items():
            slots.setdefault(length, []).append((given[length], each, sequence, offset))
            given[length] += times * each
            offset += each * length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def packed_pieces(docs: DataFrame, tokenizer: str, most_tokens: int = SEQUENCE_TOKENS, most_documents: int | None = None,
                  most_attention: float | None = None, weights: tuple[float, float, float] = WEIGHTS, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of the little-endian 32-bit ids),
    ``sequence_id`` and ``offset`` (gapless from 0), with ``ids`` on request.

    By default only tokens limit a sequence.  ``most_documents`` and
    ``most_attention`` (summed squared lengths) tighten it.  Null and empty
    texts are one piece holding the final token.  Repeated rows and null ids
    are packed like any other row.
    """
    pieces = staged(piece_table(docs, tokenizer, most_tokens, with_ids), "pieces")
    counts = staged(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row per length
    capacity = (most_tokens, most_documents or most_tokens, most_attention or float(most_tokens) ** 2)
    slots = _slots(fill_patterns(lengths, capacity, weights))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = staged(counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "piece-ranks")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch["length"].to_numpy()
            rank = batch["rank"].to_numpy()
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for own in np.unique(length):
                rows = np.flatnonzero(length == own)
                table = slots[int(own)]
                start, each, base, shift = table[np.searchsorted(table[:, 0], rank[rows], "right") - 1].T
                sequence[rows] = base + (rank[rows] - start) // each
                offset[rows] = shift + (rank[rows] - start) % each * own
            kept = batch.drop_columns(["rank"])
            yield pa.record_batch([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    ranked = pieces.join(first, ["length", "part"]).select(*columns, (F.col("first") + F.col("nth")).alias("rank"))
    schema = ", ".join(f"{n} {t}" for n, t in ranked.drop("rank").dtypes) + ", sequence_id long, offset long"
    return ranked.mapInArrow(place, schema)
