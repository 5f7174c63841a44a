"""Mixing and packing: targets, balance, capacities and exact coverage, on made-up texts."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tallyline.llm.mixing import mixed_documents, mixed_sizes, move_chances
from tallyline.llm.packing import _word_tokens, fill_patterns, packed_pieces

DOCS = "doc_id long, text string, source string, size int"


def _docs(spark):
    rng = random.Random(7)
    rows = []
    for source, n in (("a", 900), ("b", 300), ("c", 300), ("d", 40), (None, 100)):
        rows += [(len(rows) + k, "w " * rng.randrange(1, 400), source, -1) for k in range(n)]
    rows += [(5000, None, "a", -1), (5001, "", "e", -1), (None, "x y", "b", -1), (1, rows[1][1], "a", -1)]
    return spark.createDataFrame(rows, DOCS), rows


def _targets(sizes, weights=(5, 2, 1)):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_each_source_comes_near_its_target(spark):
    docs, rows = _docs(spark)
    result = mixed_sizes(docs).collect()
    assert len(result) == len(rows)
    source = {i: s for i, _, s, _ in rows}
    sizes = defaultdict(int)
    for _, text, s, _ in rows:
        sizes[s] += len((text or "").split())
    want, taken = _targets(sizes), defaultdict(int)
    for r in result:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s]) and r.taken in (0, r.size, 2 * r.size)
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= 400 for s in want)
    again = mixed_sizes(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, result))


def test_documents_are_repeated_as_decided(spark):
    docs, _ = _docs(spark)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    clashing = docs.selectExpr("*", "1 as _id", "2 as _times", "3 as row", "4 as words")
    assert mixed_documents(clashing).where("_id = 1 and _times = 2 and row = 3 and words = 4").count() == mixed.count()
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in mixed_sizes(docs).collect())
    assert mixed_sizes(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0


def test_moves_keep_both_totals():
    rng = np.random.default_rng(0)
    sizes, chances = rng.integers(1, 500, 200), rng.uniform(0.05, 0.95, 200)
    moved = move_chances(sizes, chances, rng, land=False)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert moved.sum() == pytest.approx(chances.sum()) and sizes @ moved == pytest.approx(sizes @ chances)
    assert set(move_chances(sizes, chances, rng, land=True)) <= {0.0, 1.0}


def test_patterns_respect_every_capacity():
    rng = random.Random(1)
    lengths = {rng.randrange(1, 100): rng.randrange(1, 500) for _ in range(60)}
    for capacity in ((100, 100, 10_000), (100, 3, 4_000)):
        packed = defaultdict(int)
        for times, picked in fill_patterns(lengths, capacity):
            one = len(picked) == 1
            assert sum(picked) <= capacity[0] and len(picked) <= capacity[1] and (one or sum(x * x for x in picked) <= capacity[2])
            for length in picked:
                packed[length] += times
        assert packed == lengths


def test_packing_covers_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["Tree,", "don't", "É", "x.", "12:3", "running", "İ."]) for _ in range(rng.randrange(1, 900))) for _ in range(60)]
    texts += [None, "", "word " * 5000, "a b 　c"]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate([*texts, texts[0]])], DOCS).repartition(4)
    rows = packed_pieces(docs, path, with_ids=True).collect()
    encode = Tokenizer.from_file(path).encode
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) <= 2048 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, own in pieces.items():
        ids = [x for _, _, part in sorted(own) for x in part]
        assert ids == [*encode((texts + texts[:1])[i] or "", add_special_tokens=False).ids, 0]
        assert all(start == 2048 * piece for piece, start, _ in own)
    assert len(pieces) == len(texts) + 1
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 2048 + 1
    assert packed_pieces(docs.limit(0), path).count() == 0


def test_new_words_get_the_tokenizers_ids_in_less_time():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode

    def plain(word):
        return np.array(encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    rng = random.Random(3)
    # Words made up for the test: letters that change when lower-cased or composed, marks, added tokens.
    odd = ["J\u030c", "j\u030c", "\u0130X", "\u017fs", "\u212a", "ΟΔΟΣ", "ǅ", "e\u0301t", "x\u0338", "x>\u0338", "it's", "'s", "IT'S", "dogs'", "x_", "½a", "a<|endoftext|>", "<|endoftext|>", "|>", "각", "ŉx"]
    odd += ["".join(rng.choice("aZéÉßñŒ'.|>$-1ΣжI\u0130\u0301语") for _ in range(rng.randrange(1, 9))) for _ in range(5000)]
    tokens = _word_tokens(path)
    assert [w for w in odd if tokens[w.encode()] != plain(w)] == []

    words = ["".join(rng.choice("etaonrishdlué") for _ in range(9)) + rng.choice(["", ",", "&&&"]) for _ in range(30_000)]
    seconds = []
    for one in (lambda w: tokens[w.encode()], plain):
        start = time.process_time()
        for word in words:
            one(word)
        seconds.append(time.process_time() - start)
    assert seconds[0] < 0.75 * seconds[1]


def test_one_large_document_does_not_move_a_small_source(spark):
    rng = random.Random(9)
    rows = [(k, "w " * (9_000 if k == 0 else rng.randrange(1, 400)), source, -1) for source in "ab" for k in range(60)]
    docs = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], DOCS)
    taken, target = defaultdict(int), {}
    for i, r in enumerate(sorted(mixed_sizes(docs).collect(), key=lambda r: r.doc_id)):
        taken[rows[i][2]] += r.taken
        target[rows[i][2]] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.001 * target[s] for s in target)
