"""Near words, forms and roots against comparing all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from tallyline.llm import spelling


def plain_counts(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % spelling.SLIP_EVERY == 0:
                at = h % len(run)
                run = run[:at] + run[at + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_forms(counts):
    form, out = {}, {}
    near = {w: sorted((-counts[v], v) for v in counts if one_apart(w, v)) for w in counts}
    for w, found in near.items():
        form[w] = found[0][1] if found and -found[0][0] >= 2 * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return out


def made_up_documents():
    rng = random.Random(5)
    words = ["".join(rng.choice("abéÀ×") for _ in range(rng.randint(4, 8))) for _ in range(250)]
    words += ["x" * 70 + "y", "x" * 71 + "y", "z" + "x" * 70, "q" * 5000, "q" * 5001, "Straße", "strase", "ÿÿÿÿÿ", "ÿÿÿÿÿÿ"]
    rows = [(n, " ".join(rng.choices(words, [1 / (1 + i % 40) for i in range(len(words))], k=200)) + "İstanbul 日本 a-b") for n in range(60)]
    rows += [(1000 + n, " ".join(words[-9:])) for n in range(4)]
    rows += [(2000 + n, "wording " * 40 + "wordin " * 12 + "vordin " * 5) for n in range(3)]
    return rows + [(61, None), (62, ""), (None, "Abéba ABÉBA abéba"), (3, rows[3][1]), (3, rows[3][1])]


@pytest.mark.parametrize("block", [4096, 16])
def test_forms_match_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, n string").repartition(3)
    counts = plain_counts(rows)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(docs).collect()}
    assert len(got) > 100 and got["vordin"][:2] == ("wordin", "wording")
    assert got == plain_forms(counts)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b c")], "doc_id long, text string")
    assert spelling.spelling_forms(docs).count() == 0
    assert spelling.spelling_forms(docs.where("false")).count() == 0
