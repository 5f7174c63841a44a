"""Ranked search against scoring every document, and how much of the lists it reads."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tallyline.llm import ranked_search


def plain_terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs, items, kept=10):
    """Score every document for every item."""
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item, text in items.items():
        scores = []
        for doc_id, held in counts:
            score = 0
            for term in plain_terms(text):
                if held[term]:
                    df = sum(term in c for _, c in counts)
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    m = 100 - 75 + 75 * held.total() * n_docs // length
                    score += w * (1000000000 * held[term] // (1000 * held[term] + 8 * m))
            if score > 0:
                scores.append((-score, ranked_search.NO_ID if doc_id is None else doc_id))
        out += [(item, rank, None if d == ranked_search.NO_ID else d, -s) for rank, (s, d) in enumerate(sorted(scores)[:kept], 1)]
    return sorted(out, key=str)


def made_up_texts(rng, n):
    words = ["the", "The", "a1", "é", "日本", "x_y", "o'c"] + [f"w{i}" for i in range(80)]
    return [" ".join(rng.choices(words, [1 / (1 + i) for i in range(len(words))], k=rng.randint(1, 60))) for _ in range(n)]


def test_ranks_match_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 7)
    rng = random.Random(3)
    docs = [(i, t) for i, t in enumerate(made_up_texts(rng, 300))]
    docs += [(1000 - i, docs[0][1]) for i in range(15)] + [(7, docs[7][1]), (None, docs[0][1]), (2000, None), (2001, ""), (2002, "w3 " * 20_000)]
    texts = dict(enumerate(made_up_texts(rng, 15))) | {50: docs[0][1], 51: "", 52: None, 53: "nowhere", 54: "the the THE", 55: "w1 w2"}
    items = [(i, t, 0) for i, t in texts.items()] + [(50, texts[50], 1)]
    items[-2] = (55, "w1", 0)
    items.append((55, "w2", 0))
    corpus = spark.createDataFrame([(*d, 9) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string, doc_id int")
    got = [tuple(r) for r in ranked_search.best_documents(corpus, asked).collect()]
    assert sorted(got, key=str) == plain_ranking(docs, texts)
    assert ranked_search.best_documents(corpus, asked.where("false")).count() == 0
    assert ranked_search.best_documents(corpus.where("false"), asked).count() == 0


def test_shards_and_carried_documents_change_nothing(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_STEP", 2)
    rng = np.random.default_rng(4)
    rows = [{"doc_id": int(i), "length": 30, "terms": (t := sorted(rng.choice(6, rng.integers(1, 6), False).tolist())),
             "times": rng.integers(1, 4, len(t)).tolist()} for i in rng.permutation(400)]
    schema = pa.schema([("doc_id", pa.int64()), ("length", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])
    weights, query = np.array([5, 100, 700, 0, 40, 300]), [(0, 1), (1, 2), (2, 1), (3, 1), (5, 1)]

    def search(parts):
        best = (np.empty(0, np.int64), np.empty(0, np.int64))
        for part in parts:
            best = ranked_search.ImpactLists(pa.Table.from_pylist(part, schema), weights, 400, 12_000).best(query, 10, *best)
        return [b.tolist() for b in best]

    whole = search([rows])
    assert whole == search([rows[:150], rows[150:160], rows[160:]]) and len(whole[0]) == 10
    monkeypatch.setattr(ranked_search, "FIRST_STEP", 1000)  # reads every list to its end
    assert whole == search([rows])
