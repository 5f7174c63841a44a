"""Similarity joins and components against brute-force versions, on texts and vectors made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyline.llm import groups
from tallyline.llm.cap_filters import similar_vectors
from tallyline.llm.groups import components
from tallyline.llm.jaccard_join import fewest_agreements, one_per_group, similar_documents

DOC = "doc_id long, text string, lang string, source string, n_chars long, id long, weight string"


def _classes(pairs, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(500 + i, 501 + i) for i in range(40)] + [(7, 1000 + i) for i in range(300)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "id long, root long")).collect()}
    ids = {x for e in edges for x in e}
    assert {i: found.get(i, i) for i in ids} == _classes(edges, ids)


def _shingles(text):
    words = (text or "").split(" ") if text else []
    n = min(5, len(words))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()


@pytest.fixture
def texts():
    rng = random.Random(5)
    out = []
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(120)]
        out.append(" ".join(base))
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(120)] = "changed"
            out.append(" ".join(copy))
    long = [f"w{rng.randrange(3000)}" for _ in range(40_000)]  # takes the room of several texts
    out += [" ".join([*long, *["more"] * k]) for k in range(3)]
    return [*out, out[0], out[0], "two words", "two words", "", None, None, "lone"]


@pytest.mark.parametrize("block_rows", [256, 3])
def test_text_links_match_brute_force(spark, texts, monkeypatch, block_rows):
    monkeypatch.setattr(groups.block_links, "__defaults__", (block_rows,))
    rows = [(i, t, None, None, None, 9, "clash") for i, t in enumerate(texts)] + [(None, texts[0], None, None, None, 9, "clash")]
    found = {r.doc_id: r for r in similar_documents(spark.createDataFrame(rows, DOC)).collect()}
    sets = [_shingles(t) for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8]
    assert found.pop(None).class_id is None
    assert {i: r.class_id for i, r in found.items()} == _classes(pairs, range(len(texts)))
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in p for p in pairs) for i in range(len(texts))}


def test_one_document_of_each_group_stays(spark, texts):
    rows = [(i, t, None, None, None, 9, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[-1], (None, "no id", None, None, None, 1, "x")], DOC)
    found = {r.doc_id: r.class_id for r in similar_documents(docs).collect()}
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({c for c in found.values() if c is not None})
    assert kept.where("doc_id is null").count() == 1


def test_pruning_asks_for_more_agreement_as_evidence_grows():
    fewest = fewest_agreements(0.8)
    assert list(fewest) == sorted(fewest) and 0 < fewest[-1] < 64


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows, k = [], 0
    for label in (0, 1):
        for _ in range(15):
            base = rng.standard_normal(16)
            for _ in range(6):
                rows.append((k, [float(x) for x in base + rng.standard_normal(16) * rng.uniform(0, 0.25)], label))
                k += 1
    rows += [(k, rows[0][1], 0), (k + 1, rows[0][1], 1), (k + 2, rows[0][1], None)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15]]
    rows += [(k + 3 + i, v, 0) for i, v in enumerate(odd)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, id string")
    found = {r.vec_id: r for r in similar_vectors(frame).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[: k + 2]}
    label = {i: l for i, _, l in rows}
    pairs = [(a, b) for a in unit for b in unit if a > b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    assert len(pairs) > 20
    assert {i: r.component_id for i, r in found.items()} == _classes(pairs, found)
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in p for p in pairs) for i in found}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
