"""Classifiers on held-out texts, and the rules and n-gram model against plain versions.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm.learning import held_out
from tallyline.llm import perplexity
from tallyline.llm.perplexity import BITS, KneserNey, corpus_model, ngrams_of, rule_counts, rule_verdicts
from tallyline.llm.quality_model import quality_scores
from tallyline.llm.toxicity import toxicity_scores, without_toxic


def _prose(rng, n=80):
    return " ".join(rng.choice(["der", "stone", "river", "walk", "green", "of", "and", "lamp", "quiet", "hill"]) + rng.choice(["", "s", "ed"]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(600):
        toxic, good = i % 6 == 0, i % 5 != 0
        text = _prose(rng)
        if toxic:
            text = text.replace(" and ", " grumblo ", 1) + " grumblo" + rng.choice(["!", "s", "x."])  # an invented insult
        if not good:
            text = " ".join(w + "###" for w in text.split())
        docs.append((i, text, "en"))
        if i % 2 == 0 or i % 3 == 0:
            labels.append((i, int(good), int(toxic)))
    docs += [(None, "no id", "en"), (1000, None, None), (1001, "", None), (1002, "x" * 200_000, "en"), (0, docs[0][1], "en")]
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string"),
            spark.createDataFrame([*labels, (None, 1, 1), (5000, None, None)], "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("score, label, least", [(toxicity_scores, "toxic", 0.95), (quality_scores, "quality", 0.95)])
def test_held_out_accuracy(labelled, score, label, least):
    docs, labels = labelled
    result = score(docs, labels)
    assert result.count() == docs.count()
    rows = result.where("doc_id < 1000").collect()
    assert all(0 <= r.score <= 1 for r in result.collect())
    truth = (lambda i: i % 6 == 0) if label == "toxic" else (lambda i: i % 5 != 0)
    tested = [r for r in rows if r.held_out]
    assert len(tested) > 50 and sum(r.predicted == truth(r.doc_id) for r in tested) >= least * len(tested)


def test_held_out_fold_is_by_checksum(spark):
    from zlib import crc32

    rows = spark.range(50).select("id", held_out(F.col("id")).alias("h")).collect()
    assert all(r.h == (crc32(str(r.id).encode()) % 5 == 0) for r in rows)


def test_models_without_anything_to_learn_from(spark, labelled):
    docs, labels = labelled
    for score in (toxicity_scores, quality_scores):
        assert score(docs, labels.limit(0)).count() == docs.count()
        assert score(docs.limit(0), labels).count() == 0


def test_toxic_documents_go_and_clean_ones_stay(labelled):
    docs, labels = labelled
    toxic_text = docs.where("doc_id = 6").first().text
    docs = docs.union(docs.sparkSession.createDataFrame([(None, toxic_text, "en"), (7, toxic_text, "en")], docs.schema))
    kept = without_toxic(docs, labels)
    assert toxic_text not in {r.text for r in kept.collect()}  # whatever id it comes under
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and None in ids
    clean = {i for i in range(600) if i % 6}
    assert len(clean & ids) >= 0.99 * len(clean) and len({i for i in range(0, 600, 6)} & ids) <= 5


def _plain_counts(text):
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_a_plain_version():
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b", " ", " ", "\n", "\t", "é", "#", "|"]) for _ in range(rng.randrange(60)))
        assert rule_counts(text) == _plain_counts(text)
    assert rule_counts("a b c") == (2, 4, 0, 0, 0)  # a no-break space is part of a word


def test_model_is_a_distribution_over_symbols():
    grams, counts = np.unique(np.concatenate([ngrams_of(_prose(random.Random(k))) for k in range(20)]), return_counts=True)
    model = KneserNey(grams, counts)
    for context in (int(grams[5]) >> BITS, 0, 123_456):
        total = np.exp(model.log_probability((context << BITS) + np.arange(1 << BITS, dtype=np.int64))).sum()
        assert abs(total - 1) < 1e-6


def test_junk_is_rejected_and_clean_texts_are_kept(spark):
    rng = random.Random(4)
    rows = [(i, _prose(rng), "en") for i in range(300)]
    junk = " ".join("".join(rng.choice("qzxjkv@9/;") for _ in range(6)) for _ in range(80))
    rows += [(900, junk, "en"), (901, "few words", "en"), (902, None, None), (903, "", "en"), (904, "same old words " * 40, "en"), (None, _prose(rng), None)]
    result = {r.doc_id: r for r in rule_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(result) == len(rows)
    assert sum(result[i].kept for i in range(300) if not result[i].base_failed) >= 0.99 * sum(not result[i].base_failed for i in range(300))
    assert not result[900].base_failed and not result[900].kept
    assert all(result[i].base_failed and not result[i].kept for i in (901, 902, 903, 904))
    assert rule_verdicts(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_text_that_is_too_predictable_is_rejected(spark):
    rng = random.Random(5)  # made-up words
    parts = ["ka", "lo", "mi", "ren", "sto", "ul", "ve", "tan", "or", "bi", "shu", "ed"]
    words = sorted({"".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(300)})
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(60, 300))), "en") for i in range(300)]
    grams, counts = np.unique(np.concatenate([ngrams_of(t) for _, t, _ in rows]), return_counts=True)
    model = KneserNey(grams, counts)
    stock = sorted(words, key=lambda w: -model.log_probability(ngrams_of(" ".join([w] * 5)).astype(np.int64)).mean())[:100]
    rows.append((900, " ".join(rng.choice(stock) for _ in range(800)), "en"))
    result = {r.doc_id: r for r in rule_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert sum(result[i].kept for i in range(300)) >= 297
    assert result[900].log_perplexity < np.median([result[i].log_perplexity for i in range(300)])
    assert not result[900].base_failed and not result[900].kept


def test_letters_of_every_script_are_told_apart(spark):
    rng = random.Random(6)  # made-up words in Cyrillic letters
    parts = ["ка", "ло", "ми", "рен", "сто", "ул", "ве", "тан", "ор", "би", "шу", "ед"]
    words = sorted({"".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(300)})
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(60, 300))), "ru") for i in range(300)]
    other_letters = "".join(c if c == " " else chr(ord(c) + 160) for c in rows[0][1])
    rows.append((900, other_letters, "ru"))
    result = {r.doc_id: r for r in rule_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert sum(result[i].kept for i in range(300)) >= 297
    assert result[900].log_perplexity > result[0].log_perplexity + 0.1
    assert not result[900].base_failed and not result[900].kept


@pytest.mark.parametrize("frequent", [0, 40, 1 << 20])
def test_perplexity_matches_a_model_in_memory(spark, monkeypatch, frequent):
    monkeypatch.setattr(perplexity, "FREQUENT", frequent)
    rng = random.Random(7)  # made-up texts of letters, an ideogram, a private character and an emoji
    texts = ["".join(rng.choice("aab  Bé7\n漢\uf8ff😀") for _ in range(rng.randint(1, 200))) for _ in range(60)]
    rows = [(i % 50, t) for i, t in enumerate(texts)] + [(90, ""), (91, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    grams, counts = np.unique(np.concatenate([ngrams_of(t) for t in texts]), return_counts=True)
    model = KneserNey(grams, counts)
    estimates = corpus_model(docs).orderBy("ngram").toArrow()
    assert estimates["ngram"].to_pylist() == grams.tolist() and estimates["n"].to_pylist() == counts.tolist()
    assert np.allclose(estimates["log"].to_numpy(), model.log_probability(grams))
    result = rule_verdicts(docs).collect()
    assert sorted(r.doc_id for r in result) == sorted(i for i, _ in rows)
    assert all(r.log_perplexity is None for r in result if r.doc_id >= 90)
    found = sorted((r.doc_id, r.log_perplexity) for r in result if r.doc_id < 90)
    assert np.allclose(found, sorted((i % 50, -model.log_probability(ngrams_of(t)).mean()) for i, t in enumerate(texts)))
