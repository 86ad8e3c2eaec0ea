"""Toxicity scores: exact neighbours, held-out accuracy and odd rows."""

import random

import numpy as np

from moneytrail.llm import toxicity


def test_nearest_examples_match_brute_force(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_EXAMPLES", 8)
    monkeypatch.setattr(toxicity, "NEIGHBOURS", 5)
    rng = np.random.default_rng(0)
    vectors = []
    for _ in range(200):
        at = np.unique(rng.integers(0, 30, 4))
        vectors.append((at, toxicity.unit_vector(at, rng.integers(1, 5, len(at)), np.ones(30))))
    index = toxicity.ExampleIndex(np.arange(30), np.ones(30), list(range(200)), rng.integers(0, 2, 200), vectors)
    dense = np.zeros((200, 30))
    for i, (at, weights) in enumerate(vectors):
        dense[i, at] = weights
    for at, weights in vectors[:50]:
        query = np.zeros(30)
        query[at] = weights
        assert np.allclose(index.nearest(at, weights)[1], np.sort(dense @ query)[::-1][:5])


def test_all_examples_set_the_curve():
    rng = np.random.default_rng(2)
    labels = np.repeat([0, 1], [3100, 400])
    vectors = []
    for toxic in labels:
        at = np.unique(rng.integers(8 * toxic, 12 + 8 * toxic, 3))
        vectors.append((at, toxicity.unit_vector(at, np.ones(len(at)), np.ones(20))))
    index = toxicity.ExampleIndex(np.arange(20), np.ones(20), list(range(3500)), labels, vectors)
    curves = []
    for step in (1, -1):
        index.calibrate(list(enumerate(vectors))[::step])
        curves.append((index.slope, index.shift))
    assert np.allclose(*curves)


def test_held_out_texts(spark, odd_documents):
    rng = random.Random(1)
    bad, words = ["vile", "awful", "nasty"], [f"w{i}" for i in range(500)]  # made up for the test
    rows = []
    for i in range(600):
        text = rng.choices(words, k=40) + (rng.choices(bad, k=3) if i % 5 == 0 else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.learn_toxicity(table.drop("toxic"), table.where("doc_id < 400").select("doc_id", "toxic"))
    found = toxicity.with_toxicity(table, index).collect()
    assert all((r.toxicity.score >= 0.7) == bool(r.toxic) for r in found)
    assert all(set(r.toxicity.neighbours) <= set(range(0, 400, 5)) for r in found)
    odd = toxicity.with_toxicity(odd_documents, index).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.toxicity.score < 0.1 for r in odd)
    assert toxicity.with_toxicity(table.limit(0), index).count() == 0


def test_nothing_to_learn_from(odd_documents):
    none = odd_documents.selectExpr("doc_id", "cast(null as int) toxic")
    index = toxicity.learn_toxicity(odd_documents, none)
    assert all(0 <= r.toxicity.score < 0.7 for r in toxicity.with_toxicity(odd_documents, index).collect())
