"""Scores against plain counting, proper probabilities, and a better fit on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moneytrail.llm import maxent


def test_probabilities_sum_to_one():
    words = np.arange(2, 52, dtype=np.uint64)
    model = maxent.FactoredModel(words, np.ones(50), 10)
    for layer in model.layers:
        layer.start_learning()
    rng = np.random.default_rng(0)
    for _ in range(20):
        model.learn(rng.choice(words, 200), np.zeros(200, bool))
    tokens = np.stack([np.full(50, 7, np.uint64), words], axis=1).ravel()
    new = np.tile([True, False], 50)
    chances, _ = model.log_chances(tokens, new)
    other, _ = model.log_chances(np.array([7, 10**6], np.uint64), np.array([True, False]))
    assert np.exp(chances[1::2]).sum() + np.exp(other[1]) == pytest.approx(1, abs=0.01)


def test_every_frequent_word_has_context():
    words = np.arange(2, 6002, dtype=np.uint64)
    model = maxent.FactoredModel(words, np.full(6000, 50), 10)
    for layer in model.layers:
        layer.start_learning()
    rng, new = np.random.default_rng(1), np.tile([True, False], 3000)
    for _ in range(50):
        model.learn(rng.permutation(words.reshape(-1, 2)).ravel(), new)
    chances, frequent = model.log_chances(words, new)
    assert frequent.all() and np.mean(chances[1::2] > math.log(20 / 6000)) > 0.95


def test_scores_against_counts(spark, monkeypatch):
    monkeypatch.setattr(maxent, "KNOWN_WORDS", 100)
    rng = random.Random(2)
    follows = {f"w{i}": [f"w{(i * 7 + j) % 40}" for j in range(3)] for i in range(40)}
    texts = {}
    for i in range(4000):
        words = [f"w{rng.randrange(40)}"]
        while len(words) < 40:
            words.append(rng.choice(follows[words[-1]]) if rng.random() < 0.9 else f"w{rng.randrange(40)}")
        texts[i] = " ".join([*words, f"Rare{i % 150}"])
    texts |= {4000: None, 4001: "", 4002: "UNSEEN w1"}
    table = spark.createDataFrame([(i, t, i % 5 == 2, 1) for i, t in texts.items()], "doc_id long, text string, held_out boolean, n int").coalesce(1)
    split = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, x in split.items() if i % 5 != 2 for w in x)
    total = sum(counts.values())
    found = {r.doc_id: r for r in maxent.score_texts(table).collect()}
    assert set(found) == set(texts)
    for i, words in split.items():
        r = found[i]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_odd_and_empty_tables(odd_documents):
    table = odd_documents.withColumn("held_out", F.lit(False))
    assert maxent.score_texts(table).count() == table.count()
    assert maxent.score_texts(table.withColumn("held_out", F.lit(True))).where("n_known = 0").count() == table.count()
    assert maxent.score_texts(table.limit(0)).count() == 0
