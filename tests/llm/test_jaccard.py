"""Near-copy groups against comparing all pairs."""

import random

import numpy as np
import pytest

from moneytrail.llm import jaccard


def brute_force(texts, percent=80):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    line = " ".join(rng.choices(words, k=12))
    texts = {}
    for base in range(12):
        text = rng.choices(words, k=rng.choice([3, 6, 25, 60, 120]))
        for _ in range(rng.choice([1, 3, 9])):
            text = list(text) if rng.random() < 0.5 else text
            if len(text) > 5:
                text[rng.randrange(len(text))] = rng.choice(words)
            texts[len(texts)] = " ".join(text) + (f" {line}" if base % 2 else "")
    texts |= {len(texts) + i: t for i, t in enumerate([None, "", " ", "One two", "one TWO", "one  two\n", line, line])}
    table = spark.createDataFrame([(i, t, 0, "clash") for i, t in texts.items()], "doc_id long, text string, n int, root string")
    assert set(map(tuple, jaccard.similar_documents(table.repartition(3)).collect())) == brute_force(texts)


def test_odd_and_empty_tables(spark, odd_documents):
    assert jaccard.similar_documents(odd_documents).count() == odd_documents.count()
    assert jaccard.similar_documents(odd_documents.limit(0)).count() == 0


def test_sketches_never_rule_out_alike_sets():
    rng = np.random.default_rng(5)
    ruled_out = 0
    for n in (1, 5, 63, 64, 200, 3000):
        for gone in (0, 0.05, 0.1, 0.2, 0.9):
            x = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
            y = np.unique(np.concatenate([x[int(gone * n) :], rng.integers(0, 1 << 63, int(gone * n / 2), dtype=np.uint64)]))
            alike = jaccard.are_alike(jaccard.packed(x), jaccard.packed(y), 80)
            possible = jaccard.may_be_alike(jaccard.sketch(x), jaccard.sketch(y), 80)
            assert possible or not alike
            ruled_out += not possible
    assert ruled_out >= 5
