"""Mined phrases equal a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from moneytrail.llm import collocations


def mined_plainly(rows, least, most):
    count, n = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            count.update((lang or "und", *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {p: a for p, a in count.items() if a >= least and len(p) > 2}
    held = Counter()
    for (lang, *words), f in often.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                held[lang, *words[i : i + k]] = max(held[lang, *words[i : i + k]], f)
    out = {}
    for (lang, *words), a in often.items():
        if 100 * held[lang, *words] < 80 * a:
            sides = [(count[lang, *words[:k]], count[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(sides))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, x, y, n[lang], -s) for lang, found in out.items() for i, (s, a, p, x, y) in enumerate(sorted(found)[:most])}


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: random words with set phrases, odd spacing, copies and very long repeats."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Über", "É", "naïve", "it's", "\x00"]
    fixed = ["New  York City", "of the\tpeople by the people", "state of the art", "x y x y"]
    rows = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randrange(120))]
        rows.append((rng.choice(["en", "de", None]), "".join(x + rng.choice([" "] * 8 + [", ", ".", "\n", "  "]) for x in parts)))
    return rows + rows[:40] * 3 + [("en", "a " * 3000), ("fr", None), ("fr", ""), (None, "...,\n"), ("und", "of the people " * 40)]


@pytest.mark.parametrize(("least", "most", "chunk_words"), [(30, 2000, 64), (5, 50, 4)])
def test_equals_a_plain_count(spark, texts, monkeypatch, least, most, chunk_words):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk_words)
    table = spark.createDataFrame([(*x, 1) for x in texts], "lang string, text string, size int").repartition(3)
    found = collocations.mine_phrases(table, least, most)
    want = mined_plainly(texts, least, most)
    assert want and {tuple(r) for r in found.collect()} == want


def test_no_texts(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
