"""Word numbers tell words apart as splitting on ASCII white space does."""

import random

import numpy as np
import pyarrow as pa

from moneytrail.llm import words


def check(texts):
    split = [(x or "").encode().lower().split() for x in texts]
    found = list(words.word_numbers(pa.array(texts, pa.string())))
    assert [len(x) for x in found] == [len(x) for x in split]
    number = {}
    for numbers, own in zip(found, split, strict=True):
        for n, w in zip(numbers.tolist(), own, strict=True):
            assert number.setdefault(w, n) == n
    assert len(set(number.values())) == len(number)


def test_words_match_byte_split(monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcABÉé  \t\n\v\f\r  ") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    check([None, "", " ", "a", *texts, "x" * 300 + " y", None])
    monkeypatch.setattr(words, "WINDOW", 50)
    check([*texts, "x" * 300 + " y " + "x" * 299, " ".join(texts)])


def test_sliced_arrays():
    texts = pa.array(["a b", "c", None, "d e f"]).slice(1)
    assert [len(x) for x in words.word_numbers(texts)] == [1, 0, 3]


def test_leading_bytes():
    a, b = words.word_numbers(pa.array(["running", "runner"]), leading=4)
    assert a == b


def test_shingles():
    five = np.arange(1, 8, dtype=np.uint64)
    assert len(words.shingle_numbers(five, 5)) == 3
    assert len(words.shingle_numbers(five[:2], 5)) == 1
    assert len(words.shingle_numbers(five[:0], 5)) == 0
    assert words.shingle_numbers(five[:2], 5)[0] != words.shingle_numbers(five[:1], 5)[0]
