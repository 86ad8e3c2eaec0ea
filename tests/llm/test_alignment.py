"""Aligned tokens equal a comparison of all pairs of tokens by their bytes."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moneytrail.llm import alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    at, out = 0, []
    for x in tokens:
        out.append((at, at + len(x)))
        at += len(x)
    return out


def aligned_plainly(texts, paths):
    a_model, b_model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    a_bytes = alignment.byte_level_tokens(paths[0])
    rows, documents = [], Counter()
    for text in texts:
        a, b = a_model.encode(f" {text or ''}", add_special_tokens=False).ids, b_model.encode(text or "")
        left = [a_bytes[i] for i in a]
        right = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_model.id_to_piece(i)) for i in b)]
        if not text or not b"".join(left) == b"".join(right) == f" {text}".encode():
            rows.append((0, 0, "", []))
            continue
        x, y = spans(left), spans(right)
        links = [(a[i], b[j]) for i, (p, q) in enumerate(x) for j, (r, s) in enumerate(y) if p < s and r < q]
        cuts = sorted({q for _, q in x} & {s for _, s in y})
        groups = ";".join(",".join(str(i) for i, (p, q) in zip(a, x) if low <= p and q <= high) + "|" + ",".join(str(i) for i, (p, q) in zip(b, y) if low <= p and q <= high) for low, high in zip([0, *cuts], cuts))
        rows.append((len(a), len(b), hashlib.sha256(groups.encode()).hexdigest(), links))
        documents.update(set(links))
    best = Counter()
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    groups = [(n_a, n_b, len(x), sum(documents[p] == best[p[0]] for p in x), sum(documents[p] for p in x), own) for n_a, n_b, own, x in rows]
    return dict(enumerate(groups))


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: words, numbers, signs, spaces of all kinds and strings that look like special tokens."""
    rng = random.Random(6)
    parts = ["the", "unhappiness", "It's", "12345", "東京タワー", "naïve", "<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", "é", "ﬁn", "a\tb", "x\n\ny", "", "", "🙂", "\x00", "...", " ", "ÿ"]
    return [None, "", " ", "  ", "▁a", "a ▁", " lead", "trail ", "word " * 500] + [" ".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(150)]


@pytest.mark.parametrize("most_sent", [10**6, 10])
def test_equals_all_pairs_of_tokens(spark, texts, paths, most_sent):
    table = spark.createDataFrame([(i, x, -1) for i, x in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    found = alignment.align_documents(table, *paths, most_sent=most_sent).collect()
    want = aligned_plainly(texts, paths)
    assert sum(x[0] > 0 for x in want.values()) > 100
    assert {r.doc_id: (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) for r in found} == want
    assert all(r.n_groups == r.n_a + r.n_b - r.n_links for r in found)


def test_no_texts(spark, paths):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
