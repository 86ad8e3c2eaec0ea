"""Token ids survive the round trip through planes and files."""

import tempfile
import zlib

import numpy as np
import pytest

from moneytrail.llm import planes
from moneytrail.llm.tokens import TokenPacker


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [0, 1, 7, 70, 200])
def test_planes_round_trip(monkeypatch, bits, n):
    monkeypatch.setattr(planes, "BLOCK_IDS", 64)
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint64).astype("<u4")
    assert (planes.expand(*planes.compress(ids, bits), n) == ids).all()


def test_stored_documents(spark, odd_documents, tokenizer_path):
    path = tempfile.mkdtemp(prefix="token-ids-") + "/ids"
    planes.write_token_ids(odd_documents.where("doc_id is null or doc_id != 3"), path, tokenizer_path)
    found = sorted(planes.read_token_digests(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *sorted(r.doc_id for r in found[1:])]
    texts, start, encoder = {r.doc_id: r.text for r in odd_documents.collect()}, 0, TokenPacker(tokenizer_path)
    for r in found:
        ids = encoder.encode([texts[r.doc_id] or ""])[0] + bytes(4)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens


def test_empty_table(spark, odd_documents, tokenizer_path):
    path = tempfile.mkdtemp(prefix="token-ids-") + "/ids"
    planes.write_token_ids(odd_documents.limit(0), path, tokenizer_path)
    assert planes.read_token_digests(spark, path).count() == 0
