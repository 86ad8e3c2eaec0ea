"""Sequences hold whole pieces without gaps, in as few sequences as can be proved for small cases."""

import random
import zlib
from collections import defaultdict

import numpy as np

from moneytrail.llm import packing
from moneytrail.llm.tokens import TokenPacker


def fewest(lengths, capacity):
    """The least number of sequences, by trying every choice."""
    best = len(lengths)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            left = list(rooms)
            left.remove(room)
            go(i + 1, [*left, room - lengths[i]])
        go(i + 1, [*rooms, capacity - lengths[i]])

    go(0, [])
    return best


def test_reduction_never_costs_a_sequence():
    rng = random.Random(5)
    for _ in range(150):
        lengths = sorted((rng.randint(1, 12) for _ in range(rng.randint(1, 8))), reverse=True)
        counts = np.bincount(lengths, minlength=13)
        fixed = packing.fix_dominating(counts)
        rest = [x for x in range(13) for _ in range(counts[x])]
        assert sum(n for n, _ in fixed) + fewest(sorted(rest, reverse=True), 12) == fewest(lengths, 12)
        patterns = fixed + packing.best_fit(counts)
        assert sorted(x for n, p in patterns for x in p * n) == sorted(lengths)
        assert all(sum(p) <= 12 for _, p in patterns)


def test_packed_pieces(odd_documents, tokenizer_path):
    rows = packing.pack_documents(odd_documents, tokenizer_path, capacity=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    encoder = TokenPacker(tokenizer_path)
    for text_row in odd_documents.collect():
        if text_row.doc_id in (None, 3):
            continue
        ids = encoder.encode([text_row.text or ""])[0] + bytes(4)
        own = sorted(documents[text_row.doc_id], key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) // 4 and all(r.length == 64 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)]) for r in own)
    assert packing.pack_documents(odd_documents.limit(0), tokenizer_path).count() == 0
