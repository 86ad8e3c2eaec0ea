"""Which tokens of one tokenizer stand for the same bytes as which tokens of another.

Every text is tokenised in full by both. Where tokens of both end at the same byte and the next ones of both start
with a space, the text is cut into short windows, nearly always words. A window's alignment depends on its token
ids alone, so each pair of id tuples is aligned once per process and then remembered.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm.packed import dealt, planes, unpacked
from moneytrail.llm.tables import written
from moneytrail.llm.tokens import packer
from moneytrail.llm.words import mixed

#: Texts aligned at once: by number, and by bytes.
TEXTS_AT_ONCE, BYTES_AT_ONCE = 2048, 1 << 22
#: Windows and words that a process remembers.
REMEMBERED = 200_000
#: Pairs of ids whose counts are sent to every executor, 17 bytes each; more are joined by shuffle.
MOST_SENT_PAIRS = 4_000_000
#: Pairs that a task adds up before it sends them.
HELD_PAIRS = 1 << 22
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


def byte_level_tokens(tokenizer_path: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer, whose entries write each byte as one printable character."""
    from tokenizers import Tokenizer

    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab()
    found = [b""] * (max(vocabulary.values()) + 1)
    for entry, i in vocabulary.items():
        found[i] = bytes(byte[c] for c in entry) if all(c in byte for c in entry) else entry.encode()
    return found


class PieceIds:
    """Ids of texts by a sentence-piece model. No piece crosses from a word to a space, so words are encoded once and remembered."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(x[3:-1], 16)]) if self.model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.by_word = not any("▁" in x.lstrip("▁") for x in pieces)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x, "<u4").tobytes() for x in self.model.encode(texts, num_threads=1)]

    def pack(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [x.split(" ") if self.by_word and "▁" not in x and "  " not in x and x == x.strip(" ") else None for x in texts]
        if len(self.words) > REMEMBERED:
            self.words = {}
        new = list({w for words in split if words for w in words} - self.words.keys())
        self.words.update(zip(new, self.encode(new), strict=True))
        whole = iter(self.encode([x for x, words in zip(texts, split, strict=True) if not words]))
        return [b"".join(map(self.words.__getitem__, words)) if words else next(whole) for words in split]


class Aligner:
    """Aligns texts' token ids in windows and remembers every window. ``a`` and ``b`` are the bytes of each id."""

    def __init__(self, a: list[bytes], b: list[bytes]):
        self.a, self.b = a, b
        self.sizes = [np.array([len(x) for x in tokens], np.int64) for tokens in (a, b)]
        self.signs = [f"{i}{x}" for i in range(max(len(a), len(b))) for x in (",", "|", ";", "")]
        self.spaced = [np.array([x.startswith(b" ") for x in tokens]) for tokens in (a, b)]
        self.windows: dict[tuple[bytes, bytes], tuple[bytes, str, int, np.ndarray]] = {}

    def align(self, a: list[np.ndarray], b: list[np.ndarray]) -> Iterator[tuple[bytes, str, int, np.ndarray]]:
        """Each window's bytes (none if the tokens' bytes differ), its groups as text, their number, and its linked pairs of ids.

        Windows are laid end to end and aligned together.
        """
        stops = [np.cumsum([len(x) for x in side]) for side in (a, b)]
        sides = [np.concatenate(a), np.concatenate(b)]
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, sides, strict=True)]
        texts = [b"".join(map(tokens.__getitem__, ids.tolist())) for tokens, ids in zip((self.a, self.b), sides, strict=True)]
        shared, ia, ib = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        # Every id is written with the sign that follows it: those of A up to the bar, then those of B.
        after = [np.zeros(len(x), np.int64) for x in sides]
        after[0][ia], after[1][ib] = 1, 2
        after[1][stops[1] - 1] = 3
        before = [np.searchsorted(shared, x) for x in ends]
        places = np.arange(len(sides[0])) + np.append(0, ib + 1)[before[0]], np.arange(len(sides[1])) + (ia + 1)[before[1]]
        written = np.empty(len(sides[0]) + len(sides[1]), np.int64)
        for ids, sign, place in zip(sides, after, places, strict=True):
            written[place] = ids * 4 + sign
        written = list(map(self.signs.__getitem__, written.tolist()))
        every = np.union1d(*ends)
        pairs = sides[0][np.searchsorted(ends[0], every)].astype(np.int64) * len(self.b) + sides[1][np.searchsorted(ends[1], every)]
        cuts = ends[0][stops[0] - 1]
        bounds = [np.append(0, x).tolist() for x in (cuts, stops[0] + stops[1], np.searchsorted(shared, cuts) + 1, np.searchsorted(every, cuts) + 1)]
        for (t0, t1), (w0, w1), (g0, g1), (p0, p1) in zip(*map(pairwise, bounds), strict=True):
            text = texts[0][t0:t1]
            yield (text, "".join(written[w0:w1]), g1 - g0, pairs[p0:p1]) if text == texts[1][t0:t1] else (b"", "", 0, pairs[:0])

    def aligned(self, texts: list[bytes], a: list[np.ndarray], b: list[np.ndarray]) -> Iterator[tuple[int, str, int, np.ndarray, np.ndarray]]:
        """For each text the number of groups, their checksum, the number of links, and its distinct pairs with how often each is linked.

        All bytes of a text's tokens must add up to its length on both sides.
        """
        sides, ends = [np.concatenate(x) for x in (a, b)], []
        for ids, size in zip(sides, self.sizes, strict=True):
            ends.append(np.cumsum(size[ids]))
        _, ia, ib = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        close = np.append(self.spaced[0][sides[0][ia[:-1] + 1]] & self.spaced[1][sides[1][ib[:-1] + 1]], True)
        stops = [i[close] + 1 for i in (ia, ib)]
        starts = [np.insert(x[:-1], 0, 0) for x in stops]
        prints = np.zeros(len(stops[0]), np.uint64)
        for k, (ids, first, stop) in enumerate(zip(sides, starts, stops, strict=True)):
            place = np.arange(len(ids)) - np.repeat(first, stop - first)
            prints = mixed(prints + np.add.reduceat(mixed((place.astype(np.uint64) << np.uint64(32 + k)) + ids.astype(np.uint64) + np.uint64(1)), first))
        _, some, of = np.unique(prints, return_index=True, return_inverse=True)
        if len(self.windows) > REMEMBERED:
            self.windows = {}
        spans = list(zip(*(x[some].tolist() for x in (starts[0], stops[0], starts[1], stops[1])), strict=True))
        keys = [(sides[0][a0:a1].tobytes(), sides[1][b0:b1].tobytes()) for a0, a1, b0, b1 in spans]
        new = [i for i, key in enumerate(keys) if key not in self.windows]
        if new:
            windows = ([sides[k][spans[i][2 * k] : spans[i][2 * k + 1]] for i in new] for k in (0, 1))
            self.windows.update(zip((keys[i] for i in new), self.align(*windows), strict=True))
        found = [self.windows[key] for key in keys]
        n_groups, n_links = (np.array(x, np.int64)[of] for x in ([x[2] for x in found], [len(x[3]) for x in found]))
        links, first = np.concatenate([x[3] for x in found]), np.cumsum([0, *[len(x[3]) for x in found[:-1]]])
        step = np.arange(int(n_links.sum())) - np.repeat(np.cumsum(n_links) - n_links, n_links)
        links = links[np.repeat(first[of], n_links) + step]
        bounds = np.append(0, np.searchsorted(ends[0][stops[0] - 1], np.cumsum([len(x) for x in texts]), "right"))
        text_bytes, groups, of = [x[0] for x in found], [x[1] for x in found], of.tolist()
        after = np.append(0, np.cumsum(n_links))
        for text, low, high in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b"".join([text_bytes[i] for i in of[low:high]]) != text:
                yield 0, "", 0, links[:0], links[:0]
                continue
            own = hashlib.sha256(";".join([groups[i] for i in of[low:high]]).encode()).hexdigest()
            pairs, times = np.unique(links[after[low] : after[high]], return_counts=True)
            yield int(n_groups[low:high].sum()), own, int(after[high] - after[low]), pairs, times


def _some(texts: list[str | None]) -> Iterator[slice]:
    """Slices of texts that are worked on at once."""
    first = size = 0
    for i, x in enumerate(texts):
        if i > first and (i - first == TEXTS_AT_ONCE or size + len(x or "") > BYTES_AT_ONCE):
            yield slice(first, i)
            first, size = i, 0
        size += len(x or "")
    if texts:
        yield slice(first, len(texts))


def align_texts(documents: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Align every text's tokens by a byte-level tokenizer (A) and a sentence-piece model (B), both with a space in front.

    Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups`` (stretches between bytes where tokens of both end), ``n_links``
    (pairs of tokens that share bytes), ``groups`` (a checksum of the groups' ids) and packed ``pairs`` of ids with ``times``.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from_pieces = PieceIds(pieces_path)
        first, aligner = packer(byte_level_path), Aligner(byte_level_tokens(byte_level_path), from_pieces.tokens)
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for part in _some(texts):
                some = [x or "" for x in texts[part]]
                spaced = [f" {x}".encode() for x in some]
                a = [np.frombuffer(x, "<u4") for x in first.pack(f" {x}" for x in some)]
                b = [np.frombuffer(x, "<u4") for x in from_pieces.pack(some)]
                whole = [i for i, x in enumerate(spaced) if len(x) > 1 and all(int(size[y[i]].sum()) == len(x) for size, y in zip(aligner.sizes, (a, b), strict=True))]
                rows = [(0, 0, 0, 0, "", b"", b"")] * len(some)
                if whole:
                    for i, (n_groups, own, n_links, pairs, times) in zip(whole, aligner.aligned(*([x[i] for i in whole] for x in (spaced, a, b))), strict=True):
                        if n_links:
                            rows[i] = len(a[i]), len(b[i]), n_groups, n_links, own, planes(pairs), planes(times.astype(np.int32))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((ids[part], *columns), (*[pa.int64()] * 5, pa.string(), pa.binary(), pa.binary()), strict=True)], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, ALIGNED)


def _held(rows: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct pairs of many documents at once, and how many documents have each."""
    held, n = [], 0
    for batch in rows:
        held.append(unpacked(batch["pairs"], np.int64))
        n += len(held[-1])
        if n >= HELD_PAIRS:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, n = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def count_pairs(aligned: DataFrame, n_b: int, parts: int = 64) -> DataFrame:
    """``pair, n, best``: how many documents link each pair of ids, and whether no other pair of its A id has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, n in _held(batches):
            yield dealt(0, parts, mixed((pairs // n_b).view(np.uint64)), {"pairs": pairs, "n": n.astype(np.int64)})

    def add(rows: pa.Table) -> pa.Table:
        pairs, n = unpacked(rows["pairs"], np.int64), unpacked(rows["n"], np.int64)
        order = np.argsort(pairs)
        pairs = pairs[order]
        new = np.flatnonzero(np.insert(pairs[1:] != pairs[:-1], 0, True))
        pairs, n = pairs[new], np.add.reduceat(n[order], new)
        a = np.insert(np.diff(pairs // n_b) != 0, 0, True)
        most = np.maximum.reduceat(n, np.flatnonzero(a))[np.cumsum(a) - 1]
        return pa.table({"pair": pairs, "n": n, "best": n == most})

    rows = aligned.select("pairs").mapInArrow(count, "kind int, part int, pairs binary, n binary")
    return rows.groupBy("part").applyInArrow(add, "pair long, n long, best boolean")


def with_pair_counts(aligned: DataFrame, counts: DataFrame, most_sent: int = MOST_SENT_PAIRS) -> DataFrame:
    """Add ``n_best``, the links whose pair is its A id's most frequent one, and ``count_sum``, the sum of all links' counts."""
    names = [c for c in aligned.columns if c not in ("pairs", "times", "row")]
    if counts.limit(most_sent + 1).count() > most_sent:

        def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, pairs, times in zip(batch["row"].to_pylist(), batch["pairs"], batch["times"], strict=True):
                    pairs = unpacked([pairs], np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([i] * len(pairs), pa.int64()), pa.array(pairs), pa.array(unpacked([times], np.int32).astype(np.int64))], ["row", "pair", "times"])

        found = aligned.select("row", "pairs", "times").mapInArrow(links, "row long, pair long, times long").join(counts, "pair")
        sums = found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
        return aligned.join(sums, "row", "left").select(*names, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])
    table = counts.toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast((table["pair"].to_numpy(np.int64), table["n"].to_numpy(np.int64), table["best"].to_numpy(bool)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            pairs, times = unpacked(batch["pairs"], np.int64), unpacked(batch["times"], np.int32).astype(np.int64)
            at = np.searchsorted(known, pairs)
            ends = np.cumsum([len(x.as_py()) // 8 for x in batch["pairs"]])
            sums = [np.diff(np.append(0, np.cumsum(x))[ends], prepend=0) for x in (times * best[at], times * n[at])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *map(pa.array, sums)], [*names, "n_best", "count_sum"])

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in names]
    return aligned.drop("row").mapInArrow(look_up, ", ".join([*kept, "n_best long", "count_sum long"]))


def align_documents(documents: DataFrame, byte_level_path: str, pieces_path: str, most_sent: int = MOST_SENT_PAIRS) -> DataFrame:
    """Alignment figures of every document, with how common its links are in all documents.

    Reads ``doc_id`` and ``text``; other columns are left aside, each row gives one. Texts that are null, empty, or not
    what the tokens of either side spell have zeros and no checksum. Repeated rows count as documents of their own.
    """
    from sentencepiece import SentencePieceProcessor

    aligned = written(align_texts(documents, byte_level_path, pieces_path).withColumn("row", F.monotonically_increasing_id()), "aligned-texts", "zstd")
    n_b = SentencePieceProcessor(model_file=pieces_path).get_piece_size()
    counts = written(count_pairs(aligned, n_b), "pair-counts")
    return with_pair_counts(aligned, counts, most_sent)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment between the two tokenizers of the folder that ``TOKENIZER_DIR`` names."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), *paths)
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
