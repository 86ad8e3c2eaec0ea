"""Phrases whose words keep company, mined with exact counts from a prefix-free parse of the texts.

Wherever three words in a row have a hash that the parse looks for, a chunk of text starts and the one before it
ends with the same three words. Copies and repeated lines are cut alike, so the distinct chunks with their
frequencies are a dictionary smaller than the texts. Phrases are counted inside distinct chunks only, times the
chunk's frequency; one that lies in the three words that two chunks share belongs to the later chunk.

Most phrases are rare. Hashes with counts rule them out first: words and pairs, then longer phrases made of frequent
pairs. Only the others are counted by their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm.packed import SLOT_BITS, SlotSet, dealt, unpacked
from moneytrail.llm.tables import written
from moneytrail.llm.words import mixed, shingle_numbers, word_numbers
from moneytrail.operators.ordering import top_ranked

LONGEST, SHARED_WORDS = 4, 3
#: Words of a chunk, on average.
CHUNK_WORDS = 64
LEAST_COUNT, MOST_PHRASES = 30, 2000
#: A phrase is part of a longer one if that has at least so many percent of its count.
PART_PERCENT = 80
#: Phrases that a task adds up before it sends them, and bytes of chunks for each part of the range of hashes.
HELD_PHRASES, PART_BYTES = 1 << 21, 1 << 24
#: Texts in lower case (A-Z); each sign that ends a piece of text becomes a word of its own.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
STOP = next(word_numbers(pa.array(["."])))[0]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, chunk, last, n_words = [], [], [], []
        texts = [b" ".join((x or "").encode().translate(PLAIN).replace(b".", b" . ").split()) + b" " for x in batch["text"].to_pylist()]
        for of, text, words in zip(batch["lang"].to_pylist(), texts, word_numbers(pa.array(texts, pa.large_binary())), strict=True):
            if len(words):
                ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1
                cuts = np.flatnonzero(shingle_numbers(words, SHARED_WORDS)[1:] % np.uint64(CHUNK_WORDS) == 0) + 1 if len(words) > SHARED_WORDS else np.empty(0, int)
                before = np.concatenate([[0], np.cumsum(words != STOP)])
                first, stop = np.insert(cuts, 0, 0), np.append(cuts, len(words))
                high = ends[np.minimum(stop + SHARED_WORDS, len(words)) - 1]
                low = np.insert(ends[cuts - 1], 0, 0)
                chunk += [text[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)]
                n_words += (before[stop] - before[first]).tolist()
                last += [False] * len(cuts) + [True]
                lang += [of] * len(first)
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(chunk, pa.binary()).cast(pa.string()), pa.array(last, pa.bool_()), pa.array(n_words, pa.int64())], ["lang", "chunk", "last", "n_words"])


def chunk_dictionary(documents: DataFrame) -> DataFrame:
    """The distinct chunks of each language, how often the texts have them, and how many words are theirs alone."""
    chunks = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(_chunks, "lang string, chunk string, last boolean, n_words long")
    return chunks.groupBy("lang", "chunk", "last", "n_words").agg(F.count(F.lit(1)).alias("times"))


class Phrases:
    """The words of a batch of chunks in one row, and the phrases that start in a chunk's own part."""

    def __init__(self, batch: pa.RecordBatch):
        chunks = batch["chunk"].cast(pa.large_string())
        words = list(word_numbers(chunks))
        sizes = np.array([len(x) for x in words], np.int64)
        self.words = np.concatenate(words)
        stops = np.cumsum(sizes)
        own = stops - np.where(np.array(batch["last"].to_pylist()), 0, SHARED_WORDS)
        at = np.arange(len(self.words))
        self.left = np.where(at < np.repeat(own, sizes), np.repeat(stops, sizes) - at, 0)
        self.ended = np.concatenate([[0], np.cumsum(self.words == STOP)])
        languages = batch["lang"].dictionary_encode()
        self.languages = languages.dictionary.to_pylist()
        self.language = np.repeat(languages.indices.to_numpy(), sizes)
        self.salt = np.array([crc32(x.encode()) for x in self.languages], np.uint64)[self.language]
        self.times = np.repeat(batch["times"].to_numpy(), sizes)
        self.chunks = chunks

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of so many words start, and their hashes."""
        n = len(self.words) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero((self.left[:n] >= size) & (self.ended[size:] == self.ended[:n]))
        return at, mixed(shingle_numbers(self.words, size)[at] + self.salt[at])

    def texts(self, at: np.ndarray, size: np.ndarray) -> list[bytes]:
        bounds = np.frombuffer(self.chunks.buffers()[1], np.int64)[self.chunks.offset : self.chunks.offset + len(self.chunks) + 1]
        data = memoryview(self.chunks.buffers()[2])[bounds[0] : bounds[-1]]
        ends = np.insert(np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1, 0, 0)
        return [bytes(data[a : b - 1]) for a, b in zip(ends[at].tolist(), ends[at + size].tolist(), strict=True)]


def _summed(hashes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, their sums and a row that has each."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    new = np.flatnonzero(np.insert(hashes[1:] != hashes[:-1], 0, True)[: len(hashes)])
    return hashes[new], np.add.reduceat(times[order], new) if len(new) else times[order], order[new]


def add_frequent(dictionary: DataFrame, parts: int, frequent: SlotSet, sizes: tuple[int, ...], least: int) -> None:
    """Add the hashes of phrases of these sizes that occur often enough; from three words on, only if all their pairs do."""
    shared = dictionary.sparkSession.sparkContext.broadcast(frequent.bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, n = SlotSet(shared.value), [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            phrases = Phrases(batch)
            if max(sizes) > 2:
                pairs = np.zeros(len(phrases.words) + LONGEST, bool)
                at, hashes = phrases.of(2)
                pairs[at[known.has(hashes)]] = True
                # A pair in the words that the next chunk owns isn't counted here, but may be part of a phrase that is.
                own = np.zeros(len(pairs), bool)
                own[at] = True
                pairs |= ~own
            for size in sizes:
                at, hashes = phrases.of(size)
                if size > 2:
                    keep = np.logical_and.reduce([pairs[at + i] for i in range(size - 1)])
                    at, hashes = at[keep], hashes[keep]
                held.append((hashes, phrases.times[at]))
                n += len(at)
            if n >= HELD_PHRASES:
                hashes, times, _ = _summed(*(np.concatenate(x) for x in zip(*held, strict=True)))
                yield dealt(0, parts, hashes, {"hash": hashes, "times": times})
                held, n = [], 0
        if held:
            hashes, times, _ = _summed(*(np.concatenate(x) for x in zip(*held, strict=True)))
            yield dealt(0, parts, hashes, {"hash": hashes, "times": times})

    def add(rows: pa.Table) -> pa.Table:
        hashes, times, _ = _summed(unpacked(rows["hash"], np.uint64), unpacked(rows["times"], np.int64))
        return pa.Table.from_batches([dealt(0, parts, hashes[times >= least], {"hash": hashes[times >= least]})])

    counted = dictionary.mapInArrow(count, "kind int, part int, hash binary, times binary")
    frequent.add(counted.groupBy("part").applyInArrow(add, "kind int, part int, hash binary"), parts, "hash")


def count_phrases(dictionary: DataFrame, frequent: SlotSet, least: int) -> DataFrame:
    """``lang, size, phrase, n``: exact counts of all phrases, one word included, that occur often enough."""
    shared = dictionary.sparkSession.sparkContext.broadcast(frequent.bits)
    names = ["lang", "size", "phrase", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SlotSet(shared.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            phrases = Phrases(batch)
            for size in range(1, LONGEST + 1):
                at, hashes = phrases.of(size)
                keep = known.has(hashes)
                at = at[keep]
                _, times, row = _summed(hashes[keep], phrases.times[at])
                at = at[row]
                lang = pa.DictionaryArray.from_arrays(pa.array(phrases.language[at], pa.int32()), pa.array(phrases.languages, pa.string())).cast(pa.string())
                texts = pa.array(phrases.texts(at, np.full(len(at), size)), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([lang, pa.array([size] * len(at), pa.int32()), texts, pa.array(times, pa.int64())], names)

    counted = dictionary.mapInArrow(count, "lang string, size int, phrase string, n long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _inside(lengths: Callable[[int], range]) -> F.Column:
    """The phrases of the given lengths inside each phrase, by its number of words."""
    words = F.split("phrase", " ")
    cases = [F.when(F.col("size") == n, F.array(*[F.array_join(F.slice(words, i + 1, k), " ") for k in lengths(n) for i in range(n - k + 1)])) for n in range(3, LONGEST + 1)]
    return F.explode(F.coalesce(*cases))


def rank_phrases(counts: DataFrame, totals: DataFrame, most: int = MOST_PHRASES) -> DataFrame:
    """Each language's first phrases by how much more often their words stand together than apart.

    A phrase is cut where its two sides are found apart most often: its score is the least
    ``2000000 * a / (l + r)``, rounded down, ``a, l, r`` being the counts of the phrase and of both sides. Phrases that
    mostly occur inside a longer one are left out.
    """
    wide = "decimal(20,0)"
    phrases = counts.where("size > 1")
    longer = counts.where("size > 2").select("lang", F.col("n").alias("longer"), _inside(lambda n: range(2, n)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    part = F.col("longer").cast(wide) * 100 >= F.col("n").cast(wide) * PART_PERCENT
    alone = phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(part, F.lit(False)))
    cut = alone.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    sides = cut.select("*", F.expr("substring_index(phrase, ' ', cut) as first"), F.expr("substring_index(phrase, ' ', cut - size) as rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        sides = sides.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)").alias("score")
    best = sides.select("*", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    rows = best.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    ranked = top_ranked(rows, most, F.struct(-F.col("score"), -F.col("a"), F.col("phrase")), "rank", ["lang"])
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(documents: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The first ``most`` phrases of two to four words of every language, among those found ``least`` times.

    Reads ``lang`` and ``text``; other columns are left aside. Null texts are empty and null languages ``und``. Repeated
    rows count each time. Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being all words of the language;
    no rows for an empty table.
    """
    dictionary = written(chunk_dictionary(documents), "phrase-chunks", "zstd")
    size = dictionary.agg(F.coalesce(F.sum(F.octet_length("chunk")), F.lit(0))).first()[0]
    parts, frequent = min(size // PART_BYTES + 1, 1 << SLOT_BITS - 3), SlotSet()
    add_frequent(dictionary, parts, frequent, (1, 2), least)
    add_frequent(dictionary, parts, frequent, (3, 4), least)
    counts = written(count_phrases(dictionary, frequent, least), "phrase-counts")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("n_words") * F.col("times")).alias("n"))
    return rank_phrases(counts, totals, most)


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2,000 phrases of every language in the documents."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
