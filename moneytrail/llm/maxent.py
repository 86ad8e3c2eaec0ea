"""Language-model scores by a hashed maximum-entropy model with a class-factored softmax.

A word's probability is that of its class times those of ever smaller classes and of the word itself
within them, each given hashed features of the words before it: the last word, the last two, and the one
before the last. All words seen often enough to learn from form classes of equal numbers, whose number
and depth follow from the vocabulary; the rest share one class, in which counts decide. Every task fits the
weights to its part of the corpus by gradient steps, and the weights are averaged by how often each
was used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm.tables import written
from moneytrail.llm.words import mixed, word_numbers

#: A word seen so often has weights for its context, and so have the most frequent words of a small corpus.
LEAST_SEEN, LEAST_WORDS = 50, 1 << 10
#: Parts that a class is divided into, at most.
MOST_BRANCHES = 64
#: Rows of hashed features in each softmax: as many as frequent words, within these bounds. The upper one keeps a softmax
#: under 34 MB however large the vocabulary; more words then share rows.
FEATURE_ROWS, MOST_FEATURE_ROWS = 1 << 14, 1 << 17
#: Rows of weights sent at once, and tasks whose weights are merged in one step.
SENT_ROWS, MERGED_TASKS = 1 << 11, 64
#: Words with at least 1/KNOWN_WORDS of all tokens are looked up in memory, as are those with context weights.
KNOWN_WORDS = 1 << 19
BATCH_TOKENS = 1 << 12
RATE = 0.3
END = np.uint64(1)


def feature_row(values: np.ndarray, kind: int, rows: int) -> np.ndarray:
    return (mixed(values + np.uint64(kind)) % np.uint64(rows)).astype(np.int32)


class SparseSoftmax:
    """Scores of ``outputs`` choices as sums of the weights of a few active features."""

    def __init__(self, rows: int, outputs: int):
        self.weights = np.zeros((rows, outputs), np.float32)

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        """Each choice's score, below the highest one's."""
        scores = self.weights.take(features[0], 0)
        for f in features[1:]:
            scores += self.weights.take(f, 0)
        scores -= scores.max(1, keepdims=True)
        return scores

    def log_chances(self, features: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
        """Natural log probability of the ``chosen`` output of each row."""
        scores = self.scores(features)
        own = scores[np.arange(len(chosen)), chosen]
        return own - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32))

    def start_learning(self) -> None:
        self.squares = np.full(self.weights.shape, 1e-3, np.float32)
        self.used = np.zeros(len(self.weights))

    def learn(self, features: list[np.ndarray], wanted: np.ndarray) -> None:
        """One gradient step over a batch, each weight at its own rate."""
        if not len(wanted):
            return
        slope = self.scores(features)
        np.exp(slope, out=slope)
        slope /= (slope @ np.ones(slope.shape[1], np.float32))[:, None]
        slope[np.arange(len(wanted)), wanted] -= 1
        rows = np.concatenate(features).astype(np.uint16 if len(self.weights) <= 1 << 16 else np.int32)
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        times = np.diff(np.append(first, len(rows)))
        own, at = rows[first], order % len(wanted)
        total = slope.take(at[first], 0)
        more = np.flatnonzero(times > 1)  # most features occur once in a batch
        inside = np.repeat(times > 1, times)
        if len(more):
            total[more] = np.add.reduceat(slope.take(at[inside], 0), np.cumsum(times[more]) - times[more], axis=0)
        squares = self.squares.take(own, 0)
        squares += total * total
        self.squares[own] = squares
        total *= RATE
        total /= np.sqrt(squares, out=squares)
        self.weights[own] -= total
        self.used[own] += times


class FactoredModel:
    """Softmax layers over a list of frequent words, most frequent first; each layer divides the classes of the one before.

    Starts from the words' own shares, given their counts and that of all other tokens.
    """

    def __init__(self, frequent: np.ndarray, counts: np.ndarray, others: int):
        self.order = np.argsort(frequent)
        self.frequent = frequent[self.order]
        n, depth = max(1, len(frequent)), 2
        while MOST_BRANCHES**depth < n:
            depth += 1
        self.branches = next(x for x in range(1, MOST_BRANCHES + 1) if x**depth >= n)
        self.rows = min(MOST_FEATURE_ROWS, max(FEATURE_ROWS, 1 << (n - 1).bit_length()))
        self.places = self.branches**depth
        own = np.zeros(self.places)
        own[: len(counts)] = counts
        own += 1e-3
        self.layers = []
        for i in range(depth):
            mass = own.reshape(self.branches**i, self.branches, -1).sum(2)
            if not i:
                mass = np.append(mass, [[others + 1]], axis=1)
            layer = SparseSoftmax(self.rows + len(mass), mass.shape[1])
            layer.weights[self.rows :] = np.log(mass / mass.sum(1, keepdims=True))
            self.layers.append(layer)

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's place among the frequent words, or one past the last."""
        if not len(self.frequent):
            return np.full(len(tokens), self.places)
        at = np.minimum(np.searchsorted(self.frequent, tokens), len(self.frequent) - 1)
        return np.where(self.frequent[at] == tokens, self.order[at], self.places)

    def choices(self, tokens: np.ndarray, new: np.ndarray) -> Iterator[tuple[SparseSoftmax, np.ndarray, list[np.ndarray], np.ndarray]]:
        """For each layer, the tokens that it divides, their features and the part each is in; ``new`` marks first tokens of texts."""
        last = np.where(new, 0, np.concatenate([[0], tokens[:-1]]).astype(np.uint64))
        second = np.where(new, 0, np.concatenate([[0], last[:-1]]).astype(np.uint64))
        ranks, size = self.ranks(tokens), self.places // self.branches
        hashed = [feature_row(last, 1, self.rows), feature_row(last * np.uint64(3) + second, 2, self.rows), feature_row(second, 3, self.rows)]
        yield self.layers[0], np.arange(len(tokens)), [np.full(len(tokens), self.rows, np.int32), *hashed], ranks // size
        known = np.flatnonzero(ranks < self.places)
        ranks, last, second = ranks[known], last[known], second[known]
        for i, layer in enumerate(self.layers[1:]):
            size //= self.branches
            own, part = np.divmod(ranks // size, self.branches)
            of = own.astype(np.uint64) << np.uint64(8)
            yield layer, known, [(self.rows + own).astype(np.int32), feature_row(last + of, 4 + 2 * i, self.rows), feature_row(second + of, 5 + 2 * i, self.rows)], part

    def learn(self, tokens: np.ndarray, new: np.ndarray) -> None:
        for layer, _, features, part in self.choices(tokens, new):
            layer.learn(features, part)

    def log_chances(self, tokens: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each token, for rare words that of their class; and which are frequent."""
        out = np.zeros(len(tokens))
        for layer, at, features, part in self.choices(tokens, new):
            out[at] += layer.log_chances(features, part)
        return out, self.ranks(tokens) < self.places


def token_batches(texts: pa.Array, most: int = BATCH_TOKENS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of whole texts, each closed by ``END``, and the places of their first tokens."""
    held, size = [], 0
    for words in word_numbers(texts):
        held += [words, np.array([END])]
        size += len(words) + 1
        if size >= most:
            yield np.concatenate(held), np.cumsum([0] + [len(x) + 1 for x in held[:-2:2]])
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.cumsum([0] + [len(x) + 1 for x in held[:-2:2]])


def pieces(tokens: np.ndarray, first: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Bounded runs of a batch, with marks of first tokens; a very long text is worked through in several."""
    new = np.zeros(len(tokens), bool)
    new[first] = True
    for i in range(0, len(tokens), 2 * BATCH_TOKENS):
        yield slice(i, i + 2 * BATCH_TOKENS), new[i : i + 2 * BATCH_TOKENS]


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for x, _ in token_batches(batch["text"])]
            words, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return written(texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def train(texts: DataFrame, frequent: np.ndarray, counts: np.ndarray, others: int) -> FactoredModel:
    """Fit the model to all texts: gradient steps in every task, then a weighted mean, in two levels beyond ``MERGED_TASKS`` tasks."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FactoredModel(frequent, counts, others)
        for layer in model.layers:
            layer.start_learning()
        for batch in batches:
            for tokens, first in token_batches(batch["text"]):
                for part, new in pieces(tokens, first):
                    model.learn(tokens[part], new)
        task = TaskContext.get().partitionId() % MERGED_TASKS
        for i, layer in enumerate(model.layers):
            for at in range(0, len(layer.weights), SENT_ROWS):
                used = np.flatnonzero(layer.used[at : at + SENT_ROWS])
                if len(used):
                    times = layer.used[at + used][:, None]
                    total = np.hstack([layer.weights[at + used] * times, times]).astype(np.float32)
                    yield pa.RecordBatch.from_pylist([{"layer": i, "at": at, "task": task, "used": used.astype(np.uint16).tobytes(), "total": total.tobytes()}], sent)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int, int], np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                used = np.frombuffer(row["used"], np.uint16)
                total = np.frombuffer(row["total"], np.float32).reshape(len(used), -1)
                key = row["layer"], row["at"], row["task"]
                if key not in totals:
                    totals[key] = np.zeros((SENT_ROWS, total.shape[1]), np.float32)
                totals[key][used] += total
        for (i, at, task), total in totals.items():
            used = np.flatnonzero(total[:, -1])
            yield pa.RecordBatch.from_pylist([{"layer": i, "at": at, "task": task, "used": used.astype(np.uint16).tobytes(), "total": total[used].tobytes()}], sent)

    sent = pa.schema([("layer", pa.int32()), ("at", pa.int32()), ("task", pa.int32()), ("used", pa.binary()), ("total", pa.binary())])
    kind = "layer int, at int, task int, used binary, total binary"
    parts = texts.select("text").mapInArrow(fit, kind)
    if texts.rdd.getNumPartitions() > MERGED_TASKS:
        parts = parts.repartition("layer", "at", "task").mapInArrow(add, kind)
    rows = parts.withColumn("task", F.lit(0)).repartition("layer", "at").mapInArrow(add, kind).collect()
    model = FactoredModel(frequent, counts, others)
    for r in rows:  # as many as the model has blocks
        weights = model.layers[r.layer].weights
        total = np.frombuffer(r.total, np.float32).reshape(-1, weights.shape[1] + 1)
        weights[r["at"] + np.frombuffer(r.used, np.uint16).astype(np.int64)] = total[:, :-1] / total[:, -1:]
    return model


def score_texts(documents: DataFrame, learn_from: str = "not held_out") -> DataFrame:
    """Log10 probabilities of every text under word counts and under the model, both learnt from the rows that ``learn_from`` picks.

    ``documents`` has ``doc_id, text, held_out``. Adds ``n_tokens`` (words and one end), ``n_known`` (seen
    in learning), ``train_tokens``, ``base_score`` (counts with one added, for one unseen word too) and
    ``score``. Null texts are empty. With nothing to learn from, all tokens are unseen and equal.
    """
    texts = documents.where(learn_from)
    counts = count_words(texts)
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    least = min(LEAST_SEEN, sums.n / KNOWN_WORDS)
    known = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words, times = known["word"].to_numpy(np.int64).view(np.uint64), known["n"].to_numpy(np.int64)
    head = max(LEAST_WORDS, int(np.count_nonzero(times >= LEAST_SEEN)))
    order = np.argsort(words)
    shared = documents.sparkSession.sparkContext.broadcast((train(texts, words[:head], times[:head], sums.n - int(times[:head].sum())), words[order], np.log10(times + 1.0)[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, logs = shared.value
        for batch in batches:
            columns, rare = [[] for _ in range(5)], []
            for tokens, first in token_batches(batch["text"]):
                at = np.minimum(np.searchsorted(words, tokens), max(0, len(words) - 1))
                seen = words[at] == tokens if len(words) else np.zeros(len(tokens), bool)
                log = np.where(seen, logs[at], 0) if len(words) else np.zeros(len(tokens))
                found = [model.log_chances(tokens[part], new) for part, new in pieces(tokens, first)]
                chance, frequent = (np.concatenate(x) for x in zip(*found, strict=True))
                sizes = np.diff(np.append(first, len(tokens)))
                for column, values in zip(columns, (seen, log, chance / math.log(10) + np.where(frequent, 0, log), ~frequent), strict=False):
                    column.append(np.add.reduceat(values.astype(float), first))
                columns[4].append(sizes)
                unseen = np.where(seen, 0, 1)
                cuts = np.cumsum(np.add.reduceat(unseen, first))[:-1]
                rare += [x.view(np.int64) for x in np.split(tokens[~seen], cuts)]
            n_known, log, own, others, sizes = (np.concatenate(x) for x in columns)
            arrays = [pa.array(n_known.astype(np.int64)), pa.array(log), pa.array(own), pa.array(others.astype(np.int64)), pa.array(sizes), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], *arrays], ["doc_id", "held_out", "n_known", "log", "own", "others", "n_tokens", "rare"])

    kind = "doc_id long, held_out boolean, n_known long, log double, own double, others long, n_tokens long, rare array<long>"
    rows = written(documents.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(score, kind).withColumn("row", F.monotonically_increasing_id()), "word-scores")
    seldom = counts.where(F.col("n") < least)
    more = rows.select("row", F.explode("rare").alias("word")).join(seldom, "word").groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("found"))
    all_words = math.log10(sums.n + sums.words + 1)
    other_words = math.log10(sums.n - int(times[:head].sum()) + sums.words - len(times[:head]) + 1)
    more_log = F.coalesce("more", F.lit(0.0))
    return rows.join(more, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(sums.n).cast("long").alias("train_tokens"),
        (F.col("log") + more_log - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("own") + more_log - F.col("others") * other_words).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learnt from six of seven folds by document id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", held_out.alias("held_out")))
