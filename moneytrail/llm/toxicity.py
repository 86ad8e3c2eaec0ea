"""Toxicity of texts by their nearest labelled examples.

Texts are compared by the exact TF-IDF cosine over terms that labelled toxic texts use markedly more
than others. An inverted index keeps, for every block of examples, the highest weight of each term;
blocks whose best possible cosine can't reach the k nearest found are passed over. The neighbours
vote by their cosine, a fitted curve turns votes into probabilities, and the neighbours are the
evidence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm.words import word_numbers
from moneytrail.session import checkpoint_root

#: The classifier learns from at most so many labelled texts, picked by hash; all of them also set the scores' curve.
MOST_EXAMPLES = 30_000
#: Terms kept, those that tell most about the label first, and how much they must tell (the G statistic).
MOST_TERMS, LEAST_G = 4096, 20.0
#: Beside whole words, terms are word beginnings of so many bytes, which inflected forms share.
BEGINNING = 4
NEIGHBOURS = 25
BLOCK_EXAMPLES = 256
PREDICT_FROM = 0.7


def term_numbers(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's terms, repeats included: its words and their beginnings."""
    for words, beginnings in zip(word_numbers(texts), word_numbers(texts, BEGINNING), strict=True):
        yield np.concatenate([words, ~beginnings]).view(np.int64)


def known_terms(terms: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the sorted ``known`` of a text's terms, and how often it has each."""
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    return np.unique(at[known[at] == terms], return_counts=True)


def unit_vector(at: np.ndarray, times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of the terms at ``at``, of length 1."""
    weights = (1 + np.log(times)) * idf[at]
    return weights / np.linalg.norm(weights) if len(at) else weights


class ExampleIndex:
    """Labelled examples that hold known terms, in blocks with the highest weight of each term."""

    def __init__(self, known: np.ndarray, idf: np.ndarray, ids: list, labels: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]]):
        self.known, self.idf = known, idf
        order = sorted((i for i, v in enumerate(vectors) if len(v[0])), key=lambda i: int(vectors[i][0][vectors[i][1].argmax()]))
        self.ids, self.labels = [ids[i] for i in order], labels[order].astype(float)
        own = [vectors[i] for i in order]
        sizes, empty = [len(x) for x, _ in own], np.zeros(0)
        terms, weights = (np.concatenate([empty, *(v[i] for v in own)]) for i in (0, 1))
        by_term, example = np.argsort(terms, kind="stable"), np.repeat(np.arange(len(own)), sizes)
        self.example, self.weights = example[by_term], weights[by_term]
        self.start = np.searchsorted(terms[by_term], np.arange(len(known) + 1))
        self.block = self.example // BLOCK_EXAMPLES
        self.highest = np.zeros((len(own) // BLOCK_EXAMPLES + 1, len(known)))
        np.maximum.at(self.highest, (example // BLOCK_EXAMPLES, terms.astype(np.int64)), weights + 1e-9)
        rest = [bool(labels[i]) for i, v in enumerate(vectors) if not len(v[0])]
        self.otherwise = (sum(rest) + 0.01) / (len(rest) + 1)
        self.base = float(labels.mean()) if len(labels) else 0.0
        self.slope, self.shift = 1.0, 0.0

    def nearest(self, at: np.ndarray, weights: np.ndarray, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples with a term in common.

        The block that promises most is scored first, then all that can still beat the k-th cosine in
        it; ties go to the first block, then to the order of the index.
        """
        promise = self.highest[:, at] @ weights
        best = int(promise.argmax())
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for blocks in (np.arange(len(promise)) == best, np.arange(len(promise)) != best):
            blocks &= promise > (cosines[-1] if len(cosines) == NEIGHBOURS else 0)
            if not blocks.any():
                continue
            total = np.zeros(len(self.ids))
            for term, weight in zip(at.tolist(), weights.tolist(), strict=True):
                own = slice(self.start[term], self.start[term + 1])
                wanted = blocks[self.block[own]]
                total[self.example[own][wanted]] += weight * self.weights[own][wanted]
            if leave_out >= 0:
                total[leave_out] = 0
            near = np.flatnonzero(total > (cosines[-1] if len(cosines) == NEIGHBOURS else 0))
            found, cosines = np.concatenate([found, near]), np.concatenate([cosines, total[near]])
            order = np.argsort(-cosines, kind="stable")[:NEIGHBOURS]
            found, cosines = found[order], cosines[order]
        return found, cosines

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """The neighbours' share of toxic labels by cosine, with one neighbour's weight on the overall share."""
        return float((cosines @ self.labels[found] + self.base) / (cosines.sum() + 1))

    def calibrate(self, vectors: list[tuple[int, tuple[np.ndarray, np.ndarray]]]) -> None:
        """Fit a logistic curve from votes to labels, each example voted on by the others."""
        place = {id_: i for i, id_ in enumerate(self.ids)}
        some = [(place[i], v) for i, v in vectors if i in place]
        if not some:
            return
        votes = np.array([self.vote(*self.nearest(*v, leave_out=i)) for i, v in some])
        x, y = np.stack([np.log(votes + 1e-3) - np.log(1 - votes + 1e-3), np.ones(len(votes))], axis=1), self.labels[[i for i, _ in some]]
        fit = np.array([1.0, 0.0])
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            slope = x.T @ (chance - y) + (fit - [1, 0])  # pulls towards the votes as they are
            fit -= np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + np.eye(2), slope)
        self.slope, self.shift = float(fit[0]), float(fit[1])

    def score(self, terms: np.ndarray) -> tuple[float, list, list[float]]:
        """The probability that a text with these terms is toxic, and its neighbours' ids and cosines."""
        at, times = known_terms(terms, self.known) if len(self.known) else (terms[:0], terms[:0])
        found, cosines = self.nearest(at, unit_vector(at, times, self.idf)) if len(at) else (at, at)
        if not len(found):
            return self.otherwise, [], []
        vote = self.vote(found, cosines)
        line = self.slope * (np.log(vote + 1e-3) - np.log(1 - vote + 1e-3)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(line, -30, 30)))), [self.ids[i] for i in found], cosines.tolist()


def _label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False) > 0
        own = [np.unique(x) for x in term_numbers(batch["text"])]
        terms, at = np.unique(np.concatenate(own), return_inverse=True)
        bad = np.bincount(at, np.repeat(toxic, [len(x) for x in own]), len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(bad.astype(np.int64)), pa.array(np.bincount(at, minlength=len(terms)))], ["term", "bad", "n"])


def telling_terms(examples: DataFrame) -> np.ndarray:
    """The terms that toxic examples have markedly more often than others, sorted."""
    totals = examples.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad")).first()
    if not 0 < totals.bad < totals.n:
        return np.zeros(0, np.int64)
    share = totals.bad / totals.n
    counts = examples.mapInArrow(_label_counts, "term long, bad long, n long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    good = F.col("n") - F.col("bad")
    g = 2 * (F.col("bad") * F.log(F.col("bad") / (F.col("n") * share)) + F.when(good > 0, good * F.log(good / (F.col("n") * (1 - share)))).otherwise(0))
    telling = counts.where(F.col("bad") > F.col("n") * share).withColumn("g", g).where(F.col("g") >= LEAST_G)
    return np.sort(np.array([r.term for r in telling.orderBy(F.desc("g"), "term").limit(MOST_TERMS).collect()], np.int64))


def inverse_frequencies(documents: DataFrame, known: np.ndarray) -> np.ndarray:
    """The IDF of each known term over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(len(known) + 1, np.int64), 0
        for batch in batches:
            for terms in term_numbers(batch["text"]):
                seen[known_terms(terms, known)[0]] += 1
            n += len(batch)
        seen[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["at", "n"])

    counts = defaultdict(int, {r["at"]: r.n for r in documents.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()})
    return np.log((counts[len(known)] + 1) / np.array([counts[i] + 0.5 for i in range(len(known))]))


def learn_toxicity(documents: DataFrame, examples: DataFrame) -> ExampleIndex:
    """Index labelled examples (``doc_id``, ``toxic`` 0 or 1) by their texts in ``documents``.

    A document with several labels counts as toxic if one says so; null labels and ids are left out.
    """
    checkpoint_root(documents.sparkSession)
    labels = examples.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES)
    texts = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id").dropDuplicates(["doc_id"]).checkpoint()
    known = telling_terms(texts)
    idf = inverse_frequencies(documents, known) if len(known) else np.zeros(0)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [known_terms(x, known) if len(known) else (x[:0], x[:0]) for x in term_numbers(batch["text"])]
            columns = [pa.array([x[i].tolist() for x in own], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], *columns], ["doc_id", "toxic", "terms", "times"])

    rows = texts.select(F.col("doc_id").cast("long"), "toxic", "text").mapInArrow(vectors, "doc_id long, toxic long, terms array<long>, times array<long>").collect()
    rows.sort(key=lambda r: r.doc_id)  # at most MOST_EXAMPLES short rows
    own = [(at := np.array(r.terms, np.int64), unit_vector(at, np.array(r.times, np.int64), idf)) for r in rows]
    ids = [r.doc_id for r in rows]
    index = ExampleIndex(known, idf, ids, np.array([r.toxic for r in rows]), own)
    index.calibrate(list(zip(ids, own, strict=True)))
    return index


def with_toxicity(documents: DataFrame, index: ExampleIndex) -> DataFrame:
    """Add ``toxicity``: the ``score`` of each text from 0 to 1, and the ids and cosines of its nearest examples.

    Only ``text`` is looked at. Null and empty texts, and those without a telling term, get the share
    of toxic labels among such examples and no neighbours. An existing ``toxicity`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)
    kind = pa.struct([("score", pa.float64()), ("neighbours", pa.list_(pa.int64())), ("cosines", pa.list_(pa.float64()))])

    @F.arrow_udf("score double, neighbours array<long>, cosines array<double>")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("score", "neighbours", "cosines"), shared.value.score(x), strict=True)) for x in term_numbers(texts)], kind)

    return documents.withColumn("toxicity", judge("text"))


def learning_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels to learn from: two of three folds by document id; the third is held out."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, with the labelled documents it resembles."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scored = with_toxicity(documents, learn_toxicity(documents, learning_labels(spark, data_dir)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "toxicity.score", (F.col("toxicity.score") >= PREDICT_FROM).cast("int").alias("predicted"), "toxicity.neighbours", "toxicity.cosines"
    )
