"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a bounded sample is cut into parts of equal size with as few cut edges as
can be found; a small softmax classifier learns to tell a vector's part. Every vector is filed under
its most probable part, and a query looks only into its most probable few, whose vectors are ranked
exactly. How many parts it asks is measured on the sample, against brute force.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm.vectors import best, sample_vectors, search_parts, usable_vectors

SAMPLE = 8192
GRAPH_NEIGHBOURS = 10
#: Share of the true neighbours that routing must find on the sample.
RECALL = 0.96


def neighbour_graph(data: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest inner products of each vector with the others, as their positions, best first."""
    out = []
    for i in range(0, len(data), 1024):
        scores = data[i : i + 1024] @ data.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
        near = np.argpartition(scores, -k, axis=1)[:, -k:]
        out.append(np.take_along_axis(near, np.argsort(-np.take_along_axis(scores, near, 1), axis=1), 1))
    return np.concatenate(out)


def balanced_parts(data: np.ndarray, graph: np.ndarray, parts: int, passes: int = 10) -> np.ndarray:
    """Cut a neighbour graph into parts of at most 5 % more than equal size.

    Starts from halves along the widest direction, then moves vertices to the part that most of
    their neighbours are in, while it has room.
    """
    label = np.zeros(len(data), np.int64)
    for level in range(int(np.log2(parts))):
        for part in range(2**level):
            own = np.flatnonzero(label == part)
            centred = data[own] - data[own].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            label[own[np.argsort(along, kind="stable")[len(own) // 2 :]]] += 2**level
    most = int(1.05 * len(data) / parts) + 1
    sizes = np.bincount(label, minlength=parts)
    for _ in range(passes):
        moved = 0
        for i in range(len(data)):
            votes = np.bincount(label[graph[i]], minlength=parts)
            wanted = int(votes.argmax())
            if votes[wanted] > votes[label[i]] and sizes[wanted] < most:
                sizes[label[i]] -= 1
                sizes[wanted] += 1
                label[i] = wanted
                moved += 1
        if not moved:
            break
    return label


def learn_parts(data: np.ndarray, wanted: np.ndarray, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Weights of a softmax classifier (the last line is its bias), fitted to wanted probabilities by Adam steps."""
    rng = np.random.default_rng(0)
    data = np.hstack([data, np.ones((len(data), 1))])
    weights = np.zeros((data.shape[1], wanted.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        some = rng.integers(0, len(data), 1024)
        scores = data[some] @ weights
        chance = np.exp(scores - scores.max(1, keepdims=True))
        slope = data[some].T @ (chance / chance.sum(1, keepdims=True) - wanted[some]) / len(some)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def parts_to_ask(scores: np.ndarray, graph: np.ndarray, recall: float) -> int:
    """The least number of most probable parts in which a share ``recall`` of all true neighbours lies."""
    order = np.argsort(np.argsort(-scores, axis=1), axis=1)
    needed = np.take_along_axis(order, scores.argmax(1)[graph], 1)
    reached = np.cumsum(np.bincount(needed.ravel(), minlength=scores.shape[1])) / needed.size
    return int(np.searchsorted(reached, recall)) + 1


def routed_neighbours(vectors: DataFrame, queries: DataFrame, k: int, parts: int = 16, recall: float = RECALL) -> DataFrame:
    """Each query's ``k`` highest inner products found: ``query_id, rank, vec_id, score``.

    Both tables have ``id, vector`` with finite parts; a query's own id is no candidate. Equal scores
    go to smaller ids. Tables no larger than ``4 * k`` rows a part are searched whole.
    """
    sample = sample_vectors(vectors, SAMPLE)
    if len(sample) <= 4 * k * parts:
        weights, asked = None, 1
    else:
        data = np.stack(sample["vector"])
        graph = neighbour_graph(data, max(k, GRAPH_NEIGHBOURS))
        label = balanced_parts(data, graph[:, :GRAPH_NEIGHBOURS], parts)
        wanted = (np.eye(parts)[label[graph[:, :GRAPH_NEIGHBOURS]]].mean(1) + np.eye(parts)[label]) / 2
        weights = learn_parts(data, wanted)
        asked = parts_to_ask(data @ weights[:-1] + weights[-1], graph[:, :k], recall)

    @F.pandas_udf("array<int>")
    def route(x):
        if weights is None:
            return type(x)([[0]] * len(x))
        return type(x)(list(np.argsort(-(np.stack(x) @ weights[:-1] + weights[-1]), axis=1)[:, :asked].astype(np.int32)))

    def rank(wanted, own, floor, held, ids, k):
        return best(wanted @ held.T, ids, own, floor, k)

    filed = vectors.withColumn("part", F.get(route("vector"), F.lit(0)))
    return search_parts(filed, queries.withColumn("parts", route("vector")).withColumn("floor", F.lit(float("-inf"))), k, rank)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, twenty others among those with the highest inner product."""
    rows = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    rows = rows.where(F.exists("vector", lambda x: x != 0))
    return routed_neighbours(rows, rows.where(F.col("id") % 20 == 0), 20)
