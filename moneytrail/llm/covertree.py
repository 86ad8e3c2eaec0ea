"""Exact search for the highest inner products with a pair of cover trees.

Queries and vectors are indexed alike, in trees whose nodes cover all their points within a radius.
A pair of nodes is passed over when even the best inner product that their centres and radii allow
falls short of the worst k-th score in the query node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm.vectors import BLOCK_ROWS, best, sample_vectors, search_parts, top, usable_vectors

LEAF_POINTS = 256
#: Beyond so many children, a node's points lie too far apart for smaller nodes to tell more.
MOST_CHILDREN = 32
#: Vectors sampled to cut the table into regions and to find a first k-th score for each query.
SAMPLE = 4096
MOST_REGIONS = 256


@dataclass
class Node:
    """Points within ``radius`` of ``centre``; a leaf has no children."""

    points: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def leaves(self) -> list[Node]:
        return [leaf for child in self.children for leaf in child.leaves()] if self.children else [self]


def cover_tree(data: np.ndarray, points: np.ndarray | None = None, centre: np.ndarray | None = None) -> Node:
    """Index ``data``: children are centred on points of the node, further apart than half its radius, which they cover."""
    points = np.arange(len(data)) if points is None else points
    centre = data[points[0]] if centre is None else centre
    node = Node(points, centre, float(np.linalg.norm(data[points] - centre, axis=1).max()))
    if len(points) <= LEAF_POINTS or not node.radius:
        return node
    left, parts = points, []
    while len(left) and len(parts) < MOST_CHILDREN:
        near = np.linalg.norm(data[left] - data[left[0]], axis=1) <= node.radius / 2
        parts.append(left[near])
        left = left[~near]
    if not len(left):
        node.children = [cover_tree(data, part, data[part[0]]) for part in parts]
    elif max(map(len, parts)) > LEAF_POINTS:
        near = [part for part in parts if len(part) > LEAF_POINTS]
        rest = np.setdiff1d(points, np.concatenate(near))
        node.children = [cover_tree(data, part, data[part[0]]) for part in near]
        node.children += [Node(rest, centre, float(np.linalg.norm(data[rest] - centre, axis=1).max()))]
    return node


def dual_tree_search(queries: np.ndarray, own: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` highest inner products of at least its floor, by descending both trees together."""
    line, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    worst, root = floor.astype(float).copy(), cover_tree(vectors)
    for group in cover_tree(queries).leaves():
        length = float(np.linalg.norm(group.centre))

        def reach(node: Node) -> float:
            most = group.centre @ node.centre + group.radius * np.linalg.norm(node.centre) + node.radius * (length + group.radius)
            return float(most + 1e-9 * (1 + abs(most)))

        nodes = [(reach(root), root)]
        while nodes:
            most, node = nodes.pop()
            if most < worst[group.points].min():
                continue
            if node.children:
                nodes += sorted(((reach(x), x) for x in node.children), key=lambda x: x[0])
                continue
            at, near, got = best(queries[group.points] @ vectors[node.points].T, ids[node.points], own[group.points], worst[group.points], k)
            line, found, scores = top(np.concatenate([line, group.points[at]]), np.concatenate([found, near]), np.concatenate([scores, got]), k)
            last = np.flatnonzero(np.arange(len(line)) - np.searchsorted(line, line) == k - 1)
            worst[line[last]] = np.maximum(worst[line[last]], scores[last])
    return line, found, scores


def highest_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest inner products with all other vectors: ``query_id, rank, vec_id, score``.

    Both tables have ``id, vector`` with finite parts; a query's own id is no candidate. Fewer
    candidates give fewer rows, equal scores go to smaller ids. Exact for whole-number parts whose
    products stay below 2^53. A bounded sample only cuts the work: it forms regions of near vectors
    and gives each query a first k-th score.
    """
    sample = sample_vectors(vectors, SAMPLE)
    if sample.empty:
        return queries.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0).withColumnRenamed("id", "vec_id")
    points, ids = np.stack(sample["vector"]), sample["id"].to_numpy()
    regions = points[: min(MOST_REGIONS, vectors.count() // BLOCK_ROWS + 1)]

    @F.pandas_udf("int")
    def region(x):
        data = np.stack(x)
        return type(x)(np.argmin((regions**2).sum(1) - 2 * data @ regions.T, axis=1))

    @F.pandas_udf("double")
    def kth(x, own):
        scores = np.where(ids[None, :] == own.to_numpy()[:, None], -np.inf, np.stack(x) @ points.T)
        return type(x)(np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(x), -np.inf))

    everywhere = F.array(*[F.lit(i) for i in range(len(regions))])
    return search_parts(vectors.withColumn("part", region("vector")), queries.withColumn("floor", kth("vector", "id")).withColumn("parts", everywhere), k, dual_tree_search)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, in steps of 1/256, the five others with the highest inner product."""
    rows = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    rows = rows.select("id", F.transform("vector", lambda x: F.floor(x * 256).cast("double")).alias("vector"))
    return highest_inner_products(rows, rows.where(F.col("id") % 50 == 0), 5).withColumn("score", F.col("score").cast("long"))
