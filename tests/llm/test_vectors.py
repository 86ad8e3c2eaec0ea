"""Vector searches against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from moneytrail.llm import covertree, routing, vectors


def brute_force(data, queries, k):
    return {q: sorted(((-float(np.dot(data[q], v)), i) for i, v in data.items() if i != q))[:k] for q in queries}


@pytest.fixture(scope="module")
def clustered(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(-40, 40, (6, 8))
    data = {i: (centres[i % 6] + rng.integers(-3, 4, 8)).tolist() for i in range(900)}
    data |= {i: data[0] for i in range(900, 1300)}
    return data, spark.createDataFrame([(i, [float(x) for x in v]) for i, v in data.items()], "id long, vector array<double>")


def test_cover_tree_covers_all_points(monkeypatch):
    monkeypatch.setattr(covertree, "LEAF_POINTS", 10)
    data = np.random.default_rng(1).normal(size=(500, 3))
    tree = covertree.cover_tree(data)
    assert sorted(np.concatenate([x.points for x in tree.leaves()])) == list(range(500))
    assert all(np.linalg.norm(data[x.points] - x.centre, axis=1).max() <= x.radius for x in tree.leaves())


def test_exact_search_with_ties(monkeypatch, clustered):
    monkeypatch.setattr(covertree, "LEAF_POINTS", 16)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 200)
    monkeypatch.setattr(covertree, "BLOCK_ROWS", 200)
    monkeypatch.setattr(vectors, "GROUP_ROWS", 9)
    data, rows = clustered
    wanted = brute_force(data, range(0, 1300, 50), 5)
    found = covertree.highest_inner_products(rows, rows.where("id % 50 = 0"), 5).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == {(q, n, i, -s) for q, x in wanted.items() for n, (s, i) in enumerate(x, 1)}


def test_routed_search_finds_most_neighbours(clustered):
    data, rows = clustered
    wanted = brute_force(data, range(0, 1300, 20), 10)
    found = {(r.query_id, r.vec_id): r.score for r in routing.routed_neighbours(rows, rows.where("id % 20 = 0"), 10, parts=8).collect()}
    kth = {q: -x[-1][0] for q, x in wanted.items()}
    assert len(found) == 10 * len(wanted)
    assert sum(s >= kth[q] for (q, _), s in found.items()) >= 0.9 * len(found)
    assert all(s == np.dot(data[q], data[i]) for (q, i), s in found.items())


def test_unusable_and_few_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, None]), (2, None), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, []), (6, [3.0]), (None, [1.0, 1.0]), (50, [2.0, 2.0])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, part string")
    good = vectors.usable_vectors(table, "vec_id", "embedding")
    assert sorted(r.id for r in good.collect()) == [0, 50]
    for search in (covertree.highest_inner_products, routing.routed_neighbours):
        assert sorted(map(tuple, search(good, good, 3).collect())) == [(0, 1, 50, 6.0), (50, 1, 0, 6.0)]
        assert search(good.where(F.lit(False)), good.where(F.lit(False)), 3).count() == 0
