"""Shards are even, gapless, uniform and the same on every run."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from moneytrail.llm import sharding
from moneytrail.llm.draws import draw


def test_even_gapless_and_repeatable(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 100)
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", 40)
    rows = spark.range(1003).select("id", F.when(F.col("id") % 3 > 0, "same").alias("text"))
    found = [tuple(r) for r in sharding.shuffle_into_shards(rows, 5, seed=1).collect()]
    slots = defaultdict(list)
    for _, _, shard, slot in found:
        slots[shard].append(slot)
    assert sorted(map(len, slots.values())) == [200, 200, 201, 201, 201]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    again = sharding.shuffle_into_shards(rows.repartition(7, "text"), 5, seed=1).collect()
    assert sorted(map(str, found)) == sorted(str(tuple(r)) for r in again)


def test_odd_and_empty_tables(odd_documents):
    rows = odd_documents.drop("shard")
    assert sharding.shuffle_into_shards(rows, 4).count() == rows.count()
    assert sharding.shuffle_into_shards(rows.limit(0), 4).count() == 0


def test_every_row_reaches_every_shard_alike():
    sent = Counter()
    for seed in range(300):
        matrix = sharding.communication_matrix([6, 2], [3, 5], seed)
        assert matrix.sum(0).tolist() == [3, 5] and matrix.sum(1).tolist() == [6, 2]
        sent[int(matrix[1, 0])] += 1
    assert abs(sent[0] / 300 - 10 / 28) < 0.1


def test_draws_beyond_numpy_keep_their_sums():
    kinds = np.array([10**10, 5, 0, 3 * 10**10])
    got = draw(np.random.default_rng(1), kinds, 2 * 10**10)
    assert got.sum() == 2 * 10**10 and (got <= kinds).all() and abs(got[0] / 5e9 - 1) < 0.01


def test_checksums_are_of_sharded_documents(spark, odd_dir, monkeypatch):
    shuffle = sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda rows, shards: shuffle(rows, shards).withColumn("text", F.lit("as it arrived")))
    found = sharding.shard_documents(spark, odd_dir)
    assert {r["size"] for r in found.collect()} == {14}
    assert found.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
