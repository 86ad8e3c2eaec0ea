"""Mixes meet their word targets exactly and take no document too often."""

import numpy as np
from pyspark.sql import functions as F

from moneytrail.llm import mixing


def test_targets_share_the_excess():
    assert mixing.word_targets([10, 100, 0], [5, 1, 2]) == [30.0, 80.0, 0.0]
    assert mixing.word_targets([100, 100], [1, 1]) == [100.0, 100.0]
    assert mixing.word_targets([], []) == []


def test_quotas_are_dealt_whole():
    quotas = np.array([7, 0, 30, 3])
    dealt = mixing.split_quotas(quotas, 6, np.random.default_rng(0))
    assert (sum(dealt) == quotas).all()
    assert max(x.sum() for x in dealt) - min(x.sum() for x in dealt) <= 1


def test_taken_words_meet_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    rows = spark.range(600).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 7 == 0, "b").when(F.col("id") % 5 == 0, None).otherwise("c").alias("source"), (F.col("id") % 13).alias("size")
    )
    mixed = mixing.mix_sources(rows, [5, 2, 1], shards=4).collect()
    assert len(mixed) == 600
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r.source == source]
        taken = sum(d.words for r in own for d in r.draws)
        assert taken == round(own[0].target) and own[0].source_size == sum(r["size"] for r in own)
    assert all(sum(d.words for d in r.draws) <= 3 * r["size"] for r in mixed)
    assert {d.shard for r in mixed for d in r.draws} == {0, 1, 2, 3}
    again = mixing.mix_sources(rows.repartition(5), [5, 2, 1], shards=4).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))


def test_mixed_texts_of_odd_rows(odd_documents):
    sized = mixing.with_word_counts(odd_documents)
    mixed = mixing.mix_sources(sized, [1, 4])
    words = sum(len((r.text or "").encode().split()) for r in mixing.mixed_rows(mixed).collect())
    assert words == sum(d.words for r in mixed.collect() for d in r.draws) > 0
    assert mixing.mix_sources(sized.limit(0), [1]).count() == 0


def test_summary_counts_the_mixed_texts(spark, odd_dir, monkeypatch):
    found = mixing.mix_summary(spark, odd_dir).collect()
    assert len(found) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert all(r.taken == sum(d.words for d in r.draws) for r in found) and any(r.taken for r in found)
    mix = mixing.mixed_rows
    monkeypatch.setattr(mixing, "mixed_rows", lambda plan: mix(plan).withColumn("text", F.lit("two words")))
    assert all(r.taken == 2 * len(r.draws) for r in mixing.mix_summary(spark, odd_dir).collect())
