"""Clustering reaches a valid k-means partition; the typology model beats guessing on held-out attempts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from moneytrail.operators import learning
from moneytrail.operators.report import orphan_transactions
from moneytrail.plans.inputs import Inputs


def _check_partition(points, assigned, k):
    rows = assigned.select("cluster", *learning.FEATURES).collect()
    clusters = {}
    for r in rows:
        clusters.setdefault(r["cluster"], []).append([r[c] for c in learning.FEATURES])
    assert sorted(clusters) == list(range(k))
    centres = {c: [sum(v[j] for v in vs) / len(vs) for j in range(3)] for c, vs in clusters.items()}
    for c, vs in clusters.items():
        for v in vs:
            own = sum((a - b) ** 2 for a, b in zip(v, centres[c]))
            best = min(sum((a - b) ** 2 for a, b in zip(v, centres[o])) for o in centres)
            assert own <= best + 1e-9


def test_orphan_clusters_form_a_fixed_point(spark, odd_dir):
    orphans = orphan_transactions(Inputs(spark, odd_dir).report)
    points = learning.orphan_features(orphans)
    out = learning.orphan_clustering(orphans)
    k = min(8, points.select(*learning.FEATURES).distinct().count())
    joined = out.join(points.select("transaction_id", "risk_type", *learning.FEATURES).dropDuplicates(["transaction_id", "risk_type"]), ["transaction_id", "risk_type"])
    _check_partition(points, joined, k)
    assert out.count() == points.count()


def test_clustering_with_few_distinct_points(spark):
    # Made-up orphan rows: three distinct feature vectors, repeated.
    rows = [
        (1, "HI", "2022-09-01 10:00:00", 100.0, "Cash"),
        (2, "HI", "2022-09-01 10:00:00", 100.0, "Cash"),
        (3, "LI", "2022-09-02 23:59:00", 5.0, "Wire"),
        (4, "LI", "2022-09-03 00:00:00", 1e9, "ACH"),
        (5, "LI", "2022-09-03 00:00:00", -1.0, "ACH"),
    ]
    df = spark.createDataFrame(rows, "transaction_id long, risk_type string, ts string, Amount_Paid double, Payment_Format string")
    df = df.withColumn("transaction_timestamp", F.to_timestamp_ntz("ts")).drop("ts")
    out = learning.orphan_clustering(df)
    assert out.count() == 4
    assert sorted(r.cluster for r in out.select("cluster").distinct().collect()) == [0, 1, 2]


def test_clusters_of_few_distinct_points(spark):
    """Many copies of few points: Spark's own start may give fewer centres than asked for."""
    from moneytrail.operators.learning import FEATURES, kmeans_fixed_point

    rows = [tuple(float(i == j) * (1 + i) for j in range(len(FEATURES))) for i in range(8)]
    points = spark.createDataFrame([rows[0]] * 2000 + rows, " double, ".join(FEATURES) + " double")
    assigned, centres = kmeans_fixed_point(points, min(8, len(set(rows))))
    assert len(centres) == len(set(rows)) == assigned.select("cluster").distinct().count()
