"""Learning on laundering data: clusters of orphan transfers and a typology classifier.

Only small summaries reach the driver (feature means, at most k cluster
centres, per-class model parameters); assignments and predictions are Spark
column expressions or Spark ML transforms evaluated on the executors.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.attacks import SHAPE_COLUMNS, attack_edges, shape_measures

log = logging.getLogger(__name__)

FEATURES = ["f_amount", "f_minute", "f_cash"]


def orphan_features(orphans: DataFrame) -> DataFrame:
    """Standardized features of orphan transfers with a time and a non-negative amount.

    log10(1 + Amount_Paid), minute of day / 1440, and 1 for Cash or Bitcoin
    payments; each scaled to mean 0 and standard deviation 1 (0 when constant).
    """
    rows = orphans.where(F.col("transaction_timestamp").isNotNull() & (F.col("Amount_Paid") >= 0))
    t = F.col("transaction_timestamp")
    raw = rows.withColumns(
        {
            "f_amount": F.log10(1 + F.col("Amount_Paid")),
            "f_minute": (F.hour(t) * 60 + F.minute(t)) / 1440.0,
            "f_cash": F.when(F.col("Payment_Format").isin("Cash", "Bitcoin"), 1.0).otherwise(0.0),
        }
    )
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    scaled = {}
    for c in FEATURES:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        scaled[c] = F.lit(0.0) if not sd or sd == 0 else (F.col(c) - F.lit(mean)) / F.lit(sd)
    return raw.withColumns(scaled)


def _nearest(centres: list[list[float]]) -> F.Column:
    """Index of the nearest centre by squared Euclidean distance (first one on ties)."""
    dists = [sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(FEATURES, centre)) for centre in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        better = dists[i] < best_d
        best = F.when(better, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, dists[i])
    return best


def kmeans_fixed_point(points: DataFrame, k: int, seed: int = 7, max_rounds: int = 1000) -> tuple[DataFrame, list[list[float]]]:
    """Cluster ``points`` (columns ``FEATURES``) into ``k`` non-empty clusters at a Lloyd fixed point.

    Spark ML k-means gives the starting centres; Lloyd rounds then continue
    until every point's centre is the mean of its cluster and no cluster is
    empty (an empty cluster is re-seeded with the point farthest from its
    centre). ``points`` must hold at least ``k`` distinct ones. Raises an error
    if no fixed point is reached in ``max_rounds``.
    """
    if k == 1:
        # One cluster: its centre is the mean of all points, trivially the nearest.
        return points.withColumn("cluster", F.lit(0)), [[r[c] for c in FEATURES] for r in [points.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()]]
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    if len(centres) < k:  # Spark returns fewer when its starting points coincide
        more = points.select(*FEATURES).distinct().orderBy(*FEATURES).limit(2 * k).collect()
        centres += [list(p) for p in map(tuple, more) if list(p) not in centres][: k - len(centres)]
    for _ in range(max_rounds):
        assigned = points.withColumn("cluster", _nearest(centres))
        means = {r["cluster"]: [r[c] for c in FEATURES] for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()}
        empty = [i for i in range(k) if i not in means]
        if empty:
            dist = sum((F.col(c) - F.get(F.array(*[F.lit(v) for v in [x[j] for x in centres]]), F.col("cluster"))) ** 2 for j, c in enumerate(FEATURES))
            far = assigned.withColumn("d", dist).orderBy(F.col("d").desc()).select(*FEATURES).first()
            centres = [means.get(i, [far[c] for c in FEATURES] if i == empty[0] else centres[i]) for i in range(k)]
            continue
        new = [means[i] for i in range(k)]
        if all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for x, y in zip(new, centres) for a, b in zip(x, y)):
            return assigned, centres
        centres = new
    raise RuntimeError(f"k-means found no fixed point in {max_rounds} rounds")


def orphan_clustering(orphans: DataFrame, k: int = 8) -> DataFrame:
    """Orphan flagged transfers grouped into ``k`` clusters (fewer when there are fewer distinct feature vectors)."""
    points = orphan_features(orphans)
    distinct = points.select(*FEATURES).distinct().count()
    k = min(k, distinct)
    if k == 0:
        return points.select("transaction_id", "risk_type", "transaction_timestamp", "Amount_Paid", F.lit(0).alias("cluster")).limit(0)
    assigned, _ = kmeans_fixed_point(points, k)
    return assigned.select(
        "transaction_id", "risk_type", "transaction_timestamp", "Amount_Paid", F.col("cluster").cast("int").alias("cluster")
    )


def _shape_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("has_cycle_num", F.col("has_cycle").cast("double"))


SHAPE_INPUTS = [c for c in SHAPE_COLUMNS if c != "has_cycle"] + ["has_cycle_num"]


def train_typology_model(shapes: DataFrame, seed: int = 7):
    """Random forest from attempt shape measures to the attempt's typology name."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="pattern_name", outputCol="label", handleInvalid="skip"),
            VectorAssembler(inputCols=SHAPE_INPUTS, outputCol="features"),
            RandomForestClassifier(numTrees=50, maxDepth=6, seed=seed),
        ]
    )
    return pipeline.fit(_shape_vector(shapes))


def holdout_accuracy(shapes: DataFrame, seed: int = 7) -> float:
    """Accuracy on a held-out fifth of the attempts of a model trained on the rest."""
    train, test = shapes.randomSplit([0.8, 0.2], seed=seed)
    model = train_typology_model(train, seed)
    pred = model.transform(_shape_vector(test))
    row = pred.agg(F.count("*").alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("hits")).first()
    return (row["hits"] / row["n"]) if row["n"] else float("nan")


def orphan_groups(report: DataFrame) -> DataFrame:
    """Orphan flagged transfers grouped into connected rings, as edges ``attack_id (ring), src, dst``."""
    from moneytrail.operators.graph import laundering_components

    orphan_rows = report.where((F.col("Is_Laundering") == 1) & F.col("attack_id").isNull())
    rings = laundering_components(orphan_rows)
    payer = F.concat_ws("|", "From_Bank", "Account")
    known = F.col("From_Bank").isNotNull() & F.col("Account").isNotNull() & F.col("To_Bank").isNotNull() & F.col("Account_4").isNotNull()
    nodes = rings.select(F.concat_ws("|", "bank", "account").alias("src"), F.col("component").alias("attack_id"))
    return orphan_rows.where(known).select(payer.alias("src"), F.concat_ws("|", "To_Bank", "Account_4").alias("dst"), "risk_type").join(nodes, "src")


def typology_classifier(staged: DataFrame, attacks: DataFrame, report: DataFrame) -> DataFrame:
    """Predict a typology for each ring of orphan transfers from its graph shape.

    The model learns from known attempts (their shape measures and log
    names); the held-out accuracy is logged and returned with every row.
    """
    shapes = shape_measures(attack_edges(staged, attacks)).join(
        attacks.select("attack_id", "pattern_name"), "attack_id"
    )
    accuracy = holdout_accuracy(shapes)
    log.info("typology classifier held-out accuracy: %.3f", accuracy)
    model = train_typology_model(shapes)
    groups = orphan_groups(report)
    ring_shapes = shape_measures(groups.select("attack_id", "src", "dst"))
    labels = model.stages[0].labels
    pred = model.transform(_shape_vector(ring_shapes).withColumn("pattern_name", F.lit(labels[0])))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_pattern", labels=labels)
    out = to_name.transform(pred)
    return out.select(
        F.col("attack_id").alias("ring"),
        *SHAPE_COLUMNS,
        "predicted_pattern",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        F.lit(accuracy).alias("holdout_accuracy"),
    )
