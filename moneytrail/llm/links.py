"""Connected groups of linked items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.tables import written


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every item in ``links`` (``a, b``, hashed long ids); connected items share a root.

    Each pass merges every item into its smallest neighbour, so links shrink to none in about as many
    passes as the logarithm of the longest chain. Steps are written to
    the session's shared folder.
    """
    links = links.select("a", "b")
    edges = written(links.union(links.select("b", "a")).distinct(), "links")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while True:
        merged = written(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "from"), "links")
        labels = written(labels.join(merged, F.col("root") == F.col("from"), "left").select("node", F.coalesce("to", "root").alias("root")), "links")
        far = merged.select(F.col("from").alias("other"), F.col("to").alias("other_to"))
        edges = edges.join(merged, F.col("a") == F.col("from")).join(far, F.col("b") == F.col("other"))
        edges = written(edges.where("to != other_to").select(F.col("to").alias("a"), F.col("other_to").alias("b")).distinct(), "links")
        if edges.isEmpty():
            return labels
