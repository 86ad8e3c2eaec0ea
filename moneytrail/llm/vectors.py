"""Searching a set of query vectors against all vectors, in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task compares at once.
BLOCK_ROWS, GROUP_ROWS = 8192, 4096
#: (queries, their ids, their least useful scores, vectors, their ids, k) -> query positions, ids and scores found.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared.

    Left out: rows without an id, null and empty vectors, vectors with null or non-finite parts, and
    those whose length isn't the most common one.
    """
    vector = F.col(vector_column).cast("array<double>")
    good = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & good).select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (sizes.n if sizes else 0))


def sample_vectors(vectors: DataFrame, most: int) -> pd.DataFrame:
    """At most ``most`` vectors, the same for the same rows: those with the lowest hashes."""
    return vectors.orderBy(F.xxhash64("id", F.lit("sample")), "id").limit(most).toPandas()


def best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's ``k`` highest scores of at least its floor, ties to smaller ids, leaving out its own id."""
    scores = np.where(ids[None, :] == own[:, None], -np.inf, scores)
    least = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k]) if scores.shape[1] > k else floor
    line, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    return top(line, ids[column], scores[line, column], k)


def top(line: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest-scoring entries of each line, ties to smaller ids."""
    order = np.lexsort((ids, -scores, line))
    line, ids, scores = line[order], ids[order], scores[order]
    keep = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[keep], ids[keep], scores[keep]


def search_parts(vectors: DataFrame, queries: DataFrame, k: int, search: Search) -> DataFrame:
    """Each query's ``k`` best among the vectors of the parts it names.

    ``vectors`` has ``id, vector, part``; ``queries`` has ``id, vector, parts`` and ``floor``, a score
    that its k-th best is known to reach. Parts of any size are cut into blocks of vectors and groups
    of queries, so no task holds more than one of each.
    """
    sizes = vectors.groupBy("part").count().withColumnRenamed("count", "n")
    asked = queries.select("id", "vector", "floor", F.explode("parts").alias("part"))
    groups = asked.groupBy("part").count().withColumnRenamed("count", "q")
    cut = sizes.join(groups, "part").select(
        "part", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"), F.ceil(F.col("q") / GROUP_ROWS).cast("int").alias("groups")
    )
    cut = F.broadcast(cut)  # a row for each part

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(n)), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    left = asked.join(cut, "part").withColumn("group", own("groups")).withColumn("block", every("blocks"))
    right = vectors.join(cut, "part").withColumn("block", own("blocks")).withColumn("group", every("groups"))
    keys = ["part", "block", "group"]

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        line, ids, scores = search(np.stack(asked["asked"]), asked["query_id"].to_numpy(), asked["floor"].to_numpy(), np.stack(held["held"]), held["vec_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": asked["query_id"].to_numpy()[line], "vec_id": ids, "score": scores})

    left = left.select(F.col("id").alias("query_id"), F.col("vector").alias("asked"), "floor", *[F.col(c).alias(c) for c in keys])
    right = right.select(F.col("id").alias("vec_id"), F.col("vector").alias("held"), *[F.col(c).alias(c) for c in keys])
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
