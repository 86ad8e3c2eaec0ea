"""Uniform shuffle of a table into shards of equal row counts.

How many rows each input part sends to each output cell is drawn first, as a random matrix with
exact row and column sums (a hypergeometric communication matrix). Every part orders its rows at
random and deals them out by those counts; every cell orders what it got at random again. The result
is a uniform shuffle whose shard sizes are known before any row moves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneytrail.llm.draws import draw
from moneytrail.llm.tables import written

ROWS_PER_PART = 50_000
ROWS_PER_CELL = 500_000
MOST_PARTS = 1024


def communication_matrix(rows: list[int], columns: list[int], seed: int) -> np.ndarray:
    """A random matrix of counts with these row and column sums, each allotment of items equally likely."""
    rng, left = np.random.default_rng(seed), np.array(columns, np.int64)
    out = np.zeros((len(rows), len(columns)), np.int64)
    for i, n in enumerate(rows):
        out[i] = draw(rng, left, n)
        left -= out[i]
    return out


def even_sizes(total: int, n: int) -> list[int]:
    """``total`` cut into ``n`` sizes at most one apart."""
    return [total // n + (i < total % n) for i in range(n)]


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (the row's gapless place in it, from 0) to every row.

    Shard sizes differ by one row at most. The same rows and seed give the same result, whatever
    their order or partitioning; identical rows are interchangeable. Nulls are values like others.
    ``rows`` is read twice and must give the same rows each time.
    """
    columns = rows.columns
    part_of, order, again = (F.xxhash64(F.lit(f"{seed} {x}"), *[F.col(f"`{c}`") for c in columns]) for x in ("part", "deal", "place"))
    total = rows.count()
    parts = min(MOST_PARTS, total // ROWS_PER_PART + 1)
    dealt = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.pmod(part_of, F.lit(parts)).alias("part"), order.alias("deal"), again.alias("place"))
    sizes = dict(dealt.groupBy("part").count().collect())
    cells_each = max(1, min(MOST_PARTS // shards, total // (shards * ROWS_PER_CELL) + 1))
    capacity = [x for size in even_sizes(total, shards) for x in even_sizes(size, cells_each)]
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)], capacity, seed)
    ends = F.array(*[F.array(*[F.lit(int(x)) for x in row]) for row in np.cumsum(matrix, axis=1)])
    starts = np.concatenate([np.cumsum([0, *capacity[i : i + cells_each - 1]]) for i in range(0, len(capacity), cells_each)])
    number = F.row_number().over(Window.partitionBy("part").orderBy("deal"))
    cell = F.size(F.filter(F.get(ends, F.col("part")), lambda end: end < F.col("number")))
    place = F.row_number().over(Window.partitionBy("cell").orderBy("place")) - 1
    return (
        dealt.withColumn("number", number)
        .withColumn("cell", cell)
        .withColumn("slot", F.get(F.array(*[F.lit(int(x)) for x in starts]), F.col("cell")) + place)
        .select("row.*", F.floor(F.col("cell") / cells_each).cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and place under a uniform shuffle, with the size and checksum of the text that arrived there.

    A null text has no bytes: size 1 and checksum 0.
    """
    sharded = written(shuffle_into_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), shards), "shards", "zstd")
    text = F.coalesce(F.col("text"), F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
