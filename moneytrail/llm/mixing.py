"""Mixing sources to target weights, in exact amounts of words.

Each source's documents are put in a random order and cut into blocks of equal numbers of words.
A source whose target exceeds its size is read again from its start, up to ``most_repeats`` times.
A splitting tree deals the blocks to output shards: at each node, the exact block quota of every
source is divided between the two halves of the shards by a multivariate hypergeometric draw. Each
shard then takes its own run of every source's blocks, disjoint from the others', and shuffles what
it got.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm.draws import draw
from moneytrail.llm.running import with_running_total
from moneytrail.llm.tables import written
from moneytrail.session import checkpoint_root

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]++"
BLOCK_WORDS = 10_000


def word_targets(sizes: list[int], weights: list[float], most_repeats: int = 3) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target exceeds ``most_repeats`` times its size, the rest sharing the excess."""
    targets, free, left = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n}, float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most_repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(most_repeats * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal exact block quotas of all sources to shards of equal block counts, by a random splitting tree."""
    if shards == 1:
        return [quotas]
    half = shards // 2
    left = draw(rng, quotas, int(quotas.sum()) * half // shards)
    return split_quotas(left, half, rng) + split_quotas(quotas - left, shards - half, rng)


def with_word_counts(documents: DataFrame) -> DataFrame:
    """Add ``size``, the number of words of ``text``; none for a null text."""
    return documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def mix_sources(rows: DataFrame, weights: list[float], shards: int = 16, most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Decide what a mix takes of every row, given its ``source`` and ``size`` in words.

    Adds ``source_size`` and ``target`` (words of the row's source) and ``draws``: for each pass over
    the source that takes the row, the ``pass`` (from 0), the ``words`` taken, the output ``shard``
    and the ``place`` to sort by within it. A row the mix leaves out has no draws. Only the row at
    which a source's target is reached is taken in part, its first ``words`` words.

    ``weights`` repeat over the sources in code-point order, null last. Columns of the added names
    are replaced. The same rows and seed give the same mix. ``rows`` is read several times and must
    give the same rows each time.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    added = ("source_size", "target", "draws")
    columns = [F.col(f"`{c}`") for c in rows.columns if c not in added]
    rows = rows.select(F.struct(*columns).alias("row"), "source", "size", F.xxhash64(F.lit(seed), *columns).alias("order"))
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()  # a row for each source
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = word_targets([r["size"] for r in found], [weights[i % len(weights)] for i in range(len(found))], most_repeats)
    quotas = np.array([-(-round(t) // BLOCK_WORDS) for t in targets], np.int64)
    dealt = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0).T.tolist()
    plan = spark.createDataFrame(
        [(r.source, r["size"], t, round(t), ends) for r, t, ends in zip(found, targets, dealt, strict=True)],
        "of string, source_size long, target double, wanted long, ends array<long>",
    )
    placed = with_running_total(rows, ["source"], "order", F.col("size"), "before", sum(r.n for r in found)).join(
        F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))
    )

    def one_pass(i: int) -> Column:
        start = F.col("before") + i * F.col("source_size")
        words = F.least(F.col("size"), F.col("wanted") - start)
        shard = F.size(F.filter("ends", lambda end: end <= F.floor(start / BLOCK_WORDS)))
        place = F.xxhash64(F.lit(seed + 1), F.col("order"), F.lit(i))
        return F.when(words > 0, F.struct(F.lit(i).alias("pass"), words.alias("words"), shard.alias("shard"), place.alias("place")))

    return placed.select("row.*", "source_size", "target", F.array_compact(F.array(*map(one_pass, range(most_repeats)))).alias("draws"))


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every drawn row once for each draw, its text cut to the words taken, shuffled within its shard."""
    words = F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1)), F.lit(1), F.col("draw.words").cast("int"))
    taken = F.when(F.col("draw.words") < F.col("size"), F.array_join(words, " ")).otherwise(F.col("text"))
    drawn = mixed.withColumn("draw", F.explode("draws")).withColumn("text", taken)
    ordered = drawn.repartitionByRange("draw.shard", "draw.place").sortWithinPartitions("draw.shard", "draw.place")
    return ordered.drop("draw", "draws", "size", "source_size", "target")


def mix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are in a mix of all sources with weights 5, 2 and 1, counted in the mixed texts."""
    documents = with_word_counts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plan = written(mix_sources(documents, [5, 2, 1]).withColumn("row", F.monotonically_increasing_id()), "mix", "zstd")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.count_substring_regex(batch["text"].cast(pa.large_string()), r"[^\x20\x09-\x0D]+")
            yield pa.RecordBatch.from_arrays([batch["row"], words.cast(pa.int64())], ["of", "words"])

    taken = mixed_rows(plan).mapInArrow(count, "of long, words long").groupBy("of").agg(F.sum("words").alias("taken"))
    taken_words = F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    return plan.join(taken, F.col("row") == F.col("of"), "left").select("doc_id", "size", "source_size", "target", taken_words, "draws")
