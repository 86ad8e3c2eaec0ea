"""Exact join of documents whose word-shingle sets are alike, as a join in a metric space.

The number of shingles that two sets don't share is a metric. Its pivots here are single shingles
and the empty set. A document lies nearest to the pivots it contains; sets that are alike differ in so
few shingles that each must contain one of the other's first few, in any fixed order. So every
document joins the regions of its first few shingles only, and linked documents meet in one of them.
Within a region documents are ordered by their distance from the empty set, their size, and the
triangle inequality leaves a window of sizes in which partners can lie.

The order puts frequent shingles last, so regions stay small, and the places of a common shingle in two
sets bound what these share. A region is joined in passes over ever
wider neighbourhoods, and is done as soon as all its documents are connected: a group of thousands of
near copies takes as many comparisons as it has documents, not pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneytrail.llm.links import connected
from moneytrail.llm.packed import planes
from moneytrail.llm.packed import unpacked as unpacked_planes
from moneytrail.llm.tables import with_keys, written
from moneytrail.llm.words import mixed, shingle_numbers, word_numbers
from moneytrail.session import unique_folder

#: Shingles are counted in 2^SLOT_BITS slots, a byte each, to put them in order. The order only changes how fast the join is.
SLOT_BITS = 23
#: Slots sent at once.
BLOCK = 1 << 16
#: Bytes kept of each shingle's number; two sets of thousands are mistaken with a chance under one in 10^7.
WIDTH = 6
STORED = "doc_id long, row long, n long, node long, shingles binary, sketch binary"


def packed(numbers: np.ndarray) -> bytes:
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WIDTH].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // WIDTH, 8), np.uint8)
    out[:, :WIDTH] = np.frombuffer(data, np.uint8).reshape(-1, WIDTH)
    return out.view("<u8").ravel()


def sketch(shingles: np.ndarray) -> bytes:
    """A set's size, and for each place its shingles fall on whether an odd number does; one to two bits a shingle."""
    places = 64 << (len(shingles) // 64).bit_length()
    odd = np.bincount((shingles % np.uint64(places)).astype(np.int64), minlength=places) & 1
    return np.array([len(shingles)], "<i8").tobytes() + np.packbits(odd.astype(bool), bitorder="little").tobytes()


def may_be_alike(x: bytes, y: bytes, percent: int) -> bool:
    """False only for sets that differ too much: each place where sketches differ stands for a shingle that one set lacks."""
    n = int.from_bytes(x[:8], "little") + int.from_bytes(y[:8], "little")
    a, b = sorted((np.frombuffer(x, np.uint64, offset=8), np.frombuffer(y, np.uint64, offset=8)), key=len)
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum()) * (100 + percent) <= n * (100 - percent)


def are_alike(x: bytes, y: bytes, percent: int) -> bool:
    both = np.sort(np.concatenate([unpacked(x), unpacked(y)]))
    same = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * same >= percent * (len(both) - same)


def shingle_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_levels(documents: DataFrame, size: int) -> np.ndarray:
    """How many documents hold the shingles of each slot, in quarters of powers of two.

    Every occurrence counts, so the levels are the same however the documents are partitioned.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in batches:
            for words in word_numbers(batch["text"]):
                np.add.at(total, shingle_slots(np.unique(shingle_numbers(words, size))), 1)
        for block, times in enumerate(total.reshape(-1, BLOCK)):
            used = np.flatnonzero(times)
            if len(used):
                yield pa.RecordBatch.from_pylist([{"block": block, "slots": used.astype(np.uint16).tobytes(), "times": planes(times[used])}], sent)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total = totals.setdefault(row["block"], np.zeros(BLOCK, np.int64))
                total[np.frombuffer(row["slots"], np.uint16)] += unpacked_planes([pa.scalar(row["times"])], np.uint32)
        for block, total in totals.items():
            levels = (4 * np.log2(np.maximum(total, 1))).astype(np.uint8)
            yield pa.RecordBatch.from_pylist([{"block": block, "levels": levels.tobytes()}], found)

    sent = pa.schema([("block", pa.int32()), ("slots", pa.binary()), ("times", pa.binary())])
    found = pa.schema([("block", pa.int32()), ("levels", pa.binary())])
    parts = documents.select("text").mapInArrow(count, "block int, slots binary, times binary").repartition("block")
    levels = np.zeros(1 << SLOT_BITS, np.uint8)
    for block, part in parts.mapInArrow(add, "block int, levels binary").collect():  # one byte a slot
        levels[block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(part, np.uint8)
    return levels


def write_sets(documents: DataFrame, path: str, size: int, key: str | None = None) -> None:
    """Store each document's ``n`` shingles and ``node``, a hash of their set.

    ``shingles`` holds the set itself, in the common order, and ``sketch`` its sketch, for the first
    document with that set in each task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(slot_levels(documents, size))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        seen: set[int] = set()
        for batch in batches:
            nodes, counts, sets, sketches = [], [], [], []
            for words in word_numbers(batch["text"]):
                own = np.unique(shingle_numbers(words, size))
                node = int(mixed(np.array([np.sum(mixed(own), dtype=np.uint64) + np.uint64(len(own))]))[0]) if len(own) else None
                nodes.append(node)
                counts.append(len(own))
                if node is None or node in seen:
                    sets.append(None)
                    sketches.append(None)
                    continue
                seen.add(node)
                sketches.append(sketch(own))
                sets.append(packed(own[np.argsort(levels[shingle_slots(own)], kind="stable")]))
            numbers = pa.array(np.array([x or 0 for x in nodes], np.uint64).view(np.int64), mask=np.array([x is None for x in nodes]))
            arrays = [batch["doc_id"], batch["row"], pa.array(counts, pa.int64()), numbers, pa.array(sets, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "row", "n", "node", "shingles", "sketch"])

    row = F.col(key) if key else F.lit(None)
    documents.select(F.col("doc_id").cast("long"), row.cast("long").alias("row"), "text").mapInArrow(collect, STORED).write.parquet(path)


def region_members(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, node, n, at`` for the regions each set joins, ``at`` being the shingle's place in the set.

    Left out are sets that have no possible partner in a region.
    """

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n"].to_numpy()
            first = n - -(-n * percent // 100) + 1
            data = [unpacked(x.as_py()[: WIDTH * k]) for x, k in zip(batch["shingles"], first.tolist(), strict=True)]
            at = np.arange(first.sum()) - np.repeat(np.cumsum(first) - first, first)
            columns = [np.concatenate(data).view(np.int64), np.repeat(batch["node"].to_numpy(), first), np.repeat(n, first), at]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["shingle", "node", "n", "at"])

    rows = sets.select("node", "n", "shingles").mapInArrow(regions, "shingle long, node long, n long, at long").repartition("shingle").distinct()
    region = Window.partitionBy("shingle")
    possible = (F.col("n") - F.col("at")) * (100 + percent) >= (F.col("n") + F.col("least")) * percent
    rows = rows.withColumn("least", F.min("n").over(region)).where(possible).drop("least")
    return rows.withColumn("all", F.count(F.lit(1)).over(region)).where(F.col("all") > 1)


def possible_partners(members: DataFrame, near: int, far: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of a region that lie ``near`` to ``far`` places apart by size, if they can be alike.

    Two sets share nothing before their first common shingle. If the region's is that one, it bounds what
    they share; if not, they also meet in the region of the first. With ``near`` 0, every set also meets the
    one whose place in the region is first: copies with changes of their own are most like that one.
    """
    kept = ["node", "n", "at", *(["root"] if "root" in members.columns else [])]
    region = Window.partitionBy("shingle")
    met = F.collect_list(F.struct(*kept)).over(region.orderBy("n", "node").rowsBetween(-far, -near - 1))
    if not near:
        met = F.array_append(met, F.first(F.struct(*kept)).over(region.orderBy("at", "n", "node")))

    def possible(other: Column) -> Column:
        most = F.least(F.col("n") - F.col("at"), other["n"] - other["at"])
        apart = other["root"] != F.col("root") if "root" in kept else other["node"] != F.col("node")
        return apart & (most * (100 + percent) >= (F.col("n") + other["n"]) * percent)

    pairs = members.withColumn("met", met).select("node", F.explode(F.filter("met", possible)).alias("met"))
    return pairs.select(F.least("node", "met.node").alias("a"), F.greatest("node", "met.node").alias("b")).distinct()


def matching(pairs: DataFrame, sets: DataFrame, column: str, test: Callable[[bytes, bytes, int], bool], percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) for which ``test`` holds on the two sets' ``column``."""
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    # Both joins below read the one shuffle of this aggregation.
    held = with_keys(sets.select("node", column), needed).groupBy("node").agg(F.first(column).alias(column))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [test(x.as_py(), y.as_py(), percent) for x, y in zip(batch["own"], batch["other"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    own, other = (held.select(F.col("node").alias(k), F.col(column).alias(v)) for k, v in (("a", "own"), ("b", "other")))
    return pairs.join(own, "a").join(other, "b").select("a", "b", "own", "other").mapInArrow(compare, "a long, b long")


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets share at least ``percent`` of their union.

    Sketches, a thirtieth of the sets' size, rule out most pairs before any set is moved.
    """
    near = written(matching(pairs, sets, "sketch", may_be_alike, percent), "pairs")
    return matching(near, sets, "shingles", are_alike, percent)


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80, key: str | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document, by links of at least ``percent`` Jaccard similarity.

    Shingles are runs of ``size`` words; a shorter text is one shingle. ``component_id`` is the smallest
    ``doc_id`` reachable by links. Texts without words link with nothing. Null ids take part and are
    never a component's id, unless it has no other. Repeated rows link like other copies.

    With ``key``, a column of longs that tells rows apart, the result has it too, and ``first``: whether the
    row has the smallest id and key of its group, null ids last.
    """
    spark = documents.sparkSession
    path = unique_folder(spark, "shingle-sets")
    write_sets(documents, path, size, key)
    stored = spark.read.schema(STORED).parquet(path)
    sets = stored.where("shingles is not null")
    members = written(region_members(sets, percent), "regions")
    links, roots, near = None, None, 0
    while True:
        far = 10 * near + 1
        pairs = written(possible_partners(members, near, far, percent), "pairs")
        found = alike(pairs, sets, percent)
        links = written(found if links is None else links.union(found), "links")
        roots = connected(links)
        members = members.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        region = Window.partitionBy("shingle")
        members = members.withColumn("apart", F.min("root").over(region) != F.max("root").over(region))
        members = written(members.where(F.col("apart") & (F.col("all") > far + 1)).drop("apart"), "regions")
        near = far
        if members.isEmpty():
            break
    placed = stored.select("doc_id", "row", "n", F.col("node").alias("of")).join(roots, F.col("of") == F.col("node"), "left")
    placed = placed.select("doc_id", "row", F.col("n").alias("n_shingles"), F.coalesce("root", "of").alias("group"))
    smallest = placed.where("group is not null").groupBy(F.col("group").alias("in")).agg(
        F.min("doc_id").alias("least"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("kept")
    )
    first = [F.col("row").alias(key), F.coalesce(F.col("row") == F.col("kept"), F.lit(True)).alias("first")] if key else []
    return placed.join(smallest, F.col("group") == F.col("in"), "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), *first)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the group of near copies that each belongs to."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
