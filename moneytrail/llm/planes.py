"""Token-id datasets stored as compressed bit or byte planes.

A dataset is a folder of Parquet files, so that any store Spark can reach holds it. Each row is one
run of whole documents: their ids and token counts, and the token ids cut into blocks of fixed size.
A block's ids are transposed into planes (all lowest bytes or bits together, and so on), each plane
is compressed on its own with zstandard, and ``ends`` tells where in ``data`` each plane ends. A
reader can so fetch one block, or only the planes it needs.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneytrail.llm.tokens import ID_BYTES, packer
from moneytrail.session import unique_folder

BLOCK_IDS = 1 << 16
#: Documents are gathered into one row until it holds so many ids.
ROW_IDS = 1 << 18
STORED = "part int, first long, n_ids long, doc_ids array<long>, counts array<long>, ends array<long>, data binary"


def to_planes(ids: np.ndarray, bits: bool) -> np.ndarray:
    """The planes of a block of unsigned 32-bit ids, one in each line, lowest first."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES)
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1) if bits else np.ascontiguousarray(octets.T)


def from_planes(planes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of a block from its 4 byte planes or 32 bit planes."""
    if len(planes) > ID_BYTES:
        planes = np.packbits(np.unpackbits(planes, axis=1, count=n).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def compress(ids: np.ndarray, bits: bool = False, level: int = 1) -> tuple[bytes, list[int]]:
    """Compressed planes of all blocks of ``ids``, and where each plane ends."""
    import zstandard

    squeeze = zstandard.ZstdCompressor(level=level).compress
    planes = [squeeze(p.tobytes()) for i in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[i : i + BLOCK_IDS], bits)]
    return b"".join(planes), np.cumsum([len(p) for p in planes], dtype=np.int64).tolist()


def expand(data: bytes, ends: list[int], n: int) -> np.ndarray:
    """The ``n`` ids that ``compress`` stored."""
    import zstandard

    if not n:
        return np.zeros(0, "<u4")
    restore, blocks = zstandard.ZstdDecompressor().decompress, -(-n // BLOCK_IDS)
    each, starts = len(ends) // blocks, [0, *ends]
    out = []
    for b in range(blocks):
        planes = [np.frombuffer(restore(data[starts[k] : ends[k]]), np.uint8) for k in range(b * each, (b + 1) * each)]
        out.append(from_planes(np.stack(planes), min(BLOCK_IDS, n - b * BLOCK_IDS)))
    return np.concatenate(out)


def _encode(tokenizer_path: str, end_id: int, bits: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, doc_ids, packed, size = TaskContext.get().partitionId(), 0, [], [], 0

        def stored() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(packed), "<u4")
            data, ends = compress(ids, bits)
            values = (part, first, len(ids), doc_ids, [len(x) // ID_BYTES for x in packed], ends, data)
            types = (pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary())
            names = ("part", "first", "n_ids", "doc_ids", "counts", "ends", "data")
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        for batch in batches:
            texts = (x.as_py() for x in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), packer(tokenizer_path).pack(texts), strict=True):
                doc_ids.append(doc_id)
                packed.append(ids + end)
                size += len(packed[-1]) // ID_BYTES
                if size >= ROW_IDS:
                    yield stored()
                    first, doc_ids, packed, size = first + size, [], [], 0
        if doc_ids:
            yield stored()

    return run


def write_token_ids(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, bits: bool = False) -> None:
    """Encode ``text`` of all rows and store the ids at ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows each document. Null texts are empty, null ids come first, rows that share a
    ``doc_id`` are ordered by a hash of their text, and an empty table gives an empty dataset.
    """
    documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    ).select("doc_id", "text").mapInArrow(_encode(tokenizer_path, end_id, bits), STORED).write.parquet(path)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for x in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            ids, counts = expand(x["data"], x["ends"], x["n_ids"]), np.array(x["counts"], np.int64)
            ends = np.cumsum(counts)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - counts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x["doc_ids"], pa.int64()), pa.array(x["start"] + ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's place among all ids, its token count and the checksum of its decoded ids."""
    stored = spark.read.schema(STORED).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("ids"))  # a row for each writing task
    starts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(starts), "part").select(
        (F.col("before") + F.col("first")).alias("start"), "n_ids", "doc_ids", "counts", "ends", "data"
    ).mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_id_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents' token ids and report, from the stored files, where each lies and its checksum."""
    path = unique_folder(spark, "token-ids")
    write_token_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_digests(spark, path)
