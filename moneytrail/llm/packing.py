"""Packing documents into as few fixed-length token sequences as possible.

Only lengths matter for packing, so the whole table is packed by its counts per length: first every
pair of lengths that provably belongs together is fixed (Martello and Toth's dominance criterion: a
sequence that no other choice for its longest piece can beat), which shrinks the instance, then the
rest goes best-fit, longest first. The driver sees at most one count for each length; Spark then
hands every piece the next free place for its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm.running import with_running_total
from moneytrail.llm.tokens import ID_BYTES, packer
from moneytrail.session import checkpoint_root

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: So many sequences hold pieces of these lengths.
Pattern = tuple[int, tuple[int, ...]]


def fix_dominating(counts: np.ndarray) -> list[Pattern]:
    """Take out of ``counts`` (pieces by length, up to the capacity) every sequence that dominates all others.

    For a piece, the longest partner that fits dominates if it fills the sequence exactly or if no
    two pieces fit together in its place; a piece with no partner stays alone.
    """
    capacity, fixed, found = len(counts) - 1, [], True
    while found:
        found = False
        for j in range(capacity, 0, -1):
            while counts[j]:
                room = capacity - j
                counts[j] -= 1
                partners = np.flatnonzero(counts[: room + 1])
                counts[j] += 1
                if not len(partners):
                    n, pattern = int(counts[j]), (j,)
                else:
                    k, least = int(partners[-1]), int(partners[0])
                    two = least + (least if counts[least] - (least == j) > 1 else int(partners[1]) if len(partners) > 1 else capacity)
                    if k != room and two <= room:
                        break
                    n, pattern = int(counts[j] // 2 if j == k else min(counts[j], counts[k])), (j, k)
                for length in pattern:
                    counts[length] -= n
                fixed.append((n, pattern))
                found = True
    return fixed


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Pack pieces, given by their number for each length, longest first, each where least room is left."""
    capacity = len(counts) - 1
    open_by_room: dict[int, list[Pattern]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, capacity) if open_by_room.get(r)), capacity)
            n, pattern = open_by_room[room].pop() if open_by_room.get(room) else (left, ())
            each = min(room // length, left)
            used = min(n, left // each)
            if n > used and pattern:
                open_by_room[room].append((n - used, pattern))
            open_by_room[room - each * length].append((used, pattern + (length,) * each))
            left -= used * each
    return [x for some in open_by_room.values() for x in some]


def places(patterns: list[Pattern], capacity: int) -> tuple[np.ndarray, ...]:
    """Places by length: for each run of them, its key (length and first number), sequence id and offset, sorted by key."""
    runs, sequence = defaultdict(list), 0
    for n, lengths in patterns:
        offset = 0
        for length in lengths:
            runs[length].append((n, sequence, offset))
            offset += length
        sequence += n
    table = []
    for length, own in sorted(runs.items()):
        number = 0
        for n, first, offset in own:
            table.append(((length << 48) + number, first, offset))
            number += n
    return tuple(np.array(table, np.int64).reshape(-1, 3).T)


def _cut(tokenizer_path: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            texts = (x.as_py() for x in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), packer(tokenizer_path).pack(texts), strict=True):
                ids += end
                n = len(ids) // ID_BYTES
                first = n % capacity or capacity
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = max(0, stop - capacity)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start * ID_BYTES : stop * ID_BYTES])))
            if not rows:
                continue
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's pieces with the sequence that holds them and their offset there.

    A document is the ids of its ``text`` (null: none) and ``end_id``. Only documents longer than
    ``capacity`` are cut, into full pieces after a first one that may be shorter. The result has
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``; an empty table gives no rows.
    Reruns over the same rows pack alike.
    """
    checkpoint_root(documents.sparkSession)
    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(tokenizer_path, capacity, end_id), PIECES)
    pieces = pieces.withColumn("key", F.xxhash64("doc_id", "piece", "ids_crc32")).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    total = int(counts.sum())
    patterns = fix_dominating(counts)
    patterns += best_fit(counts)
    table = documents.sparkSession.sparkContext.broadcast(places(patterns, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = table.value
        for batch in batches:
            wanted = (batch["length"].to_numpy() << 48) + batch["number"].to_numpy()
            at = np.searchsorted(keys, wanted, "right") - 1
            columns = [*batch.columns[:-1], pa.array(sequences[at] + wanted - keys[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = with_running_total(pieces, ["length"], "key", F.lit(1), "number", total)
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", F.col("number").cast("long")).mapInArrow(
        place, f"{PIECES}, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
