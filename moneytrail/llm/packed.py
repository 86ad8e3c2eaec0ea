"""Columns of numbers packed into few rows, so that shuffles move bytes instead of millions of small rows.

A row holds the numbers of one part of the range of hashes. Bytes of equal rank lie together, so
that sorted or small numbers compress well. Sets of hashes are kept as bits of a fixed number of slots.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of a set of hashes, one bit each: 16 MB whatever the input.
SLOT_BITS = 27
#: Bits of a hash that are kept where only rare mistakes matter.
KEPT_BITS = 44


def planes(x: np.ndarray) -> bytes:
    """Numbers as bytes, those of equal rank together."""
    return x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def unpacked(cells: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The numbers of a packed column, row after row."""
    width = np.dtype(kind).itemsize
    found = [np.ascontiguousarray(np.frombuffer(x.as_py(), np.uint8).reshape(width, -1).T).view(kind).ravel() for x in cells]
    return np.concatenate(found) if found else np.empty(0, kind)


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def dealt(kind: int, parts: int, hashes: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """``columns`` as one row for each part that ``hashes`` fall in, ascending by hash."""
    order = np.argsort(hashes, kind="stable")
    part = slots(hashes[order]) * parts >> SLOT_BITS
    cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
    bounds = list(pairwise([0, *cuts.tolist(), len(part)])) if len(part) else []
    rows = {"kind": pa.array([kind] * len(bounds), pa.int32()), "part": pa.array([int(part[a]) for a, _ in bounds], pa.int32())}
    for name, x in columns.items():
        x = x[order]
        rows[name] = pa.array([planes(x[a:b]) for a, b in bounds], pa.binary())
    return pa.RecordBatch.from_pydict(rows)


def gap_rows(parts: int, kind: int, seeds: np.ndarray) -> pa.RecordBatch:
    """Hashes in order, cut to ``KEPT_BITS``, each as its distance from the one before it in its part."""
    batch = dealt(kind, parts, seeds, {"gaps": seeds})
    gaps = [np.diff(unpacked([x], np.uint64) >> np.uint64(64 - KEPT_BITS), prepend=np.uint64(0)) for x in batch["gaps"]]
    return batch.set_column(2, "gaps", pa.array([planes(x) for x in gaps], pa.binary()))


def from_gaps(rows: pa.Table) -> np.ndarray:
    found = [np.cumsum(unpacked([x], np.uint64)) for x in rows["gaps"]]
    return np.concatenate(found) if found else np.empty(0, np.uint64)


class SlotSet:
    """A set of hashes by their leading bits: it never misses a member, and may take others for members."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(1 << SLOT_BITS - 3, np.uint8) if bits is None else bits

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = slots(hashes)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    def add(self, rows: DataFrame, parts: int, column: str) -> SlotSet:
        """Add the packed hashes of ``column``, dealt by themselves; each part sends its own stretch of bits."""

        def bits(group: pa.Table) -> pa.Table:
            part = group["part"][0].as_py()
            first, stop = (part << SLOT_BITS) // parts >> 3, ((part + 1) << SLOT_BITS) // parts + 8 >> 3
            at = np.sort(slots(unpacked(group[column], np.uint64)))
            found = np.zeros(min(stop, 1 << SLOT_BITS - 3) - first, np.uint8)
            byte = np.flatnonzero(np.insert(at[1:] >> 3 != at[:-1] >> 3, 0, True)[: len(at)])
            if len(at):
                found[(at[byte] >> 3) - first] = np.bitwise_or.reduceat(np.uint8(1) << (at & 7).astype(np.uint8), byte)
            return pa.table({"first": pa.array([first], pa.int64()), "bits": pa.array([found.tobytes()], pa.binary())})

        for first, found in rows.select("part", F.col(column)).groupBy("part").applyInArrow(bits, "first long, bits binary").collect():
            self.bits[first : first + len(found)] |= np.frombuffer(found, np.uint8)
        return self
