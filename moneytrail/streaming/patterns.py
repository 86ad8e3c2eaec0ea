"""Flatten attempt logs incrementally as their lines arrive.

Each micro-batch holds the next lines of each group's log (ascending
line_no). The block state at the end of a batch (BEGIN lines so far and the
last marker, one row per group) is stored with the batch's output, and the
next batch starts from it, so numbering continues without gaps or repeats
and a block may span any number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.operators.blocklog import (
    DEFAULT_CHUNK_BITS,
    block_data_lines,
    carry_after,
    clean_lines,
    quarantined_lines,
    split_block_rows,
)
from moneytrail.streaming.epochs import EPOCH, read_before, write_epoch

STREAM_FLAT_COLUMNS = [
    "risk_type",
    "line_no",
    "attack_n",
    "pattern_name",
    "attack_details",
    "Timestamp",
    "Account",
    "Account_4",
    "Amount_Paid",
    "Is_Laundering",
]


def _paths(table: str) -> tuple[str, str, str]:
    root = table.rstrip("/")
    return f"{root}/rows", f"{root}/quarantine", f"{root}/state"


def last_carry(spark: SparkSession, state_path: str, epoch_id: int) -> DataFrame | None:
    """Block state after the latest epoch before ``epoch_id`` (one row per group), or None."""
    earlier = read_before(spark, state_path, epoch_id)
    if earlier is None:
        return None
    last = earlier.agg(F.max(EPOCH)).first()[0]
    if last is None:
        return None
    rows = earlier.where(F.col(EPOCH) == last).select("risk_type", "begins_before", "open_marker")
    # One row per group: bring it into this batch's plan as a small literal table.
    return spark.createDataFrame(rows.collect(), rows.schema)


def flatten_batch(spark: SparkSession, batch: DataFrame, table: str, epoch_id: int, chunk_bits: int = DEFAULT_CHUNK_BITS) -> None:
    """Flatten one batch of log lines, continuing from the stored block state."""
    rows_path, quarantine_path, state_path = _paths(table)
    carry = last_carry(spark, state_path, epoch_id)
    data = block_data_lines(batch, chunk_bits, carry)
    write_epoch(split_block_rows(data), rows_path, epoch_id)
    write_epoch(quarantined_lines(data), quarantine_path, epoch_id)
    write_epoch(carry_after(clean_lines(batch), carry), state_path, epoch_id)


def start_flatten_stream(stream: DataFrame, table: str, checkpoint: str, chunk_bits: int = DEFAULT_CHUNK_BITS):
    """Flatten log lines as they arrive into ``table/rows`` and ``table/quarantine``."""
    spark = stream.sparkSession

    def each(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            flatten_batch(spark, batch, table, epoch_id, chunk_bits)
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_flat_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(_paths(table)[0]).select(*STREAM_FLAT_COLUMNS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(_paths(table)[1]).drop(EPOCH)
