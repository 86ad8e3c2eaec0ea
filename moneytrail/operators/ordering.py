"""Numbering and ranking rows per group without sending a group to one task.

A plain ``row_number()`` over ``partitionBy(group).orderBy(time)`` sorts every
row of a group in one task. One account (a clearing account, a cash desk) can
hold a large share of the ledger, so numbering is done in two levels:

1. rows are cut into (group, minute) buckets; each bucket's row count is a
   small aggregate, and a window over the bucket counts of a group gives each
   bucket the number of rows before it. A group has at most one bucket per
   minute of the (fixed) time span, so this window is bounded.
2. within a bucket, rows are numbered by time and shifted by the bucket's
   offset. A bucket only holds the rows of one group in one minute.

NULL times form the last bucket of their group. Group columns must not be
NULL (callers drop rows without a group first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket of NULL times: after every real minute (minutes since 1970).
LAST_BUCKET = 2**62
# Parts of a group that are ranked apart before their best rows meet.
RANKED_PARTS = 64


def top_ranked(df: DataFrame, k: int, by: Column, out_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows with rank 1..k in the order ``by`` within each group, all rows tied at the cut included.

    A row among a group's first k is among the first k of any part of it. So each group is cut into
    parts by a hash of the row, and only the first k of every part meet in one task.
    """
    part = "_part"
    parts = df.withColumn(part, F.pmod(F.xxhash64(*df.columns), F.lit(RANKED_PARTS)))
    first = parts.withColumn(out_col, F.rank().over(Window.partitionBy(*group_cols, part).orderBy(by))).where(F.col(out_col) <= k)
    ranked = first.drop(part).withColumn(out_col, F.rank().over(Window.partitionBy(*group_cols).orderBy(by)).cast("long"))
    return ranked.where(F.col(out_col) <= k)


def number_in_time_order(
    df: DataFrame, group_cols: list[str], time_col: str, out_col: str, total_col: str | None = None
) -> DataFrame:
    """Add ``out_col`` = 1..n per group in ``time_col`` order (NULL last, ties in any order).

    With ``total_col`` the group's row count is added as well.
    """
    bucket = "_minute_bucket"
    # Minutes since 1970 without the session time zone; NULL times share a bucket
    # after every real minute, and a non-NULL bucket keeps the join below a plain
    # equi-join, whose partitioning the last window reuses.
    minutes = F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time_col))
    x = df.withColumn(bucket, F.coalesce(minutes, F.lit(LAST_BUCKET)))
    counts = x.groupBy(*group_cols, bucket).agg(F.count("*").alias("_bucket_rows"))
    before = Window.partitionBy(*group_cols).orderBy(F.col(bucket)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_bucket_rows").over(Window.partitionBy(*group_cols)))
    offsets = offsets.drop("_bucket_rows")
    joined = x.join(offsets, [*group_cols, bucket], "inner")
    within = Window.partitionBy(*group_cols, bucket).orderBy(F.col(time_col).asc_nulls_last())
    return joined.withColumn(out_col, (F.col("_offset") + F.row_number().over(within)).cast("long")).drop(
        "_offset", bucket
    )
