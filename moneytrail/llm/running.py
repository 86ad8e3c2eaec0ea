"""Running totals and gapless numbers within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window task sorts, about.
ROWS_AT_ONCE = 200_000


def with_running_total(rows: DataFrame, groups: list[str], key: str, amount: Column, name: str, total_rows: int) -> DataFrame:
    """Add the sum of ``amount`` over the earlier rows of the same group, in an order given by ``key``.

    ``key`` is a column of well-spread long numbers. Each group is cut by it into slices that are
    summed apart, so a group with a third of all rows is still spread over tasks. Null groups count
    as one group. ``rows`` is read twice and must give the same rows each time.
    """
    slices = max(1, total_rows // ROWS_AT_ONCE)
    rows = rows.withColumn("_slice", F.pmod(F.col(key), F.lit(slices)))
    earlier = Window.partitionBy(*[f"_{g}" for g in groups]).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_slice").alias("_at"))
        .agg(F.sum(amount).alias("_amount"))
        .withColumn("_before", F.coalesce(F.sum("_amount").over(earlier), F.lit(0)))
        .drop("_amount")
    )
    same = F.col("_slice") == F.col("_at")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    inside = Window.partitionBy(*groups, "_slice").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(amount).over(inside), F.lit(0))
    return (
        rows.withColumn("_inside", total)
        .join(before, same)
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_slice", "_at", "_before", "_inside", *[f"_{g}" for g in groups])
    )
