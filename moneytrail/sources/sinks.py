"""Writers for built tables.

Tables are replaced whole (``overwrite``), so a rerun of a job never doubles
rows, and Spark's file committer only publishes a table (with its
``_SUCCESS`` marker) once every task has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.schemas import PATTERN_ROW_COLUMNS
from moneytrail.session import unique_folder

MONTH_COLUMN = "txn_month"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing any earlier version; return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def written(rows: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``rows`` as a new Parquet table in the session's shared folder.

    Lost executors don't lose it. Unlike a checkpoint, it also forgets what the planner has inferred
    about its columns, which in loops of joins grows with every pass.
    """
    path = unique_folder(rows.sparkSession, name)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_month(report: DataFrame, time_col: str = "transaction_timestamp") -> DataFrame:
    """Add the partition column: ``yyyy-MM`` of the time, NULL for NULL times."""
    return report.withColumn(MONTH_COLUMN, F.date_format(F.col(time_col), "yyyy-MM"))


def clustered(report: DataFrame, sort_keys: tuple[str, ...], partitions: int | None = None) -> DataFrame:
    """Range-partition by (month, sort keys) and sort each partition, so files stay ordered.

    Range partitioning spreads a busy month over many files instead of one
    task, and each file covers a narrow time range, which lets Parquet min/max
    statistics skip files for time and account look-ups.
    """
    keys = [MONTH_COLUMN, *sort_keys]
    # Without an explicit count, adaptive execution sizes the output partitions from the data.
    ranged = report.repartitionByRange(partitions, *keys) if partitions else report.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def write_report(
    report: DataFrame,
    path: str,
    sort_keys: tuple[str, ...] = ("transaction_timestamp", "Account"),
    partitions: int | None = None,
    only_new_months: bool = False,
) -> None:
    """Store the report partitioned by month, rows ordered by time then payer within each month.

    NULL times go to their own partition. With ``only_new_months`` only the
    months present in ``report`` are replaced and other months stay untouched.
    """
    df = clustered(with_month(report), sort_keys, partitions)
    writer = df.write.mode("overwrite").partitionBy(MONTH_COLUMN)
    if only_new_months:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_pattern_rows(flat: DataFrame, path: str) -> None:
    """Export flat pattern rows as CSV with a 14-name header, one folder per group, overwriting."""
    (
        flat.select(*PATTERN_ROW_COLUMNS, "risk_type")
        .write.mode("overwrite")
        .partitionBy("risk_type")
        .option("header", True)
        .option("escape", '"')
        # Keep white space inside fields as written (accounts may carry tabs).
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` queryable by name in SQL for this session."""
    df.createOrReplaceTempView(name)
    return df
