"""Read the input tables of a data folder.

A data folder holds one Parquet table per input: ``transfers``,
``bank_accounts``, ``pattern_log`` and ``typology_notes``. Each table carries
the group (``risk_type``) of the file its rows came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger rows of both groups: the eleven transfer columns and ``risk_type``."""
    return read_table(spark, data_dir, "transfers")


def read_bank_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw account-master rows of both groups."""
    return read_table(spark, data_dir, "bank_accounts")


def read_pattern_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each group's laundering-attempt log: ``line_no, risk_type, line``."""
    return read_table(spark, data_dir, "pattern_log")


def read_typology_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-kept description per attempt name."""
    return read_table(spark, data_dir, "typology_notes")
