"""Inputs of the jobs of one data folder: the raw tables and the staged tables built from them.

``Inputs`` builds every staged table lazily from the raw tables. Jobs use
``Inputs.shared``, which replaces the stored tables on first use in a session
and then reads them, with column pruning and filter pushdown. After
``Inputs.read_built``, jobs read the tables of the last daily rebuild instead
and stage nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moneytrail.operators import accounts as acc
from moneytrail.operators import blocklog, ledger, patterns, report
from moneytrail.schemas import DEFAULT_DATASET_SIZE
from moneytrail.session import checkpoint_root, job_folder
from moneytrail.sources import sinks, tables


class Inputs:
    """The raw tables of ``data_dir`` and the staged tables built from them."""

    def __init__(self, spark: SparkSession, data_dir: str, dataset_size: str = DEFAULT_DATASET_SIZE):
        self.spark = spark
        self.data_dir = data_dir
        self.dataset_size = dataset_size

    # Raw tables.
    @cached_property
    def transfers(self) -> DataFrame:
        return tables.read_transfers(self.spark, self.data_dir)

    @cached_property
    def bank_accounts(self) -> DataFrame:
        return tables.read_bank_accounts(self.spark, self.data_dir)

    @cached_property
    def pattern_log(self) -> DataFrame:
        return tables.read_pattern_log(self.spark, self.data_dir)

    @cached_property
    def typology_notes(self) -> DataFrame:
        return tables.read_typology_notes(self.spark, self.data_dir)

    # Staged tables.
    @cached_property
    def block_lines(self) -> DataFrame:
        return blocklog.block_data_lines(self.pattern_log)

    @cached_property
    def flat_patterns(self) -> DataFrame:
        return blocklog.split_block_rows(self.block_lines)

    @cached_property
    def patterns(self) -> DataFrame:
        return patterns.stage_patterns(self.flat_patterns, self.dataset_size)

    @cached_property
    def survivors(self) -> DataFrame:
        """Staged ledger rows before labelling (one row per surviving raw transfer)."""
        return ledger.keyed_survivors(self.transfers, self.dataset_size)

    @cached_property
    def staged(self) -> DataFrame:
        return ledger.label_transactions(self.survivors, self.patterns)

    @cached_property
    def attacks(self) -> DataFrame:
        return patterns.build_attacks(self.patterns)

    @cached_property
    def typologies(self) -> DataFrame:
        return patterns.build_typologies(self.attacks, self.typology_notes)

    @cached_property
    def report(self) -> DataFrame:
        return report.report_from_survivors(self.survivors, self.patterns, self.attacks, self.typologies)

    @cached_property
    def master(self) -> DataFrame:
        """Account master with clean bank ids and trimmed account numbers."""
        return acc.normalize_accounts(self.bank_accounts)

    @cached_property
    def staged_accounts(self) -> DataFrame:
        return acc.stage_accounts(self.bank_accounts, self.staged)

    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str, dataset_size: str = DEFAULT_DATASET_SIZE) -> Inputs:
        """The session's stored inputs of ``data_dir`` (built on first use).

        The stored tables reflect the input files when they were first used
        in this session; start a new session to pick up replaced inputs.
        """
        checkpoint_root(spark)
        key = _key(spark, data_dir, dataset_size)
        found = _SHARED.get(key)
        if found is None:
            found = _SHARED[key] = StoredInputs(spark, data_dir, dataset_size)
        return found

    @classmethod
    def read_built(
        cls, spark: SparkSession, data_dir: str, tables_dir: str, dataset_size: str = DEFAULT_DATASET_SIZE
    ) -> Inputs:
        """Let this session's jobs over ``data_dir`` read the tables that a rebuild has written to ``tables_dir``."""
        found = _SHARED[_key(spark, data_dir, dataset_size)] = BuiltInputs(spark, data_dir, dataset_size)
        found.folder = tables_dir.rstrip("/")
        return found


def _key(spark: SparkSession, data_dir: str, dataset_size: str) -> tuple[str, str, str]:
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), dataset_size


_SHARED: dict[tuple[str, str, str], Inputs] = {}


class StoredInputs(Inputs):
    """Inputs whose staged tables are written once and then read from storage.

    Each data folder has one folder of tables under the session's checkpoint
    root. A later session replaces them; two sessions at once need checkpoint
    folders of their own.
    """

    @cached_property
    def folder(self) -> str:
        return job_folder(self.spark, f"tables/{self.dataset_size}", self.data_dir)

    def _table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return sinks.replace_table(build(), f"{self.folder}/{name}")

    @cached_property
    def patterns(self) -> DataFrame:
        return self._table("stg_patterns", lambda: patterns.stage_patterns(self.flat_patterns, self.dataset_size))

    @cached_property
    def staged(self) -> DataFrame:
        return self._table("stg_trans", lambda: ledger.label_transactions(self.survivors, self.patterns))

    @cached_property
    def attacks(self) -> DataFrame:
        return self._table("stg_attacks", lambda: patterns.build_attacks(self.patterns))

    @cached_property
    def typologies(self) -> DataFrame:
        return self._table("ref_attack_patterns", lambda: patterns.build_typologies(self.attacks, self.typology_notes))

    @cached_property
    def staged_accounts(self) -> DataFrame:
        return self._table("stg_accounts", lambda: acc.stage_accounts(self.bank_accounts, self.staged))

    @cached_property
    def report(self) -> DataFrame:
        """The report in time order, partitioned by month (``txn_month``), so that period queries skip other months."""
        path = f"{self.folder}/all_transactions"
        sinks.write_report(report.all_transactions(self.staged, self.attacks, self.typologies), path)
        return self.spark.read.parquet(path)


class BuiltInputs(StoredInputs):
    """Inputs whose staged tables a rebuild has already written."""

    folder: str

    def _table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    @cached_property
    def report(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/all_transactions")
