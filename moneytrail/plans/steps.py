"""Single steps of the staging and report builds, runnable on their own over a data folder.

Each job applies one step to the tables it needs, so the step's output can be
inspected, timed or stored separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.operators import accounts as acc
from moneytrail.operators import blocklog, investigate, ledger, patterns
from moneytrail.operators import report as rep
from moneytrail.plans.inputs import Inputs


def assign_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty log line with its block number and the marker it lies under."""
    return blocklog.assign_blocks(blocklog.clean_lines(Inputs.shared(spark, data_dir).pattern_log))


def with_block_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty log line with its block's pattern name and details."""
    blocked = blocklog.assign_blocks(blocklog.clean_lines(Inputs.shared(spark, data_dir).pattern_log))
    return blocklog.with_block_metadata(blocked)


def union_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both groups' ledgers as one table, each row tagged with its group and the dataset size."""
    raw = Inputs.shared(spark, data_dir).transfers
    groups = {g: raw.where(F.col("risk_type") == g).drop("risk_type") for g in ("HI", "LI")}
    return ledger.union_groups(groups, dataset_size="Small")


def normalize_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger rows with parsed time, integer bank ids and trimmed accounts."""
    return ledger.normalize_transfers(Inputs.shared(spark, data_dir).transfers)


def normalize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-master rows with integer bank ids and trimmed account numbers."""
    return acc.normalize_accounts(Inputs.shared(spark, data_dir).bank_accounts)


def with_transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger rows with their transaction_id."""
    return ledger.with_transaction_id(Inputs.shared(spark, data_dir).transfers)


def with_attack_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat pattern rows with their attack_id."""
    return patterns.with_attack_id(Inputs.shared(spark, data_dir).flat_patterns.withColumn("dataset_size", F.lit("Small")))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surviving raw row per raw transfer key, across both groups."""
    return ledger.dedup_transactions(Inputs.shared(spark, data_dir).transfers)


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving ledger rows labelled with the attempt of each pattern row that lists them."""
    i = Inputs.shared(spark, data_dir)
    return ledger.label_transactions(i.survivors, i.patterns)


def distinct_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per attempt with a transfer line (the attempts table)."""
    return patterns.build_attacks(Inputs.shared(spark, data_dir).patterns)


def distinct_typologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per attempt name, with its description from the notes where one exists."""
    i = Inputs.shared(spark, data_dir)
    return patterns.build_typologies(i.attacks, i.typology_notes)


def attach_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ledger rows with their attempt's name, details and description."""
    i = Inputs.shared(spark, data_dir)
    return rep.attach_attack(i.staged, rep.attack_dimension(i.attacks, i.typologies))


def attach_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts with their typology description."""
    i = Inputs.shared(spark, data_dir)
    return rep.attach_typology(i.attacks, i.typologies)


def with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ledger rows with their alert status."""
    return rep.with_status(Inputs.shared(spark, data_dir).staged)


def attach_outgoing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned master rows with their outgoing statistics."""
    i = Inputs.shared(spark, data_dir)
    return acc.attach_outgoing(i.master, acc.outgoing_stats(i.staged))


def attach_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned master rows with their incoming statistics."""
    i = Inputs.shared(spark, data_dir)
    return acc.attach_incoming(i.master, acc.incoming_stats(i.staged))


def with_account_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned master rows with balance, attempts, transfers and laundered value."""
    return Inputs.shared(spark, data_dir).staged_accounts


def network_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged money flow between accounts per payment currency."""
    return investigate.network_flow(Inputs.shared(spark, data_dir).report, "account", True)
