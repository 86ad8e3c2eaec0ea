"""Jobs that build the staged tables and the report from the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneytrail.operators import accounts as acc
from moneytrail.operators import blocklog, quality
from moneytrail.operators import report as rep
from moneytrail.plans.inputs import Inputs
from moneytrail.schemas import REPORT_COLUMNS


def flatten_pattern_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat pattern rows: one row per valid transfer line inside a block of each group's log.

    An expected group (HI, LI) without log lines gets a warning (and no rows).
    """
    i = Inputs.shared(spark, data_dir)
    blocklog.warn_missing_logs(i.pattern_log)
    return i.flat_patterns


def pattern_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block lines that do not give eleven valid fields."""
    return blocklog.quarantined_lines(Inputs.shared(spark, data_dir).block_lines)


def pattern_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per block of each log with its header, size and defects."""
    return blocklog.audit_blocks(Inputs.shared(spark, data_dir).pattern_log)


def stage_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed, cleaned pattern rows of both groups (repeats kept)."""
    return Inputs.shared(spark, data_dir).patterns


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated, keyed, cleaned and labelled ledger."""
    return Inputs.shared(spark, data_dir).staged


def build_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per attempt with at least one transfer line."""
    return Inputs.shared(spark, data_dir).attacks


def build_typologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct attempt names with their hand-kept descriptions."""
    return Inputs.shared(spark, data_dir).typologies


def stage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-master rows with balance, attempts, transfers and laundered value."""
    return Inputs.shared(spark, data_dir).staged_accounts


def stage_accounts_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account measures computed within each group separately."""
    i = Inputs.shared(spark, data_dir)
    return acc.stage_accounts_by_group(i.bank_accounts, i.staged)


def all_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The investigator report: every staged transfer with attempt, typology and status."""
    return Inputs.shared(spark, data_dir).report.select(*REPORT_COLUMNS)


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transfers that belong to no known attempt."""
    return rep.orphan_transactions(Inputs.shared(spark, data_dir).report)


def outgoing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paying account: debited, sent, attempts and laundered value sent."""
    return acc.outgoing_stats(Inputs.shared(spark, data_dir).staged)


def incoming_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiving account: credited, received, attempts and laundered value received."""
    return acc.incoming_stats(Inputs.shared(spark, data_dir).staged)


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen declared column checks on the built tables."""
    i = Inputs.shared(spark, data_dir)
    return quality.run_checks(
        {
            "stg_patterns": i.patterns,
            "stg_trans": i.staged,
            "stg_attacks": i.attacks,
            "ref_attack_patterns": i.typologies,
            "stg_accounts": i.staged_accounts,
        }
    )


def validate_account_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects of the account master: missing keys, repeats, padding, overlap and owner conflicts."""
    return quality.validate_account_master(Inputs.shared(spark, data_dir).bank_accounts)


def entity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account measures rolled up to the owning entity."""
    return acc.entity_rollup(Inputs.shared(spark, data_dir).staged_accounts)


def top_laundering_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, the 100 master accounts with the highest laundering value."""
    return acc.top_laundering_accounts(Inputs.shared(spark, data_dir).staged_accounts)


def quarantine_bad_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger rows with defects and their reasons."""
    from moneytrail.operators.validation import quarantine_bad_transfers as quarantine

    return quarantine(Inputs.shared(spark, data_dir).transfers)
