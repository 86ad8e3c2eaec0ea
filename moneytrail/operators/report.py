"""The investigator report ``all_transactions``.

Every staged ledger row with its attempt, typology description and alert
status. Almost every row has no attempt (``attack_id`` is NULL), and a join on
a NULL key would send all of those rows to one reducer. So the unlabelled rows
skip the join altogether and only labelled rows meet the attempt dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.cleaning import alert_status
from moneytrail.operators.ledger import label_by_transaction
from moneytrail.schemas import REPORT_COLUMNS


def with_status(df: DataFrame) -> DataFrame:
    """Add ``status``: 'High Alert' when the laundering flag is 1, else 'Normal'."""
    return df.withColumn("status", alert_status("Is_Laundering"))


def attach_typology(df: DataFrame, typologies: DataFrame) -> DataFrame:
    """Add ``pattern_description`` by ``pattern_name``; the typology table is one row per name."""
    return df.join(typologies.select("pattern_name", "pattern_description"), "pattern_name", "left")


def attack_dimension(attacks: DataFrame, typologies: DataFrame) -> DataFrame:
    """attack_id with its name, details and typology description."""
    return attacks.select("attack_id", "pattern_name", "attack_details").join(
        typologies.select("pattern_name", "pattern_description"), "pattern_name", "left"
    )


def attach_attack(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add pattern_name, attack_details and pattern_description by attack_id.

    Rows without an attack_id get NULLs without a join; rows with one take the
    attack_id from the dimension, NULL when it has no such attempt.
    """
    dims = dimension.select(
        F.col("attack_id").alias("dim_attack_id"), "pattern_name", "attack_details", "pattern_description"
    )
    unlabelled = staged.where(F.col("attack_id").isNull()).withColumns(
        {
            "pattern_name": F.lit(None).cast("string"),
            "attack_details": F.lit(None).cast("string"),
            "pattern_description": F.lit(None).cast("string"),
        }
    )
    labelled = (
        staged.where(F.col("attack_id").isNotNull())
        .join(dims, F.col("attack_id") == F.col("dim_attack_id"), "left")
        .withColumn("attack_id", F.col("dim_attack_id"))
        .drop("dim_attack_id")
    )
    return unlabelled.unionByName(labelled)


def all_transactions(staged: DataFrame, attacks: DataFrame, typologies: DataFrame) -> DataFrame:
    """The 19-column report, one row per staged ledger row."""
    joined = attach_attack(staged, attack_dimension(attacks, typologies))
    return joined.withColumn("status", alert_status("Is_Laundering")).withColumnRenamed(
        "Timestamp", "transaction_timestamp"
    ).select(*REPORT_COLUMNS)


def orphan_transactions(report: DataFrame) -> DataFrame:
    """Transfers flagged as laundering that belong to no known attempt."""
    return report.where((F.col("Is_Laundering") == 1) & F.col("attack_id").isNull()).select(
        "transaction_id",
        "risk_type",
        "transaction_timestamp",
        "From_Bank",
        "Account",
        "To_Bank",
        "Account_4",
        "Amount_Paid",
        "Payment_Currency",
        "Payment_Format",
    )


def enriched_labels(patterns: DataFrame, attacks: DataFrame, typologies: DataFrame) -> DataFrame:
    """Pattern-row labels with their attempt's name, details and description.

    Built on the pattern side (a small fraction of the ledger), so the ledger
    itself needs only one join, on a key that is never NULL.
    """
    return patterns.select("transaction_id", "risk_type", "attack_id").join(
        attack_dimension(attacks, typologies), "attack_id", "left"
    )


def report_from_survivors(survivors: DataFrame, patterns: DataFrame, attacks: DataFrame, typologies: DataFrame) -> DataFrame:
    """The report built straight from ledger survivors: one label join instead of a label join plus a dimension join.

    Equal to ``all_transactions(label_transactions(survivors, patterns), attacks, typologies)``:
    every attempt a pattern row names is an attempt of ``attacks``.
    """
    joined = label_by_transaction(survivors, enriched_labels(patterns, attacks, typologies))
    return (
        joined.withColumn("status", alert_status("Is_Laundering"))
        .withColumnRenamed("Timestamp", "transaction_timestamp")
        .select(*REPORT_COLUMNS)
    )
