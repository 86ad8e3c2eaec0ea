"""Staged attempt tables: keyed pattern rows, attempts and typologies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.keys import attack_key
from moneytrail.operators.ledger import normalize_transfers, with_transaction_id
from moneytrail.schemas import DEFAULT_DATASET_SIZE, TRANSFER_COLUMNS

STAGED_PATTERN_COLUMNS = [
    "risk_type",
    "line_no",
    "dataset_size",
    "transaction_id",
    *TRANSFER_COLUMNS,
    "attack_id",
    "attack_n",
    "pattern_name",
    "attack_details",
]

ATTACK_COLUMNS = ["attack_id", "attack_n", "pattern_name", "attack_details", "risk_type", "dataset_size"]


def with_attack_id(df: DataFrame) -> DataFrame:
    """Add ``attack_id``, a key of ``(attack_n, risk_type, dataset_size)``."""
    return df.withColumn("attack_id", attack_key(F.col("attack_n"), F.col("risk_type"), F.col("dataset_size")))


def stage_patterns(flat: DataFrame, dataset_size: str = DEFAULT_DATASET_SIZE) -> DataFrame:
    """Key and clean flat pattern rows (``stg_patterns``); repeats are kept.

    The transaction_id comes from the raw fields exactly as in the staged
    ledger, so the same transfer text gets the same id in both tables.
    """
    tagged = flat.withColumn("dataset_size", F.lit(dataset_size))
    keyed = with_attack_id(with_transaction_id(tagged))
    return normalize_transfers(keyed).select(*STAGED_PATTERN_COLUMNS)


def build_attacks(patterns: DataFrame) -> DataFrame:
    """One row per attempt that has at least one staged pattern row (``stg_attacks``)."""
    return (
        patterns.groupBy("risk_type", "attack_n")
        .agg(
            F.any_value("attack_id").alias("attack_id"),
            F.any_value("pattern_name").alias("pattern_name"),
            F.any_value("attack_details").alias("attack_details"),
            F.any_value("dataset_size").alias("dataset_size"),
        )
        .select(*ATTACK_COLUMNS)
    )


def build_typologies(attacks: DataFrame, notes: DataFrame | None = None) -> DataFrame:
    """One row per distinct attempt name (``ref_attack_patterns``).

    The description comes from the hand-kept notes when a note has exactly the
    same name, else NULL. Names only in the notes are left out.
    """
    names = attacks.select("pattern_name").distinct()
    if notes is None:
        return names.withColumn("pattern_description", F.lit(None).cast("string"))
    lookup = notes.select("pattern_name", "pattern_description").dropDuplicates(["pattern_name"])
    return names.join(lookup, "pattern_name", "left").select("pattern_name", "pattern_description")
