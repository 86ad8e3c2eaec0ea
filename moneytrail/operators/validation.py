"""Validate raw ledger rows and set aside the defective ones without stopping the load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.cleaning import is_integer_text, parse_event_time, strip_ws

log = logging.getLogger(__name__)

# Defect reasons, in the order they are checked and listed.
REASONS = ["bad_time", "bad_bank", "no_account", "no_amount", "negative_amount", "no_flag"]

QUARANTINE_COLUMNS = [
    "risk_type",
    "Timestamp",
    "From_Bank",
    "Account",
    "To_Bank",
    "Account_4",
    "Amount_Received",
    "Amount_Paid",
    "Is_Laundering",
]


def _bad_bank(c: str) -> F.Column:
    return F.col(c).isNull() | ~is_integer_text(c)


def _no_account(c: str) -> F.Column:
    return F.col(c).isNull() | (strip_ws(c) == "")


def defect_reasons() -> F.Column:
    """The list of defects of a raw ledger row, in check order (empty when the row is clean)."""
    checks = {
        "bad_time": parse_event_time("Timestamp").isNull(),
        "bad_bank": _bad_bank("From_Bank") | _bad_bank("To_Bank"),
        "no_account": _no_account("Account") | _no_account("Account_4"),
        "no_amount": F.col("Amount_Received").isNull() | F.col("Amount_Paid").isNull(),
        "negative_amount": (F.col("Amount_Received") < 0) | (F.col("Amount_Paid") < 0),
        "no_flag": F.col("Is_Laundering").isNull(),
    }
    return F.array_compact(F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in REASONS]))


def with_defects(raw: DataFrame) -> DataFrame:
    """Raw rows with their ``reasons`` list."""
    return raw.withColumn("reasons", defect_reasons())


def quarantine_bad_transfers(raw: DataFrame) -> DataFrame:
    """Raw rows with at least one defect, each with its reasons; repeats are listed each time."""
    return with_defects(raw).where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS, "reasons")


def split_and_store(raw: DataFrame, clean_path: str, quarantine_path: str) -> dict[str, int]:
    """Write clean rows and quarantined rows to their own tables; log and return counts per reason.

    Rows are tagged once and written by two writers from the stored tagged
    table, so the ledger is validated in a single pass.
    """
    tagged = with_defects(raw)
    tagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)
    bad = tagged.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS, "reasons")
    bad.write.mode("overwrite").parquet(quarantine_path)
    stored = raw.sparkSession.read.parquet(quarantine_path)
    counts = {r: 0 for r in REASONS}
    for row in stored.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect():
        counts[row["reason"]] = row["count"]
    for reason in REASONS:
        log.info("quarantined rows with %s: %d", reason, counts[reason])
    return counts
