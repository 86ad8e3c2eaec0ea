"""Properties of the staging build that hold for any input."""

from __future__ import annotations

from pyspark.sql import functions as F

from moneytrail.operators import ledger
from moneytrail.operators.report import all_transactions, orphan_transactions
from moneytrail.plans.inputs import Inputs


def _same(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedup_is_idempotent(spark, odd_dir):
    raw = Inputs(spark, odd_dir).transfers
    once = ledger.dedup_transactions(raw)
    _same(ledger.dedup_transactions(once), once)


def test_staging_does_not_depend_on_partitioning(spark, odd_dir):
    i = Inputs(spark, odd_dir)
    base = ledger.stage_transactions(i.transfers, i.patterns)
    shuffled = ledger.stage_transactions(i.transfers.repartition(13, F.rand(7)), i.patterns.repartition(3))
    _same(base, shuffled)


def test_report_keeps_rows_and_flags_split_into_orphans_and_attempts(spark, odd_dir):
    i = Inputs(spark, odd_dir)
    staged = ledger.stage_transactions(i.transfers, i.patterns)
    report = all_transactions(staged, i.attacks, i.typologies)
    assert report.count() == staged.count()
    flagged = report.where(F.col("Is_Laundering") == 1).count()
    with_attack = report.where((F.col("Is_Laundering") == 1) & F.col("attack_id").isNotNull()).count()
    assert flagged == orphan_transactions(report).count() + with_attack
