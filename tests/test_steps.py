"""Single-step jobs agree with the builds they are part of."""

from __future__ import annotations

from moneytrail.plans import staging, steps
from moneytrail.plans.inputs import Inputs
from moneytrail.schemas import STAGED_TRANSFER_COLUMNS


def _same(a, b):
    cols = a.columns

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    got = sorted((tuple(r) for r in a.select(*cols).collect()), key=key)
    want = sorted((tuple(r) for r in b.select(*cols).collect()), key=key)
    assert got == want


def test_steps_compose_to_the_staged_tables(spark, odd_dir):
    i = Inputs.shared(spark, odd_dir)
    _same(steps.label_transactions(spark, odd_dir), staging.stage_transactions(spark, odd_dir).select(*STAGED_TRANSFER_COLUMNS))
    _same(steps.distinct_attacks(spark, odd_dir), staging.build_attacks(spark, odd_dir))
    _same(steps.distinct_typologies(spark, odd_dir), staging.build_typologies(spark, odd_dir))
    report = staging.all_transactions_report(spark, odd_dir)
    attached = steps.attach_attack(spark, odd_dir).withColumnRenamed("Timestamp", "transaction_timestamp")
    _same(attached, report.drop("status"))
    assert steps.dedup_transactions(spark, odd_dir).count() == i.survivors.count()
    assert steps.union_groups(spark, odd_dir).count() == i.transfers.count()
    assert steps.with_block_metadata(spark, odd_dir).count() == steps.assign_blocks(spark, odd_dir).count()
