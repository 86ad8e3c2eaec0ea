"""Optional filters of the investigation operators agree with filtering the full result."""

from __future__ import annotations

from pyspark.sql import functions as F

from moneytrail.operators import investigate
from moneytrail.plans.inputs import Inputs


def test_history_of_selected_accounts(spark, odd_dir):
    report = Inputs.shared(spark, odd_dir).report
    full = investigate.account_history(report)
    picked = full.select("bank", "account").distinct().orderBy("bank", "account").limit(3)
    part = investigate.account_history(report, picked)
    want = full.join(picked, ["bank", "account"], "left_semi")
    assert part.exceptAll(want).count() == 0 and want.exceptAll(part).count() == 0


def test_trail_of_selected_transfers(spark, odd_dir):
    report = Inputs.shared(spark, odd_dir).report
    ids = report.where(F.col("attack_id").isNotNull()).select("transaction_id", "attack_id").orderBy("transaction_id", "attack_id").limit(2)
    part = investigate.attack_trail(report, ids.select("transaction_id"))
    assert {r.attack_id for r in part.select("attack_id").distinct().collect()} == {r.attack_id for r in ids.collect()}


def test_network_flow_levels(spark, odd_dir):
    report = Inputs.shared(spark, odd_dir).report
    a = investigate.network_flow(report, "account", True)
    assert a.exceptAll(investigate.network_flow_accounts(report)).count() == 0
    b = investigate.network_flow(report, "bank", False)
    assert b.count() == investigate.network_flow_banks(report).count()
