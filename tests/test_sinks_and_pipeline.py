"""Writers and the daily rebuild: round trips, reruns and quarantine counts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from moneytrail.operators import validation
from moneytrail.plans.inputs import Inputs
from moneytrail.sources import sinks, tables


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def test_report_is_stored_by_month_in_order(spark, small_dir):
    report = Inputs.shared(spark, small_dir).report.drop("txn_month")
    out = _fresh("report-") + "/all_transactions"
    sinks.write_report(report, out, partitions=6)
    stored = spark.read.parquet(out)
    assert stored.count() == report.count()
    months = {r[0] for r in stored.select("txn_month").distinct().collect()}
    assert months == {r[0] for r in report.select(F.date_format("transaction_timestamp", "yyyy-MM")).distinct().collect()}
    placed = stored.where("txn_month is not null").select(
        "txn_month", "transaction_timestamp", "Account", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    rows = sorted(placed.collect(), key=lambda r: (r.txn_month, r.file, r.row))
    keys = [(r.txn_month, r.transaction_timestamp, r.Account is not None, r.Account or "") for r in rows]
    assert len({r.file for r in rows}) > 1 and keys == sorted(keys)


def test_top_alerts_are_the_same_for_any_cut(spark, small_dir):
    from moneytrail.operators import investigate

    report = Inputs.shared(spark, small_dir).report
    alerts = report.where("status = 'High Alert' and transaction_timestamp is not null")
    amounts = [r[0] for r in alerts.select("Amount_Paid").collect()]
    known = sorted((a for a in amounts if a is not None), reverse=True)
    for k in (1, 5, 1001):
        got = sorted(r.amount_rank for r in investigate.high_risk_ledger(report, None, None, k).collect())
        ranks = sorted(1 + (len(known) if a is None else sum(b > a for b in known)) for a in amounts)
        assert got == [r for r in ranks if r <= k]


def test_quarantine_split_counts_each_reason(spark, odd_dir):
    raw = tables.read_transfers(spark, odd_dir)
    root = _fresh("quarantine-")
    counts = validation.split_and_store(raw, root + "/clean", root + "/quarantine")
    bad = spark.read.parquet(root + "/quarantine")
    clean = spark.read.parquet(root + "/clean")
    assert bad.count() + clean.count() == raw.count()
    exploded = {r[0]: r[1] for r in bad.select(F.explode("reasons")).groupBy("col").count().collect()}
    assert {k: v for k, v in counts.items() if v} == exploded
    assert counts["bad_time"] > 0


def test_period_query_prunes_month_partitions(spark, small_dir):
    import contextlib
    import io

    from moneytrail.operators import investigate

    stored = Inputs.shared(spark, small_dir).report
    top = investigate.high_risk_ledger(stored)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        top.explain("formatted")
    plan = buf.getvalue()
    pruning = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert pruning and "txn_month" in pruning[0]
    assert "PushedFilters" in plan
    assert top.count() == investigate.high_risk_ledger(stored.drop("txn_month")).count()
