"""Approximate queries stay within their error bounds; time-ordered numbering is a valid order."""

from __future__ import annotations

import contextlib
import io
import math
import os
import tempfile

from pyspark.sql import functions as F

from moneytrail.operators import investigate
from moneytrail.plans import investigations as inv
from moneytrail.plans import sql_statements as sql
from moneytrail.plans.inputs import Inputs
from tests.conftest import duck_for


def test_counterparty_estimates_within_bound(spark, odd_dir):
    est = {(r.bank, r.account): (r.approx_counterparties, r.legs) for r in inv.approx_counterparty_counts(spark, odd_dir).collect()}
    exact = {(r.bank, r.account): r.counterparties for r in inv.account_activity_span(spark, odd_dir).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k][0] - n) <= max(1, 0.15 * n)


def test_daily_active_estimates_within_bound(spark, odd_dir):
    con = duck_for(odd_dir)
    want = con.sql(
        sql._extra(
            """l AS (
  SELECT CAST(transaction_timestamp AS DATE) AS day, From_Bank AS b, Account AS a, status FROM all_transactions
  WHERE transaction_timestamp IS NOT NULL
  UNION ALL SELECT CAST(transaction_timestamp AS DATE), To_Bank, Account_4, status FROM all_transactions
  WHERE transaction_timestamp IS NOT NULL
)
SELECT day, count(DISTINCT CASE WHEN b IS NOT NULL AND a IS NOT NULL THEN b || '|' || a END),
  count(DISTINCT CASE WHEN b IS NOT NULL AND a IS NOT NULL AND status = 'High Alert' THEN b || '|' || a END)
FROM l GROUP BY 1"""
        )
    ).fetchall()
    got = {r.day: r for r in inv.approx_daily_active_accounts(spark, odd_dir).collect()}
    assert len(got) == len(want)
    for day, active, alert in want:
        assert abs(got[day].active_accounts - active) <= max(1, 0.05 * active)
        assert abs(got[day].alert_accounts - alert) <= max(1, 0.05 * alert)


def test_percentiles_are_values_with_rank_in_bound(spark, odd_dir):
    staged = Inputs.shared(spark, odd_dir).staged
    rows = staged.where(F.col("Amount_Paid").isNotNull() & F.col("Payment_Currency").isNotNull())
    values = {}
    for r in rows.select("Payment_Currency", "Amount_Paid").collect():
        values.setdefault(r.Payment_Currency, []).append(r.Amount_Paid)
    for r in inv.amount_percentiles_by_currency(spark, odd_dir).collect():
        vs = sorted(values[r.Payment_Currency])
        n = len(vs)
        assert r.transfers == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            target = math.ceil(q * n)
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            slack = max(1, 0.001 * n)
            assert lo - slack <= target <= hi + slack


def _check_numbering(rows, group, seq, time_col, total=None):
    by = {}
    for r in rows:
        by.setdefault(tuple(r[g] for g in group), []).append(r)
    for members in by.values():
        members.sort(key=lambda r: r[seq])
        assert [r[seq] for r in members] == list(range(1, len(members) + 1))
        times = [r[time_col] for r in members]
        known = [t for t in times if t is not None]
        assert known == sorted(known)
        assert times[: len(known)] == known
        if total:
            assert all(r[total] == len(members) for r in members)


def test_account_history_numbers_legs_in_time_order(spark, odd_dir):
    hist = inv.account_history(spark, odd_dir)
    rows = hist.collect()
    _check_numbering(rows, ["bank", "account"], "seq", "transaction_timestamp")
    legs = investigate.report_legs(Inputs.shared(spark, odd_dir).report)
    assert len(rows) == legs.count()


def test_attack_trail_numbers_hops_in_time_order(spark, odd_dir):
    rows = inv.attack_trail(spark, odd_dir).collect()
    _check_numbering(rows, ["attack_id"], "hop", "transaction_timestamp", total="hops_in_attack")
    n = Inputs.shared(spark, odd_dir).report.where(F.col("attack_id").isNotNull()).count()
    assert len(rows) == n


def test_stored_history_reads_one_account(spark, small_dir):
    hist = inv.account_history(spark, small_dir)
    path = tempfile.mkdtemp(prefix="history-") + "/legs"
    investigate.store_account_history(hist, path, buckets=8)
    some = hist.select("bank", "account").first()
    got = investigate.read_account_history(spark, path, some.bank, some.account, buckets=8)
    want = hist.where((F.col("bank") == some.bank) & (F.col("account") == some.account))
    assert got.count() == want.count() > 0
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain("formatted")
    pruning = [line for line in buf.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert pruning and "account_bucket" in pruning[0]
    assert os.path.isdir(path)
