"""Results do not depend on the session time zone, even one whose clocks change within the data."""

from __future__ import annotations

import pytest

from moneytrail.operators import investigate
from moneytrail.plans.inputs import Inputs

QUERIES = {
    "history": lambda i: investigate.account_history(i.report).select("bank", "account", "transaction_timestamp", "seq"),
    "daily": lambda i: investigate.daily_alert_trend(i.report),
    "top_alerts": lambda i: investigate.high_risk_ledger(i.report),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_in_any_session_zone(spark, odd_dir, name):
    original = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Australia/Sydney", "America/Santiago"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = QUERIES[name](Inputs(spark, odd_dir))
            rows = sorted(tuple(str(v) for v in r) for r in df.collect())
            results.append(rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]
