"""The staging jobs agree with their plain-SQL statements on the sample and the odd tables."""

from __future__ import annotations

import pytest

from moneytrail.operators import ledger
from moneytrail.plans import sql_statements as sql
from moneytrail.plans import staging
from moneytrail.plans.inputs import Inputs
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (staging.flatten_pattern_log, sql.FLAT_PATTERN_ROWS),
    (staging.stage_patterns, sql.STAGED_PATTERN_ROWS),
    (staging.stage_transactions, sql.STAGED_LEDGER),
    (staging.build_attacks, sql.ATTEMPTS),
    (staging.build_typologies, sql.TYPOLOGIES),
    (staging.all_transactions_report, sql.REPORT_ROWS),
    (staging.stage_accounts, sql.STAGED_ACCOUNTS),
    (staging.orphan_transactions, sql.ORPHAN_TRANSFERS),
    (staging.outgoing_stats, sql.OUTGOING_TOTALS),
    (staging.incoming_stats, sql.INCOMING_TOTALS),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, statement):
    d = request.getfixturevalue(folder)
    n = assert_same_rows(job(spark, d), duck_for(d), statement)
    assert n > 0


def test_ledger_is_shuffled_once(spark, small_dir):
    """Labels join the ledger in the partitioning that de-duplication gave it, also when they are too many to broadcast."""
    i = Inputs(spark, small_dir)
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    labels = spark.createDataFrame([(1, "HI", 2)], "transaction_id long, risk_type string, attack_id long")
    try:
        for limit in limits:
            spark.conf.set(limit, "-1")
        plan = ledger.label_transactions(i.survivors, labels)._jdf.queryExecution().executedPlan().toString()
    finally:
        for limit in limits:
            spark.conf.unset(limit)
    assert plan.count("Exchange hashpartitioning(") == 2  # the ledger's and the labels'
