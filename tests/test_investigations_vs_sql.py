"""Investigation jobs agree with their plain-SQL (often brute-force) statements."""

from __future__ import annotations

import pytest

from moneytrail.plans import investigations as inv
from moneytrail.plans import sql_statements as sql
from moneytrail.plans import staging
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (inv.high_risk_ledger, sql.HIGH_ALERT_TOP_AMOUNTS),
    (inv.network_flow_accounts, sql.FLAGGED_ACCOUNT_FLOWS),
    (inv.network_flow_banks, sql.BANK_FLOWS),
    (inv.typology_breakdown, sql.TYPOLOGY_TOTALS),
    (inv.monthly_summary, sql.MONTHLY_TOTALS),
    (inv.daily_alert_trend, sql.DAILY_ALERTS),
    (inv.ledger_accounts, sql.LEDGER_ACCOUNT_LIST),
    (inv.unknown_counterparties, sql.UNKNOWN_ACCOUNT_VOLUME),
    (inv.dormant_master_accounts, sql.DORMANT_ACCOUNTS),
    (inv.self_transfers, sql.SELF_TRANSFER_TOTALS),
    (inv.account_balance_by_currency, sql.CURRENCY_BALANCES),
    (inv.account_attack_exposure, sql.ATTEMPT_EXPOSURE),
    (inv.account_activity_span, sql.ACTIVITY_SPANS),
    (inv.top_hub_accounts, sql.HUB_ACCOUNTS),
    (inv.bank_exposure, sql.BANK_EXPOSURE),
    (inv.payment_format_breakdown, sql.FORMAT_TOTALS),
    (inv.account_pair_frequency, sql.REPEATED_PAIRS),
    (inv.currency_conversion_transfers, sql.CONVERSION_RATES),
    (inv.unlabelled_attack_transfers, sql.UNFLAGGED_ATTEMPT_ROWS),
    (inv.duplicate_transfer_report, sql.DUPLICATE_KEYS),
    (inv.cross_group_transfers, sql.CROSS_GROUP_KEYS),
    (inv.transaction_id_collisions, sql.SHARED_TRANSACTION_IDS),
    (inv.attack_summary, sql.ATTEMPT_TOTALS),
    (inv.attack_accounts, sql.ATTEMPT_ACCOUNT_ROLES),
    (inv.multi_attack_transfers, sql.REPEATED_LISTINGS),
    (inv.unmatched_pattern_rows, sql.UNMATCHED_LOG_ROWS),
    (inv.two_hop_flagged_pairs, sql.FLAGGED_TWO_HOP_PAIRS),
    (inv.fan_out_candidates, sql.FAN_OUT_PEAKS),
    (inv.fan_in_candidates, sql.FAN_IN_PEAKS),
    (inv.pass_through_accounts, sql.PASS_THROUGH_CREDITS),
    (inv.trace_funds, sql.FLAGGED_REACH_FORWARD),
    (inv.trace_sources, sql.FLAGGED_REACH_BACKWARD),
    (inv.cycle_candidates, sql.CYCLES_BRUTE_FORCE),
    (inv.scatter_gather_candidates, sql.SCATTER_GATHER_BRUTE_FORCE),
    (inv.laundering_components, sql.FLAGGED_RINGS),
    (staging.pattern_log_audit, sql.BLOCK_AUDIT),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, statement):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), duck_for(d), statement)


EXTRA = [
    (staging.entity_rollup, sql.ENTITY_TOTALS),
    (staging.top_laundering_accounts, sql.TOP_LAUNDERING_MASTER_ACCOUNTS),
    (staging.quarantine_bad_transfers, sql.DEFECTIVE_LEDGER_ROWS),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,statement", EXTRA, ids=[c[0].__name__ for c in EXTRA])
def test_account_views_match_sql(spark, request, folder, job, statement):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), duck_for(d), statement)


MORE = [
    (staging.validate_account_master, sql.MASTER_DEFECTS),
    (staging.run_quality_checks, sql.DECLARED_CHECK_RESULTS),
    (staging.stage_accounts_by_group, sql.GROUP_ACCOUNTS),
    (inv.attack_duration_by_typology, sql.ATTEMPT_DURATIONS),
    (inv.attack_overlap, sql.ATTEMPT_PAIRS),
    (inv.orphan_attack_links, sql.ORPHAN_LEADS),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,statement", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_jobs_match_sql(spark, request, folder, job, statement):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), duck_for(d), statement)
