"""Investigation jobs over the report and the staged ledger of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneytrail.operators import attacks as att
from moneytrail.operators import exposure as exp
from moneytrail.operators import graph, investigate, shapes
from moneytrail.operators import report as rep
from moneytrail.plans.inputs import Inputs


def high_risk_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 largest High Alert transfers of September 2022, ties at the cut included."""
    return investigate.high_risk_ledger(Inputs.shared(spark, data_dir).report)


def network_flow_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-to-account flow of flagged money per payment currency."""
    return investigate.network_flow_accounts(Inputs.shared(spark, data_dir).report)


def network_flow_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank-to-bank flow of all and of flagged money per payment currency."""
    return investigate.network_flow_banks(Inputs.shared(spark, data_dir).report)


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's debit and credit legs in time order, stored by account for look-ups."""
    i = Inputs.shared(spark, data_dir)
    path = f"{i.folder}/account_history"
    investigate.store_account_history(investigate.account_history(i.report), path)
    return spark.read.parquet(path).drop(investigate.HISTORY_BUCKET)


def typology_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, transfers and amount per typology and currency, orphans as their own group."""
    return investigate.typology_breakdown(Inputs.shared(spark, data_dir).report)


def attack_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt's transfers in time order."""
    return investigate.attack_trail(Inputs.shared(spark, data_dir).report)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and group: transfers, alerts, orphans, attempts and amounts."""
    return investigate.monthly_summary(Inputs.shared(spark, data_dir).report)


def daily_alert_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transfers and alerts with a seven-day moving total of alerts."""
    return investigate.daily_alert_trend(Inputs.shared(spark, data_dir).report)


def approx_daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: transfers and estimated distinct active and alerting accounts."""
    return investigate.approx_daily_active_accounts(Inputs.shared(spark, data_dir).report)


def ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger account with its row counts per role and whether the master knows it."""
    i = Inputs.shared(spark, data_dir)
    return exp.ledger_accounts(i.staged, i.master)


def unknown_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger accounts absent from the master with the volume account measures drop."""
    i = Inputs.shared(spark, data_dir)
    return exp.unknown_counterparties(i.staged, i.master)


def dormant_master_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master accounts with no transfer in the staged ledger."""
    i = Inputs.shared(spark, data_dir)
    return exp.dormant_master_accounts(i.staged, i.master)


def self_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, transfers to itself."""
    return exp.self_transfers(Inputs.shared(spark, data_dir).staged)


def account_balance_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money in, out and net per account and currency."""
    return exp.account_balance_by_currency(Inputs.shared(spark, data_dir).staged)


def account_attack_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: distinct attempts taken part in and flagged value."""
    return exp.account_attack_exposure(Inputs.shared(spark, data_dir).staged)


def account_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: first and last activity, active days and counterparties."""
    return exp.account_activity_span(Inputs.shared(spark, data_dir).staged)


def approx_counterparty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct counterparties per account."""
    return exp.approx_counterparty_counts(Inputs.shared(spark, data_dir).staged)


def top_hub_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 accounts with the most distinct counterparties."""
    i = Inputs.shared(spark, data_dir)
    return exp.top_hub_accounts(i.staged, i.master)


def bank_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank: flagged value sent and received and the flagged share of its transfers."""
    return exp.bank_exposure(Inputs.shared(spark, data_dir).staged)


def payment_format_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and payment format: flagged transfers and money."""
    return exp.payment_format_breakdown(Inputs.shared(spark, data_dir).staged)


def account_pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer-payee pairs that transfer repeatedly."""
    return exp.account_pair_frequency(Inputs.shared(spark, data_dir).staged)


def currency_conversion_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converting transfers per currency pair with the median implied rate."""
    return exp.currency_conversion_transfers(Inputs.shared(spark, data_dir).staged)


def amount_percentiles_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50/90/99th percentiles of paid amounts per currency."""
    return exp.amount_percentiles_by_currency(Inputs.shared(spark, data_dir).staged)


def unlabelled_attack_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt transfers the ledger does not flag."""
    return exp.unlabelled_attack_transfers(Inputs.shared(spark, data_dir).staged)


def duplicate_transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger rows removed by de-duplication and the survivor kept for them."""
    return exp.duplicate_transfer_report(Inputs.shared(spark, data_dir).transfers)


def cross_group_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, transfers present in both groups' ledgers and how their flags compare."""
    return exp.cross_group_transfers(Inputs.shared(spark, data_dir).transfers)


def transaction_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """transaction_ids shared by several surviving transfers."""
    return exp.transaction_id_collisions(Inputs.shared(spark, data_dir).transfers)


def attack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attempt: transfers, accounts, amount and time span."""
    i = Inputs.shared(spark, data_dir)
    return att.attack_summary(i.staged, i.attacks)


def attack_duration_by_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and typology: how long attempts last and how many transfers they use."""
    i = Inputs.shared(spark, data_dir)
    return att.attack_duration_by_typology(att.attack_summary(i.staged, i.attacks))


def attack_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account of each attempt with its role."""
    i = Inputs.shared(spark, data_dir)
    return att.attack_accounts(i.staged, i.attacks)


def attack_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attempt: graph-shape measures to compare with its typology name."""
    i = Inputs.shared(spark, data_dir)
    return att.attack_shape_features(i.staged, i.attacks)


def attack_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of attempts that share accounts."""
    i = Inputs.shared(spark, data_dir)
    return att.attack_overlap(att.attack_accounts(i.staged, i.attacks))


def orphan_attack_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan flagged transfers linked to attempts involving their accounts."""
    i = Inputs.shared(spark, data_dir)
    return att.orphan_attack_links(rep.orphan_transactions(i.report), att.attack_accounts(i.staged, i.attacks), i.attacks)


def multi_attack_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers the log lists more than once."""
    return att.multi_attack_transfers(Inputs.shared(spark, data_dir).patterns)


def unmatched_pattern_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log transfer rows that match no surviving ledger row of their group."""
    i = Inputs.shared(spark, data_dir)
    return att.unmatched_pattern_rows(i.patterns, i.survivors)


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts reached from flagged payers within four time-ordered flagged hops."""
    return graph.trace_funds(Inputs.shared(spark, data_dir).report)


def trace_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose money reached flagged payees within four time-ordered flagged hops."""
    return graph.trace_sources(Inputs.shared(spark, data_dir).report)


def two_hop_flagged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transfer pairs where money arriving at an account leaves it later."""
    return graph.two_hop_flagged_pairs(Inputs.shared(spark, data_dir).staged)


def laundering_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings: connected components of the flagged-transfer network."""
    return graph.laundering_components(Inputs.shared(spark, data_dir).staged)


def fan_out_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts paying at least five distinct accounts within a day."""
    return shapes.fan_out_candidates(Inputs.shared(spark, data_dir).staged)


def fan_in_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts receiving from at least five distinct accounts within a day."""
    return shapes.fan_in_candidates(Inputs.shared(spark, data_dir).staged)


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that repeatedly send on most of what they receive within a day."""
    return shapes.pass_through_accounts(Inputs.shared(spark, data_dir).staged)


def cycle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money returning to its origin through two to four accounts within three days."""
    return shapes.cycle_candidates(Inputs.shared(spark, data_dir).survivors)


def scatter_gather_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and sink accounts linked through at least three intermediaries within three days."""
    return shapes.scatter_gather_candidates(Inputs.shared(spark, data_dir).staged)


def orphan_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan flagged transfers grouped into candidate new typologies by k-means."""
    from moneytrail.operators import learning

    return learning.orphan_clustering(rep.orphan_transactions(Inputs.shared(spark, data_dir).report))


def typology_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typology predicted for each ring of orphan transfers by a model learned from attempt shapes."""
    from moneytrail.operators import learning

    i = Inputs.shared(spark, data_dir)
    return learning.typology_classifier(i.staged, i.attacks, i.report)
