"""The datasets behind the investigator's dashboard, renewed from the stored report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneytrail.operators import investigate
from moneytrail.operators import report as rep
from moneytrail.sources import sinks, versions

DATASETS = {
    "orphan_transactions": rep.orphan_transactions,
    "high_risk_ledger": investigate.high_risk_ledger,
    "network_flow_accounts": investigate.network_flow_accounts,
    "network_flow_banks": investigate.network_flow_banks,
    "typology_breakdown": investigate.typology_breakdown,
    "monthly_summary": investigate.monthly_summary,
    "daily_alert_trend": investigate.daily_alert_trend,
    "attack_trail": investigate.attack_trail,
}


def refresh_dashboard(spark: SparkSession, tables_root: str, out_root: str) -> DataFrame:
    """Build all datasets from the report of the last completed refresh; return ``dataset, row_count``.

    They are published together, so the dashboard never mixes two refreshes. Account histories are stored by account.
    """
    report = versions.read_latest(spark, tables_root, "all_transactions")
    version = versions.begin(spark, out_root)
    out = versions.folder(out_root, version)
    for name, build in DATASETS.items():
        sinks.replace_table(build(report), f"{out}/{name}")
    investigate.store_account_history(investigate.account_history(report), f"{out}/account_history")
    versions.complete(spark, out_root, version)
    counts = [(name, spark.read.parquet(f"{out}/{name}").count()) for name in [*DATASETS, "account_history"]]
    return spark.createDataFrame(counts, "dataset string, row_count long")
