"""Jobs that hand the ledger on: in one currency, and as files for a graph database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneytrail.operators import exchange, network_files
from moneytrail.plans.inputs import Inputs
from moneytrail.session import unique_folder


def report_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged transfer with the amount paid in US dollars."""
    i = Inputs.shared(spark, data_dir)
    return exchange.in_one_currency(i.staged, i.survivors)


def export_graph(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write accounts, banks, owners, attempts and what links them to a new ``folder``; return the written relationships."""
    i = Inputs.shared(spark, data_dir)
    folder = folder or unique_folder(spark, "money-network")
    nodes = network_files.network_nodes(i.survivors, i.master, i.attacks)
    links = network_files.network_relationships(nodes["Account"], i.survivors, i.staged, i.master, i.attacks)
    network_files.write_network(nodes, links, folder)
    return network_files.read_relationships(spark, folder)
