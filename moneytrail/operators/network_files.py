"""The money network as nodes and relationships, in CSV files that graph databases load in bulk."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.operators.attacks import attack_accounts
from moneytrail.operators.exposure import master_keys

RELATIONSHIP = "start_id string, end_id string, time timestamp_ntz, amount double, currency string, flagged boolean"
TYPES = ["PAID", "HELD_AT", "OWNS", "TOOK_PART"]
#: Quotes inside text are doubled; white space at its ends and line breaks are kept.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: An empty field is NULL and a quoted one is empty text: only so with a ``nullValue`` that no text has.
CSV_READ = CSV | {"multiLine": True, "nullValue": "\0"}
PAYER, PAYEE = ("From_Bank", "Account"), ("To_Bank", "Account_4")
MASTER = ("Bank_ID", "Account_Number")


def _known(pair: tuple[str, str]) -> F.Column:
    return F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull()


def _id(*parts: str) -> F.Column:
    return F.concat_ws("|", *[F.col(p).cast("string") for p in parts])


def network_nodes(survivors: DataFrame, master: DataFrame, attempts: DataFrame) -> dict[str, DataFrame]:
    """One table per label, each node once, with ``id`` first. Accounts are those of the ledger and of the master."""
    pairs = [survivors.where(_known(x)).select(F.col(x[0]).alias("bank"), F.col(x[1]).alias("account")) for x in (PAYER, PAYEE)]
    accounts = reduce(DataFrame.union, [*pairs, master_keys(master).toDF("bank", "account")]).distinct()
    return {
        "Account": accounts.select(_id("bank", "account").alias("id"), "bank", "account"),
        "Bank": accounts.select(F.col("bank").alias("id")).distinct(),
        "Owner": master.where("Entity_ID is not null").groupBy(F.col("Entity_ID").alias("id")).agg(F.min("Entity_Name").alias("name")),
        "Attempt": attempts.select(_id("risk_type", "attack_n").alias("id"), "pattern_name", "attack_details"),
    }


def network_relationships(accounts: DataFrame, survivors: DataFrame, staged: DataFrame, master: DataFrame, attempts: DataFrame) -> dict[str, DataFrame]:
    """One table per type. Every transfer between known accounts is one ``PAID``, repeats included; the others occur once.

    ``accounts`` are the nodes of that label.
    """
    flagged = F.coalesce(F.col("Is_Laundering") == 1, F.lit(False))
    paid = survivors.where(_known(PAYER) & _known(PAYEE)).select(
        _id(*PAYER).alias("start_id"), _id(*PAYEE).alias("end_id"), F.col("Timestamp").alias("time"), F.col("Amount_Paid").alias("amount"), F.col("Payment_Currency").alias("currency"), flagged.alias("flagged")
    )
    owned = master.where(_known(MASTER) & F.col("Entity_ID").isNotNull()).select(F.col("Entity_ID").alias("start_id"), _id(*MASTER).alias("end_id")).distinct()
    held = accounts.select(F.col("id").alias("start_id"), F.col("bank").alias("end_id"))
    took_part = attack_accounts(staged, attempts).select(_id("bank", "account").alias("start_id"), _id("risk_type", "attack_n").alias("end_id"))
    nothing = [F.lit(None).cast(x.dataType).alias(x.name) for x in paid.schema.fields[2:]]
    return {"PAID": paid} | {name: rows.select("start_id", "end_id", *nothing) for name, rows in (("HELD_AT", held), ("OWNS", owned), ("TOOK_PART", took_part))}


def write_network(nodes: dict[str, DataFrame], relationships: dict[str, DataFrame], folder: str) -> None:
    """Write each label under ``nodes`` and each type under ``relationships`` of a new ``folder``."""
    for part, tables in (("nodes", nodes), ("relationships", relationships)):
        for name, rows in tables.items():
            rows.write.csv(f"{folder}/{part}/{name}", **CSV)


def read_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """All written relationships with their ``type``."""
    tables = [spark.read.schema(RELATIONSHIP).csv(f"{folder}/relationships/{name}", **CSV_READ).select(F.lit(name).alias("type"), "*") for name in TYPES]
    return reduce(DataFrame.union, tables)
