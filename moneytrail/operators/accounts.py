"""Per-account balance and exposure from the staged ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.money import money_diff0, money_sum, money_sum0

from moneytrail.functions.cleaning import clean_bank, strip_ws
from moneytrail.operators.ordering import top_ranked

ACCOUNT_OUTPUT_COLUMNS = [
    "Entity_Name",
    "Entity_ID",
    "Bank_Name",
    "Bank_ID",
    "Account_Number",
    "risk_type",
    "current_balance",
    "used_in_attacks",
    "total_transactions",
    "total_laundering_value",
]


def normalize_accounts(master: DataFrame) -> DataFrame:
    """Clean the master's bank id to integer text and trim its account number."""
    return master.withColumns({"Bank_ID": clean_bank("Bank_ID"), "Account_Number": strip_ws("Account_Number")})


def outgoing_stats(staged: DataFrame) -> DataFrame:
    """Per clean payer: amount debited, transfers sent, attempts and laundered value sent."""
    flagged = F.col("Is_Laundering") == 1
    return staged.groupBy(F.col("From_Bank").alias("Bank_ID"), F.col("Account").alias("Account_Number")).agg(
        money_sum("Amount_Paid").alias("total_debited"),
        F.count("*").alias("sent_count"),
        F.count_distinct("attack_id").alias("outgoing_attack_count"),
        money_sum0(F.when(flagged, F.col("Amount_Paid"))).alias("laundering_out_value"),
    )


def incoming_stats(staged: DataFrame) -> DataFrame:
    """Per clean payee: amount credited, transfers received, attempts and laundered value received."""
    flagged = F.col("Is_Laundering") == 1
    return staged.groupBy(F.col("To_Bank").alias("Bank_ID"), F.col("Account_4").alias("Account_Number")).agg(
        money_sum("Amount_Received").alias("total_credited"),
        F.count("*").alias("received_count"),
        F.count_distinct("attack_id").alias("incoming_attack_count"),
        money_sum0(F.when(flagged, F.col("Amount_Received"))).alias("laundering_in_value"),
    )


def attach_outgoing(master: DataFrame, stats: DataFrame) -> DataFrame:
    """Join outgoing statistics to cleaned master rows on (Bank_ID, Account_Number)."""
    return master.join(stats, ["Bank_ID", "Account_Number"], "left")


def attach_incoming(master: DataFrame, stats: DataFrame) -> DataFrame:
    """Join incoming statistics to cleaned master rows on (Bank_ID, Account_Number)."""
    return master.join(stats, ["Bank_ID", "Account_Number"], "left")


def account_legs(staged: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each staged row as two legs: a debit of its payer and a credit of its payee.

    Columns: ``bank, account, role ('out' or 'in'), amount`` (Amount_Paid for
    debits, Amount_Received for credits), ``attack_id, Is_Laundering`` and any
    ``extra`` columns. NULL bank or account parts are kept.
    """
    extra = extra or []
    out_leg = F.struct(
        F.col("From_Bank").alias("bank"),
        F.col("Account").alias("account"),
        F.lit("out").alias("role"),
        F.col("Amount_Paid").alias("amount"),
    )
    in_leg = F.struct(
        F.col("To_Bank").alias("bank"),
        F.col("Account_4").alias("account"),
        F.lit("in").alias("role"),
        F.col("Amount_Received").alias("amount"),
    )
    return staged.select(F.inline(F.array(out_leg, in_leg)), "attack_id", "Is_Laundering", *extra)


def account_measures(staged: DataFrame, by_group: bool = False) -> DataFrame:
    """Balance, attempts, transfers and laundered value per clean account, in one aggregation.

    Both legs of every row are grouped together, so the ledger is shuffled once
    instead of once per direction. ``used_in_attacks`` adds the distinct
    attempts of each direction (a distinct count over (direction, attack_id)).
    With ``by_group`` the measures are kept apart per ``risk_type``.
    """
    keys = ["bank", "account"] + (["risk_type"] if by_group else [])
    legs = account_legs(staged, ["risk_type"] if by_group else None).where(
        F.col("bank").isNotNull() & F.col("account").isNotNull()
    )
    is_in = F.col("role") == "in"
    flagged = F.col("Is_Laundering") == 1
    return legs.groupBy(*keys).agg(
        money_diff0(F.when(is_in, F.col("amount")), F.when(~is_in, F.col("amount"))).alias("current_balance"),
        F.count_distinct("role", "attack_id").alias("used_in_attacks"),
        F.count("*").alias("total_transactions"),
        money_sum0(F.when(flagged, F.col("amount"))).alias("total_laundering_value"),
    )


def with_account_measures(master: DataFrame, measures: DataFrame, by_group: bool = False) -> DataFrame:
    """Join measures to cleaned master rows; accounts without transfers get zeros."""
    keys = ["Bank_ID", "Account_Number"] + (["risk_type"] if by_group else [])
    m = measures.withColumnsRenamed({"bank": "Bank_ID", "account": "Account_Number"})
    joined = master.join(m, keys, "left")
    return joined.select(
        "Entity_Name",
        "Entity_ID",
        "Bank_Name",
        "Bank_ID",
        "Account_Number",
        "risk_type",
        F.coalesce("current_balance", F.lit(0.0)).alias("current_balance"),
        F.coalesce("used_in_attacks", F.lit(0)).cast("long").alias("used_in_attacks"),
        F.coalesce("total_transactions", F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce("total_laundering_value", F.lit(0.0)).alias("total_laundering_value"),
    )


def stage_accounts(master: DataFrame, staged: DataFrame) -> DataFrame:
    """``stg_accounts``: each master row (repeats kept) with measures over the whole ledger."""
    return with_account_measures(normalize_accounts(master), account_measures(staged))


def stage_accounts_by_group(master: DataFrame, staged: DataFrame) -> DataFrame:
    """Measures computed within each group; each distinct cleaned master row once."""
    clean = normalize_accounts(master).select(
        "Entity_Name", "Entity_ID", "Bank_Name", "Bank_ID", "Account_Number", "risk_type"
    ).distinct()
    return with_account_measures(clean, account_measures(staged, by_group=True), by_group=True)


def entity_rollup(staged_accounts: DataFrame) -> DataFrame:
    """Account measures summed per owning entity over its distinct (bank, account) pairs."""
    rows = staged_accounts.where(F.col("Entity_ID").isNotNull())
    names = rows.groupBy("Entity_ID").agg(F.min("Entity_Name").alias("entity_name"))
    distinct_accounts = rows.dropDuplicates(["Entity_ID", "Bank_ID", "Account_Number"])
    sums = distinct_accounts.groupBy("Entity_ID").agg(
        F.count("*").alias("accounts"),
        money_sum("current_balance").alias("balance"),
        money_sum("total_laundering_value").alias("laundering_value"),
        F.sum("total_transactions").alias("transactions"),
    )
    return sums.join(names, "Entity_ID").select(
        "Entity_ID", "entity_name", "accounts", "balance", "laundering_value", "transactions"
    )


def top_laundering_accounts(staged_accounts: DataFrame, k: int = 100) -> DataFrame:
    """Per group, the master accounts with the highest laundering value; ties at the cut all appear."""
    rows = staged_accounts.distinct().where(F.col("total_laundering_value") > 0)
    return top_ranked(rows, k, F.col("total_laundering_value").desc(), "value_rank", ["risk_type"]).select(
        "risk_type",
        "value_rank",
        "Bank_ID",
        "Account_Number",
        "Entity_ID",
        "Entity_Name",
        "total_laundering_value",
        "used_in_attacks",
        "total_transactions",
    )
