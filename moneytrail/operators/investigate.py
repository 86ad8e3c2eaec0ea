"""Investigator queries over the report and the staged ledger.

Aggregations use built-in functions only, so Spark combines partial results
on the map side before shuffling; a hot account or bank adds work to one
hash bucket's partial aggregates, not a long tail of raw rows. Top-k reports
filter on ``rank() <= k``, which Spark plans with a partial window group
limit before the shuffle, so no task sees more than ``k`` rows (plus ties) per
input partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.functions.money import money_sum, money_sum0

from moneytrail.operators.ordering import number_in_time_order, top_ranked

ALERT = "High Alert"
ORPHAN_GROUP = "ORPHAN"


def _alert() -> F.Column:
    return F.col("status") == ALERT


def _flagged() -> F.Column:
    return F.col("Is_Laundering") == 1


def _sum0(c: F.Column) -> F.Column:
    return money_sum0(c)


def _ntz(t: datetime) -> F.Column:
    """A wall-clock time literal, independent of the session time zone."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _prune_months(report: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """On a stored report (with its month column) also filter months, so Spark skips whole partitions."""
    if "txn_month" not in report.columns:
        return report
    if start is not None:
        report = report.where(F.col("txn_month") >= start.strftime("%Y-%m"))
    if end is not None:
        report = report.where(F.col("txn_month") <= end.strftime("%Y-%m"))
    return report


def high_risk_ledger(
    report: DataFrame,
    start: datetime | None = datetime(2022, 9, 1),
    end: datetime | None = datetime(2022, 10, 1),
    k: int = 1000,
) -> DataFrame:
    """The largest High Alert transfers with ``start <= time < end``; all rows tied at the cut appear.

    ``amount_rank`` is 1 + the number of candidates with a strictly larger
    Amount_Paid; NULL amounts rank after all others.
    """
    cand = _prune_months(report, start, end).where(_alert() & F.col("transaction_timestamp").isNotNull())
    if start is not None:
        cand = cand.where(F.col("transaction_timestamp") >= _ntz(start))
    if end is not None:
        cand = cand.where(F.col("transaction_timestamp") < _ntz(end))
    return top_ranked(cand, k, F.col("Amount_Paid").desc_nulls_last(), "amount_rank").select(
        "amount_rank",
        "transaction_id",
        "attack_id",
        "transaction_timestamp",
        "From_Bank",
        "Account",
        "To_Bank",
        "Account_4",
        "Amount_Paid",
        "Payment_Currency",
        "pattern_name",
    )


def network_flow(report: DataFrame, level: str = "account", flagged_only: bool = True) -> DataFrame:
    """Edge list of money flow per payment currency, between accounts or between banks."""
    rows = report.where(_alert()) if flagged_only else report
    keys = ["From_Bank", "Account", "To_Bank", "Account_4"] if level == "account" else ["From_Bank", "To_Bank"]
    return rows.groupBy(*keys, "Payment_Currency").agg(
        F.count("*").alias("transfers"), money_sum("Amount_Paid").alias("amount_paid")
    )


def network_flow_accounts(report: DataFrame) -> DataFrame:
    """Account-to-account edge list of High Alert money per payment currency."""
    return (
        report.where(_alert())
        .groupBy("From_Bank", "Account", "To_Bank", "Account_4", "Payment_Currency")
        .agg(F.count("*").alias("transfers"), money_sum("Amount_Paid").alias("amount_paid"))
    )


def network_flow_banks(report: DataFrame) -> DataFrame:
    """Bank-to-bank flow of all and of High Alert money per payment currency."""
    return report.groupBy("From_Bank", "To_Bank", "Payment_Currency").agg(
        F.count("*").alias("transfers"),
        money_sum("Amount_Paid").alias("amount_paid"),
        F.count_if(_alert()).alias("flagged_transfers"),
        money_sum(F.when(_alert(), F.col("Amount_Paid"))).alias("flagged_amount_paid"),
    )


def report_legs(report: DataFrame) -> DataFrame:
    """Debit and credit legs of report rows; legs with a NULL bank or account are dropped."""
    debit = F.struct(
        F.col("From_Bank").alias("bank"),
        F.col("Account").alias("account"),
        F.lit("debit").alias("direction"),
        F.col("To_Bank").alias("counterparty_bank"),
        F.col("Account_4").alias("counterparty_account"),
        (-F.col("Amount_Paid")).alias("amount"),
        F.col("Payment_Currency").alias("currency"),
    )
    credit = F.struct(
        F.col("To_Bank").alias("bank"),
        F.col("Account_4").alias("account"),
        F.lit("credit").alias("direction"),
        F.col("From_Bank").alias("counterparty_bank"),
        F.col("Account").alias("counterparty_account"),
        F.col("Amount_Received").alias("amount"),
        F.col("Receiving_Currency").alias("currency"),
    )
    return report.select(
        F.inline(F.array(debit, credit)), "transaction_id", "attack_id", "transaction_timestamp", "status"
    ).where(F.col("bank").isNotNull() & F.col("account").isNotNull())


def account_history(report: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Every leg of every account (or of ``accounts``: bank, account), numbered 1..n in time order, NULL time last."""
    legs = report_legs(report)
    if accounts is not None:
        legs = legs.join(accounts.select("bank", "account").distinct(), ["bank", "account"], "left_semi")
    legs = number_in_time_order(legs, ["bank", "account"], "transaction_timestamp", "seq")
    return legs.select(
        "bank",
        "account",
        "seq",
        "direction",
        "transaction_id",
        "attack_id",
        "transaction_timestamp",
        "counterparty_bank",
        "counterparty_account",
        "amount",
        "currency",
        "status",
    )


HISTORY_BUCKET = "account_bucket"


def history_bucket(bank, account, buckets: int) -> F.Column:
    """Storage bucket of an account: a stable hash of (bank, account)."""
    return F.pmod(F.xxhash64(bank, account), F.lit(buckets))


def store_account_history(history: DataFrame, path: str, buckets: int = 64) -> None:
    """Store legs bucketed by account and sorted by (bank, account, seq).

    A look-up of one account reads one bucket folder, and within it Parquet
    min/max statistics on (bank, account) skip the row groups of other accounts.
    Files cover ranges of legs, so a busy account is written by several tasks.
    """
    (
        history.withColumn(HISTORY_BUCKET, history_bucket(F.col("bank"), F.col("account"), buckets))
        .repartitionByRange(HISTORY_BUCKET, "bank", "account", "seq")
        .sortWithinPartitions(HISTORY_BUCKET, "bank", "account", "seq")
        .write.mode("overwrite")
        .partitionBy(HISTORY_BUCKET)
        .parquet(path)
    )


def read_account_history(spark, path: str, bank: str, account: str, buckets: int = 64) -> DataFrame:
    """One account's legs from a stored history, reading only its bucket."""
    bucket_of = spark.range(1).select(history_bucket(F.lit(bank), F.lit(account), buckets)).first()[0]
    return (
        spark.read.parquet(path)
        .where((F.col(HISTORY_BUCKET) == bucket_of) & (F.col("bank") == bank) & (F.col("account") == account))
        .drop(HISTORY_BUCKET)
    )


def typology_breakdown(report: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Attempts, transfers and amount per typology and payment currency; orphans form their own group."""
    rows = report.where(F.col("attack_id").isNotNull() | _alert())
    grouped = rows.withColumn(
        "group", F.when(F.col("attack_id").isNotNull(), F.col("pattern_name")).otherwise(F.lit(ORPHAN_GROUP))
    )
    if names is not None:
        grouped = grouped.where(F.col("group").isin(names))
    return grouped.groupBy(F.col("group").alias("pattern_name"), "Payment_Currency").agg(
        F.count_distinct("attack_id").alias("attacks"),
        F.count("*").alias("transfers"),
        F.count_if(_alert()).alias("flagged_transfers"),
        money_sum("Amount_Paid").alias("amount_paid"),
    )


def attack_trail(report: DataFrame, transaction_ids: DataFrame | None = None) -> DataFrame:
    """Every attempt's transfers numbered in time order, with the attempt's size.

    With ``transaction_ids`` (a ``transaction_id`` column), only the attempts
    those transfers belong to.
    """
    rows = report.where(F.col("attack_id").isNotNull())
    if transaction_ids is not None:
        wanted = rows.join(transaction_ids.select("transaction_id").distinct(), "transaction_id", "left_semi")
        rows = rows.join(wanted.select("attack_id").distinct(), "attack_id", "left_semi")
    numbered = number_in_time_order(rows, ["attack_id"], "transaction_timestamp", "hop", total_col="hops_in_attack")
    return numbered.select(
        "attack_id",
        "risk_type",
        "pattern_name",
        "hop",
        F.col("hops_in_attack").cast("long").alias("hops_in_attack"),
        "transaction_id",
        "transaction_timestamp",
        "From_Bank",
        "Account",
        "To_Bank",
        "Account_4",
        "Amount_Paid",
        "Payment_Currency",
        "status",
    )


def monthly_summary(report: DataFrame) -> DataFrame:
    """Per month and group: transfers, alerts, orphans, attempts and amounts."""
    month = F.date_format("transaction_timestamp", "yyyy-MM")
    return report.groupBy(month.alias("month"), "risk_type").agg(
        F.count("*").alias("transfers"),
        F.count_if(_alert()).alias("alerts"),
        F.count_if(_alert() & F.col("attack_id").isNull()).alias("orphans"),
        F.count_distinct("attack_id").alias("attacks"),
        _sum0(F.col("Amount_Paid")).alias("amount_paid"),
        _sum0(F.when(_alert(), F.col("Amount_Paid"))).alias("alert_amount_paid"),
    )


def daily_alert_trend(report: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last: transfers, alerts and the 7-day moving total of alerts.

    The day list spans the data's time range, so it stays small however many
    rows there are; days without rows appear with zeros.
    """
    rows = report.where(F.col("transaction_timestamp").isNotNull()).withColumn(
        "day", F.to_date("transaction_timestamp")
    )
    daily = rows.groupBy("day").agg(F.count("*").alias("transfers"), F.count_if(_alert()).alias("alerts"))
    days = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    filled = days.join(daily, "day", "left").select(
        "day",
        F.coalesce("transfers", F.lit(0)).cast("long").alias("transfers"),
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
    )
    week = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("alerts_7d", F.sum("alerts").over(week).cast("long"))


def approx_daily_active_accounts(report: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact transfers, and HyperLogLog estimates of active and alerting accounts."""
    rows = report.where(F.col("transaction_timestamp").isNotNull()).withColumn(
        "day", F.to_date("transaction_timestamp")
    )

    def acct(bank: str, account: str) -> F.Column:
        return F.when(
            F.col(bank).isNotNull() & F.col(account).isNotNull(),
            F.struct(F.col(bank).alias("bank"), F.col(account).alias("account")),
        )

    legs = rows.select(
        "day",
        _alert().alias("alert"),
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("row"), acct("From_Bank", "Account").alias("acct")),
                F.struct(F.lit(0).alias("row"), acct("To_Bank", "Account_4").alias("acct")),
            )
        ),
    )
    return legs.groupBy("day").agg(
        F.sum("row").cast("long").alias("transfers"),
        F.approx_count_distinct("acct", rsd).alias("active_accounts"),
        F.approx_count_distinct(F.when(F.col("alert"), F.col("acct")), rsd).alias("alert_accounts"),
    )
