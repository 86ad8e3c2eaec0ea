"""Account, bank, currency and channel views of the staged ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.functions.money import money_sum, money_sum0

from moneytrail.operators.ledger import dedup_transactions, with_copy_rank, with_transaction_id
from moneytrail.operators.ordering import top_ranked
from moneytrail.functions.cleaning import parse_event_time
from moneytrail.schemas import DEDUP_KEY


def _flagged() -> F.Column:
    return F.col("Is_Laundering") == 1


def _sum0(c: F.Column) -> F.Column:
    return money_sum0(c)


def _known(bank: str, account: str) -> F.Column:
    return F.col(bank).isNotNull() & F.col(account).isNotNull()


def ledger_legs(staged: DataFrame, keep_null_parts: bool = False) -> DataFrame:
    """Each staged row as a payer leg ('out') and a payee leg ('in').

    Columns: ``bank, account, role, cp_bank, cp_account, amount, currency,
    Timestamp, Is_Laundering, attack_id, is_self``. ``amount`` and ``currency``
    are the paid side for 'out' legs and the received side for 'in' legs.
    """
    is_self = (
        _known("From_Bank", "Account")
        & (F.col("From_Bank") == F.col("To_Bank"))
        & (F.col("Account") == F.col("Account_4"))
    )
    out_leg = F.struct(
        F.col("From_Bank").alias("bank"),
        F.col("Account").alias("account"),
        F.lit("out").alias("role"),
        F.col("To_Bank").alias("cp_bank"),
        F.col("Account_4").alias("cp_account"),
        F.col("Amount_Paid").alias("amount"),
        F.col("Payment_Currency").alias("currency"),
    )
    in_leg = F.struct(
        F.col("To_Bank").alias("bank"),
        F.col("Account_4").alias("account"),
        F.lit("in").alias("role"),
        F.col("From_Bank").alias("cp_bank"),
        F.col("Account").alias("cp_account"),
        F.col("Amount_Received").alias("amount"),
        F.col("Receiving_Currency").alias("currency"),
    )
    legs = staged.select(
        F.inline(F.array(out_leg, in_leg)),
        "Timestamp",
        "Is_Laundering",
        "attack_id",
        F.coalesce(is_self, F.lit(False)).alias("is_self"),
    )
    return legs if keep_null_parts else legs.where(_known("bank", "account"))


def _is_out() -> F.Column:
    return F.col("role") == "out"


def master_keys(master: DataFrame) -> DataFrame:
    """Distinct clean (bank, account) pairs of the cleaned account master, both parts non-NULL."""
    return (
        master.where(_known("Bank_ID", "Account_Number"))
        .select(F.col("Bank_ID").alias("bank"), F.col("Account_Number").alias("account"))
        .distinct()
    )


def ledger_accounts(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Every clean account seen as payer or payee, its row counts per role and whether the master knows it."""
    counts = ledger_legs(staged).groupBy("bank", "account").agg(
        F.count_if(_is_out()).alias("as_payer"), F.count_if(~_is_out()).alias("as_payee")
    )
    known = master_keys(master).withColumn("in_master", F.lit(True))
    return counts.join(known, ["bank", "account"], "left").select(
        "bank", "account", "as_payer", "as_payee", F.coalesce("in_master", F.lit(False)).alias("in_master")
    )


def unknown_counterparties(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Ledger accounts missing from the master, with the volume account measures drop."""
    # Aggregate first (map-side, so a busy account is no hot spot), then drop known accounts.
    known = master_keys(master)
    per_account = ledger_legs(staged).groupBy("bank", "account").agg(
        F.count_if(_is_out()).alias("sent"),
        F.count_if(~_is_out()).alias("received"),
        _sum0(F.when(_is_out(), F.col("amount"))).alias("amount_out"),
        _sum0(F.when(~_is_out(), F.col("amount"))).alias("amount_in"),
        # A flagged self-transfer gives two legs of one account; count it once.
        F.count_if(_flagged() & (_is_out() | ~F.col("is_self"))).alias("flagged"),
    )
    return per_account.join(known, ["bank", "account"], "left_anti")


def dormant_master_accounts(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Master accounts that are neither payer nor payee of any staged row."""
    active = ledger_legs(staged).select("bank", "account").distinct()
    rows = master.where(_known("Bank_ID", "Account_Number")).select(
        F.col("Bank_ID").alias("bank"), F.col("Account_Number").alias("account"), "risk_type", "Entity_ID"
    )
    return (
        rows.join(active, ["bank", "account"], "left_anti")
        .groupBy("bank", "account")
        .agg(F.count_distinct("risk_type").alias("groups"), F.min("Entity_ID").alias("entity_id"))
    )


def self_transfers(staged: DataFrame) -> DataFrame:
    """Per account, transfers whose clean payer and payee are the same account."""
    rows = staged.where(
        _known("From_Bank", "Account") & (F.col("From_Bank") == F.col("To_Bank")) & (F.col("Account") == F.col("Account_4"))
    )
    return rows.groupBy(F.col("From_Bank").alias("bank"), F.col("Account").alias("account")).agg(
        F.count("*").alias("transfers"),
        F.count_if(_flagged()).alias("flagged"),
        money_sum("Amount_Paid").alias("amount_paid"),
        F.array_sort(F.collect_set("Payment_Format")).alias("formats"),
    )


def account_balance_by_currency(staged: DataFrame) -> DataFrame:
    """Per account and currency: money in, money out, net and legs, currencies never mixed."""
    legs = ledger_legs(staged, keep_null_parts=True)
    return (
        legs.groupBy("bank", "account", "currency")
        .agg(
            _sum0(F.when(_is_out(), F.col("amount"))).alias("debited"),
            _sum0(F.when(~_is_out(), F.col("amount"))).alias("credited"),
            F.count("*").alias("legs"),
        )
        .withColumn("net", F.col("credited") - F.col("debited"))
        .select("bank", "account", "currency", "debited", "credited", "net", "legs")
    )


def account_attack_exposure(staged: DataFrame) -> DataFrame:
    """Per account: distinct attempts in either role (counted once) and flagged value out and in."""
    legs = ledger_legs(staged)
    measures = legs.groupBy("bank", "account").agg(
        F.count_distinct("attack_id").alias("attempts"),
        _sum0(F.when(_flagged() & _is_out(), F.col("amount"))).alias("flagged_value_out"),
        _sum0(F.when(_flagged() & ~_is_out(), F.col("amount"))).alias("flagged_value_in"),
    )
    return measures.where(F.col("attempts") > 0)


def account_activity(staged: DataFrame) -> DataFrame:
    """Per account: first and last leg time, active days, distinct counterparties, legs and flagged legs."""
    legs = ledger_legs(staged)
    other = _known("cp_bank", "cp_account") & ~(
        (F.col("cp_bank") == F.col("bank")) & (F.col("cp_account") == F.col("account"))
    )
    return legs.groupBy("bank", "account").agg(
        F.min("Timestamp").alias("first_time"),
        F.max("Timestamp").alias("last_time"),
        F.count_distinct(F.to_date("Timestamp")).alias("active_days"),
        F.count_distinct(F.when(other, F.struct("cp_bank", "cp_account"))).alias("counterparties"),
        F.count("*").alias("legs"),
        F.count_if(_flagged()).alias("flagged_legs"),
    )


def account_activity_span(staged: DataFrame) -> DataFrame:
    """Per account: first and last activity, active days and distinct counterparties."""
    return account_activity(staged).select("bank", "account", "first_time", "last_time", "active_days", "counterparties")


def approx_counterparty_counts(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of each account's distinct counterparties, with its exact leg count."""
    legs = ledger_legs(staged)
    other = _known("cp_bank", "cp_account") & ~(
        (F.col("cp_bank") == F.col("bank")) & (F.col("cp_account") == F.col("account"))
    )
    return legs.groupBy("bank", "account").agg(
        F.approx_count_distinct(F.when(other, F.struct("cp_bank", "cp_account")), rsd).alias("approx_counterparties"),
        F.count("*").alias("legs"),
    )


def top_hub_accounts(staged: DataFrame, master: DataFrame, k: int = 100) -> DataFrame:
    """The accounts with the most distinct counterparties; every account tied at the cut is kept."""
    top = top_ranked(account_activity(staged), k, F.col("counterparties").desc(), "hub_rank")
    known = master_keys(master).withColumn("in_master", F.lit(True))
    return top.join(known, ["bank", "account"], "left").select(
        "hub_rank",
        "bank",
        "account",
        "counterparties",
        "legs",
        "flagged_legs",
        F.coalesce("in_master", F.lit(False)).alias("in_master"),
    )


def bank_exposure(staged: DataFrame) -> DataFrame:
    """Per bank: rows sent and received, flagged counts and values, and the flagged share."""
    sides = staged.select(
        F.inline(
            F.array(
                F.struct(F.col("From_Bank").alias("bank"), F.lit(True).alias("out"), F.col("Amount_Paid").alias("amount")),
                F.struct(F.col("To_Bank").alias("bank"), F.lit(False).alias("out"), F.col("Amount_Received").alias("amount")),
            )
        ),
        "Is_Laundering",
    ).where(F.col("bank").isNotNull())
    out = F.col("out")
    agg = sides.groupBy("bank").agg(
        F.count_if(out).alias("sent"),
        F.count_if(~out).alias("received"),
        F.count_if(out & _flagged()).alias("flagged_sent"),
        F.count_if(~out & _flagged()).alias("flagged_received"),
        _sum0(F.when(out & _flagged(), F.col("amount"))).alias("flagged_value_out"),
        _sum0(F.when(~out & _flagged(), F.col("amount"))).alias("flagged_value_in"),
    )
    return agg.withColumn(
        "flagged_share",
        (F.col("flagged_sent") + F.col("flagged_received")) / (F.col("sent") + F.col("received")),
    )


def payment_format_breakdown(staged: DataFrame) -> DataFrame:
    """Per group and payment format: transfers, flagged transfers, rate and amounts."""
    return (
        staged.groupBy("risk_type", "Payment_Format")
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(_flagged()).alias("flagged"),
            _sum0(F.col("Amount_Paid")).alias("amount_paid"),
            _sum0(F.when(_flagged(), F.col("Amount_Paid"))).alias("flagged_amount_paid"),
        )
        .withColumn("flagged_rate", F.col("flagged") / F.col("transfers"))
        .select("risk_type", "Payment_Format", "transfers", "flagged", "flagged_rate", "amount_paid", "flagged_amount_paid")
    )


def account_pair_frequency(staged: DataFrame, min_transfers: int = 2) -> DataFrame:
    """Payer-payee account pairs with at least ``min_transfers`` rows."""
    rows = staged.where(_known("From_Bank", "Account") & _known("To_Bank", "Account_4"))
    return (
        rows.groupBy(
            F.col("From_Bank").alias("from_bank"),
            F.col("Account").alias("from_account"),
            F.col("To_Bank").alias("to_bank"),
            F.col("Account_4").alias("to_account"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(_flagged()).alias("flagged"),
            money_sum("Amount_Paid").alias("amount_paid"),
            F.min("Timestamp").alias("first_time"),
            F.max("Timestamp").alias("last_time"),
        )
        .where(F.col("transfers") >= min_transfers)
    )


def currency_conversion_transfers(staged: DataFrame) -> DataFrame:
    """Per (paid, received) currency pair of converting transfers: counts, sums and the median rate."""
    rows = staged.where(
        F.col("Payment_Currency").isNotNull()
        & F.col("Receiving_Currency").isNotNull()
        & (F.col("Payment_Currency") != F.col("Receiving_Currency"))
    )
    rate = F.when(
        F.col("Amount_Received").isNotNull() & (F.col("Amount_Paid") > 0),
        F.col("Amount_Received") / F.col("Amount_Paid"),
    )
    return rows.groupBy("Payment_Currency", "Receiving_Currency").agg(
        F.count("*").alias("transfers"),
        money_sum("Amount_Paid").alias("paid"),
        money_sum("Amount_Received").alias("received"),
        F.count_if(_flagged()).alias("flagged"),
        F.median(rate).alias("median_rate"),
    )


def amount_percentiles_by_currency(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per payment currency: exact count and approximate 50/90/99th percentiles of paid amounts.

    The estimates are actual amounts of the currency whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    rows = staged.where(F.col("Amount_Paid").isNotNull() & F.col("Payment_Currency").isNotNull())
    q = F.percentile_approx("Amount_Paid", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("Payment_Currency").agg(F.count("*").alias("transfers"), q.alias("q")).select(
        "Payment_Currency",
        "transfers",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def unlabelled_attack_transfers(staged: DataFrame) -> DataFrame:
    """Staged rows that belong to an attempt but are not flagged as laundering."""
    return staged.where(F.col("attack_id").isNotNull() & ~F.coalesce(_flagged(), F.lit(False))).select(
        "transaction_id",
        "attack_id",
        "risk_type",
        "Timestamp",
        "From_Bank",
        "Account",
        "To_Bank",
        "Account_4",
        "Amount_Paid",
        "Is_Laundering",
    )


def duplicate_transfer_report(raw: DataFrame) -> DataFrame:
    """Raw transfer keys held by several rows: copies, groups, flag conflicts and the survivor.

    Grouping on the same key as the survivor window reuses its partitioning,
    so this adds no shuffle beyond the one de-duplication needs.
    """
    ranked = with_copy_rank(raw)
    survivor = F.col("copy_rank") == 1
    return (
        ranked.groupBy(*DEDUP_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("risk_type").alias("groups"),
            (
                F.count_distinct("Is_Laundering") + F.max(F.col("Is_Laundering").isNull().cast("int"))
            ).alias("flag_values"),
            F.max(F.when(survivor, F.col("risk_type"))).alias("survivor_risk_type"),
            F.max(F.when(survivor, F.col("Is_Laundering"))).alias("survivor_flag"),
        )
        .where(F.col("copies") >= 2)
        .withColumn("flag_conflict", F.col("flag_values") > 1)
        .select(*DEDUP_KEY, "copies", "groups", "flag_conflict", "survivor_risk_type", "survivor_flag")
    )


def cross_group_transfers(raw: DataFrame) -> DataFrame:
    """Per month: raw transfer keys present in both groups, and where their flagged rows are."""
    hi = F.col("risk_type") == "HI"
    li = F.col("risk_type") == "LI"
    flagged = F.col("Is_Laundering") == 1
    keys = raw.groupBy(*DEDUP_KEY).agg(
        F.count_if(hi).alias("hi"),
        F.count_if(li).alias("li"),
        F.count_if(hi & flagged).alias("hi_flagged"),
        F.count_if(li & flagged).alias("li_flagged"),
    )
    both = keys.where((F.col("hi") > 0) & (F.col("li") > 0)).withColumn(
        "month", F.date_format(parse_event_time("Timestamp"), "yyyy-MM")
    )
    fh = F.col("hi_flagged") > 0
    fl = F.col("li_flagged") > 0
    return both.groupBy("month").agg(
        F.count("*").alias("keys"),
        F.count_if(fh & ~fl).alias("flagged_in_hi_only"),
        F.count_if(~fh & fl).alias("flagged_in_li_only"),
        F.count_if(fh & fl).alias("flagged_in_both"),
    )


def transaction_id_collisions(raw: DataFrame) -> DataFrame:
    """transaction_ids held by two or more surviving transfers (e.g. bank ids padded differently)."""
    survivors = with_transaction_id(dedup_transactions(raw))
    return (
        survivors.groupBy("transaction_id")
        .agg(
            F.count("*").alias("survivors"),
            F.count_distinct("risk_type").alias("groups"),
            F.count_distinct(F.struct("From_Bank", "To_Bank")).alias("raw_bank_spellings"),
        )
        .where(F.col("survivors") >= 2)
    )
