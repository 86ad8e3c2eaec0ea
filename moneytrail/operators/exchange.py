"""Amounts in one currency, by the exchange rates that the ledger's own conversions show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASE_CURRENCY = "US Dollar"
#: Slices that a doubling of a value is divided into, to find the middle ones.
SLICES = 1 << 12
CONVERTED_COLUMNS = [
    "risk_type",
    "transaction_id",
    "Timestamp",
    "From_Bank",
    "Account",
    "To_Bank",
    "Account_4",
    "Amount_Paid",
    "Payment_Currency",
    "Is_Laundering",
    "attack_id",
]


def medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of a positive ``value`` per key, none of which are NULL; the mean of the two middle values if even.

    Rows are counted by slices of the value first. Only the one or two slices in the middle are put in order, so no
    task holds all values of a busy key.
    """
    rows = rows.select(*keys, value, F.coalesce(F.floor(F.log2(value) * SLICES), F.lit(-1 << 40)).alias("slice"))
    whole = Window.partitionBy(*keys)
    first, last = F.floor((F.col("all") + 1) / 2), F.floor((F.col("all") + 2) / 2)
    counts = rows.groupBy(*keys, "slice").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("all", F.sum("n").over(whole)).withColumn("before", F.sum("n").over(whole.orderBy("slice")) - F.col("n"))
    middle = counts.where((F.col("before") < last) & (F.col("before") + F.col("n") >= first)).drop("n")
    values = rows.join(middle, [*keys, "slice"]).groupBy(*keys, value, "all", "before").agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("upto", F.min("before").over(whole) + F.sum("n").over(whole.orderBy(value)))
    chosen = values.where((F.col("upto") - F.col("n") < last) & (F.col("upto") >= first))
    return chosen.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias(value))


def day_rates(survivors: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """``currency, day, rate``: the median price of a currency in ``base`` over the day's conversions, in either direction."""
    paid, received = F.col("Amount_Paid"), F.col("Amount_Received")
    usable = F.col("Timestamp").isNotNull() & (F.col("Payment_Currency") != F.col("Receiving_Currency"))
    for amount in (paid, received):
        usable &= (amount > 0) & (amount < float("inf"))
    from_base, to_base = F.col("Payment_Currency") == base, F.col("Receiving_Currency") == base
    conversions = survivors.where(usable & (from_base | to_base)).select(
        F.when(from_base, F.col("Receiving_Currency")).otherwise(F.col("Payment_Currency")).alias("currency"),
        F.to_date("Timestamp").alias("day"),
        F.when(from_base, paid / received).otherwise(received / paid).alias("rate"),
    )
    return medians(conversions, ["currency", "day"], "rate")


def in_one_currency(staged: DataFrame, survivors: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Staged transfers with ``rate`` and ``base_amount``, the amount paid in ``base``.

    The rate is that of the transfer's day, else of the latest day before it with conversions, else of the first after
    it. It is NULL where time or currency are, and for currencies never converted. Repeated rows stay.
    """
    day = F.to_date("Timestamp")
    needed = staged.where(F.col("Payment_Currency") != base).select(F.col("Payment_Currency").alias("currency"), day.alias("day"), F.lit(None).cast("double").alias("rate"))
    # One row per currency and day: both are few, however long the ledger.
    days = needed.where("day is not null").union(day_rates(survivors, base)).groupBy("currency", "day").agg(F.max("rate").alias("rate"))
    in_time = Window.partitionBy("currency").orderBy("day")
    earlier = F.last("rate", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = F.first("rate", ignorenulls=True).over(in_time.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    known = days.select("currency", F.col("day").alias("_day"), F.coalesce(earlier, later).alias("_rate"))
    joined = staged.select(*CONVERTED_COLUMNS).join(known, (F.col("Payment_Currency") == F.col("currency")) & (day == F.col("_day")), "left")
    rate = F.when(F.col("Payment_Currency") == base, F.lit(1.0)).otherwise(F.col("_rate"))
    return joined.withColumn("rate", rate).select(*CONVERTED_COLUMNS, "rate", (F.col("Amount_Paid") * F.col("rate")).alias("base_amount"))
