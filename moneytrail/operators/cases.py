"""One case per account owner who takes part in flagged transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.accounts import normalize_accounts

ROW = ["From_Bank", "Account", "To_Bank", "Account_4", "Timestamp", "attack_id"]
CASE_BUCKET = "case_bucket"


def account_owners(master: DataFrame) -> DataFrame:
    """``Entity_ID, bank, account``: each owner's accounts once; an account may have several owners."""
    columns = ["Entity_ID", F.col("Bank_ID").alias("bank"), F.col("Account_Number").alias("account")]
    return normalize_accounts(master).select(*columns).dropna().distinct()


def case_sides(staged: DataFrame, owners: DataFrame) -> DataFrame:
    """Flagged transfers of each owner, once for each of the owner's accounts on either side; ``copies`` counts equal rows."""
    rows = staged.where(F.col("Is_Laundering") == 1).groupBy(*ROW).agg(F.count(F.lit(1)).alias("copies"))
    sides = [F.struct(F.col(b).alias("bank"), F.col(a).alias("account"), F.lit(s).alias("side")) for b, a, s in (("From_Bank", "Account", "out"), ("To_Bank", "Account_4", "in"))]
    return rows.select(F.struct(*ROW).alias("row"), "copies", F.inline(F.array(*sides))).join(owners, ["bank", "account"])


def case_files(staged: DataFrame, master: DataFrame, attacks: DataFrame) -> DataFrame:
    """Each owner's accounts, transfers, typologies and linked owners in flagged transfers."""
    sides = case_sides(staged, account_owners(master))
    accounts = sides.groupBy("Entity_ID").agg(F.count_distinct("bank", "account").alias("accounts"), F.count_distinct("bank").alias("banks"))
    rows = sides.groupBy("Entity_ID", "row", "copies").agg((F.count_distinct("side") == 2).alias("both"))
    totals = rows.groupBy("Entity_ID").agg(
        F.sum("copies").alias("transfers"),
        F.sum(F.when(F.col("both"), F.col("copies")).otherwise(0)).alias("internal"),
        F.sum(F.when(F.col("row.attack_id").isNull(), F.col("copies")).otherwise(0)).alias("orphans"),
        F.min("row.Timestamp").alias("first_time"),
        F.max("row.Timestamp").alias("last_time"),
    )
    together = sides.groupBy("row").agg(F.collect_set("Entity_ID").alias("owners"))
    linked = together.select(F.explode("owners").alias("Entity_ID"), "owners").select("Entity_ID", F.explode("owners").alias("other")).where("other <> Entity_ID")
    linked = linked.groupBy("Entity_ID").agg(F.count_distinct("other").alias("linked_owners"))
    named = rows.select("Entity_ID", F.col("row.attack_id").alias("attack_id")).dropna().distinct().join(attacks.select("attack_id", "pattern_name"), "attack_id")
    typologies = named.groupBy("Entity_ID").agg(F.sort_array(F.collect_set("pattern_name")).alias("typologies"))
    names = master.groupBy("Entity_ID").agg(F.min("Entity_Name").alias("owner_name"))
    found = accounts.join(totals, "Entity_ID").join(linked, "Entity_ID", "left").join(typologies, "Entity_ID", "left").join(names, "Entity_ID", "left")
    none = {"linked_owners": F.coalesce("linked_owners", F.lit(0)), "typologies": F.coalesce("typologies", F.array().cast("array<string>"))}
    return found.withColumns(none).select(
        "Entity_ID", "owner_name", "accounts", "banks", "transfers", "internal", "orphans", "typologies", "linked_owners", "first_time", "last_time"
    )


def store_case_transfers(staged: DataFrame, master: DataFrame, path: str, buckets: int = 64) -> None:
    """Store each case's flagged transfers in time order, clustered so that one case lies in few files."""
    rows = case_sides(staged, account_owners(master)).select("Entity_ID", "row.*", "copies").distinct()
    keys = [CASE_BUCKET, "Entity_ID", "Timestamp"]
    placed = rows.withColumn(CASE_BUCKET, F.pmod(F.xxhash64("Entity_ID"), F.lit(buckets)))
    placed.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").partitionBy(CASE_BUCKET).parquet(path)


def read_case(spark, path: str, entity_id: str, buckets: int = 64) -> DataFrame:
    """One owner's flagged transfers; only the folder that can hold them is read."""
    bucket = spark.range(1).select(F.pmod(F.xxhash64(F.lit(entity_id)), F.lit(buckets))).first()[0]
    return spark.read.parquet(path).where((F.col(CASE_BUCKET) == bucket) & (F.col("Entity_ID") == entity_id)).drop(CASE_BUCKET)
