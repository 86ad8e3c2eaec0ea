"""Stage the transfer ledger: tag, union, de-duplicate, key, clean and label.

The raw ledger of each group can hold the same transfer several times (exact
repeats, the same row in both groups' files, bank ids spelled with and without
leading zeros). De-duplication keys on the raw fields, so differently padded
spellings stay separate rows but share one transaction_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.functions.cleaning import clean_bank, parse_event_time, strip_ws
from moneytrail.functions.keys import transaction_key
from moneytrail.schemas import DEDUP_KEY, STAGED_TRANSFER_COLUMNS, TRANSFER_COLUMNS, DEFAULT_DATASET_SIZE


def tag_source(df: DataFrame, risk_type: str | None = None, dataset_size: str | None = None) -> DataFrame:
    """Add provenance literals: the group (when given) and the dataset size (when given)."""
    cols = {}
    if risk_type is not None:
        cols["risk_type"] = F.lit(risk_type)
    if dataset_size is not None:
        cols["dataset_size"] = F.lit(dataset_size)
    return df.withColumns(cols) if cols else df


def union_groups(groups: dict[str, DataFrame], dataset_size: str | None = None) -> DataFrame:
    """UNION ALL of per-group inputs, each tagged with its group name."""
    tagged = [tag_source(df, risk_type=name, dataset_size=dataset_size) for name, df in groups.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def with_transaction_id(df: DataFrame) -> DataFrame:
    """Add ``transaction_id`` computed from the raw transfer fields."""
    return df.withColumn(
        "transaction_id",
        transaction_key(
            F.col("Timestamp"),
            F.col("From_Bank"),
            F.col("Account"),
            F.col("To_Bank"),
            F.col("Account_4"),
            F.col("Amount_Paid"),
        ),
    )


def normalize_transfers(df: DataFrame) -> DataFrame:
    """Parse the time, strip bank-id zeros and trim accounts; other columns pass through."""
    return df.withColumns(
        {
            "Timestamp": parse_event_time("Timestamp"),
            "From_Bank": clean_bank("From_Bank"),
            "Account": strip_ws("Account"),
            "To_Bank": clean_bank("To_Bank"),
            "Account_4": strip_ws("Account_4"),
        }
    )


def survivor_order() -> list[Column]:
    """Which copy of a transfer survives: group ascending, flagged first, then the other fields."""
    return [
        F.col("risk_type").asc_nulls_last(),
        F.col("Is_Laundering").desc_nulls_last(),
        F.col("Amount_Received").asc_nulls_last(),
        F.col("Receiving_Currency").asc_nulls_last(),
        F.col("Payment_Currency").asc_nulls_last(),
        F.col("Payment_Format").asc_nulls_last(),
    ]


def with_copy_rank(raw: DataFrame) -> DataFrame:
    """Number the copies of each raw transfer (equal raw key fields, NULL equal to NULL), survivor first."""
    w = Window.partitionBy(*DEDUP_KEY).orderBy(*survivor_order())
    return raw.withColumn("copy_rank", F.row_number().over(w))


def dedup_transactions(raw: DataFrame) -> DataFrame:
    """Keep one survivor per raw transfer key across all groups."""
    return with_copy_rank(raw).where(F.col("copy_rank") == 1).drop("copy_rank")


def keyed_survivors(raw: DataFrame, dataset_size: str = DEFAULT_DATASET_SIZE) -> DataFrame:
    """De-duplicated, keyed and cleaned ledger rows, before labelling.

    ``raw`` has the eleven transfer columns and ``risk_type``. The key is taken
    from the raw text, then the columns are cleaned.

    transaction_id is a function of the raw duplicate key, so all copies of a
    transfer share it: the ledger is hash-partitioned on transaction_id once,
    the survivor window runs inside those partitions, and the label join on
    transaction_id (:func:`label_by_transaction`) reuses the same partitioning.
    The ledger is shuffled once for de-duplication and labelling together.
    """
    keyed = with_transaction_id(raw).repartition("transaction_id")
    w = Window.partitionBy("transaction_id", *DEDUP_KEY).orderBy(*survivor_order())
    survivors = keyed.withColumn("copy_rank", F.row_number().over(w)).where(F.col("copy_rank") == 1).drop("copy_rank")
    cleaned = normalize_transfers(survivors).withColumn("dataset_size", F.lit(dataset_size))
    return cleaned.select("risk_type", "dataset_size", "transaction_id", *TRANSFER_COLUMNS)


def label_by_transaction(survivors: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach label rows with equal ``(transaction_id, risk_type)``: one output row per match, else one with NULLs.

    ``labels`` has ``transaction_id, risk_type`` and payload columns. Labels
    are packed per transaction_id (a transfer has a handful of listings) and
    joined on transaction_id alone, so a ledger partitioned by transaction_id
    is joined without another shuffle; the group is matched after the join.
    """
    payload = [c for c in labels.columns if c not in ("transaction_id", "risk_type")]
    packed = labels.groupBy("transaction_id").agg(
        F.collect_list(F.struct(F.col("risk_type").alias("_group"), *payload)).alias("_labels")
    )
    joined = survivors.join(packed, "transaction_id", "left")
    same_group = F.filter(F.col("_labels"), lambda x: x["_group"] == F.col("risk_type"))
    exploded = joined.withColumn("_label", F.explode_outer(same_group))
    return exploded.select(*survivors.columns, *[F.col("_label")[c].alias(c) for c in payload])


def label_transactions(survivors: DataFrame, patterns: DataFrame) -> DataFrame:
    """Attach ``attack_id`` from staged pattern rows with equal ``(transaction_id, risk_type)``.

    A survivor listed by several pattern rows appears once per row; one with no
    match appears once with a NULL attack_id.
    """
    labels = patterns.select("transaction_id", "risk_type", "attack_id")
    return label_by_transaction(survivors, labels).select(*STAGED_TRANSFER_COLUMNS)


def stage_transactions(raw: DataFrame, patterns: DataFrame, dataset_size: str = DEFAULT_DATASET_SIZE) -> DataFrame:
    """The staged ledger ``stg_trans``: de-duplicated, keyed, cleaned and labelled."""
    return label_transactions(keyed_survivors(raw, dataset_size), patterns)
