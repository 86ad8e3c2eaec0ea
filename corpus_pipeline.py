"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, passages repeated from other
documents are cut out, sources are mixed to their target weights, and what is left is packed into
sequences of fixed length. Each stage is stored before the next one reads it.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm import jaccard, mixing, packing, passages, toxicity
from moneytrail.llm.tables import written

SOURCE_WEIGHTS = [5, 2, 1]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: The columns that stages work with.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def beside_others(stage: Stage) -> Stage:
    """Carry all further columns through a stage in one struct, whatever their names are."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, sf_dir)
        own = [c for c in docs.columns if c in COLUMNS]
        found = stage(spark, docs.select(*own, F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others")), sf_dir)
        return found.select(*[F.col(f"_others.`{c}`").alias(c) if c in others else F.col(c) for c in docs.columns])

    return run_stage


@beside_others
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that aren't predicted toxic from their nearest labelled examples."""
    index = toxicity.learn_toxicity(docs, toxicity.learning_labels(spark, sf_dir))
    scored = toxicity.with_toxicity(docs, index)
    return scored.where(F.col("toxicity.score") < toxicity.PREDICT_FROM).select(*docs.columns)


@beside_others
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near copies; texts without words stay.

    Rows are told apart by a key stored with them, as ids may be missing or shared.
    """
    keyed = written(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = jaccard.similar_documents(keyed, key="_row")
    copies = written(groups.where("not first").select("_row"), "near-copies")
    return keyed.join(copies, "_row", "left_anti").select(*docs.columns)


@beside_others
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that another document has too; the first one keeps them."""
    cut = passages.without_passages(docs, passages.shared_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


@beside_others
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    sized = mixing.with_word_counts(docs)
    mixed = mixing.mixed_rows(mixing.mix_sources(sized, SOURCE_WEIGHTS))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
