"""Tables written one micro-batch (epoch) at a time, idempotently, and where streams keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "epoch"
# No folder, or one without data files, as a stopped first write leaves it.
NOTHING_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, in bounded memory and on the executors' disks.

    For state that grows with all rows ever seen. A stream that continues from a checkpoint keeps the store it began with.
    """
    before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    for k, v in STATE_ON_DISK.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Store ``df`` as the ``epoch_id`` partition of ``path``, replacing an earlier try of the same epoch."""
    (
        df.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet table, or return ``None`` (or an empty frame of ``schema``) when nothing was stored yet.

    Any other failure to read it is raised, so that a table is never taken for a new one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in NOTHING_STORED:
            raise
        if schema is None:
            return None
        return spark.createDataFrame([], schema)


def read_before(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    """Rows of the epochs before ``epoch_id`` (``None`` when nothing was written yet)."""
    df = read_table(spark, path)
    return None if df is None else df.where(F.col(EPOCH) < epoch_id)


def run_to_end(query) -> None:
    """Wait until an available-now stream has processed all its input; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
