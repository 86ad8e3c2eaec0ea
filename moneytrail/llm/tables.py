"""Intermediate results as written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.sources.sinks import written

#: Keys that are sent to every executor, 8 bytes each; more are joined by shuffle.
MOST_SENT_KEYS = 1_000_000


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is in ``keys``, one column of longs that ``rows`` has too.

    Wide rows stay where they are as long as the keys are few enough to send out.
    """
    keys = written(keys.distinct(), "keys")
    few = keys.limit(MOST_SENT_KEYS + 1).count() <= MOST_SENT_KEYS
    return rows.join(F.broadcast(keys) if few else keys, keys.columns, "left_semi")
