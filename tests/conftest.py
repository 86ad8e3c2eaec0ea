"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB checker."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["transfers", "bank_accounts", "pattern_log", "typology_notes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("moneytrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moneytrail-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 2))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) if a is not None and b is not None else a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _plain(v):
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Compare a Spark result with a DuckDB query as multisets of rows (floats within tolerance)."""
    cols = spark_df.columns
    got = [tuple(_plain(r[c]) for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    dcols = rel.columns
    assert sorted(dcols) == sorted(cols), (dcols, cols)
    idx = [dcols.index(c) for c in cols]
    want = [tuple(_plain(r[i]) for i in idx) for r in rel.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    def key(r):
        return _sort_key(tuple(_norm(x) for x in r))

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"\n spark: {g}\n duck:  {w}"
    return len(got)
