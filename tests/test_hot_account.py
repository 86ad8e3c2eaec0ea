"""Queries stay exact when one account holds a third of all transfers.

The ledger here is made up for the test: a hub account pays a third of all
rows and receives many more, with many rows in the same minutes.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moneytrail.operators import investigate
from moneytrail.operators.report import report_from_survivors
from moneytrail.operators.ledger import keyed_survivors
from moneytrail.schemas import TRANSFER_SCHEMA
from moneytrail.plans import sql_statements as sql


def _rows(n: int = 3000, seed: int = 5):
    rng = random.Random(seed)
    start = datetime(2022, 9, 1)
    accounts = [f"ACC{i:03d}" for i in range(60)]
    rows = []
    for i in range(n):
        t = start + timedelta(minutes=rng.randrange(0, 6 * 24 * 60, 7))
        if i % 3 == 0:
            payer, payee = "HUB", rng.choice(accounts)
        elif i % 3 == 1:
            payer, payee = rng.choice(accounts), "HUB"
        else:
            payer, payee = rng.sample(accounts, 2)
        amount = float(rng.choice([10, 25, 100, 990, 1000]))
        flag = 1 if rng.random() < 0.3 else 0
        fmt = rng.choice(["ACH", "Wire", "Cash"])
        rows.append((t.strftime("%Y/%m/%d %H:%M"), "001", payer, "01", payee, amount, "Euro", amount, "Euro", fmt, flag, "HI"))
    return rows


@pytest.fixture(scope="module")
def hot(spark):
    raw = spark.createDataFrame(_rows(), T.StructType([*TRANSFER_SCHEMA.fields, T.StructField("risk_type", T.StringType())]))
    empty = spark.createDataFrame([], "transaction_id long, risk_type string, attack_id long, pattern_name string, attack_details string, pattern_description string")
    survivors = keyed_survivors(raw)
    labels = empty.select("transaction_id", "risk_type", "attack_id")
    attacks = empty.select("attack_id", "pattern_name", "attack_details")
    typologies = empty.select("pattern_name", "pattern_description")
    report = report_from_survivors(survivors, labels, attacks.withColumn("attack_n", F.lit(1)), typologies).cache()
    staged = report.withColumnRenamed("transaction_timestamp", "Timestamp").cache()
    con = duckdb.connect()
    con.register("stg_df", staged.toPandas())
    con.execute("CREATE VIEW stg_trans AS SELECT * FROM stg_df")
    return report, staged, con


def _shape_sql(text: str) -> str:
    # Run the brute-force statements over the view above instead of the full staging chain.
    return "WITH " + sql._SHAPE_ROWS + text.split(sql._SHAPE_ROWS, 1)[1]


def test_history_numbering_with_a_hub(hot):
    report, _, _ = hot
    hist = investigate.account_history(report).where((F.col("bank") == "1") & (F.col("account") == "HUB")).collect()
    seqs = sorted(r.seq for r in hist)
    assert seqs == list(range(1, len(hist) + 1)) and len(hist) >= 1900
    ordered = sorted(hist, key=lambda r: r.seq)
    assert all(a.transaction_timestamp <= b.transaction_timestamp for a, b in zip(ordered, ordered[1:]))
