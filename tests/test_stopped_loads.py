"""Loads and merges that were stopped at their worst point, and files carried through to the report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from moneytrail.sources import  tables
from moneytrail.streaming import epochs

HEADER = ["Timestamp", "From Bank", "Account", "To Bank", "Account", "Received", "Currency", "Paid", "Currency", "Format", "Flag"]


class Stopped(Exception):
    """Stands for a job that ends in the middle."""


def land(spark, data_dir, landing):
    """The folder's raw tables as the files of each group."""
    landing.mkdir()
    sources = (("Trans.csv", tables.read_transfers), ("accounts.csv", tables.read_bank_accounts))
    for group in ("HI", "LI"):
        for suffix, read in sources:
            rows = read(spark, data_dir).where(F.col("risk_type") == group).drop("risk_type").toPandas()
            rows = rows.astype({c: "Int64" for c in rows.columns if c == "Is_Laundering"})
            rows.to_csv(landing / f"{group}-Small_{suffix}", index=False)
        lines = tables.read_pattern_log(spark, data_dir).where(F.col("risk_type") == group).orderBy("line_no").toPandas()["line"]
        (landing / f"{group}-Small_Patterns.txt").write_text("\n".join(lines.fillna("")) + "\n", encoding="utf-8")


def test_an_unreadable_table_is_not_taken_for_a_new_one(spark, tmp_path):
    assert epochs.read_table(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"no parquet data at all")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        epochs.read_table(spark, str(tmp_path / "broken"))
