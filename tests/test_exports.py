"""Amounts in one currency against plain SQL, and the money network's files against the tables they come from."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from moneytrail.operators import exchange, network_files
from moneytrail.plans import exports
from moneytrail.plans.inputs import Inputs
from tests.conftest import assert_same_rows

IN_DOLLARS = """
WITH conversions AS (
  SELECT CASE WHEN Payment_Currency = 'US Dollar' THEN Receiving_Currency ELSE Payment_Currency END AS currency, CAST("Timestamp" AS DATE) AS day,
    CASE WHEN Payment_Currency = 'US Dollar' THEN Amount_Paid / Amount_Received ELSE Amount_Received / Amount_Paid END AS rate
  FROM survivors WHERE "Timestamp" IS NOT NULL AND Payment_Currency <> Receiving_Currency AND 'US Dollar' IN (Payment_Currency, Receiving_Currency)
    AND Amount_Paid > 0 AND Amount_Received > 0 AND isfinite(Amount_Paid) AND isfinite(Amount_Received)),
rates AS (SELECT currency, day, median(rate) AS rate FROM conversions GROUP BY ALL),
rated AS (
  SELECT s.*, CASE WHEN Payment_Currency = 'US Dollar' THEN 1 ELSE coalesce(
    (SELECT arg_max(rate, day) FROM rates r WHERE r.currency = s.Payment_Currency AND r.day <= CAST(s."Timestamp" AS DATE)),
    (SELECT arg_min(rate, day) FROM rates r WHERE r.currency = s.Payment_Currency AND r.day > CAST(s."Timestamp" AS DATE))) END AS rate
  FROM staged s)
SELECT *, Amount_Paid * rate AS base_amount FROM rated
"""


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_amounts_in_dollars(spark, request, folder):
    i = Inputs.shared(spark, request.getfixturevalue(folder))
    con = duckdb.connect()
    con.register("survivors", i.survivors.toArrow())
    con.register("staged", i.staged.select(*exchange.CONVERTED_COLUMNS).toArrow())
    assert assert_same_rows(exports.report_in_dollars(spark, i.data_dir), con, IN_DOLLARS) > 100


def test_medians(spark):
    """Made up for the test: even and odd counts, ties, and middle values far apart."""
    values = {"odd": [3.0, 1.0, 2.0], "even": [1.0, 1000.0, 0.001, 2000.0], "ties": [5.0] * 6 + [7.0] * 6, "one": [4.0], "close": [1.0, 1.00001, 1.00002, 1.00003]}
    table = spark.createDataFrame([(k, x) for k, xs in values.items() for x in xs], "k string, x double")
    assert dict(map(tuple, exchange.medians(table, ["k"], "x").collect())) == pytest.approx({"odd": 2.0, "even": 500.5, "ties": 6.0, "one": 4.0, "close": 1.000015})


def test_network_files(spark, odd_dir, tmp_path):
    i = Inputs.shared(spark, odd_dir)
    links = exports.export_graph(spark, odd_dir, str(tmp_path / "network"))
    known = i.survivors.dropna(subset=["From_Bank", "Account", "To_Bank", "Account_4"])
    counts = {r.type: r["count"] for r in links.groupBy("type").count().collect()}
    assert counts["PAID"] == known.count() and set(counts) == set(network_files.TYPES)
    read = {x: spark.read.csv(str(tmp_path / "network/nodes" / x), **network_files.CSV_READ).select("id") for x in ("Account", "Bank", "Owner", "Attempt")}
    assert all(x.count() == x.distinct().count() > 0 for x in read.values())
    for kind, start, end in (("PAID", "Account", "Account"), ("HELD_AT", "Account", "Bank"), ("OWNS", "Owner", "Account"), ("TOOK_PART", "Account", "Attempt")):
        own = links.where(F.col("type") == kind)
        assert own.join(read[start].toDF("start_id"), "start_id", "left_anti").isEmpty() and own.join(read[end].toDF("end_id"), "end_id", "left_anti").isEmpty()
    sums = links.where("type = 'PAID'").agg(F.sum(F.col("amount").cast("decimal(38,6)")), F.count("time"), F.count_if("flagged")).first()
    assert sums == known.agg(F.sum(F.col("Amount_Paid").cast("decimal(38,6)")), F.count("Timestamp"), F.count_if(F.col("Is_Laundering") == 1)).first()


def test_text_survives_the_files(spark, tmp_path):
    """Ids made up for the test: quotes, commas, line breaks, and white space at the ends."""
    ids = ['say "hi"', "a,b", "two\nlines", " spaced ", '"', "", "back\\slash"]
    rows = spark.createDataFrame([(x, x, None, 1.5, None, True) for x in ids], network_files.RELATIONSHIP)
    none = rows.limit(0)
    network_files.write_network({}, {"PAID": rows} | dict.fromkeys(network_files.TYPES[1:], none), str(tmp_path / "network"))
    found = network_files.read_relationships(spark, str(tmp_path / "network")).collect()
    assert sorted(r.start_id for r in found) == sorted(ids) == sorted(r.end_id for r in found)
