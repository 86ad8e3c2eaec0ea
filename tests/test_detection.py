"""Cases, detector tests and ring shapes against plain SQL; scores that no later flag changes."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from moneytrail.operators import cases
from moneytrail.plans.inputs import Inputs
from tests.conftest import assert_same_rows

CASES = """
WITH owners AS (
  SELECT DISTINCT Entity_ID, Bank_ID, Account_Number FROM master WHERE Entity_ID IS NOT NULL AND Bank_ID IS NOT NULL AND Account_Number IS NOT NULL),
flagged AS (SELECT row_number() OVER () AS n, * FROM staged WHERE Is_Laundering = 1),
sides AS (
  SELECT o.Entity_ID, f.*, o.Bank_ID, o.Account_Number, 'out' AS side FROM flagged f JOIN owners o ON o.Bank_ID = f.From_Bank AND o.Account_Number = f.Account
  UNION ALL
  SELECT o.Entity_ID, f.*, o.Bank_ID, o.Account_Number, 'in' FROM flagged f JOIN owners o ON o.Bank_ID = f.To_Bank AND o.Account_Number = f.Account_4)
SELECT s.Entity_ID, (SELECT min(Entity_Name) FROM master m WHERE m.Entity_ID = s.Entity_ID) AS owner_name,
  count(DISTINCT (Bank_ID, Account_Number)) AS accounts, count(DISTINCT Bank_ID) AS banks, count(DISTINCT n) AS transfers,
  (SELECT count(*) FROM (SELECT n FROM sides i WHERE i.Entity_ID = s.Entity_ID GROUP BY n HAVING count(DISTINCT side) = 2)) AS internal,
  count(DISTINCT n) FILTER (attack_id IS NULL) AS orphans,
  coalesce((SELECT list_sort(list(DISTINCT pattern_name)) FROM sides i JOIN attempts a USING (attack_id) WHERE i.Entity_ID = s.Entity_ID AND pattern_name IS NOT NULL), []) AS typologies,
  (SELECT count(DISTINCT o.Entity_ID) FROM sides i JOIN sides o USING (n) WHERE i.Entity_ID = s.Entity_ID AND o.Entity_ID <> s.Entity_ID) AS linked_owners,
  min("Timestamp") AS first_time, max("Timestamp") AS last_time
FROM sides s GROUP BY s.Entity_ID
"""


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cases(spark, folder, request, tmp_path):
    i = Inputs.shared(spark, request.getfixturevalue(folder))
    con = duckdb.connect()
    con.register("staged", i.staged.toPandas())
    con.register("master", i.master.toPandas())
    con.register("attempts", i.attacks.select("attack_id", "pattern_name").toPandas())
    assert assert_same_rows(cases.case_files(i.staged, i.bank_accounts, i.attacks), con, CASES)
    path = str(tmp_path / "cases")
    cases.store_case_transfers(i.staged, i.bank_accounts, path)
    owner = spark.read.parquet(path).groupBy("Entity_ID").count().orderBy(F.col("count").desc()).first()
    one = cases.read_case(spark, path, owner["Entity_ID"])
    assert one.count() == owner["count"]
    filters = one._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert cases.CASE_BUCKET in filters
    times = [r.Timestamp for r in one.collect() if r.Timestamp]
    assert times == sorted(times)
