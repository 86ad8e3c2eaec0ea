"""A hand-made ledger, log and master with known staged results.

All rows are made up for the test. They cover exact repeats, two currencies in
one transfer, a transfer listed in two attempts, self-transfers whose bank is
written with and without zeros, an orphan repeated in the other group, a payee
missing from the master, a bad time and a padded account.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from moneytrail.operators import accounts, blocklog, ledger, patterns, report
from moneytrail.schemas import TRANSFER_SCHEMA

HI_TRANS = [
    "2022/09/01 00:06,010,A1,020,B1,100.00,US Dollar,100.00,US Dollar,ACH,1",
    "2022/09/01 00:06,010,A1,020,B1,100.00,US Dollar,100.00,US Dollar,ACH,1",
    "2022/09/01 00:07,010,A1,030,C1,45.00,Euro,50.00,US Dollar,ACH,1",
    "2022/09/02 10:00,020,B1,030,C1,70.00,US Dollar,70.00,US Dollar,Wire,1",
    "2022/09/02 11:00,030,C1,020,B1,60.00,US Dollar,60.00,US Dollar,Wire,1",
    "2022/10/03 09:00,010,A1,010,A1,5.00,US Dollar,5.00,US Dollar,Reinvestment,0",
    "2022/10/03 09:00,10,A1,10,A1,5.00,US Dollar,5.00,US Dollar,Reinvestment,0",
    "2022/10/04 12:00,030,C1,099,Z9,20.00,US Dollar,20.00,US Dollar,Cash,1",
    "not-a-date,020, B1 ,010,A1,1.00,US Dollar,1.00,US Dollar,Cheque,0",
]
LI_TRANS = [
    "2022/09/05 08:00,010,A1,040,D1,10.00,US Dollar,10.00,US Dollar,Cheque,0",
    "2022/10/04 12:00,030,C1,099,Z9,20.00,US Dollar,20.00,US Dollar,Cash,1",
]
HI_LOG = [
    "stray line before any block",
    "BEGIN LAUNDERING ATTEMPT - FAN-OUT:  Max 2-degree Fan-Out",
    "2022/09/01 00:06,010,A1,020,B1,100.00,US Dollar,100.00,US Dollar,ACH,1",
    "2022/09/01 00:07,010,A1,030,C1,45.00,Euro,50.00,US Dollar,ACH,1",
    "END LAUNDERING ATTEMPT - FAN-OUT",
    "",
    "stray line between blocks",
    "BEGIN LAUNDERING ATTEMPT - STACK",
    "END LAUNDERING ATTEMPT - STACK",
    "BEGIN LAUNDERING ATTEMPT - CYCLE",
    "2022/09/02 10:00,020,B1,030,C1,70.00,US Dollar,70.00,US Dollar,Wire,1",
    "2022/09/02 11:00,030,C1,020,B1,60.00,US Dollar,60.00,US Dollar,Wire,1",
    "BEGIN LAUNDERING ATTEMPT",
    "2022/09/02 11:00,030,C1,020,B1,60.00,US Dollar,60.00,US Dollar,Wire,1",
]
MASTER = [("10", "A1", "HI"), ("20", "B1", "HI"), ("30", "C1", "HI"), ("50", "E1", "HI"), ("10", "A1", "LI"), ("40", "D1", "LI")]


def _ledger(spark):
    rows = []
    for group, lines in (("HI", HI_TRANS), ("LI", LI_TRANS)):
        for line in lines:
            f = line.split(",")
            rows.append((*f[:5], float(f[5]), f[6], float(f[7]), f[8], f[9], int(f[10]), group))
    schema = T.StructType([*TRANSFER_SCHEMA.fields, T.StructField("risk_type", T.StringType())])
    return spark.createDataFrame(rows, schema)


def _log(spark):
    return spark.createDataFrame([(i, "HI", line) for i, line in enumerate(HI_LOG)], "line_no long, risk_type string, line string")


def _master(spark):
    rows = [(f"Bank {b}", b, a, f"E{b}{a}", f"Owner {a}", g) for b, a, g in MASTER]
    return spark.createDataFrame(rows, "Bank_Name string, Bank_ID string, Account_Number string, Entity_ID string, Entity_Name string, risk_type string")


def test_golden_staging(spark):
    flat = blocklog.flatten_pattern_log(_log(spark))
    assert sorted((r.attack_n, r.pattern_name, r.attack_details) for r in flat.collect()) == [
        (1, "FAN-OUT", "Max 2-degree Fan-Out"),
        (1, "FAN-OUT", "Max 2-degree Fan-Out"),
        (3, "CYCLE", "No details provided"),
        (3, "CYCLE", "No details provided"),
        (4, "Unknown Pattern", "N/A"),
    ]
    staged_patterns = patterns.stage_patterns(flat)
    attacks = patterns.build_attacks(staged_patterns)
    typologies = patterns.build_typologies(attacks)
    assert attacks.count() == 3 and typologies.count() == 3

    raw = _ledger(spark)
    assert ledger.dedup_transactions(raw).count() == 9
    staged = ledger.stage_transactions(raw, staged_patterns)
    assert staged.count() == 10
    assert staged.select("transaction_id").distinct().count() == 8
    first = staged.where((F.col("Account") == "A1") & (F.col("Account_4") == "B1")).select("transaction_id").first()[0]
    assert first == 38347079731743147

    rep = report.all_transactions(staged, attacks, typologies)
    assert rep.count() == 10
    assert rep.where(F.col("status") == "High Alert").count() == 6
    assert report.orphan_transactions(rep).count() == 1
    months = {r[0]: r[1] for r in rep.groupBy(F.date_format("transaction_timestamp", "yyyy-MM")).count().collect()}
    assert months == {"2022-09": 6, "2022-10": 3, None: 1}

    got = {
        (r.risk_type, r.Bank_ID, r.Account_Number): (r.current_balance, r.used_in_attacks, r.total_transactions, r.total_laundering_value)
        for r in accounts.stage_accounts(_master(spark), staged).collect()
    }
    assert got == {
        ("HI", "10", "A1"): (-159.0, 1, 8, 150.0),
        ("HI", "20", "B1"): (149.0, 4, 5, 290.0),
        ("HI", "30", "C1"): (-25.0, 4, 5, 255.0),
        ("HI", "50", "E1"): (0.0, 0, 0, 0.0),
        ("LI", "10", "A1"): (-159.0, 1, 8, 150.0),
        ("LI", "40", "D1"): (10.0, 0, 1, 0.0),
    }
