"""Block-log rules on hand-made logs: numbering, headers, open blocks, stray lines and splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moneytrail.operators import blocklog

# Made-up log lines for the test: two groups, an empty block, a block without END,
# stray lines, padded headers, a line with nine fields and a repeated line.
ROW = "2022/09/01 00:06,010,A1,020,B1,100.00,US Dollar,100.00,US Dollar,ACH,1"
LINES = {
    "HI": [
        "stray line before any block",
        "BEGIN LAUNDERING ATTEMPT - FAN-OUT:  Max 2-degree Fan-Out",
        ROW,
        "2022/09/01 00:07,010,A1,030,C1,45.00,Euro,50.00,US Dollar,ACH,1",
        "END LAUNDERING ATTEMPT - FAN-OUT",
        "",
        "stray line between blocks",
        "BEGIN LAUNDERING ATTEMPT - STACK",
        "END LAUNDERING ATTEMPT - STACK",
        "  BEGIN LAUNDERING ATTEMPT - CYCLE \t",
        "2022/09/02 10:00,020,B1,030,C1,70.00,US Dollar,70.00,US Dollar,Wire,1",
        "2022/09/02 11:00,030,C1,020,B1,60.00,US Dollar,60.00,US Dollar,Wire,1",
        "BEGIN LAUNDERING ATTEMPT",
        "2022/09/02 11:00,030,C1,020,B1,60.00,US Dollar,60.00,US Dollar,Wire,1",
        "2022/09/02 11:00,030,C1,020,B1,60.00,US Dollar,Wire,1",
        "2022/09/02 11:00,030,C1,020,B1,60.00,US Dollar,60.00,US Dollar,Wire,1",
    ],
    "LI": [
        "END LAUNDERING ATTEMPT",
        "BEGIN LAUNDERING ATTEMPT - : only details",
        ROW,
    ],
}


def _log(spark, spacing=1, offset=0):
    rows = []
    for g, lines in LINES.items():
        base = offset if g == "HI" else 10_000_000
        rows += [(base + i * spacing, g, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no long, risk_type string, line string")


@pytest.mark.parametrize("spacing,chunk_bits", [(1, 16), (1, 1), (7, 2), (1000, 3)])
def test_flatten_rules(spark, spacing, chunk_bits):
    flat = blocklog.flatten_pattern_log(_log(spark, spacing), chunk_bits=chunk_bits)
    got = sorted((r.risk_type, r.attack_n, r.pattern_name, r.attack_details, r.Amount_Paid) for r in flat.collect())
    assert got == sorted(
        [
            ("HI", 1, "FAN-OUT", "Max 2-degree Fan-Out", 100.0),
            ("HI", 1, "FAN-OUT", "Max 2-degree Fan-Out", 50.0),
            ("HI", 3, "CYCLE", "No details provided", 70.0),
            ("HI", 3, "CYCLE", "No details provided", 60.0),
            ("HI", 4, "Unknown Pattern", "N/A", 60.0),
            ("HI", 4, "Unknown Pattern", "N/A", 60.0),
            ("LI", 1, "", "only details", 100.0),
        ]
    )


@pytest.mark.parametrize("chunk_bits", [16, 1])
def test_audit_and_quarantine(spark, chunk_bits):
    audit = {(r.risk_type, r.attack_n): r for r in blocklog.audit_blocks(_log(spark), chunk_bits).collect()}
    assert sorted(audit) == [("HI", 1), ("HI", 2), ("HI", 3), ("HI", 4), ("LI", 1)]
    assert audit[("HI", 1)].has_end and audit[("HI", 2)].has_end
    assert not audit[("HI", 3)].has_end and not audit[("HI", 4)].has_end
    assert (audit[("HI", 4)].data_lines, audit[("HI", 4)].valid_rows, audit[("HI", 4)].quarantined) == (3, 2, 1)
    assert audit[("HI", 2)].data_lines == 0
    assert audit[("HI", 3)].header == "BEGIN LAUNDERING ATTEMPT - CYCLE"
    bad = blocklog.quarantined_lines(blocklog.block_data_lines(_log(spark), chunk_bits)).collect()
    assert [(r.risk_type, r.attack_n, r.fields) for r in bad] == [("HI", 4, 9)]


def test_carry_continues_numbering_across_batches(spark):
    log = _log(spark)
    whole = blocklog.flatten_pattern_log(log)
    first = log.where(F.col("line_no") < 11)
    second = log.where(F.col("line_no") >= 11)
    lines1 = blocklog.clean_lines(first)
    carry = blocklog.carry_after(lines1)
    carry = spark.createDataFrame(carry.collect(), carry.schema)
    part1 = blocklog.split_block_rows(blocklog.block_data_lines(first))
    part2 = blocklog.split_block_rows(blocklog.block_data_lines(second, carry=carry))
    both = part1.unionByName(part2)
    assert both.exceptAll(whole).count() == 0 and whole.exceptAll(both).count() == 0


def test_missing_group_warns(spark):
    log = _log(spark).where(F.col("risk_type") == "HI")
    with pytest.warns(UserWarning):
        assert blocklog.warn_missing_logs(log) == ["LI"]
    assert blocklog.warn_missing_logs(_log(spark)) == []
