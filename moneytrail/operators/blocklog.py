"""Flatten block-structured laundering-attempt logs into rows.

A log is a sequence of lines per group. ``BEGIN LAUNDERING ATTEMPT`` opens a
numbered block, ``END LAUNDERING ATTEMPT`` closes it, and the lines in between
are comma-separated transfers. A line's block therefore depends on every
earlier line, which a naive window would solve by sending a whole log to one
task. Instead the lines are cut into fixed ranges of ``line_no`` (chunks):

1. within each chunk, a window computes the running number of BEGIN lines and
   the last marker seen before each line;
2. each chunk is reduced to one row (its BEGIN count and last marker), and a
   small window over those rows gives every chunk the BEGIN count and the open
   marker carried in from earlier chunks;
3. joining the two gives every line its block number and the marker it lies
   under.

A chunk holds at most ``2**chunk_bits`` lines, because line numbers are unique,
so no task ever sees more than one chunk's worth of a log.
"""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.functions.cleaning import strip_ws
from moneytrail.schemas import TRANSFER_COLUMNS

BEGIN_MARKER = "BEGIN LAUNDERING ATTEMPT"
END_MARKER = "END LAUNDERING ATTEMPT"
NO_DETAILS = "No details provided"
UNKNOWN_PATTERN = "Unknown Pattern"
UNKNOWN_DETAILS = "N/A"

log = logging.getLogger(__name__)

BEGIN = 1
END = 2
DEFAULT_CHUNK_BITS = 16

# Positions (0-based) of the numeric fields in a transfer line.
_DOUBLE_FIELDS = {5, 7}
_LONG_FIELDS = {10}


def clean_lines(log: DataFrame) -> DataFrame:
    """Strip every line and drop the empty ones; mark BEGIN and END lines.

    Input columns: ``risk_type, line_no, line``. Output: ``risk_type, line_no,
    text, kind`` where kind is 1 for BEGIN, 2 for END and NULL otherwise.
    """
    text = strip_ws("line")
    return (
        log.select("risk_type", "line_no", text.alias("text"))
        .where(F.col("text") != "")
        .withColumn(
            "kind",
            F.when(F.col("text").startswith(BEGIN_MARKER), F.lit(BEGIN)).when(
                F.col("text").startswith(END_MARKER), F.lit(END)
            ),
        )
    )


def assign_blocks(lines: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS, carry: DataFrame | None = None) -> DataFrame:
    """Number the blocks of each group and find the marker each line lies under.

    Input: ``risk_type, line_no, text, kind`` (see :func:`clean_lines`).
    Output adds ``attack_n`` (BEGIN lines at or before the line, per group) and
    ``prev_kind`` / ``prev_header``: kind and text of the last marker strictly
    before the line (NULL when none). A data line is inside block ``attack_n``
    exactly when ``prev_kind`` is BEGIN.

    ``carry`` continues logs whose earlier lines were processed before (a
    stream): one row per group with ``begins_before`` (BEGIN lines already
    seen) and ``open_marker`` (the last marker seen, a struct of pos, kind and
    header). See :func:`carry_after`.
    """
    is_begin = F.when(F.col("kind") == BEGIN, 1).otherwise(0)
    marker = F.when(
        F.col("kind").isNotNull(),
        F.struct(
            F.col("line_no").alias("pos"),
            F.col("kind").alias("kind"),
            F.when(F.col("kind") == BEGIN, F.col("text")).alias("header"),
        ),
    )
    x = lines.withColumn("chunk", F.shiftright("line_no", chunk_bits)).withColumn("marker", marker)

    in_chunk = Window.partitionBy("risk_type", "chunk").orderBy("line_no")
    x = x.withColumn(
        "begins_upto", F.sum(is_begin).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn(
        "prev_in_chunk", F.last("marker", ignorenulls=True).over(in_chunk.rowsBetween(Window.unboundedPreceding, -1))
    )

    earlier_chunks = Window.partitionBy("risk_type").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    # Same partitioning as the window above, so this needs no extra shuffle.
    chunks = (
        x.groupBy("risk_type", "chunk")
        .agg(F.sum(is_begin).alias("chunk_begins"), F.max("marker").alias("chunk_last_marker"))
        .select(
            "risk_type",
            "chunk",
            F.coalesce(F.sum("chunk_begins").over(earlier_chunks), F.lit(0)).alias("begin_offset"),
            F.last("chunk_last_marker", ignorenulls=True).over(earlier_chunks).alias("carried_marker"),
        )
    )

    if carry is not None:
        # One row per group: small by construction, so it is joined by broadcast.
        chunks = chunks.join(F.broadcast(carry), "risk_type", "left").select(
            "risk_type",
            "chunk",
            (F.col("begin_offset") + F.coalesce("begins_before", F.lit(0))).alias("begin_offset"),
            F.coalesce("carried_marker", "open_marker").alias("carried_marker"),
        )
    prev = F.coalesce(F.col("prev_in_chunk"), F.col("carried_marker"))
    return x.join(chunks, ["risk_type", "chunk"]).select(
        "risk_type",
        "line_no",
        "text",
        "kind",
        (F.col("begin_offset") + F.col("begins_upto")).cast("long").alias("attack_n"),
        prev.getField("kind").alias("prev_kind"),
        prev.getField("header").alias("prev_header"),
    )


def carry_after(lines: DataFrame, carry: DataFrame | None = None) -> DataFrame:
    """Per group, the block state after ``lines``: BEGIN lines so far and the last marker."""
    marker = F.when(
        F.col("kind").isNotNull(),
        F.struct(
            F.col("line_no").alias("pos"),
            F.col("kind").alias("kind"),
            F.when(F.col("kind") == BEGIN, F.col("text")).alias("header"),
        ),
    )
    now = lines.groupBy("risk_type").agg(
        F.sum(F.when(F.col("kind") == BEGIN, 1).otherwise(0)).cast("long").alias("batch_begins"),
        F.max(marker).alias("batch_marker"),
    )
    if carry is None:
        return now.select("risk_type", F.col("batch_begins").alias("begins_before"), F.col("batch_marker").alias("open_marker"))
    return now.join(carry, "risk_type", "full").select(
        "risk_type",
        (F.coalesce("begins_before", F.lit(0)) + F.coalesce("batch_begins", F.lit(0))).cast("long").alias("begins_before"),
        F.coalesce("batch_marker", "open_marker").alias("open_marker"),
    )


def header_fields(header: Column) -> tuple[Column, Column]:
    """pattern_name and attack_details of a BEGIN line.

    The text after the first ``-`` is split at its first ``:``; both parts are
    stripped. No ``:`` gives details ``No details provided``; no ``-`` gives
    ``Unknown Pattern`` and ``N/A``.
    """
    rest = F.get(F.split(header, "-", 2), 1)
    name_details = F.split(rest, ":", 2)
    name = F.when(rest.isNull(), F.lit(UNKNOWN_PATTERN)).otherwise(strip_ws(F.get(name_details, 0)))
    details = F.when(rest.isNull(), F.lit(UNKNOWN_DETAILS)).otherwise(
        F.coalesce(strip_ws(F.get(name_details, 1)), F.lit(NO_DETAILS))
    )
    return name, details


def with_block_metadata(blocked: DataFrame) -> DataFrame:
    """Add ``pattern_name`` and ``attack_details`` from the header each line lies under."""
    name, details = header_fields(F.col("prev_header"))
    return blocked.withColumn("pattern_name", name).withColumn("attack_details", details)


def _fields(text: Column) -> Column:
    return F.split(text, ",", -1)


def _field_ok(value: Column, target: str) -> Column:
    return (value == "") | value.try_cast(target).isNotNull()


def valid_transfer_line(text: Column) -> Column:
    """True when a line splits into exactly 11 fields with numeric or empty amounts and flag."""
    f = _fields(text)
    ok = F.size(f) == len(TRANSFER_COLUMNS)
    for i in sorted(_DOUBLE_FIELDS):
        ok = ok & _field_ok(F.get(f, i), "double")
    for i in sorted(_LONG_FIELDS):
        ok = ok & _field_ok(F.get(f, i), "long")
    return ok


def transfer_fields(text: Column) -> list[Column]:
    """The eleven transfer columns of a valid line: text as written, empty as NULL."""
    f = _fields(text)
    out = []
    for i, name in enumerate(TRANSFER_COLUMNS):
        v = F.nullif(F.get(f, i), F.lit(""))
        if i in _DOUBLE_FIELDS:
            v = v.try_cast("double")
        elif i in _LONG_FIELDS:
            v = v.try_cast("long")
        out.append(v.alias(name))
    return out


def block_data_lines(log: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS, carry: DataFrame | None = None) -> DataFrame:
    """Every non-marker line inside a block, with its block number, header fields and validity."""
    blocked = assign_blocks(clean_lines(log), chunk_bits, carry)
    inside = blocked.where(F.col("kind").isNull() & (F.col("prev_kind") == BEGIN))
    return with_block_metadata(inside).withColumn("valid", valid_transfer_line(F.col("text")))


def split_block_rows(data_lines: DataFrame) -> DataFrame:
    """Valid block lines as flat rows: group, line_no, transfer columns and block fields."""
    return data_lines.where("valid").select(
        "risk_type",
        "line_no",
        *transfer_fields(F.col("text")),
        "attack_n",
        "pattern_name",
        "attack_details",
    )


def quarantined_lines(data_lines: DataFrame) -> DataFrame:
    """Block lines that do not give eleven valid fields, kept with group, position and text."""
    return data_lines.where(~F.col("valid")).select(
        "risk_type",
        "line_no",
        "attack_n",
        F.col("text").alias("line"),
        F.size(_fields(F.col("text"))).alias("fields"),
    )


def flatten_pattern_log(log: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Flat pattern rows of a log: one row per valid transfer line inside a block."""
    return split_block_rows(block_data_lines(log, chunk_bits))


def audit_blocks(log: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """One row per block: header, data lines, valid rows, quarantined lines and whether END closed it.

    A single aggregation over the numbered lines: a block's BEGIN line, its
    data lines and the END that closes it all carry the block's number, and
    lines outside blocks are told apart by the marker they lie under.
    """
    blocked = assign_blocks(clean_lines(log), chunk_bits)
    begin = F.col("kind") == BEGIN
    inside = F.col("prev_kind") == BEGIN
    data = F.col("kind").isNull() & inside
    closing = (F.col("kind") == END) & inside
    per_block = (
        blocked.where(F.col("attack_n") > 0)
        .groupBy("risk_type", "attack_n")
        .agg(
            F.min(F.when(begin, F.col("line_no"))).alias("first_line_no"),
            F.max(F.when(begin, F.col("text"))).alias("header"),
            F.count_if(data).alias("data_lines"),
            F.count_if(data & valid_transfer_line(F.col("text"))).alias("valid_rows"),
            F.max(closing).alias("has_end"),
        )
    )
    name, _ = header_fields(F.col("header"))
    return per_block.select(
        "risk_type",
        "attack_n",
        "first_line_no",
        "header",
        name.alias("pattern_name"),
        F.col("data_lines").cast("long").alias("data_lines"),
        F.col("valid_rows").cast("long").alias("valid_rows"),
        (F.col("data_lines") - F.col("valid_rows")).cast("long").alias("quarantined"),
        F.coalesce("has_end", F.lit(False)).alias("has_end"),
    )


def warn_missing_logs(log_lines: DataFrame, groups: tuple[str, ...] = ("HI", "LI")) -> list[str]:
    """Warn about each expected group that has no log lines; return those groups.

    Only the distinct group names of the log are collected, a handful of values.
    """
    have = {r[0] for r in log_lines.select("risk_type").distinct().collect()}
    missing = sorted(g for g in groups if g not in have)
    for g in missing:
        message = f"no laundering-attempt log lines for group {g}; it yields no pattern rows"
        log.warning(message)
        warnings.warn(message, stacklevel=2)
    return missing
