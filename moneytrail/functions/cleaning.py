"""Cleaning expressions for ledger, master and log fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space: the ASCII controls and the
# Unicode space separators, i.e. everything Python's str.strip() removes.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Event times are written year/month/day hour:minute with optional zero
# padding; anything else (seconds, ISO 'T', day-first) is not a valid time.
TIME_PATTERN = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, Unicode spaces); keep case."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_bank(c: Column | str) -> Column:
    """Bank id as its integer value in text: ``'00654'`` becomes ``'654'``.

    NULL stays NULL. Text that is not an integer fails the job with an error
    naming the value, whatever the session's ANSI setting.
    """
    c = _col(c)
    as_long = c.try_cast("long")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(as_long.isNull(), F.raise_error(F.concat(F.lit("bank id is not an integer: "), c)))
        .otherwise(as_long.cast("string"))
    )


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a valid integer bank id (NULL gives NULL)."""
    return _col(c).try_cast("long").isNotNull()


def parse_event_time(c: Column | str) -> Column:
    """Parse ``yyyy/M/d H:m`` text to ``timestamp_ntz``; NULL when malformed or impossible.

    Parsing goes field by field, so it never depends on the session time zone.
    """
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, TIME_PATTERN, i).cast("int")

    return F.when(
        c.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)),
    )


def alert_status(flag: Column | str) -> Column:
    """``'High Alert'`` when the laundering flag is 1, else ``'Normal'`` (NULL included)."""
    f = _col(flag)
    return F.when(f == 1, F.lit("High Alert")).otherwise(F.lit("Normal"))
