"""Money sums that do not depend on the order rows are added in.

Amounts reach about 1e12, where adding doubles in a different order (another
partitioning, another engine) changes the low digits. Sums are taken over
exact decimals and converted to double once at the end, so every run and
every plan gives the same totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Decimal sum of an amount (NULL when every value is NULL)."""
    return F.sum(_col(c).try_cast(EXACT))


def money_sum(c: Column | str) -> Column:
    """Sum of an amount as double, NULL when every value is NULL."""
    return exact_sum(c).cast("double")


def money_sum0(c: Column | str) -> Column:
    """Sum of an amount as double, 0 when there is nothing to add."""
    return F.coalesce(exact_sum(c), F.lit(0).cast(EXACT)).cast("double")


def money_diff0(plus: Column | str, minus: Column | str) -> Column:
    """``sum(plus) - sum(minus)`` computed exactly, missing sides counting 0."""
    zero = F.lit(0).cast(EXACT)
    return (F.coalesce(exact_sum(plus), zero) - F.coalesce(exact_sum(minus), zero)).cast("double")
