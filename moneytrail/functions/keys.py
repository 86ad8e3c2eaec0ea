"""Deterministic 64-bit keys.

A key is the first 15 hex digits (60 bits) of the MD5 of ``|``-joined fields,
NULL fields written as the empty string. The same text gives the same key in
any engine that has MD5, which lets SQL engines check our results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moneytrail.functions.cleaning import clean_bank, strip_ws


def hash_key(*parts: Column) -> Column:
    """60-bit integer key of the ``|``-joined parts, NULL parts as ``''``."""
    text = F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def amount_text(c: Column) -> Column:
    """Amount written with six decimals, so equal amounts give equal key text."""
    return c.try_cast("decimal(24,6)").cast("string")


def transaction_key(
    timestamp: Column, from_bank: Column, account: Column, to_bank: Column, account_4: Column, amount_paid: Column
) -> Column:
    """transaction_id of a raw ledger or log row.

    Fields: raw time text, clean payer bank, trimmed payer account, clean payee
    bank, trimmed payee account and the paid amount to six decimals.
    """
    return hash_key(
        timestamp,
        clean_bank(from_bank),
        strip_ws(account),
        clean_bank(to_bank),
        strip_ws(account_4),
        amount_text(amount_paid),
    )


def attack_key(attack_n: Column, risk_type: Column, dataset_size: Column) -> Column:
    """attack_id of an attempt: key of ``attack_n|risk_type|dataset_size``."""
    return hash_key(attack_n, risk_type, dataset_size)
