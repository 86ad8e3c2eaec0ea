"""Column expressions shared by the operators."""

from moneytrail.functions.cleaning import (
    WHITESPACE,
    clean_bank,
    parse_event_time,
    strip_ws,
    alert_status,
)
from moneytrail.functions.keys import attack_key, hash_key, transaction_key

__all__ = [
    "WHITESPACE",
    "clean_bank",
    "parse_event_time",
    "strip_ws",
    "alert_status",
    "attack_key",
    "hash_key",
    "transaction_key",
]
