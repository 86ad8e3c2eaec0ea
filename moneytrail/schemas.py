"""Fixed schemas of the raw inputs and column lists of the built tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven transfer fields, in ledger order. ``Account`` is the payer and
# ``Account_4`` the payee.
TRANSFER_COLUMNS = [
    "Timestamp",
    "From_Bank",
    "Account",
    "To_Bank",
    "Account_4",
    "Amount_Received",
    "Receiving_Currency",
    "Amount_Paid",
    "Payment_Currency",
    "Payment_Format",
    "Is_Laundering",
]

# Raw fields that identify one transfer for de-duplication.
DEDUP_KEY = ["Timestamp", "From_Bank", "Account", "To_Bank", "Account_4", "Amount_Paid"]

TRANSFER_SCHEMA = T.StructType(
    [
        T.StructField("Timestamp", T.StringType()),
        T.StructField("From_Bank", T.StringType()),
        T.StructField("Account", T.StringType()),
        T.StructField("To_Bank", T.StringType()),
        T.StructField("Account_4", T.StringType()),
        T.StructField("Amount_Received", T.DoubleType()),
        T.StructField("Receiving_Currency", T.StringType()),
        T.StructField("Amount_Paid", T.DoubleType()),
        T.StructField("Payment_Currency", T.StringType()),
        T.StructField("Payment_Format", T.StringType()),
        T.StructField("Is_Laundering", T.LongType()),
    ]
)

ACCOUNT_COLUMNS = ["Bank_Name", "Bank_ID", "Account_Number", "Entity_ID", "Entity_Name"]

ACCOUNT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ACCOUNT_COLUMNS])

# Flat pattern rows as exported to CSV: the transfer fields, then the block's
# number, name and details.
PATTERN_ROW_COLUMNS = TRANSFER_COLUMNS + ["attack_n", "pattern_name", "attack_details"]

PATTERN_ROW_SCHEMA = T.StructType(
    list(TRANSFER_SCHEMA.fields)
    + [
        T.StructField("attack_n", T.LongType()),
        T.StructField("pattern_name", T.StringType()),
        T.StructField("attack_details", T.StringType()),
    ]
)

PATTERN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("risk_type", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

TYPOLOGY_NOTES_SCHEMA = T.StructType(
    [
        T.StructField("pattern_name", T.StringType()),
        T.StructField("pattern_description", T.StringType()),
    ]
)

# Staged ledger (stg_trans) columns in order.
STAGED_TRANSFER_COLUMNS = [
    "risk_type",
    "dataset_size",
    "transaction_id",
    *TRANSFER_COLUMNS,
    "attack_id",
]

REPORT_COLUMNS = [
    "transaction_timestamp",
    *TRANSFER_COLUMNS[1:],
    "transaction_id",
    "risk_type",
    "dataset_size",
    "attack_id",
    "pattern_name",
    "attack_details",
    "pattern_description",
    "status",
]

DEFAULT_DATASET_SIZE = "Small"
