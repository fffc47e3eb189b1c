"""Column lists and types of the raw and processed transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten exported fields of a transaction line, in export order.
SOURCE_COLUMNS = (
    "transaction_id", "user_id", "timestamp", "amount", "merchant",
    "merchant_category", "country", "card_present", "is_fraud", "fraud_reason",
)
# Columns added when a file lands.
LANDING_COLUMNS = ("source_file", "landed_at")
RAW_COLUMNS = SOURCE_COLUMNS + LANDING_COLUMNS

# Fields that must be present (after typing) for a row to be kept.
REQUIRED_COLUMNS = ("transaction_id", "user_id", "timestamp", "amount", "is_fraud")

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)

TYPED_SOURCE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("card_present", T.BooleanType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("fraud_reason", T.StringType()),
])

PROCESSED_SCHEMA = T.StructType(
    list(TYPED_SOURCE_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("txn_year", T.StringType()),
        T.StructField("txn_month", T.StringType()),
        T.StructField("txn_hour", T.IntegerType()),
        T.StructField("amount_bucket", T.StringType()),
        T.StructField("is_high_value", T.BooleanType()),
        T.StructField("is_foreign_txn", T.BooleanType()),
    ]
)
PROCESSED_COLUMNS = tuple(f.name for f in PROCESSED_SCHEMA.fields)
PARTITION_COLUMNS = ("txn_year", "txn_month")
