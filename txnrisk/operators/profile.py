"""Profiling of the cleaned transactions: summary, value counts, null counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.clean import with_cleaned

def _fraud() -> Column:
    return F.coalesce(F.col("is_fraud"), F.lit(False))
_ORDER = ("timestamp", "transaction_id", "landed_at")


def dataset_summary(tx: DataFrame) -> DataFrame:
    """One row: rows, frauds, fraud rate, time range and amount range."""
    return tx.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_fraud()).alias("fraud_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    ).select(
        "rows", "fraud_count",
        F.try_divide(F.lit(100.0) * F.col("fraud_count"), F.col("rows")).alias("fraud_rate"),
        "first_timestamp", "last_timestamp", "min_amount", "max_amount",
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequencies of the non-null values of a column, highest first."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), column)
    )


def fraud_reason_counts(tx: DataFrame) -> DataFrame:
    """Frequency of each reason text among labelled frauds."""
    return value_counts(tx.filter(_fraud()), "fraud_reason")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in order: name, simple type name and null count.

    One aggregate computes every null count; the wide row is then unpivoted.
    """
    types = df.dtypes
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, (c, _) in enumerate(types)])
    fields = ", ".join(f"'{c}', '{t}', c{i}" for i, (c, t) in enumerate(types))
    return counts.selectExpr(f"stack({len(types)}, {fields}) AS (column_name, data_type, null_count)")


def distinct_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Exact number of distinct non-null values of a column."""
    return df.agg(F.count_distinct(column).alias(alias))


def distinct_users(tx: DataFrame) -> DataFrame:
    """Exact number of distinct user id texts."""
    return distinct_count(tx, "user_id", "users")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of a column, sorted."""
    return df.select(column).filter(F.col(column).isNotNull()).distinct().orderBy(column)


def distinct_countries(tx: DataFrame) -> DataFrame:
    """Sorted distinct country texts."""
    return distinct_values(tx, "country")


def transactions_by_time(tx: DataFrame) -> DataFrame:
    """All rows in chronological order (ties by id, then landing time).

    The other columns come last in the order, so repeated rows sit together.
    """
    return tx.orderBy(*_ORDER, *[c for c in tx.columns if c not in _ORDER])


def fraud_sample(tx: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest labelled frauds; a top-n, not a full sort."""
    return tx.filter(_fraud()).orderBy(*_ORDER).limit(n)


# DuckDB statements over the cleaned transactions ``t``.
DATASET_SUMMARY_SQL = with_cleaned("""
SELECT count(*) AS "rows", CAST(count_if(coalesce(is_fraud, false)) AS BIGINT) AS fraud_count,
       100.0 * count_if(coalesce(is_fraud, false)) / count(*) AS fraud_rate,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM t
""")

FRAUD_REASON_COUNTS_SQL = with_cleaned("""
SELECT fraud_reason, count(*) AS count FROM t WHERE is_fraud AND fraud_reason IS NOT NULL
GROUP BY fraud_reason ORDER BY count DESC, fraud_reason
""")

DISTINCT_USERS_SQL = with_cleaned("SELECT count(DISTINCT user_id) AS users FROM t")

DISTINCT_COUNTRIES_SQL = with_cleaned("""
SELECT DISTINCT country FROM t WHERE country IS NOT NULL ORDER BY country
""")

TRANSACTIONS_BY_TIME_SQL = with_cleaned("""
SELECT * FROM t ORDER BY "timestamp", transaction_id, landed_at
""")

FRAUD_SAMPLE_SQL = with_cleaned("""
SELECT * FROM t WHERE is_fraud ORDER BY "timestamp", transaction_id, landed_at LIMIT 5
""")

COLUMN_PROFILE_SQL = with_cleaned("""
SELECT column_name, data_type, null_count FROM (
  SELECT 1 AS pos, 'transaction_id' AS column_name, 'string' AS data_type, count(*) - count(transaction_id) AS null_count FROM t
  UNION ALL SELECT 2, 'user_id', 'string', count(*) - count(user_id) FROM t
  UNION ALL SELECT 3, 'timestamp', 'timestamp', count(*) - count("timestamp") FROM t
  UNION ALL SELECT 4, 'amount', 'double', count(*) - count(amount) FROM t
  UNION ALL SELECT 5, 'merchant', 'string', count(*) - count(merchant) FROM t
  UNION ALL SELECT 6, 'merchant_category', 'string', count(*) - count(merchant_category) FROM t
  UNION ALL SELECT 7, 'country', 'string', count(*) - count(country) FROM t
  UNION ALL SELECT 8, 'card_present', 'boolean', count(*) - count(card_present) FROM t
  UNION ALL SELECT 9, 'is_fraud', 'boolean', count(*) - count(is_fraud) FROM t
  UNION ALL SELECT 10, 'fraud_reason', 'string', count(*) - count(fraud_reason) FROM t
  UNION ALL SELECT 11, 'source_file', 'string', count(*) - count(source_file) FROM t
  UNION ALL SELECT 12, 'landed_at', 'timestamp', count(*) - count(landed_at) FROM t
  UNION ALL SELECT 13, 'txn_date', 'date', count(*) - count(txn_date) FROM t
  UNION ALL SELECT 14, 'txn_year', 'string', count(*) - count(txn_year) FROM t
  UNION ALL SELECT 15, 'txn_month', 'string', count(*) - count(txn_month) FROM t
  UNION ALL SELECT 16, 'txn_hour', 'int', count(*) - count(txn_hour) FROM t
  UNION ALL SELECT 17, 'amount_bucket', 'string', count(*) - count(amount_bucket) FROM t
  UNION ALL SELECT 18, 'is_high_value', 'boolean', count(*) - count(is_high_value) FROM t
  UNION ALL SELECT 19, 'is_foreign_txn', 'boolean', count(*) - count(is_foreign_txn) FROM t
) x ORDER BY pos
""")
