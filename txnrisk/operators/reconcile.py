"""Reconciliation: merchant directory checks, repeated ids and re-sent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.clean import with_cleaned
from txnrisk.schema import PROCESSED_COLUMNS


def merchant_category_mismatch(tx: DataFrame, directory: DataFrame) -> DataFrame:
    """(merchant, category) pairs of the transactions that the directory does not list.

    Pairs are aggregated first, so only distinct pairs meet the directory;
    adaptive execution broadcasts whichever side its measured size allows.
    ``directory_category`` is the listed category of that merchant name,
    null when the name is not listed.
    """
    pairs = tx.groupBy("merchant", "merchant_category").agg(F.count(F.lit(1)).alias("rows"))
    d = directory.select(F.col("merchant").alias("d_merchant"),
                         F.col("merchant_category").alias("directory_category"))
    joined = pairs.join(d, pairs["merchant"] == d["d_merchant"], "left")
    listed = F.coalesce(F.col("merchant_category") == F.col("directory_category"), F.lit(False))
    return joined.filter(~listed).select("merchant", "merchant_category", "directory_category", "rows")


def duplicate_transaction_ids(tx: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows, with copies, distinct amounts and landing range."""
    return (
        tx.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("amount").alias("distinct_amounts"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("copies") >= 2)
    )


_TIE_COLUMNS = ("user_id", "timestamp", "merchant", "merchant_category", "country", "card_present",
                "is_fraud", "fraud_reason")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per transaction id: the latest landed, then largest amount, then smallest file.

    Rows still tied are told apart by their other columns (nulls first), so
    the choice never depends on row order. A top-1 window: Spark keeps each
    task's best row per id before the shuffle (a partial group limit), so a
    much-repeated id sends one row per task, not all its copies.
    """
    order = [F.col("landed_at").desc_nulls_last(), F.col("amount").desc_nulls_last(),
             F.col("source_file").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in _TIE_COLUMNS]]
    ranked = rows.withColumn("__rn", F.row_number().over(Window.partitionBy("transaction_id").orderBy(*order)))
    return ranked.filter(F.col("__rn") == 1).select(*PROCESSED_COLUMNS)


def upsert_latest(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge incoming rows into a table keyed by transaction_id, keeping the latest version.

    Loading the same rows again leaves the result unchanged.
    """
    rows = incoming.select(*PROCESSED_COLUMNS)
    if existing is not None:
        rows = existing.select(*PROCESSED_COLUMNS).unionByName(rows)
    return latest_versions(rows)


# DuckDB statements over the cleaned transactions ``t`` and ``merchant_directory``.
MERCHANT_CATEGORY_MISMATCH_SQL = with_cleaned("""
, p AS (SELECT merchant, merchant_category, count(*) AS "rows" FROM t GROUP BY merchant, merchant_category)
SELECT p.merchant, p.merchant_category, d.merchant_category AS directory_category, p."rows"
FROM p LEFT JOIN merchant_directory d ON p.merchant = d.merchant
WHERE NOT coalesce(p.merchant_category = d.merchant_category, false)
""")

DUPLICATE_TRANSACTION_IDS_SQL = with_cleaned("""
SELECT transaction_id, count(*) AS copies, count(DISTINCT amount) AS distinct_amounts,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM t GROUP BY transaction_id HAVING count(*) >= 2
""")

LATEST_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY landed_at DESC, amount DESC, source_file NULLS FIRST,
                                        user_id NULLS FIRST, "timestamp" NULLS FIRST, merchant NULLS FIRST,
                                        merchant_category NULLS FIRST, country NULLS FIRST,
                                        card_present NULLS FIRST, is_fraud NULLS FIRST,
                                        fraud_reason NULLS FIRST) AS rn
  FROM t) x
WHERE rn = 1
"""

TXN_LATEST_VERSION_SQL = with_cleaned(LATEST_VERSIONS_SQL)
