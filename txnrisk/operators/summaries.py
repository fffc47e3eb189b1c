"""Summaries kept from each load, so that reports need not read old transactions again.

Each function makes the rows that one or more landing days add, or answers
from the stored rows of all days. ``landing_day`` is the UTC date on which a
row landed; a day is taken in whole, and taking it in again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators.clean import with_cleaned
from txnrisk.operators.reports import dashboard_aggregates

#: Registers of a distinct-count sketch as a power of two; estimates are off by 0.8% on average.
SKETCH_BITS = 14
ADDED_SCHEMA = T.StructType([
    T.StructField("landing_day", T.DateType()), T.StructField("txn_date", T.DateType()),
    T.StructField("added_txns", T.LongType()), T.StructField("added_frauds", T.LongType()),
    T.StructField("added_fraud_amount", T.DoubleType())])
CARDS_SCHEMA = T.StructType([T.StructField("txn_date", T.DateType()), T.StructField("cards", T.BinaryType())])


def _with_landing_day(tx: DataFrame) -> DataFrame:
    return tx.withColumn("landing_day", F.to_date("landed_at"))


def dashboard_figures(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The figures behind the dashboard that each landing day adds."""
    return dashboard_aggregates(_with_landing_day(tx), config, by=("landing_day",))


def fraud_added(tx: DataFrame) -> DataFrame:
    """Transactions and labelled fraud that each landing day adds to each transaction day."""
    fraud = F.coalesce(F.col("is_fraud"), F.lit(False))
    return _with_landing_day(tx).groupBy("landing_day", "txn_date").agg(
        F.count(F.lit(1)).alias("added_txns"), F.count_if(fraud).alias("added_frauds"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("added_fraud_amount"))


def fraud_as_reported(added: DataFrame) -> DataFrame:
    """Each transaction day's figures as they stood after each landing day that added to them."""
    so_far = Window.partitionBy("txn_date").orderBy("landing_day").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.sum(f"added_{c}").over(so_far).alias(c) for c in ("txns", "frauds", "fraud_amount")]
    return added.select(*ADDED_SCHEMA.names, *totals).orderBy("landing_day", "txn_date")


def cards_by_day(tx: DataFrame) -> DataFrame:
    """A distinct-count sketch of the cards used on each day."""
    return tx.groupBy("txn_date").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("cards"))


def merged_cards(days: DataFrame) -> DataFrame:
    """One sketch for each day; a card that several of them hold counts once."""
    return days.groupBy("txn_date").agg(F.hll_union_agg("cards").alias("cards"))


def active_cards(days: DataFrame, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Estimated cards in use in the days up to each date that has transactions, for each length of period."""
    later = days.select(F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("back"), "cards",
                        F.expr("date_add(txn_date, back)").alias("date"))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("cards")))).alias(f"cards_{n}d")
              for n in periods]
    return later.groupBy(F.col("date").alias("txn_date")).agg(F.min("back").alias("back"), *counts) \
        .where("back = 0").drop("back").orderBy("txn_date")


# DuckDB statement over the cleaned transactions ``t``.
FRAUD_AS_REPORTED_SQL = with_cleaned("""
, a AS (SELECT CAST(landed_at AS DATE) AS landing_day, txn_date, count(*) AS added_txns,
               count(*) FILTER (WHERE is_fraud) AS added_frauds,
               coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS added_fraud_amount
        FROM t GROUP BY ALL)
SELECT *, CAST(sum(added_txns) OVER w AS BIGINT) AS txns, CAST(sum(added_frauds) OVER w AS BIGINT) AS frauds,
       sum(added_fraud_amount) OVER w AS fraud_amount
FROM a WINDOW w AS (PARTITION BY txn_date ORDER BY landing_day) ORDER BY landing_day, txn_date
""")
