"""Card-holder master data: current versions and home country at transaction time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.clean import with_cleaned

_VERSION_COLUMNS = ("user_id", "home_country", "updated_at")


def _preference():
    # Among versions taking effect at the same time: a known country first, then the smallest.
    return F.struct(F.col("home_country").isNull().alias("unknown"), F.col("home_country").alias("c"))


def merge_versions(existing: DataFrame | None, extract: DataFrame) -> DataFrame:
    """Upsert an extract into the table of distinct card-holder versions.

    Exact repeats collapse, so applying the same extract again changes
    nothing.
    """
    rows = extract.select(*_VERSION_COLUMNS)
    if existing is not None:
        rows = existing.select(*_VERSION_COLUMNS).unionByName(rows)
    return rows.distinct()


def cardholder_current(versions: DataFrame) -> DataFrame:
    """One current row per card holder, with its number of distinct versions.

    The latest ``updated_at`` wins; at equal times a known country wins,
    then the smallest. A single aggregate (``min_by`` over a ranking
    struct) does it, so each holder's versions are combined map-side.
    """
    rank = F.struct(
        (-F.unix_micros("updated_at")).alias("newest"),
        F.col("home_country").isNull().alias("unknown"),
        F.col("home_country").alias("c"),
    )
    return versions.groupBy("user_id").agg(
        F.min_by(F.struct("home_country", "updated_at"), rank).alias("cur"),
        F.count_distinct(F.struct("home_country", "updated_at")).alias("versions"),
    ).select("user_id", "cur.home_country", "cur.updated_at", "versions")


def home_country_intervals(versions: DataFrame) -> DataFrame:
    """Validity intervals [valid_from, valid_to) of each holder's home country.

    Versions at the same instant are first reduced to the preferred one; the
    per-holder window then runs over the few versions of one holder.
    """
    per_instant = versions.groupBy("user_id", "updated_at").agg(
        F.min_by(F.col("home_country"), _preference()).alias("home_country"))
    w = Window.partitionBy("user_id").orderBy("updated_at")
    return per_instant.select(
        "user_id", "home_country", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    )


def with_home_country(tx: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach the home country in effect at each transaction's time.

    An as-of join expressed as an equi-join on user_id plus an interval
    condition: every transaction meets at most one interval, so rows are
    neither lost (left join) nor multiplied. The interval table has a row
    per version, never per transaction, and adaptive execution splits a
    hot user's side of the join.
    """
    iv = home_country_intervals(versions)
    cond = (
        (tx["user_id"] == iv["user_id"])
        & (tx["timestamp"] >= iv["valid_from"])
        & (iv["valid_to"].isNull() | (tx["timestamp"] < iv["valid_to"]))
    )
    return tx.join(iv, cond, "left").drop(iv["user_id"]).drop("valid_from", "valid_to")


def txn_with_home_country(tx: DataFrame, versions: DataFrame) -> DataFrame:
    """Transaction id, user, time, country and home country at that time."""
    return with_home_country(tx, versions).select(
        "transaction_id", "user_id", "timestamp", "country", "home_country")


def home_country_mismatch(tx: DataFrame, versions: DataFrame) -> DataFrame:
    """Transactions in a country other than the holder's home country at that time."""
    return with_home_country(tx, versions).filter(
        F.col("country").isNotNull() & F.col("home_country").isNotNull()
        & (F.col("country") != F.col("home_country"))
    ).select("transaction_id", "user_id", "timestamp", "amount", "country", "home_country",
             "is_fraud", "fraud_reason")


# DuckDB statements over the cleaned transactions ``t`` and ``cardholders``.
CARDHOLDER_CURRENT_SQL = """
SELECT user_id, home_country, updated_at, versions FROM (
  SELECT user_id, home_country, updated_at,
         row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, home_country ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY user_id) AS versions
  FROM (SELECT DISTINCT user_id, home_country, updated_at AT TIME ZONE 'UTC' AS updated_at FROM cardholders) d) x
WHERE rn = 1
"""

_AS_OF_SQL = """
, v AS (SELECT DISTINCT user_id, home_country, updated_at AT TIME ZONE 'UTC' AS updated_at FROM cardholders),
m AS (
  SELECT t.*, (SELECT v.home_country FROM v WHERE v.user_id = t.user_id AND v.updated_at <= t."timestamp"
               ORDER BY v.updated_at DESC, v.home_country ASC NULLS LAST LIMIT 1) AS home_country
  FROM t)
"""

TXN_WITH_HOME_COUNTRY_SQL = with_cleaned(_AS_OF_SQL + """
SELECT transaction_id, user_id, "timestamp", country, home_country FROM m
""")

HOME_COUNTRY_MISMATCH_SQL = with_cleaned(_AS_OF_SQL + """
SELECT transaction_id, user_id, "timestamp", amount, country, home_country, is_fraud, fraud_reason
FROM m WHERE country IS NOT NULL AND home_country IS NOT NULL AND country <> home_country
""")
