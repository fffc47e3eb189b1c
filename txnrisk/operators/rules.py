"""The three fraud rules and the views built on their hits.

Rules read the processed table and tag hits with a literal reason and
``is_fraud = 1``; the rows' own labels are never used to decide a hit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions import is_rapid, minutes_between
from txnrisk.operators.clean import with_cleaned
from txnrisk.operators.ordered import with_previous_time, with_recent_count, with_recent_previous
from txnrisk.operators.reconcile import LATEST_VERSIONS_SQL, latest_versions


def flag_high_amount(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rule 01: transactions strictly above the threshold, largest first."""
    return (
        tx.filter(F.col("amount") > F.lit(config.high_amount_threshold))
        .select(
            "transaction_id", "user_id", "timestamp", "amount", "merchant",
            "merchant_category", "country", "card_present",
            F.lit("HIGH_AMOUNT").alias("fraud_reason"), F.lit(1).alias("is_fraud"),
        )
        .orderBy(F.desc("amount"), "transaction_id")
    )


def flag_high_value_cnp(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Card-absent transactions at or above the threshold, largest first.

    A row whose card_present is null is no hit. Large ones are hits of the
    high-amount rule as well.
    """
    return (
        tx.filter(~F.col("card_present") & (F.col("amount") >= F.lit(config.high_value_cnp_threshold)))
        .select(
            "transaction_id", "user_id", "timestamp", "amount", "merchant",
            "merchant_category", "country", "card_present",
            F.lit("HIGH_VALUE_CNP").alias("fraud_reason"), F.lit(1).alias("is_fraud"),
        )
        .orderBy(F.desc("amount"), "transaction_id")
    )


def flag_foreign_country(tx: DataFrame, count_scope: str = "flagged") -> DataFrame:
    """Rule 02: foreign transactions with per-user counts, by user and time.

    With ``count_scope="flagged"`` both counts are taken over the user's
    foreign rows only, so they are equal; ``"all"`` counts all of the
    user's rows and its foreign ones. The counts are aggregated per user
    (partial aggregation, no hot task) and joined back, rather than using a
    per-user window.
    """
    foreign = tx.filter(F.col("is_foreign_txn"))
    if count_scope == "flagged":
        counts = foreign.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_txns_by_user")).withColumn(
            "foreign_txns_by_user", F.col("total_txns_by_user"))
    elif count_scope == "all":
        counts = tx.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("total_txns_by_user"),
            F.count_if(F.coalesce(F.col("is_foreign_txn"), F.lit(False))).alias("foreign_txns_by_user"),
        )
    else:
        raise ValueError("count_scope must be 'flagged' or 'all'")
    return (
        foreign.join(counts, "user_id", "left")
        .select(
            "transaction_id", "user_id", "timestamp", "amount", "merchant", "merchant_category",
            F.col("country").alias("fraud_country"), "card_present",
            F.lit("FOREIGN_COUNTRY").alias("fraud_reason"), F.lit(1).alias("is_fraud"),
            "total_txns_by_user", "foreign_txns_by_user",
        )
        .orderBy("user_id", "timestamp", "transaction_id")
    )


# Order of a user's rows after the timestamp. Rows equal in the first three
# are told apart by the rest, so the same row of a tie is always the later one.
GAP_TIE_BREAKERS = (
    "transaction_id", "amount", "landed_at", "source_file", "merchant", "merchant_category",
    "country", "card_present", "is_fraud", "fraud_reason",
)


def with_minutes_since_last(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``mins_since_last_txn``: minutes since the user's previous transaction.

    Rows are ordered per user by timestamp, then transaction_id, amount and
    landed_at (then the other columns, so ties are stable); the first row
    of a user gets null. All rows are used, so
    pairs across month boundaries are found.
    """
    prev = with_previous_time(
        tx, "user_id", "timestamp", [F.col(c).asc_nulls_first() for c in GAP_TIE_BREAKERS],
        "__prev_ts", config.hot_key_rows, tasks=config.hot_key_tasks,
    )
    return prev.withColumn("mins_since_last_txn", minutes_between("__prev_ts", "timestamp")).drop("__prev_ts")


def with_recent_gap(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``mins_since_last_txn`` where the user's previous transaction is close enough to be rapid, else null."""
    prev = with_recent_previous(tx, "user_id", "timestamp", GAP_TIE_BREAKERS, F.col("timestamp"),
                                math.ceil(config.rapid_minutes * 60), "__prev_ts")
    return prev.withColumn("mins_since_last_txn", minutes_between("__prev_ts", "timestamp")).drop("__prev_ts")


def flag_rapid_succession(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rule 03: transactions under the limit after the same user's previous one."""
    gaps = with_recent_gap(tx, config)
    return (
        gaps.filter(is_rapid("mins_since_last_txn", config.rapid_minutes))
        .select(
            "transaction_id", "user_id", "timestamp", "amount", "country", "merchant",
            "mins_since_last_txn", F.lit(True).alias("is_rapid_succession"),
            F.lit("RAPID_SUCCESSION").alias("fraud_reason"), F.lit(1).alias("is_fraud"),
        )
        .orderBy("user_id", "timestamp", "transaction_id")
    )


def velocity_alerts(tx: DataFrame, window_minutes: int = 10, min_count: int = 3,
                    config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transactions that bring a card to ``min_count`` or more rows within ``window_minutes``.

    The count for a row covers the card's rows timed from ``window_minutes``
    before it up to its own time, itself and rows at the same time
    included. A transaction that was sent again counts once, in its latest
    version. A velocity rule beside rapid succession, which looks at one
    gap only.
    """
    counted = with_recent_count(latest_versions(tx), "user_id", "timestamp", window_minutes * 60, "txns_in_window",
                                config.hot_key_rows, tasks=config.hot_key_tasks)
    return (
        counted.filter(F.col("txns_in_window") >= F.lit(min_count))
        .select("transaction_id", "user_id", "timestamp", "amount", "merchant", "country", "txns_in_window",
                F.lit("VELOCITY").alias("rule"))
        .orderBy("user_id", "timestamp", "transaction_id")
    )


def _rule_hits(config: RiskConfig) -> dict[str, Column]:
    """What each rule lists, for rows that carry the gap to the user's previous transaction."""
    return {
        "HIGH_AMOUNT": F.col("amount") > F.lit(config.high_amount_threshold),
        "FOREIGN_COUNTRY": F.coalesce(F.col("is_foreign_txn"), F.lit(False)),
        "RAPID_SUCCESSION": is_rapid("mins_since_last_txn", config.rapid_minutes),
    }


def rule_alerts_combined(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per rule hit of the three rules, tagged with the rule name; the rules are marked in one pass."""
    hits = F.array_compact(F.array(*[F.when(hit, F.lit(rule)) for rule, hit in _rule_hits(config).items()]))
    return with_recent_gap(tx, config).select(
        F.explode(hits).alias("rule"), "transaction_id", "user_id", "timestamp", "amount", "country")


def rule_label_agreement(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per rule: hits, hits labelled fraud, labelled rows and labelled rows hit.

    Each row of the table is marked with the three rule outcomes in one
    pass (the rapid rule needs the per-user gap), then one aggregate counts
    everything, so no hit list is joined back.
    """
    gaps = with_recent_gap(tx, config)
    hits = _rule_hits(config)
    aggs = []
    for rule, hit in hits.items():
        labelled = F.col("is_fraud") & (F.col("fraud_reason") == F.lit(rule))
        labelled = F.coalesce(labelled, F.lit(False))
        aggs += [
            F.count_if(hit).alias(f"{rule}__hits"),
            F.count_if(hit & F.col("is_fraud")).alias(f"{rule}__hits_labelled_fraud"),
            F.count_if(labelled).alias(f"{rule}__labelled_rows"),
            F.count_if(labelled & hit).alias(f"{rule}__labelled_hits"),
        ]
    wide = gaps.agg(*aggs)
    stack = ", ".join(
        f"'{r}', `{r}__hits`, `{r}__hits_labelled_fraud`, `{r}__labelled_rows`, `{r}__labelled_hits`"
        for r in hits
    )
    return wide.selectExpr(
        f"stack({len(hits)}, {stack}) AS (rule, hits, hits_labelled_fraud, labelled_rows, labelled_hits)")


# DuckDB statements of the rules over the cleaned transactions ``t``.
FLAG_HIGH_AMOUNT_SQL = with_cleaned("""
SELECT transaction_id, user_id, "timestamp", amount, merchant, merchant_category, country,
       card_present, 'HIGH_AMOUNT' AS fraud_reason, 1 AS is_fraud
FROM t WHERE amount > 5000
ORDER BY amount DESC, transaction_id
""")

FLAG_HIGH_VALUE_CNP_SQL = with_cleaned("""
SELECT transaction_id, user_id, "timestamp", amount, merchant, merchant_category, country,
       card_present, 'HIGH_VALUE_CNP' AS fraud_reason, 1 AS is_fraud
FROM t WHERE NOT card_present AND amount >= 1000
ORDER BY amount DESC, transaction_id
""")

FLAG_FOREIGN_COUNTRY_SQL = with_cleaned("""
SELECT transaction_id, user_id, "timestamp", amount, merchant, merchant_category,
       country AS fraud_country, card_present, 'FOREIGN_COUNTRY' AS fraud_reason, 1 AS is_fraud,
       count(*) OVER (PARTITION BY user_id) AS total_txns_by_user,
       count(*) OVER (PARTITION BY user_id) AS foreign_txns_by_user
FROM t WHERE is_foreign_txn
ORDER BY user_id, "timestamp", transaction_id
""")

FLAG_FOREIGN_COUNTRY_ALL_SCOPE_SQL = with_cleaned("""
SELECT * EXCLUDE (f) FROM (
  SELECT transaction_id, user_id, "timestamp", amount, merchant, merchant_category,
         country AS fraud_country, card_present, 'FOREIGN_COUNTRY' AS fraud_reason, 1 AS is_fraud,
         count(*) OVER (PARTITION BY user_id) AS total_txns_by_user,
         CAST(sum(CASE WHEN is_foreign_txn THEN 1 ELSE 0 END) OVER (PARTITION BY user_id) AS BIGINT)
           AS foreign_txns_by_user,
         is_foreign_txn AS f
  FROM t) x
WHERE f
ORDER BY user_id, "timestamp", transaction_id
""")

_GAPS_SQL = """
gaps AS (
  SELECT *, round((epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (
                  PARTITION BY user_id ORDER BY "timestamp", transaction_id NULLS FIRST, amount NULLS FIRST,
                  landed_at NULLS FIRST, source_file NULLS FIRST, merchant NULLS FIRST,
                  merchant_category NULLS FIRST, country NULLS FIRST, card_present NULLS FIRST,
                  is_fraud NULLS FIRST, fraud_reason NULLS FIRST))) / 60000000.0, 2)
            AS mins_since_last_txn
  FROM t)
"""

FLAG_RAPID_SUCCESSION_SQL = with_cleaned(f""", {_GAPS_SQL}
SELECT transaction_id, user_id, "timestamp", amount, country, merchant, mins_since_last_txn,
       true AS is_rapid_succession, 'RAPID_SUCCESSION' AS fraud_reason, 1 AS is_fraud
FROM gaps WHERE mins_since_last_txn IS NOT NULL AND mins_since_last_txn < 10
ORDER BY user_id, "timestamp", transaction_id
""")

VELOCITY_ALERTS_SQL = with_cleaned(f""", latest AS ({LATEST_VERSIONS_SQL})
SELECT * FROM (
  SELECT transaction_id, user_id, "timestamp", amount, merchant, country,
         count(*) OVER (PARTITION BY user_id ORDER BY epoch("timestamp")
                        RANGE BETWEEN 600 PRECEDING AND CURRENT ROW) AS txns_in_window,
         'VELOCITY' AS rule
  FROM latest) x
WHERE txns_in_window >= 3
ORDER BY user_id, "timestamp", transaction_id
""")

RULE_ALERTS_COMBINED_SQL = with_cleaned(f""", {_GAPS_SQL}
SELECT 'HIGH_AMOUNT' AS rule, transaction_id, user_id, "timestamp", amount, country FROM t WHERE amount > 5000
UNION ALL
SELECT 'FOREIGN_COUNTRY', transaction_id, user_id, "timestamp", amount, country FROM t WHERE is_foreign_txn
UNION ALL
SELECT 'RAPID_SUCCESSION', transaction_id, user_id, "timestamp", amount, country FROM gaps
WHERE mins_since_last_txn < 10
""")

RULE_LABEL_AGREEMENT_SQL = with_cleaned(f""", {_GAPS_SQL},
marked AS (
  SELECT *, coalesce(amount > 5000, false) AS h1, coalesce(is_foreign_txn, false) AS h2,
         coalesce(mins_since_last_txn < 10, false) AS h3
  FROM gaps)
SELECT rule, CAST(hits AS BIGINT) AS hits, CAST(hits_labelled_fraud AS BIGINT) AS hits_labelled_fraud,
       CAST(labelled_rows AS BIGINT) AS labelled_rows, CAST(labelled_hits AS BIGINT) AS labelled_hits
FROM (
  SELECT 'HIGH_AMOUNT' AS rule, count_if(coalesce(h1, false)) AS hits, count_if(coalesce(h1 AND is_fraud, false)) AS hits_labelled_fraud,
         count_if(coalesce(is_fraud AND fraud_reason = 'HIGH_AMOUNT', false)) AS labelled_rows,
         count_if(coalesce(is_fraud AND fraud_reason = 'HIGH_AMOUNT' AND h1, false)) AS labelled_hits FROM marked
  UNION ALL
  SELECT 'FOREIGN_COUNTRY', count_if(coalesce(h2, false)), count_if(coalesce(h2 AND is_fraud, false)),
         count_if(coalesce(is_fraud AND fraud_reason = 'FOREIGN_COUNTRY', false)),
         count_if(coalesce(is_fraud AND fraud_reason = 'FOREIGN_COUNTRY' AND h2, false)) FROM marked
  UNION ALL
  SELECT 'RAPID_SUCCESSION', count_if(coalesce(h3, false)), count_if(coalesce(h3 AND is_fraud, false)),
         count_if(coalesce(is_fraud AND fraud_reason = 'RAPID_SUCCESSION', false)),
         count_if(coalesce(is_fraud AND fraud_reason = 'RAPID_SUCCESSION' AND h3, false)) FROM marked) x
""")
