"""Per-user risk aggregates, the risk profile and the two leaderboards.

All per-user figures are plain aggregates, which Spark computes partially on
each task before the shuffle, so a very active user costs no more than any
other. The profile needs the user's most frequent country as well; it is
found by aggregating per (user, country) first and rolling those rows up per
user, which reads the table once and needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions import top_reason
from txnrisk.operators.clean import with_cleaned

PROFILE_COLUMNS = (
    "user_id", "total_transactions", "total_spend", "avg_transaction_amount",
    "max_transaction_amount", "confirmed_fraud_count", "high_value_txn_count",
    "foreign_txn_count", "cnt_high_amount", "cnt_foreign_country", "cnt_high_value_cnp",
    "cnt_rapid_succession", "risk_score", "primary_country", "first_txn_date", "last_txn_date",
)


def _reason_column(reason: str) -> str:
    return "cnt_" + reason.lower()


def _true(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def risk_score(config: RiskConfig = DEFAULT_CONFIG, prefix: str = "cnt_", lower: bool = True) -> Column:
    """Weighted sum of per-reason count columns."""
    expr = F.lit(0).cast("bigint")
    for reason, weight in config.reason_weights:
        name = prefix + (reason.lower() if lower else reason)
        expr = expr + F.col(name) * F.lit(weight)
    return expr


def user_country_counts(tx: DataFrame) -> DataFrame:
    """Rows per (user, country); a null country is a group of its own."""
    return tx.groupBy("user_id", "country").agg(F.count(F.lit(1)).alias("txn_count"))


def _country_rank_key(count: Column, country: Column) -> Column:
    # Most rows first, then non-null before null, then smallest code.
    return F.struct((-count).alias("n"), country.isNull().alias("isnull"), country.alias("c"))


def primary_country(tx: DataFrame) -> DataFrame:
    """Each user's most frequent country; ties to the smallest code, null last."""
    uc = user_country_counts(tx)
    return uc.groupBy("user_id").agg(
        F.min_by(F.struct(F.col("country").alias("primary_country"), F.col("txn_count").alias("country_count")),
                 _country_rank_key(F.col("txn_count"), F.col("country"))).alias("w")
    ).select("user_id", "w.primary_country", "w.country_count")


def card_not_present_share(tx: DataFrame) -> DataFrame:
    """Each card's share of card-absent transactions and their labelled fraud rate, in percent.

    The most exposed cards come first. A null card_present counts in the
    total only; a card without card-absent transactions has no fraud rate.
    """
    absent = F.coalesce(~F.col("card_present"), F.lit(False))
    return tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(absent).alias("card_not_present_txns"),
        F.count_if(absent & F.coalesce(F.col("is_fraud"), F.lit(False))).alias("card_not_present_frauds"),
    ).select(
        "user_id", "total_transactions", "card_not_present_txns",
        (F.lit(100.0) * F.col("card_not_present_txns") / F.col("total_transactions")).alias("card_not_present_share"),
        "card_not_present_frauds",
        F.when(F.col("card_not_present_txns") > 0, F.lit(100.0) * F.col("card_not_present_frauds")
               / F.col("card_not_present_txns")).alias("card_not_present_fraud_rate"),
    ).orderBy(F.desc_nulls_last("card_not_present_fraud_rate"), F.desc("card_not_present_share"), "user_id")


def user_volume(tx: DataFrame) -> DataFrame:
    """Per-user row count and total, average and largest amount."""
    return tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_spend"),
        F.max("amount").alias("max_transaction_amount"),
    ).select(
        "user_id", "total_transactions", "total_spend",
        (F.col("total_spend") / F.col("total_transactions")).alias("avg_transaction_amount"),
        "max_transaction_amount",
    )


def _signal_aggs() -> list[Column]:
    return [
        F.count_if(_true("is_fraud")).alias("confirmed_fraud_count"),
        F.count_if(_true("is_high_value")).alias("high_value_txn_count"),
        F.count_if(_true("is_foreign_txn")).alias("foreign_txn_count"),
    ]


def _reason_aggs(config: RiskConfig) -> list[Column]:
    return [
        F.count_if(F.coalesce(F.col("fraud_reason") == F.lit(r), F.lit(False))).alias(_reason_column(r))
        for r in config.reasons
    ]


def user_signal_counts(tx: DataFrame) -> DataFrame:
    """Per-user counts of labelled fraud, high-value and foreign rows."""
    return tx.groupBy("user_id").agg(*_signal_aggs())


def user_reason_counts(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-user counts of each fraud reason (exact text), whatever the label."""
    return tx.groupBy("user_id").agg(*_reason_aggs(config))


def user_risk_score(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-user weighted reason score over all rows."""
    return user_reason_counts(tx, config).select("user_id", risk_score(config).alias("risk_score"))


def user_activity_span(tx: DataFrame) -> DataFrame:
    """First and last transaction date per user."""
    return tx.groupBy("user_id").agg(
        F.min("txn_date").alias("first_txn_date"), F.max("txn_date").alias("last_txn_date"))


def user_risk_profile(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The sixteen-column risk profile of every user.

    Aggregates once per (user, country) and rolls up per user: the country
    with most rows falls out of the roll-up (``min_by``), so the table is
    scanned once and not joined with itself.
    """
    reasons = [_reason_column(r) for r in config.reasons]
    signals = ["confirmed_fraud_count", "high_value_txn_count", "foreign_txn_count"]
    by_country = tx.groupBy("user_id", "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("spend"),
        F.max("amount").alias("max_amount"),
        *_signal_aggs(),
        *_reason_aggs(config),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
    )
    per_user = by_country.groupBy("user_id").agg(
        F.sum("n").alias("total_transactions"),
        F.sum("spend").alias("total_spend"),
        F.max("max_amount").alias("max_transaction_amount"),
        *[F.sum(c).alias(c) for c in signals + reasons],
        F.min_by(F.col("country"), _country_rank_key(F.col("n"), F.col("country"))).alias("primary_country"),
        F.min("first_txn_date").alias("first_txn_date"),
        F.max("last_txn_date").alias("last_txn_date"),
    )
    return per_user.withColumns({
        "avg_transaction_amount": F.col("total_spend") / F.col("total_transactions"),
        "risk_score": risk_score(config),
    }).select(*PROFILE_COLUMNS)


def high_risk_leaderboard(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG, limit: int | None = None) -> DataFrame:
    """Users with labelled fraud, highest risk score first, ties by user_id."""
    k = config.leaderboard_size if limit is None else limit
    return (
        user_risk_profile(tx, config)
        .filter(F.col("confirmed_fraud_count") > 0)
        .orderBy(F.desc("risk_score"), "user_id")
        .limit(k)
    )


def daily_spend_spikes(tx: DataFrame, trailing_days: int = 30, factor: float = 3.0) -> DataFrame:
    """Card-days whose spend is at least ``factor`` times the card's trailing daily average.

    The trailing average is the card's spend over the ``trailing_days``
    calendar days before, divided by that many days (days without spend
    count as zero); days with no earlier spend in that span are not
    compared. Rows are aggregated per (card, day) first, so the window runs
    over one row per active day, never over a card's raw rows.
    """
    days = tx.groupBy("user_id", "txn_date").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("day_spend"))
    w = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(-trailing_days, -1)
    )
    trailing = days.withColumn("trailing_avg", F.sum("day_spend").over(w) / F.lit(float(trailing_days)))
    return (
        trailing.filter(F.col("trailing_avg") > 0)
        .withColumn("spike_ratio", F.col("day_spend") / F.col("trailing_avg"))
        .filter(F.col("spike_ratio") >= F.lit(factor))
        .select("user_id", "txn_date", "txn_count", "day_spend", "trailing_avg", "spike_ratio")
        .orderBy("user_id", "txn_date")
    )


def fraud_reason_pivot(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """User by reason counts of labelled fraud with a reason, zero-filled.

    A conditional count per reason gives all columns even for a reason that
    never occurs, without the extra pass a ``pivot`` needs.
    """
    fraud = tx.filter(_true("is_fraud") & F.col("fraud_reason").isNotNull())
    return fraud.groupBy("user_id").agg(
        *[F.count_if(F.col("fraud_reason") == F.lit(r)).alias(r) for r in config.reasons])


def dashboard_leaderboard(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG, limit: int | None = None) -> DataFrame:
    """Top users by weighted score of their labelled fraud reasons.

    Volume is over all of a user's rows, reason counts over its labelled
    fraud only; users need a labelled fraud row with a reason. One
    aggregate computes both, instead of a pivot joined to user totals.
    """
    k = config.dashboard_size if limit is None else limit
    fraud = _true("is_fraud")
    per_user = tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_spend"),
        F.count_if(fraud).alias("confirmed_fraud"),
        F.max("amount").alias("max_amount"),
        F.count_if(fraud & F.col("fraud_reason").isNotNull()).alias("__reasoned"),
        *[F.count_if(fraud & (F.col("fraud_reason") == F.lit(r))).alias(r) for r in config.reasons],
    )
    top = (
        per_user.filter(F.col("__reasoned") > 0)
        .withColumn("risk_score", risk_score(config, prefix="", lower=False))
        .orderBy(F.desc("risk_score"), "user_id")
        .limit(k)
    )
    # The rank is numbered after the limit, over at most k rows.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("risk_score"), "user_id")))
    return ranked.select(
        "rank", "user_id", "total_transactions", "total_spend", "confirmed_fraud", "max_amount",
        "risk_score", *config.reasons,
        top_reason([(r, r) for r in config.reasons]).alias("top_reason"),
    ).orderBy("rank")


# DuckDB statements over the cleaned transactions ``t``.
USER_COUNTRY_COUNTS_SQL = with_cleaned("""
SELECT user_id, country, count(*) AS txn_count FROM t GROUP BY user_id, country
""")

PRIMARY_COUNTRY_SQL = with_cleaned("""
SELECT user_id, country AS primary_country, n AS country_count FROM (
  SELECT user_id, country, count(*) AS n,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, country ASC NULLS LAST) AS rn
  FROM t GROUP BY user_id, country) x
WHERE rn = 1
""")

USER_VOLUME_SQL = with_cleaned("""
SELECT user_id, count(*) AS total_transactions, sum(amount) AS total_spend,
       sum(amount) / count(*) AS avg_transaction_amount, max(amount) AS max_transaction_amount
FROM t GROUP BY user_id
""")

USER_SIGNAL_COUNTS_SQL = with_cleaned("""
SELECT user_id, CAST(count_if(coalesce(is_fraud, false)) AS BIGINT) AS confirmed_fraud_count,
       CAST(count_if(coalesce(is_high_value, false)) AS BIGINT) AS high_value_txn_count,
       CAST(count_if(coalesce(is_foreign_txn, false)) AS BIGINT) AS foreign_txn_count
FROM t GROUP BY user_id
""")

USER_REASON_COUNTS_SQL = with_cleaned("""
SELECT user_id,
       CAST(count_if(coalesce(fraud_reason = 'HIGH_AMOUNT', false)) AS BIGINT) AS cnt_high_amount,
       CAST(count_if(coalesce(fraud_reason = 'FOREIGN_COUNTRY', false)) AS BIGINT) AS cnt_foreign_country,
       CAST(count_if(coalesce(fraud_reason = 'HIGH_VALUE_CNP', false)) AS BIGINT) AS cnt_high_value_cnp,
       CAST(count_if(coalesce(fraud_reason = 'RAPID_SUCCESSION', false)) AS BIGINT) AS cnt_rapid_succession
FROM t GROUP BY user_id
""")

USER_RISK_SCORE_SQL = with_cleaned("""
SELECT user_id, CAST(sum(CASE fraud_reason WHEN 'HIGH_AMOUNT' THEN 3 WHEN 'FOREIGN_COUNTRY' THEN 4
                              WHEN 'HIGH_VALUE_CNP' THEN 3 WHEN 'RAPID_SUCCESSION' THEN 2 ELSE 0 END)
                     AS BIGINT) AS risk_score
FROM t GROUP BY user_id
""")

USER_ACTIVITY_SPAN_SQL = with_cleaned("""
SELECT user_id, min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date FROM t GROUP BY user_id
""")

_PROFILE_SQL = """
pc AS (
  SELECT user_id, country FROM (
    SELECT user_id, country,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, country ASC NULLS LAST) AS rn
    FROM t GROUP BY user_id, country) x WHERE rn = 1),
profile AS (
  SELECT t.user_id, count(*) AS total_transactions, sum(amount) AS total_spend,
         sum(amount) / count(*) AS avg_transaction_amount, max(amount) AS max_transaction_amount,
         CAST(count_if(coalesce(is_fraud, false)) AS BIGINT) AS confirmed_fraud_count,
         CAST(count_if(coalesce(is_high_value, false)) AS BIGINT) AS high_value_txn_count,
         CAST(count_if(coalesce(is_foreign_txn, false)) AS BIGINT) AS foreign_txn_count,
         CAST(count_if(coalesce(fraud_reason = 'HIGH_AMOUNT', false)) AS BIGINT) AS cnt_high_amount,
         CAST(count_if(coalesce(fraud_reason = 'FOREIGN_COUNTRY', false)) AS BIGINT) AS cnt_foreign_country,
         CAST(count_if(coalesce(fraud_reason = 'HIGH_VALUE_CNP', false)) AS BIGINT) AS cnt_high_value_cnp,
         CAST(count_if(coalesce(fraud_reason = 'RAPID_SUCCESSION', false)) AS BIGINT) AS cnt_rapid_succession,
         CAST(3 * count_if(coalesce(fraud_reason = 'HIGH_AMOUNT', false)) + 4 * count_if(coalesce(fraud_reason = 'FOREIGN_COUNTRY', false))
              + 3 * count_if(coalesce(fraud_reason = 'HIGH_VALUE_CNP', false)) + 2 * count_if(coalesce(fraud_reason = 'RAPID_SUCCESSION', false))
              AS BIGINT) AS risk_score,
         any_value(pc.country) AS primary_country,
         min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
  FROM t LEFT JOIN pc ON t.user_id = pc.user_id
  GROUP BY t.user_id)
"""

USER_RISK_PROFILE_SQL = with_cleaned(f", {_PROFILE_SQL} SELECT * FROM profile")

HIGH_RISK_LEADERBOARD_SQL = with_cleaned(f""", {_PROFILE_SQL}
SELECT * FROM profile WHERE confirmed_fraud_count > 0
ORDER BY risk_score DESC, user_id LIMIT 500
""")

DAILY_SPEND_SPIKES_SQL = with_cleaned("""
, d AS (SELECT user_id, txn_date, count(*) AS txn_count, sum(amount) AS day_spend FROM t GROUP BY user_id, txn_date),
w AS (
  SELECT *, sum(day_spend) OVER (PARTITION BY user_id ORDER BY txn_date
                                 RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) / 30.0
            AS trailing_avg
  FROM d)
SELECT user_id, txn_date, txn_count, day_spend, trailing_avg, day_spend / trailing_avg AS spike_ratio
FROM w WHERE trailing_avg > 0 AND day_spend / trailing_avg >= 3.0
ORDER BY user_id, txn_date
""")

FRAUD_REASON_PIVOT_SQL = with_cleaned("""
SELECT user_id,
       CAST(count_if(coalesce(fraud_reason = 'HIGH_AMOUNT', false)) AS BIGINT) AS "HIGH_AMOUNT",
       CAST(count_if(coalesce(fraud_reason = 'FOREIGN_COUNTRY', false)) AS BIGINT) AS "FOREIGN_COUNTRY",
       CAST(count_if(coalesce(fraud_reason = 'HIGH_VALUE_CNP', false)) AS BIGINT) AS "HIGH_VALUE_CNP",
       CAST(count_if(coalesce(fraud_reason = 'RAPID_SUCCESSION', false)) AS BIGINT) AS "RAPID_SUCCESSION"
FROM t WHERE is_fraud AND fraud_reason IS NOT NULL GROUP BY user_id
""")

DASHBOARD_LEADERBOARD_SQL = with_cleaned("""
, u AS (
  SELECT user_id, count(*) AS total_transactions, sum(amount) AS total_spend,
         CAST(count_if(coalesce(is_fraud, false)) AS BIGINT) AS confirmed_fraud, max(amount) AS max_amount,
         count_if(coalesce(is_fraud AND fraud_reason IS NOT NULL, false)) AS reasoned,
         CAST(count_if(coalesce(is_fraud AND fraud_reason = 'HIGH_AMOUNT', false)) AS BIGINT) AS "HIGH_AMOUNT",
         CAST(count_if(coalesce(is_fraud AND fraud_reason = 'FOREIGN_COUNTRY', false)) AS BIGINT) AS "FOREIGN_COUNTRY",
         CAST(count_if(coalesce(is_fraud AND fraud_reason = 'HIGH_VALUE_CNP', false)) AS BIGINT) AS "HIGH_VALUE_CNP",
         CAST(count_if(coalesce(is_fraud AND fraud_reason = 'RAPID_SUCCESSION', false)) AS BIGINT) AS "RAPID_SUCCESSION"
  FROM t GROUP BY user_id),
s AS (
  SELECT *, CAST(3 * "HIGH_AMOUNT" + 4 * "FOREIGN_COUNTRY" + 3 * "HIGH_VALUE_CNP" + 2 * "RAPID_SUCCESSION"
                 AS BIGINT) AS risk_score
  FROM u WHERE reasoned > 0)
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, user_id) AS INTEGER) AS "rank",
       user_id, total_transactions, total_spend, confirmed_fraud, max_amount, risk_score,
       "HIGH_AMOUNT", "FOREIGN_COUNTRY", "HIGH_VALUE_CNP", "RAPID_SUCCESSION",
       CASE greatest("HIGH_AMOUNT", "FOREIGN_COUNTRY", "HIGH_VALUE_CNP", "RAPID_SUCCESSION")
         WHEN "HIGH_AMOUNT" THEN 'HIGH_AMOUNT' WHEN "FOREIGN_COUNTRY" THEN 'FOREIGN_COUNTRY'
         WHEN "HIGH_VALUE_CNP" THEN 'HIGH_VALUE_CNP' ELSE 'RAPID_SUCCESSION' END AS top_reason
FROM s ORDER BY risk_score DESC, user_id LIMIT 20
""")

CARD_NOT_PRESENT_SHARE_SQL = with_cleaned("""
SELECT user_id, count(*) AS total_transactions, count_if(NOT card_present) AS card_not_present_txns,
       100.0 * count_if(NOT card_present) / count(*) AS card_not_present_share,
       count_if(NOT card_present AND is_fraud) AS card_not_present_frauds,
       CASE WHEN count_if(NOT card_present) > 0
            THEN 100.0 * count_if(NOT card_present AND is_fraud) / count_if(NOT card_present) END
         AS card_not_present_fraud_rate
FROM t GROUP BY user_id
""")
