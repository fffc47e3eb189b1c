"""What a card did before: features for fraud scoring, and merchants where card data may have been stolen.

Both take transactions with one row per transaction id, as
``reconcile.latest_versions`` returns them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.clean import with_cleaned
from txnrisk.operators.reconcile import LATEST_VERSIONS_SQL

DAY = 86_400
MONTH = 30 * DAY


def _changes(tx: DataFrame) -> DataFrame:
    """What changes a card's totals of the last day and the last 30 days, by card and calendar day (UTC).

    A transaction adds to both totals at its time and leaves each of them one
    period later, at the same time of another day. A day starts with the totals
    of the days before it. Only the entries of transactions have a ``row``.
    """
    none, zero = F.lit(0).cast("long"), F.lit(0).cast("decimal(38,6)")
    entry = ("user_id", "day", "at", "n_day", "amount_day", "n_month", "amount_month", "last", "row")
    rows = tx.withColumns({
        "at": F.unix_seconds("timestamp"), "n": F.lit(1).cast("long"),
        "exact": F.greatest(F.least("amount", F.lit(1e25)), F.lit(-1e25)).cast("decimal(38,6)")}).withColumn(
        "day", F.floor(F.col("at") / DAY))

    def change(after: int, of_day: int, of_month: int) -> Column:
        amounts = {1: F.col("exact"), 0: zero, -1: (-F.col("exact")).cast("decimal(38,6)")}
        row = F.struct("transaction_id", "timestamp", "amount", "is_fraud", "merchant", "country")
        return F.struct(
            (F.col("day") + after // DAY).alias("day"), (F.col("at") + after).alias("at"),
            F.lit(of_day).cast("long").alias("n_day"), amounts[of_day].alias("amount_day"),
            F.lit(of_month).cast("long").alias("n_month"), amounts[of_month].alias("amount_month"),
            F.when(F.lit(after == 0), F.col("at")).alias("last"), F.when(F.lit(after == 0), row).alias("row"))

    changes = rows.select("user_id", F.inline(F.array(change(0, 1, 1), change(DAY, -1, 0), change(MONTH, 0, -1))))
    by_day = Window.partitionBy("user_id").orderBy("day")
    yesterday, month = by_day.rangeBetween(-1, -1), by_day.rangeBetween(-MONTH // DAY, -1)
    starts = rows.groupBy("user_id", "day").agg(
        F.sum("n").alias("n"), F.sum("exact").alias("exact"), F.max("at").alias("last")).select(
        "user_id", "day", (F.col("day") * DAY - 1).alias("at"),
        F.coalesce(F.sum("n").over(yesterday), none).alias("n_day"),
        F.coalesce(F.sum("exact").over(yesterday), zero).alias("amount_day"),
        F.coalesce(F.sum("n").over(month), none).alias("n_month"),
        F.coalesce(F.sum("exact").over(month), zero).alias("amount_month"),
        F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("last"),
        F.lit(None).cast(changes.schema["row"].dataType).alias("row"))
    return changes.select(*entry).union(starts.select(*entry))


def history_features(tx: DataFrame) -> DataFrame:
    """Each transaction with its card's activity before it, for training and scoring fraud models.

    Only rows with a strictly smaller timestamp count, so no feature knows of
    later transactions or of others in the same second. Merchants and
    countries are new if no earlier row has them, whatever case or outer
    spaces; a missing one is neither new nor known.

    Each transaction is shuffled once, by card and day, so a very busy card is
    spread over its days. What it has to know of other days comes there in short
    rows: changes of the card's totals, and each merchant's and country's first
    time. Amounts are summed as decimals, of which no cent gets lost beside a
    huge one; they count up to 10^25 either way.
    """
    tx = tx.select("transaction_id", "user_id", "timestamp", "amount", "is_fraud",
                   *[F.lower(F.trim(c)).alias(c) for c in ("merchant", "country")])
    firsts = tx.select("user_id", "timestamp", F.inline(F.array(*[
        F.struct(F.lit(c).alias("kind"), F.col(c).alias("name")) for c in ("merchant", "country")]))) \
        .where("name is not null").groupBy("user_id", "kind", "name").agg(F.min("timestamp").alias("first"))
    first_day = F.floor(F.unix_seconds("first") / DAY).alias("day")
    entries = _changes(tx).unionByName(firsts.select("user_id", first_day, "kind", "name", "first"), allowMissingColumns=True)

    before = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    out = entries.select("user_id", "day", "at", "row", "kind", "name", "first", *[
        f(c).over(before).alias(c) for f, c in (
            (F.sum, "n_day"), (F.sum, "amount_day"), (F.sum, "n_month"), (F.sum, "amount_month"), (F.max, "last"))]) \
        .where("row is not null or kind is not null")
    for c in ("merchant", "country"):
        name = F.when(F.col("kind") == c, F.col("name")).otherwise(F.col(f"row.{c}"))
        same = Window.partitionBy("user_id", "day", c)
        out = out.withColumn(c, name).withColumn(f"new_{c}", F.when(F.col(c).isNotNull(), F.coalesce(
            F.col("row.timestamp") == F.max(F.when(F.col("kind") == c, F.col("first"))).over(same), F.lit(False))))

    def spend(n: str, amount: str) -> Column:
        return F.when(F.col(n) > 0, F.round(F.col(amount).cast("double"), 2)).otherwise(0.0)

    return out.where("row is not null").select(
        "row.transaction_id", "user_id", "row.timestamp", "row.amount", "row.is_fraud",
        F.col("n_day").alias("txns_24h"), spend("n_day", "amount_day").alias("spend_24h"),
        F.col("n_month").alias("txns_30d"), spend("n_month", "amount_month").alias("spend_30d"),
        (F.col("at") - F.col("last")).alias("secs_since_previous"), "new_merchant", "new_country")


def common_purchase_points(tx: DataFrame, directory: DataFrame, days: int = 30) -> DataFrame:
    """Per listed merchant: cards used there before any fraud, and how many saw their first fraud within ``days``.

    A merchant far above the others is where card data may have been stolen.
    Processor suffixes after the merchant's name (`` *...``) are ignored.
    """
    first = tx.where("is_fraud").groupBy("user_id").agg(F.min("timestamp").alias("first_fraud"))
    gap = F.unix_seconds("first_fraud") - F.unix_seconds("timestamp")
    visits = tx.select("user_id", "timestamp", F.trim(F.substring_index("merchant", " *", 1)).alias("merchant")) \
        .join(first, "user_id", "left").where(F.col("first_fraud").isNull() | (gap > 0)) \
        .groupBy("merchant", "user_id").agg(F.min(gap).alias("gap"))
    cards = visits.groupBy("merchant").agg(F.count(F.lit(1)).alias("cards"),
                                           F.count_if(F.col("gap") <= days * DAY).alias("later"))
    return directory.join(cards, "merchant", "left").select(
        "merchant", "merchant_category", F.coalesce("cards", F.lit(0)).alias("cards"),
        F.coalesce("later", F.lit(0)).alias("later_fraud_cards"),
        (F.lit(100.0) * F.col("later") / F.col("cards")).alias("later_fraud_rate"),
    ).orderBy(F.desc_nulls_last("later_fraud_rate"), "merchant")


# DuckDB statements over the latest version of each cleaned transaction.
HISTORY_FEATURES_SQL = with_cleaned(f"""
, l AS ({LATEST_VERSIONS_SQL})
SELECT transaction_id, user_id, "timestamp", amount, is_fraud,
       count(*) OVER d AS txns_24h, coalesce(round(sum(amount) OVER d, 2), 0) AS spend_24h,
       count(*) OVER m AS txns_30d, coalesce(round(sum(amount) OVER m, 2), 0) AS spend_30d,
       date_diff('second', max("timestamp") OVER e, "timestamp") AS secs_since_previous,
       CASE WHEN merchant IS NOT NULL THEN
         "timestamp" = min("timestamp") OVER (PARTITION BY user_id, lower(trim(merchant))) END AS new_merchant,
       CASE WHEN country IS NOT NULL THEN
         "timestamp" = min("timestamp") OVER (PARTITION BY user_id, lower(trim(country))) END AS new_country
FROM l
WINDOW d AS (PARTITION BY user_id ORDER BY "timestamp"
             RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       m AS (PARTITION BY user_id ORDER BY "timestamp"
             RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       e AS (PARTITION BY user_id ORDER BY "timestamp"
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
""")

COMMON_PURCHASE_POINTS_SQL = with_cleaned(f"""
, l AS ({LATEST_VERSIONS_SQL}),
f AS (SELECT user_id, min("timestamp") AS first_fraud FROM l WHERE is_fraud GROUP BY user_id),
v AS (SELECT trim(split_part(merchant, ' *', 1)) AS merchant, l.user_id, "timestamp", first_fraud
      FROM l LEFT JOIN f ON l.user_id = f.user_id WHERE first_fraud IS NULL OR "timestamp" < first_fraud),
c AS (SELECT d.merchant, d.merchant_category, count(DISTINCT v.user_id) AS cards,
             count(DISTINCT CASE WHEN first_fraud - "timestamp" <= INTERVAL 720 HOUR THEN v.user_id END) AS later_fraud_cards
      FROM merchant_directory d LEFT JOIN v ON v.merchant = d.merchant GROUP BY d.merchant, d.merchant_category)
SELECT *, CASE WHEN cards > 0 THEN 100.0 * later_fraud_cards / cards END AS later_fraud_rate
FROM c ORDER BY later_fraud_rate DESC NULLS LAST, merchant
""")
