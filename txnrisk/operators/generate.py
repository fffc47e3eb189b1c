"""Synthetic labelled card transactions of any size, and fraud injection.

Every random draw is a hash of (seed, purpose, row key), so the same
parameters give the same rows whatever the partitioning, and generation is a
narrow ``spark.range`` plan plus lookups of the user and merchant by index.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions import add_seconds, cap_amount, format_user_id, transaction_uuid
from txnrisk.schema import SOURCE_COLUMNS

_UNIT = 2**53
# Shares of the four injected fraud patterns, in reason order: 30/35/20/15.
FRAUD_MIX = (("HIGH_AMOUNT", 0.30), ("FOREIGN_COUNTRY", 0.35), ("HIGH_VALUE_CNP", 0.20), ("RAPID_SUCCESSION", 0.15))


def uniform(seed: int, purpose: str, *key: Column) -> Column:
    """A uniform draw in [0, 1) from a hash of the seed, a purpose tag and the row key."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *key)
    return F.pmod(h, F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def with_dense_index(df: DataFrame, key: str, out: str = "idx", buckets: int = 64) -> DataFrame:
    """Number the rows 0..n-1 in ``key`` order within hash buckets, without a global sort.

    Rows are spread over ``buckets`` hash buckets; each bucket is numbered by
    its own window, and bucket offsets come from the per-bucket counts, a
    table of at most ``buckets`` rows. Keys must be unique.
    """
    b = df.withColumn("__b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    counts = b.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off", F.sum("__n").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__b", F.coalesce(F.col("__off"), F.lit(0)).alias("__off"))
    ranked = b.withColumn("__r", F.row_number().over(Window.partitionBy("__b").orderBy(key)) - 1)
    return ranked.join(F.broadcast(offsets), "__b").withColumn(
        out, (F.col("__off") + F.col("__r")).cast("long")).drop("__b", "__off", "__r")


# Home-country shares of generated card holders.
HOME_COUNTRY_SHARES = (("US", 0.70), ("UK", 0.10), ("CA", 0.10), ("AU", 0.05), ("DE", 0.05))


def generate_users(spark: SparkSession, n_users: int = 5000, seed: int = 42,
                   shares: tuple[tuple[str, float], ...] = HOME_COUNTRY_SHARES) -> DataFrame:
    """Card holders with one home country each, as (user_id, country).

    The country is drawn by cumulative shares from a hash of the seed and
    the user number, so the table is the same at any partitioning.
    """
    ids = spark.range(n_users)
    u = uniform(seed, "home", F.col("id"))
    country, acc = None, 0.0
    for code, share in shares[:-1]:
        acc += share
        country = F.when(u < acc, F.lit(code)) if country is None else country.when(u < acc, F.lit(code))
    country = country.otherwise(F.lit(shares[-1][0])) if country is not None else F.lit(shares[-1][0])
    return ids.select(format_user_id("id").alias("user_id"), country.alias("country"))


def _epoch_seconds(ts: dt.datetime) -> int:
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


def generate_transactions(
    spark: SparkSession,
    users: DataFrame,
    merchants: DataFrame,
    n: int = 300_000,
    seed: int = 42,
    start: dt.datetime = dt.datetime(2024, 1, 1),
    end: dt.datetime = dt.datetime(2024, 3, 31),
    amount_mu: float = 3.5,
    amount_sigma: float = 1.2,
    amount_cap: float = 25_000.0,
    card_present_share: float = 0.65,
    partitions: int | None = None,
) -> DataFrame:
    """Labelled-clean transactions: exactly ``n`` rows with the ten typed source columns.

    ``users`` has (user_id, country): each row picks a user uniformly and
    takes that user's country. ``merchants`` has (merchant,
    merchant_category) and is picked uniformly. Times are whole seconds,
    uniform from ``start`` to ``end`` inclusive (UTC); amounts log-normal,
    capped and in cents. Nothing is labelled fraud.
    """
    u_idx = with_dense_index(users.select("user_id", "country"), "user_id", "u_idx")
    m_idx = with_dense_index(merchants.select("merchant", "merchant_category"), "merchant", "m_idx")
    n_users, n_merchants = u_idx.count(), m_idx.count()
    if n_users == 0 or n_merchants == 0:
        raise ValueError("need at least one user and one merchant")
    t0, t1 = _epoch_seconds(start), _epoch_seconds(end)
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    rid = F.col("id")

    z = F.sqrt(-2.0 * F.log(1.0 - uniform(seed, "amount-r", rid))) * F.cos(
        2.0 * math.pi * uniform(seed, "amount-t", rid))
    raw_amount = F.exp(F.lit(amount_mu) + F.lit(amount_sigma) * z)
    base = ids.select(
        rid,
        transaction_uuid(F.lit(seed), rid).alias("transaction_id"),
        F.floor(uniform(seed, "user", rid) * n_users).cast("long").alias("u_idx"),
        F.floor(uniform(seed, "merchant", rid) * n_merchants).cast("long").alias("m_idx"),
        add_seconds(F.timestamp_seconds(F.lit(t0)),
                    F.floor(uniform(seed, "time", rid) * (t1 - t0 + 1)).cast("long")).alias("timestamp"),
        cap_amount(raw_amount, amount_cap).alias("amount"),
        (uniform(seed, "card", rid) < card_present_share).alias("card_present"),
    )
    # Both lookups are equi-joins on a dense index; adaptive execution
    # broadcasts the merchant list on its measured size.
    out = base.join(u_idx, "u_idx").join(m_idx, "m_idx")
    return out.select(
        "transaction_id", "user_id", "timestamp", "amount", "merchant", "merchant_category", "country",
        "card_present", F.lit(False).alias("is_fraud"), F.lit("NONE").alias("fraud_reason"),
    )


def inject_fraud(tx: DataFrame, rate: float = 0.015, seed: int = 42,
                 config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label a random share of rows as fraud and rewrite them by pattern.

    Chosen rows get a reason by the 30/35/20/15 mix: HIGH_AMOUNT sets the
    amount uniform in [5000, 25000]; FOREIGN_COUNTRY sets a fraud country;
    HIGH_VALUE_CNP sets the card absent and the amount uniform in
    [1000, 8000]; RAPID_SUCCESSION changes only the labels. Other rows get
    is_fraud false and reason NONE. Draws hash the row's content, so the
    same seed gives the same output; exact repeats are treated alike.
    """
    key = [F.col(c).cast("string") for c in tx.columns if c in (
        "transaction_id", "user_id", "timestamp", "amount", "source_file", "landed_at")]
    chosen = uniform(seed, "chosen", *key) < F.lit(rate)
    pick = uniform(seed, "reason", *key)
    reason = None
    acc = 0.0
    for name, share in FRAUD_MIX[:-1]:
        acc += share
        reason = F.when(pick < acc, F.lit(name)) if reason is None else reason.when(pick < acc, F.lit(name))
    reason = reason.otherwise(F.lit(FRAUD_MIX[-1][0]))
    amt = uniform(seed, "amount", *key)
    countries = F.array(*[F.lit(c) for c in config.fraud_countries])
    country_pick = F.element_at(
        countries, (F.floor(uniform(seed, "country", *key) * len(config.fraud_countries)) + 1).cast("int"))
    r = F.col("__reason")
    return (
        tx.withColumn("__reason", F.when(chosen, reason))
        .withColumns({
            "amount": F.when(r == "HIGH_AMOUNT", F.bround(5000.0 + amt * 20000.0, 2))
            .when(r == "HIGH_VALUE_CNP", F.bround(1000.0 + amt * 7000.0, 2))
            .otherwise(F.col("amount")),
            "country": F.when(r == "FOREIGN_COUNTRY", country_pick).otherwise(F.col("country")),
            "card_present": F.when(r == "HIGH_VALUE_CNP", F.lit(False)).otherwise(F.col("card_present")),
            "is_fraud": r.isNotNull(),
            "fraud_reason": F.coalesce(r, F.lit("NONE")),
        })
        .select(*SOURCE_COLUMNS)
    )
