"""Approximate distinct counts and quantiles from mergeable sketches.

HyperLogLog++ and the percentile sketch are combined partially on every
task, so these stay single-pass and cheap where exact answers would need a
shuffle of every distinct value or a sort per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: about 1%, well
# inside a 5% error budget.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct user ids."""
    return tx.agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_daily_distinct_users(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per day."""
    return (
        tx.groupBy("txn_date")
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
        .orderBy("txn_date")
    )


def approx_amount_quantiles(tx: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and estimated amount quantiles per merchant category.

    Each estimate is an amount that occurs in the category.
    """
    q = F.percentile_approx("amount", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (
        tx.filter(F.col("merchant_category").isNotNull())
        .groupBy("merchant_category")
        .agg(F.count(F.lit(1)).alias("txn_count"), q.alias("q"))
        .select("merchant_category", "txn_count", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
    )
