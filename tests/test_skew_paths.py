"""The hot-user paths give the same results as the plain plans."""

import dataclasses

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from txnrisk.config import DEFAULT_CONFIG
from txnrisk.operators import rules
from txnrisk.operators.ordered import hot_keys, with_previous_time
from txnrisk.plans import tables


def test_previous_time_with_hot_users_equals_plain_window(spark, odd_dir):
    tx = tables.cleaned_transactions(spark, odd_dir)
    ties = [F.col(c).asc_nulls_first() for c in rules.GAP_TIE_BREAKERS]
    # A threshold of 100 rows makes the busiest card holders hot.
    assert len(hot_keys(tx, "user_id", 100, tasks=100_000)) >= 3
    split = with_previous_time(tx, "user_id", "timestamp", ties, "prev", hot_rows=100, bucket_seconds=3600,
                               tasks=100_000)
    plain = tx.withColumn("prev", F.lag("timestamp").over(
        Window.partitionBy("user_id").orderBy(F.col("timestamp"), *ties)))
    cols = ["transaction_id", "user_id", "timestamp", "landed_at", "source_file", "amount", "prev"]
    a, b = split.select(*cols), plain.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_keys_are_bounded_by_row_count(spark, odd_dir):
    tx = tables.cleaned_transactions(spark, odd_dir)
    n = tx.count()
    for threshold in (10, 100, 1000):
        assert len(hot_keys(tx, "user_id", threshold, tasks=100_000)) <= n // threshold
        assert len(hot_keys(tx, "user_id", threshold)) <= n // threshold


def test_velocity_rule_with_hot_users_matches_sql(spark, odd_dir):
    cfg = dataclasses.replace(DEFAULT_CONFIG, hot_key_rows=100, hot_key_tasks=100_000)
    tx = tables.cleaned_transactions(spark, odd_dir, cfg)
    assert_same(rules.velocity_alerts(tx, config=cfg), duck(odd_dir), rules.VELOCITY_ALERTS_SQL)
