"""Jobs that write tables, checked against DuckDB statements and for their storage promises."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from txnrisk.operators import cardholders as ch
from txnrisk.operators import landing, reconcile, risk
from txnrisk.plans import analytics as A
from txnrisk.plans import storage as S
from txnrisk.plans import tables
from txnrisk.session import run_dir
from txnrisk.sources import incremental

CASES = [
    (S.etl_load_processed, S.PROCESSED_TABLE_SQL),
    (S.register_processed, S.PARTITION_ROWS_SQL),
    (S.scan_processed_period, S.PROCESSED_PERIOD_SQL),
    (S.etl_incremental_load, S.PROCESSED_TABLE_SQL),
    (S.rejected_rows, S.REJECTED_ROWS_SQL),
    (S.export_raw_csv, S.RAW_CSV_TEXT_SQL),
    (S.save_leaderboard_csv, risk.HIGH_RISK_LEADERBOARD_SQL),
    (S.user_risk_profile_all, risk.USER_RISK_PROFILE_SQL),
    (S.cardholder_current, ch.CARDHOLDER_CURRENT_SQL),
    (S.txn_latest_version, reconcile.TXN_LATEST_VERSION_SQL),
    (A.txn_with_home_country, ch.TXN_WITH_HOME_COUNTRY_SQL),
    (A.home_country_mismatch, ch.HOME_COUNTRY_MISMATCH_SQL),
    (A.merchant_category_mismatch, reconcile.MERCHANT_CATEGORY_MISMATCH_SQL),
    (A.duplicate_transaction_ids, reconcile.DUPLICATE_TRANSACTION_IDS_SQL),
    (A.landing_lag_by_day, landing.LANDING_LAG_BY_DAY_SQL),
    (A.landing_file_stats, landing.LANDING_FILE_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_processed_types_and_partition_text(spark, small_dir):
    df = S.read_processed(spark, small_dir)
    types = dict(df.dtypes)
    assert types["txn_year"] == "string" and types["txn_month"] == "string"
    assert df.columns.index("txn_year") == 13
    assert {r.txn_month for r in df.select("txn_month").distinct().collect()} <= {str(m) for m in range(1, 13)}


def test_scan_prunes_partitions(spark, small_dir):
    plan = S.scan_processed_period(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "txn_month" in plan


def test_incremental_load_survives_a_stop_before_commit(spark, odd_dir):
    landed = tables.raw_transactions(spark, odd_dir)
    path = run_dir(spark, "incremental-test")
    files = landed.select("source_file").distinct().orderBy("source_file").limit(50)
    first = landed.join(files, "source_file", "left_semi")
    incremental.load_new_files(spark, first, path)
    # A run that writes its rows and stops before committing leaves nothing visible.
    rest = landed.join(files, "source_file", "left_anti")
    incremental.write_batch(rest, path, "0000000000000-stopped")
    visible = incremental.read_committed(spark, path).count()
    assert visible == tables.cleaned_transactions(spark, odd_dir).join(files, "source_file", "left_semi").count()
    # The restart loads the remaining files once; a further run adds nothing.
    c1 = incremental.load_new_files(spark, landed, path)
    c2 = incremental.load_new_files(spark, landed, path)
    assert c1["raw_rows"] == rest.count() and c2["raw_rows"] == 0
    con = duck(odd_dir)
    assert_same(incremental.read_committed(spark, path), con, S.PROCESSED_TABLE_SQL)


def test_incremental_load_keeps_rows_without_a_file_name(spark, small_dir):
    landed = tables.raw_transactions(spark, small_dir).limit(200).withColumn("source_file", F.lit(None).cast("string"))
    path = run_dir(spark, "incremental-no-file")
    loaded = incremental.load_new_files(spark, landed, path)
    assert incremental.read_committed(spark, path).count() == loaded["final_rows"] > 0
    assert incremental.load_new_files(spark, landed, path)["batch"] is None


def test_cardholder_merge_is_idempotent(spark, odd_dir):
    ext = tables.cardholders(spark, odd_dir)
    once = ch.merge_versions(None, ext)
    twice = ch.merge_versions(once, ext)
    a = sorted(map(tuple, ch.cardholder_current(once).collect()), key=repr)
    b = sorted(map(tuple, ch.cardholder_current(twice).collect()), key=repr)
    assert a == b


def test_latest_version_upsert_is_idempotent(spark, odd_dir):
    tx = tables.cleaned_transactions(spark, odd_dir)
    once = reconcile.upsert_latest(None, tx)
    twice = reconcile.upsert_latest(once, tx)
    assert once.count() == twice.count() == tx.select("transaction_id").distinct().count()
    assert once.exceptAll(twice).count() == 0


def test_approx_counts_within_error(spark, small_dir):
    tx = tables.cleaned_transactions(spark, small_dir)
    exact = tx.select("user_id").distinct().count()
    est = A.approx_distinct_users(spark, small_dir).first()["approx_users"]
    assert abs(est - exact) <= 0.05 * exact
    daily = A.approx_daily_distinct_users(spark, small_dir).join(
        tx.groupBy("txn_date").agg(F.count_distinct("user_id").alias("exact")), "txn_date")
    for r in daily.collect():
        assert abs(r.approx_users - r.exact) <= 0.05 * r.exact


def test_approx_quantiles_within_rank_error(spark, small_dir):
    tx = tables.cleaned_transactions(spark, small_dir).filter(F.col("merchant_category").isNotNull())
    got = A.approx_amount_quantiles(spark, small_dir).collect()
    amounts = {}
    for r in tx.select("merchant_category", "amount").collect():
        amounts.setdefault(r.merchant_category, []).append(r.amount)
    for r in got:
        xs = amounts[r.merchant_category]
        assert r.txn_count == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            assert sum(x < v for x in xs) / len(xs) <= q + 0.01
            assert sum(x <= v for x in xs) / len(xs) >= q - 0.01


def test_discover_raw_schema_registers_table(spark, small_dir):
    df = S.discover_raw_schema(spark, small_dir)
    assert df.columns[:3] == ["transaction_id", "user_id", "timestamp"]
    assert spark.catalog.tableExists("raw")
    assert df.count() == tables.raw_transactions(spark, small_dir).count()


def test_new_files_are_picked_without_a_shuffle_of_all_landed_rows(spark, small_dir, tmp_path, monkeypatch):
    landed, picked, write = tables.raw_transactions(spark, small_dir), [], incremental.write_batch
    monkeypatch.setattr(incremental, "write_batch", lambda new, *rest: picked.append(new) or write(new, *rest))
    monkeypatch.setattr(incremental, "run_dir", lambda spark, name: str(tmp_path / name), raising=False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60000")  # less than the landed rows, more than a list of files
    try:
        incremental.load_new_files(spark, landed, str(tmp_path / "table"))
        plan = picked[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert incremental.read_committed(spark, str(tmp_path / "table")).count() > 1000
