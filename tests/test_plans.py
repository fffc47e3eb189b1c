"""Plan shape: pruning and pushdown reach the scan, batch jobs stay on the JVM, results ignore partitioning."""
from txnrisk.plans import analytics as A
from txnrisk.plans import storage as S
from txnrisk.plans import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_pruned_at_scan(spark, small_dir):
    p = plan(A.user_volume(spark, small_dir))
    schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "merchant" not in schema and "country" not in schema


def test_profile_reads_the_table_once(spark, small_dir):
    p = plan(A.high_risk_leaderboard(spark, small_dir))
    assert p.count("Scan parquet") == 1
    assert "Join" not in p


def test_batch_jobs_have_no_python_evaluation(spark, small_dir):
    for job in (A.flag_high_amount, A.flag_foreign_country, A.flag_rapid_succession, A.high_risk_leaderboard,
                A.dashboard_leaderboard, A.fraud_kpis, A.txn_with_home_country, A.landing_file_stats):
        p = plan(job(spark, small_dir))
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p, job.__name__


def test_month_scan_prunes_partitions(spark, small_dir):
    p = plan(S.scan_processed_period(spark, small_dir))
    assert "PartitionFilters: [isnotnull(txn_year" in p


def _user(row):
    return row.user_id


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    base = A.high_risk_leaderboard(spark, small_dir).collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = A.high_risk_leaderboard(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for a, b in zip(sorted(base, key=_user), sorted(again, key=_user)):
        assert a.user_id == b.user_id and a.risk_score == b.risk_score
        assert abs(a.total_spend - b.total_spend) < 1e-6 and a.primary_country == b.primary_country
