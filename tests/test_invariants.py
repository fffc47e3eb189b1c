"""Laws that hold between jobs, whatever the data."""

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import clean, reports, risk
from txnrisk.plans import tables


@pytest.fixture(scope="module")
def tx(spark, odd_dir):
    return tables.cleaned_transactions(spark, odd_dir)


def test_daily_totals_add_up_to_kpis(tx):
    k = reports.fraud_kpis(tx).first()
    d = reports.fraud_daily(tx).agg(F.sum("fraud_count").alias("n"), F.sum("fraud_amount").alias("a")).first()
    assert d.n == k.total_fraud and d.a == pytest.approx(k.total_fraud_amt)


def test_reason_counts_add_up_to_reasoned_frauds(tx):
    total = tx.filter(F.col("is_fraud") & F.col("fraud_reason").isNotNull()).count()
    assert reports.fraud_by_reason(tx).agg(F.sum("count")).first()[0] == total
    shares = reports.fraud_reason_share(tx).agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(100.0)


def test_audit_counts_add_up(spark, odd_dir, tx):
    a = clean.etl_audit(tables.raw_transactions(spark, odd_dir)).first()
    assert a.raw_rows == a.dropped_rows + a.final_rows and a.final_rows == tx.count()
    rejected = clean.rejected_rows(tables.raw_transactions(spark, odd_dir)).count()
    assert rejected == a.dropped_rows


def test_leaderboard_is_the_top_of_the_full_profile(tx):
    board = risk.high_risk_leaderboard(tx).collect()
    everyone = risk.user_risk_profile(tx).filter(F.col("confirmed_fraud_count") > 0)
    top = everyone.orderBy(F.desc("risk_score"), "user_id").limit(len(board)).collect()
    assert [r.user_id for r in board] == [r.user_id for r in top]
