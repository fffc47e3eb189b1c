"""Each analytic job against an independent DuckDB statement of the same result.

Runs over the small scale folder and over the folder of odd rows (nulls,
repeated rows and keys, malformed values).
"""

import pytest

from tests.compare import assert_same, duck
from txnrisk.operators import clean, history, profile, quality, reports, risk, rules
from txnrisk.plans import analytics as A

D, U = True, False  # descending / ascending in sort specs

CASES = [
    (A.etl_audit, clean.ETL_AUDIT_SQL, None),
    (A.raw_column_quality, clean.RAW_COLUMN_QUALITY_SQL, None),
    (A.flag_high_amount, rules.FLAG_HIGH_AMOUNT_SQL, [("amount", D), ("transaction_id", U)]),
    (A.flag_high_value_cnp, rules.FLAG_HIGH_VALUE_CNP_SQL, [("amount", D), ("transaction_id", U)]),
    (A.card_not_present_share_by_user, risk.CARD_NOT_PRESENT_SHARE_SQL, None),
    (A.flag_foreign_country, rules.FLAG_FOREIGN_COUNTRY_SQL,
     [("user_id", U), ("timestamp", U), ("transaction_id", U)]),
    (A.flag_foreign_country_all_scope, rules.FLAG_FOREIGN_COUNTRY_ALL_SCOPE_SQL,
     [("user_id", U), ("timestamp", U), ("transaction_id", U)]),
    (A.flag_rapid_succession, rules.FLAG_RAPID_SUCCESSION_SQL,
     [("user_id", U), ("timestamp", U), ("transaction_id", U)]),
    (A.velocity_alerts, rules.VELOCITY_ALERTS_SQL, [("user_id", U), ("timestamp", U), ("transaction_id", U)]),
    (A.rule_alerts_combined, rules.RULE_ALERTS_COMBINED_SQL, None),
    (A.rule_label_agreement, rules.RULE_LABEL_AGREEMENT_SQL, None),
    (A.high_risk_leaderboard, risk.HIGH_RISK_LEADERBOARD_SQL, [("risk_score", D), ("user_id", U)]),
    (A.dashboard_leaderboard, risk.DASHBOARD_LEADERBOARD_SQL, [("rank", U)]),
    (A.user_country_counts, risk.USER_COUNTRY_COUNTS_SQL, None),
    (A.primary_country, risk.PRIMARY_COUNTRY_SQL, None),
    (A.user_volume, risk.USER_VOLUME_SQL, None),
    (A.user_signal_counts, risk.USER_SIGNAL_COUNTS_SQL, None),
    (A.user_reason_counts, risk.USER_REASON_COUNTS_SQL, None),
    (A.user_risk_score, risk.USER_RISK_SCORE_SQL, None),
    (A.user_activity_span, risk.USER_ACTIVITY_SPAN_SQL, None),
    (A.fraud_reason_pivot, risk.FRAUD_REASON_PIVOT_SQL, None),
    (A.user_daily_spend_spike, risk.DAILY_SPEND_SPIKES_SQL, [("user_id", U), ("txn_date", U)]),
    (A.fraud_kpis, reports.FRAUD_KPIS_SQL, None),
    (A.kpi_headline, reports.KPI_HEADLINE_SQL, None),
    (A.fraud_by_reason, reports.FRAUD_BY_REASON_SQL, [("count", D), ("fraud_reason", U)]),
    (A.fraud_by_country, reports.FRAUD_BY_COUNTRY_SQL, [("total_amount", U), ("country", U)]),
    (A.fraud_daily, reports.FRAUD_DAILY_SQL, [("txn_date", U)]),
    (A.fraud_reason_share, reports.FRAUD_REASON_SHARE_SQL, None),
    (A.monthly_fraud_trend, reports.MONTHLY_FRAUD_TREND_SQL, None),
    (A.fraud_by_hour, reports.FRAUD_BY_HOUR_SQL, [("txn_hour", U)]),
    (A.fraud_by_amount_band, reports.FRAUD_BY_AMOUNT_BAND_SQL, None),
    (A.fraud_by_merchant_category, reports.FRAUD_BY_MERCHANT_CATEGORY_SQL, None),
    (A.merchant_risk_summary, reports.MERCHANT_RISK_SUMMARY_SQL, [("fraud_count", D)]),
    (A.data_quality_monitor, quality.DATA_QUALITY_MONITOR_SQL, [("landing_day", U), ("check_name", U)]),
    (A.txn_history_features, history.HISTORY_FEATURES_SQL, None),
    (A.common_purchase_points, history.COMMON_PURCHASE_POINTS_SQL, None),
    (A.dataset_summary, profile.DATASET_SUMMARY_SQL, None),
    (A.fraud_reason_counts, profile.FRAUD_REASON_COUNTS_SQL, [("count", D), ("fraud_reason", U)]),
    (A.column_profile, profile.COLUMN_PROFILE_SQL, None),
    (A.distinct_users, profile.DISTINCT_USERS_SQL, None),
    (A.distinct_countries, profile.DISTINCT_COUNTRIES_SQL, [("country", U)]),
    (A.fraud_sample, profile.FRAUD_SAMPLE_SQL, [("timestamp", U), ("transaction_id", U), ("landed_at", U)]),
    (A.transactions_by_time, profile.TRANSACTIONS_BY_TIME_SQL,
     [("timestamp", U), ("transaction_id", U), ("landed_at", U)]),
]


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, order, folder):
    d = small_dir if folder == "small" else odd_dir
    assert_same(job(spark, d), duck(d), sql, order)


def test_column_profile_order(spark, small_dir):
    names = [r.column_name for r in A.column_profile(spark, small_dir).collect()]
    assert names[:3] == ["transaction_id", "user_id", "timestamp"] and len(names) == 19


def test_dashboard_tables_equal_the_single_tables(spark, odd_dir):
    from txnrisk.operators import reports as R
    from txnrisk.operators import risk as K
    from txnrisk.plans.tables import cleaned_transactions

    tx = cleaned_transactions(spark, odd_dir)
    tables = R.dashboard_tables(tx)
    singles = {
        "kpis": R.fraud_kpis(tx), "headline": R.kpi_headline(R.fraud_kpis(tx)),
        "by_reason": R.fraud_by_reason(tx), "reason_share": R.fraud_reason_share(tx),
        "by_country": R.fraud_by_country(tx), "daily": R.fraud_daily(tx),
        "leaderboard": K.dashboard_leaderboard(tx),
    }
    for name, single in singles.items():
        a = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in tables[name].collect()]
        b = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in single.collect()]
        assert tables[name].columns == single.columns, name
        assert a == b, name
