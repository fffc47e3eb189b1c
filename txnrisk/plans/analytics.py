"""Read-only analytic jobs over the cleaned transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import (
    approx, cardholders, clean, history, landing, profile, quality, reconcile, reports, risk, rules)
from txnrisk.plans import tables
from txnrisk.plans.tables import cleaned_transactions, raw_transactions


def etl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.etl_audit(raw_transactions(spark, data_dir))


def raw_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.raw_column_quality(raw_transactions(spark, data_dir))


def flag_high_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.flag_high_amount(cleaned_transactions(spark, data_dir))


def flag_high_value_cnp(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.flag_high_value_cnp(cleaned_transactions(spark, data_dir))


def card_not_present_share_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.card_not_present_share(cleaned_transactions(spark, data_dir))


def flag_foreign_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.flag_foreign_country(cleaned_transactions(spark, data_dir))


def flag_foreign_country_all_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.flag_foreign_country(cleaned_transactions(spark, data_dir), count_scope="all")


def flag_rapid_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.flag_rapid_succession(cleaned_transactions(spark, data_dir))


def rule_alerts_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_alerts_combined(cleaned_transactions(spark, data_dir))


def rule_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_label_agreement(cleaned_transactions(spark, data_dir))


def high_risk_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.high_risk_leaderboard(cleaned_transactions(spark, data_dir))


def dashboard_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.dashboard_leaderboard(cleaned_transactions(spark, data_dir))


def user_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.user_country_counts(cleaned_transactions(spark, data_dir))


def primary_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.primary_country(cleaned_transactions(spark, data_dir))


def user_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.user_volume(cleaned_transactions(spark, data_dir))


def user_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.user_signal_counts(cleaned_transactions(spark, data_dir))


def user_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.user_reason_counts(cleaned_transactions(spark, data_dir))


def user_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.user_risk_score(cleaned_transactions(spark, data_dir))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.user_activity_span(cleaned_transactions(spark, data_dir))


def fraud_reason_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.fraud_reason_pivot(cleaned_transactions(spark, data_dir))


def fraud_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_kpis(cleaned_transactions(spark, data_dir))


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_headline(reports.fraud_kpis(cleaned_transactions(spark, data_dir)))


def fraud_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_by_reason(cleaned_transactions(spark, data_dir))


def fraud_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_by_country(cleaned_transactions(spark, data_dir))


def fraud_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_daily(cleaned_transactions(spark, data_dir))


def fraud_reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_reason_share(cleaned_transactions(spark, data_dir))


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_fraud_trend(cleaned_transactions(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_by_hour(cleaned_transactions(spark, data_dir))


def fraud_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_by_amount_band(cleaned_transactions(spark, data_dir))


def fraud_by_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_by_merchant_category(cleaned_transactions(spark, data_dir))


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard tables in one long (table_name, row_number, field, value) table."""
    return reports.dashboard_summary(reports.dashboard_tables(cleaned_transactions(spark, data_dir)))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_summary(cleaned_transactions(spark, data_dir))


def fraud_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.fraud_reason_counts(cleaned_transactions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(cleaned_transactions(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_users(cleaned_transactions(spark, data_dir))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_countries(cleaned_transactions(spark, data_dir))


def fraud_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.fraud_sample(cleaned_transactions(spark, data_dir))


def transactions_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.transactions_by_time(cleaned_transactions(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.rejected_rows(raw_transactions(spark, data_dir))


def txn_with_home_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardholders.txn_with_home_country(cleaned_transactions(spark, data_dir), tables.cardholders(spark, data_dir))


def home_country_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardholders.home_country_mismatch(cleaned_transactions(spark, data_dir), tables.cardholders(spark, data_dir))


def merchant_category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.merchant_category_mismatch(
        cleaned_transactions(spark, data_dir), tables.merchant_directory(spark, data_dir))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.duplicate_transaction_ids(cleaned_transactions(spark, data_dir))


def data_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_monitor(raw_transactions(spark, data_dir), tables.cardholders(spark, data_dir),
                                        tables.merchant_directory(spark, data_dir))


def txn_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_features(reconcile.latest_versions(cleaned_transactions(spark, data_dir)))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.common_purchase_points(reconcile.latest_versions(cleaned_transactions(spark, data_dir)),
                                          tables.merchant_directory(spark, data_dir))


def landing_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_lag_by_day(cleaned_transactions(spark, data_dir))


def landing_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_file_stats(raw_transactions(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_users(cleaned_transactions(spark, data_dir))


def approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_users(cleaned_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(cleaned_transactions(spark, data_dir))


def merchant_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.merchant_risk_summary(cleaned_transactions(spark, data_dir))


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.velocity_alerts(cleaned_transactions(spark, data_dir))


def user_daily_spend_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.daily_spend_spikes(cleaned_transactions(spark, data_dir))
