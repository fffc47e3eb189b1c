"""Jobs that make test data from the card-holder and merchant tables, and the classifier job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import cardholders as ch
from txnrisk.operators import generate, model
from txnrisk.plans import tables


def current_home_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current card holders with a known home country, as (user_id, country)."""
    current = ch.cardholder_current(ch.merge_versions(None, tables.cardholders(spark, data_dir)))
    return current.filter(F.col("home_country").isNotNull()).select(
        "user_id", F.col("home_country").alias("country"))


def generate_transactions(spark: SparkSession, data_dir: str, n: int = 300_000, seed: int = 42) -> DataFrame:
    """Synthetic labelled-clean transactions for the current card holders."""
    return generate.generate_transactions(
        spark, current_home_countries(spark, data_dir), tables.merchant_directory(spark, data_dir), n=n, seed=seed)


def inject_fraud(spark: SparkSession, data_dir: str, rate: float = 0.015, seed: int = 42) -> DataFrame:
    """The cleaned transactions with a random share relabelled and rewritten as fraud."""
    return generate.inject_fraud(tables.cleaned_transactions(spark, data_dir), rate=rate, seed=seed)


def fraud_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of every transaction from March 2024 on, from a model fit on earlier ones."""
    return model.fraud_classifier_scores(tables.cleaned_transactions(spark, data_dir))
