"""A fraud classifier trained on earlier labelled transactions, scoring later ones.

Training and scoring are split by event time, so no scored row informs the
model. Features are row-level signals the rules use (amount, its bands,
card absence, foreign country, hour) plus the gap to the user's previous
transaction; training is MLlib's distributed logistic regression.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators.rules import with_minutes_since_last

FEATURES = ("log_amount", "high_value", "mid_value_cnp", "card_absent", "foreign", "odd_country",
            "night", "rapid", "gap_log")


def fraud_features(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the numeric feature columns; never reads labels or the transaction id."""
    gaps = with_minutes_since_last(tx, config)
    amount = F.col("amount")
    card_absent = ~F.coalesce(F.col("card_present"), F.lit(True))
    gap = F.col("mins_since_last_txn")
    return gaps.withColumns({
        "log_amount": F.log1p(F.greatest(amount, F.lit(0.0))),
        "high_value": (amount > F.lit(config.high_amount_threshold)).cast("double"),
        "mid_value_cnp": ((amount >= 1000.0) & card_absent).cast("double"),
        "card_absent": card_absent.cast("double"),
        "foreign": F.coalesce(F.col("is_foreign_txn"), F.lit(False)).cast("double"),
        "odd_country": F.col("country").isin(*config.fraud_countries).cast("double"),
        "night": (F.col("txn_hour") < 6).cast("double"),
        "rapid": F.coalesce(gap < F.lit(config.rapid_minutes), F.lit(False)).cast("double"),
        "gap_log": F.log1p(F.coalesce(gap, F.lit(1e5))),
    }).fillna(0.0, subset=["odd_country"])


def fraud_classifier_scores(tx: DataFrame, split: dt.datetime = dt.datetime(2024, 3, 1),
                            config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fit on rows before ``split`` (UTC) and score every row from ``split`` on."""
    feats = fraud_features(tx, config)
    cut = F.lit(split.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    # The optimiser passes over the training rows many times: keep only the
    # label and the assembled vector, persisted (recomputed from the source
    # if an executor is lost).
    train = assembler.transform(
        feats.filter(F.col("timestamp") < cut).withColumn("label", F.col("is_fraud").cast("double"))
    ).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LogisticRegression(maxIter=25, regParam=1e-3, labelCol="label", featuresCol="features").fit(train)
    finally:
        train.unpersist()
    test = feats.filter(F.col("timestamp") >= cut)
    return test.select(
        "transaction_id", "user_id", "timestamp", "is_fraud", logistic_score(lr).alias("fraud_score"))


def logistic_score(lr: LogisticRegressionModel) -> Column:
    """The model's fraud probability as a column expression over the feature columns.

    The fitted model is a handful of coefficients, so scoring is a plain
    expression that stays inside code generation.
    """
    z = F.lit(float(lr.intercept))
    for name, w in zip(FEATURES, lr.coefficients.toArray()):
        z = z + F.lit(float(w)) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
