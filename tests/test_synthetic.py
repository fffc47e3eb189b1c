"""Generated data, fraud injection and the classifier, checked against their stated properties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import generate
from txnrisk.plans import synthetic, tables


@pytest.fixture(scope="module")
def generated(spark, small_dir):
    df = synthetic.generate_transactions(spark, small_dir, n=20_000, seed=7)
    return df.toPandas()


def test_generated_shape_and_domains(spark, small_dir, generated):
    g = generated
    assert len(g) == 20_000 and g.transaction_id.nunique() == 20_000
    assert g.transaction_id.str.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}").all()
    users = synthetic.current_home_countries(spark, small_dir).toPandas()
    home = dict(zip(users.user_id, users.country))
    assert set(g.user_id) <= set(home)
    assert all(home[u] == c for u, c in zip(g.user_id, g.country))
    directory = tables.merchant_directory(spark, small_dir).toPandas()
    listed = set(zip(directory.merchant, directory.merchant_category))
    assert set(zip(g.merchant, g.merchant_category)) <= listed
    assert g.timestamp.min() >= dt.datetime(2024, 1, 1) and g.timestamp.max() <= dt.datetime(2024, 3, 31)
    assert (g.timestamp.dt.microsecond == 0).all()
    assert abs(g.amount.median() - 33.12) <= 0.03 * 33.12
    assert g.amount.max() <= 25_000 and (g.amount.round(2) == g.amount).all()
    assert abs(g.card_present.mean() - 0.65) <= 0.01
    assert (~g.is_fraud).all() and (g.fraud_reason == "NONE").all()


def test_generation_ignores_partitioning(spark, small_dir):
    users = synthetic.current_home_countries(spark, small_dir)
    merchants = tables.merchant_directory(spark, small_dir)
    a = generate.generate_transactions(spark, users, merchants, n=3000, seed=3, partitions=1)
    b = generate.generate_transactions(spark, users.repartition(5), merchants, n=3000, seed=3, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_inject_fraud_rates_and_patterns(spark, data_root):
    d = f"{data_root}/sf0.1"
    out = synthetic.inject_fraud(spark, d).toPandas()
    src = tables.cleaned_transactions(spark, d).select("amount", "country").toPandas()
    assert len(out) == len(src)
    fraud = out[out.is_fraud]
    assert abs(len(fraud) / len(out) - 0.015) <= 0.002
    shares = fraud.fraud_reason.value_counts(normalize=True)
    for reason, share in generate.FRAUD_MIX:
        assert abs(shares[reason] - share) <= 0.03
    assert (out[~out.is_fraud].fraud_reason == "NONE").all()
    ha = fraud[fraud.fraud_reason == "HIGH_AMOUNT"].amount
    assert ha.between(5000, 25000).all()
    cnp = fraud[fraud.fraud_reason == "HIGH_VALUE_CNP"]
    assert cnp.amount.between(1000, 8000).all() and (~cnp.card_present.astype(bool)).all()
    fc = fraud[fraud.fraud_reason == "FOREIGN_COUNTRY"]
    assert fc.country.isin(["NG", "RU", "CN", "BR", "PK", "UA", "RO", "VN", "KE", "GH"]).all()
    again = synthetic.inject_fraud(spark, d).toPandas()
    assert out.fillna("").astype(str).values.tolist() == again.fillna("").astype(str).values.tolist()


def test_classifier_separates_fraud_on_held_out_rows(spark, data_root):
    d = f"{data_root}/sf0.1"
    s = synthetic.fraud_classifier_scores(spark, d).toPandas()
    tx = tables.cleaned_transactions(spark, d)
    later = tx.filter(F.col("timestamp") >= F.lit(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))).count()
    assert len(s) == later
    assert s.fraud_score.between(0, 1).all()
    pos = s.is_fraud.astype(bool)
    n1, n0 = pos.sum(), (~pos).sum()
    assert n1 >= 100
    auc = (s.fraud_score.rank()[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.85


def test_generated_users_shares(spark):
    users = generate.generate_users(spark, n_users=20_000, seed=1).toPandas()
    assert users.user_id.is_unique and users.user_id.str.fullmatch(r"USR[0-9]{8}").all()
    shares = users.country.value_counts(normalize=True)
    for code, share in generate.HOME_COUNTRY_SHARES:
        assert abs(shares[code] - share) <= 0.01


def test_generate_over_generated_users(spark, small_dir):
    users = generate.generate_users(spark, n_users=50, seed=1)
    df = generate.generate_transactions(spark, users, tables.merchant_directory(spark, small_dir), n=1000)
    assert df.count() == 1000 and df.select("user_id").distinct().count() <= 50
