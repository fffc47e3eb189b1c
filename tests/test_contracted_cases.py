"""Hand-written cases of what jobs must do. All transactions here are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from txnrisk.functions.parse import parse_amount
from txnrisk.operators import profile, rules
from txnrisk.plans.tables import raw_transactions
from txnrisk.schema import PROCESSED_SCHEMA
from txnrisk.sources import incremental
from txnrisk.sources.raw import read_raw_csv

RAW = ("transaction_id string, user_id string, timestamp string, amount string, merchant string, "
       "merchant_category string, country string, card_present string, is_fraud string, fraud_reason string, "
       "source_file string, landed_at timestamp")


def raw_row(tid, time, amount="5.0", user="USR1", file="f1", present="True"):
    return (tid, user, time, amount, "Shop", "Food", "US", present, "False", "NONE", file,
            dt.datetime(2024, 1, 1, 12))


def test_amounts_are_plain_finite_numbers(spark):
    texts = ["12.5", "12.5\n", "1e400", "-3", "", None, "1,0"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_amount("t")).collect()
    assert [r[0] for r in rows] == [12.5, None, None, -3.0, None, None, None]


def test_repeated_rows_sit_together(spark):
    def row(amount):
        values = dict.fromkeys(PROCESSED_SCHEMA.names)
        return values | {"transaction_id": "t", "timestamp": dt.datetime(2024, 1, 1), "amount": amount}

    tx = spark.createDataFrame([row(1.0), row(2.0), row(1.0), row(2.0)], PROCESSED_SCHEMA)
    assert [r.amount for r in profile.transactions_by_time(tx).collect()] == [1.0, 1.0, 2.0, 2.0]


def test_resent_transaction_raises_no_velocity_alert(spark, tmp_path):
    from txnrisk.operators.clean import process

    raw = spark.createDataFrame([raw_row("a", "2024-01-01 10:00:00", file=f) for f in ("f1", "f2", "f3")]
                                + [raw_row("b", "2024-01-01 10:01:00")], RAW)
    assert rules.velocity_alerts(process(raw)).count() == 0


def test_file_that_grew_after_its_commit_is_loaded_whole(spark, small_dir, tmp_path):
    landed = raw_transactions(spark, small_dir)
    table = str(tmp_path / "table")
    incremental.load_new_files(spark, landed.where("hash(transaction_id) % 2 = 0"), table)
    incremental.load_new_files(spark, landed, table)
    once = str(tmp_path / "once")
    incremental.load_new_files(spark, landed, once)
    assert incremental.read_committed(spark, table).exceptAll(incremental.read_committed(spark, once)).isEmpty()
    assert incremental.read_committed(spark, once).exceptAll(incremental.read_committed(spark, table)).isEmpty()
    assert incremental.load_new_files(spark, landed, table)["batch"] is None


def test_csv_columns_go_by_each_files_header(spark, tmp_path):
    names = ["transaction_id", "user_id", "timestamp", "amount", "merchant", "merchant_category", "country",
             "card_present", "is_fraud", "fraud_reason"]
    values = [f"v{i}" for i in range(10)]
    (tmp_path / "a.csv").write_text(",".join(names) + "\n" + ",".join(values) + "\n")
    (tmp_path / "b.csv").write_text(",".join(names[::-1]) + "\n" + ",".join(values[::-1]) + "\n")
    rows = read_raw_csv(spark, str(tmp_path)).select(*names).collect()
    assert [list(r) for r in rows] == [values, values]
    (tmp_path / "c.csv").write_text("transaction_id,user_id\nx,y\n")
    with pytest.raises(Exception, match="no header"):
        read_raw_csv(spark, str(tmp_path)).collect()


def test_cents_count_beside_a_huge_amount(spark):
    from txnrisk.operators.clean import process
    from txnrisk.operators.history import history_features

    rows = [raw_row("a", "2024-01-01 10:00:00"), raw_row("b", "2024-01-03 10:00:00"), raw_row("c", "2024-01-03 11:00:00")]
    rows = spark.createDataFrame(rows, RAW).withColumn("amount", F.expr("if(transaction_id = 'a', '1e17', '12.34')"))
    found = {r.transaction_id: r.spend_24h for r in history_features(process(rows)).collect()}
    assert found == {"a": 0.0, "b": 0.0, "c": 12.34}


def test_history_features_at_the_ends_of_their_periods_without_a_shuffle_by_transaction(spark):
    from txnrisk.operators.history import history_features

    # Made-up transactions of one card: a second time, then exactly one day, 30 days, and a second more after the first.
    start = dt.datetime(2024, 1, 1, 23, 59, 59)
    after = [0, 0, 86_400, 86_401, 30 * 86_400, 30 * 86_400 + 1]
    rows = spark.createDataFrame(
        [(f"t{n}", "U", start + dt.timedelta(seconds=s), 1.5, False, " Shop" if n % 2 else "shop", None) for n, s in enumerate(after)],
        "transaction_id string, user_id string, timestamp timestamp, amount double, is_fraud boolean, merchant string, country string")
    table = history_features(rows)
    assert "hashpartitioning(transaction_id" not in table._jdf.queryExecution().executedPlan().toString()
    found = [tuple(r)[5:] for r in table.orderBy("transaction_id").collect()]
    assert found == [
        (0, 0.0, 0, 0.0, None, True, None), (0, 0.0, 0, 0.0, None, True, None), (2, 3.0, 2, 3.0, 86_400, False, None),
        (1, 1.5, 3, 4.5, 1, False, None), (0, 0.0, 4, 6.0, 29 * 86_400 - 1, False, None), (1, 1.5, 3, 4.5, 1, False, None)]
