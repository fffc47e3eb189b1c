"""Streaming jobs end in the same rows as their batch counterparts, across restarts."""

import datetime as dt

import pandas as pd
import pytest

from tests.compare import assert_same, duck
from txnrisk.operators import rules
from txnrisk.streaming import rapid


def _row(tid, user, ts, landed, source, amount="10.00"):
    # Made-up transaction lines for the test.
    return {
        "transaction_id": tid, "user_id": user, "timestamp": ts, "amount": amount, "merchant": "Shop",
        "merchant_category": "Retail", "country": "US", "card_present": "True", "is_fraud": "False",
        "fraud_reason": "NONE", "source_file": source,
        "landed_at": pd.Timestamp(landed, tz="UTC"),
    }


def test_rows_count_however_late_they_land(spark, tmp_path):
    """Made-up rows that land up to two years late, a repeated one among them, one micro-batch each."""
    from txnrisk.operators.clean import process
    from txnrisk.schema import RAW_SCHEMA

    times = ["10:00:00", "10:09:30", "10:30:00", "10:04:00", "23:59:00", "10:25:00", "10:09:30", "10:29:59", "10:09:30"]
    batches = [[("a", "2024-01-10 " + t)] for t in times] + [[("b", "2024-01-11 00:05:00"), ("b", "2024-01-11 00:05:00")]]
    rows = [[{**dict.fromkeys(RAW_SCHEMA.names), "transaction_id": i, "user_id": "U1", "timestamp": t, "amount": "1",
              "is_fraud": "False", "source_file": "f", "landed_at": dt.datetime(2024, 1, 11) + dt.timedelta(days=70 * n)}
             for i, t in batch] for n, batch in enumerate(batches)]
    path, seen = str(tmp_path / "rapid"), []
    for n, batch in enumerate(rows):
        part = process(spark.createDataFrame(batch, RAW_SCHEMA))
        rapid.take_in(part, n, path)
        seen += batch
        if n == 5:
            rapid.take_in(part, n, path)  # a run that stopped after storing the batch does it again
            rapid.compact_history(spark, path, most_loads=2)
        if n in (3, 5, len(rows) - 1):
            wanted = rules.flag_rapid_succession(process(spark.createDataFrame(seen, RAW_SCHEMA)))
            found = rapid.current_rapid_alerts(spark, path)
            key = ["transaction_id", "timestamp", "mins_since_last_txn"]
            assert sorted(map(tuple, found.select(key).collect())) == sorted(map(tuple, wanted.select(key).collect()))
            assert wanted.count() > 1
