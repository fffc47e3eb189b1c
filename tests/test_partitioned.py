"""Tables that change by partition, and the figures stored for each load."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from txnrisk.operators import reports, summaries
from txnrisk.plans import analytics, storage, tables
from txnrisk.plans.etl import reload_month
from txnrisk.schema import PARTITION_COLUMNS, PROCESSED_SCHEMA
from txnrisk.sources.partitioned import PartitionedTable

CASES = [(storage.reload_processed_month, storage.RELOADED_MONTH_SQL),
         (storage.fraud_daily_as_reported, summaries.FRAUD_AS_REPORTED_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def files(table):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{table.path}/version=*/**/*.parquet", recursive=True)}


def test_reloading_a_month_leaves_the_others_alone(spark, small_dir, tmp_path, monkeypatch):
    table = PartitionedTable(str(tmp_path / "t"), PROCESSED_SCHEMA, PARTITION_COLUMNS)
    raw, tx = tables.raw_transactions(spark, small_dir), tables.cleaned_transactions(spark, small_dir)
    assert table.read(spark).count() == 0
    table.replace(tx.where("landed_at < '2024-02-20'"))
    before, rows, read = files(table), table.read(spark).count(), table.read(spark)

    with monkeypatch.context() as stopped:  # a run that stops before it records its change
        stopped.setattr(PartitionedTable, "_record_path", property(lambda self: 1 / 0))
        with pytest.raises(ZeroDivisionError):
            table.replace(tx.where("txn_month = '2'"))
    assert table.read(spark).count() == rows

    for _ in range(2):
        counts = reload_month(raw, table, 2024, 2)
        assert counts["raw_rows"] == raw.count() and counts["dropped_rows"] == raw.count() - tx.count()
        assert table.read(spark).where("txn_month = '2'").count() == tx.where("txn_month = '2'").count() == counts["final_rows"]
    assert before.items() <= files(table).items() and read.count() == rows
    changed = {f for f in files(table) if f not in before}
    assert changed and all("txn_month=2" in f for f in changed)


def test_merge_moves_a_row_between_partitions_and_keeps_others(spark, tmp_path):
    schema = "id string, n int, day date"
    table = PartitionedTable(str(tmp_path / "t"), spark.createDataFrame([], schema).schema, ("day",))
    days = [dt.date(2024, 1, n) for n in range(1, 5)]

    def latest(rows):
        return rows.groupBy("id").agg(F.max_by(F.struct("n", "day"), "n").alias("r")).select("id", "r.*")

    table.merge(spark.createDataFrame([("a", 1, days[0]), ("b", 1, days[1]), ("c", 1, days[2]), ("z", 1, None)], schema), latest, "id")
    kept = files(table)
    for _ in range(2):
        table.merge(spark.createDataFrame([("a", 2, days[3]), ("b", 0, days[1])], schema), latest, "id")
        assert sorted(map(tuple, table.read(spark).collect())) == [
            ("a", 2, days[3]), ("b", 1, days[1]), ("c", 1, days[2]), ("z", 1, None)]
    assert not any("day=2024-01-03" in f for f in files(table).keys() - kept.keys())


def test_dashboard_from_loads_equals_the_dashboard(spark, small_dir):
    def figures(rows):
        return {tuple(r[:3]): r[3] for r in rows.collect()}

    found, wanted = figures(storage.dashboard_from_loads(spark, small_dir)), figures(analytics.dashboard_tables(spark, small_dir))
    assert found.keys() == wanted.keys()
    for key, value in wanted.items():
        assert found[key] == value or float(found[key]) == pytest.approx(float(value)), key


def test_figures_of_a_day_taken_in_again_change_nothing(spark, small_dir, tmp_path):
    tx = tables.cleaned_transactions(spark, small_dir)
    table = PartitionedTable(str(tmp_path / "t"), summaries.dashboard_figures(tx).schema, ("landing_day",))
    table.replace(summaries.dashboard_figures(tx))
    table.replace(summaries.dashboard_figures(tx.where("to_date(landed_at) = '2024-02-03'")))
    total = reports.merged_aggregates(table.read(spark)).agg(F.max("rows")).first()[0]
    assert total == tx.count()


def test_active_cards_within_error(spark, odd_dir):
    used = tables.cleaned_transactions(spark, odd_dir).select("txn_date", "user_id").distinct().toPandas()
    found = storage.approx_active_cards(spark, odd_dir).collect()
    assert [r.txn_date for r in found] == sorted(set(used["txn_date"]))
    for r in found:
        for days, estimate in ((7, r.cards_7d), (30, r.cards_30d)):
            first = r.txn_date - dt.timedelta(days=days - 1)
            exact = used[(used["txn_date"] >= first) & (used["txn_date"] <= r.txn_date)]["user_id"].nunique()
            assert abs(estimate - exact) <= 0.05 * exact
