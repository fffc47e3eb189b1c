"""Jobs that write tables (processed table, quarantine, exports, upserts) and read them back.

Each job writes into a new folder under the shared working folder
(``spark.checkpoint.dir``) and returns the written data as read back, so
what it returns is what a downstream reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import cardholders as ch
from txnrisk.operators import clean, reconcile, reports, risk, summaries
from txnrisk.operators.clean import CLEANED_TRANSACTIONS_SQL, with_cleaned
from txnrisk.plans import tables
from txnrisk.plans.etl import load_processed, reload_month
from txnrisk.schema import PARTITION_COLUMNS, PROCESSED_SCHEMA
from txnrisk.session import run_dir
from txnrisk.sources import incremental
from txnrisk.sources.catalog import discover_csv_table
from txnrisk.sources.partitioned import PartitionedTable
from txnrisk.sources.processed import (
    partition_counts,
    read_processed as read_processed_table,
    read_result_csv,
    register_processed as register_table,
    save_result_csv,
    scan_period,
)
from txnrisk.sources.raw import read_csv_text, write_raw_csv


def _load(spark: SparkSession, data_dir: str) -> str:
    path = run_dir(spark, "processed")
    load_processed(tables.raw_transactions(spark, data_dir), path)
    return path


def etl_load_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed rows into a new processed table, register it as ``processed``; return it as stored."""
    path = _load(spark, data_dir)
    register_table(spark, path, "processed")
    return read_processed_table(spark, path)


def read_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a loaded processed folder back with declared types and order."""
    return read_processed_table(spark, _load(spark, data_dir))


def register_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, register the folder as catalog table ``processed``, list its partitions."""
    table = register_table(spark, _load(spark, data_dir), "processed")
    return partition_counts(table)


def scan_processed_period(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 2) -> DataFrame:
    """One month of the registered processed table, read through its partition keys."""
    table = register_table(spark, _load(spark, data_dir), "processed")
    return scan_period(table, year, month)


def etl_incremental_load(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Load the landed files over several runs as they arrive, then once more.

    Runs see the files landed up to successive landing-time cut-offs, so
    late rows reach months loaded before; the last run finds nothing new.
    Returns the committed table.
    """
    landed = tables.raw_transactions(spark, data_dir)
    path = run_dir(spark, "incremental")
    # A file has arrived once its last line has landed.
    files = tables.landed_files(landed)
    fractions = [i / runs for i in range(1, runs)]
    cutoffs = files.agg(F.percentile_approx("file_landed_at", fractions, 1000).alias("c")).first()["c"] or []
    for c in cutoffs:
        arrived = files.filter(F.col("file_landed_at") <= F.lit(c)).select("source_file")
        incremental.load_new_files(spark, landed.join(arrived, "source_file", "left_semi"), path)
    incremental.load_new_files(spark, landed, path)
    incremental.load_new_files(spark, landed, path)
    return incremental.read_committed(spark, path)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows the load drops to a quarantine folder; return them."""
    path = run_dir(spark, "quarantine")
    clean.rejected_rows(tables.raw_transactions(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed rows as a raw zone of CSV files; return them read back as text."""
    path = run_dir(spark, "raw-csv")
    write_raw_csv(tables.raw_transactions(spark, data_dir), path)
    return read_csv_text(spark, path)


def discover_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw zone, infer its schema and register it as catalog table ``raw``."""
    path = run_dir(spark, "raw-csv")
    write_raw_csv(tables.raw_transactions(spark, data_dir), path)
    return discover_csv_table(spark, path, "raw")


def save_leaderboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the high-risk leaderboard as CSV (replacing an earlier result); read it back."""
    board = risk.high_risk_leaderboard(tables.cleaned_transactions(spark, data_dir))
    path = run_dir(spark, "leaderboard")
    save_result_csv(board, path)
    return read_result_csv(spark, path, board.schema)


def user_risk_profile_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the risk profile of every user as a table; return it."""
    path = run_dir(spark, "risk-profile")
    risk.user_risk_profile(tables.cleaned_transactions(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _in_two_loads(rows: DataFrame, time: str) -> list[DataFrame]:
    """Earlier and later rows, as a first load and the update after it."""
    middle = rows.agg(F.percentile_approx(F.unix_micros(time), 0.5)).first()[0] or 0
    late = F.coalesce(F.unix_micros(time) > middle, F.lit(False))
    return [rows.where(~late), rows.where(late)]


def cardholder_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the card-holder extract into the versions table, by month of change; return current rows."""
    extract = tables.cardholders(spark, data_dir).withColumn("updated_month", F.date_format("updated_at", "yyyy-MM"))
    table = PartitionedTable(run_dir(spark, "cardholders"), extract.schema, ("updated_month",))
    for part in _in_two_loads(extract, "updated_at"):
        table.merge(part, DataFrame.distinct)
    return ch.cardholder_current(table.read(spark))


def txn_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned rows into a table keyed by transaction id; return it."""
    table = PartitionedTable(run_dir(spark, "latest"), PROCESSED_SCHEMA, PARTITION_COLUMNS)
    for part in _in_two_loads(tables.cleaned_transactions(spark, data_dir), "landed_at"):
        table.merge(part, reconcile.latest_versions, key="transaction_id")
    return table.read(spark)


def reload_processed_month(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 2) -> DataFrame:
    """Load what landed by the end of a month, then reload that month with all that landed since."""
    table = PartitionedTable(run_dir(spark, "processed-months"), PROCESSED_SCHEMA, PARTITION_COLUMNS)
    end = F.add_months(F.make_date(F.lit(year), F.lit(month), F.lit(1)), 1).cast("timestamp")
    table.replace(tables.cleaned_transactions(spark, data_dir).where(F.col("landed_at") < end))
    reload_month(tables.raw_transactions(spark, data_dir), table, year, month)
    return table.read(spark)


def dashboard_from_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard from figures stored for each landing day, so that a new day needs no old transactions."""
    tx = tables.cleaned_transactions(spark, data_dir)
    figures = summaries.dashboard_figures(tx)
    table = PartitionedTable(run_dir(spark, "dashboard-figures"), figures.schema, ("landing_day",))
    for part in _in_two_loads(tx.withColumn("day", F.date_trunc("day", "landed_at")), "day"):
        table.replace(summaries.dashboard_figures(part))
    merged = reports.merged_aggregates(table.read(spark))
    return reports.dashboard_summary(reports.tables_of_aggregates(merged))


def fraud_daily_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fraud as known after each landing day, from the figures that each of them added."""
    table = PartitionedTable(run_dir(spark, "fraud-added"), summaries.ADDED_SCHEMA, ("landing_day",))
    tx = tables.cleaned_transactions(spark, data_dir)
    for part in _in_two_loads(tx.withColumn("day", F.date_trunc("day", "landed_at")), "day"):
        table.replace(summaries.fraud_added(part))
    return summaries.fraud_as_reported(table.read(spark))


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards in use in the 7 and 30 days up to each day, estimated from one stored sketch for each day."""
    table = PartitionedTable(run_dir(spark, "cards-by-day"), summaries.CARDS_SCHEMA, ("txn_date",))
    for part in _in_two_loads(tables.cleaned_transactions(spark, data_dir), "landed_at"):
        table.merge(summaries.cards_by_day(part), summaries.merged_cards)
    return summaries.active_cards(table.read(spark))


# DuckDB statements of what the storage jobs return, over the same tables.
PROCESSED_TABLE_SQL = CLEANED_TRANSACTIONS_SQL

PROCESSED_PERIOD_SQL = with_cleaned("SELECT * FROM t WHERE txn_year = '2024' AND txn_month = '2'")

PARTITION_ROWS_SQL = with_cleaned("""
SELECT txn_year, txn_month, count(*) AS "rows" FROM t GROUP BY txn_year, txn_month
ORDER BY CAST(txn_year AS INTEGER), CAST(txn_month AS INTEGER)
""")

RAW_CSV_TEXT_SQL = """
SELECT transaction_id, user_id, "timestamp", amount, merchant, merchant_category, country,
       card_present, is_fraud, fraud_reason, source_file,
       strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS landed_at
FROM raw_txn
"""

REJECTED_ROWS_SQL = r"""
SELECT * FROM (
  SELECT r.* REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at),
    list_filter([
      CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
      CASE WHEN user_id IS NULL THEN 'user_id' END,
      CASE WHEN NOT coalesce(regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'timestamp' END,
      CASE WHEN NOT coalesce(regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                AND NOT isnan(TRY_CAST(amount AS DOUBLE)), false) THEN 'amount' END,
      CASE WHEN lower(is_fraud) IS NULL
                OR lower(is_fraud) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
           THEN 'is_fraud' END
    ], lambda x: x IS NOT NULL) AS failed_fields
  FROM raw_txn r) x
WHERE len(failed_fields) > 0
"""

RELOADED_MONTH_SQL = with_cleaned("""
SELECT * FROM t WHERE txn_year = '2024' AND txn_month = '2' OR landed_at < TIMESTAMP '2024-03-01'
""")
