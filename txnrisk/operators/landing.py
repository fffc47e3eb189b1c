"""Landing audits: how late rows land, and what each landed file held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators.clean import keeps_row, cast_transactions, enrich, with_cleaned
from txnrisk.schema import RAW_COLUMNS


def _lag_seconds() -> F.Column:
    return (F.unix_micros("landed_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)


def landing_lag_by_day(tx: DataFrame) -> DataFrame:
    """Per event day: rows, rows landed within an hour, after a day, and the largest lag."""
    lag = _lag_seconds()
    return (
        tx.groupBy("txn_date")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(lag <= 3600).alias("landed_within_hour"),
            F.count_if(lag > 86400).alias("landed_after_day"),
            (F.max(lag) / F.lit(3600.0)).alias("max_lag_hours"),
        )
        .orderBy("txn_date")
    )


def landing_file_stats(raw: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per landed file: landing time, raw/kept/dropped rows, event range and months touched.

    Raw and kept figures come from one aggregate over the raw rows, with the
    load's keep condition as a filter inside each aggregate, so the file
    list is scanned once and never joined with the kept rows.
    """
    typed = enrich(cast_transactions(raw.select(*RAW_COLUMNS)), config)
    kept = keeps_row()
    month = F.concat_ws("-", F.col("txn_year"), F.col("txn_month"))
    return (
        typed.groupBy("source_file")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(kept).alias("kept_rows"),
            F.min(F.when(kept, F.col("timestamp"))).alias("first_event"),
            F.max(F.when(kept, F.col("timestamp"))).alias("last_event"),
            F.array_sort(F.collect_set(F.when(kept, month))).alias("months"),
        )
        .select("source_file", "landed_at", "raw_rows", "kept_rows",
                (F.col("raw_rows") - F.col("kept_rows")).alias("dropped_rows"),
                "first_event", "last_event", "months")
    )


# DuckDB statements over ``raw_txn`` and the cleaned transactions ``t``.
LANDING_LAG_BY_DAY_SQL = with_cleaned("""
SELECT txn_date, count(*) AS txn_count,
       CAST(count_if(coalesce(epoch_us(landed_at) - epoch_us("timestamp") <= 3600000000, false)) AS BIGINT)
         AS landed_within_hour,
       CAST(count_if(coalesce(epoch_us(landed_at) - epoch_us("timestamp") > 86400000000, false)) AS BIGINT)
         AS landed_after_day,
       max(epoch_us(landed_at) - epoch_us("timestamp")) / 3600000000.0 AS max_lag_hours
FROM t GROUP BY txn_date ORDER BY txn_date
""")

LANDING_FILE_STATS_SQL = with_cleaned("""
, r AS (SELECT source_file, max(landed_at) AT TIME ZONE 'UTC' AS landed_at, count(*) AS raw_rows
      FROM raw_txn GROUP BY source_file),
k AS (SELECT source_file, count(*) AS kept_rows, min("timestamp") AS first_event, max("timestamp") AS last_event,
             list_sort(list(DISTINCT txn_year || '-' || txn_month)) AS months
      FROM t GROUP BY source_file)
SELECT r.source_file, r.landed_at, r.raw_rows, coalesce(k.kept_rows, 0) AS kept_rows,
       r.raw_rows - coalesce(k.kept_rows, 0) AS dropped_rows, k.first_event, k.last_event,
       coalesce(k.months, []::VARCHAR[]) AS months
FROM r LEFT JOIN k ON r.source_file = k.source_file
""")
