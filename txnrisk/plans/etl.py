"""The load job: landed CSV (or a landed table) to the processed Parquet table.

Run as ``python -m txnrisk.plans.etl --raw PATH --processed PATH`` to load a
raw zone of CSV files, replace the processed table, register it in the
catalog and print the raw, dropped and final row counts.
"""

from __future__ import annotations

import argparse
import json
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators.clean import process
from txnrisk.sources.partitioned import PartitionedTable
from txnrisk.sources.processed import register_processed, write_processed
from txnrisk.sources.raw import read_raw_csv, read_raw_table

log = logging.getLogger(__name__)


def load_processed(raw: DataFrame, processed_path: str, config: RiskConfig = DEFAULT_CONFIG) -> dict:
    """Clean, type and enrich ``raw`` and replace the processed table with it.

    The counts are observed while the table is written, so the whole load
    is one pass over the input instead of a count per step.
    """
    raw_obs, final_obs = Observation("raw_rows"), Observation("final_rows")
    observed = raw.observe(raw_obs, F.count(F.lit(1)).alias("n"))
    tx = process(observed, config).observe(final_obs, F.count(F.lit(1)).alias("n"))
    write_processed(tx, processed_path, mode="overwrite")
    raw_rows, final_rows = raw_obs.get["n"], final_obs.get["n"]
    counts = {"raw_rows": raw_rows, "dropped_rows": raw_rows - final_rows, "final_rows": final_rows}
    log.info("loaded %s: %s", processed_path, counts)
    return counts


def reload_month(raw: DataFrame, table: PartitionedTable, year: int, month: int,
                 config: RiskConfig = DEFAULT_CONFIG) -> dict:
    """Load one month of ``raw`` anew and put it in the place of what the table has of it.

    Other months and their files stay as they are, and readers see the old
    month until the new one is complete. Returns raw, dropped and final row
    counts; rows of other months count as neither dropped nor final.
    """
    observed = {name: Observation(f"{name}-{uuid.uuid4().hex}") for name in ("raw", "kept", "final")}
    tx = process(raw.observe(observed["raw"], F.count(F.lit(1)).alias("n")), config).observe(
        observed["kept"], F.count(F.lit(1)).alias("n"))
    keys = (str(year), str(month))
    of_month = tx.where((F.col("txn_year") == keys[0]) & (F.col("txn_month") == keys[1])).observe(
        observed["final"], F.count(F.lit(1)).alias("n"))
    table.replace(of_month, emptied=[keys])
    n = {name: o.get["n"] for name, o in observed.items()}
    counts = {"raw_rows": n["raw"], "dropped_rows": n["raw"] - n["kept"], "final_rows": n["final"]}
    log.info("reloaded %s-%s of %s: %s", year, month, table.path, counts)
    return counts


def run_etl(spark: SparkSession, raw_path: str, processed_path: str, raw_format: str = "csv",
            table_name: str | None = "processed", config: RiskConfig = DEFAULT_CONFIG) -> dict:
    """Read the raw zone, load it, and make the table and its partitions queryable."""
    raw = read_raw_csv(spark, raw_path) if raw_format == "csv" else read_raw_table(spark, raw_path)
    counts = load_processed(raw, processed_path, config)
    if table_name:
        register_processed(spark, processed_path, table_name)
    return counts


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--raw", required=True, help="raw zone folder (CSV) or landed table (Parquet)")
    ap.add_argument("--processed", required=True, help="processed table folder")
    ap.add_argument("--raw-format", default="csv", choices=["csv", "parquet"])
    ap.add_argument("--table", default="processed", help="catalog table name")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("txnrisk-etl").getOrCreate()
    print(json.dumps(run_etl(spark, args.raw, args.processed, args.raw_format, args.table)))


if __name__ == "__main__":
    main()
