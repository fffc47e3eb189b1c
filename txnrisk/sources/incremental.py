"""Loading landed files into the processed table a few at a time, exactly once.

Each run takes the landed files not yet committed, processes them like the
full load, and appends their rows under a new ``load_batch`` partition inside
each month. The run then commits by writing one ledger entry per file to
``_commits`` under the table folder. Readers only see batches that have a
ledger entry, so a run that stops before its commit leaves nothing visible,
and the next run loads those files again under a new batch id: every file
counts once however often runs restart, and all of a file's rows appear at
the same moment.

One loader at a time should write a given table.
"""

from __future__ import annotations

import logging
import os
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators.clean import process
from txnrisk.schema import PROCESSED_COLUMNS
from txnrisk.session import run_dir
from txnrisk.sources.processed import read_processed, write_processed

log = logging.getLogger(__name__)

BATCH_SCHEMA = T.StructType([T.StructField("load_batch", T.StringType())])
LEDGER_SCHEMA = T.StructType([
    T.StructField("load_batch", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("raw_rows", T.LongType()),
])


def ledger_path(table_path: str) -> str:
    # Folders starting with '_' are skipped by Parquet readers of the table.
    return os.path.join(table_path, "_commits")


def read_ledger(spark: SparkSession, table_path: str) -> DataFrame:
    """Committed files with their batch ids; empty before the first commit."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path(table_path))
    except AnalysisException as error:
        # Any other failure must stop the run: an empty ledger would load every file again.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def current_files(ledger: DataFrame) -> DataFrame:
    """Each committed file with its latest batch, which replaces the file's earlier ones, and its rows."""
    return ledger.groupBy("source_file").agg(
        F.max("load_batch").alias("load_batch"), F.max_by("raw_rows", "load_batch").alias("raw_rows"))


def _new_batch_id() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_batch(landed: DataFrame, table_path: str, batch: str, config: RiskConfig = DEFAULT_CONFIG) -> dict:
    """Process and append one batch of landed rows, not yet visible to readers."""
    raw_obs, final_obs = Observation(f"raw-{batch}"), Observation(f"final-{batch}")
    raw = landed.observe(raw_obs, F.count(F.lit(1)).alias("n"))
    tx = process(raw, config).observe(final_obs, F.count(F.lit(1)).alias("n"))
    write_processed(tx.withColumn("load_batch", F.lit(batch)), table_path, mode="append",
                    extra_partitions=("load_batch",))
    raw_rows, final_rows = raw_obs.get["n"], final_obs.get["n"]
    return {"batch": batch, "raw_rows": raw_rows, "dropped_rows": raw_rows - final_rows, "final_rows": final_rows}


def commit_batch(landed: DataFrame, table_path: str, batch: str) -> None:
    """Record every file of the batch in the ledger; this makes the batch visible."""
    entries = landed.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("raw_rows")
    ).select(F.lit(batch).alias("load_batch"), "source_file", "landed_at", "raw_rows")
    # One small file per commit; the write of a single task lands by one rename.
    entries.coalesce(1).write.mode("append").parquet(ledger_path(table_path))


def load_new_files(spark: SparkSession, landed: DataFrame, table_path: str,
                   config: RiskConfig = DEFAULT_CONFIG) -> dict:
    """Load the landed files that are not committed yet; report the run's counts.

    A file of which more rows have landed since it was committed is loaded
    again as a whole, and its new batch takes the place of the earlier one.
    The list of files to load is stored, so that the planner knows how short
    it is and picks their rows without shuffling all landed ones.
    """
    committed = current_files(read_ledger(spark, table_path)).select(
        F.col("source_file").alias("committed_file"), "raw_rows")
    found = run_dir(spark, "new-files")
    landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("landed_rows")).join(
        committed, F.col("source_file").eqNullSafe(F.col("committed_file")), "left"
    ).where("raw_rows is null or landed_rows > raw_rows").select(F.col("source_file").alias("file")).write.parquet(found)
    files = spark.read.parquet(found)
    if files.isEmpty():
        return {"batch": None, "raw_rows": 0, "dropped_rows": 0, "final_rows": 0}
    new = landed.join(files, F.col("source_file").eqNullSafe(F.col("file")), "left_semi")
    batch = _new_batch_id()
    counts = write_batch(new, table_path, batch, config)
    commit_batch(new, table_path, batch)
    log.info("committed batch %s to %s: %s", batch, table_path, counts)
    return counts


def read_committed(spark: SparkSession, table_path: str) -> DataFrame:
    """The processed table as of its last commit: rows of committed batches only.

    Of a file that was loaded again, only the latest batch counts.
    """
    data = read_processed(spark, table_path, extra=BATCH_SCHEMA)
    files = current_files(read_ledger(spark, table_path)).select(
        F.col("load_batch").alias("batch"), F.col("source_file").alias("file"))
    same = (F.col("load_batch") == F.col("batch")) & F.col("source_file").eqNullSafe(F.col("file"))
    return data.join(files, same, "left_semi").select(*PROCESSED_COLUMNS)
