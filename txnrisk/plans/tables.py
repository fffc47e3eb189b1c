"""Loading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators.clean import process
from txnrisk.session import run_dir
from txnrisk.sources.raw import read_raw_table


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, table_path(data_dir, "raw_txn"))


def landed_files(landed: DataFrame) -> DataFrame:
    """Each landed file with its rows and the time its last line landed.

    The list is stored, so that the planner knows how short it is and joins it
    to the landed rows without shuffling these.
    """
    spark, path = landed.sparkSession, run_dir(landed.sparkSession, "landed-files")
    landed.groupBy("source_file").agg(F.max("landed_at").alias("file_landed_at"), F.count(F.lit(1)).alias("rows")) \
        .write.parquet(path)
    return spark.read.parquet(path)


def cleaned_transactions(spark: SparkSession, data_dir: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The processed rows of the landed transactions, computed in one narrow pass."""
    return process(raw_transactions(spark, data_dir), config)


def cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "cardholders")).select("user_id", "home_country", "updated_at")


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "merchant_directory")).select("merchant", "merchant_category")
