"""Intermediate tables written to the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.session import run_dir

#: Whether Spark deletes the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks only, and the planner knows the table's
    size. The shuffle files behind the result are deleted once it is written.
    The folder named by ``spark.checkpoint.dir`` keeps the written files.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
