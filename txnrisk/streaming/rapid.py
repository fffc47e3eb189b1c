"""Rapid-succession detection on a stream, exact however late a row lands.

A row is rapid if its card's previous row lies less than ten minutes before
it, so only rows that close can matter. Every micro-batch is first added to a
stored history, by card and day. Then each new row looks up its neighbours
there, and alerts are logged for new rows and for earlier rows that a new one
has moved closer to. The history has no time limit and survives restarts.

A further row can only bring a card's rows closer together: an alert never
goes away, and its gap only shrinks. The current alerts are therefore the
smallest gap logged for each row, and logging one twice does no harm.
"""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions.derive import is_rapid, minutes_between
from txnrisk.operators.ordered import with_recent_previous
from txnrisk.operators.rules import GAP_TIE_BREAKERS
from txnrisk.schema import PROCESSED_SCHEMA
from txnrisk.sources.partitioned import PartitionedTable, read_or_empty

ROW_COLUMNS = ("user_id", "timestamp", *GAP_TIE_BREAKERS)
#: A row is known by the micro-batch it came in and its number there.
IDENTITY = ("batch", "row_number")
HISTORY_SCHEMA = T.StructType([
    *(PROCESSED_SCHEMA[c] for c in ROW_COLUMNS), *(T.StructField(c, T.LongType()) for c in IDENTITY),
    T.StructField("day", T.DateType()), T.StructField("load", T.LongType())])


def history_table(path: str) -> PartitionedTable:
    """The rows seen so far, by day and by the micro-batch that brought them."""
    return PartitionedTable(os.path.join(path, "history"), HISTORY_SCHEMA, ("day", "load"))


def _neighbours(history: DataFrame, new: DataFrame, seconds: int) -> DataFrame:
    """Earlier rows of the same cards in the same stretch of ``seconds`` as a new row, or in one beside it."""
    stretch = F.floor(F.unix_seconds("timestamp") / seconds)
    around = new.select("user_id", F.explode(F.sequence(stretch - 1, stretch + 1)).alias("stretch")).distinct()
    return history.withColumn("stretch", stretch).join(around, ["user_id", "stretch"], "left_semi").drop("stretch")


def take_in(rows: DataFrame, batch: int, path: str, config: RiskConfig = DEFAULT_CONFIG) -> None:
    """Add a micro-batch to the history under ``path`` and log the alerts that it brings or changes.

    A batch that was stored before its run stopped is not stored again.
    """
    spark, table = rows.sparkSession, history_table(path)
    if not any(load == batch for _, load in table.partitions(spark)):
        table.replace(rows.select(*ROW_COLUMNS).withColumn("batch", F.lit(batch).cast("long")).withColumn(
            "row_number", F.monotonically_increasing_id()).withColumn("day", F.to_date("timestamp")).withColumn(
            "load", F.col("batch")))
    days = {day for day, load in table.partitions(spark) if load == batch}
    if not days:
        return
    days |= {day + timedelta(days=n) for day in days for n in (-1, 1)}
    stored = table.read(spark).where(F.col("day").isin(sorted(days)))
    new, seconds = stored.where(F.col("batch") == batch), round(config.rapid_minutes * 60)
    both = new.unionByName(_neighbours(stored.where(F.col("batch") < batch), new, seconds))
    both = with_recent_previous(both, "user_id", "timestamp", (*GAP_TIE_BREAKERS, *IDENTITY),
                                F.struct("timestamp", "batch"), seconds, "previous")
    gaps = both.where((F.col("batch") == batch) | (F.col("previous.batch") == batch)).withColumn(
        "mins_since_last_txn", minutes_between("previous.timestamp", "timestamp"))
    gaps.where(is_rapid("mins_since_last_txn", config.rapid_minutes)).select(
        *IDENTITY, "mins_since_last_txn", "transaction_id", "user_id", "timestamp", "amount", "country", "merchant",
    ).write.mode("append").parquet(os.path.join(path, "alerts"))


def detect(tx_stream: DataFrame, path: str, checkpoint: str, config: RiskConfig = DEFAULT_CONFIG,
           available_now: bool = True) -> StreamingQuery:
    """Keep history and alerts under ``path`` up to date with a cleaned stream; both belong to one checkpoint."""
    writer = tx_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda rows, batch: take_in(rows, batch, path, config))
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def compact_history(spark: SparkSession, path: str, most_loads: int = 50) -> None:
    """Merge the loads of each day that has more than ``most_loads``, between two runs of the stream.

    The last load stays apart, as its micro-batch may have to be repeated.
    """
    table, loads = history_table(path), defaultdict(list)
    for day, load in table.partitions(spark):
        loads[day].append(load)
    last = max((max(found) for found in loads.values()), default=0)
    old = {day: [n for n in found if n < last] for day, found in loads.items()}
    merged = [(day, n) for day, found in old.items() if len(found) > most_loads for n in found]
    if merged:
        days = sorted({day for day, _ in merged})
        rows = table.read(spark).where(F.col("day").isin(days) & (F.col("load") < last))
        table.replace(rows.withColumn("load", F.lit(-1).cast("long")).repartition("day"),
                      emptied=[p for p in merged if p[1] != -1])


def current_rapid_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Each rapid row with its current gap, in the batch rule's columns."""
    rest = ("transaction_id", "user_id", "timestamp", "amount", "country", "merchant")
    schema = T.StructType([HISTORY_SCHEMA[c] for c in IDENTITY] + [T.StructField("mins_since_last_txn", T.DoubleType())] + [
        HISTORY_SCHEMA[c] for c in rest])
    alerts = read_or_empty(spark, os.path.join(path, "alerts"), schema)
    closest = alerts.groupBy(*IDENTITY).agg(F.min(F.struct("mins_since_last_txn", *rest)).alias("row"))
    return closest.select(*[f"row.{c}" for c in rest], "row.mins_since_last_txn").withColumns({
        "is_rapid_succession": F.lit(True), "fraud_reason": F.lit("RAPID_SUCCESSION"), "is_fraud": F.lit(1)})
