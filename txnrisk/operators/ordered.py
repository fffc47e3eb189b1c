"""Per-user ordered work that stays balanced when one user is very hot.

A window partitioned by user puts all of a user's rows in one task. Card
holders make a few dozen rows each, but a fleet card can make a large share
of all rows. Users with more than ``hot_rows`` rows and more than twice a
task's fair share are found first with one aggregate; there can be at most
``rows / hot_rows`` of them, and at most half as many as shuffle
partitions, so the list is small by construction and is broadcast. Their rows are split into time
buckets: the window runs per (user, bucket), and each bucket's first row
takes the previous time from the last row of the user's previous non-empty
bucket, found from a per-bucket summary of the hot rows only. When no user
is hot the plan is the plain per-user window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hot_keys(df: DataFrame, key: str, hot_rows: int, tasks: int | None = None) -> list:
    """Keys too big for one task: more than ``hot_rows`` rows and more than
    twice a task's fair share (rows / shuffle partitions).

    By construction there are at most ``count(df) / hot_rows`` of them and
    at most half as many as shuffle partitions, so the list is small.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).persist()
    try:
        total = counts.agg(F.sum("__n")).first()[0] or 0
        if tasks is None:
            tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        threshold = max(hot_rows, 2 * total // max(tasks, 1))
        return [r[0] for r in counts.filter(F.col("__n") > F.lit(threshold)).select(key).collect()]
    finally:
        counts.unpersist()


def with_previous_time(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_breakers: Sequence[str | Column],
    out: str,
    hot_rows: int,
    bucket_seconds: int = 60,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``out``: the ``time_col`` of the previous row of the same key.

    Rows are ordered by ``time_col`` then ``tie_breakers``; the first row of
    each key gets null. Rows sharing a time have a gap of zero, so the gap
    does not depend on how ties are broken.
    """
    order = [F.col(time_col), *tie_breakers]
    hot = hot_keys(df, key, hot_rows, tasks)
    if not hot:
        return df.withColumn(out, F.lag(time_col).over(Window.partitionBy(key).orderBy(*order)))

    key_type = df.schema[key].dataType
    hot_df = df.sparkSession.createDataFrame([(k,) for k in hot], T.StructType([T.StructField(key, key_type)]))
    x = df.join(F.broadcast(hot_df.withColumn("__hot", F.lit(True))), key, "left").withColumn(
        "__bucket",
        F.when(F.col("__hot"), F.floor(F.unix_seconds(F.col(time_col)) / F.lit(bucket_seconds))),
    )
    x = x.withColumn("__prev", F.lag(time_col).over(Window.partitionBy(key, "__bucket").orderBy(*order)))
    last = (
        x.filter(F.col("__bucket").isNotNull())
        .groupBy(key, "__bucket")
        .agg(F.max(time_col).alias("__last"))
    )
    bridge = last.withColumn(
        "__bridge", F.lag("__last").over(Window.partitionBy(key).orderBy("__bucket"))
    ).select(key, "__bucket", "__bridge")
    joined = x.join(bridge, [key, "__bucket"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__prev"), F.col("__bridge"))).drop(
        "__hot", "__bucket", "__prev", "__bridge"
    )


def with_recent_previous(df: DataFrame, key: str, time_col: str, tie_breakers: Sequence[str], value: Column,
                         seconds: int, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the same key's previous row, if that lies at most ``seconds`` earlier.

    Time is cut into blocks six times that long, and windows run per key and
    block, so a key's rows are spread over tasks however many it has. Rows at
    a block's end are copied into the next one, as its first rows may follow
    them. Rows go by ``time_col``, then by ``tie_breakers``, nulls first.
    """
    length = 6 * seconds
    at = F.unix_seconds(F.col(time_col))
    copies = F.when(F.pmod(at, F.lit(length)) >= length - seconds, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = df.withColumn("__copy", F.explode(copies)).withColumn("__block", F.floor(at / length) + F.col("__copy"))
    w = Window.partitionBy(key, "__block").orderBy(time_col, *[F.col(c).asc_nulls_first() for c in tie_breakers])
    previous = F.lag(F.struct(F.col(time_col).alias("time"), value.alias("value"))).over(w)
    rows = rows.withColumn("__previous", previous).where("__copy = 0")
    recent = F.unix_micros(F.col(time_col)) - F.unix_micros("__previous.time") <= seconds * 1_000_000
    return rows.withColumn(out, F.when(recent, F.col("__previous.value"))).drop("__copy", "__block", "__previous")


def with_recent_count(
    df: DataFrame,
    key: str,
    time_col: str,
    seconds: int,
    out: str,
    hot_rows: int,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``out``: rows of the same key whose time lies in [t - seconds, t].

    Ordinary keys use a range window per key. Hot keys (more than
    ``hot_rows`` rows; few by construction) are cut into blocks of
    ``seconds``; each hot row is counted in its own block and copied once
    into the next block as context, so every window of ``seconds`` lies
    inside one (key, block) partition and no task holds a whole hot key.
    """
    secs = F.unix_seconds(F.col(time_col))
    hot = hot_keys(df, key, hot_rows, tasks)
    if not hot:
        w = Window.partitionBy(key).orderBy(secs).rangeBetween(-seconds, 0)
        return df.withColumn(out, F.count(F.lit(1)).over(w))

    key_type = df.schema[key].dataType
    hot_df = df.sparkSession.createDataFrame([(k,) for k in hot], T.StructType([T.StructField(key, key_type)]))
    x = df.join(F.broadcast(hot_df.withColumn("__hot", F.lit(True))), key, "left").withColumn(
        "__secs", secs)
    block = F.floor(F.col("__secs") / F.lit(seconds))
    own = x.withColumn("__block", F.when(F.col("__hot"), block)).withColumn("__own", F.lit(True))
    # Context copies of hot rows, one block later; counted, never returned.
    context = (
        x.filter(F.col("__hot"))
        .withColumn("__block", block + 1)
        .withColumn("__own", F.lit(False))
    )
    both = own.unionByName(context)
    w = Window.partitionBy(key, "__block").orderBy("__secs").rangeBetween(-seconds, 0)
    counted = both.withColumn(out, F.count(F.lit(1)).over(w))
    return counted.filter(F.col("__own")).drop("__hot", "__secs", "__block", "__own")
