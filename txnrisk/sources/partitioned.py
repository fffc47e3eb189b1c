"""Parquet tables whose partitions are replaced one by one, each at a single moment.

Every change writes the new partitions into a folder of its own and then adds
one small file to the table's record of current partitions. Readers go by that
record, so they see a partition before or after a change and never a mixture,
a run that stops midway changes nothing, and files of other partitions are not
touched. Replaced files stay until someone removes them.

One writer at a time should change a given table.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def in_partitions(keys: Iterable[str], partitions: Iterable[tuple]) -> Column:
    """Whether a row's partition keys are among the given ones; files of others are not read."""
    return F.to_json(F.array(*[F.col(k).cast("string") for k in keys])).isin(
        ["[" + ",".join("null" if v is None else f'"{v}"' for v in p) + "]" for p in partitions])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored rows, or none if nothing has been written to ``path`` yet; any other failure stays one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class PartitionedTable:
    """A folder, the columns of its rows, and those that partition it (numbers, dates or plain words)."""

    path: str
    schema: T.StructType
    keys: tuple[str, ...]

    @property
    def _record_schema(self) -> T.StructType:
        return T.StructType([T.StructField("version", T.StringType()), *(self.schema[k] for k in self.keys)])

    @property
    def _record_path(self) -> str:
        return os.path.join(self.path, "_current")

    def partitions(self, spark: SparkSession) -> dict[tuple, str]:
        """The current version of each partition; one entry for each reaches the driver."""
        latest = read_or_empty(spark, self._record_path, self._record_schema).groupBy(*self.keys).agg(F.max("version").alias("version")).collect()
        return {tuple(row[:-1]): row["version"] for row in latest}

    def read(self, spark: SparkSession) -> DataFrame:
        """All current rows; none before the first change."""
        current = self.partitions(spark)
        if not current:
            return spark.createDataFrame([], self.schema)
        folders = [os.path.join(self.path, f"version={v}") for v in sorted(set(current.values()))]
        rows = spark.read.schema(T.StructType([*self.schema, T.StructField("version", T.StringType())])).option(
            "basePath", self.path).parquet(*folders)
        return rows.where(in_partitions((*self.keys, "version"), [(*k, v) for k, v in current.items()])).select(
            *self.schema.names)

    def replace(self, rows: DataFrame, emptied: Iterable[tuple] = ()) -> None:
        """Put ``rows`` in the place of the partitions that they belong to; ``emptied`` ones lose their rows as well."""
        spark = rows.sparkSession
        version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        folder = os.path.join(self.path, f"version={version}")
        rows.select(*self.schema.names).write.partitionBy(*self.keys).parquet(folder)
        written = spark.read.schema(self.schema).parquet(folder).select(*self.keys).distinct().collect()
        changed = sorted({tuple(r) for r in written} | {tuple(p) for p in emptied}, key=str)
        if changed:  # written by a single task, so all partitions change at the moment when it commits
            spark.createDataFrame([(version, *p) for p in changed], self._record_schema).coalesce(1).write.mode(
                "append").parquet(self._record_path)

    def merge(self, incoming: DataFrame, combine: Callable[[DataFrame], DataFrame], key: str | None = None) -> None:
        """Combine ``incoming`` rows with stored ones, rewriting only the partitions that this can change.

        ``combine`` gets the new rows and those stored in these partitions: the
        ones that ``incoming`` falls into and, with ``key``, all that hold a row
        of the same key. ``incoming`` is read up to three times.
        """
        stored = self.read(incoming.sparkSession)
        changed = incoming.select(*self.keys)
        if key:
            changed = changed.union(stored.join(incoming.select(key).distinct(), key, "left_semi").select(*self.keys))
        changed = [tuple(row) for row in changed.distinct().collect()]  # one entry for each partition
        rows = stored.where(in_partitions(self.keys, changed)).unionByName(incoming.select(*self.schema.names))
        self.replace(combine(rows), emptied=changed)
