"""Sharding along a Hilbert curve, so that filters on several columns can skip whole shards."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.columns import text_or_empty
from txnrisk.llm.stored import stored

BITS = 5
DIMENSIONS = ("lang", "source", "size")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of grid cells, one row of coordinates below 2**bits each.

    Goes from the coarsest grid to the finest. At each level the Gray code of
    the half-spaces gives the next digits, and the coordinates are mirrored
    and exchanged as the curve turns inside that part.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(n):
            upper = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | (x[i] >> level & 1)
    return index


def _as_number(column: str, kind: str) -> Column:
    """A number in the order of the column's values; for text, of its first six bytes."""
    if kind != "string":
        return F.coalesce(F.col(column).cast("double"), F.lit(float("-inf")))
    start = F.rpad(F.substring(F.hex(F.coalesce(column, F.lit("")).cast("binary")), 1, 12), 12, "0")
    return F.conv(start, 16, 10).cast("double")


def shard_documents(docs: DataFrame, shards: int = 40, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Deal documents into shards with row counts at most one apart.

    Takes ``doc_id``, ``text`` and the metadata columns in ``dimensions``
    (``size``, the bytes of the text plus 16, is made here). Returns doc_id,
    size, text_crc32, shard and slot, the gapless position inside the shard.

    Each dimension is cut at its quantiles into 32 steps, and documents are
    ordered by the Hilbert index of their steps. Equal texts take the
    smallest metadata among them and so follow each other; they end up in
    different shards only where a cut between shards falls inside the group.
    """
    text = text_or_empty("text").cast("binary")
    rows = docs.select(
        "doc_id", *[c for c in dimensions if c != "size"], (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    rows = stored(rows, "documents-to-shard")
    kinds = dict(rows.dtypes)
    groups = rows.groupBy("text_hash", "text_crc32").agg(*[F.min(c).alias(c) for c in dimensions])
    groups = stored(groups.select("text_hash", "text_crc32", *[_as_number(c, kinds[c]).alias(c) for c in dimensions]),
                    "text-groups")
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = groups.agg(*[F.percentile_approx(c, steps).alias(c) for c in dimensions]).first()

    @F.pandas_udf("long")
    def curve(*values: pd.Series) -> pd.Series:
        cells = [np.searchsorted(cuts[c], v.to_numpy(), side="left") for c, v in zip(dimensions, values)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), BITS))

    placed = stored(groups.select("text_hash", "text_crc32", curve(*dimensions).alias("place")), "places")
    order = ["place", "text_hash", "text_crc32", "doc_id"]
    ordered = rows.select("doc_id", "size", "text_crc32", "text_hash").join(placed, ["text_hash", "text_crc32"]) \
        .repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("doc_id", "size", "text_crc32", F.monotonically_increasing_id().alias("at"))
    # The id holds the partition in its upper bits and the row's place in the lower 33.
    ordered = stored(ordered, "ordered-documents").withColumn("part", F.shiftright("at", 33))
    starts, total = [], 0
    for part, n in sorted(tuple(r) for r in ordered.groupBy("part").count().collect()):  # one row for each task
        starts.append((part, total))
        total += n
    starts = docs.sparkSession.createDataFrame(starts, "part long, start long")
    rank = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    shard = F.expr(f"cast(rank * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ordered.join(F.broadcast(starts), "part").withColumn("rank", rank).withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - first).alias("slot"))
