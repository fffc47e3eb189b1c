"""Near-duplicate documents by MinHash: exact similarity classes without comparing all pairs.

Texts are alike when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Candidates share one of 64 signature bands of
eight hash minima each, which a pair at the threshold does with probability
0.998 and more similar pairs nearly surely. Every link is confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components, joined_components
from txnrisk.llm.shingles import MinHasher, minima_bytes, pack_set, set_digest, shingle_hashes, unpack_set
from txnrisk.llm.stored import stored
from txnrisk.llm.text_blocks import utf8_blocks

BANDS = 64
ROWS = 8
THRESHOLD_PERCENT = 75
#: Bits of each hash minimum's byte that a sketch keeps, to compare signatures inside a join.
SKETCH_BITS = 3
#: Minima of 512 in which the sketches of a candidate may differ. A pair at the
#: threshold differs in 112 on average with a standard deviation of 9.4.
MOST_APART = 140
#: The first links that a document tries; pairs left out are tried later if their classes still differ.
FIRST_LINKS = 2


def _lists(data: np.ndarray, size: int) -> pa.Array:
    """Bytes as lists of ``size`` 64-bit numbers."""
    values = data.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, size), pa.int32()), pa.array(values))


def _sketches(bands: np.ndarray) -> np.ndarray:
    """For each signature, the lowest bits of all minima, then the second lowest, and so on."""
    bands = bands.reshape(-1, 1, BANDS * ROWS)
    return np.packbits(bands >> np.arange(SKETCH_BITS, dtype=np.uint8)[:, None] & 1, axis=2).reshape(-1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to the number of shingles, a digest of their set, and its signature as 64 bands."""
    hasher = MinHasher(BANDS * ROWS)
    for batch in batches:
        ids = batch.column(0)
        for row, data, offsets in utf8_blocks(batch.column(1)):
            hashes, begin = shingle_hashes(data, offsets)
            sizes, digests, bands = [], [], []
            for i, j in zip(begin[:-1], begin[1:]):
                distinct = np.unique(hashes[i:j])
                sizes.append(len(distinct))
                digests.append(set_digest(distinct) if len(distinct) else None)
                bands.append(minima_bytes(hasher.minima(distinct)))
            yield pa.RecordBatch.from_arrays([
                ids.slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                _lists(np.concatenate(bands), BANDS)], ["doc_id", "n_shingles", "set_key", "bands"])


def _with_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the sketch of each signature to (node, bands)."""
    for batch in batches:
        bands = batch.column(1).flatten().to_numpy().view(np.uint8)
        yield pa.RecordBatch.from_arrays([*batch.columns, _lists(_sketches(bands), SKETCH_BITS * ROWS)],
                                         ["node", "bands", "sketch"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by band, pairs of neighbouring ids that share the band."""
    last = None
    for batch in batches:
        key, node = (np.asarray(batch.column(i)) for i in (0, 1))
        if last is not None:
            key, node = np.append(last[0], key), np.append(last[1], node)
        if len(key):
            last = key[-1:], node[-1:]
        same = np.flatnonzero((key[1:] == key[:-1]) & (node[1:] != node[:-1]))
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(node[same], node[same + 1])),
                                          pa.array(np.minimum(node[same], node[same + 1]))], ["a", "b"])


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in utf8_blocks(batch.column(1)):
            hashes, begin = shingle_hashes(data, offsets)
            sets = [pack_set(hashes[i:j]) for i, j in zip(begin[:-1], begin[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array(sets, pa.binary())],
                                             ["node", "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets reach the threshold."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = unpack_set(x.as_py()), unpack_set(y.as_py())
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= THRESHOLD_PERCENT * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y") \
        .mapInArrow(_confirmed, "a long, b long")


def _apart(x: str, y: str) -> Column:
    """In how many of the 512 hash minima the sketches differ."""
    def differ(i: int) -> Column:
        return reduce(Column.bitwiseOR, (F.col(x)[i + k * ROWS].bitwiseXOR(F.col(y)[i + k * ROWS])
                                         for k in range(SKETCH_BITS)))

    return reduce(Column.__add__, (F.bit_count(differ(i)) for i in range(ROWS)))


def _between_classes(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Candidate pairs that share a band but not yet a class.

    Only bands that hold several classes matter, and there only pairs with a
    node outside the band's largest class, so that a large class costs rows
    in proportion to the nodes around it and not to its square. Signatures
    are joined to the rows of such bands only.
    """
    nodes = stored(sets.select("node").join(classes, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")), "classes")
    sizes = stored(nodes.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "class-sizes")
    rows = sets.select("node", "bands").join(nodes.join(sizes, "component"), "node").select(
        "node", "component", "size", F.posexplode("bands").alias("i", "band"))
    mixed = rows.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max_by("component", F.struct("size", "component")).alias("largest"),
    ).where("low != high").select("band", "largest")
    rows = rows.drop("size").join(stored(mixed, "mixed-bands"), "band")
    rows = stored(rows.join(sets, "node"), "mixed-rows")
    outside = rows.where("component != largest").select(
        "band", F.col("node").alias("x"), F.col("component").alias("x_class"), F.col("sketch").alias("x_sketch"), F.col("bands").alias("x_bands"))
    # A pair counts in the first band that it shares, so it comes out of the join once.
    first_band = F.expr("array_position(zip_with(bands, x_bands, (a, b) -> a = b), true) = i + 1")
    return outside.join(rows, "band").where(
        (F.col("component") != F.col("x_class"))
        & ((F.col("component") == F.col("largest")) | (F.col("node") < F.col("x")))
        & (_apart("sketch", "x_sketch") <= MOST_APART) & first_band
    ).select(F.greatest("node", "x").alias("a"), F.least("node", "x").alias("b"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of near-duplicates of every document.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: doc_id, n_shingles (size of its shingle
    set), component_id (smallest doc_id reachable over links) and kept
    (whether it is that document). Null and wordless texts link with nothing,
    and neither do rows without a doc_id, which are kept with a null
    component. Rows that repeat a doc_id count as one document.

    Equal sets are merged first. The rest are sorted by each signature band,
    and neighbours in that order are linked where their sets agree, which
    joins most of a group at a few links per document. Only pairs that share
    a band across the resulting classes are then compared as well, so no
    group is ever expanded into all of its pairs.
    """
    signed = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signed")
    reps = stored(signed.where("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "sets")

    # Nodes of a band are ordered by a part of their following band, which brings likely links together.
    order = ["band", "next", "node"]
    near = reps.select("node", "bands", F.posexplode("bands").alias("i", "band")).select(
        "band", F.expr(f"bands[(i + 1) % {BANDS}] & {2**24 - 1}").alias("next"), "node") \
        .repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("band", "node").mapInArrow(_neighbours, "a long, b long").distinct()
    near = stored(near, "neighbours")
    # Stored alone, the ids are small enough to be sent to the texts, unless there are very many.
    nodes = stored(near.select(F.col("a").alias("node")).union(near.select("b")).distinct(), "near-nodes")
    near_sets = stored(reps.select("node", "bands").join(nodes, "node").mapInArrow(
        _with_sketches, "node long, bands array<long>, sketch array<long>"), "near-sets")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    sets = stored(texts.join(nodes, "node", "left_semi").dropDuplicates(["node"])
                  .mapInArrow(_packed_sets, "node long, shingles binary"), "shingles")

    sketches = near_sets.select("node", "sketch")
    alike = near.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b") \
        .select("a", F.struct(_apart("x", "y").alias("apart"), "b").alias("to")).where(F.col("to.apart") <= MOST_APART)
    # A document has two neighbours in each band at most, so these lists are short.
    first = stored(alike.groupBy("a").agg(F.slice(F.sort_array(F.collect_list("to")), 1, FIRST_LINKS).alias("to"))
                   .select("a", F.explode("to.b").alias("b")), "first-links")
    links = stored(_confirm(first, sets), "confirmed")
    classes = stored(connected_components(links, "a", "b"), "first-classes")
    between = _between_classes(near_sets, classes).join(first, ["a", "b"], "left_anti")
    classes = joined_components(classes, stored(_confirm(between, sets), "confirmed"), "a", "b")

    by_set = stored(reps.select("set_key", "node").join(classes, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id")), "classes-by-set")
    return signed.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those whose class has a smaller doc_id; all columns stay."""
    dropped = near_duplicate_classes(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(stored(dropped, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)
