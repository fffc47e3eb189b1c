"""Short codes for vectors: product quantisation in whole numbers, with pivots that spare distance work.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry of a small codebook. Entries move in every round, but a few
pivots stay: each part's distances to them are computed once and kept with
the vector. By the triangle inequality, they and the distances from pivots to
entries bound every distance from below, so the likeliest entry is tried
first and most of the others need no exact distance at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.columns import quoted, with_computed
from txnrisk.llm.stored import stored

PARTS, ENTRIES, ROUNDS, PIVOTS = 8, 16, 6, 4
#: Components are counted in steps of 1/4096.
STEPS = 4096
#: Largest whole component, so that squared distances of 512 components fit 64 bits.
LARGEST = 1 << 26
#: Share of a distance that rounding in single precision may cost a bound.
ROUNDING = 1e-6
FLOATS = T.ArrayType(T.FloatType())


@dataclass(frozen=True)
class Codebooks:
    """Entries of each part, and each part's fixed pivots, as whole numbers."""

    entries: list[np.ndarray]
    pivots: list[np.ndarray]

    @property
    def cuts(self) -> np.ndarray:
        """Where each part of a vector starts, and where the last one ends."""
        return np.cumsum([0, *(e.shape[1] for e in self.entries)])


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((x - p) ** 2).sum(axis=1) for p in points], axis=1).astype(np.float64))


def spread_points(points: np.ndarray, n: int) -> np.ndarray:
    """The first point and those that each lie farthest from the ones chosen before."""
    chosen = [0]
    nearest = _distances(points, points[:1])[:, 0]
    while len(chosen) < min(n, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def nearest_entries(x: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of each row (ties: the first), its squared distance, and how many distances were computed.

    ``to_pivots`` holds each row's distances to the pivots. Entries are tried
    in the order of their lower bounds, until no bound is within the best
    distance found.
    """
    n, tried = len(x), 0
    of_entries = _distances(entries, pivots)
    least = np.zeros((n, len(entries)))
    for k in range(len(pivots)):
        a, b = to_pivots[:, k, None].astype(np.float64), of_entries[None, :, k]
        np.maximum(least, np.abs(a - b) - ROUNDING * (a + b), out=least)
    order = np.argsort(least, axis=1, kind="stable")
    best, choice = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
    rows = np.arange(n)
    for k in range(len(entries)):
        entry = order[rows, k]
        open_ = least[rows, entry] <= np.sqrt(best[rows].astype(np.float64))
        rows, entry = rows[open_], entry[open_]
        if not len(rows):
            break
        tried += len(rows)
        distance = ((x[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < choice[rows]))
        best[rows[better]], choice[rows[better]] = distance[better], entry[better]
    return choice, best, tried


def _rows(column: pa.Array, n: int) -> np.ndarray:
    """A list column of equally long lists as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(n, len(values) // n if n else 0)


def _assign(batch: pa.RecordBatch, books: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its whole numbers, nearest entries and squared distances."""
    n, cuts, at = batch.num_rows, books.cuts, 0
    x = _rows(batch.column("steps"), n).astype(np.int64)
    to_pivots = _rows(batch.column("to_pivots"), n)
    for j, (entries, pivots) in enumerate(zip(books.entries, books.pivots)):
        part = x[:, cuts[j]:cuts[j + 1]]
        choice, error, _ = nearest_entries(part, to_pivots[:, at:at + len(pivots)], entries, pivots)
        at += len(pivots)
        yield part, choice, error


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the rounded-down means of the parts assigned to them."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for j, (part, choice, _) in enumerate(_assign(batch, books)):
                used, members = np.unique(choice, return_counts=True)
                total = np.zeros((len(books.entries[j]), part.shape[1]), np.int64)
                np.add.at(total, choice, part)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(used), j), pa.int32()), pa.array(used, pa.int32()),
                    pa.array(members, pa.int64()), pa.array(total[used].tolist(), pa.list_(pa.int64())),
                ], ["part", "entry", "members", "total"])

    partial = rows.select("steps", "to_pivots").mapInArrow(sums, "part int, entry int, members long, total array<long>")
    # One row for each component of the codebooks reaches the driver.
    means = partial.select("part", "entry", "members", F.posexplode("total").alias("position", "value")).groupBy(
        "part", "entry", "position").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"),
                                         F.sum("members").alias("members")).collect()
    entries = [e.copy() for e in books.entries]
    for r in means:
        entries[r["part"]][r["entry"], r["position"]] = int(r["total"]) // r["members"]
    return Codebooks(entries, books.pivots)


def _usable(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (
        F.abs(x.cast("double")) < float("inf")))


def encode_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                   entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Add ``codes`` (entry numbers of the parts, a byte each) and ``error`` (squared distance) to vectors.

    Vectors that are null or hold null or non-finite components are left out,
    and so are those whose length differs from that of the vector with the
    smallest key. Components are rounded down to steps of 1/4096 and held
    within 16,384 either way; all further arithmetic is exact. Codebooks start
    from the vectors with the smallest keys (ties: the smaller vector), and
    there are fewer entries if there are fewer vectors. Entries that no part
    chooses stay as they are. Returns no rows and empty codebooks if no
    vector is left. Columns named ``codes`` or ``error`` are replaced.
    """
    rest = [c for c in vectors.columns if c not in ("codes", "error", vector)]
    steps = F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * STEPS, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    kept = vectors.where(_usable(vector)).select(
        F.struct(*quoted(*rest)).alias("rest"), F.col(quoted(key)[0]).alias("key"), steps.alias("steps"))
    first = kept.orderBy("key", "steps").select(F.size("steps")).first()
    length = first[0] if first else 0
    kept = kept.where(F.size("steps") == length)
    start = kept.orderBy("key", "steps").select("steps").limit(entries).collect()
    start = np.array([r[0] for r in start], np.int64).reshape(len(start), length)
    first_entries = [start[:, i * length // parts:(i + 1) * length // parts] for i in range(parts)]
    if not len(start):
        none = kept.select("rest.*", F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("long").alias("error"))
        return none, Codebooks(first_entries, first_entries)
    books = Codebooks(first_entries, [spread_points(e, PIVOTS) for e in first_entries])

    def to_pivots(steps: pa.Array) -> pa.Array:
        x, cuts = _rows(steps, len(steps)).astype(np.int64), books.cuts
        found = np.concatenate([_distances(x[:, cuts[j]:cuts[j + 1]], p) for j, p in enumerate(books.pivots)], axis=1)
        offsets = np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(offsets, found.astype(np.float32).ravel())

    rows = stored(with_computed(kept.drop("key"), "steps", "to_pivots", FLOATS, to_pivots), "vector-parts")
    for _ in range(rounds):
        books = _moved(rows, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_assign(batch, books))
            codes = np.stack([choice for _, choice, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(error for _, _, error in found), pa.int64())], ["rest", "codes", "error"])

    schema = T.StructType([rows.schema["rest"], T.StructField("codes", T.BinaryType()),
                           T.StructField("error", T.LongType())])
    return rows.mapInArrow(encode, schema).select("rest.*", "codes", "error"), books
