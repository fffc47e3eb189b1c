"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one representative per group.

A vector is compared with its own cell and also sent to every other cell that
can hold a vector close enough to it, so no link is missed at a cell's border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components
from txnrisk.llm.stored import stored

LEAST_COSINE = 0.93
CELLS = 64
#: Vectors that the cell centres are fitted on at most; every vector is then assigned.
CENTRE_SAMPLE = 20_000
#: Vectors of a cell that one task compares with as many others.
BLOCK = 2048


def _unit(values: np.ndarray) -> np.ndarray | None:
    """The vector at length one in double precision; none if it is zero or holds a non-finite number."""
    x = np.asarray(values, np.float64)
    if not len(x) or not np.isfinite(x).all() or not x.any():
        return None
    x = x / np.abs(x).max()
    return x / np.sqrt(x @ x)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, units = [], []
        for label, values in zip(batch.column(1).to_pylist(), batch.column(2)):
            values = values.values if values.is_valid and label is not None else None
            unit = None if values is None or values.null_count else _unit(values.to_numpy(zero_copy_only=False))
            units.append(None if unit is None else unit.tobytes())
            keys.append(None if unit is None else hashlib.blake2b(
                repr(label).encode() + b" " + units[-1], digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(keys, pa.binary()), pa.array(units, pa.binary())],
            ["vec_id", "label", "key", "unit"])


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """Unit centres for unit vectors; fewer than ``cells`` if there are fewer vectors."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:cells]]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        length = np.linalg.norm(sums, axis=1)
        centres = np.where(length[:, None] > 1e-9, sums / np.maximum(length, 1e-9)[:, None], centres)
    return centres


def reachable_cells(x: np.ndarray, centres: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and which cells may hold a vector within the angle of ``least_cosine``.

    A vector in another cell lies beyond the plane halfway between the two
    centres, so it can be close enough only if that plane is.
    """
    cosine = x @ centres.T
    home = cosine.argmax(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-30))[home]
    margin = (cosine[np.arange(len(x)), home][:, None] - cosine) / between
    return home, margin <= np.sqrt(1 - least_cosine ** 2) + 1e-9


def _block_links(frame: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links between the asking and the answering vectors of a block pair.

    Returns for each vector how many vectors it links with (askers only) and
    the smallest node that it reaches inside the block.
    """
    ask, answer = frame[frame["asks"]], frame[~frame["asks"]]
    if not len(ask) or not len(answer):
        return pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
    x, y = (np.frombuffer(b"".join(f["unit"]), np.float64).reshape(len(f), -1) for f in (ask, answer))
    near = x @ y.T >= least_cosine
    a, b = ask["node"].to_numpy(), answer["node"].to_numpy()
    near &= a[:, None] != b
    links = near @ answer["weight"].to_numpy()
    roots = {n: n for n in [*a.tolist(), *b.tolist()]}
    root_a, root_b = a.copy(), b.copy()
    far = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(root_b, np.where(near, root_a[:, None], far).min(axis=0))
        new_a = np.minimum(root_a, np.where(near, new_b, far).min(axis=1))
        for nodes, new in ((a, new_a), (b, new_b)):  # a vector may both ask and answer
            for n, r in zip(nodes.tolist(), new.tolist()):
                roots[n] = min(roots[n], r)
        new_a, new_b = (np.array([roots[n] for n in nodes.tolist()]) for nodes in (a, b))
        if (new_a == root_a).all() and (new_b == root_b).all():
            break
        root_a, root_b = new_a, new_b
    return pd.DataFrame({"node": np.concatenate([a, b]), "links": np.concatenate([links, np.zeros(len(b), np.int64)]),
                         "root": np.concatenate([root_a, root_b])})


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links and groups of vectors with equal labels whose cosine reaches ``least_cosine``.

    Takes vec_id, embedding (array of numbers) and label. Returns one row per
    vector: vec_id, n_links (other vectors linked with it), component_id
    (smallest vec_id reachable over links) and kept (whether it is that one).
    Vectors that are null, zero, or hold null or non-finite numbers link with
    nothing, nor do those without a label.

    Equal vectors are merged and counted. Large cells are compared block by
    block, and a block returns one row per vector, never its pairs.
    """
    units = stored(vectors.select(F.col("vec_id").cast("long"), "label", "embedding").mapInArrow(
        _units, f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, key binary, unit binary"), "units")
    nodes = stored(units.where("key is not null and vec_id is not null").groupBy("key", "label", "unit").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight")), "nodes")

    centres = {}
    sample = nodes.orderBy(F.xxhash64("key")).limit(CENTRE_SAMPLE).select("unit").toPandas()["unit"]
    for size, same in sample.groupby(sample.str.len()):
        centres[size] = spherical_kmeans(np.frombuffer(b"".join(same), np.float64).reshape(len(same), -1), CELLS)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["unit"].str.len()):
                x = np.frombuffer(b"".join(part["unit"]), np.float64).reshape(len(part), -1)
                # Vectors of a length that the sample lacks share one cell.
                home, near = reachable_cells(x, centres[size], least_cosine) if size in centres else \
                    (np.zeros(len(x), int), np.ones((len(x), 1), bool))
                row, cell = np.nonzero(near)
                out = part.iloc[row].assign(cell=cell, home=cell == home[row], size=size)
                yield out[["node", "label", "size", "cell", "home", "weight", "unit"]]

    kind = nodes.schema["label"].dataType.simpleString()
    cells = stored(nodes.select("node", "label", "weight", "unit").mapInPandas(
        assign, f"node long, label {kind}, size int, cell int, home boolean, weight long, unit binary"), "cells")
    cell = ["label", "size", "cell"]
    blocks = stored(cells.groupBy(*cell).agg(
        F.ceil(F.count_if("home") / BLOCK).cast("int").alias("askers"),
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("answerers")).where("askers > 0"), "blocks")
    cells = cells.join(blocks, cell).withColumn("draw", F.xxhash64("node"))
    one, other = F.pmod("draw", "askers").cast("int"), F.pmod("draw", "answerers").cast("int")
    ask = cells.where("home").withColumn("i", one).withColumn("j", F.explode(F.expr("sequence(0, answerers - 1)")))
    answer = cells.withColumn("j", other).withColumn("i", F.explode(F.expr("sequence(0, askers - 1)")))
    columns = [*cell, "i", "j", "node", "weight", "unit"]
    pairs = ask.select(*columns, F.lit(True).alias("asks")).union(answer.select(*columns, F.lit(False).alias("asks")))
    found = stored(pairs.groupBy(*cell, "i", "j").applyInPandas(
        lambda frame: _block_links(frame, least_cosine), "node long, links long, root long"), "block-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(found.where("node != root"), "node", "root")
    by_key = nodes.select("key", "node", "weight").join(links, "node", "left").join(classes, "node", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return units.select("vec_id", "key").join(stored(by_key, "links-by-vector"), "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
