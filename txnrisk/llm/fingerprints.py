"""Document fingerprints by MinHash, how they compare after an edit and with the next document, and classes of alike texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.near_duplicates import near_duplicate_classes
from txnrisk.llm.shingles import MinHasher, minima_bytes, shingle_hashes
from txnrisk.llm.stored import stored
from txnrisk.llm.text_blocks import utf8_blocks

FUNCTIONS = 128
#: Share of the hash minima of two unlike texts that agree in the byte a fingerprint keeps.
CHANCE = 1 / 256


def fingerprints(texts: pa.Array, hasher: MinHasher) -> np.ndarray:
    """One row of bytes for each text: a mixed byte of each hash minimum over its five-word shingles."""
    rows = [np.empty((0, FUNCTIONS), np.uint8)]
    for _, data, offsets in utf8_blocks(texts):
        hashes, begin = shingle_hashes(data, offsets)
        rows.append(np.array([minima_bytes(hasher.minima(hashes[i:j])) for i, j in zip(begin[:-1], begin[1:])]))
    return np.concatenate(rows)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingle sets behind fingerprints, row by row."""
    return np.clip(((a == b).mean(axis=1) - CHANCE) / (1 - CHANCE), 0, 1)


def with_last_quarter_replaced(text: str, other: str) -> str:
    """The text with its last quarter of characters replaced by as many from the start of another."""
    n = len(text) // 4
    return text[:len(text) - n] + other[:n]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (part, own, doc_id, text) in order; each own row is compared with the row after it."""
    hasher, last = MinHasher(FUNCTIONS), None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if last is not None:
            rows = pa.concat_tables([last, rows])
        last = rows.slice(len(rows) - 1)
        texts = ["" if t is None else t for t in rows["text"].to_pylist()]
        own = np.flatnonzero(rows["own"].to_numpy(zero_copy_only=False)[:-1])
        edited = [with_last_quarter_replaced(texts[i], texts[i + 1]) for i in own]
        prints = fingerprints(pa.array(texts, pa.large_string()), hasher)
        changed = fingerprints(pa.array(edited, pa.large_string()), hasher)
        yield pa.RecordBatch.from_arrays([
            rows["doc_id"].combine_chunks().take(pa.array(own)),
            pa.array([len(texts[i]) for i in own], pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest() for t in edited], pa.binary()),
            pa.array([prints[i].tobytes() for i in own], pa.binary()), pa.array([x.tobytes() for x in changed], pa.binary()),
            pa.array(likeness(prints[own], changed)), pa.array(likeness(prints[own], prints[own + 1])),
        ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its last quarter taken from the next document.

    Takes ``doc_id`` and ``text``. The next document is the one with the next
    larger doc_id, and the first one for the last; rows without a doc_id stand
    before all others. Null texts count as empty. Texts without words share
    one fingerprint. A lone document is its own next one.

    Documents are dealt out by ranges of doc_id, and the first document of
    each range goes to the range before it as well, so every task sees the
    successor of each of its documents and texts are shuffled once.

    ``class_id`` is the smallest doc_id among the texts that are alike
    wherever they stand: candidates share a band of a longer signature, and
    the Jaccard similarity of their full shingle sets is confirmed. It is
    null for rows without a doc_id.
    """
    # The comparison is stored first, so that its shuffled texts are gone before the search for alike ones.
    compared = stored(_compared_with_next(docs), "fingerprints")
    classes = near_duplicate_classes(docs.where("doc_id is not null")).groupBy("doc_id").agg(
        F.min("component_id").alias("class_id"))
    in_hex = [F.lower(F.hex(c)).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    return compared.join(classes, "doc_id", "left").select(
        "doc_id", "n_chars", *in_hex, "near_edited", "near_next", "class_id")


def _compared_with_next(docs: DataFrame) -> DataFrame:
    """Each document's row of ``_compare``."""
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id"), F.lit(-2**63))
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), key.alias("key"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda c: c < F.col("key"))) if cuts else F.lit(0)
    docs = docs.withColumn("part", part)
    firsts = sorted(tuple(r) for r in docs.groupBy("part").agg(F.min("key")).collect())  # one row for each range
    before = {key: firsts[i - 1][0] for i, (_, key) in enumerate(firsts)}
    if before:
        previous = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("key")]
        docs = docs.withColumn("to", F.explode(F.expr("array(false, true)"))).withColumn(
            "part", F.when(F.col("to"), previous).otherwise(F.col("part"))).where("part is not null")
    else:
        docs = docs.withColumn("to", F.lit(False))
    order = ["part", "to", "key", "text"]
    return docs.repartition("part").sortWithinPartitions(*order).select(
        (~F.col("to")).alias("own"), "doc_id", "text").mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
                  "near_edited double, near_next double")
