"""Toxic texts by class-conditional Kneser-Ney language models over bytes.

Two models, one of toxic and one of ordinary texts, predict each byte from the
four before it in its word. They share the backoff counts, so an expression that is rare
in both says nothing. A word's evidence is the difference of its two log
likelihoods; a document is judged by its most toxic words, in full and per
byte, and by the mean over its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.columns import quoted, with_computed
from txnrisk.llm.stored import stored
from txnrisk.llm.text_blocks import utf8_blocks

ORDER = 5
DISCOUNT = 0.75
#: Expressions in one lookup table at about most. If there are more, texts are read once for each table.
TABLE_GRAMS = 1 << 21
TOP_WORDS = 6
#: Labelled documents that the class counts of the language models come from at most.
CLASS_ROWS = 100_000
#: Further labelled documents that the calibration is fitted on at most.
CALIBRATION_ROWS = 20_000
FLUSH_GRAMS = 4_000_000

_BYTE = np.arange(256)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start in a block of texts; a word takes the white space before it along."""
    start = _SPACE[data]
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


def _byte_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the four before it in its word as one number; zeros stand before a word's start."""
    x = _LOWER[data]
    starts = _word_starts(data, offsets)
    place = np.arange(len(x)) - np.repeat(starts, np.diff(starts, append=len(x)))
    grams = x.copy()
    for k in range(1, ORDER):
        grams[k:] += np.where(place[k:] >= k, x[:-k], 0) << (8 * k)
    return grams


def _slots(grams: np.ndarray, size: int) -> np.ndarray:
    return (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _lookup_table(grams: np.ndarray, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte grams and their evidence, each in the first free slot from its hash on."""
    size = 2 << max(1, len(grams)).bit_length()
    keys, values = np.full(size, -1, np.int64), np.zeros(size, np.float32)
    slot, left = _slots(grams, size), np.arange(len(grams))
    while len(left):
        free = left[keys[slot[left]] < 0]
        keys[slot[free]] = grams[free]  # of several grams for one slot, the last one stays
        left = left[keys[slot[left]] != grams[left]]
        slot[left] = (slot[left] + 1) & (size - 1)
    values[slot] = evidence
    return keys, values


def _look_up(table: tuple[np.ndarray, np.ndarray], grams: np.ndarray) -> np.ndarray:
    """Evidence of byte grams; 0 for those not in the table, which both models leave to the shared backoff."""
    keys, values = table
    slot = _slots(grams, len(keys))
    found = keys[slot]
    evidence = np.where(found == grams, values[slot], np.float32(0))
    left = np.flatnonzero((found != grams) & (found >= 0))
    while len(left):
        slot[left] = (slot[left] + 1) & (len(keys) - 1)
        found = keys[slot[left]]
        hit = found == grams[left]
        evidence[left[hit]] = values[slot[left[hit]]]
        left = left[~hit & (found >= 0)]
    return evidence


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(toxic, text) to counts of byte grams by class; texts without a label add their grams with counts of zero."""
    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(inverse, np.concatenate([n for _, n in parts]), len(keys))

    def rows(parts: list) -> pa.RecordBatch:
        keys, counts = merged(parts)
        counts, kind = counts.astype(np.int64), keys & 3
        return pa.RecordBatch.from_arrays([pa.array(keys >> 2), pa.array(np.where(kind == 1, counts, 0)),
                                           pa.array(np.where(kind == 0, counts, 0))], ["gram", "toxic", "ordinary"])

    parts, held = [], 0
    for batch in batches:
        labels = np.asarray(batch.column(0).fill_null(2))
        for row, data, offsets in utf8_blocks(batch.column(1)):
            toxic = np.repeat(labels[row:row + len(offsets) - 1], np.diff(offsets))
            parts.append(np.unique(_byte_grams(data, offsets) * 4 + toxic, return_counts=True))
            held += len(parts[-1][0])
            if held > FLUSH_GRAMS:
                parts = [merged(parts)]
                held = len(parts[0][0])
                if held > FLUSH_GRAMS // 2:
                    yield rows(parts)
                    parts, held = [], 0
    if parts:
        yield rows(parts)


def _evidence(grams: DataFrame) -> DataFrame:
    """(gram, evidence): log ratio of a byte's probability after its context in toxic and in ordinary texts.

    All grams shape the shared backoff; those with a count in a class get evidence.
    """
    def of_context(column: str) -> Window:
        return Window.partitionBy(F.shiftright(column, 8))  # a context has 256 continuations at most

    # Shared backoff: in how many different places an expression continues a longer one.
    levels, longer = [], grams.select(F.col("gram").alias("g"))
    for order in range(ORDER - 1, 0, -1):
        longer = longer.groupBy(F.col("g").bitwiseAND(F.lit((1 << 8 * order) - 1)).alias("g")).agg(
            F.count(F.lit(1)).alias("n"))
        levels.append(longer)
    backoff = None
    for level in reversed(levels):
        w = of_context("g")
        level = level.withColumn("all", F.sum("n").over(w)).withColumn("kinds", F.count(F.lit(1)).over(w))
        if backoff is None:
            lower = F.lit(1 / 256)
        else:
            level = level.withColumn("tail", F.col("g").bitwiseAND(F.lit((1 << 8 * order) - 1))).join(backoff, "tail")
            lower = F.col("p")
        order = 1 if backoff is None else order + 1
        backoff = level.select(F.col("g").alias("tail"), (
            (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * lower) / F.col("all")).alias("p"))

    grams = grams.where("toxic + ordinary > 0")
    w = of_context("gram")
    shared = DISCOUNT * F.count(F.lit(1)).over(w) / F.sum(F.col("toxic") + F.col("ordinary")).over(w)
    def likelihood(count: str):
        left = F.greatest(F.col(count) - DISCOUNT, F.lit(0.0))
        seen = F.sum(left).over(w)
        return F.when(seen > 0, (1 - shared) * left / seen + shared * F.col("p")).otherwise(F.col("p"))

    tail = F.col("gram").bitwiseAND(F.lit((1 << 8 * (ORDER - 1)) - 1))
    return grams.withColumn("tail", tail).join(backoff, "tail").select(
        "gram", F.log(likelihood("toxic") / likelihood("ordinary")).alias("evidence"))


def _word_evidence(texts: pa.Array, table: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """For each text, the evidence of each of its words as far as the table knows it."""
    counts, words = np.zeros(len(texts) + 1, np.int64), [np.empty(0)]
    for row, data, offsets in utf8_blocks(texts):
        if len(data):
            start = _word_starts(data, offsets)
            words.append(np.add.reduceat(_look_up(table, _byte_grams(data, offsets)), start, dtype=np.float64))
            counts[row + 1:row + len(offsets)] = np.diff(np.searchsorted(start, offsets))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(np.concatenate(words)))


def _features(texts: pa.Array, evidence: pa.Array) -> np.ndarray:
    """For each text: evidence of its most toxic words, the same per byte, and the mean over all bytes."""
    out = np.zeros((len(texts), 2 * TOP_WORDS + 1))
    evidence, done = evidence.flatten().to_numpy(), 0
    for row, data, offsets in utf8_blocks(texts):
        if not len(data):
            continue
        start = _word_starts(data, offsets)
        words = evidence[done:done + len(start)]
        done += len(start)
        per_byte = words / (np.diff(start, append=len(data)) + 3)
        first = np.searchsorted(start, offsets)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            if a < b:
                n = min(b - a, TOP_WORDS)
                out[row + i, :n] = np.sort(np.partition(words[a:b], b - a - n)[-n:])[::-1]
                out[row + i, TOP_WORDS:TOP_WORDS + n] = np.sort(np.partition(per_byte[a:b], b - a - n)[-n:])[::-1]
                out[row + i, -1] = words[a:b].sum() / (offsets[i + 1] - offsets[i])
    return out


def _with_judged(docs: DataFrame, text: str, tables: list[Broadcast], result: str, kind: T.DataType,
                 judge: Callable[[np.ndarray], object]) -> DataFrame:
    """Add what ``judge`` makes of the features of each text.

    With several tables, each is read in a pass of its own that adds to the
    evidence of every word, so a task never holds more than one.
    """
    if len(tables) == 1:
        return with_computed(docs, text, result, kind,
                             lambda texts: judge(_features(texts, _word_evidence(texts, tables[0].value))))
    columns = [c for c in docs.columns if c != result]
    for i, table in enumerate(tables):
        docs = with_computed(docs, text, "_part", T.ArrayType(T.DoubleType()),
                             lambda texts, table=table: _word_evidence(texts, table.value))
        words = F.zip_with("_words", "_part", lambda x, y: x + y) if i else F.col("_part")
        docs = stored(docs.withColumn("_words", words).drop("_part"), "word-evidence")
    docs = docs.select(*quoted(*columns), F.struct(*quoted(text), "_words").alias("_both"))
    return with_computed(docs, "_both", result, kind, lambda both: judge(_features(*both.flatten()))).drop("_both")


@dataclass
class ToxicityModel:
    """Evidence of expressions, and a logistic calibration of the document features."""

    tables: list[Broadcast]
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = (features - self.center) / self.scale @ self.weights[1:] + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a regularised logistic regression by Newton steps; the first is the constant."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.full(x.shape[1], ridge * len(x))
    penalty[0] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Rows with a null label teach nothing. The shared backoff counts come from
    every text, labelled or not. The counts of the two classes come from at
    most ``CLASS_ROWS`` labelled documents and the calibration from at most
    ``CALIBRATION_ROWS`` others, both chosen by a hash of their ids, so that
    the labels can be sent to the texts and no text is moved. Without labels
    of both kinds every text gets the same low score.
    """
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic")) \
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)))

    def chosen(part: str, rows: int) -> DataFrame:
        return F.broadcast(labels.where(part).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
                           .select("doc_id", "toxic"))

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    grams = docs.join(chosen("part > 0", CLASS_ROWS), "doc_id", "left").select("toxic", "text").mapInArrow(
        _count_grams, "gram long, toxic long, ordinary long")
    grams = stored(grams.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "grams")

    evidence = stored(_evidence(grams).select("gram", F.col("evidence").cast("float").alias("evidence")), "evidence")
    n, tables = -(-evidence.count() // TABLE_GRAMS) or 1, []
    for i in range(n):
        part = evidence.where(F.pmod(F.xxhash64("gram"), F.lit(n)) == i).toArrow()
        tables.append(docs.sparkSession.sparkContext.broadcast(
            _lookup_table(part["gram"].to_numpy(), part["evidence"].to_numpy())))

    features = _with_judged(docs.join(chosen("part = 0", CALIBRATION_ROWS), "doc_id"), "text", tables, "features",
                            T.ArrayType(T.DoubleType()), list).select("toxic", "features").toArrow()
    y = features["toxic"].to_numpy().astype(float)
    if not 0 < y.sum() < len(y):
        size = 2 * TOP_WORDS + 1
        return ToxicityModel(tables, np.zeros(size), np.ones(size), np.array([-3.0] + [0.0] * size))
    x = np.array(features["features"].to_pylist())
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    return ToxicityModel(tables, center, scale, _logistic((x - center) / scale, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the probability that each text is toxic; a null text scores as an empty one."""
    return _with_judged(docs, text, model.tables, score, T.DoubleType(), model.probabilities)
