"""Language of whole texts by a bidirectional gated recurrent network over their bytes.

The network is small and trained here, in numpy, by backpropagation through
time. It labels every byte from what stands before and after it, and a text's
language is the one with the highest mean probability over its letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.columns import with_computed
from txnrisk.llm.text_blocks import utf8_blocks

UNITS = 8
#: Labelled documents of each language that training reads at most. Up to 1,000, Spark
#: cuts each task's rows to this number before it groups them by language.
SAMPLE_PER_LANGUAGE = 1000
#: Characters of each sampled document, from a place that its hash picks.
SAMPLE_CHARS = 400
#: Bytes of text that a window labels, and bytes around them that it reads as well.
WINDOW, AROUND = 240, 16
UNKNOWN = "und"

_BYTE = np.arange(256)
_LETTER = (_BYTE >= 128) | ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the first axis, in place."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


@dataclass
class Direction:
    """A gated recurrent layer: input weights by byte, and recurrent weights, for update, reset and candidate."""

    byte: np.ndarray
    state: np.ndarray

    def run(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step of (steps, windows) bytes; ``keep`` collects what training needs."""
        h, out = np.zeros((steps.shape[1], UNITS), np.float32), np.empty((*steps.shape, UNITS), np.float32)
        for t, x in enumerate(steps):
            given, past = np.take(self.byte, x, axis=1, mode="clip"), h @ self.state
            given[:2] += past[:2]
            z, r = _sigmoid(given[:2])
            new = r * past[2]
            new += given[2]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((x, h, z, r, new, past[2]))
            h = np.subtract(h, new, out=out[t])
            h *= z
            h += new
        return out

    def gradients(self, kept: list, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of the byte and the recurrent weights, backwards through time."""
        d_byte, d_state, dh = np.zeros_like(self.byte), np.zeros_like(self.state), 0.0
        for (x, h, z, r, new, past), d in zip(reversed(kept), d_out[::-1]):
            dh = dh + d
            d_new = dh * (1 - z) * (1 - new * new)
            d_given = np.stack([dh * (h - new) * z * (1 - z), d_new * past * r * (1 - r), d_new])
            d_past = np.stack([d_given[0], d_given[1], d_new * r])
            for gate in range(3):
                np.add.at(d_byte[gate], x, d_given[gate])
            d_state += h.T @ d_past
            dh = dh * z + (d_past @ self.state.transpose(0, 2, 1)).sum(axis=0)
        return [d_byte, d_state]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.forward.byte, self.forward.state, self.backward.byte, self.backward.state, self.output, self.bias]

    def label(self, steps: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Probability of each language at each byte, and in training the states behind it."""
        a, b = keep or (None, None)
        steps = steps.astype(np.intp)
        before, after = self.forward.run(steps, a), self.backward.run(steps[::-1], b)
        scores = before.reshape(-1, UNITS) @ self.output[:UNITS] + self.bias
        scores.reshape(*steps.shape, -1)[::-1] += (after.reshape(-1, UNITS) @ self.output[UNITS:]).reshape(*steps.shape, -1)
        found = _softmax(np.ascontiguousarray(scores.T)).reshape(-1, *steps.shape)
        return found, np.concatenate([before, after[::-1]], axis=2) if keep else None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row for each text with the mean probability of each language over its letters."""
        out = np.zeros((len(texts), len(self.languages)))
        for row, data, offsets in utf8_blocks(texts):
            size = np.diff(offsets)
            windows = -(-size // WINDOW)
            text = np.repeat(np.arange(len(size)), windows)
            if not len(text):
                continue
            start = offsets[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows))
            for i in range(0, len(text), 2048):  # a very long text is labelled part by part
                t, s = text[i:i + 2048], start[i:i + 2048]
                place = s + np.arange(-AROUND, WINDOW + AROUND)[:, None]
                inside = (place >= offsets[t]) & (place < offsets[t + 1])
                steps = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0)
                found, _ = self.label(steps)
                letters = (inside & _LETTER[steps])[AROUND:-AROUND]
                sums = np.einsum("ltn,tn->nl", found[:, AROUND:-AROUND], letters.astype(np.float32), optimize=True)
                np.add.at(out, row + t, sums)
        return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-9)


def train_network(texts: list[bytes], labels: np.ndarray, languages: list[str], steps: int = 700, batch: int = 192,
                  length: int = 48, rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Fit the network on random windows of labelled texts, languages in equal shares, with Adam."""
    random = np.random.default_rng(seed)

    def start(*shape: int) -> np.ndarray:
        return random.normal(0, 0.3, shape).astype(np.float32)

    model = LanguageModel(languages, *[Direction(start(3, 256, UNITS), start(3, UNITS, UNITS)) for _ in range(2)],
                          start(2 * UNITS, len(languages)), np.zeros(len(languages), np.float32))
    # Zeros stand around a text, as they do where its first and last windows are labelled.
    texts = [np.frombuffer(bytes(AROUND) + t + bytes(max(AROUND, length - len(t))), np.uint8) for t in texts]
    of = [np.flatnonzero(labels == k) for k in range(len(languages))]
    mean = [np.zeros_like(w) for w in model.weights()]
    square = [np.zeros_like(w) for w in model.weights()]
    for step in range(1, steps + 1):
        y = np.arange(batch) % len(languages)
        chosen = [texts[random.choice(of[k])] for k in y]
        begin = [random.integers(0, len(t) - length + 1) for t in chosen]
        x = np.stack([t[b:b + length] for t, b in zip(chosen, begin)], axis=1)
        kept: tuple[list, list] = ([], [])
        error, states = model.label(x, kept)
        error[y, :, np.arange(batch)] -= 1
        error *= (_LETTER[x] / max(1, _LETTER[x].sum())).astype(np.float32)
        error = error.transpose(1, 2, 0)
        d_states = error @ model.output.T
        gradients = [*model.forward.gradients(kept[0], d_states[:, :, :UNITS]),
                     *model.backward.gradients(kept[1], d_states[::-1, :, UNITS:]),
                     np.tensordot(states, error, 2 * ((0, 1),)), error.sum(axis=(0, 1))]
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(model.weights(), gradients, mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def _sample(texts: DataFrame) -> DataFrame:
    """Of each language the different texts with the lowest keys, each once however many copies it has."""
    order = Window.partitionBy("lang").orderBy("key")
    chosen = texts.select("lang", "key").distinct().withColumn("n", F.row_number().over(order)) \
        .where(F.col("n") <= SAMPLE_PER_LANGUAGE)
    return texts.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "n").agg(F.min("text").alias("text")) \
        .orderBy("lang", "n").select("lang", "text")


def fit_languages(docs: DataFrame) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``, on a bounded sample of each language; none without labelled text."""
    place = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS + 1)).cast("int") + 1
    sample = _sample(docs.where("lang is not null and length(text) > 0").select(
        "lang", F.xxhash64("text").alias("key"), F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("text"))).toArrow()
    if not len(sample):
        return None
    labels = np.array(sample["lang"].to_pylist())
    languages = sorted(set(labels.tolist()))
    return train_network([t.encode("utf-8") for t in sample["text"].to_pylist()],
                         np.searchsorted(languages, labels), languages)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the text's letters.

    Null texts and texts without a letter get ``und`` with score 0, and so
    does every text if there was nothing to learn from.
    """
    def predict(texts: pa.Array) -> list[dict]:
        if model is None:
            return [{"lang": UNKNOWN, "score": 0.0}] * len(texts)
        found = model.probabilities(texts)
        return [{"lang": model.languages[k], "score": min(1.0, float(p[k]))} for p, k in zip(found, found.argmax(axis=1))]

    result = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = with_computed(docs.withColumn("_known", known), text, "_found", result, predict)
    return found.withColumn("lang_pred", F.when(F.col("_known"), F.col("_found.lang")).otherwise(UNKNOWN)) \
        .withColumn("score", F.when(F.col("_known"), F.col("_found.score")).otherwise(0.0)).drop("_known", "_found")
