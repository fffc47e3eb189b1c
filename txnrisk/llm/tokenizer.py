"""Byte-level BPE: encoding and decoding whole text columns with a published vocabulary.

The words of a batch of documents are numbered, and the words not seen before
are merged together: an index maps each pair of neighbouring tokens to all of
its positions, and the merges that occur are applied in ascending rank, each
at all of its positions at once.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.columns import quoted, with_computed

# The split that byte-level BPE vocabularies of this kind are trained on.
WORD = regex.compile(r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# No word holds white space after another character, so a text may be cut there.
CUT = regex.compile(r"\P{White_Space}(?=\p{White_Space})")
PIECE_CHARS = 1 << 20
#: Characters of texts that are encoded together.
BLOCK_CHARS = 1 << 22
#: Known words that a process keeps before it starts afresh.
MOST_WORDS = 300_000


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _gather(flat: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenate the pieces ``flat[starts[c]:starts[c + 1]]`` of all codes."""
    first = starts[codes]
    size = starts[codes + 1] - first
    end = np.cumsum(size)
    return flat[np.repeat(first - end + size, size) + np.arange(end[-1] if len(end) else 0)]


class BytePairTokenizer:
    """A vocabulary file of the ``tokenizers`` library with a byte-level BPE model."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, to_byte = spec["model"]["vocab"], _byte_characters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = {i: bytes(to_byte[c] for c in t) for t, i in vocab.items() if t not in self.added}
        texts |= {i: t.encode() for t, i in self.added.items()}
        self.size = max(texts) + 1
        pieces = [texts.get(i, b"") for i in range(self.size)]
        self.token_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.token_starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left, self.right = (np.array([vocab[m[k]] for m in merges]) for k in (0, 1))
        self.merged = np.array([vocab[a + b] for a, b in merges])
        if len(set(self.merged)) != len(merges):
            # Ascending order needs every pair to come after the merge that makes its parts.
            raise ValueError(f"{path}: a token is made by more than one merge")
        pairs = self.left * self.size + self.right
        self.pair_rank = np.argsort(pairs)
        self.pairs = pairs[self.pair_rank]
        self.byte_token = np.zeros(256, np.int64)
        for c, b in to_byte.items():
            self.byte_token[b] = vocab[c]
        self.split_added = regex.compile("(" + "|".join(
            map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self._forget()

    def _forget(self) -> None:
        self.codes: defaultdict[str, int] = defaultdict()
        self.codes.default_factory = self.codes.__len__
        self.word_tokens = np.array(list(self.added.values()), np.int64)
        self.word_starts = np.arange(len(self.added) + 1)
        for text in self.added:
            self.codes[text]

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, -1 where there is none."""
        wanted = np.where((a >= 0) & (b >= 0), a * self.size + b, -1)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_rank[at], -1)

    def _merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many words, and where each word's tokens start."""
        texts = [w.encode("utf-8") for w in words]
        ends = np.cumsum([len(t) + 1 for t in texts])
        token = np.full(ends[-1] + 1, -1)  # -1 separates words, -2 marks a merged position
        inside = np.ones(len(token), bool)
        inside[0] = inside[ends] = False
        token[inside] = self.byte_token[np.frombuffer(b"".join(texts), np.uint8)]
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)

        positions: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def add(at: np.ndarray, ranks: np.ndarray) -> None:
            """Index the positions of pairs by the rank of their merge."""
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, i, j in zip(ranks[np.r_[0, cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                if rank not in positions:
                    positions[rank] = []
                    heappush(queue, rank)
                positions[rank].append(at[i:j])

        add(np.arange(len(token) - 1), self._ranks(token[:-1], token[1:]))
        heapify(queue)
        while queue:
            rank = heappop(queue)
            found = positions.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            a, b = self.left[rank], self.right[rank]
            at = at[(token[at] == a) & (token[after[at]] == b)]
            if a == b and len(at) > 1:  # in a run of equal tokens, pairs are taken from the left
                taken, last = [], -1
                for p, q in zip(at.tolist(), after[at].tolist()):
                    if p != last:
                        taken.append(p)
                        last = q
                at = np.array(taken)
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = self.merged[rank], -2
            after[at] = after[gone]
            before[after[at]] = at
            starts = np.concatenate([before[at], at])
            add(starts, self._ranks(token[starts], token[after[starts]]))
        left = np.cumsum(token >= 0)
        return token[token >= 0], np.concatenate([[0], left[ends]])

    def _learn_words(self) -> None:
        known = len(self.word_starts) - 1
        if len(self.codes) > known:
            words = list(self.codes)[known:]
            tokens, starts = self._merge_words(words)
            self.word_starts = np.concatenate([self.word_starts, starts[1:] + self.word_starts[-1]])
            self.word_tokens = np.concatenate([self.word_tokens, tokens])

    def _word_codes(self, text: str) -> np.ndarray:
        out, code = [np.empty(0, np.int64)], self.codes.__getitem__
        for part in self.split_added.split(text) if self.split_added else [text]:
            if part in self.added:
                out.append(np.array([code(part)]))
                continue
            start = 0
            while start < len(part):
                cut = CUT.search(part, start + PIECE_CHARS) if len(part) - start > PIECE_CHARS else None
                end = cut.end() if cut else len(part)
                out.append(np.array(list(map(code, WORD.findall(part, start, end))), np.int32))
                start = end
        return np.concatenate(out)

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text; strings of added tokens become these tokens."""
        if len(self.codes) > MOST_WORDS:
            self._forget()
        codes = [self._word_codes(t).astype(np.int32) for t in texts]
        self._learn_words()
        for c in codes:
            yield _gather(self.word_tokens, self.word_starts, c).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that form no character become U+FFFD."""
        return _gather(self.token_bytes, self.token_starts, ids.astype(np.int64)).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> BytePairTokenizer:
    return BytePairTokenizer(path)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of texts of about ``BLOCK_CHARS``; null texts count as empty."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", tokens: str = "token_ids",
                     decoded: str | None = None) -> DataFrame:
    """Add the token ids of a text column, as packed little-endian unsigned 32-bit integers.

    Null texts count as empty, and an empty text has no tokens. With
    ``decoded``, a column of that name gets the text that the ids decode to,
    in the same pass. Columns already named as the results are replaced.
    ``tokenizer_path`` must be readable on every executor.
    """
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(tokenizer_path)
        ids, back = [pa.array([], pa.binary())], [pa.array([], pa.string())]
        for block in _blocks(texts):
            found = list(tokenizer.encode_batch(block))
            ids.append(pa.array([x.tobytes() for x in found], pa.binary()))
            if decoded:
                back.append(pa.array([tokenizer.decode(x) for x in found], pa.string()))
        ids = pa.concat_arrays(ids)
        return pa.StructArray.from_arrays([ids, pa.concat_arrays(back)], ["ids", "text"]) if decoded else ids

    if not decoded:
        return with_computed(docs, text, tokens, T.BinaryType(), encode)
    both = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("text", T.StringType())])
    rest = [c for c in docs.columns if c not in (tokens, decoded)]
    found = with_computed(docs.select(F.struct(*quoted(*docs.columns)).alias("row"), F.col(quoted(text)[0]).alias("text")),
                          "text", "found", both, encode)
    return found.select(*[F.col("row")[c].alias(c) for c in rest], F.col("found.ids").alias(tokens),
                        F.col("found.text").alias(decoded))


def decode_documents(docs: DataFrame, tokenizer_path: str, tokens: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of packed token ids; null ids give a null text."""
    def decode(ids: pa.Array) -> list[str | None]:
        tokenizer = load_tokenizer(tokenizer_path)
        return [tokenizer.decode(np.frombuffer(x.as_buffer(), "<u4")) if x.is_valid else None for x in ids]

    return with_computed(docs, tokens, text, T.StringType(), decode)
