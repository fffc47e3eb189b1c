"""Word shingles of texts as 64-bit hashes, and MinHash signatures of them, in numpy.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A text's shingles are its runs of five words; a shorter text has its
whole word sequence as its one shingle, and a text without words has none.
"""

from __future__ import annotations

import hashlib

import numpy as np

SHINGLE_WORDS = 5

_BYTE = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_WORD_RADIX = np.uint64(0xD1342543DE82EF95)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of a block of texts, and for each text the index of its first word."""
    word = np.concatenate([[False], ~_SPACE[data], [False]])
    # A word also ends where its text ends: mark the first byte of each text.
    first = np.zeros(len(data) + 1, bool)
    first[offsets[:-1]] = True
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | first[:-1]))
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | first[1:])) + 1
    length = ends - starts
    before = np.cumsum(length) - length
    letters = data[word[1:-1]]
    place = np.arange(len(letters)) - np.repeat(before, length)
    value = _BYTE_VALUE[letters] * _powers(_RADIX, int(length.max()))[place]
    return _mix(np.add.reduceat(value, before) + length.astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a block of texts in text order, and for each text the index of its first one."""
    words, first = word_hashes(data, offsets)
    count = np.diff(first)
    n = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(n)])
    if not begin[-1]:
        return np.empty(0, np.uint64), begin
    size = np.minimum(count, SHINGLE_WORDS)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    at = np.repeat(first[:-1] - begin[:-1], n) + np.arange(begin[-1])
    size = np.repeat(size, n).astype(np.uint64)
    out = size.copy()
    for k in range(SHINGLE_WORDS):
        out = out * _WORD_RADIX + np.where(size > k, padded[at + k], np.uint64(0))
    return _mix(out), begin


class MinHasher:
    """Minima of many universal hash functions over a set of 64-bit shingle hashes."""

    def __init__(self, functions: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.factor = random.integers(0, 2**31, functions, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = random.integers(0, 2**32, functions, dtype=np.uint32)
        self.hashed = np.empty((128, functions), np.uint32)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """One 32-bit minimum for each hash function; all ones for an empty set."""
        out = np.full(len(self.factor), 2**32 - 1, np.uint32)
        x = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        for i in range(0, len(x), len(self.hashed)):
            part = x[i:i + len(self.hashed)]
            hashed = np.multiply(part, self.factor, out=self.hashed[:len(part)])
            hashed += self.shift
            np.minimum(out, np.minimum.reduce(hashed, axis=0), out=out)
        return out


def minima_bytes(minima: np.ndarray) -> np.ndarray:
    """One byte for each hash minimum that depends on all of its bits.

    The low bits of a universal hash with an odd factor say little: whether two
    shingles agree there is the same for all functions.
    """
    x = (minima ^ (minima >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return (x ^ (x >> np.uint32(16))).astype(np.uint8)


def set_digest(distinct: np.ndarray) -> bytes:
    """16 bytes that name a sorted set of shingles."""
    return hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()


def pack_set(distinct: np.ndarray) -> bytes:
    """A sorted shingle set in 5 bytes each, for exact comparison after a shuffle."""
    return np.unique(distinct >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    five = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    out = np.zeros((len(five), 8), np.uint8)
    out[:, :5] = five
    return out.reshape(-1).view(np.uint64)
