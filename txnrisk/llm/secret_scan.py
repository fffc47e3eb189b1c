"""Finding credentials in whole texts: keyword prefilter, anchored patterns, checksum validation.

An Aho-Corasick automaton finds all keywords in one pass over the text, and a
pattern is tried only where its keyword stands. Runs of hexadecimal digits
have no keyword; they are found as runs of one symbol in a copy of the text
that maps all such digits to it. Access tokens that carry a checksum count
only if the checksum is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.columns import quoted, with_computed

#: Kinds of secrets in the order in which spans at one start are listed.
KINDS = ("assign", "access", "hex", "checked_token")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Prefixes of access tokens that end in a checksum of their random part.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
CHECKED_TOKEN = re.compile(rb"[a-z]{3}_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 12, 18, 16

BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_TO_ONE = bytes(1 if chr(b) in "0123456789abcdef" else 0 for b in range(256))

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_WORDS), ("access", ("akia",)), ("checked_token", CHECKED_PREFIXES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_holds(body: bytes, checksum: bytes) -> bool:
    """Whether the checksum is the CRC-32 of the body in six base-62 digits."""
    crc, digits = zlib.crc32(body), b""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit:digit + 1] + digits
    return digits == checksum


def _matches(data: bytes) -> Iterator[tuple[int, int, str]]:
    """Spans in bytes. A match that fails its check is dropped, yet its text is used up."""
    used = dict.fromkeys(KINDS, 0)
    # Latin-1 keeps one character per byte, so positions stay those of the bytes.
    for last, (kind, size) in _keywords().iter(data.lower().decode("latin-1")):
        start = last + 1 - size
        if start < used[kind]:
            continue
        m = {"assign": ASSIGN, "access": ACCESS, "checked_token": CHECKED_TOKEN}[kind].match(data, start)
        if not m:
            continue
        used[kind] = m.end()
        if (kind == "assign" and len(m[1]) >= LEAST_VALUE or kind == "access" and m.end() - start >= LEAST_ACCESS
                or kind == "checked_token" and checksum_holds(m[1], m[2])):
            yield start, m.end(), kind
    runs, need = data.translate(_HEX_TO_ONE), b"\1" * LEAST_HEX
    start = runs.find(need)
    while start >= 0:
        end = HEX.match(data, start).end()
        yield start, end, "hex"
        start = runs.find(need, end)


def find_in_text(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets by start, then kind; positions count characters, the end is exclusive."""
    data = text.encode("utf-8", "surrogatepass")
    spans = sorted(_matches(data), key=lambda s: (s[0], KINDS.index(s[2])))
    if len(data) == len(text):
        return spans
    place, at, chars = {}, 0, 0
    for edge in sorted({e for s in spans for e in s[:2]}):
        chars += len(data[at:edge].decode("utf-8", "surrogatepass"))
        place[edge] = chars
        at = edge
    return [(place[i], place[j], kind) for i, j, kind in spans]


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """Add the secrets of each text as an array of (kind, start, end).

    Kinds: ``assign`` (a password, secret, token or API key that is given a
    value), ``access`` (cloud access key ids), ``hex`` (long hexadecimal
    strings) and ``checked_token`` (access tokens with a right checksum).
    Spans of different kinds may overlap. Null and empty texts have none.
    """
    def scan(texts: pa.Array) -> list[list[dict]]:
        return [[{"kind": k, "start": i, "end": j} for i, j, k in find_in_text(t.as_py() or "")] for t in texts]

    return with_computed(docs, text, spans, SPANS, scan)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in a text column by a mark; overlapping ones by one mark. Null texts stay null."""
    def redact(texts: pa.Array) -> list[str | None]:
        return [None if not t.is_valid else _without(t.as_py(), mark) for t in texts]

    return with_computed(docs, text, "_redacted", T.StringType(), redact).select(
        *[F.col("_redacted").alias(text) if c == text else quoted(c)[0] for c in docs.columns])


def _without(text: str, mark: str) -> str:
    parts, at = [], 0
    for start, end, _ in find_in_text(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
