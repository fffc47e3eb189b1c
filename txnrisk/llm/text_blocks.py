"""Arrow text columns as UTF-8 byte arrays, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def utf8_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``block_bytes``.

    Yields (first row, bytes, offsets): text i of the run is
    ``bytes[offsets[i]:offsets[i + 1]]``. Null texts count as empty. A text
    longer than a block makes a run of its own.
    """
    n = len(texts)
    if n == 0:
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, count=n + 1, offset=8 * texts.offset)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        start = offsets[first]
        yield first, data[start:offsets[last]], offsets[first:last + 1] - start
        first = last
