"""Numpy views over Arrow text columns, in slabs that bound a task's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 21
#: Rows whose texts are put into lower case at a time.
LOWERED_ROWS = 512


def slabs(texts: pa.Array, most: int = SLAB_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, UTF-8 bytes, row offsets) of whole texts.

    A slab holds about ``most`` bytes, or one text if that is longer. Nulls
    count as empty texts.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
        yield row, stop, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def lowered_slabs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The same of the texts in lower case, without a copy of them all."""
    for at in range(0, len(texts), LOWERED_ROWS):
        for start, stop, data, offsets in slabs(pc.utf8_lower(texts.slice(at, LOWERED_ROWS))):
            yield at + start, at + stop, data, offsets


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets; 0 for empty spans."""
    total = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def only(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes marked in ``kept`` and the row offsets among them."""
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]
