"""Text columns as byte arrays, in bounded pieces, for functions run by ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a function holds in arrays at once; one longer text counts alone.
SLICE_BYTES = 2 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text begins (one offset more
    than texts).  A null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text_col: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with at most ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = utf8(batch.column(text_col))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + limit, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def prefix_hashes(values: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Polynomial prefix sums modulo 2**64: ``span_hashes`` hashes any span from two of them."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(powers[0][:len(values)] * values, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Equal spans get equal 64-bit hashes, wherever they start."""
    return (sums[ends] - sums[starts]) * powers[1][starts]


#: An odd multiplier, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_POWERS: list[tuple[np.ndarray, np.ndarray]] = []


def base_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, at least ``size`` of each (kept per process)."""
    if not _POWERS or len(_POWERS[0][0]) < size:
        size = max(size, SLICE_BYTES + 1)
        inverse = pow(BASE, -1, 1 << 64)

        def powers(x: int) -> np.ndarray:
            steps = np.full(size, x, np.uint64)
            steps[0] = 1
            return np.cumprod(steps)
        _POWERS[:] = [(powers(BASE), powers(inverse))]
    return _POWERS[0]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that sums of them don't cancel."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def word_spans(letters: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and ends of all words, in order: runs of ``letters`` above 0.  No word crosses an offset of ``at``."""
    inside = np.zeros(len(letters) + 2, bool)
    inside[1:-1] = letters > 0
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    filled = np.diff(at) > 0
    for edge, places in ((first, at[:-1][filled]), (last, at[1:][filled] - 1)):
        edge[places] = inside[places + 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the number of words of each text.

    ``word_bytes`` maps each byte to the one it counts as, or to 0 between words."""
    letters = word_bytes[data]
    starts, ends = word_spans(letters, at)
    powers = base_powers(len(data) + 1)
    hashes = span_hashes(prefix_hashes(letters, powers), starts, ends, powers)
    return mixed(hashes), np.diff(np.searchsorted(starts, at))


def span_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of each span."""
    offsets = np.append(0, np.cumsum(ends - starts))
    held = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(held)])


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The UTF-8 bytes of each span as a string."""
    return span_bytes(data, starts, ends).view(pa.large_string()).cast(pa.string())
