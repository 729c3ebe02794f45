"""Vectorised helpers for columns of texts held as one byte array with offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Fixed random value of each byte, so that texts of few symbols spread over all bits.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def slices(batches, column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one text column of each holds about ``max_bytes``.

    A single longer text stays whole in a slice of its own.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = np.diff(text_bytes(batch.column(column))[1])
        slot = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n + 1 offsets between them (NULL is empty)."""
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space, and the n + 1 word offsets of the texts."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    before = np.concatenate(([False], solid[:-1])) & ~edge[:-1] if len(data) else solid
    after = np.concatenate((solid[1:], [False])) & ~edge[1:] if len(data) else solid
    first = np.flatnonzero(solid & ~before)
    return first, np.flatnonzero(solid & ~after) + 1, np.searchsorted(first, starts)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_POWERS = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a base, kept for later calls."""
    if len(_POWERS[base]) < n:
        out = np.full(n + n // 4, base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return _POWERS[base][:n]


def span_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray, longest: int = 32) -> np.ndarray:
    """64-bit hashes of the spans ``values[first:last]``; equal spans have equal hashes.

    A polynomial modulo a power of two gives some long spans of few symbols equal
    values whatever its base is.  So spans of more than ``longest`` values are
    hashed part by part, and then their parts' hashes are.
    """
    n = len(values)
    # One array of this size, worked on in place: it is eight times as large as the texts.
    total = np.zeros(n + 1, np.uint64)
    if values.dtype == np.uint8:
        np.take(_BYTE_VALUES, values, out=total[1:], mode="clip")
    else:
        total[1:] = values
    total[1:] *= _powers(_BASE, n)
    np.cumsum(total, out=total)

    def polynomial(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        back = _powers(_INVERSE, n + 1)[first]
        return _mixed((total[last] - total[first]) * back + (last - first).astype(np.uint64))

    length = last - first
    long = np.flatnonzero(length > longest)
    if len(long) == 0:
        return polynomial(first, last)
    out = polynomial(first, np.minimum(last, first + longest))
    parts = -(-length[long] // longest)
    ends = np.cumsum(parts)
    begin = np.repeat(first[long], parts) + longest * gather(np.zeros(len(long), np.int64), parts)
    hashes = polynomial(begin, np.minimum(begin + longest, np.repeat(last[long], parts)))
    out[long] = _mixed(span_hashes(hashes, ends - parts, ends, longest) ^ length[long].astype(np.uint64))
    return out


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the given runs, run after run."""
    total = np.cumsum(lengths)
    if len(total) == 0 or total[-1] == 0:
        return np.zeros(0, np.int64)
    return np.repeat(starts - (total - lengths), lengths) + np.arange(total[-1])
