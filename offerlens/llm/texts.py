"""Whole columns of text as numpy arrays of bytes: words, lines and hashes of spans.

Arrow hands a batch of texts over as one buffer of UTF-8 bytes. The helpers here
cut that buffer into words or lines and hash the pieces without making a Python
object for each. Texts are taken in chunks of about ``CHUNK_BYTES``, so memory
stays small however many texts a batch has; one text is never cut, so it must
fit in memory by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

# White space between words: tab to carriage return, and the space.
SPACES = bytes([*range(0x09, 0x0E), 0x20])

# Multipliers of the rolling hash and of its final mixing; any odd 64-bit numbers do.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Chunk(NamedTuple):
    """Rows ``first`` to ``last`` of a column: their bytes and where each text starts and ends."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def byte_set(members: bytes) -> np.ndarray:
    """A table that says of each byte whether it is one of ``members``."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow column in order; a null counts as an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, ends, content = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(content or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        fitting = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(first + 1, fitting), len(column))
        yield Chunk(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def runs(chunk: Chunk, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of the marked bytes, none reaching over two texts.

    Returns the runs' starts and ends, and for text i the runs ``bounds[i]`` to
    ``bounds[i + 1]``.
    """
    padded = np.zeros(len(inside) + 2, dtype=bool)
    padded[1:-1] = inside
    before, after = padded[:-2].copy(), padded[2:].copy()
    edges = chunk.offsets[1:-1]
    before[edges[edges < len(inside)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, chunk.offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that sums and differences of them no longer collide."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


_powers: list[np.ndarray] = []


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < length:
        size = max(length, CHUNK_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers[:] = []
        for factor in (_BASE, inverse):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table, dtype=np.uint64))
    return _powers[0], _powers[1]


class SpanHashes:
    """64-bit hashes of any spans of a buffer; equal bytes have equal hashes."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring bounds; empty stretches sum to 0."""
    running = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=running[1:])
    return running[bounds[1:]] - running[bounds[:-1]]


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a span that begins at ``starts``."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(starts + lengths, minlength=size + 1)[: size + 1]
    return np.cumsum(change[:size]) > 0
