"""Vectorised word kernels that run inside Spark's Arrow tasks.

A word is a run of bytes other than space and the ASCII controls 0x09-0x0D. All its delimiters are single
bytes in UTF-8, so texts are scanned as bytes, a few megabytes at a time, without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that one step of a kernel works on; a longer single text is one step of its own.
STEP_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT, _ONE, _LAST = np.uint64(32), np.uint64(1), np.uint64(63)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> _SHIFT)) * _M2
    x = (x ^ (x >> _SHIFT)) * _M2
    return x ^ (x >> _SHIFT)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of the ordered pair (a, b)."""
    return mix(a * _M1 + b + _M1)


def bounded(batches: Iterable[pa.RecordBatch], column: str, step: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` (binary) holds about ``step`` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.diff(offsets_of(batch.column(column))))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + step, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def offsets_of(array: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_binary(array.type) else np.int32
    return np.frombuffer(array.buffers()[1], kind)[array.offset : array.offset + len(array) + 1].astype(np.int64)


@dataclass
class Texts:
    """Words of some texts: byte buffer, text offsets into it, word starts and ends, word offsets by text."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def owner(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def inside(self, width: int) -> np.ndarray:
        """For every word: whether ``width`` words from it on lie in its own text."""
        return np.arange(len(self.starts)) + width <= np.repeat(self.firsts[1:], self.counts)


def split_words(array: pa.Array) -> Texts:
    """Find the words of a binary column; a null text has none."""
    array = array.fill_null(b"")
    offsets = offsets_of(array)
    raw = array.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid[:-1]]) if len(data) else solid
    after = np.concatenate([solid[1:], [False]]) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Texts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte slice, eight bytes at a time."""
    left = ends - starts
    out = mix(left.astype(np.uint64) + _M1)
    aligned = np.concatenate([data, np.zeros(24 - len(data) % 8, np.uint8)]).view("<u8")
    live, at = np.flatnonzero(left > 0), starts[left > 0]
    left = left[left > 0]
    while len(live):
        cell, shift = at >> 3, ((at & 7) << 3).astype(np.uint64)
        part = (aligned[cell] >> shift) | ((aligned[cell + 1] << _ONE) << (_LAST - shift))
        out[live] = combine(out[live], part & _MASKS[np.minimum(left, 8)])
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of ``width`` consecutive word hashes from each position on; positions near the end, without
    so many words after them, get no meaningful value."""
    out, done, span, size = None, 0, words, 1
    while size <= width:
        if width & size:
            part = _ahead(span, done)
            out, done = part if out is None else combine(out, part), done + size
        if size * 2 <= width:
            span = combine(span, _ahead(span, size))
        size *= 2
    return out


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)]) if by else values


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window of ``width`` that begins at one of ``starts``."""
    steps = np.zeros(total + width + 1, np.int32)
    steps[starts] += 1  # starts are distinct
    steps[np.asarray(starts) + width] -= 1
    return np.cumsum(steps[:total]) > 0


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``offsets``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[offsets])


def translated(array: pa.Array, table: np.ndarray) -> pa.Array:
    """The binary ``array`` with every byte replaced by its entry in ``table``; nulls become empty."""
    array = array.fill_null(b"")
    offsets, raw = offsets_of(array), array.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(array), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(table[data])])
