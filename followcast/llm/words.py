"""Words of Arrow text columns as numpy arrays: byte spans and 64-bit hashes, no Python strings.

All operators on words share this one reading of a text. Word characters are given as a table
over byte values; every byte of a non-ASCII character is 0x80 or more, so a class that treats
those alike can be applied to UTF-8 without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)

#: Anything but ASCII white space.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Digits, lower-case ASCII letters and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD2
    return x ^ (x >> np.uint64(32))


@dataclass
class Texts:
    """Some rows of a text column: their UTF-8 bytes, and where each row begins (and the last ends)."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole rows of about ``max_bytes`` (a longer text stands alone).

    Null texts read as empty. Memory for the arrays built from a slice is thus bounded by
    ``max_bytes`` or by the longest single text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, side="right")) - 1)
        yield Texts(row, raw[at[row] : at[end]], at[row : end + 1] - at[row])
        row = end


@dataclass
class Words:
    """Words of a slice in text order.

    ``doc`` is the row in the slice, ``first[d]`` the number of words before row ``d``;
    ``start`` and ``end`` are byte positions in the slice.
    """

    doc: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def hashes(self, seed: int = 1) -> np.ndarray:
        """A 64-bit hash of each word's bytes, eight bytes a step."""
        size = self.end - self.start
        eights = np.ndarray(len(self.data) + 1, "<u8", np.concatenate([self.data, np.zeros(8, np.uint8)]), 0, (1,))
        out = mix(size.astype(np.uint64) + np.uint64(seed * int(_ODD) % 2**64))
        live, k = np.arange(len(size)), 0
        while len(live):
            out[live] = mix(out[live] ^ (eights[self.start[live] + k] & _LOW_BYTES[np.minimum(size[live] - k, 8)]))
            k += 8
            live = live[size[live] > k]
        return out

    def together(self, n: int) -> np.ndarray:
        """For each position with ``n`` words from it on: whether they are of one text."""
        m = max(0, len(self.doc) - n + 1)
        return self.doc[:m] == self.doc[n - 1 : n - 1 + m]


def split_words(texts: Texts, keep: np.ndarray, lower: bool = False) -> Words:
    """The maximal runs of bytes in class ``keep``, after lower-casing A-Z if asked."""
    data = LOWER[texts.data] if lower else texts.data
    inside = keep[data]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(data))]
    joined = inside[1:] & inside[:-1]
    joined[edges - 1] = False
    start = np.flatnonzero(inside & ~np.concatenate([[False], joined])[: len(data)])
    end = np.flatnonzero(inside & ~np.concatenate([joined, [False]])[: len(data)]) + 1
    first = np.searchsorted(start, texts.offsets)
    return Words(np.repeat(np.arange(len(texts)), np.diff(first)), first, start, end, data)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    m = min(len(a), len(b))
    x = a[:m] * _ODD + b[:m]
    return (x ^ (x >> np.uint64(31))) * _ODD2


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values, built from runs of 1, 2, 4, ... values."""
    out, done, level, size = None, 0, hashes, 1
    while True:
        if n & size:
            out = level if out is None else _joined(out, level[done:])
            done += size
        size *= 2
        if size > n:
            return out[: max(0, len(hashes) - n + 1)]
        level = _joined(level, level[size // 2 :])


def packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose rows hold ``counts`` consecutive fixed-width values each."""
    at = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    parts = [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), parts).cast(pa.binary())


def unpacked(column: pa.Array, dtype: type) -> np.ndarray:
    """All values of a binary column of packed fixed-width values, in row order."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype=dtype)
