"""Words of many texts at once, found and hashed side by side."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes hashed at a time; a longer word is taken whole.
_STRETCH = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


@functools.lru_cache(4)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first ``2**bits`` powers of ``base``, modulo 2**64."""
    return np.concatenate([np.ones(1, np.uint64), np.full((1 << bits) - 1, base, np.uint64)]).cumprod(dtype=np.uint64)


def binary_parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column in one row, and where each value begins and the last ends; NULL is empty."""
    if values.null_count:
        values = values.fill_null("" if pa.types.is_string(values.type) else b"")
    _, offsets, data = values.buffers()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class TextWords:
    """The words of a column of texts, numbered through; ASCII white space parts them.

    ``first`` holds the number of each text's first word and, last, of all words.
    """

    def __init__(self, texts: pa.Array):
        self.data, offsets = binary_parts(texts)
        solid = ~_BLANK[self.data]
        edge = np.zeros(len(solid) + 1, bool)
        edge[offsets] = True
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1] | edge[1:-1]
        ends[:-1] &= ~solid[1:] | edge[1:-1]
        self.start, self.stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word.

        A word's hash is the sum of its bytes' numbers times rising powers of a
        base, so the hashes of all words come from one running sum.
        """
        found = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(found):
            to = max(at + 1, int(np.searchsorted(self.start, self.start[at] + _STRETCH)))
            begin, end = self.start[at], self.stop[to - 1]
            bits = max(_STRETCH.bit_length(), int(end - begin).bit_length())
            sums = np.zeros(end - begin + 1, np.uint64)
            np.cumsum(_BYTES[self.data[begin:end]] * _powers(_BASE, bits)[: end - begin], out=sums[1:])
            start, stop = self.start[at:to] - begin, self.stop[at:to] - begin
            found[at:to] = mixed((sums[stop] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), bits)[start])
            at = to
        return found

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's ``kept`` words, joined by single spaces."""
        words = np.flatnonzero(kept)
        counts = np.searchsorted(words, self.first)
        more = np.ones(len(words), np.int64)  # 1 for the white space after a word, unless it is its text's last
        more[counts[1:][np.diff(counts) > 0] - 1] = 0
        start, stop = self.start[words], self.stop[words] + more
        change = np.zeros(len(self.data) + 1, np.int8)
        change[start] += 1
        change[stop] -= 1
        data = self.data[np.cumsum(change[:-1], dtype=np.int8) > 0]
        data = np.where(_BLANK[data], np.uint8(0x20), data)
        offsets = np.append(0, np.cumsum(stop - start))[counts].astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(counts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
