"""Hashes of words and of windows of words, computed for a whole block of texts at once with numpy.

A window's hash is a polynomial in 64-bit arithmetic, taken as the difference of two running sums, so
the cost does not depend on the window's length. Sums wrap around on purpose.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base, and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        size = n + n // 4
        steps = np.array([[BASE], [pow(BASE, -1, 2**64)]], np.uint64).repeat(size, axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[:, :n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each start and end; equal runs of equal length have equal hashes."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def windows(values: np.ndarray, size: int, at_once: int = 1 << 19) -> np.ndarray:
    """Hash of every run of ``size`` values, by where it starts; the same as ``spans`` gives."""
    out = np.empty(max(0, len(values) - size + 1), np.uint64)
    for start in range(0, len(out), at_once):
        n = min(at_once, len(out) - start)
        up, down = powers(n + size)
        sums = np.zeros(n + size, np.uint64)
        np.cumsum(values[start : start + n + size - 1] * up[:-1], out=sums[1:])
        out[start : start + n] = mix((sums[size:] - sums[:n]) * down[:n] + np.uint64(size))
    return out


@dataclass
class Words:
    """The words (runs between ASCII spaces) of a block of texts.

    ``data``: the texts' UTF-8 bytes, each followed by a line end; ``offsets``: where each text starts in it.
    ``starts``, ``ends``, ``hashes``: of each word; ``first``: the first word of each text, and the word count.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows of ``size`` words that lie in one text: their first words and hashes."""
        hashes = windows(self.hashes, size)
        inside = np.arange(len(hashes)) + size <= np.repeat(self.first[1:], self.counts)[: len(hashes)]
        starts = np.flatnonzero(inside)
        return starts, hashes[starts]

    def joined(self, kept: np.ndarray) -> pa.Array:
        """The texts again, of the ``kept`` words only, joined by single spaces."""
        data = self.data.copy()
        data[self.ends] = 32  # each word is followed by a space or a line end
        which = np.flatnonzero(kept)
        last = which[np.flatnonzero(np.diff(self.texts[which], append=-1))]
        edges = np.zeros(len(data) + 1, np.int8)
        edges[self.starts[kept]] += 1
        stop = self.ends + 1
        stop[last] -= 1
        edges[stop[kept]] -= 1
        inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
        ends = np.concatenate([[0], np.cumsum(inside)])[self.offsets]
        return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, a line end after each, and where each text starts. NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    large = pa.large_string()  # offsets of 64 bits
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(large), ""), pa.scalar("\n", large), pa.scalar("", large))
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1] if len(joined) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8)[: offsets[-1]] if data else np.empty(0, np.uint8)), offsets


def words(texts: pa.Array, table: np.ndarray | None = None) -> Words:
    """Find and hash all words. ``table`` maps each byte first (``LOWER``, or punctuation to spaces)."""
    data, offsets = text_bytes(texts)
    if table is not None:
        data = table[data]
    space = np.concatenate([[True], SPACES[data]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = spans(data.astype(np.uint64), starts, ends)
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return member(keys, twice)


def member(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1`` ... of every run, one run after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a window of ``size`` that begins at one of ``starts``."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges[:-1]) > 0


def blocks(batches: Iterable[pa.RecordBatch], text: str, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of about ``most`` bytes of text, one row at least, to bound the memory in use."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes), 0
        while start < len(batch):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end
