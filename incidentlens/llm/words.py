"""Word hashes of whole Arrow batches, computed with numpy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Its 64-bit hash is a polynomial over the bytes taken from prefix sums, so a
batch of texts is hashed without a Python loop over its words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time: bounds the eight-byte temporaries per text byte.
BLOCK_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_EXACT_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES = _EXACT_VALUES[_LOWER]


class Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1024)
            steps = np.full(size, self.base, np.uint64)
            inverse = np.full(size, pow(self.base, -1, 1 << 64), np.uint64)
            steps[0] = inverse[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(inverse)
        return self.up, self.down


_powers = Powers(BASE)


def running(values: np.ndarray, powers: Powers) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][:len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray,
              powers: Powers) -> np.ndarray:
    """Polynomial hash of each span [start, end), the same wherever it lies."""
    return (sums[end] - sums[start]) * powers(len(sums))[1][start]


class Words(NamedTuple):
    """Words of a batch of texts; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text starts; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, fold_case: bool = True) -> Words:
    """Hash every word of every text of a column."""
    return hash_words(*text_bytes(column), fold_case)


def hash_words(data: np.ndarray, text_starts: np.ndarray, fold_case: bool = True) -> Words:
    values = _BYTE_VALUES if fold_case else _EXACT_VALUES
    solid = ~SPACES[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    inner = text_starts[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        low = starts[at]
        sums = running(values[data[low:ends[to - 1]]], _powers)
        hashes[at:to] = span_hash(sums, starts[at:to] - low, ends[at:to] - low, _powers)
        at = to
    hashes = mix(hashes + (ends - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, text_starts), starts, ends, text_starts, data)


def batches(stream, rows_at_once: int = 1024, bytes_at_once: int = 1 << 19):
    """Cut incoming record batches so that memory follows a few texts, not a batch.

    A slice has at most so many rows and bytes of text, or is one longer text.
    Workers outlive their tasks, so what Arrow holds back for itself is given up
    at the end.
    """
    for batch in stream:
        ends = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                ends += np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = int(np.searchsorted(ends, before + bytes_at_once, "right"))
            to = min(max(to, at + 1), at + rows_at_once)
            yield batch.slice(at, to - at)
            at = to
        del batch
    pa.default_memory_pool().release_unused()
