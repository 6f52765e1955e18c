"""Numpy views of Arrow text columns: bytes, rolling hashes, words and shingles.

Texts are handled as one flat byte array with row offsets, cut into slices of a few
megabytes, so that a task's memory follows the slice and its longest text, not the
Arrow batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row offsets (n + 1); a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Give freed memory back to the machine; the allocators of a long-lived Python worker would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with at most ``size`` text bytes (one row at least), each with
    its bytes and offsets. Afterwards the worker's unused memory is released."""
    for batch in batches:
        flat, offsets = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), flat[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last
    release_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: np.uint64) -> np.ndarray:
        out = np.full((1 << bits) + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_BASE), run(_BASE_INVERSE)


class SpanHash:
    """64-bit hashes of any spans of one byte array, from prefix sums."""

    def __init__(self, flat: np.ndarray) -> None:
        self.powers, self.inverse = _powers(max(20, (len(flat) - 1).bit_length() if len(flat) else 0))
        self.prefix = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[flat] * self.powers[:len(flat)], out=self.prefix[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each span [start, end), the same wherever its bytes stand."""
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from every position that has as many."""
        n = len(self.prefix) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.prefix[width:] - self.prefix[:n]) * self.inverse[:n] + np.uint64(width))


_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def is_white(flat: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _WHITE[flat]


def word_hashes(flat: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space, with ``lower`` A-Z lower-cased)
    in order, and for each row the index of its first word (n + 1 values)."""
    if not len(flat):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    edge = np.zeros(len(flat) + 1, bool)
    edge[offsets] = True
    inside = ~_WHITE[flat]
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return SpanHash(_LOWER[flat] if lower else flat).spans(start, end), np.searchsorted(start, offsets)


def shingle_sets(flat: np.ndarray, offsets: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each row's set of distinct ``words``-word shingles as ascending hashes, and its
    offsets (n + 1). Fewer words make one shingle of them all; no word, an empty set."""
    hashes, first = word_hashes(flat, offsets)
    count = np.diff(first)
    made = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(count)), made)
    at = np.arange(len(row)) - np.repeat(np.cumsum(made) - made, made) + first[:-1][row]
    value = np.zeros(len(row), np.uint64)
    for k in range(words):
        there = k < count[row]
        word = hashes[np.minimum(at + k, max(len(hashes) - 1, 0))] if len(hashes) else value
        value = np.where(there, mix(value * np.uint64(31) + word + np.uint64(k + 1)), value)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    keep = np.ones(len(row), bool)
    keep[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    row, value = row[keep], value[keep]
    return value, np.searchsorted(row, np.arange(len(count) + 1))
