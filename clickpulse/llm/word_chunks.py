"""Encode each distinct word once: cut texts where no token can cross, encode the
distinct chunks, and lay the ids out again in text order.

Corpora repeat their words, so the number of distinct chunks in a few megabytes of
text is a small part of its length, and the layout is plain array work.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = True


def chunk_starts(flat: np.ndarray, offsets: np.ndarray, after_letters: bool, alone: bytes = b"") -> np.ndarray:
    """Where chunks start: at each row, at a space that follows no white space, with
    ``after_letters`` wherever an ASCII letter is followed by an ASCII character that
    is none, and before and after each character of ``alone``.

    A character that could end in the bytes of a Unicode space never ends a chunk.
    """
    before, now = flat[:-1], flat[1:]
    solid = (before > 0x20) & (before < 0x80)
    high = before >= 0x80
    lead2, lead3 = np.zeros_like(high), np.zeros_like(high)
    lead2[1:] = flat[:-2] == 0xC2
    lead3[2:] = (flat[:-3] >= 0xE1) & (flat[:-3] <= 0xE3)
    cut = (now == 0x20) & (solid | high & ~lead2 & ~lead3)
    if after_letters:
        cut |= _LETTER[before] & (now < 0x80) & ~_LETTER[now]
    if alone:
        own = np.zeros(256, bool)
        own[list(alone)] = True
        own = own[flat]
        cut |= own[1:] | own[:-1]
    starts = np.zeros(len(flat) + 1, bool)
    starts[1:-1] = cut
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


class ChunkEncoder:
    """Ids of whole texts from an encoder of distinct chunks.

    ``encode`` takes a list of byte strings and returns the ids of each as int32
    bytes. Ids are kept for later slices until ``keep`` chunks have come; of these, the ones
    that come again among the next ``keep`` stay. Each string of
    ``whole`` is a chunk of its own wherever it stands in a row; of those that overlap,
    the leftmost counts, and then the longest.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], after_letters: bool,
                 alone: bytes = b"", keep: int = 150_000, whole: tuple[bytes, ...] = ()) -> None:
        self.encode, self.after_letters, self.alone, self.keep, self.whole = encode, after_letters, alone, keep, whole
        self.any_whole = re.compile(b"|".join(map(re.escape, sorted(whole, key=len, reverse=True))))
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def starts(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where chunks start, those of whole strings included."""
        starts = chunk_starts(flat, offsets, self.after_letters, self.alone)
        data = flat.tobytes() if self.whole else b""
        if not any(w in data for w in self.whole):
            return starts
        rows = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        spans = [found.span() for a, b in rows for found in self.any_whole.finditer(data, a, b)]
        first, last = np.array(spans, np.int64).reshape(-1, 2).T
        inside = np.searchsorted(first, starts, "left") > np.searchsorted(last, starts, "right")
        starts = np.union1d(starts[~inside], np.concatenate((first, last)))
        return starts[starts < len(flat)]

    def ids(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids as one array, and each row's offset in it (n + 1)."""
        if not len(flat):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        starts = self.starts(flat, offsets)
        bounds = np.append(starts, len(flat)).astype(np.int64)
        chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(flat))]).dictionary_encode()
        words, codes = chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), chunks.indices.to_numpy()
        if len(self.known) > self.keep:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        unseen = [w for w in words if w not in known]
        known.update((w, older[w]) for w in unseen if w in older)
        new = [w for w in unseen if w not in known]
        known.update(zip(new, self.encode(new), strict=True))
        each = [known[w] for w in words]
        length = np.fromiter(map(len, each), np.int64, len(each)) // 4
        start = np.cumsum(length) - length
        table = np.frombuffer(b"".join(each), np.int32)
        size = length[codes]
        end = np.cumsum(size)
        at = np.repeat(start[codes] - (end - size), size)
        at += np.arange(len(at))
        return table[at], np.concatenate(([0], end))[np.searchsorted(starts, offsets)]
