"""Byte-pair merging of many words at once, on flat arrays.

Every round looks up the rank of each adjacent pair, takes the smallest rank in each
word (a segmented minimum), merges all its places at once from the left, and closes
the gaps. Words without a pair left are done.
"""

from __future__ import annotations

import numpy as np

NO_PAIR = np.int32(2**31 - 1)


class PairTable:
    """Rank and merged symbol of each pair, in an open-addressing hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray) -> None:
        keys = self._key(left, right)
        self.bits = max(8, int(len(keys) * 8).bit_length())
        size = 1 << self.bits
        self.keys = np.full(size, -1, np.int64)
        self.rank = np.full(size, NO_PAIR, np.int32)
        self.merged = np.full(size, -1, np.int32)
        slot, rest = self._slot(keys), np.arange(len(keys))
        while len(rest):
            free = self.keys[slot[rest]] == -1
            _, first = np.unique(slot[rest[free]], return_index=True)
            put = rest[free][first]
            self.keys[slot[put]] = keys[put]
            self.rank[slot[put]], self.merged[slot[put]] = rank[put], merged[put]
            rest = np.setdiff1d(rest, put)
            slot[rest] = (slot[rest] + 1) % size
        ranks, counts = np.unique(rank[np.unique(merged, return_index=True)[1]], return_counts=True)
        #: Ranks that several merged symbols share: only the leftmost place may merge.
        self.tied = ranks[counts > 1]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The table slot of each pair; of an unknown pair, an empty one."""
        keys = self._key(left, right)
        slot = self._slot(keys)
        found = self.keys[slot]
        rest = np.flatnonzero((found != keys) & (found != -1))
        while len(rest):
            slot[rest] = (slot[rest] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slot[rest]]
            rest = rest[(found != keys[rest]) & (found != -1)]
        return slot


def merge_words(symbols: np.ndarray, lengths: np.ndarray, table: PairTable,
                one_by_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word (``lengths`` symbols, one at least) until no pair is left;
    returns the symbols and lengths in the same order.

    Merging all places of a pair at once equals merging them one by one unless the
    first merge makes a pair of smaller rank. A word where that shows is merged again
    with ``one_by_one``.
    """
    word = np.arange(len(lengths))
    original, original_start = symbols, np.cumsum(lengths) - lengths
    last = np.full(len(lengths), -1, np.int32)
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    again: list[np.ndarray] = []
    while len(word):
        start = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(word)), lengths)
        slot = np.zeros(len(symbols), np.int64)
        rank = np.full(len(symbols), NO_PAIR, np.int32)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        slot[inner] = table.find(symbols[inner], symbols[inner + 1])
        rank[inner] = table.rank[slot[inner]]
        least = np.minimum.reduceat(rank, start)
        back = least < last if not one_by_one else np.zeros(len(word), bool)
        over = (least == NO_PAIR) | back
        if over.any():
            again.append(word[back])
            end = over & ~back
            done.append((word[end], lengths[end], symbols[end[owner]]))
            stay = ~over
            inside = stay[owner]
            symbols, rank, slot = symbols[inside], rank[inside], slot[inside]
            word, lengths, least, last = word[stay], lengths[stay], least[stay], last[stay]
            owner = np.repeat(np.arange(len(word)), lengths)
            if not len(word):
                break
        hit = np.flatnonzero(rank == least[owner])
        follows = np.zeros(len(hit), bool)
        follows[1:] = (hit[1:] == hit[:-1] + 1) & (owner[hit[1:]] == owner[hit[:-1]])
        run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(hit))))
        take = (np.arange(len(hit)) - run) % 2 == 0
        single = np.isin(least, table.tied) if not one_by_one else np.ones(len(word), bool)
        if single.any():
            first = np.ones(len(hit), bool)
            first[1:] = owner[hit[1:]] != owner[hit[:-1]]
            take &= first | ~single[owner[hit]]
        hit = hit[take]
        symbols[hit] = table.merged[slot[hit]]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        lengths = lengths - np.bincount(owner[hit], minlength=len(word))
        symbols = symbols[keep]
        last = np.where(single, -1, least)
    redo = np.concatenate(again) if again else np.zeros(0, np.int64)
    if len(redo):
        size = np.append(original_start, len(original))[redo + 1] - original_start[redo]
        at = np.repeat(original_start[redo] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        merged, size = merge_words(original[at].copy(), size, table, one_by_one=True)
        done.append((redo, size, merged))
    if not done:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    word, size = np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])
    symbols = np.concatenate([d[2] for d in done])
    order = np.argsort(word)
    begin, size = (np.cumsum(size) - size)[order], size[order]
    at = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(len(symbols))
    return symbols[at], size


def merge_in_runs(symbols: np.ndarray, lengths: np.ndarray, table: PairTable,
                  run: int = 60_000) -> tuple[np.ndarray, np.ndarray]:
    """:func:`merge_words` over runs of about ``run`` symbols, which stay in the
    processor's cache."""
    end = np.cumsum(lengths)
    cuts = np.unique(np.searchsorted(end, np.arange(run, len(symbols), run)))
    cuts = np.unique(np.concatenate(([0], cuts, [len(lengths)])))
    at = np.concatenate(([0], end))
    parts = [merge_words(symbols[at[a]:at[b]].copy(), lengths[a:b], table)
             for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
