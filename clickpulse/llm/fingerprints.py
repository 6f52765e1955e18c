"""Quartile bucket digests of whole texts, and how alike two digests are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from clickpulse.llm.text_arrays import SLICE_BYTES, text_bytes

BUCKETS = 256
#: Byte distances of the triplets counted at each position.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
#: Mean difference of two digests with independent quartiles; the score ends there.
UNRELATED = BUCKETS * 1.25


def digests(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of bytes for each text: a length code, then two bits for each bucket."""
    rows, size = len(offsets) - 1, np.diff(offsets)
    counts = np.zeros(rows * BUCKETS, np.int64)
    row = np.repeat(np.arange(rows, dtype=np.uint32) * np.uint32(BUCKETS), size)
    left = np.repeat(offsets[1:], size) - np.arange(len(flat))  # bytes of the text from here on
    wide = flat.astype(np.uint32)
    for salt, (i, j, k) in enumerate(TRIPLETS):
        n = max(len(flat) - k, 0)
        mixed = (wide[i:i + n] * np.uint32(0x9E3779B1) ^ wide[j:j + n] * np.uint32(0x85EBCA77)
                 ^ wide[k:k + n] * np.uint32(0xC2B2AE3D)) + np.uint32(salt * 0x27D4EB2F)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        bucket = (mixed >> np.uint32(24)) + row[:n]
        counts += np.bincount(bucket[left[:n] > k], minlength=len(counts))
    counts = counts.reshape(rows, BUCKETS)
    cuts = np.partition(counts, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1], axis=1)
    codes = sum((counts > cuts[:, [q]]).astype(np.uint8) for q in (BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1))
    packed = codes.reshape(rows, -1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    length = np.minimum(np.floor(8 * np.log2(size + 1.0)), 255).astype(np.uint8)
    return np.concatenate([length[:, None], packed.astype(np.uint8)], axis=1)


@F.arrow_udf(StringType())
def _fingerprint(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in parts:
        flat, offsets = text_bytes(texts)
        out, first = [], 0
        while first < len(texts):
            last = min(max(int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1, first + 1), len(texts))
            out += [d.tobytes().hex() for d in digests(flat[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])]
            first = last
        yield pa.array(out, pa.string())


def fingerprint(text: Column | str) -> Column:
    """The digest of a text in lowercase hex: equal texts have equal digests.

    Triplets of bytes a few positions apart are hashed into 256 buckets. The digest
    holds each bucket's quartile among the text's counts and the length on a log scale. A null
    counts as an empty text; texts under three bytes differ by length alone.
    """
    return _fingerprint(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=float)
    x, y = (np.frombuffer(bytes.fromhex("".join(s)), np.uint8).reshape(len(a), -1) for s in (a, b))
    shifts = np.array([6, 4, 2, 0], np.uint8)
    quartiles = [(z[:, 1:, None] >> shifts & 3).astype(np.int8) for z in (x, y)]
    apart = np.abs(quartiles[0] - quartiles[1]).sum(axis=(1, 2), dtype=np.int64)
    length = np.abs(x[:, 0].astype(np.int64) - y[:, 0])
    return pd.Series(1 - np.minimum((apart + length) / UNRELATED, 1.0))


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, from 0 (as far apart as unrelated data, or
    farther) to 1 (equal). A null fingerprint counts as that of an empty text."""
    empty = digests(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].tobytes().hex()
    return _likeness(*(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(empty)) for c in (a, b)))
