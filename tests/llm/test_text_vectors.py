"""Fingerprints and language vectors against versions that take one triplet at a time."""

from __future__ import annotations

import math

import numpy as np

from clickpulse.llm import language_id as L
from clickpulse.llm.fingerprints import fingerprint, likeness
from clickpulse.llm.text_arrays import text_bytes
from tests.llm.made_documents import documents, odd_texts, prose

WORD = 2**32


def plain_fingerprint(text):
    """A length code and the quartile of each of 256 buckets."""
    data, counts = (text or "").encode(), [0] * 256
    for salt, (i, j, k) in enumerate([(0, 1, 2), (0, 1, 3), (0, 2, 4)]):
        for p in range(len(data) - k):
            x = data[p + i] * 0x9E3779B1 % WORD ^ data[p + j] * 0x85EBCA77 % WORD ^ data[p + k] * 0xC2B2AE3D % WORD
            x = (x + salt * 0x27D4EB2F) % WORD
            x = (x ^ x >> 15) * 0x2C1B3C6D % WORD
            counts[x >> 24] += 1
    cuts = [sorted(counts)[q] for q in (63, 127, 191)]
    return min(math.floor(8 * math.log2(len(data) + 1)), 255), [sum(c > cut for cut in cuts) for c in counts]


def test_fingerprints_match_a_plain_count(spark):
    texts = [*odd_texts(), prose(11, 400_000)]  # the last is longer than a slice
    found = documents(spark, texts).select("doc_id", fingerprint("text").alias("print"))
    prints = {r["doc_id"]: r["print"] for r in found.collect()}
    plain = [plain_fingerprint(t) for t in texts]
    for k, (length, quartiles) in enumerate(plain):
        data = bytes.fromhex(prints[k])
        assert data[0] == length
        assert [data[1 + b // 4] >> 6 - 2 * (b % 4) & 3 for b in range(256)] == quartiles, k
    pairs = [(a, b) for a in range(len(texts)) for b in range(a, len(texts), 5)]
    rows = spark.createDataFrame([(a, b, prints[a], prints[b]) for a, b in pairs], "a long, b long, x string, y string")
    for r in rows.select("a", "b", likeness("x", "y").alias("likeness")).collect():
        (la, qa), (lb, qb) = plain[r["a"]], plain[r["b"]]
        apart = sum(abs(x - y) for x, y in zip(qa, qb, strict=True)) + abs(la - lb)
        assert math.isclose(r["likeness"], 1 - min(apart / 320, 1))


def test_fingerprints_of_an_empty_table(spark):
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_language_vectors_match_a_plain_sum():
    import pyarrow as pa

    texts = ["", "12 !", "a", "Été à Paris", "the cat. THE CAT", "日本語 text", prose(3, 200), *[prose(k, 5) for k in range(150)]]
    flat, offsets = text_bytes(pa.array(texts))
    found = np.concatenate([v for _, _, v in L.text_vectors(flat, offsets)])
    letters = L._letter_vectors()[2].astype(int)
    for text, vector in zip(texts, found, strict=True):
        codes = [0, *(int(L._letter_codes()[ord(c)]) for c in text), 0]
        total = np.zeros(L.DIMENSIONS)
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            if b:
                total += np.roll(letters[a], 2) * np.roll(letters[b], 1) * letters[c]
        assert np.allclose(vector, total / max(np.linalg.norm(total), 1e-9), atol=1e-5), text[:20]


def test_languages_of_an_empty_table(spark):
    docs = documents(spark, ["some words of a text"] * 3)
    assert L.identify_languages(docs.limit(0), L.language_profiles(docs)).collect() == []
