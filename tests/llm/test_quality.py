"""Quality rules and perplexity against slow versions of the same."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from clickpulse.llm import perplexity
from clickpulse.llm.quality_rules import judge_quality, text_measures
from clickpulse.llm.text_arrays import text_bytes
from tests.llm.made_documents import documents, odd_texts, prose


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if seen[w] > 1 for i in range(5)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(repeated))


ODD = [*odd_texts(), "a\n\na\na \n b\n", "x\n", "\nx", "one two three four five " * 3, "|#|\r\n|#|\r\n<é>", "A b c d e a b c d e"]


def test_measures_match_a_slow_count():
    import pyarrow as pa

    for texts in (ODD, [None, ""], []):
        found = text_measures(*text_bytes(pa.array(texts, pa.string())))
        assert list(zip(*(found[m].tolist() for m in found), strict=True)) == [measured(t or "") for t in texts]


def slow_bits(texts):
    """Interpolated modified Kneser-Ney by dictionaries; each text by the model of the other half."""
    import zlib

    data = [(t or "").encode() for t in texts]
    half = [zlib.crc32(b) % 2 for b in data]
    grams = [[(b"\n" * 4 + b)[k:k + 5] for k in range(len(b))] for b in data]
    models = []
    for h in (0, 1):
        counts = {5: Counter(g for gs, own in zip(grams, half, strict=True) if own == h for g in gs)}
        for n in (4, 3, 2, 1):
            counts[n] = Counter(g[1:] for g in counts[n + 1])
        levels = {}
        for n, c in counts.items():
            times = Counter(c.values())
            share = times[1] / (times[1] + 2 * times[2]) if times[1] else 0
            fitted = [k - (k + 1) * share * times[k + 1] / max(times[k], 1) for k in (1, 2, 3)]
            off = [0.0, *[d if 0 < d < k else k / 2 for k, d in zip((1, 2, 3), fitted, strict=True)]]
            total, left = Counter(), Counter()
            for g, k in c.items():
                total[g[:-1]] += k
                left[g[:-1]] += off[min(k, 3)]
            levels[n] = c, off, total, left
        models.append(levels)

    def chance(levels, gram):
        if not gram:
            return 1 / 256
        c, off, total, left = levels[len(gram)]
        lower = chance(levels, gram[1:])
        if not total[gram[:-1]]:
            return lower
        return (c[gram] - off[min(c[gram], 3)] + left[gram[:-1]] * lower) / total[gram[:-1]]

    return [sum(-math.log2(chance(models[1 - h], g)) for g in gs) / max(len(gs), 1) for gs, h in zip(grams, half, strict=True)]


@pytest.mark.parametrize("limit", [128 << 20, 0])  # with 0, texts are sent their n-grams block by block
def test_perplexity_matches_a_slow_model(spark, monkeypatch, limit):
    monkeypatch.setattr(perplexity, "MODEL_BYTES", limit)
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 10_000)
    texts = [*ODD, *[prose(k, 40) for k in range(40)]]
    found = perplexity.with_text_bits(documents(spark, texts), lambda flat, offsets: {"rows": np.diff(offsets)}, "rows long", ["doc_id"])
    bits = {r["doc_id"]: r["bits"] for r in found.collect()}
    assert [bits[k] for k in range(len(texts))] == pytest.approx(slow_bits(texts), abs=1e-4)


def test_noise_is_rejected_and_prose_stays(spark):
    noise = "".join(np.random.default_rng(1).choice(list("qxzjkvw bdfgh"), 900))  # made up: random letters
    texts = [*[prose(k, 60 + k) for k in range(200)], "word " * 9, noise, "the same words here again " * 40, None]
    docs = documents(spark, texts).withColumnRenamed("n_chars", "kept")
    found = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    assert sum(found[k]["kept"] for k in range(200)) >= 198
    assert not any(found[k]["kept"] for k in range(200, 204)) and found[200]["highest"] is None
    assert [found[k]["base_failed"] for k in (200, 201, 202, 203)] == [True, False, True, True]
    assert judge_quality(docs.limit(0)).count() == 0 and judge_quality(docs.union(docs).where("doc_id = 7")).count() == 2
