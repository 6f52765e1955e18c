"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clickpulse.llm import spelling
from clickpulse.llm.spelling import near_words, spelling_forms, words_of
from tests.llm.made_documents import documents


def apart(a, b):
    """Whether exactly one inserted, deleted or replaced character turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def vocabulary():
    draw = random.Random(4)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 9))) for _ in range(500)}
    return sorted(words | {"a", "aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "x" * 40, "x" * 41, "x" * 20 + "y" + "x" * 19, "日本", "日", "😀b"})


@pytest.mark.parametrize("entries", [500_000, 300])
def test_near_words_match_all_pairs(spark, monkeypatch, entries):
    monkeypatch.setattr(spelling, "ENTRIES", entries)
    words = vocabulary()
    table = spark.createDataFrame([(w, k) for k, w in enumerate(words)] + [("", 1), (None, 1)], "word string, n long")
    found = Counter(tuple(r) for r in near_words(table).collect())
    assert found == Counter((a, b, k) for a in words for k, b in enumerate(words) if apart(a, b))


def test_forms_lead_to_the_usual_spelling(spark):
    counts = {"receive": 1000, "recieve": 3, "receve": 9, "recceive": 100, "reccceive": 10, "reccceivex": 1, "believe": 5, "beliebe": 5,
              "notebook": 19, "notebok": 2, "notebooks": 190, "short": 50}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 5
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_forms(spark.createDataFrame(rows, "word string")).collect()}
    assert found == {
        "receive": (None, "receive", 1000, 1, None), "recieve": (None, "recieve", 3, 0, None),
        "recceive": ("receive", "receive", 100, 2, 1000), "reccceive": ("recceive", "receive", 10, 1, 100),
        "believe": (None, "believe", 5, 1, None), "beliebe": (None, "beliebe", 5, 1, None),
        "notebook": ("notebooks", "notebooks", 19, 2, 190), "notebok": (None, "notebok", 2, 1, None), "notebooks": (None, "notebooks", 190, 1, None)}
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = documents(spark, ["ÀBCdefg, 12abcdefgh34 short Straßen-Verkehr\nabcdefg日", None, ""])
    assert sorted(r["word"] for r in words_of(docs).collect()) == ["abcdefg", "abcdefgh", "straßen", "verkehr", "Àbcdefg"]
