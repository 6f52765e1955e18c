"""The pipeline's stages, each on its own input, and all together."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from clickpulse.llm.repeated_text import remove_repeats
from tests.llm.made_documents import documents, odd_texts, prose


def texts_of(frame):
    return {r["doc_id"]: r["text"] for r in frame.collect()}


def letters(seed, size):
    """Made up for the test: random letters of no language."""
    return "".join(np.random.default_rng(seed).choice(list("abcdefghijklmnopqrstuvwxyz "), size))


def test_only_long_texts_must_resemble_a_language(spark):
    texts = [*[prose(k, 100 + k) for k in range(60)], "Avec.", "Q", letters(1, 1000), letters(2, 30_000), None, "12 + 3", ""]
    kept = texts_of(P.keep_known_languages(spark, documents(spark, texts), ""))
    assert set(kept) == set(range(62)) and all(kept[k] == texts[k] for k in kept)


def test_one_copy_of_a_passage_stays(spark):
    passage, long = prose(1, 90), prose(99, 300_000)  # the last text is longer than a slice of 1 MB
    texts = [*[f"{prose(10 + k, 30)} {passage} {prose(40 + k, 30)}" for k in range(8)], passage, long, prose(98, 20) + long[500_000:501_000]]
    left = texts_of(P.cut_repeated_passages(spark, documents(spark, texts), ""))
    assert sum(passage in t for t in left.values()) == 1 and sum(long[500_000:501_000] in t for t in left.values()) == 1
    assert all(texts[k][:100] == left[k][:100] and texts[k][-100:] == left[k][-100:] for k in range(8))
    assert len(long) > 1 << 20 and len(left[9]) >= len(long) - 1000


def test_the_first_of_equal_windows_stays(spark):
    texts, length = odd_texts(), 60
    docs = documents(spark, texts)
    hashes = docs.select("doc_id", F.xxhash64(*docs.columns), F.xxhash64(F.lit(1), *reversed(docs.columns))).collect()
    order = {r[0]: tuple(r)[1:] for r in hashes}
    places = defaultdict(list)
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            places[data[k:k + length]].append((order[doc], k, doc))
    left = {r["doc_id"]: bytes(r["text"]) for r in remove_repeats(docs, length, raw=True, keep_one=True).collect()}
    for doc, text in enumerate(texts):
        data = np.frombuffer((text or "").encode(), np.uint8)
        gone = np.zeros(len(data), bool)
        for window in places.values():
            for _, k, found in sorted(window)[1:]:
                if found == doc:
                    gone[k:k + length] = True
        assert left[doc] == data[~gone].tobytes(), doc


@pytest.mark.parametrize("number", range(len(P.STAGES)))
def test_stages_take_empty_tables(spark, number):
    stage, docs = P.STAGES[number][1], documents(spark, ["x"]).limit(0)
    found = stage(spark, docs, "")
    assert found.count() == 0 and (number == len(P.STAGES) - 1 or found.columns == docs.columns)


def test_a_whole_run_keeps_clean_documents(spark, tmp_path):
    texts = [*odd_texts(), *[prose(100 + k, 80) for k in range(40)]]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = P.run(spark, str(tmp_path)).collect()
    packed = {p["doc_id"] for p in pieces}
    assert set(range(len(odd_texts()), len(texts))) <= packed and not {0, 1, 2, 3} & packed
    assert os.environ.get("TOKENIZER_DIR")
