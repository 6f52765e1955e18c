"""Text operators against brute-force versions and the tokenizer libraries."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from clickpulse.llm.fingerprints import fingerprint, likeness
from clickpulse.llm.language_id import identify_languages, language_profiles
from clickpulse.llm.near_copies import drop_near_copies, near_copy_groups
from clickpulse.llm.packing import cut_windows, pack_documents
from clickpulse.llm.piece_codec import encode_pieces
from clickpulse.llm.repeated_text import remove_repeats
from clickpulse.llm.token_files import BLOCK, file_bytes, TokenFile, read_token_files, write_token_files
from clickpulse.session import new_work_dir
from tests.llm.made_documents import documents, odd_texts, prose

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def rows_of(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_repeats_match_a_count_of_all_windows(spark):
    texts, length = odd_texts(), 60
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[k:k + length] for b in data for k in range(len(b) - length + 1))
    found = rows_of(remove_repeats(documents(spark, texts), length, raw=True))
    assert len(found) == len(texts)
    for k, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - length + 1):
            if seen[b[s:s + length]] > 1:
                gone[s:s + length] = True
        assert bytes(found[k]["text"]) == bytes(np.frombuffer(b, np.uint8)[~gone]), k
        assert found[k]["n_removed"] == gone.sum()
        assert found[k]["n_spans"] == (gone & ~np.concatenate(([False], gone[:-1]))).sum()


def test_repeats_keep_columns_nulls_and_whole_characters(spark):
    docs = documents(spark, ["é" * 40, "x" + "é" * 40, None]).withColumnRenamed("source", "n_spans")
    found = rows_of(remove_repeats(docs, 20))
    assert found[2]["text"] is None and found[1]["text"] == "x"
    twice = docs.union(docs).where("doc_id = 1")
    assert [r["text"] for r in remove_repeats(twice, 20).collect()] == ["", ""]
    assert remove_repeats(docs.limit(0), 20).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_match_all_pairs(spark, percent):
    texts = odd_texts() + [prose(20, 50) + " " + prose(30 + k, 6) for k in range(12)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = rows_of(near_copy_groups(documents(spark, texts), percent))
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in found.items()} == {
        k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}


def test_one_row_stays_of_repeated_rows(spark):
    docs = documents(spark, [prose(1, 30), None, ""])
    left = drop_near_copies(docs.union(docs))
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 1, 2] and left.columns == docs.columns
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_long_lists_are_linked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("clickpulse.llm.near_copies.MEMBERS", 4)
    base = prose(5, 100).split(" ")
    texts = [" ".join([*base[:k], "edit", *base[k + 1:]]) for k in range(0, 100, 5)]
    found = near_copy_groups(documents(spark, texts), 85)
    assert {r["component_id"] for r in found.collect()} == {0}


def test_pieces_match_the_library(spark):
    import sentencepiece

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    model, texts = sentencepiece.SentencePieceProcessor(model_file=path), [*odd_texts(), "     a", " b" + " " * 33]
    found = rows_of(encode_pieces(documents(spark, texts), path))
    for k, text in enumerate(texts):
        ids = model.encode(text or "")
        assert (found[k]["ids"], found[k]["decoded"]) == (ids, model.decode(ids)), k


def library_ids(name, texts, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/{name}")
    tokenizer.encode_special_tokens = True
    return [e.ids + [end] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_files_round_trip_in_key_order(spark):
    texts, folder = odd_texts(), new_work_dir(spark, "test-token-files")
    write_token_files(documents(spark, texts), f"{TOKENIZERS}/word_bpe_49k.json", folder, end_id=2)
    found, crcs, start = rows_of(read_token_files(spark, folder)), rows_of(read_token_files(spark, folder, digests=True)), 0
    for k, ids in enumerate(library_ids("word_bpe_49k.json", texts, 2)):
        assert (found[k]["start"], found[k]["n_tokens"], found[k]["ids"]) == (start, len(ids), ids)
        assert crcs[k]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = new_work_dir(spark, "test-token-files")
    write_token_files(documents(spark, texts).limit(0), f"{TOKENIZERS}/word_bpe_49k.json", empty)
    assert read_token_files(spark, empty).count() == 0


def test_special_tokens_in_texts_get_their_own_ids(spark):
    from tokenizers import Tokenizer

    # made up for the test: texts that hold the strings of special tokens, whole, cut short and side by side
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|startoftext|><|endoftext|>  Y's \n<|endoftext|>", "é <|endof", "text|> z",
             "<<|endoftext|>>", "<|ENDOFTEXT|>", "don<|endoftext|>'t 日本 <|endoftext|>\u3000 12", None, *odd_texts()]
    docs, folder = documents(spark, texts).coalesce(1), new_work_dir(spark, "test-token-files")
    whole = lambda name, end: [e.ids + [end] for e in Tokenizer.from_file(f"{TOKENIZERS}/{name}").encode_batch(
        [t or "" for t in texts], add_special_tokens=False)]
    write_token_files(docs, f"{TOKENIZERS}/word_bpe_49k.json", folder, end_id=2, special_tokens=True)
    found = rows_of(read_token_files(spark, folder))
    assert [found[k]["ids"] for k in range(len(texts))] == whole("word_bpe_49k.json", 2)
    pieces = pack_documents(docs, f"{TOKENIZERS}/byte_bpe_50k.json", 256, end_id=1, special_tokens=True).collect()
    packed = [[i for p in sorted(pieces, key=lambda p: p["start"]) if p["doc_id"] == k for i in p["ids"]] for k in range(len(texts))]
    assert packed == whole("byte_bpe_50k.json", 1)


def test_blocks_hold_any_ids_and_serve_any_span():
    import pyarrow as pa

    draw = np.random.default_rng(0)
    ids = np.concatenate([draw.integers(0, 2**k, 300) for k in (0, 1, 7, 16, 31, 32)] + [[2**32 - 1, 0]]).astype(np.uint32)
    file = TokenFile(pa.BufferReader(file_bytes(np.array([5]), np.array([len(ids)]), ids)))
    assert (file.ids(0, len(ids)) == ids).all() and not len(file.ids(9, 9))
    for first in (0, 1, BLOCK - 1, BLOCK, 1000):
        assert (file.ids(first, first + 300) == ids[first:first + 300]).all()


def test_packing_keeps_every_id_once_and_in_order(spark):
    texts, width = odd_texts(), 256
    pieces = pack_documents(documents(spark, texts).coalesce(1), f"{TOKENIZERS}/byte_bpe_50k.json", width, end_id=1).collect()
    for k, ids in enumerate(library_ids("byte_bpe_50k.json", texts, 1)):
        own = sorted((p for p in pieces if p["doc_id"] == k), key=lambda p: p["start"])
        assert [i for p in own for i in p["ids"]] == ids and {p["doc_tokens"] for p in own} == {len(ids)}
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]] and p["length"] == len(p["ids"])
        filled[p["sequence_id"]] += p["length"]
    assert max(filled.values()) <= width


def test_windows_are_the_cheapest():
    draw = np.random.default_rng(3)
    for _ in range(60):
        places = np.cumsum(draw.integers(1, 300, 12))
        cost = draw.choice([0, 24], 12)
        best = {0: 0}
        for at, penalty in zip(places.tolist(), cost.tolist(), strict=True):
            best[at] = penalty + min(v + (1 if at - p in (256, 512) else 1024 - at + p) for p, v in best.items() if at - p <= 1024)
        cuts = cut_windows(places, cost, 1024).tolist()
        extra = dict(zip(places.tolist(), cost.tolist(), strict=True))
        total = sum(extra[b] + (1 if b - a in (256, 512) else 1024 - b + a) for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        assert total == best[int(places[-1])]


def test_fingerprints_tell_edits_from_other_texts(spark):
    texts = [prose(1, 300), prose(1, 200), "日本" * 500, None, "", "ab"]
    found = documents(spark, texts).select("doc_id", fingerprint("text").alias("f"))
    prints = {r["doc_id"]: r["f"] for r in found.collect()}
    assert prints[3] == prints[4] != prints[5]
    pairs = spark.createDataFrame([(prints[0], prints[0]), (prints[0], prints[1]), (prints[0], prints[2]), (None, prints[4])], "a string, b string")
    same, edited, other, empty = (r[0] for r in pairs.select(likeness("a", "b")).collect())
    assert same == empty == 1 and 0 <= other < edited < 1


def test_languages_are_learned_from_labels(spark):
    words = {"aa": "the cat sat on that mat and then went there", "bb": "der hund und die katze sind nicht zu hause"}
    rows = [(k, " ".join(np.random.default_rng(k).permutation(words[lang].split())), lang)
            for k, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 34", "bb"), (92, "the mat", None)], "doc_id long, text string, lang string")
    found = rows_of(identify_languages(docs, language_profiles(docs)))
    assert all(found[k]["lang_pred"] == lang for k, _, lang in rows)
    assert {found[k]["lang_pred"] for k in (90, 91)} == {"und"} and found[92]["lang_pred"] == "aa"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    unlabelled = identify_languages(docs, language_profiles(docs.limit(0)))
    assert {r["lang_pred"] for r in unlabelled.collect()} == {"und"}
