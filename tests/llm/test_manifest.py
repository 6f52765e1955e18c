"""The hash-tree manifest against trees built one by one."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from clickpulse.llm import manifest
from clickpulse.llm.manifest import verify_rows, write_manifest
from clickpulse.session import new_work_dir
from tests.llm.made_documents import SCHEMA, documents, odd_texts

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def tree(hashes):
    """The top of a tree and, for each leaf, what stands left and right of it on every level."""
    at, paths = list(range(len(hashes))), [[] for _ in hashes]
    while len(hashes) > 1:
        for path, k in zip(paths, at, strict=True):
            run = hashes[k // 3 * 3:k // 3 * 3 + 3]
            path.append(("".join(run[:k % 3]), "".join(run[k % 3 + 1:])))
        at, hashes = [k // 3 for k in at], [digest("".join(hashes[k:k + 3])) for k in range(0, len(hashes), 3)]
    return hashes[0], paths


def expected(rows, received):
    groups = {}
    for r in rows:
        groups.setdefault(r["source"], []).append(r)
    ordered = [sorted(groups[g], key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf(r)))
               for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    trees = [tree([leaf(r) for r in g]) for g in ordered]
    root, tops = tree([t[0] for t in trees])
    for group, (subroot, paths), top in zip(ordered, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            found = [leaf(r) for r in received if r["doc_id"] == row["doc_id"]]
            folded = leaf(row) if leaf(row) in found else min(found, default=None)
            for left, right in path + top:
                folded = folded and digest(left + folded + right)
            proof = digest("".join(left + right for left, right in path + top))
            yield row["doc_id"], leaf(row), subroot, root, proof, folded, folded == root


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(x is not None, x) for x in r])


@pytest.mark.parametrize("wide", [40_000, 10])  # with 10, the nodes near the leaves are joined, not broadcast
def test_climbs_match_trees_built_by_hand(spark, monkeypatch, wide):
    monkeypatch.setattr(manifest, "WIDE", wide)
    odd = [(None, "t", None, None, None), (None, "t", None, None, None), (7, "again", "xx", "s1", 5), (500, "é\n", None, "ß", -3)]
    docs = documents(spark, odd_texts() * 2).union(spark.createDataFrame(odd, SCHEMA)).withColumn("hash", F.lit("a clashing name"))
    received = docs.where("doc_id is null or doc_id != 4").withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    folder = new_work_dir(spark, "test-manifest")
    root = write_manifest(docs, folder, COLUMNS)
    want = list(expected(docs.collect(), received.collect()))
    assert in_order(verify_rows(received, folder, COLUMNS).collect()) == in_order(want) and root == want[0][3]
    assert {r[-1] for r in want} == {True, False}


def test_small_datasets(spark):
    for rows, root in ((0, None), (1, "leaf")):
        docs, folder = documents(spark, ["only"]).limit(rows), new_work_dir(spark, "test-manifest")
        made = write_manifest(docs, folder, COLUMNS)
        found = verify_rows(docs, folder, COLUMNS).collect()
        assert len(found) == rows and all(r["verified"] and r["leaf"] == r["subroot"] == r["root"] == made for r in found)
        assert (made is None) == (root is None)
