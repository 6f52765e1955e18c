"""Operators on addresses, vectors, graphs and archives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.fixity import audit_replicas, warc_record
from clickpulse.llm.queries import URL_RULES
from clickpulse.llm.url_filter import UrlRule, alias_edges, judge_urls
from clickpulse.llm.vector_search import top_inner_products, whole_components


def test_components_reach_along_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(0, 20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 200), (None, 3), (5, 4)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100)}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_longest_rule_wins(spark):
    urls = {0: "http://WWW.Example.com/en/1?x#y", 1: "https://a.example.com/en/", 2: "http://example.com/en", 3: "http://m.x.net/es/9",
            4: "http://x.net/de/", 5: "no scheme", 6: None, 7: "http://badexample.com/en/1", 8: "ftp://net/fr/?q", 9: "http://x.org"}
    pages = spark.createDataFrame([(k, u, None) for k, u in urls.items()], "page_id long, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, URL_RULES, alias_edges(pages)).collect()}
    assert found == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("a.example.com", "/en/", "example.com/en/", "block"),
        2: ("example.com", "/en", "com/", "allow"), 3: ("m.x.net", "/es/9", "net/es/", "block"), 4: ("x.net", "/de/", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("badexample.com", "/en/1", "com/", "allow"),
        8: ("net", "/fr/", "net/fr/", "block"), 9: ("x.org", "", None, "allow")}


def test_blocks_reach_aliases_and_allows_outrank_them(spark):
    link = '<html><link href="{}" rel="canonical">'.format
    pages = spark.createDataFrame([
        (1, "http://a.org/x", link("http://b.org/y")), (2, "http://b.org/y?page=2", '<meta http-equiv=refresh content="0; url=http://bad.org/z/">'),
        (3, "http://c.org/", link("http://bad.org/z")), (4, "http://d.org/q", link("http://e.org/")), (5, "http://e.org", link("http://good.org/")),
        (6, "http://f.org/1", link("/2")), (7, "http://e.org/other", None), (8, "http://e.org/#top", link("http://bad.org/z"))],
        "page_id long, url string, html string")
    rules = [UrlRule("block", "bad.org", "/z"), UrlRule("allow", "good.org", "/")]
    verdicts = lambda rows: {r["page_id"]: r["verdict"] for r in judge_urls(rows, rules, alias_edges(rows)).collect()}
    assert verdicts(pages.where("page_id < 4 or page_id = 6")) == {1: "block", 2: "block", 3: "block", 6: "allow"}
    assert set(verdicts(pages).values()) == {"allow"}  # page 8 joins both groups, and one address is allowed


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    data = draw.normal(size=(900, 8)).round(2)
    data[300:600] = data[300]  # a third of all rows share one vector
    rows = [(k, x.tolist()) for k, x in enumerate(data)] + [(1000, None), (1001, [1.0, None] * 4), (1002, [float("nan")] * 8),
                                                          (1003, [float("inf")] * 8), (1004, [1.0]), (1005, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", whole_components(F.col("embedding"), 1024).alias("vector"))
    found = top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), 10, cells=16, block=64)
    whole, expected = np.floor(1024 * data).astype(np.int64), set()
    for q in range(0, 900, 100):
        score = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(900), -score)) if k != q][:10]
        expected |= {(q, n + 1, int(k), int(score[k])) for n, k in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected
    few = vectors.where("vec_id < 3")
    assert top_inner_products(few, few).count() == 6 and top_inner_products(few.limit(0), few).count() == 0


def test_audit_names_every_damaged_record(spark):
    records = spark.range(400).select(
        F.concat(F.lit("w"), F.col("id") % 3).alias("archive"), (F.col("id") * 40_000).alias("offset"),
        warc_record(F.lit("response"), F.concat(F.lit("http://x/"), "id"), F.repeat(F.lit("body"), 9)).alias("record"))
    bad = F.col("offset") / 40_000
    replica = (records.where(bad != 7).withColumn("record", F.when(bad.isin(11, 399), F.lit(b"damaged")).otherwise(F.col("record")))
               .union(spark.createDataFrame([("new", 5, bytearray(b"x")), (None, 1, None)], "archive string, offset long, record binary")))
    found = {(r["archive"], r["offset"] // 40_000): r["state"] for r in audit_replicas(records, replica).collect()}
    assert found == {("w1", 7): "missing", ("w2", 11): "changed", ("w0", 399): "changed", ("new", 0): "extra"}
    assert audit_replicas(records, records.repartition(5)).count() == 0 and audit_replicas(records.limit(0), records.limit(0)).count() == 0


def test_a_zero_vector_gets_all_rows_of_a_small_table(spark):
    vectors = spark.createDataFrame([(1, [0, 0]), (2, [3, 4]), (3, [-1, 2])], "vec_id long, vector array<long>")
    found = {tuple(r) for r in top_inner_products(vectors, vectors).collect()}
    assert found == {(1, 1, 2, 0), (1, 2, 3, 0), (2, 1, 3, 5), (2, 2, 1, 0), (3, 1, 2, 5), (3, 2, 1, 0)}


def test_no_task_holds_all_queries(spark, monkeypatch):
    from pyspark.sql.pandas.group_ops import PandasCogroupedOps

    apply = PandasCogroupedOps.applyInArrow

    def watched(groups, solve, schema):
        def limited(left, right):
            if right.num_rows > 60:
                raise ValueError(f"{right.num_rows} queries in one group")
            return solve(left, right)

        return apply(groups, limited, schema)

    data = np.random.default_rng(6).integers(-50, 50, (300, 4))
    vectors = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(data)], "vec_id long, vector array<long>")
    whole = {tuple(r) for r in top_inner_products(vectors, vectors, 3, cells=2).collect()}
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", watched)
    assert {tuple(r) for r in top_inner_products(vectors, vectors, 3, cells=2, query_block=30).collect()} == whole
    assert len(whole) == 900
