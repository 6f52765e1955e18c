"""Rankings: tie order, full ranking without gaps, approximate top-k within its stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickpulse.operators import ranking as R
from clickpulse.plans import dashboard as D


def test_ties_go_to_the_greater_utf8_key(spark):
    counts = spark.createDataFrame(
        [("上海", 5), ("北京", 5), ("Zed", 5), ("a", 2), ("é", 5)], "city STRING, events BIGINT")
    got = sorted((r["rank"], r["city"]) for r in R.top_k(counts, "events", "city", 3).collect())
    # first UTF-8 bytes: 北 E5, 上 E4, é C3, Z 5A
    assert got == [(1, "北京"), (2, "上海"), (3, "é")]


def test_full_ranking_is_dense_and_ordered(spark, small_dir):
    counts = D.city_event_counts(spark, small_dir)
    ranked = sorted((r["rank"], r["events"], r["city"].encode())
                    for r in R.rank_all(counts, "events", "city").collect())
    assert [r for r, _, _ in ranked] == list(range(1, counts.count() + 1))
    keys = [(-e, tuple(-b for b in c)) for _, e, c in ranked]
    assert keys == sorted(keys)


def check_bounds(exact: dict, reported: list, k: int):
    n = sum(exact.values())
    ordered = sorted(exact.values(), reverse=True)
    kth = ordered[k - 1] if len(ordered) >= k else 0
    names = {name for name, _ in reported}
    assert len(reported) <= k
    for name, estimate in reported:
        assert abs(estimate - exact[name]) <= 0.01 * n
        assert exact[name] >= kth - 0.02 * n
    for name, count in exact.items():
        if count >= kth + 0.02 * n:
            assert name in names


def test_approx_hot_searches_within_bounds(spark, small_dir):
    exact = {r["keyword"]: r["searches"] for r in D.keyword_search_counts(spark, small_dir).collect()}
    got = [(r["keyword"], r["searches"]) for r in D.approx_hot_searches(spark, small_dir).collect()]
    check_bounds(exact, got, 7)


def test_approx_city_ranking_within_bounds(spark, small_dir):
    exact = {r["city"]: r["events"] for r in D.city_event_counts(spark, small_dir).collect()}
    got = [(r["city"], r["events"]) for r in D.approx_city_ranking(spark, small_dir).collect()]
    check_bounds(exact, got, 5)


def test_approx_on_many_distinct_items_stays_within_bounds(spark):
    # made-up skewed items: a few heavy ones over a long tail of 50,000 distinct keys
    items = spark.range(200_000).select(
        F.when(F.col("id") % 10 < 3, F.concat(F.lit("hot"), (F.col("id") % 7).cast("string")))
        .otherwise(F.concat(F.lit("tail"), (F.col("id") % 50_000).cast("string")))
        .alias("keyword"))
    exact = {r["keyword"]: r["n"] for r in items.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    got = [(r["keyword"], r["searches"])
           for r in R.approx_top_k(items, "keyword", 7, "searches").collect()]
    check_bounds(exact, got, 7)


def test_weighted_sketch_keeps_its_error_bound(spark):
    # item k has weight 1000 // (k + 1), dealt over rows and tasks; half of all items are dropped
    rows = spark.range(2000).select((F.col("id") % 200).cast("string").alias("city"), F.floor(100 / (F.col("id") % 200 + 1)).alias("events"))
    exact = {r["city"]: r["n"] for r in rows.groupBy("city").agg(F.sum("events").alias("n")).collect()}
    found = {r["city"]: r["events"] for r in R.weighted_sketch(rows.repartition(7), "city", "events", tracked=50).collect()}
    slack = sum(exact.values()) / 50
    assert len(found) <= 50 and all(exact[c] - slack <= n <= exact[c] for c, n in found.items())
    assert all(c in found for c, n in exact.items() if n > slack)
    whole = R.weighted_sketch(rows, "city", "events")
    assert {r["city"]: r["events"] for r in whole.collect()} == exact
    assert R.weighted_sketch(rows.limit(0), "city", "events").count() == 0
