"""Per-event joins and fan-in on a few rows whose results are worked out by hand.

All rows are made up for the test: addresses from the documentation range
192.0.2.0/24, invented users, goods and keywords.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import enrich as J
from clickpulse.plans import dashboard as D
from clickpulse.sources.tables import SCHEMAS
from tests.fixture_tables import T0, write_tables

LINES = [
    "u1\t192.0.2.1\t2024-01-01 10:00:00\t/pay/7",
    "u2\t192.0.2.2\t2024-01-01 10:00:01\t/search?keyword=tea",
    "u1\t192.0.2.9\t2024-01-01 10:00:02\t/pay/8",
    "u3\t192.0.2.1\t2024-01-01 10:00:03\t/item/7.html",
    "cut off",
]
ARRIVALS = 10  # seconds between two records


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("joins"))
    write_tables(spark, path, lines=LINES, prices={"7": "100"}, users={"u1": "男", "u2": "x"},
                 geo={"192.0.2.1": ("北京市", "116.5", "39.75"), "192.0.2.2": ("上海市", "121.5", "31.25")},
                 file_lines=[LINES[0], LINES[0], ""], arrival_step_s=ARRIVALS)

    def at(seconds):
        return T0 + dt.timedelta(seconds=seconds)

    tables = {
        # product 7 gets dearer as record 0 arrives; product 8 gets its first price after record 2
        "goods_prices": [(0, "7", "90", at(-60)), (1, "7", "100", at(0)), (2, "8", "30", at(21))],
        # u1 is corrected after record 0 and before record 2
        "user_profiles": [(0, "u1", "女", at(-60)), (1, "u1", "男", at(15)), (2, "u2", "x", at(-60))],
        "ip_ranges": [(1, "192.0.2.0", "192.0.2.1", 1, "北京", "P", 116.0, 39.0),
                      (2, "192.0.2.2", "192.0.2.9", 2, "天津", "P", 117.0, 39.0)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return path


def picked(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_addresses_by_stored_answer(spark, folder):
    got = {r["kafka_offset"]: (r["city"], r["lng"]) for r in D.geo_exact_join(spark, folder).collect()}
    assert got == {0: ("北京", 116.5), 1: ("上海", 121.5), 2: (None, None), 3: ("北京", 116.5)}


def test_addresses_by_range(spark, folder):
    assert picked(D.geo_range_join(spark, folder), "kafka_offset", "range_id") == [(0, 1), (1, 2), (2, 2), (3, 1)]
    assert picked(D.geo_source_agreement(spark, folder), "ip", "answer_city", "range_city", "agree") == [
        ("192.0.2.1", "北京", "北京", True), ("192.0.2.2", "上海", "天津", False)]
    assert picked(D.feed_city_ranking_by_range(spark, folder), "rank", "value", "content") == [
        (1, "2", "天津"), (2, "2", "北京")]  # equal counts: the greater name first
    assert picked(D.feed_city_map_by_range(spark, folder), "rank", "lng", "lat") == [
        (1, 117.0, 39.0), (2, 116.0, 39.0)]


def test_prices_now_and_at_arrival(spark, folder):
    assert picked(D.priced_payments(spark, folder), "kafka_offset", "price") == [(0, 100), (2, 30)]
    at_arrival = {r["kafka_offset"]: r["price"] for r in D.payments_priced_at_arrival(spark, folder).collect()}
    assert at_arrival == {0: 100, 2: None}


def test_sexes_now_and_at_arrival(spark, folder):
    now = {r["kafka_offset"]: r["sex"] for r in D.events_with_sex(spark, folder).collect()}
    assert now == {0: "男", 1: "女", 2: "男", 3: None}
    at_arrival = {r["kafka_offset"]: r["sex"] for r in D.events_with_sex_at_arrival(spark, folder).collect()}
    assert at_arrival == {0: "女", 1: "女", 2: "男", 3: None}


def test_fan_out(spark, folder):
    assert picked(D.metric_fan_out(spark, folder), "kafka_offset", "metric", "key", "delta") == [
        (0, "amount", "", 100), (0, "city", "北京", 1), (0, "sex", "男", 1),
        (1, "city", "上海", 1), (1, "keyword", "tea", 1), (1, "sex", "女", 1),
        (2, "amount", "", 30), (2, "sex", "男", 1),
        (3, "city", "北京", 1)]


def test_files_join_the_topic(spark, folder):
    # five topic lines and every file line, equal ones and blank ones too
    assert D.merge_log_sources(spark, folder).count() == 8
    totals = {(r["metric"], r["key"]): r["value"] for r in D.merged_source_totals(spark, folder).collect()}
    assert totals == {("city", "北京"): 4, ("city", "上海"): 1, ("amount", ""): 330, ("sex", "男"): 4,
                      ("sex", "女"): 1, ("keyword", "tea"): 1}


def test_long_price_history(spark):
    """A product with thousands of price writes and payments: each payment meets its own price."""
    # price n holds from minute 10 n on; payment m arrives at minute m + 0.5
    writes = spark.range(5000).select(
        F.col("id").alias("write_seq"), F.lit("7").alias("goods_id"), F.col("id").cast("string").alias("price"),
        F.timestamp_seconds(F.col("id") * 600).alias("written_at"))
    payments = spark.range(50000).select(
        F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"),
        F.lit("7").alias("goods_id"), F.timestamp_seconds(F.col("id") * 60 + 30).alias("kafka_ts"))
    priced = J.payments_priced_at_arrival(payments, writes)
    wrong = priced.filter(~F.col("price").eqNullSafe(F.floor(F.col("kafka_offset") / 10)))
    assert priced.count() == 50000 and wrong.count() == 0


def test_prices_written_over_many_days(spark):
    """Versions that hold for seconds, for days and until now, against a search through all writes."""
    draw = random.Random(1)
    moments = sorted(draw.sample(range(0, 90 * 86400), 400)) + [100 * 86400, 100 * 86400 + 1]
    writes = [(k, draw.choice("78"), str(k), t) for k, t in enumerate(moments)]
    asked = [(k, draw.choice("789"), t) for k, t in enumerate([*moments, *(t - 1 for t in moments), 0, 200 * 86400])]
    table = spark.createDataFrame(writes, "write_seq long, goods_id string, price string, t long").withColumn("written_at", F.timestamp_seconds("t")).drop("t")
    payments = spark.createDataFrame(asked, "kafka_offset long, goods_id string, t long").select(
        F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), "kafka_offset", "goods_id", F.timestamp_seconds("t").alias("kafka_ts"))
    found = {r["kafka_offset"]: r["price"] for r in J.payments_priced_at_arrival(payments, table).collect()}
    assert found == {k: max((w for w, g, _, at in writes if g == goods and at <= t), default=None) for k, goods, t in asked}
