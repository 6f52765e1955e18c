"""Parsing and lookup rules on made-up rows, one odd case per row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.functions import geo as G
from clickpulse.functions import loglines as L
from clickpulse.functions.numbers import price_or_zero, strict_double
from clickpulse.operators import enrich as J
from clickpulse.operators import events as E
from clickpulse.operators import lookups as LK
from clickpulse.sources.tables import GEO_RESPONSES, GOODS_PRICES, LOG_MESSAGES, USER_PROFILES

UTC = dt.timezone.utc


def test_event_time_is_strict_and_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([("2024-03-01 00:06:33",), ("2024-02-30 00:00:00",),
                                    ("2024-3-1 1:2:3",), (" 2024-03-01 00:06:33",),
                                    ("2024-03-01 00:06:33\n",), ("2024-03-01T00:06:33",)], "t STRING")
        got = [r[0] for r in df.select(F.unix_seconds(L.event_time(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1709251593, None, None, None, None, None]


def test_prices_parse_only_plain_integers(spark):
    texts = ["12", "+5", "-3", "007", " 12", "12.5", "１２", "0x1F", "1,000", "", None,
             "99999999999999999999", "12\n"]
    df = spark.createDataFrame([(t,) for t in texts], "p STRING")
    got = [r[0] for r in df.select(price_or_zero(F.col("p"))).collect()]
    assert got == [12, 5, -3, 7, 0, 0, 0, 0, 0, 0, 0, 0, 0]


def test_decimal_coordinates(spark):
    df = spark.createDataFrame([(t,) for t in ["116.5", "-91.0", "", "abc", ".5", "1e3", "NaN"]],
                               "x STRING")
    assert [r[0] for r in df.select(strict_double(F.col("x"))).collect()] == [
        116.5, -91.0, None, None, 0.5, None, None]


def test_city_suffix_trim(spark):
    df = spark.createDataFrame([(c,) for c in ["云港市", "Norvale", "Kestrel Bay", "市", "ab",
                                               "泽桥自治州", None, "aé", "中é"]], "c STRING")
    got = [r[0] for r in df.select(G.trim_city_suffix(F.col("c"))).collect()]
    # 'aé' is exactly three bytes; '中é' would be cut inside '中'
    assert got == ["云港", "Norv", "Kestrel ", "", None, "泽桥自治", None, "", None]


def test_lines_keep_their_text(spark):
    # made-up records: a trailing carriage return, padded ids, five fields, invalid bytes
    rows = [(0, b"007 \t10.0.0.1\t2024-03-01 00:00:00\t/pay/7\r"),
            (1, b"1\t 10.0.0.1\t2024-03-01 00:00:00\t/search?keyword=%E8%83%8C\textra"),
            (2, b"1\t10.0.0.1\t2024-03-01 00:00:00\t/pa"),
            (3, b"\xff\xfe\t1\t2\t/pay/1"),
            (4, None),
            (4, None)]
    t = dt.datetime(2024, 3, 1, tzinfo=UTC)
    records = spark.createDataFrame([(o, 0, "shop-access", None, v, t) for o, v in rows],
                                    LOG_MESSAGES)
    events = {r["kafka_offset"]: r for r in E.parse_log_lines(records).collect()}
    assert set(events) == {0, 1}
    assert events[0]["user_id"] == "007 " and events[0]["url"] == "/pay/7\r"
    assert events[1]["ip"] == " 10.0.0.1"
    pays = E.pay_events(E.parse_log_lines(records)).collect()
    assert [p["goods_id"] for p in pays] == ["7\r"]
    searches = E.search_events(E.parse_log_lines(records)).collect()
    assert [s["keyword"] for s in searches] == ["%E8%83%8C"]
    reasons = {r["kafka_offset"]: r["reason"] for r in E.rejected_lines(records).collect()}
    assert reasons == {2: "short_url", 3: "bad_utf8", 4: "null_value"}


def test_latest_write_wins_and_as_of_prices(spark):
    day = dt.datetime(2024, 3, 1, tzinfo=UTC)
    h = dt.timedelta(hours=1)
    writes = spark.createDataFrame([
        (1, "7", "100", day), (2, "7", "200", day + 2 * h), (3, "7", "abc", day + 2 * h),
        (4, "8", None, day), (5, "9", "50", day + 5 * h)], GOODS_PRICES)
    table = {r["goods_id"]: r["price"] for r in LK.load_price_table(writes).collect()}
    assert table == {"7": 0, "8": 0, "9": 50}
    pays = spark.createDataFrame(
        [("t", 0, i, "u", g, None, day + k * h) for i, (g, k) in enumerate(
            [("7", 1), ("7", 2), ("7", 3), ("8", 1), ("9", 1), ("x", 1), ("7", -1)])],
        "topic STRING, kafka_partition INT, kafka_offset BIGINT, user_id STRING, goods_id STRING, "
        "ts TIMESTAMP, kafka_ts TIMESTAMP")
    priced = {r["kafka_offset"]: r["price"]
              for r in J.payments_priced_at_arrival(pays, writes).collect()}
    # at 2h two writes share the time: the greater write_seq ('abc') applies and adds 0
    assert priced == {0: 100, 1: 0, 2: 0, 3: 0, 4: None, 5: None, 6: None}
    conflicts = {r["goods_id"]: (r["writes"], r["winning_price"], r["same_time"])
                 for r in LK.price_write_conflicts(writes).collect()}
    assert conflicts == {"7": (3, "abc", True)}


def test_user_buckets(spark):
    day = dt.datetime(2024, 3, 1, tzinfo=UTC)
    writes = spark.createDataFrame([
        (1, "1", "男", day), (2, "2", "女", day), (3, "3", "unknown", day), (4, "4", None, day),
        (5, "5", " 男", day), (6, "1", "M", day), (7, "6", "女性", day), (8, "6", "女", day)],
        USER_PROFILES)
    table = {r["user_id"]: r["sex"] for r in LK.load_user_table(writes).collect()}
    assert table == {"1": "女", "2": "女", "3": "女", "4": None, "5": "女", "6": "女"}
    changed = {r["user_id"]: r["bucket_changed"] for r in LK.user_write_conflicts(writes).collect()}
    assert changed == {"1": True, "6": False}


def test_geo_table_keeps_latest_usable_answer(spark):
    t = dt.datetime(2024, 2, 28, tzinfo=UTC)
    s = dt.timedelta(seconds=1)
    ok = ('{"content":{"address_detail":{"city":"\\u5357\\u5dde\\u5e02","city_code":5,'
          '"province":"P"},"point":{"x":"117.5","y":"27.25"}},"status":0}')
    moved = '{"content":{"address_detail":{"city":"北港市"},"point":{"x":"1","y":"-91.0"}},"status":0}'
    rows = [(1, "10.0.0.1", t, 200, ok), (2, "10.0.0.1", t + s, 502, None),
            (3, "10.0.0.1", t + 2 * s, 200, '{"status": 1002, "message": "ip not found"}'),
            (4, "10.0.0.2", t, 200, ok), (5, "10.0.0.2", t + s, 200, moved),
            (6, "10.0.0.3", t, 200, ok[:40]), (7, "10.0.0.4", t, 200, "<html>")]
    answers = spark.createDataFrame(rows, GEO_RESPONSES)
    table = {r["ip"]: (r["city"], r["valid"]) for r in LK.load_geo_table(answers).collect()}
    assert table == {"10.0.0.1": ("南州", True), "10.0.0.2": ("北港", False)}
    reasons = {r["fetch_id"]: r["reason"] for r in LK.geo_response_failures(answers).collect()}
    assert reasons == {2: "http_error", 3: "no_city", 5: "bad_point", 6: "bad_json", 7: "bad_json"}
    changes = [tuple(r) for r in LK.geo_answer_changes(answers).collect()]
    assert changes == [("10.0.0.2", 2, 2, "北港")]
