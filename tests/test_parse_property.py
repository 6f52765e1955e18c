"""Line parsing against a plain-Python statement of the rules, on random made-up lines."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickpulse.operators import events as E
from clickpulse.sources.tables import LOG_MESSAGES

PIECES = st.sampled_from([
    "\t", "\r", " ", "=", "/", "?", "&", "1", "007", "10.0.0.1", "/pay", "/pay/", "/payment/8",
    "/sea", "/search?keyword=", "/season", "背包", "é", "2024-03-01 10:00:00",
    "2024-02-30 10:00:00", "2024-3-1 1:2:3", "abc", "", "/PAY/1", "%E8",
])
LINES = st.lists(PIECES, max_size=12).map("".join)
VALUES = st.one_of(LINES.map(lambda s: s.encode()), st.just(b"\xff\t1\t2\t/pay/1"), st.none())


def model(value: bytes | None):
    """What the rules say about one record: (reason, fields, goods id, keyword)."""
    if value is None:
        return ("null_value", None)
    try:
        line = value.decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_utf8", None)
    fields = line.split("\t")
    if len(fields) < 4:
        return ("too_few_fields", None)
    if len(fields[3]) < 4:
        return ("short_url", None)
    url = fields[3]
    try:
        ts = dt.datetime.strptime(fields[2], "%Y-%m-%d %H:%M:%S") \
            if len(fields[2]) == 19 and fields[2][4] == "-" else None
    except ValueError:
        ts = None
    goods = url.rsplit("/", 1)[-1] if url.startswith("/pay") else None
    keyword = url.rsplit("=", 1)[-1] if url.startswith("/sea") else None
    return (None, (fields[0], fields[1], ts, url, goods, keyword))


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(VALUES, min_size=1, max_size=60))
def test_parsing_matches_the_rules(spark, values):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, 0, "shop-access", None, v, t) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, LOG_MESSAGES)
    events = {r["kafka_offset"]: r for r in E.parse_log_lines(records).collect()}
    rejected = {r["kafka_offset"]: r["reason"] for r in E.rejected_lines(records).collect()}
    pays = {r["kafka_offset"]: r["goods_id"] for r in E.pay_events(E.parse_log_lines(records)).collect()}
    searches = {r["kafka_offset"]: r["keyword"]
                for r in E.search_events(E.parse_log_lines(records)).collect()}
    for i, value in enumerate(values):
        reason, want = model(value)
        if reason:
            assert rejected.get(i) == reason and i not in events
            continue
        got = events[i]
        ts = got["ts"].replace(tzinfo=None) if got["ts"] else None
        assert (got["user_id"], got["ip"], ts, got["url"]) == want[:4]
        assert pays.get(i) == want[4] and searches.get(i) == want[5]
