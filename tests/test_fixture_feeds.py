"""The dashboard feeds on a hand-made input where each line exercises one rule.

All rows here are made up for the test: addresses from the documentation range
192.0.2.0/24, invented users, goods and keywords.
"""

from __future__ import annotations

import json

import pytest

from clickpulse.plans import dashboard as D
from clickpulse.plans import export as X
from tests.fixture_tables import write_tables

TAB = "\t"
LINES = [
    TAB.join(["1", "192.0.2.1", "2024-01-01 10:00:01", "/pay/7"]),          # plain payment
    TAB.join(["1", "192.0.2.1", "2024-01-01 10:00:01", "/pay/7"]),          # resent line counts again
    TAB.join(["2", "192.0.2.3", "2024-01-01 10:00:03", "/payment/8"]),      # four-character prefix
    TAB.join(["2", "192.0.2.3", "2024-01-01 10:00:04", "/pay/007"]),        # text key misses '7'
    TAB.join(["3", "192.0.2.4", "2024-01-01 10:00:05", "/pay/5"]),          # bad price adds 0
    TAB.join(["1", "192.0.2.2", "2024-01-01 10:00:06", "/search?keyword=耳机"]),
    TAB.join(["2", "192.0.2.3", "2024-01-01 10:00:07", "/search?keyword=耳机"]),
    TAB.join(["9", "192.0.2.3", "2024-01-01 10:00:08", "/search?keyword=iPhone"]),  # unknown user
    TAB.join(["1", "192.0.2.5", "2024-01-01 10:00:09", "/search?keyword=a&page=2"]),  # last '='
    TAB.join(["2", "192.0.2.4", "2024-01-01 10:00:10", "/season"]),          # no '=' at all
    TAB.join(["1", "192.0.2.1", "bad-time", "/search?keyword="]),            # empty keyword
    TAB.join(["2", "192.0.2.3", "2024-01-01 10:00:12", "/item/7.html"]),
    TAB.join(["2", "192.0.2.2", "2024-01-01 10:00:13", "/store/7"]),         # latest position
    TAB.join(["1", "192.0.2.1", "2024-01-01 10:00:14", "/a"]),               # short URL
    TAB.join(["1", "192.0.2.1"]),                                             # too few fields
]
PRICES = {"7": "100", "8": "250", "5": "abc"}
USERS = {"1": "男", "2": "女", "3": "unknown"}
GEO = {
    "192.0.2.1": ("北京市", "116.5", "39.75"),
    "192.0.2.2": ("北京市", "116.25", "40.0"),
    "192.0.2.3": ("上海市", "121.5", "31.25"),
    "192.0.2.4": ("杭州市", "120.25", "89.0"),
    "192.0.2.5": ("", None, None),
}
EXPECTED = {
    "citysort": [{"value": "5", "content": "北京"}, {"value": "5", "content": "上海"},
                 {"value": "2", "content": "杭州"}],
    "cityloca": [{"lat": 40.0, "lng": 116.25, "value": 1, "type": 1},
                 {"lat": 31.25, "lng": 121.5, "value": 1, "type": 1}],
    "transactionamount": [{"name": "", "value": 450}],
    "sexratio": [{"x": "男", "y": 5}, {"x": "女", "y": 7}],
    "searchhot": [{"x": "耳机", "y": "2"}, {"x": "iPhone", "y": "1"}, {"x": "2", "y": "1"},
                  {"x": "/season", "y": "1"}, {"x": "", "y": "1"}],
}


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture"))
    write_tables(spark, folder, lines=LINES, prices=PRICES, users=USERS, geo=GEO)
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    write_tables(spark, folder, lines=[], prices=PRICES, users=USERS, geo=GEO)
    return folder


def documents(spark, folder) -> dict:
    rows = X.publish_feed_json(spark, folder).collect()
    return {r["feed"]: json.loads(r["json"]) for r in rows}


def test_feeds_follow_every_rule(spark, fixture_dir):
    assert documents(spark, fixture_dir) == EXPECTED


def test_rejects_and_misses(spark, fixture_dir):
    rejected = {(r["kafka_offset"], r["reason"])
                for r in D.rejected_lines(spark, fixture_dir).collect()}
    assert rejected == {(13, "short_url"), (14, "too_few_fields")}
    misses = {(r["metric"], r["lookup_key"], r["events"])
              for r in D.lookup_misses(spark, fixture_dir).collect()}
    assert misses == {("amount", "007", 1), ("sex", "9", 1), ("city", "192.0.2.5", 1)}


def test_conservation_holds(spark, fixture_dir):
    rows = {r["metric"]: r for r in D.event_conservation(spark, fixture_dir).collect()}
    assert rows["city"]["records"] == 15 and rows["city"]["rejected"] == 2
    assert rows["city"]["counted"] == 12 and rows["city"]["missed"] == 1
    assert rows["amount"]["counted"] == 4 and rows["amount"]["missed"] == 1


def test_empty_input_gives_zero_rows_and_zero_totals(spark, empty_dir):
    docs = documents(spark, empty_dir)
    assert docs["citysort"] == [] and docs["cityloca"] == [] and docs["searchhot"] == []
    assert docs["transactionamount"] == [{"name": "", "value": 0}]
    assert docs["sexratio"] == [{"x": "男", "y": 0}, {"x": "女", "y": 0}]


def test_feed_documents_match_the_single_feeds(spark, small_dir):
    docs = documents(spark, small_dir)
    top = D.feed_city_ranking(spark, small_dir).orderBy("rank").collect()
    assert docs["citysort"] == [{"value": r["value"], "content": r["content"]} for r in top]
    hot = D.feed_hot_searches(spark, small_dir).orderBy("rank").collect()
    assert docs["searchhot"] == [{"x": r["x"], "y": r["y"]} for r in hot]
    amount = D.feed_transaction_amount(spark, small_dir).first()
    assert docs["transactionamount"] == [{"name": "", "value": amount["value"]}]
