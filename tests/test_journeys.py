"""Shopper reports on a few made-up events with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from clickpulse.plans import dashboard as D
from clickpulse.plans import journeys as Y
from tests.compare import rows_of_spark
from tests.fixture_tables import write_tables


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    day = "2024-01-01"
    write_tables(spark, folder, prices={"7": "5", "8": "20"}, users={"a": "男"}, geo={"1.1.1.1": ("北京市", "116", "39")}, lines=[
        f"a\t1.1.1.1\t{day} 10:00:00\t/search?keyword=tea", f"a\t1.1.1.1\t{day} 10:00:00\t/search?keyword=cup",
        f"a\t1.1.1.1\t{day} 10:30:00\t/item/7.html", f"a\t1.1.1.1\t{day} 10:30:00\t/pay/7",
        f"a\t1.1.1.1\t{day} 11:00:01\t/pay/8", f"b\t9.9.9.9\t{day} 09:00:00\t/pay/7", f"b\t9.9.9.9\t{day} 09:00:01\t/store/7",
        "b\t9.9.9.9\t\t/pay/404"])
    return folder


def at(hour, minute, second=0):
    return dt.datetime(2024, 1, 1, hour, minute, second)


def test_a_pause_of_exactly_the_gap_continues_a_visit(spark, shop_dir):
    found = {(r["user_id"], r["session_start"]): tuple(r)[2:] for r in Y.user_sessions(spark, shop_dir).collect()}
    assert found == {("a", at(10, 0)): (at(10, 30), 4, 2, 1, 0, 1), ("a", at(11, 0, 1)): (at(11, 0, 1), 1, 0, 0, 0, 1),
                     ("b", at(9, 0)): (at(9, 0, 1), 2, 0, 0, 1, 1)}


def test_only_a_payment_after_a_view_converts(spark, shop_dir):
    found = {r["goods_id"]: tuple(r)[1:] for r in Y.goods_conversion(spark, shop_dir).collect()}
    assert found == {"7": (2, 2, 1, 0.5), "8": (0, 1, 0, None), "404": (0, 1, 0, None)}


def test_a_payment_is_credited_to_the_last_search(spark, shop_dir):
    found = {r["keyword"]: tuple(r)[1:] for r in Y.keyword_sales(spark, shop_dir).collect()}
    assert found == {"tea": (1, 2, 25), "cup": (1, 0, 0), None: (0, 2, 5)}


def test_daily_sales_leave_no_event_out(spark, shop_dir):
    day = dt.date(2024, 1, 1)
    found = {(r["day"], r["city"]): tuple(r)[2:] for r in Y.daily_city_sales(spark, shop_dir).collect()}
    assert found == {(day, "北京"): (5, 1, 2, 25), (day, None): (2, 1, 1, 5), (None, None): (1, 1, 1, 0)}


def test_users_come_back_on_later_days(spark):
    rows = [("a", 1, 9), ("a", 1, 23), ("a", 3, 0), ("b", 1, 5), ("b", 2, 5), ("", 2, 1), ("c", None, 0)]
    events = spark.createDataFrame([(u, d and dt.datetime(2024, 1, d, h)) for u, d, h in rows], "user_id string, ts timestamp")
    found = {(r["cohort_day"].day, r["days_later"]): tuple(r)[2:] for r in Y.retention_of(events).collect()}
    assert found == {(1, 0): (2, 2, 1.0), (1, 1): (2, 1, 0.5), (1, 2): (2, 1, 0.5), (2, 0): (1, 1, 1.0)}


def test_resent_payments_count_once_beside_their_excess(spark, tmp_path, odd_dir):
    line = "a\t1.1.1.1\t2024-01-01 10:00:00\t/pay/7"
    write_tables(spark, str(tmp_path), prices={"7": "5"}, users={}, geo={}, lines=[
        line, line, line + "\tmore", line.replace("pay", "payment"), "a\t1.1.1.1\t\t/pay/7", "a\t1.1.1.1\t\t/pay/7", line.replace("/pay", "/item")])
    found = [tuple(r) for r in Y.double_counted_payments(spark, str(tmp_path)).collect()]
    assert found == [("a", "1.1.1.1", at(10, 0), "/pay/7", "7", 3, 10)]
    copies = Y.double_counted_payments(spark, odd_dir)
    assert copies.filter("copies < 2").count() == 0 and copies.groupBy("user_id", "ip", "ts", "url").count().filter("count > 1").count() == 0


def test_the_log_is_read_once(spark, shop_dir):
    for job in (Y.keyword_sales, Y.daily_city_sales, Y.double_counted_payments, D.feed_transaction_amount_live, D.feed_sex_split_live):
        plan = job(spark, shop_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("kafka_offset#") and sum("Relation [" in line and "kafka_offset" in line for line in plan.splitlines()) == 1, job


def test_reports_keep_their_sums_on_odd_rows(spark, odd_dir):
    amount = D.feed_transaction_amount_live(spark, odd_dir).first()["value"]
    sales, cities = rows_of_spark(Y.keyword_sales(spark, odd_dir).agg({"amount": "sum"})), Y.daily_city_sales(spark, odd_dir)
    assert [int(r[0]) for r in sales] == [int(amount)] == [cities.agg({"amount": "sum"}).first()[0]]
    assert cities.agg({"events": "sum"}).first()[0] == D.parse_log_lines(spark, odd_dir).count()


def test_ip_list_lines_are_split_at_tabs(spark, tmp_path):
    rows = [(1, "1.1.1.1\tBeijing"), (2, ""), (3, " "), (4, "x"), (5, "\tcity\tmore"), (6, "ip\t")]
    spark.createDataFrame(rows, "line_id long, line string").write.parquet(f"{tmp_path}/ip_list.parquet")
    found = {tuple(r) for r in D.load_ip_list(spark, str(tmp_path)).collect()}
    assert found == {(1, "1.1.1.1", "Beijing"), (3, " ", None), (4, "x", None), (5, "", "city"), (6, "ip", "")}
