"""The dashboard stream against the batch totals, across micro-batch splits and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import enrich as J
from clickpulse.plans import dashboard as D
from clickpulse.plans.shop import Shop
from clickpulse.sources import tables as TB
from clickpulse.sources import topics as T
from clickpulse.streaming import dashboard as S
from clickpulse.streaming.file_ingest import FileIngest, ingest_folder, read_line_export_stream, \
    read_text_folder_stream
from clickpulse.streaming.file_ingest import main as file_ingest_command
from clickpulse.streaming.key_counters import KeyCounters
from clickpulse.streaming.jobs import stream_lookup_refresh
from tests.fixture_tables import write_tables
from tests.compare import diff, rows_of_spark
from tests.test_ranking import check_bounds

DAYS = [dt.datetime(2024, 3, d, tzinfo=dt.timezone.utc) for d in range(1, 17)]


def land_days(spark, small_dir, landing, days):
    """Write the records that arrived on each day as one file of the landing folder."""
    records = TB.read_table(spark, small_dir, "log_messages")
    for start in days:
        end = start + dt.timedelta(days=1)
        part = records.filter((F.col("kafka_ts") >= start) & (F.col("kafka_ts") < end))
        part.coalesce(1).write.mode("overwrite").parquet(
            f"{landing}/day={start:%Y%m%d}")


@pytest.mark.parametrize("state", ["keys", "totals"])
def test_split_and_restart_equal_batch(spark, small_dir, tmp_path, state):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land_days(spark, small_dir, landing, DAYS[:6])
    first = S.run_to_completion(spark, f"{landing}/*", small_dir, f"{out}/store",
                                f"{out}/checkpoint", max_files_per_trigger=2, state=state)
    assert first.count() > 0
    # the job stops; more files land, including a replayed copy of day one
    land_days(spark, small_dir, landing, DAYS[6:])
    records = TB.read_table(spark, small_dir, "log_messages")
    records.filter(F.col("kafka_ts") < DAYS[1]).coalesce(1).write.parquet(f"{landing}/replay")
    final = S.run_to_completion(spark, f"{landing}/*", small_dir, f"{out}/store",
                                f"{out}/checkpoint", max_files_per_trigger=3, state=state)
    assert rows_of_spark(final) == rows_of_spark(D.all_metrics(spark, small_dir))
    job = S.DashboardStream(spark, small_dir, f"{out}/store", state=state)
    assert rows_of_spark(job.current_misses()) == rows_of_spark(D.lookup_misses(spark, small_dir))
    assert job.store.last_committed() >= 5
    hot = [(r["keyword"], r["searches"]) for r in job.current_hot_searches().collect()]
    exact = {r["keyword"]: r["searches"]
             for r in D.keyword_search_counts(spark, small_dir).collect()}
    check_bounds(exact, hot, 7)


def test_counters_in_streaming_state_equal_batch(spark, small_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    lookups = Shop(spark, small_dir).lookups
    for days in (DAYS[:6], DAYS[6:]):
        land_days(spark, small_dir, landing, days)
        if days == DAYS[6:]:  # after a restart, the first day's records come again
            records = TB.read_table(spark, small_dir, "log_messages")
            records.filter(F.col("kafka_ts") < DAYS[1]).coalesce(1).write.parquet(f"{landing}/replay")
        job = KeyCounters(spark, f"{out}/store")
        job.store.fold_every = 3
        stream = T.read_record_stream(spark, f"{landing}/*", 4)
        job.start(stream, f"{out}/checkpoint", available_now=True).awaitTermination()
    assert job.store.last_committed() >= 4
    assert rows_of_spark(job.totals(lookups)) == rows_of_spark(D.all_metrics(spark, small_dir))


@pytest.mark.parametrize("state", ["keys", "totals"])
def test_live_stream_equals_live_feeds(spark, small_dir, tmp_path, state):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land_days(spark, small_dir, landing, DAYS)
    totals = S.run_to_completion(spark, f"{landing}/*", small_dir, f"{out}/store",
                                 f"{out}/checkpoint", live=True, max_files_per_trigger=4,
                                 state=state)
    got = {(r["metric"], r["key"]): r["value"] for r in totals.collect()}
    amount = D.feed_transaction_amount_live(spark, small_dir).first()["value"]
    sexes = {r["x"]: r["y"] for r in D.feed_sex_split_live(spark, small_dir).collect()}
    assert got[("amount", "")] == amount
    assert got[("sex", "男")] == sexes["男"] and got[("sex", "女")] == sexes["女"]
    cities = {r["city"]: r["events"] for r in D.city_event_counts(spark, small_dir).collect()}
    assert {k: v for (m, k), v in got.items() if m == "city"} == cities


@pytest.mark.parametrize("state", ["keys", "totals"])
def test_replayed_batch_changes_nothing(spark, small_dir, tmp_path, state):
    job = S.DashboardStream(spark, small_dir, str(tmp_path / "store"), state=state)
    records = TB.read_table(spark, small_dir, "log_messages").select(
        "topic", "kafka_partition", "kafka_offset", "value", "kafka_ts").distinct()
    early = records.filter(F.col("kafka_ts") < DAYS[5])
    late = records.filter(F.col("kafka_ts") >= DAYS[5])
    job.process_batch(early.filter(~F.col("value").contains(b"/sea")), 0)  # no searches
    job.process_batch(early.filter(F.col("value").contains(b"/sea")), 1)
    job.process_batch(late, 2)
    once = rows_of_spark(job.current_totals())
    job.process_batch(late, 2)
    assert rows_of_spark(job.current_totals()) == once
    assert once == rows_of_spark(D.all_metrics(spark, small_dir))


@pytest.mark.parametrize("live", [False, True])
def test_replay_after_new_store_writes_changes_nothing(spark, tmp_path, live):
    def tables(price, city):
        write_tables(spark, str(tmp_path), prices={"7": price}, users={"a": "男"}, geo={"1.1.1.1": (city, "116", "39")},
                     lines=["a\t1.1.1.1\t2024-01-01 10:00:00\t/pay/7"])

    tables("5", "北京市")
    job = S.DashboardStream(spark, str(tmp_path), str(tmp_path / "store"), live=live)
    batch = TB.read_table(spark, str(tmp_path), "log_messages")
    job.process_batch(batch, 0)
    once = rows_of_spark(job.current_totals())
    tables("900", "上海市")
    job.process_batch(TB.read_table(spark, str(tmp_path), "log_messages"), 0)
    assert rows_of_spark(job.current_totals()) == once == rows_of_spark(job.totals_at("2999-01-01 00:00:00"))
    assert job.totals_at("2000-01-01 00:00:00").isEmpty()
    with pytest.raises(ValueError, match="another checkpoint"):
        job.start(None, str(tmp_path / "new-checkpoint"))


@pytest.mark.parametrize("argv", [[], ["broker:9092"], ["a", "b", "c"]])
def test_job_refuses_wrong_arguments(argv):
    with pytest.raises(SystemExit) as stop:
        S.main(argv)
    assert stop.value.code == 2


def test_file_ingest_from_line_exports(spark, small_dir, tmp_path):
    ingest = FileIngest(spark, str(tmp_path / "store"))
    lines = read_line_export_stream(spark, TB.table_stream_path(small_dir, "log_file_lines"))
    ingest.start(lines, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    got = rows_of_spark(ingest.events())
    want = rows_of_spark(Shop(spark, small_dir).file_events.select(
        "file_name", "line_no", "host", "user_id", "ip", "ts", "url"))
    assert got == want
    rejected = rows_of_spark(ingest.quarantine())
    assert rejected == rows_of_spark(D.rejected_file_lines(spark, small_dir))


def test_file_ingest_from_raw_files_numbers_lines(spark, tmp_path):
    landing = tmp_path / "landing" / "web-7"
    landing.mkdir(parents=True)
    # made-up log lines for the test
    first = ["1\t10.0.0.1\t2024-03-01 00:00:01\t/pay/3\r", "", "bad line",
             "2\t10.0.0.2\t2024-03-01 00:00:02\t/search?keyword=x"]
    (landing / "access.log.2024-03-01").write_text("\n".join(first) + "\n")
    ingest = FileIngest(spark, str(tmp_path / "store"))
    stream = read_text_folder_stream(spark, str(tmp_path / "landing"))
    ingest.start(stream, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    events = sorted((r["line_no"], r["host"], r["url"]) for r in ingest.events().collect())
    assert events == [(1, "web-7", "/pay/3\r"), (4, "web-7", "/search?keyword=x")]
    reasons = sorted((r["line_no"], r["reason"]) for r in ingest.quarantine().collect())
    assert reasons == [(2, "too_few_fields"), (3, "too_few_fields")]
    # a restart reads only new files
    (landing / "access.log.2024-03-02").write_text("3\t10.0.0.3\t2024-03-02 00:00:03\t/item/1.html\n")
    stream = read_text_folder_stream(spark, str(tmp_path / "landing"))
    ingest.start(stream, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    assert ingest.events().count() == 3


def test_file_ingest_goes_on_where_it_ended(spark, tmp_path):
    landing, output = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    for k in range(2):
        (landing / f"access.log.{k}").write_text(f"{k}\t10.0.0.1\t2024-03-01 00:00:0{k}\t/item/1.html\nno fields\n")
        ingest_folder(spark, str(landing), output, available_now=True).awaitTermination()
        ingest = FileIngest(spark, f"{output}/store")
        assert ingest.events().count() == ingest.quarantine().count() == k + 1
    for args in ([], ["folder"], ["folder", "out", "twice"]):
        with pytest.raises(SystemExit):
            file_ingest_command(args)


def test_store_versions_are_rebuilt_only_when_the_log_grows(spark, small_dir, tmp_path):
    folder = str(tmp_path / "tables")
    prices = TB.read_table(spark, small_dir, "goods_prices")
    cut = prices.agg(F.percentile_approx("write_seq", 0.5)).first()[0]
    prices.filter(F.col("write_seq") <= cut).write.parquet(f"{folder}/goods_prices.parquet")
    job = S.DashboardStream(spark, folder, str(tmp_path / "store"), live=True)
    first = job.versions("goods_prices", "goods_id", "price")
    again = job.versions("goods_prices", "goods_id", "price")
    assert rows_of_spark(first) == rows_of_spark(again)
    built = spark.read.parquet(str(tmp_path / "store" / "versions" / "_built"))
    assert built.count() == 1
    prices.filter(F.col("write_seq") > cut).write.mode("append").parquet(
        f"{folder}/goods_prices.parquet")
    grown = job.versions("goods_prices", "goods_id", "price")
    assert spark.read.parquet(str(tmp_path / "store" / "versions" / "_built")).count() == 2
    assert rows_of_spark(grown) == rows_of_spark(J.store_versions(prices, "goods_id", ["price"]))


def test_few_new_writes_touch_only_their_keys(spark, tmp_path):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    schema = "goods_id STRING, price STRING, written_at TIMESTAMP, write_seq BIGINT"

    def write(seq, goods, hour):
        return goods, str(seq), None if hour is None else start + dt.timedelta(hours=hour), seq

    tables = str(tmp_path / "tables")
    job = S.DashboardStream(spark, tables, str(tmp_path / "store"), live=True)
    steps = [[write(k, f"g{k % 10}", k) for k in range(0, 80, 2)],
             [write(80, "g2", 90), write(82, "g2", 5), write(84, None, 7), write(86, "new", None)],  # one is dated back
             [write(88, "g4", 91)],
             [write(41, "g6", 95)]]  # numbered below earlier writes: all is built again
    log, keys = [], []
    for rows in steps:
        log += rows
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tables}/goods_prices.parquet")
        found = job.versions("goods_prices", "goods_id", "price")
        whole = spark.createDataFrame(log, schema).filter("written_at IS NOT NULL")
        assert rows_of_spark(found) == rows_of_spark(J.store_versions(whole, "goods_id", ["price"]))
        built = spark.read.parquet(f"{tmp_path}/store/versions/goods_prices/rows={len(log)}-last={max(r[3] for r in log)}")
        keys.append(built.select("goods_id").distinct().count())
    assert keys == [5, 2, 3, 6]

