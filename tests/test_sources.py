"""Sources: topic options and subscription, rolled-file reading with exact line numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpulse.sources import files as FS
from clickpulse.sources import topics as T
from clickpulse.sources.tables import read_table


def test_topic_list_is_split_exactly():
    assert T.parse_topic_list("shop-access,shop-access-2") == ["shop-access", "shop-access-2"]
    assert T.parse_topic_list("a,,a, b") == ["a", " b"]
    assert T.parse_topic_list(",") == []


def test_kafka_options():
    opts = T.kafka_options("h1:9092,h2:9092", "shop-access,shop-access", max_offsets_per_trigger=500)
    assert opts["kafka.bootstrap.servers"] == "h1:9092,h2:9092"
    assert opts["subscribe"] == "shop-access"
    assert opts["maxOffsetsPerTrigger"] == "500"
    with pytest.raises(ValueError):
        T.kafka_options("", "shop-access")
    with pytest.raises(ValueError):
        T.kafka_options("h:1", ",")


def test_subscription_keeps_listed_topics_once(spark, small_dir):
    records = read_table(spark, small_dir, "log_messages")
    got = T.subscribe(records, "shop-access,shop-access-2,SHOP-AUDIT,")
    topics = {r["topic"] for r in got.select("topic").distinct().collect()}
    assert topics == {"shop-access", "shop-access-2"}
    keys = got.select(*T.RECORD_KEY)
    assert keys.count() == keys.distinct().count()


def test_kafka_source_columns_are_renamed(spark):
    raw = spark.createDataFrame([(b"k", b"v", "t", 3, 17, None)],
                                "key BINARY, value BINARY, topic STRING, partition INT, "
                                "offset BIGINT, timestamp TIMESTAMP")
    assert T.from_kafka_source(raw).columns == [
        "kafka_offset", "kafka_partition", "topic", "msg_key", "value", "kafka_ts"]


def test_folder_lines_are_numbered_across_splits(spark, tmp_path):
    host = tmp_path / "logs" / "web-042"
    host.mkdir(parents=True)
    # made-up lines; the file is large enough to be read in several splits
    lines = [f"{i}\t10.0.{i % 250}.1\t2024-03-01 00:00:00\t/item/{i}.html" for i in range(40_000)]
    lines[17] = ""
    (host / "access.log.2024-03-01").write_text("\n".join(lines) + "\n")
    (host / "access.log.2024-03-02").write_text("only\tline\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        read = FS.read_log_folder(spark, str(tmp_path / "logs"))
        rows = read.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = sorted((r["line_no"], r["line"]) for r in rows if r["file_name"].endswith("03-01"))
    assert [n for n, _ in big] == list(range(1, 40_001))
    assert [text for _, text in big] == lines
    small = [(r["line_no"], r["line"], r["host"]) for r in rows if r["file_name"].endswith("03-02")]
    assert small == [(1, "only\tline", "web-042")]


def test_shipped_records_carry_line_bytes(spark, small_dir):
    lines = read_table(spark, small_dir, "log_file_lines")
    shipped = FS.as_topic_records(lines, "shop-access-2")
    row = shipped.filter(F.col("line_no") == 1).first()
    assert row["topic"] == "shop-access-2" and row["msg_key"] is None
    assert shipped.count() == lines.count()
    blank = shipped.filter(F.length("value") == 0).count()
    assert blank == lines.filter(F.col("line") == "").count()


def test_ip_list_reader(spark, tmp_path):
    # made-up seed list with a blank line
    path = tmp_path / "ip.txt"
    path.write_text("192.0.2.1\t北京\n\n192.0.2.2\t上海\n")
    rows = [(r["ip"], r["city"]) for r in FS.read_ip_list(spark, str(path)).collect()]
    assert rows == [("192.0.2.1", "北京"), ("192.0.2.2", "上海")]
