"""Lines that go through a topic and come back; a folder of Parquet files stands in for the broker."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpulse.plans.dashboard import backfill_dashboard_totals
from clickpulse.plans.shop import Shop
from clickpulse.sources.topics import read_record_stream
from clickpulse.streaming.round_trip import main, round_trip
from tests.compare import rows_of_spark


def test_totals_survive_the_trip(spark, small_dir, tmp_path):
    lines, topic = Shop(spark, small_dir).file_lines, str(tmp_path / "topic")

    def publish(records, lost=None):
        stored = records.filter(~F.col("value").eqNullSafe(F.lit(lost).cast("binary"))).repartition(5).select(
            F.monotonically_increasing_id().alias("kafka_offset"), F.spark_partition_id().alias("kafka_partition"), "topic", "msg_key", "value",
            F.current_timestamp().alias("kafka_ts"))
        stored.write.parquet(topic if lost is None else topic + "-short")

    totals = round_trip(lines, small_dir, str(tmp_path / "out"), publish, lambda: read_record_stream(spark, topic, 2))
    assert rows_of_spark(totals) == rows_of_spark(backfill_dashboard_totals(spark, small_dir))
    again = round_trip(lines, small_dir, str(tmp_path / "out"), lambda records: None, lambda: read_record_stream(spark, topic, 2))
    assert rows_of_spark(again) == rows_of_spark(totals)
    gone = lines.filter("line != ''").first()["line"]
    with pytest.raises(RuntimeError, match="came back"):
        round_trip(lines, small_dir, str(tmp_path / "short"), lambda r: publish(r, gone), lambda: read_record_stream(spark, topic + "-short"))


def test_arguments():
    with pytest.raises(SystemExit):
        main(["only one"])
