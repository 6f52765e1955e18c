"""The per-interval change log, its compaction, point-in-time snapshots and the batch store."""

from __future__ import annotations

import dataclasses
import pytest
from pyspark.sql import functions as F

from clickpulse.operators import metrics as M
from clickpulse.plans import changes as C
from clickpulse.plans import dashboard as D
from clickpulse.plans.shop import Shop
from clickpulse.streaming.snapshots import BatchStore
from tests.compare import rows_of_spark


def test_compaction_replaces_the_change_log(spark, small_dir, tmp_path):
    log = str(tmp_path / "log")
    changes = C.interval_metric_changes_job(spark, small_dir).cache()
    last_day = changes.agg(F.max(F.to_date("interval_start"))).first()[0]
    C.write_change_log(changes.filter(F.to_date("interval_start") < last_day), log)
    C.compact_change_log(spark, log)
    rows = C.read_change_log(spark, log)
    assert rows.count() == rows.select("metric", "key").distinct().count() > 0
    # a later day goes on top of the compacted rows
    C.write_change_log(changes.filter(F.to_date("interval_start") == last_day), log)
    C.compact_change_log(spark, log)
    got = {(r["metric"], r["key"]): r["total"] for r in C.read_change_log(spark, log).collect()}
    totals = {(r["metric"], r["key"]): r["value"] for r in D.all_metrics(spark, small_dir).collect()
              if r["value"] != 0 or r["metric"] == "keyword"}
    assert got == totals
    changes.unpersist()


def test_rewriting_a_day_replaces_it(spark, small_dir, tmp_path):
    changes = C.interval_metric_changes_job(spark, small_dir).cache()
    path = str(tmp_path / "log")
    C.write_change_log(changes, path)
    first = changes.agg(F.min(F.to_date("interval_start"))).first()[0]
    C.write_change_log(changes.filter(F.to_date("interval_start") == first), path)
    assert rows_of_spark(C.read_change_log(spark, path)) == rows_of_spark(changes)
    changes.unpersist()


def test_running_totals_increase_per_counter(spark, small_dir):
    rows = C.interval_metric_changes_job(spark, small_dir).collect()
    by_key = {}
    for r in sorted(rows, key=lambda r: r["interval_start"]):
        prev = by_key.get((r["metric"], r["key"]), 0)
        assert r["total"] == prev + r["delta"]
        by_key[(r["metric"], r["key"])] = r["total"]
        assert r["interval_start"].second in (0, 30) and r["interval_start"].microsecond == 0


def test_snapshot_sees_only_finished_batches(spark, small_dir):
    shop = Shop(spark, small_dir)
    snap = C.snapshot_as_of(shop.records, shop.lookups, "2024-03-08 12:00:10")
    cut = shop.records.filter(F.col("kafka_ts") < F.lit("2024-03-08 12:00:00").cast("timestamp"))
    from clickpulse.operators.events import parse_log_lines
    assert rows_of_spark(snap) == rows_of_spark(M.all_metrics(parse_log_lines(cut), shop.lookups))


def test_batch_store_reads_only_committed_batches(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "store"))
    with pytest.raises(LookupError):
        store.latest("totals")
    assert store.latest("totals", "n BIGINT").count() == 0
    store.write("totals", spark.range(3).withColumnRenamed("id", "n"), 0)
    store.commit(0)
    store.write("totals", spark.range(5).withColumnRenamed("id", "n"), 1)  # not committed
    assert store.latest("totals").count() == 3
    store.commit(1)
    assert store.latest("totals").count() == 5
    assert store.last_committed(before=1) == 0
    assert store.committed_before("2000-01-01 00:00:00") is None
    assert store.committed_before("2999-01-01 00:00:00") == 1


def test_conservation_fails_when_a_lookup_multiplies_events(spark, small_dir):
    shop = Shop(spark, small_dir)
    assert D.conservation(shop.records, shop.lookups).count() == 4
    for name in ("geo_table", "price_table", "user_table"):
        table = getattr(shop, name)
        broken = dataclasses.replace(shop.lookups, **{name: table.unionByName(table)})
        with pytest.raises(Exception, match="event conservation does not hold"):
            D.conservation(shop.records, broken).collect()
