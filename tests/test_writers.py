"""The writing jobs: lookup tables with merged writes, record exports, backfill from files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import dashboard as D
from clickpulse.plans import writers as W
from clickpulse.sources.tables import read_table
from tests.compare import rows_of_spark


def copy_tables(spark, src, dst, names, transform=None):
    for name in names:
        df = read_table(spark, src, name)
        if transform and name in transform:
            df = transform[name](df)
        df.write.parquet(f"{dst}/{name}.parquet")


ALL = ["log_messages", "log_file_lines", "goods_prices", "user_profiles", "geo_responses",
       "ip_ranges"]


def test_lookup_tables_merge_newer_writes(spark, small_dir, tmp_path):
    cut = read_table(spark, small_dir, "goods_prices").agg(
        F.percentile_approx("write_seq", 0.5)).first()[0]
    ucut = read_table(spark, small_dir, "user_profiles").agg(
        F.percentile_approx("write_seq", 0.5)).first()[0]
    older, newer = str(tmp_path / "older"), str(tmp_path / "newer")
    copy_tables(spark, small_dir, older, ALL, {
        "goods_prices": lambda df: df.filter(F.col("write_seq") <= cut),
        "user_profiles": lambda df: df.filter(F.col("write_seq") <= ucut)})
    copy_tables(spark, small_dir, newer, ALL, {
        "goods_prices": lambda df: df.filter(F.col("write_seq") > cut),
        "user_profiles": lambda df: df.filter(F.col("write_seq") > ucut)})
    W.refresh_lookup_tables(spark, older, str(tmp_path / "v1"))
    W.refresh_lookup_tables(spark, newer, str(tmp_path / "v2"), previous=str(tmp_path / "v1"))
    merged = spark.read.parquet(str(tmp_path / "v2" / "price_table"))
    assert rows_of_spark(merged) == rows_of_spark(D.load_price_table(spark, small_dir))
    users = spark.read.parquet(str(tmp_path / "v2" / "user_table"))
    assert rows_of_spark(users) == rows_of_spark(D.load_user_table(spark, small_dir))
    quarantine = spark.read.parquet(str(tmp_path / "v2" / "geo_quarantine"))
    assert quarantine.count() == D.geo_response_failures(spark, small_dir).count()
    overlaps = spark.read.parquet(str(tmp_path / "v2" / "ip_range_overlaps"))
    assert overlaps.count() == D.ip_range_overlaps(spark, small_dir).count()


def test_record_export(spark, small_dir, tmp_path):
    W.export_records(spark, small_dir, str(tmp_path / "out"))
    records = spark.read.parquet(str(tmp_path / "out" / "records"))
    assert records.count() == D.dedup_replayed_messages(spark, small_dir).count()
    totals = spark.read.parquet(str(tmp_path / "out" / "totals"))
    assert rows_of_spark(totals) == rows_of_spark(D.all_metrics(spark, small_dir))


def test_backfill_from_raw_files(spark, small_dir, tmp_path):
    logs = tmp_path / "logs"
    by_file = {}
    for r in read_table(spark, small_dir, "log_file_lines").collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, lines in by_file.items():
        path = logs / name.strip("/").replace("/", "_")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(text + "\n" for _, text in sorted(lines)))
    totals = W.backfill_from_log_folder(spark, str(logs), small_dir, str(tmp_path / "out"))
    assert rows_of_spark(totals) == rows_of_spark(D.backfill_dashboard_totals(spark, small_dir))
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert rejected.count() == D.rejected_file_lines(spark, small_dir).count()


def test_feed_documents_are_written(spark, small_dir, tmp_path):
    W.publish_feeds(spark, small_dir, str(tmp_path / "feeds"))
    docs = spark.read.text(str(tmp_path / "feeds"))
    assert sorted(r["feed"] for r in docs.collect()) == sorted(
        ["citysort", "cityloca", "transactionamount", "sexratio", "searchhot"])


@pytest.mark.parametrize("argv", [[], ["nope"], ["lookups", "only-one"]])
def test_cli_refuses_bad_arguments(argv):
    with pytest.raises(SystemExit):
        W.main(argv)


def test_ip_list_becomes_a_table(spark, small_dir, tmp_path):
    W.write_ip_list(spark, small_dir, str(tmp_path))
    assert rows_of_spark(spark.read.parquet(f"{tmp_path}/ip_list")) == rows_of_spark(D.load_ip_list(spark, small_dir))
