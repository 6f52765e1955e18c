"""Batch jobs that write their results: lookup tables, quarantines, reports, exports.

Each job reads stored tables from one folder and writes Parquet tables under an
output folder, replacing what a previous run of the same job wrote there.

    python -m clickpulse.plans.writers lookups <tables> <out> [<previous lookups>]
    python -m clickpulse.plans.writers addresses <tables> <out>
    python -m clickpulse.plans.writers records <tables> <out>
    python -m clickpulse.plans.writers backfill <log folder> <tables> <out>
    python -m clickpulse.plans.writers feeds <tables> <out>
    python -m clickpulse.plans.writers sales <tables> <out>
    python -m clickpulse.plans.writers changes <tables> <log>
    python -m clickpulse.plans.writers compact <log>
    python -m clickpulse.plans.writers ship <log folder> <brokers> [<topic>]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import enrich as J
from clickpulse.operators import events as E
from clickpulse.operators import lookups as LK
from clickpulse.operators import metrics as M
from clickpulse.plans import export as X
from clickpulse.plans.changes import compact_change_log, interval_metric_changes_job, write_change_log
from clickpulse.plans.dashboard import load_ip_list
from clickpulse.plans.journeys import daily_city_sales
from clickpulse.plans.shop import Shop
from clickpulse.session import build_session
from clickpulse.sources import files as FS
from clickpulse.sources import topics as T


def refresh_lookup_tables(spark: SparkSession, folder: str, out: str,
                          previous: str | None = None) -> None:
    """Load the stores from their write logs and write the lookup tables.

    With ``previous`` (an earlier output folder), the price and user tables merge
    the newly loaded writes into the earlier tables by key: the greater write_seq
    wins, so the write logs may hold only the writes made since.
    """
    shop = Shop(spark, folder)
    prices, users = shop.price_table, shop.user_table
    if previous:
        prices = LK.merge_store_writes(spark.read.parquet(f"{previous}/price_table"), prices,
                                       "goods_id")
        users = LK.merge_store_writes(spark.read.parquet(f"{previous}/user_table"), users,
                                      "user_id")
    geo_responses = shop.tables.geo_responses
    outputs = {
        "price_table": prices,
        "user_table": users,
        "geo_table": shop.geo_table,
        "geo_quarantine": LK.geo_response_failures(geo_responses),
        "ip_ranges": shop.ranges,
        "ip_ranges_quarantine": LK.invalid_ip_ranges(shop.tables.ip_ranges),
        "ip_range_overlaps": J.ip_range_overlaps(shop.ranges),
    }
    for name, df in outputs.items():
        X.write_table(df, f"{out}/{name}")


def write_ip_list(spark: SparkSession, folder: str, out: str) -> None:
    """Write the hand-kept address list as a table."""
    X.write_table(load_ip_list(spark, folder), f"{out}/ip_list")


def export_records(spark: SparkSession, folder: str, out: str) -> None:
    """Write the deduplicated topic records, the quarantine, the misses and the totals."""
    shop = Shop(spark, folder)
    outputs = {
        "records": T.distinct_records(shop.records),
        "quarantine": E.rejected_lines(shop.records),
        "lookup_misses": M.lookup_misses(shop.events, shop.lookups),
        "totals": M.all_metrics(shop.events, shop.lookups),
    }
    for name, df in outputs.items():
        X.write_table(df, f"{out}/{name}")


def backfill_from_log_folder(spark: SparkSession, log_folder: str, tables: str, out: str
                             ) -> DataFrame:
    """Rebuild the totals from every rolled file under ``log_folder``; write totals and rejects."""
    lines = FS.read_log_folder(spark, log_folder)
    shop = Shop(spark, tables)
    X.write_table(M.totals_table(M.key_partials(E.file_events(lines)), shop.lookups),
                  f"{out}/totals")
    X.write_table(E.rejected_file_lines(lines), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/totals")


def report_city_sales(spark: SparkSession, folder: str, out: str) -> None:
    """Write the daily sales report of every city."""
    X.write_table(daily_city_sales(spark, folder), f"{out}/daily_city_sales")


def log_changes(spark: SparkSession, folder: str, log: str) -> None:
    """Write the changed counters of every interval into the change log."""
    write_change_log(interval_metric_changes_job(spark, folder), log)


def ship_log_files(spark: SparkSession, log_folder: str, brokers: str, topic: str = FS.DEFAULT_TOPIC) -> None:
    """Publish every line of the rolled files under ``log_folder`` to a Kafka topic."""
    FS.write_to_kafka(FS.as_topic_records(FS.read_log_folder(spark, log_folder), topic), brokers, topic)


def publish_feeds(spark: SparkSession, folder: str, out: str) -> None:
    """One JSON document per dashboard feed under ``out/feed=<name>/``."""
    X.write_feed_documents(X.publish_feed_json(spark, folder), out)


def main(argv: list[str] | None = None) -> None:
    args = sys.argv[1:] if argv is None else argv
    jobs = {"lookups": (refresh_lookup_tables, (2, 3)), "addresses": (write_ip_list, (2,)),
            "records": (export_records, (2,)),
            "backfill": (backfill_from_log_folder, (3,)), "feeds": (publish_feeds, (2,)),
            "sales": (report_city_sales, (2,)), "changes": (log_changes, (2,)),
            "compact": (compact_change_log, (1,)), "ship": (ship_log_files, (2, 3))}
    if not args or args[0] not in jobs or len(args) - 1 not in jobs[args[0]][1]:
        print(__doc__, file=sys.stderr)
        raise SystemExit(2)
    job, _ = jobs[args[0]]
    job(build_session(f"clickpulse-{args[0]}"), *args[1:])


if __name__ == "__main__":
    main()
