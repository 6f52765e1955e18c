"""The streaming jobs run to completion over a folder of stored tables.

Each run drains the stored topic records (or file lines) through the same
streaming query that serves live traffic, in a fresh folder under
``spark.checkpoint.dir``, and returns the committed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.plans.changes import INTERVAL_SECONDS
from clickpulse.plans.shop import Shop
from clickpulse.session import new_work_dir
from clickpulse.sources.tables import table_stream_path
from clickpulse.sources.topics import read_record_stream
from clickpulse.streaming.dashboard import run_to_completion
from clickpulse.streaming.file_ingest import FileIngest, read_line_export_stream
from clickpulse.streaming.key_counters import KeyCounters
from clickpulse.streaming.serve import answer_request


def stream_dashboard_totals(spark: SparkSession, folder: str,
                            topics: str = "shop-access,shop-access-2,shop-audit") -> DataFrame:
    """The dashboard stream drained over the stored topic records; its final totals."""
    work = new_work_dir(spark, "dashboard")
    return run_to_completion(spark, table_stream_path(folder, "log_messages"), folder,
                             f"{work}/store", f"{work}/checkpoint", topics=topics)


def stream_dashboard_totals_live(spark: SparkSession, folder: str) -> DataFrame:
    """The live dashboard stream (store values at arrival) drained; its final totals."""
    work = new_work_dir(spark, "dashboard-live")
    return run_to_completion(spark, table_stream_path(folder, "log_messages"), folder,
                             f"{work}/store", f"{work}/checkpoint", live=True)


def stream_lookup_refresh(spark: SparkSession, folder: str, seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """The dashboard stream drained, each record priced and bucketed as the stores stood at
    the end of its 30-second arrival interval, repricing included; its final totals."""
    work = new_work_dir(spark, "dashboard-refresh")
    return run_to_completion(spark, table_stream_path(folder, "log_messages"), folder,
                             f"{work}/store", f"{work}/checkpoint", interval=seconds)


def stream_key_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Counters kept in Spark's streaming state, drained over the stored topic records; the totals they give."""
    work = new_work_dir(spark, "key-counters")
    job = KeyCounters(spark, f"{work}/store")
    records = read_record_stream(spark, table_stream_path(folder, "log_messages"))
    job.start(records, f"{work}/checkpoint", available_now=True).awaitTermination()
    return job.totals(Shop(spark, folder).lookups)


def serve_dashboard_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """All five feeds as JSON, answered from the totals that the drained live stream has stored."""
    work = new_work_dir(spark, "dashboard-serve")
    run_to_completion(spark, table_stream_path(folder, "log_messages"), folder,
                      f"{work}/store", f"{work}/checkpoint", live=True)
    return answer_request(spark, f"{work}/store")


def file_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The file-ingest stream drained over the stored file lines; its accepted lines."""
    work = new_work_dir(spark, "file-ingest")
    ingest = FileIngest(spark, f"{work}/store")
    lines = read_line_export_stream(spark, table_stream_path(folder, "log_file_lines"))
    ingest.start(lines, f"{work}/checkpoint", available_now=True).awaitTermination()
    return ingest.events()
