"""The per-interval change log of the totals, its compaction and point-in-time snapshots.

A dashboard fed by a 30-second stream sees the totals change once per
interval. The change log keeps, per interval, the counters that changed and
their running values; compaction folds it back into current totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpulse.functions.loglines import utc_time
from clickpulse.operators import metrics as M
from clickpulse.operators.events import parse_log_lines
from clickpulse.plans.shop import Shop
from clickpulse.streaming.snapshots import BatchStore

#: Length of one micro-batch interval, aligned to the epoch.
INTERVAL_SECONDS = 30
#: The reader time of the point-in-time snapshot job, UTC.
DEFAULT_CUTOFF = "2024-03-08 12:00:10"


def interval_start(ts: Column, seconds: int = INTERVAL_SECONDS) -> Column:
    """Start of the epoch-aligned interval holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def interval_id(start: Column, seconds: int = INTERVAL_SECONDS) -> Column:
    """The batch id of an interval: its index since the epoch."""
    return F.floor(F.unix_seconds(start) / seconds).cast("bigint")


def interval_metric_changes(events: DataFrame, lookups: M.Lookups,
                            seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """Per arrival interval, each changed counter's delta and its running total.

    Events are folded per (interval, lookup key) before any lookup, and the
    running total is a window per counter over its intervals, so no task ever
    holds more than one counter's history.
    """
    keyed = events.withColumn("interval_start", interval_start(F.col("kafka_ts"), seconds))
    by = ["interval_start"]
    partials = M.key_partials(keyed, group_by=by)
    resolved = M.resolve_partials(partials, M.lookup_index(lookups), by)
    deltas = M.fold_contributions(resolved, by).select(
        *by, "metric", "key", F.col("value").alias("delta"))
    history = Window.partitionBy("metric", "key").orderBy("interval_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return deltas.select("interval_start", "metric", "key", "delta",
                         F.sum("delta").over(history).alias("total"))


def compact_metric_changes(changes: DataFrame) -> DataFrame:
    """Current totals from a change log: each counter's newest running value."""
    return changes.groupBy("metric", "key").agg(
        F.max_by("total", "interval_start").alias("value"),
        F.max("interval_start").alias("last_interval_start"))


def _write_log_version(rows: DataFrame, store: BatchStore, version: int) -> None:
    (rows.withColumn("batch_id", interval_id(F.col("interval_start")))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(store.table_path("log", version)))


def write_change_log(changes: DataFrame, path: str) -> None:
    """Write changes with their batch ids into one folder a day.

    Each day in ``changes`` is replaced as a whole; the log's other days stay.
    """
    store = BatchStore(changes.sparkSession, path)
    _write_log_version(changes.withColumn("day", F.to_date("interval_start")), store, max(store.newest(), 0))
    if store.newest() < 0:
        store.commit(0)


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a change log, with the columns of :func:`interval_metric_changes`."""
    return BatchStore(spark, path).latest("log").drop("day", "batch_id")


def compact_change_log(spark: SparkSession, path: str) -> None:
    """Replace a change log by one row per counter: its newest total, as one change.

    The compacted rows form a new version of the log, which readers see once it is
    complete. Later days are added to it. The old version's files stay for readers
    that are still at work; a storage lifecycle rule may remove them.
    """
    store = BatchStore(spark, path)
    compacted = compact_metric_changes(read_change_log(spark, path)).select(
        F.col("last_interval_start").alias("interval_start"), "metric", "key",
        F.col("value").alias("delta"), F.col("value").alias("total"),
        F.lit(None).cast("date").alias("day"))  # no day's rewrite may replace these rows
    version = store.newest() + 1
    _write_log_version(compacted, store, version)
    store.commit(version)


def visible_before(cutoff: str, seconds: int = INTERVAL_SECONDS) -> Column:
    """Start of the interval holding ``cutoff``: records before it are in finished batches."""
    return interval_start(utc_time(F.lit(cutoff)), seconds)


def snapshot_as_of(records: DataFrame, lookups: M.Lookups, cutoff: str = DEFAULT_CUTOFF,
                   seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """The totals a reader sees at ``cutoff``: all batches finished before it.

    The arrival-time filter reaches the Parquet scan as a pushed filter.
    """
    seen = records.filter(F.col("kafka_ts") < visible_before(cutoff, seconds))
    return M.all_metrics(parse_log_lines(seen), lookups)


# Jobs over a folder of stored tables


def interval_metric_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per 30-second arrival interval, the changed counters and their running totals."""
    shop = Shop(spark, folder)
    return interval_metric_changes(shop.events, shop.lookups)


def compact_metric_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The change log compacted into current totals per counter."""
    return compact_metric_changes(interval_metric_changes_job(spark, folder))


def snapshot_as_of_job(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
                       ) -> DataFrame:
    """The totals a dashboard reader sees at ``cutoff`` (UTC)."""
    shop = Shop(spark, folder)
    return snapshot_as_of(shop.records, shop.lookups, cutoff)
