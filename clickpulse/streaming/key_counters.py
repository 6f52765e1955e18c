"""The dashboard's running totals from counters in Spark's own streaming state.

One streaming aggregate counts events for each lookup key (address, goods id, user, keyword). Its
state lives in the query's checkpoint, and a batch hands on only the counters that it changed, with
their new values. These are stored batch by batch; the totals are resolved from the newest value
of each counter when they are asked for, so that they follow every change of the lookup tables.

Compared with :mod:`clickpulse.streaming.dashboard`, a batch looks nothing up and never reads earlier
results, but the state holds every key for good, and each request resolves all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators import events as E
from clickpulse.operators import metrics as M
from clickpulse.sources import topics as T
from clickpulse.streaming.snapshots import BatchStore

_COUNTERS = "kind STRING, key STRING, events BIGINT, last_ts TIMESTAMP"


def newest_values(counters: DataFrame) -> DataFrame:
    """The newest value of each counter; counts and times only grow."""
    return counters.groupBy("kind", "key").agg(F.max("events").alias("events"), F.max("last_ts").alias("last_ts"))


class KeyCounters:
    """Counters for each lookup key over a stream of topic records, stored under ``output``.

    ``repeats`` says whether the source may deliver a record twice.
    """

    def __init__(self, spark: SparkSession, output: str, repeats: bool = True):
        self.spark, self.repeats = spark, repeats
        self.store = BatchStore(spark, output)

    def process_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Store the counters that a batch changed; a committed batch stays as it is."""
        if self.store.is_committed(batch_id):
            return
        self.store.write_changes("counters", changed, batch_id, newest_values)
        self.store.commit(batch_id)

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = False,
              trigger: str = "30 seconds") -> StreamingQuery:
        self.store.check_checkpoint(checkpoint)
        rows = records.select(*T.RECORD_KEY, "value", "kafka_ts")
        if self.repeats:
            rows = T.distinct_records(rows)
        writer = (M.key_partials(E.parse_log_lines(rows, deduplicate=False)).writeStream.outputMode("update")
                  .foreachBatch(self.process_batch).option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
        return writer.start()

    def counters(self) -> DataFrame:
        """Every counter as of the newest committed batch."""
        batch = self.store.last_committed()
        if batch is None:
            return self.spark.createDataFrame([], _COUNTERS)
        return newest_values(self.store.rows_until("counters", batch))

    def totals(self, lookups: M.Lookups) -> DataFrame:
        """The four running totals, resolved through the lookup tables as they stand now."""
        return M.totals_table(self.counters(), lookups)
