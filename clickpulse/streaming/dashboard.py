"""The dashboard stream: topic records in, the four running totals out, per micro-batch.

One streaming query reads the source once. Spark's state removes repeated
records (same topic, partition and offset); each micro-batch then runs a
``foreachBatch`` step that, for batch N:

1. quarantines the batch's rejected records,
2. folds the batch's events into per-lookup-key partials,
3. resolves these through the lookup tables and adds them to the totals,
4. reports lookup misses, and
5. commits batch N.

Every output is written under its batch id, and a batch that is already committed
is skipped when replayed, whatever the lookup stores hold by then; readers take
the newest committed batch. Offsets and
the deduplication state live in the checkpoint, so a restart resumes without
loss or double counting.

In the live variant, prices and sexes are looked up as the stores stood when
each record arrived, before folding; later store writes never change totals
already made. With ``interval`` they are looked up as the stores stood at the end of
the record's arrival interval, with the writes of the repricing service among them.
Addresses resolve through the current geo table in all variants.

State size. With ``state="totals"`` (the default) each batch's partials are resolved
once, against the lookups as they stand when the batch runs, and only what the batch
changed is written: its cost follows its own keys, not the history, and a lookup
change applies to later records only. With ``state="keys"`` the running state holds
one row per looked-up key and every batch resolves all of it against the current
lookup tables, so the totals always equal a batch run over the same tables, even
after the tables change; each batch costs time in proportion to the number of
distinct keys.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators import enrich as J
from clickpulse.operators import events as E
from clickpulse.operators import lookups as LK
from clickpulse.operators import metrics as M
from clickpulse.operators import ranking as R
from clickpulse.plans.changes import interval_start
from clickpulse.session import build_session, checkpoint_root
from clickpulse.sources import tables as TB
from clickpulse.sources import topics as T
from clickpulse.streaming.snapshots import BatchStore

#: The default trigger: one micro-batch every 30 seconds of processing time.
TRIGGER = "30 seconds"
#: Batches whose snapshots the live job keeps: a day's.
KEEP_BATCHES = 2880
#: A store's versions are built in full again when more than this share of its writes is newer.
FRESH_WRITES = 0.25
_BUILT_SCHEMA = "log STRING, tag STRING, rows BIGINT, last BIGINT, full_tag STRING"


def add_contributions(rows: DataFrame) -> DataFrame:
    """Resolved contributions added up per counter, with the last position."""
    return rows.groupBy("metric", "key").agg(F.sum("value").alias("value"), F.max("_pos").alias("_pos"))


def add_misses(rows: DataFrame) -> DataFrame:
    """Missed events added up per lookup key."""
    return rows.groupBy("metric", "lookup_key").agg(F.sum("events").alias("events"))


class DashboardStream:
    """The dashboard job over a stream of topic records.

    ``tables`` is the folder of the stores' write logs (goods_prices,
    user_profiles, geo_responses); they are re-read on every batch, so newly
    written values reach later batches without a restart. ``repeats`` says whether the
    source may deliver a record twice, as exported files do; Kafka does not, and then
    no record keys are kept. ``keep`` bounds how many batches' snapshots stay readable.
    """

    def __init__(self, spark: SparkSession, tables: str, output: str, live: bool = False,
                 topics: str | None = None, state: str = "totals", repeats: bool = True,
                 interval: int | None = None, keep: int | None = None):
        if state not in ("keys", "totals"):
            raise ValueError("state must be 'keys' or 'totals'")
        self.state = state
        self.spark = spark
        self.tables = tables
        self.store = BatchStore(spark, output, keep=keep)
        self.output = output
        self.live = live or interval is not None
        self.topics = topics
        self.repeats = repeats
        self.interval = interval

    # -- lookups, re-read per batch
    def _table(self, name: str) -> DataFrame:
        return TB.read_table(self.spark, self.tables, name)

    def versions(self, log: str, key: str, value: str) -> DataFrame:
        """Validity intervals of a store's values, brought up to date when its write log grew.

        A write log only grows, so its row count and greatest write_seq identify
        its content; what is built for that content is written once under the output
        folder and read back by later batches and restarts. While the writes since the last
        full table are few, only the keys that they touch are built anew, and replace
        these keys' intervals of the full table.
        """
        writes, order = self._table(log), ("write_seq",)
        if self.interval and log == "goods_prices":
            # only the time orders the writes of two services; the repricer wins a tie
            order = ("written_at", "repriced", "write_seq")
            writes = writes.withColumn("repriced", F.lit(False)).unionByName(
                self._table("repricer_writes").withColumn("repriced", F.lit(True)))
        rows, last = writes.agg(F.count(F.lit(1)), F.max("write_seq")).first()
        folder, tag = f"{self.output}/versions", f"rows={rows}-last={last}"
        try:
            built = self.spark.read.schema(_BUILT_SCHEMA).parquet(f"{folder}/_built").filter(F.col("log") == log)
            done = built.filter(F.col("tag") == tag).first()
            full = built.filter(F.col("full_tag") == F.col("tag")).orderBy(F.desc("rows")).first()
        except AnalysisException:  # nothing built yet
            done = full = None
        if done is None:
            full_tag, changed = tag, writes
            if full is not None and full["last"] is not None:
                fresh = writes.filter(F.col("write_seq") > full["last"])
                count = fresh.count()
                # a late write with an earlier number would be missed, so the others must be as many as before
                if rows - count == full["rows"] and count <= rows * FRESH_WRITES:
                    touched = fresh.select(F.col(key).alias("_key"))
                    full_tag, changed = full["tag"], writes.join(touched, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
            # written first, then recorded: a half-written table is never used
            J.store_versions(changed.filter("written_at IS NOT NULL"), key, [value], order).write.mode("overwrite").parquet(f"{folder}/{log}/{tag}")
            self.spark.createDataFrame([(log, tag, rows, last, full_tag)], _BUILT_SCHEMA).write.mode("append").parquet(f"{folder}/_built")
        else:
            full_tag = done["full_tag"]
        found = self.spark.read.parquet(f"{folder}/{log}/{tag}")
        if full_tag == tag:
            return found
        replaced = found.select(F.col(key).alias("_key"))
        earlier = self.spark.read.parquet(f"{folder}/{log}/{full_tag}")
        return earlier.join(replaced, F.col(key).eqNullSafe(F.col("_key")), "left_anti").unionByName(found)

    def lookups(self) -> M.Lookups:
        return M.Lookups(LK.load_geo_table(self._table("geo_responses")),
                         LK.load_price_table(self._table("goods_prices")),
                         LK.load_user_table(self._table("user_profiles")))

    # -- the per-batch step
    def batch_partials(self, events: DataFrame) -> DataFrame:
        """This batch's contribution to the running state, one row per (kind, key)."""
        if not self.live:
            return M.key_partials(events)
        if self.interval:  # the last moment of the interval in which the record arrived
            end = interval_start(F.col("kafka_ts"), self.interval) + F.make_dt_interval(
                secs=F.lit(self.interval - 0.000001))
            events = events.withColumn("kafka_ts", end)
        by_key = M.fold_keys(M.fan_out_keys(events).filter(
            F.col("kind").isin(M.BY_IP, M.BY_KEYWORD)))
        priced = J.payments_priced_at_arrival(
            E.pay_events(events), None, self.versions("goods_prices", "goods_id", "price"))
        amount = priced.filter(F.col("price").isNotNull()).select(
            F.lit(M.RESOLVED_AMOUNT).alias("kind"), F.lit("").alias("key"),
            F.col("price").alias("delta"), F.lit(None).cast("timestamp").alias("ts"))
        sexed = J.events_with_sex_at_arrival(
            events, None, self.versions("user_profiles", "user_id", "sex"))
        sexes = sexed.filter(F.col("sex").isNotNull()).select(
            F.lit(M.RESOLVED_SEX).alias("kind"), F.col("sex").alias("key"),
            F.lit(1).cast("bigint").alias("delta"), F.lit(None).cast("timestamp").alias("ts"))
        return by_key.unionByName(M.fold_keys(amount.unionByName(sexes)))

    def running_state(self, delta: DataFrame) -> DataFrame:
        """The previous committed state plus this batch's partials."""
        previous = self.store.newest()
        if previous < 0:
            return delta
        prior = self.store.read("state", previous).select(*delta.columns)
        both = prior.unionByName(delta)
        return both.groupBy("kind", "key").agg(F.sum("events").alias("events"),
                                               F.max("last_ts").alias("last_ts"))

    def running_sketch(self, events: DataFrame) -> DataFrame:
        """The previous batch's keyword sketch merged with this batch's searches.

        Bounded state for the approximate hot-search ranking, whatever the
        number of distinct keywords.
        """
        fresh = R.sketch_of(E.search_events(events).select("keyword"), "keyword")
        parts = fresh
        previous = self.store.newest()
        if previous >= 0:
            parts = self.store.read("search_sketch", previous).unionByName(fresh)
        return R.merge_sketches(parts)

    def current_hot_searches(self, k: int = R.TOP_KEYWORDS) -> DataFrame:
        """Approximate top-k keywords of everything committed so far."""
        return R.top_k_of_sketch(self.store.latest("search_sketch"), k, "keyword", "searches")

    def _resolving_lookups(self, lookups: M.Lookups) -> M.Lookups:
        """The lookups that still apply: in the live variant only addresses are left."""
        if not self.live:
            return lookups
        return M.Lookups(lookups.geo_table, lookups.price_table.limit(0),
                         lookups.user_table.limit(0))

    def write_totals(self, partials: DataFrame, index: DataFrame, batch_id: int) -> None:
        """``state="totals"``: resolve this batch once and write what it adds to the totals."""
        self.store.write_changes("totals_changes", add_contributions(M.resolve_partials(partials, index)),
                                 batch_id, add_contributions)
        if not self.live:
            self.store.write_changes("misses_changes", M.misses_of_partials(partials, None, index),
                                     batch_id, add_misses)

    def process_batch(self, records: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of distinct records into the committed outputs.

        ``records`` must hold each record once (as :meth:`prepare` delivers them).
        A batch that is already committed stays as it is.
        """
        if self.store.is_committed(batch_id):
            return
        batch = records.persist()
        # one lookup index per batch, re-read from the stores so new writes apply
        index = M.lookup_index(self._resolving_lookups(self.lookups()))
        try:
            # repeated records were already removed by the stream's state
            self.store.write("quarantine", E.rejected_lines(batch, deduplicate=False), batch_id)
            events = E.parse_log_lines(batch, deduplicate=False)
            if self.state == "totals":
                self.write_totals(self.batch_partials(events), index, batch_id)
            else:
                self.store.write("state", self.running_state(self.batch_partials(events)), batch_id, batch_id)
                state = self.store.read("state", batch_id)
                self.store.write("totals", M.totals_table(state, None, index), batch_id, batch_id)
                if not self.live:
                    self.store.write("misses", M.misses_of_partials(state, None, index),
                                     batch_id, batch_id)
            self.store.write("search_sketch", self.running_sketch(events), batch_id, batch_id)
            self.store.commit(batch_id)
        finally:
            batch.unpersist()

    # -- running
    def prepare(self, records: DataFrame) -> DataFrame:
        """The streaming part: topic choice and removal of repeated records."""
        chosen = records if self.topics is None else records.filter(T.topic_filter(self.topics))
        chosen = chosen.select(*T.RECORD_KEY, "value", "kafka_ts")
        return T.distinct_records(chosen) if self.repeats else chosen

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = False,
              trigger: str = TRIGGER) -> StreamingQuery:
        self.store.check_checkpoint(checkpoint)
        writer = (self.prepare(records).writeStream
                  .foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=trigger))
        return writer.start()

    def current_totals(self) -> DataFrame:
        """The totals of the newest committed batch."""
        return self._totals_of(self.store.last_committed())

    def current_misses(self) -> DataFrame:
        """Lookup keys that left events uncounted so far, per metric."""
        batch = self.store.last_committed()
        if self.state == "keys" or batch is None:
            return self.store.latest("misses", "metric STRING, lookup_key STRING, events BIGINT")
        return add_misses(self.store.rows_until("misses_changes", batch))

    def _totals_of(self, batch: int | None) -> DataFrame:
        if batch is None:
            return self.spark.createDataFrame([], M.TOTALS_SCHEMA)
        if self.state == "keys":
            return self.store.read("totals", batch)
        rows = self.store.rows_until("totals_changes", batch)
        return M.fold_contributions(rows.unionByName(M.always_present(self.spark)))

    def totals_at(self, when: str) -> DataFrame:
        """The totals a reader saw at ``when`` (UTC 'yyyy-MM-dd HH:mm:ss'): those of the
        newest batch committed before it; no rows if there was none."""
        return self._totals_of(self.store.committed_before(when))


def run_to_completion(spark: SparkSession, records_path: str, tables: str, output: str,
                      checkpoint: str, live: bool = False,
                      max_files_per_trigger: int | None = None,
                      topics: str | None = None, state: str = "totals",
                      interval: int | None = None) -> DataFrame:
    """Drain a folder of exported topic records through the job; return the final totals."""
    job = DashboardStream(spark, tables, output, live=live, topics=topics, state=state,
                          interval=interval)
    stream = T.read_record_stream(spark, records_path, max_files_per_trigger)
    job.start(stream, checkpoint, available_now=True).awaitTermination()
    return job.current_totals()


def main(argv: list[str] | None = None) -> None:
    """``dashboard <brokers> <topics>``: run the dashboard job against Kafka.

    Settings: ``spark.clickpulse.tables`` (folder of the stores' write logs),
    ``spark.clickpulse.output``, ``spark.clickpulse.live`` ('true' for the
    live variant) and ``spark.clickpulse.state`` ('keys' or 'totals'). Outputs and the checkpoint go under ``spark.checkpoint.dir``
    unless ``spark.clickpulse.output`` is set.
    """
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print("usage: dashboard <brokers> <topics>", file=sys.stderr)
        raise SystemExit(2)
    brokers, topics = args
    spark = build_session("clickpulse-dashboard")
    tables = spark.conf.get("spark.clickpulse.tables")
    live = spark.conf.get("spark.clickpulse.live", "false") == "true"
    output = spark.conf.get("spark.clickpulse.output",
                            f"{checkpoint_root(spark)}/clickpulse/dashboard")
    state = spark.conf.get("spark.clickpulse.state", "totals")
    job = DashboardStream(spark, tables, f"{output}/store", live=live, state=state, repeats=False,
                          keep=KEEP_BATCHES)
    records = T.read_kafka_stream(spark, brokers, topics)
    job.start(records, f"{output}/checkpoint").awaitTermination()


if __name__ == "__main__":
    main()
