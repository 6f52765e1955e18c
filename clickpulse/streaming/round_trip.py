"""Ship rolled log files to a topic and let the dashboard stream consume them from there.

    python -m clickpulse.streaming.round_trip <log folder> <tables> <brokers> <topic>

The topic must be empty at the start. It needs the Kafka connector on the classpath.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.metrics import CITY
from clickpulse.session import build_session, new_work_dir
from clickpulse.sources import files as FS
from clickpulse.sources import topics as T
from clickpulse.streaming.dashboard import DashboardStream


def records_received(job: DashboardStream) -> int:
    """How many records a job has processed: each one is counted for a city, missed by the lookup or rejected."""
    counted = job.current_totals().filter(F.col("metric") == CITY).agg(F.sum("value")).first()[0] or 0
    missed = job.current_misses().filter(F.col("metric") == CITY).agg(F.sum("events")).first()[0] or 0
    rejected = 0 if job.store.last_committed() is None else job.store.all_batches("quarantine").count()
    return counted + missed + rejected


def round_trip(lines: DataFrame, tables: str, output: str, publish: Callable[[DataFrame], None],
               consume: Callable[[], DataFrame], topic: str = FS.DEFAULT_TOPIC) -> DataFrame:
    """The four totals of ``lines`` after they went through a topic.

    ``publish`` sends producer records, ``consume`` opens the topic as a stream from its first
    record. Every line counts once, equal ones too. Called again with the same ``output``
    after a stop, the consumer goes on where it was; nothing is sent twice if ``publish`` does nothing then.
    Raises RuntimeError if the records that came back differ in number from the lines sent.
    """
    publish(FS.as_topic_records(lines, topic))
    job = DashboardStream(lines.sparkSession, tables, f"{output}/store", topics=topic, repeats=False)
    job.start(consume(), f"{output}/checkpoint", available_now=True).awaitTermination()
    sent, received = lines.count(), records_received(job)
    if sent != received:
        raise RuntimeError(f"{sent} lines were sent to {topic}, but {received} records came back")
    return job.current_totals()


def kafka_round_trip(spark: SparkSession, log_folder: str, tables: str, brokers: str, topic: str = FS.DEFAULT_TOPIC) -> DataFrame:
    """:func:`round_trip` of a folder of rolled log files over a Kafka topic."""
    return round_trip(FS.read_log_folder(spark, log_folder), tables, new_work_dir(spark, "round-trip"),
                      lambda records: FS.write_to_kafka(records, brokers, topic),
                      lambda: T.read_kafka_stream(spark, brokers, topic), topic)


def main(argv: list[str] | None = None) -> None:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 4:
        print(__doc__, file=sys.stderr)
        raise SystemExit(2)
    kafka_round_trip(build_session("clickpulse-round-trip"), *args).show(1000, truncate=False)


if __name__ == "__main__":
    main()
