"""Access-log topic records: Kafka options, subscription and record identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.tables import LOG_MESSAGES

#: A record is identified by where the broker stored it.
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

#: The topics the web tier writes to.
DEFAULT_TOPICS = "shop-access,shop-access-2,shop-audit"


def parse_topic_list(topics: str) -> list[str]:
    """Split a comma-separated list exactly: no trimming, empty pieces dropped, once each."""
    names: list[str] = []
    for name in topics.split(","):
        if name and name not in names:
            names.append(name)
    return names


def kafka_options(brokers: str, topics: str, starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``readStream.format('kafka')`` over a comma-separated topic list."""
    names = parse_topic_list(topics)
    if not brokers or not names:
        raise ValueError("brokers and at least one topic are required")
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(names),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def from_kafka_source(records: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the stored record layout."""
    return records.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value"),
        F.col("timestamp").alias("kafka_ts"))


def read_kafka_stream(spark: SparkSession, brokers: str, topics: str, **kwargs) -> DataFrame:
    """Topic records as a streaming DataFrame (needs the Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka").options(**kafka_options(brokers, topics, **kwargs))
    return from_kafka_source(reader.load())


def read_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """Exported topic records (Parquet files of the stored layout) as a stream."""
    reader = spark.readStream.schema(LOG_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def topic_filter(topics: str) -> Column:
    """True for records of the listed topics (exact, case-sensitive names)."""
    names = parse_topic_list(topics)
    return F.col("topic").isin(*names) if names else F.lit(False)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset), for a selection holding that key.

    Rows repeating a record are copies, equal in every column, so in batch a
    hash ``distinct`` removes them. Copies are rare, so a map-side partial
    deduplication would only cost time: the rows are hash-partitioned by the
    record key first (the one shuffle the deduplication needs anyway) and
    deduplicated after it, where the work spreads over all tasks. A stream keeps
    only the record key in its state.
    """
    if records.isStreaming:
        return records.dropDuplicates(RECORD_KEY)
    return records.repartition(*RECORD_KEY).distinct()


def subscribe(records: DataFrame, topics: str) -> DataFrame:
    """The distinct records of the listed topics, with their value and arrival time."""
    chosen = records.filter(topic_filter(topics))
    return distinct_records(chosen.select(*RECORD_KEY, "value", "kafka_ts"))


def origin_of_record() -> Column:
    """'topic/partition/offset', which names a record in merged line streams."""
    return F.concat_ws("/", F.col("topic"), F.col("kafka_partition").cast("string"),
                       F.col("kafka_offset").cast("string"))
