"""Rolled access-log files: reading folders of text files and shipping lines to a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpulse.operators.enrich import broadcast_if_small

#: The access-log topic the log shippers publish to.
DEFAULT_TOPIC = "shop-access"
#: Rolled files end lines with a newline only; a carriage return is part of the line.
LINE_END = "\n"


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` as (file_name, line_no, host, line).

    Files are read by Spark's splittable text reader, so a large file spreads
    over many tasks; see :func:`number_lines` for how line numbers are kept.
    Only a newline ends a line, so a carriage return before it stays in the text.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", LINE_END)
           .text(folder)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.col("value").alias("line")))
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Give 1-based line numbers to (file_name, block_start, line) rows of a text scan.

    A task reads one split of a file in order, so a line's position within its
    split is its monotonically increasing id minus the split's least id. A split
    starts after the lines of the earlier splits of the same file, whose counts
    come from a small per-split aggregate (one row per split, not per line).
    The id is a function of the scan partition and the row's place in it, so the
    two reads of the same files (one for the split counts, one for the lines)
    give every line the same id.
    """
    tagged = raw.withColumn("_row_id", F.monotonically_increasing_id())
    splits = tagged.groupBy("file_name", "block_start").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn(
        "_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    # One row per split: at most (bytes read / split size) rows. It is checkpointed
    # (so measuring it does not scan the files again) and broadcast when it is small, instead of shuffling every line to meet it.
    offsets = splits.select("file_name", "block_start", "_first_id", "_before")
    offsets = broadcast_if_small(offsets.checkpoint(eager=True))
    numbered = tagged.join(offsets, ["file_name", "block_start"])
    return numbered.select(
        "file_name",
        (F.col("_row_id") - F.col("_first_id") + F.col("_before") + 1).cast("bigint")
        .alias("line_no"),
        host_of_file(F.col("file_name")).alias("host"),
        F.col("line"))


def host_of_file(file_name: Column) -> Column:
    """The folder that holds a rolled file names the host that wrote it."""
    return F.element_at(F.split(file_name, "/", -1), -2)


def origin_of_line() -> Column:
    """'file_name:line_no', which names a file line in merged line streams."""
    return F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))


def as_topic_records(lines: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One producer record per line: the topic, no key and the line's UTF-8 bytes.

    Nothing is parsed, filtered or deduplicated; blank lines are shipped too.
    """
    return lines.select(
        "file_name", "line_no",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(F.col("line"), "UTF-8").alias("value"))


def write_to_kafka(records: DataFrame, brokers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Produce the records with leader acknowledgement (``acks=1``)."""
    (records.select(F.col("msg_key").alias("key"), "value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", brokers)
     .option("kafka.acks", "1")
     .option("topic", topic)
     .save())


#: Layout of the traffic seed list: one ``ip<TAB>city`` pair per line, no header.
IP_LIST_SCHEMA = "ip STRING, city STRING"


def read_ip_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an ``ip<TAB>city`` list as a geo table without coordinates; blank lines are skipped.

    City labels in the list carry no suffix, so they are used as they are.
    """
    rows = spark.read.schema(IP_LIST_SCHEMA).option("sep", "\t").csv(path)
    return rows.filter(F.col("ip").isNotNull() & (F.trim(F.col("ip")) != "")).select(
        "ip", "city",
        F.lit(None).cast("double").alias("lng"), F.lit(None).cast("double").alias("lat"),
        F.lit(False).alias("valid"))
