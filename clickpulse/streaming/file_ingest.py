"""Ingest rolled log files as they land in a folder.

Spark's file source lists the folder on every trigger and records processed
files in the checkpoint, so each file is read once, across restarts. Writers
must move a finished file into the folder in one step; lines appended to a file
already seen are never read. Each batch appends its accepted lines to the
events table and its rejected lines, with a reason, to the quarantine.

``python -m clickpulse.streaming.file_ingest <landing folder> <output> [once]`` watches a folder,
or with ``once`` takes in what has landed since the last run and ends.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators import events as E
from clickpulse.session import build_session
from clickpulse.sources import files as FS
from clickpulse.sources.tables import LOG_FILE_LINES
from clickpulse.streaming.snapshots import BatchStore

EVENTS_SCHEMA = ("file_name STRING, line_no BIGINT, host STRING, user_id STRING, ip STRING, "
                 "ts TIMESTAMP, url STRING")


def read_text_folder_stream(spark: SparkSession, folder: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rolled files as a stream of (file_name, block_start, line) rows."""
    reader = (spark.readStream.format("text").option("recursiveFileLookup", "true")
              .option("lineSep", FS.LINE_END))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"))


def read_line_export_stream(spark: SparkSession, path: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Exported, already numbered file lines (Parquet) as a stream."""
    reader = spark.readStream.schema(LOG_FILE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class FileIngest:
    """Parse newly landed files into an events table and a quarantine."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.store = BatchStore(spark, output)

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        numbered = lines if "line_no" in lines.columns else FS.number_lines(lines)
        numbered = numbered.persist()
        try:
            self.store.write("events", E.file_events(numbered).select(
                "file_name", "line_no", "host", "user_id", "ip", "ts", "url"), batch_id)
            self.store.write("quarantine", E.rejected_file_lines(numbered), batch_id)
            self.store.commit(batch_id)
        finally:
            numbered.unpersist()

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = False,
              trigger: str = "30 seconds") -> StreamingQuery:
        self.store.check_checkpoint(checkpoint)
        writer = lines.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint)
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=trigger))
        return writer.start()

    def events(self) -> DataFrame:
        """Every committed batch's accepted lines."""
        if self.store.last_committed() is None:
            return self.spark.createDataFrame([], EVENTS_SCHEMA)
        return self.store.all_batches("events").drop("batch_id")

    def quarantine(self) -> DataFrame:
        return self.store.all_batches("quarantine").drop("batch_id")


def ingest_folder(spark: SparkSession, folder: str, output: str, available_now: bool = False) -> StreamingQuery:
    """Take in the files of ``folder``; tables and checkpoint go under ``output``."""
    return FileIngest(spark, f"{output}/store").start(
        read_text_folder_stream(spark, folder), f"{output}/checkpoint", available_now)


def main(argv: list[str] | None = None) -> None:
    args = sys.argv[1:] if argv is None else argv
    if len(args) not in (2, 3) or args[2:] not in ([], ["once"]):
        print(__doc__, file=sys.stderr)
        raise SystemExit(2)
    ingest_folder(build_session("clickpulse-file-ingest"), args[0], args[1], args[2:] == ["once"]).awaitTermination()


if __name__ == "__main__":
    main()
