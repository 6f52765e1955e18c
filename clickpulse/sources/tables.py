"""Declared schemas and readers for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The access-log topics as a consumer receives them.
LOG_MESSAGES = ("kafka_offset BIGINT, kafka_partition INT, topic STRING, msg_key BINARY, "
                "value BINARY, kafka_ts TIMESTAMP")
#: Rolled daily access-log files, one row per line.
LOG_FILE_LINES = "file_name STRING, line_no BIGINT, host STRING, line STRING"
#: Write logs of the price and user stores; a later write_seq replaces an earlier one.
GOODS_PRICES = "write_seq BIGINT, goods_id STRING, price STRING, written_at TIMESTAMP"
USER_PROFILES = "write_seq BIGINT, user_id STRING, sex STRING, written_at TIMESTAMP"
#: Stored answers of the IP geolocation service.
GEO_RESPONSES = "fetch_id BIGINT, ip STRING, fetched_at TIMESTAMP, http_status INT, body STRING"
#: The geolocation vendor's IPv4 range table.
IP_LIST = "line_id BIGINT, line STRING"
IP_RANGES = ("range_id BIGINT, ip_from STRING, ip_to STRING, city_id BIGINT, city STRING, "
             "province STRING, lng DOUBLE, lat DOUBLE")

SCHEMAS = {
    "log_messages": LOG_MESSAGES,
    "log_file_lines": LOG_FILE_LINES,
    "goods_prices": GOODS_PRICES,
    "repricer_writes": GOODS_PRICES,
    "user_profiles": USER_PROFILES,
    "geo_responses": GEO_RESPONSES,
    "ip_ranges": IP_RANGES,
    "ip_list": IP_LIST,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """The stored tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def table_stream_path(folder: str, name: str) -> str:
    """A path that a streaming file source accepts for one stored table.

    The streaming file source needs a folder or a glob, so a single-file table is
    named by a glob that matches exactly that file.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return f"{path[:-1]}[{path[-1]}]"
