"""The shop's stored tables and the shared derivations every job starts from."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import events as E
from clickpulse.operators import lookups as LK
from clickpulse.operators.metrics import Lookups
from clickpulse.sources.tables import Tables
from clickpulse.sources.topics import RECORD_KEY, distinct_records


class Shop:
    """Lazily built DataFrames over one folder of stored tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = Tables(spark, folder)

    @cached_property
    def records(self) -> DataFrame:
        return self.tables.log_messages

    @cached_property
    def file_lines(self) -> DataFrame:
        return self.tables.log_file_lines

    @cached_property
    def events(self) -> DataFrame:
        """Accepted events of the topic records (one per distinct record)."""
        return E.parse_log_lines(self.records)

    def distinct_events(self, *columns: str, of: Callable[[DataFrame], DataFrame] | None = None
                        ) -> DataFrame:
        """The accepted events (or what ``of`` makes of them) with the record key and
        ``columns`` alone, so that removing repeated records moves nothing else."""
        rows = E.parse_log_lines(self.records, deduplicate=False)
        return distinct_records((of(rows) if of else rows).select(*RECORD_KEY, *columns))

    @cached_property
    def file_events(self) -> DataFrame:
        """Accepted lines of the rolled files (every row, duplicates kept)."""
        return E.file_events(self.file_lines)

    @cached_property
    def price_table(self) -> DataFrame:
        return LK.load_price_table(self.tables.goods_prices)

    @cached_property
    def user_table(self) -> DataFrame:
        return LK.load_user_table(self.tables.user_profiles)

    @cached_property
    def geo_table(self) -> DataFrame:
        return LK.load_geo_table(self.tables.geo_responses)

    @cached_property
    def ranges(self) -> DataFrame:
        return LK.load_ip_ranges(self.tables.ip_ranges)

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.geo_table, self.price_table, self.user_table)

    @cached_property
    def payments(self) -> DataFrame:
        return self.distinct_events("user_id", "goods_id", "ts", "kafka_ts", of=E.pay_events)

    @cached_property
    def searches(self) -> DataFrame:
        return self.distinct_events("user_id", "keyword", "ts", "kafka_ts", of=E.search_events)
