"""From topic records and file lines to accepted events and quarantined rejects.

Records are decoded, split and judged where they are read. Repeated records are
removed after that, so the shuffle this needs carries parsed columns, not raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import loglines as L
from clickpulse.sources.topics import RECORD_KEY, distinct_records

EVENT_COLUMNS = ["user_id", "ip", "ts", "url"]


def decode_message_values(records: DataFrame) -> DataFrame:
    """One row per distinct record: its value as text and a readability status.

    ``line`` is the UTF-8 text byte for byte (a trailing carriage return stays),
    null unless the status is 'ok'. The message key plays no part.
    """
    distinct = distinct_records(records.select(*RECORD_KEY, "value"))
    return distinct.select(
        *RECORD_KEY,
        L.decode_utf8(F.col("value")).alias("line"),
        L.decode_status(F.col("value")).alias("status"))


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", L.split_fields(F.col("line")))


def _event_columns() -> list:
    """user_id, ip, ts and url of a row with split ``_fields`` (unnamed, in that order)."""
    fields = F.col("_fields")
    return [L.field(fields, 0), L.field(fields, 1), L.event_time(L.field(fields, 2)),
            L.field(fields, 3)]


def parse_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Accepted lines of a DataFrame with a ``line`` column, split into event fields.

    ``keep`` names the identifying columns carried through. Fields after the
    fourth are ignored; an unreadable time becomes null and the event still counts.
    """
    split = _with_fields(lines)
    accepted = split.filter(L.line_reject_reason(F.col("_fields")).isNull())
    return accepted.select(*keep, *[column.alias(name) for column, name in
                                    zip(_event_columns(), EVENT_COLUMNS)])


def rejected_file_lines(lines: DataFrame) -> DataFrame:
    """Rolled-file lines no metric may count, with 'too_few_fields' or 'short_url'."""
    split = _with_fields(lines).withColumn("reason", L.line_reject_reason(F.col("_fields")))
    return split.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line")


def parse_log_lines(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """The accepted events of the topic records: one row per accepted distinct record.

    Without ``deduplicate`` repeated records stay. A stream has removed them before, and a
    job that needs few columns selects these first and removes the repeats itself.
    """
    readable = (records.withColumn("line", L.decode_utf8(F.col("value")))
                .filter(F.col("line").isNotNull()))
    events = parse_lines(readable, keep=RECORD_KEY + ["kafka_ts"]).select(
        *RECORD_KEY, "user_id", "ip", "ts", "url", "kafka_ts")
    return distinct_records(events) if deduplicate else events


def rejected_lines(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Distinct topic records that no metric may count, with the first failing reason."""
    text = L.decode_utf8(F.col("value"))
    fields = L.split_fields(text)
    reason = (F.when(F.col("value").isNull(), F.lit(L.NULL_VALUE))
              .when(text.isNull(), F.lit(L.BAD_UTF8))
              .otherwise(L.line_reject_reason(fields)))
    rejected = (records.withColumn("reason", reason)
                .filter(F.col("reason").isNotNull())
                .select(*RECORD_KEY, "reason", "value"))
    return distinct_records(rejected) if deduplicate else rejected


def classify_records(records: DataFrame) -> DataFrame:
    """Every distinct record with its reject reason (null when accepted) and event fields.

    The fields are null for rejected records. One projection serves both sides,
    so counting accepted and rejected records needs a single pass.
    """
    text = L.decode_utf8(F.col("value"))
    fields = L.split_fields(text)
    reason = (F.when(F.col("value").isNull(), F.lit(L.NULL_VALUE))
              .when(text.isNull(), F.lit(L.BAD_UTF8))
              .otherwise(L.line_reject_reason(fields)))
    classified = records.select(*RECORD_KEY, "kafka_ts", fields.alias("_fields"),
                                 reason.alias("reason"))
    ok = F.col("reason").isNull()
    return distinct_records(classified.select(
        *RECORD_KEY, "kafka_ts", "reason",
        *[F.when(ok, column).alias(name) for column, name in
          zip(_event_columns(), EVENT_COLUMNS)]))


def pay_events(events: DataFrame, prefix: str = L.PAY_PREFIX) -> DataFrame:
    """Payments ('/pay…' URLs) with the goods id after the URL's last '/'."""
    return events.filter(L.is_payment(F.col("url"), prefix)).select(
        *RECORD_KEY, "user_id",
        L.goods_id_of(F.col("url")).alias("goods_id"),
        "ts", "kafka_ts")


def search_events(events: DataFrame, prefix: str = L.SEARCH_PREFIX) -> DataFrame:
    """Searches ('/sea…' URLs) with the keyword after the URL's last '='."""
    return events.filter(L.is_search(F.col("url"), prefix)).select(
        *RECORD_KEY, "user_id",
        L.keyword_of(F.col("url")).alias("keyword"),
        "ts", "kafka_ts")


def file_events(lines: DataFrame) -> DataFrame:
    """Accepted rolled-file lines as events keyed by (file_name, line_no)."""
    return parse_lines(lines, keep=["file_name", "line_no", "host"])
