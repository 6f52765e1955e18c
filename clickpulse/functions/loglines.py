"""Expressions over one access-log line: ``user_id<TAB>ip<TAB>time<TAB>url``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The event-time format the web servers write ('yyyy-MM-dd HH:mm:ss'). Their clocks
#: run on UTC, so the text is read with an explicit 'Z' offset appended, whatever
#: the session time zone.
_EVENT_TIME_UTC_FORMAT = "yyyy-MM-dd HH:mm:ssX"
#: The same format as a whole-string pattern; ``\z`` so a trailing newline never matches.
_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

#: URL prefixes that select payment and search events. Case-sensitive and only
#: the first four characters, so '/payment/8' pays and '/season' searches.
PAY_PREFIX = "/pay"
SEARCH_PREFIX = "/sea"
#: A line needs this many tab-separated fields and a URL at least this long.
MIN_FIELDS = 4
MIN_URL_CHARS = 4

# Quarantine reasons, in the order they are tested.
NULL_VALUE = "null_value"
BAD_UTF8 = "bad_utf8"
TOO_FEW_FIELDS = "too_few_fields"
SHORT_URL = "short_url"


def decode_utf8(value: Column) -> Column:
    """The bytes as text when they are valid UTF-8, else null; nothing is trimmed."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_status(value: Column) -> Column:
    """'ok', 'null_value' or 'bad_utf8' for a binary message value."""
    return (F.when(value.isNull(), F.lit(NULL_VALUE))
            .when(~F.is_valid_utf8(value.cast("string")), F.lit(BAD_UTF8))
            .otherwise(F.lit("ok")))


def split_fields(line: Column) -> Column:
    """Split on every tab; empty fields, trailing ones included, are kept."""
    return F.split(line, "\t", -1)


def field(fields: Column, index: int) -> Column:
    """0-based field, null when the line is shorter (safe under ANSI mode)."""
    return F.get(fields, index)


def line_reject_reason(fields: Column) -> Column:
    """Null for an accepted line, else 'too_few_fields' or 'short_url'."""
    return (F.when(F.size(fields) < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
            .when(F.char_length(field(fields, 3)) < MIN_URL_CHARS, F.lit(SHORT_URL)))


def event_time(text: Column) -> Column:
    """Strict 'yyyy-MM-dd HH:mm:ss' in UTC; null for any other shape or an impossible date."""
    return F.when(text.rlike(_EVENT_TIME_SHAPE), utc_time(text))


def utc_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text read as a UTC wall-clock time; null when impossible."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(_EVENT_TIME_UTC_FORMAT))


def is_payment(url: Column, prefix: str = PAY_PREFIX) -> Column:
    return url.startswith(prefix)


def is_search(url: Column, prefix: str = SEARCH_PREFIX) -> Column:
    return url.startswith(prefix)


def goods_id_of(url: Column) -> Column:
    """Text after the last '/': '/pay' gives 'pay', '/pay/' gives ''."""
    return F.substring_index(url, "/", -1)


def keyword_of(url: Column) -> Column:
    """Text after the last '='; the whole URL when it has none."""
    return F.substring_index(url, "=", -1)
