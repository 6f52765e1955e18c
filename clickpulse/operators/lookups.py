"""The three lookup stores and the vendor range table, built from their write logs.

A key-value store holds one value per key, so every loader keeps exactly one
row per key: the latest write wins. Loaders are aggregations keyed by the lookup
key, which Spark runs with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import geo as G
from clickpulse.functions.buckets import sex_bucket
from clickpulse.functions.ipv4 import ipv4_number
from clickpulse.functions.numbers import price_or_zero


def _latest(writes: DataFrame, key: str, order, columns: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, carrying ``columns``."""
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), order)
    return writes.groupBy(key).agg(latest.alias("_w")).select(key, "_w.*")


def load_price_table(goods_prices: DataFrame) -> DataFrame:
    """One row per goods id (exact text): the latest write's price.

    ``price`` is the integer the text spells, or 0 when it spells none; the goods
    id is still present then, so such payments add 0 but are not missed.
    """
    latest = _latest(goods_prices, "goods_id", F.col("write_seq"),
                     ["price", "write_seq", "written_at"])
    return latest.select(
        "goods_id",
        price_or_zero(F.col("price")).alias("price"),
        F.col("price").alias("raw_price"),
        "write_seq", "written_at")


def load_user_table(user_profiles: DataFrame) -> DataFrame:
    """One row per user id (exact text): the latest write's sex and its bucket."""
    latest = _latest(user_profiles, "user_id", F.col("write_seq"),
                     ["sex", "write_seq", "written_at"])
    return latest.select(
        "user_id",
        sex_bucket(F.col("sex")).alias("sex"),
        F.col("sex").alias("sex_raw"),
        "write_seq", "written_at")


def merge_store_writes(existing: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """Fold a loaded table and newly loaded rows into one row per key (greatest write_seq)."""
    columns = [c for c in existing.columns if c != key]
    both = existing.unionByName(newer.select(*existing.columns))
    return _latest(both, key, F.col("write_seq"), columns).select(*existing.columns)


def decode_geo_responses(geo_responses: DataFrame) -> DataFrame:
    """Every stored answer decoded: city (suffix trimmed), province and coordinates."""
    doc = G.json_document(F.col("body"))
    decoded = geo_responses.select(
        "fetch_id", "ip", "fetched_at", "http_status", doc.alias("_doc"))
    d = F.col("_doc")
    city_raw = G.json_string(d, "$.content.address_detail.city")
    return decoded.select(
        "fetch_id", "ip",
        d.isNotNull().alias("parsed"),
        G.json_int(d, "$.status").alias("status"),
        city_raw.alias("city_raw"),
        G.trim_city_suffix(city_raw).alias("city"),
        G.json_string(d, "$.content.address_detail.province").alias("province"),
        G.json_int(d, "$.content.address_detail.city_code").alias("city_code"),
        G.json_number_text(d, "$.content.point.x").alias("lng"),
        G.json_number_text(d, "$.content.point.y").alias("lat"),
        "fetched_at", "http_status")


DECODED_COLUMNS = ["fetch_id", "ip", "parsed", "status", "city_raw", "city", "province",
                   "city_code", "lng", "lat"]


def _is_usable():
    """An answer can place an address: HTTP 200, a JSON object and a city."""
    return (F.col("http_status") == 200) & F.col("parsed") & F.col("city").isNotNull()


def load_geo_table(geo_responses: DataFrame) -> DataFrame:
    """The address-to-city table: the latest usable answer per address (exact text).

    Usable means HTTP 200, a JSON object and a city; later failures never erase
    a usable answer. ``valid`` says whether the position fits the map.
    """
    decoded = decode_geo_responses(geo_responses)
    # The usability test rides in the ordering (max_by skips null orderings) rather
    # than in a filter, which the optimizer would push below the decoding and so
    # parse every body twice.
    order = F.when(_is_usable(), F.struct("fetched_at", "fetch_id"))
    latest = (decoded.groupBy("ip")
              .agg(F.max_by(F.struct("city", "lng", "lat", "fetch_id"), order).alias("_w"))
              .filter(F.col("_w").isNotNull())
              .select("ip", "_w.*"))
    return latest.select(
        "ip", "city", "lng", "lat",
        G.valid_position(F.col("lng"), F.col("lat")).alias("valid"),
        "fetch_id")


def geo_response_failures(geo_responses: DataFrame) -> DataFrame:
    """Answers that cannot place an address, with the first failing check."""
    d = decode_geo_responses(geo_responses)
    reason = (F.when(F.col("http_status") != 200, F.lit("http_error"))
              .when(~F.col("parsed"), F.lit("bad_json"))
              .when(F.col("city").isNull(), F.lit("no_city"))
              .when(~G.valid_position(F.col("lng"), F.col("lat")), F.lit("bad_point")))
    return d.select("fetch_id", "ip", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def geo_answer_changes(geo_responses: DataFrame) -> DataFrame:
    """Addresses whose usable answers name two or more cities across fetches.

    Usability is tested inside the aggregates (not as a filter the optimizer would
    push below the decoding), so each body is parsed once.
    """
    decoded = decode_geo_responses(geo_responses)
    usable = _is_usable()
    changes = (decoded.groupBy("ip")
               .agg(F.count(F.when(usable, F.lit(1))).alias("answers"),
                    F.countDistinct(F.when(usable, F.col("city"))).alias("cities"),
                    F.max_by("city", F.when(usable, F.struct("fetched_at", "fetch_id")))
                    .alias("final_city"))
               .filter(F.col("cities") >= 2))
    return changes.select("ip", "answers", "cities", "final_city")


def price_write_conflicts(goods_prices: DataFrame) -> DataFrame:
    """Goods ids written more than once, with the winning write and whether time ties it."""
    return _write_conflicts(goods_prices, "goods_id", "price").select(
        "goods_id", "writes",
        F.col("distinct_values").alias("distinct_prices"),
        "winning_seq",
        F.col("winning_value").alias("winning_price"),
        "same_time")


def user_write_conflicts(user_profiles: DataFrame) -> DataFrame:
    """User ids written more than once, and whether the sex bucket changed between writes."""
    bucket = F.coalesce(sex_bucket(F.col("sex")), F.lit("unknown"))
    conflicts = _write_conflicts(user_profiles.withColumn("_bucket", bucket), "user_id", "sex",
                                 extra=[F.countDistinct("_bucket").alias("_buckets")])
    return conflicts.select(
        "user_id", "writes", "winning_seq",
        F.col("winning_value").alias("winning_sex"),
        (F.col("_buckets") > 1).alias("bucket_changed"))


def _write_conflicts(writes: DataFrame, key: str, value: str, extra=()) -> DataFrame:
    """Keys with two or more writes: counts, the winner and write-time ties with it.

    Ties are found by joining the winners back to the writes on (key, written_at),
    so no key's writes are ever gathered into one list.
    """
    winner = F.max_by(F.struct(F.col("write_seq"), F.col(value), F.col("written_at")),
                      F.col("write_seq"))
    per_key = (writes.groupBy(key)
               .agg(F.count(F.lit(1)).alias("writes"),
                    F.countDistinct(value).alias("distinct_values"),
                    winner.alias("_win"),
                    *extra)
               .filter(F.col("writes") >= 2)
               .select("*",
                       F.col("_win.write_seq").alias("winning_seq"),
                       F.col(f"_win.{value}").alias("winning_value"),
                       F.col("_win.written_at").alias("_win_time")))
    ties = (writes.select(key, "write_seq", "written_at")
            .join(per_key.select(key, "winning_seq", "_win_time"), key)
            .filter((F.col("written_at") == F.col("_win_time"))
                    & (F.col("write_seq") != F.col("winning_seq")))
            .groupBy(key).agg(F.count(F.lit(1)).alias("_ties")))
    return (per_key.join(ties, key, "left")
            .withColumn("same_time", F.coalesce(F.col("_ties") > 0, F.lit(False))))


def load_ip_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Ranges with numeric bounds; unreadable or reversed bounds are refused."""
    bounded = _with_bounds(ip_ranges)
    return bounded.filter(F.col("_ok")).select(
        "range_id", "ip_from_num", "ip_to_num", "city_id", "city", "province", "lng", "lat")


def invalid_ip_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Ranges refused by :func:`load_ip_ranges`, with the reason."""
    bounded = _with_bounds(ip_ranges)
    reason = (F.when(F.col("ip_from_num").isNull(), F.lit("bad_ip_from"))
              .when(F.col("ip_to_num").isNull(), F.lit("bad_ip_to"))
              .otherwise(F.lit("reversed")))
    return bounded.filter(~F.col("_ok")).select(
        "range_id", "ip_from", "ip_to", reason.alias("reason"))


def _with_bounds(ip_ranges: DataFrame) -> DataFrame:
    lo = ipv4_number(F.col("ip_from"))
    hi = ipv4_number(F.col("ip_to"))
    with_nums = ip_ranges.withColumn("ip_from_num", lo).withColumn("ip_to_num", hi)
    ok = F.coalesce(F.col("ip_from_num") <= F.col("ip_to_num"), F.lit(False))
    return with_nums.withColumn("_ok", ok)
