"""Enrichment joins: events against the lookup stores and the vendor range table.

Lookups are many-to-one: every lookup table holds one row per key, so a join
never multiplies events. The lookup stores carry no broadcast hint: Spark
broadcasts a side when its size statistics (planning time) or its measured
shuffle size (adaptive execution) are under the broadcast thresholds, and
otherwise runs a sort-merge join, where adaptive execution splits skewed keys
(one gateway address carries a large share of all events). Address ranges are cut
into a few pieces each and broadcast if a bound on their size allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpulse.functions.buckets import sex_bucket
from clickpulse.functions.ipv4 import ipv4_number, ipv4_text
from clickpulse.functions.numbers import price_or_zero
from clickpulse.sources.topics import RECORD_KEY

#: Largest lookup side, in bytes, that is shipped whole to every task.
BROADCAST_MAX_BYTES = 256 << 20
#: The range join groups addresses into blocks of 2**12 (a /20), 2**18 and so on; the last block holds them all.
RANGE_LEVELS = (12, 18, 25, 33)
_RANGE_COLUMNS = ("range_id", "city_id", "city", "province", "lng", "lat")


def _row_bytes(table: DataFrame) -> Column:
    """About how much memory a row of ``table`` takes once it is broadcast."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in table.dtypes if kind == "string"]
    return sum(texts, F.lit(64 + 8 * len(table.columns)))


def broadcast_if_small(lookup: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``lookup`` with a broadcast hint when its rows take at most ``max_bytes``."""
    size = lookup.agg(F.coalesce(F.sum(_row_bytes(lookup)), F.lit(0))).first()[0]
    return F.broadcast(lookup) if size <= max_bytes else lookup


def geo_exact_join(events: DataFrame, geo_table: DataFrame) -> DataFrame:
    """Each accepted event with the city and position of its address (exact text match)."""
    geo = geo_table.select("ip", "city", "lng", "lat", "valid")
    return events.select(*RECORD_KEY, "ip", "ts").join(geo, "ip", "left").select(
        *RECORD_KEY, "ip", "ts", "city", "lng", "lat", "valid")


def priced_payments(payments: DataFrame, price_table: DataFrame) -> DataFrame:
    """Each payment with the current price of its goods id (exact text), null when unknown."""
    prices = price_table.select("goods_id", "price")
    return payments.select(*RECORD_KEY, "goods_id").join(prices, "goods_id", "left").select(
        *RECORD_KEY, "goods_id", "price")


def events_with_sex(events: DataFrame, user_table: DataFrame) -> DataFrame:
    """Each accepted event with its user's sex bucket; null for unknown users."""
    users = user_table.select("user_id", "sex")
    return events.select(*RECORD_KEY, "user_id").join(users, "user_id", "left").select(
        *RECORD_KEY, "user_id", "sex")


# ---------------------------------------------------------------------------
# IPv4 ranges


def range_pieces(ranges: DataFrame) -> DataFrame:
    """Each loaded range cut into at most two pieces for each level of :data:`RANGE_LEVELS`.

    A piece lies within one block of its level. What fills whole blocks is left to the next
    level with its larger blocks, so that a range over all addresses is a single piece.
    """
    found = []
    start, stop = F.col("ip_from_num"), F.col("ip_to_num") + 1
    for bits in RANGE_LEVELS:
        inner_start = F.shiftleft(F.shiftright(start + ((1 << bits) - 1), bits), bits)
        inner_stop = F.shiftleft(F.shiftright(stop, bits), bits)
        for low, high in ((start, F.least(inner_start, stop)), (F.greatest(inner_start, inner_stop), stop)):
            piece = F.struct(F.lit(bits).alias("level"), F.shiftright(low, bits).alias("block"),
                             low.alias("piece_from"), (high - 1).alias("piece_to"))
            found.append(F.when(low < high, piece))
        start, stop = inner_start, inner_stop
    return ranges.select("*", F.explode(F.array_compact(F.array(*found))).alias("_piece")).select(
        *ranges.columns, "_piece.*")


def range_segments(ranges: DataFrame) -> DataFrame:
    """For each level, segments of addresses that don't overlap, each with its best range.

    Where ranges overlap, the narrowest wins, then the least range_id. Gaps have no segment.
    An address falls in at most one segment of a level; the best of these is its range.
    """
    pieces = range_pieces(ranges)
    # between two edges of a block, the set of covering ranges can't change
    edges = pieces.select("level", "block", F.explode(F.array("piece_from", F.col("piece_to") + 1)).alias("seg_from")).distinct()
    in_block = Window.partitionBy("level", "block").orderBy("seg_from")
    segments = edges.withColumn("seg_to", F.lead("seg_from").over(in_block) - 1)
    covered = segments.join(pieces, ["level", "block"]).filter(
        (F.col("piece_from") <= F.col("seg_from")) & (F.col("piece_to") >= F.col("seg_from")))
    found = F.struct((F.col("ip_to_num") - F.col("ip_from_num")).alias("width"), *_RANGE_COLUMNS)
    return covered.groupBy("level", "block", "seg_from", "seg_to").agg(F.min(found).alias("found"))


def place_addresses(rows: DataFrame, ip_column: str, ranges: DataFrame,
                    max_broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Left-join rows to the range of their address (null when unreadable or uncovered).

    There is one join for each level that holds pieces, on the address block and a range
    condition, so it plans as a hash join. Segments are broadcast when they are bound to fit
    the limit: a level has at most two for each piece, none longer than the longest range.
    """
    sizes = range_pieces(ranges).groupBy("level").agg(
        (2 * F.count("*") * F.max(_row_bytes(ranges))).alias("bytes")).collect()  # a row a level
    segments = range_segments(ranges)
    placed, found = rows.withColumn("_ip_num", ipv4_number(F.col(ip_column))), []
    for level, size in sorted(sizes) or [(RANGE_LEVELS[0], 0)]:
        name = f"_found_{level}"
        side = segments.filter(F.col("level") == level).select(
            F.col("block").alias("_block"), F.col("seg_from").alias("_from"), F.col("seg_to").alias("_to"), F.col("found").alias(name))
        inside = ((F.shiftright("_ip_num", level) == F.col("_block"))
                  & (F.col("_ip_num") >= F.col("_from")) & (F.col("_ip_num") <= F.col("_to")))
        placed = placed.join(F.broadcast(side) if size <= max_broadcast_bytes else side, inside, "left").drop("_block", "_from", "_to")
        found.append(name)
    best = F.array_min(F.array(*found))
    return placed.withColumn("_best", best).select(*rows.columns, *[F.col("_best")[c].alias(c) for c in _RANGE_COLUMNS])


def geo_range_join(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each accepted event with the range containing its address."""
    placed = place_addresses(events.select(*RECORD_KEY, "ip", "ts"), "ip", ranges)
    return placed.select(*RECORD_KEY, "ip", "ts", "range_id", "city", "lng", "lat")


def ip_range_overlaps(ranges: DataFrame) -> DataFrame:
    """Pairs of ranges sharing an address, each pair once with its shared span.

    Two ranges overlap exactly when one covers the other's first address, so
    each range's first address is looked up among the pieces covering it.
    """
    covering = range_pieces(ranges).select(
        "level", "block", "piece_from", "piece_to",
        F.col("range_id").alias("id_a"), F.col("ip_from_num").alias("from_a"),
        F.col("ip_to_num").alias("to_a"), F.col("city").alias("city_a"))
    levels = F.array(*[F.struct(F.lit(bits).alias("level"), F.shiftright("ip_from_num", bits).alias("block"))
                       for bits in RANGE_LEVELS])
    starts = ranges.select(
        F.inline(levels), F.col("ip_from_num").alias("from_b"), F.col("range_id").alias("id_b"),
        F.col("ip_to_num").alias("to_b"), F.col("city").alias("city_b"))
    pairs = covering.join(starts, ["level", "block"]).filter(
        F.col("from_b").between(F.col("piece_from"), F.col("piece_to"))
        & ((F.col("from_a") < F.col("from_b"))
           | ((F.col("from_a") == F.col("from_b")) & (F.col("id_a") < F.col("id_b")))))
    a_first = F.col("id_a") < F.col("id_b")
    return pairs.select(
        F.least("id_a", "id_b").alias("range_id_a"),
        F.greatest("id_a", "id_b").alias("range_id_b"),
        ipv4_text(F.col("from_b")).alias("overlap_from"),
        ipv4_text(F.least("to_a", "to_b")).alias("overlap_to"),
        F.when(a_first, F.col("city_a")).otherwise(F.col("city_b")).alias("city_a"),
        F.when(a_first, F.col("city_b")).otherwise(F.col("city_a")).alias("city_b"))


def geo_source_agreement(geo_table: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per address of the geo table: its answer city against the range table's city."""
    placed = place_addresses(geo_table.select("ip", F.col("city").alias("answer_city")), "ip", ranges)
    agree = F.coalesce(F.col("answer_city") == F.col("city"), F.lit(False))
    return placed.select("ip", "answer_city", F.col("city").alias("range_city"), agree.alias("agree"))


# ---------------------------------------------------------------------------
# Store values as they stood when a record arrived


def store_versions(writes: DataFrame, key: str, values: list[str],
                   order: tuple[str, ...] = ("write_seq",)) -> DataFrame:
    """Validity intervals of a store's values: [valid_from, valid_to) per key.

    At time t the store holds, per key, the greatest write by ``order`` (which must
    include write_seq) among writes made at or before t. That write changes only at a
    write time, so one interval per distinct write time suffices. The window runs per key.
    """
    best_at = (writes.groupBy(key, "written_at")
               .agg(F.max(F.struct(*order, *values)).alias("_best")))
    by_time = Window.partitionBy(key).orderBy("written_at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return best_at.select(
        key,
        F.col("written_at").alias("valid_from"),
        F.lead("written_at").over(by_time).alias("valid_to"),
        F.max("_best").over(so_far).alias("_v")).select(
        key, "valid_from", "valid_to", F.col("_v.write_seq").alias("write_seq"),
        *[F.col(f"_v.{v}").alias(v) for v in values])


def as_of_join(events: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """Left-join each event to the version of its key in force at ``events[at]``.

    Each key has one version that still holds; events since its start find it by the key alone. Versions
    that were replaced are spread over the days they cover, and earlier events join them on key and
    day: an event meets one day's versions, however long the key's history is, and a hot
    key is spread over its days. The events are read once.
    """
    values = [c for c in versions.columns if c not in (key, "valid_from", "valid_to")]
    value = F.struct(*values)
    newest = versions.filter(F.col("valid_to").isNull()).select(
        F.col(key).alias("_key"), F.col("valid_from").alias("_since"), value.alias("_newest"))
    last_moment = F.col("valid_to") - F.expr("INTERVAL 0.000001 SECOND")
    replaced = versions.filter(F.col("valid_to").isNotNull()).select(
        F.col(key).alias("_key"), F.explode(F.sequence(F.to_date("valid_from"), F.to_date(last_moment))).alias("_day"),
        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), value.alias("_replaced"))
    when = F.col(at)
    held = events.join(newest, events[key] == newest["_key"], "left").drop("_key")
    held = held.join(replaced, (held[key] == replaced["_key"]) & (F.to_date(when) == F.col("_day"))
                     & (F.col("_from") <= when) & (when < F.col("_to")), "left")
    found = F.when(F.col("_since") <= when, F.col("_newest")).otherwise(F.col("_replaced"))
    return held.select(*events.columns, found.alias("_v")).select(*events.columns, *[F.col(f"_v.{c}").alias(c) for c in values])


def with_price_at_arrival(rows: DataFrame, goods_prices: DataFrame | None,
                          versions: DataFrame | None = None) -> DataFrame:
    """Add the ``price`` that each row's ``goods_id`` had when its record arrived, null when it had none.

    ``versions`` may pass ``store_versions(goods_prices, "goods_id", ["price"])``
    built earlier.
    """
    if versions is None:
        versions = store_versions(goods_prices, "goods_id", ["price"])
    versions = versions.withColumnsRenamed({"price": "_raw", "write_seq": "_write"})
    price = F.when(F.col("_write").isNotNull(), price_or_zero(F.col("_raw")))
    return as_of_join(rows, versions, "goods_id", "kafka_ts").withColumn("price", price).drop("_raw", "_write")


def payments_priced_at_arrival(payments: DataFrame, goods_prices: DataFrame | None,
                               versions: DataFrame | None = None) -> DataFrame:
    """Each payment priced as the store stood when its record arrived (see :func:`with_price_at_arrival`)."""
    return with_price_at_arrival(payments.select(*RECORD_KEY, "goods_id", "kafka_ts"), goods_prices, versions)


def events_with_sex_at_arrival(events: DataFrame, user_profiles: DataFrame,
                               versions: DataFrame | None = None) -> DataFrame:
    """Each accepted event with the sex bucket its user had when the record arrived.

    ``versions`` may pass ``store_versions(user_profiles, "user_id", ["sex"])``
    built earlier.
    """
    if versions is None:
        versions = store_versions(user_profiles, "user_id", ["sex"])
    joined = as_of_join(events.select(*RECORD_KEY, "user_id", "kafka_ts"), versions,
                        "user_id", "kafka_ts")
    return joined.select(*RECORD_KEY, "user_id", "kafka_ts",
                         sex_bucket(F.col("sex")).alias("sex"))
