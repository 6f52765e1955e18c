"""Batch jobs of the dashboard, one function per job, each ``(spark, folder) -> DataFrame``.

``folder`` holds the stored tables (see ``clickpulse.sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions import geo as G
from clickpulse.functions.buckets import FEMALE, MALE
from clickpulse.functions.loglines import is_payment, is_search
from clickpulse.operators import enrich as J
from clickpulse.operators import events as E
from clickpulse.operators import lookups as LK
from clickpulse.operators import metrics as M
from clickpulse.operators import ranking as R
from clickpulse.plans.shop import Shop
from clickpulse.sources import files as FS
from clickpulse.sources import topics as T

# ---------------------------------------------------------------------------
# Topic records and lines


def decode_message_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct topic record as UTF-8 text with its readability status."""
    return E.decode_message_values(Shop(spark, folder).records)


def topic_subscription(spark: SparkSession, folder: str,
                       topics: str = "shop-access,shop-access-2") -> DataFrame:
    """The distinct records of the listed topics (exact names, comma-separated)."""
    return T.subscribe(Shop(spark, folder).records, topics)


def dedup_replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct record (topic, partition, offset), all columns unchanged."""
    return T.distinct_records(Shop(spark, folder).records).select(
        "topic", "kafka_partition", "kafka_offset", "msg_key", "value", "kafka_ts")


def merged_lines(shop: Shop) -> DataFrame:
    """Readable topic records and rolled-file lines as one (source, origin, line) stream."""
    topic_lines = (E.decode_message_values(shop.records).filter(F.col("status") == "ok")
                   .select(F.lit("topic").alias("source"),
                           T.origin_of_record().alias("origin"), "line"))
    file_lines = shop.file_lines.select(F.lit("file").alias("source"),
                                        FS.origin_of_line().alias("origin"), "line")
    return topic_lines.unionByName(file_lines)


def merge_log_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Readable topic records and rolled-file lines as one stream of raw lines, duplicates kept."""
    return merged_lines(Shop(spark, folder))


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted events: distinct readable records split into user, address, time and URL."""
    return Shop(spark, folder).events


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct topic records no metric may count, with the first failing reason."""
    return E.rejected_lines(Shop(spark, folder).records)


def rejected_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rolled-file lines no metric may count, with the reason."""
    return E.rejected_file_lines(Shop(spark, folder).file_lines)


def pay_events(spark: SparkSession, folder: str) -> DataFrame:
    """Payments ('/pay' prefix) with the goods id after the URL's last '/'."""
    return Shop(spark, folder).payments


def search_events(spark: SparkSession, folder: str) -> DataFrame:
    """Searches ('/sea' prefix) with the keyword after the URL's last '='."""
    return Shop(spark, folder).searches


def ship_log_files_to_topic(spark: SparkSession, folder: str,
                            topic: str = FS.DEFAULT_TOPIC) -> DataFrame:
    """Every rolled-file line as a producer record for the access-log topic."""
    return FS.as_topic_records(Shop(spark, folder).file_lines, topic)


# ---------------------------------------------------------------------------
# Lookup stores


def load_price_table(spark: SparkSession, folder: str) -> DataFrame:
    """The price store: latest write per goods id, price parsed or 0."""
    return Shop(spark, folder).price_table


def load_user_table(spark: SparkSession, folder: str) -> DataFrame:
    """The user store: latest write per user id with its sex bucket."""
    return Shop(spark, folder).user_table


def load_geo_table(spark: SparkSession, folder: str) -> DataFrame:
    """The address-to-city table: latest usable geolocation answer per address."""
    return Shop(spark, folder).geo_table


def load_ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor's IPv4 ranges with numeric bounds; unreadable or reversed ones refused."""
    return Shop(spark, folder).ranges


def load_ip_list(spark: SparkSession, folder: str) -> DataFrame:
    """The hand-kept address list: the first two tab-separated fields of every line that isn't empty."""
    fields = F.split("line", "\t")
    return Shop(spark, folder).tables.ip_list.filter("line != ''").select(
        "line_id", fields[0].alias("ip"), F.get(fields, 1).alias("city"))


def decode_geo_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored geolocation answer decoded into city, province and coordinates."""
    decoded = LK.decode_geo_responses(Shop(spark, folder).tables.geo_responses)
    return decoded.select(*LK.DECODED_COLUMNS)


def geo_response_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation answers that cannot place an address, with the first failing check."""
    return LK.geo_response_failures(Shop(spark, folder).tables.geo_responses)


def geo_answer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses whose usable answers name different cities across fetches."""
    return LK.geo_answer_changes(Shop(spark, folder).tables.geo_responses).select(
        "ip", "answers", "cities", "final_city")


def price_write_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Goods ids written more than once, with the winning write."""
    return LK.price_write_conflicts(Shop(spark, folder).tables.goods_prices)


def user_write_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """User ids written more than once, and whether the sex bucket changed."""
    return LK.user_write_conflicts(Shop(spark, folder).tables.user_profiles)


def ip_range_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of ranges sharing addresses, with the shared span."""
    return J.ip_range_overlaps(Shop(spark, folder).ranges)


def geo_source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per address of the geo table: its answer city against the range table's city."""
    shop = Shop(spark, folder)
    return J.geo_source_agreement(shop.geo_table, shop.ranges)


# ---------------------------------------------------------------------------
# Per-event enrichment


def geo_exact_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted event with the city and position of its address (exact text)."""
    shop = Shop(spark, folder)
    return J.geo_exact_join(shop.distinct_events("ip", "ts"), shop.geo_table)


def geo_range_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted event with the vendor range that contains its address."""
    shop = Shop(spark, folder)
    return J.geo_range_join(shop.distinct_events("ip", "ts"), shop.ranges)


def priced_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment with the current price of its goods id."""
    shop = Shop(spark, folder)
    return J.priced_payments(shop.distinct_events("goods_id", of=E.pay_events), shop.price_table)


def payments_priced_at_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment priced as the store stood when its record arrived."""
    shop = Shop(spark, folder)
    payments = shop.distinct_events("goods_id", "kafka_ts", of=E.pay_events)
    return J.payments_priced_at_arrival(payments, shop.tables.goods_prices)


def events_with_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted event with its user's current sex bucket."""
    shop = Shop(spark, folder)
    return J.events_with_sex(shop.distinct_events("user_id"), shop.user_table)


def events_with_sex_at_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted event with its user's sex bucket when the record arrived."""
    shop = Shop(spark, folder)
    return J.events_with_sex_at_arrival(shop.distinct_events("user_id", "kafka_ts"),
                                        shop.tables.user_profiles)


def metric_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted event, one contribution row per metric it feeds."""
    shop = Shop(spark, folder)
    return M.metric_fan_out(shop.distinct_events(*E.EVENT_COLUMNS), shop.lookups)


def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys that left events uncounted, per metric."""
    shop = Shop(spark, folder)
    return M.lookup_misses(shop.distinct_events(*E.EVENT_COLUMNS), shop.lookups)


# ---------------------------------------------------------------------------
# Totals


def _address_partials(shop: Shop) -> DataFrame:
    """Events and latest event time of each address."""
    return M.count_keys(shop.distinct_events("ip", "ts"), M.BY_IP, "ip")


def _city_totals(shop: Shop) -> DataFrame:
    """Per-city counts and last positions of the topic events."""
    return M.city_totals(_address_partials(shop), shop.geo_table)


def city_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per city through the geo table."""
    return _city_totals(Shop(spark, folder)).select("city", "events")


def city_last_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's last valid map position by event time."""
    return (_city_totals(Shop(spark, folder)).filter(F.col("lng").isNotNull())
            .select("city", "lng", "lat", "ts"))


def city_counts_with_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each counted city with its last valid position (null when none)."""
    return _city_totals(Shop(spark, folder)).select("city", "events", "lng", "lat")


def transaction_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Total amount of priced payments and how many were summed."""
    shop = Shop(spark, folder)
    payments = shop.distinct_events("goods_id", of=E.pay_events)
    return M.amount_totals(M.count_keys(payments, M.BY_GOODS, "goods_id"), shop.price_table)


def sex_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per sex bucket; both buckets always present."""
    shop = Shop(spark, folder)
    by_user = M.count_keys(shop.distinct_events("user_id"), M.BY_USER, "user_id")
    return M.both_sexes(M.sex_totals(by_user, shop.user_table))


def keyword_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per keyword, compared as exact text."""
    searches = Shop(spark, folder).distinct_events("keyword", of=E.search_events)
    return searches.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"))


def top_cities(spark: SparkSession, folder: str, k: int = R.TOP_CITIES) -> DataFrame:
    """The busiest cities, ranked with the dashboard's tie order."""
    return R.top_k(city_event_counts(spark, folder), "events", "city", k)


def all_cities_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Every counted city ranked from busiest to quietest."""
    return R.rank_all(city_event_counts(spark, folder), "events", "city")


def top_keywords(spark: SparkSession, folder: str, k: int = R.TOP_KEYWORDS) -> DataFrame:
    """The most searched keywords, ranked with the dashboard's tie order."""
    return R.top_k(keyword_search_counts(spark, folder), "searches", "keyword", k)


def all_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """All four running totals in one (metric, key, value, lng, lat) table."""
    shop = Shop(spark, folder)
    return M.all_metrics(shop.distinct_events(*E.EVENT_COLUMNS), shop.lookups)


def event_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Per metric: records = counted + missed + rejected, failing the job otherwise.

    Records and rejects are counted from the raw records, counted and missed
    events from the per-key partials and the lookups, so the law checks that
    parsing classifies every record once and that no lookup multiplies events.
    """
    shop = Shop(spark, folder)
    return conservation(shop.records, shop.lookups)


RECORD, REJECTED, PAYMENT, SEARCH = "record", "rejected", "payment", "search"


def conservation(records: DataFrame, lookups: M.Lookups) -> DataFrame:
    """The conservation table of a set of topic records; evaluating it fails if the law breaks.

    Each distinct record is classified once and fans out, in a single pass, into a
    'record' row, a 'rejected' row or its lookup-key rows; one aggregate and one
    join with the lookup index give every figure.
    """
    classified = E.classify_records(records)
    parts = [M.contribution(RECORD, F.lit(""), F.lit(1)),
             F.when(F.col("reason").isNotNull(),
                    M.contribution(REJECTED, F.col("reason"), F.lit(1))),
             # counted before the lookups, which must neither lose nor multiply them
             F.when(F.col("reason").isNull() & is_payment(F.col("url")), M.contribution(PAYMENT, F.lit(""), F.lit(1))),
             F.when(F.col("reason").isNull() & is_search(F.col("url")), M.contribution(SEARCH, F.lit(""), F.lit(1))),
             *M.event_contributions(F.col("reason").isNull())]
    partials = M.fold_keys(M.explode_contributions(classified, parts))
    hits = M.lookup_index(lookups).select("kind", "key", F.lit(True).alias("_hit"))
    matched = partials.join(hits, ["kind", "key"], "left")

    def total(kind: str, cond=None) -> Column:
        test = F.col("kind") == kind
        if cond is not None:
            test = test & cond
        return F.coalesce(F.sum(F.when(test, F.col("events"))), F.lit(0)).cast("bigint")

    hit, miss = F.col("_hit").isNotNull(), F.col("_hit").isNull()
    wide = matched.agg(
        total(RECORD).alias("records"), total(REJECTED).alias("rejected"),
        total(PAYMENT).alias("payments"), total(SEARCH).alias("searches"),
        *[total(kind, cond).alias(f"{kind}_{side}")
          for kind in (M.BY_IP, M.BY_USER, M.BY_GOODS, M.BY_KEYWORD)
          for side, cond in (("hit", hit), ("miss", miss))])
    c = F.col
    zero = F.lit(0).cast("bigint")

    def line(metric: str, records_, counted, missed, rejected_) -> Column:
        return F.struct(F.lit(metric).alias("metric"), records_.alias("records"),
                        counted.alias("counted"), missed.alias("missed"),
                        rejected_.alias("rejected"))

    rows = F.array(
        line(M.CITY, c("records"), c("ip_hit"), c("ip_miss"), c("rejected")),
        line(M.SEX, c("records"), c("user_hit"), c("user_miss"), c("rejected")),
        line(M.AMOUNT, c("payments"), c("goods_hit"), c("goods_miss"), zero),
        line(M.KEYWORD, c("searches"), c("keyword_hit") + c("keyword_miss"), zero, zero))
    table = wide.select(F.inline(rows))
    law = F.col("records") == F.col("counted") + F.col("missed") + F.col("rejected")
    return table.filter(F.assert_true(law, "event conservation does not hold").isNull())


# ---------------------------------------------------------------------------
# Dashboard feeds


def feed_city_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """City ranking feed: five busiest cities, counts as text."""
    return top_cities(spark, folder).select(
        "rank", F.col("events").cast("string").alias("value"), F.col("city").alias("content"))


def map_markers(cities: DataFrame) -> DataFrame:
    """Map markers for cities with a position, ranked busiest first; value and type are 1."""
    placed = cities.filter(F.col("lng").isNotNull() & F.col("lat").isNotNull())
    ranked = R.rank_all(placed.select("city", "events", "lng", "lat"), "events", "city")
    one = F.lit(1).cast("int")
    return ranked.select("rank", "lat", "lng", one.alias("value"), one.alias("type"))


def feed_city_map(spark: SparkSession, folder: str) -> DataFrame:
    """City map feed: one marker per city with a valid position, busiest first."""
    return map_markers(city_counts_with_positions(spark, folder))


def feed_transaction_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction amount feed: one row with the total paid."""
    return transaction_amount(spark, folder).select(
        F.lit("").alias("name"), F.col("amount").alias("value"))


def sex_feed(counts: DataFrame) -> DataFrame:
    """The two sex rows ranked male first, zero when a bucket has no events."""
    rank = F.when(F.col("sex") == MALE, 1).when(F.col("sex") == FEMALE, 2).cast("int")
    return M.both_sexes(counts).select(rank.alias("rank"), F.col("sex").alias("x"),
                                       F.col("events").alias("y"))


def feed_sex_split(spark: SparkSession, folder: str) -> DataFrame:
    """Sex split feed: male then female event counts."""
    return sex_feed(sex_event_counts(spark, folder))


def feed_hot_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Hot search feed: seven most searched keywords, counts as text."""
    return top_keywords(spark, folder).select(
        "rank", F.col("keyword").alias("x"), F.col("searches").cast("string").alias("y"))


def _range_city_totals(shop: Shop) -> DataFrame:
    """Per range city: events and last position, with positions from the range table."""
    by_ip = _address_partials(shop).withColumnRenamed("key", "ip").drop("kind")
    placed = J.place_addresses(by_ip, "ip", shop.ranges)
    located = placed.filter(F.col("city").isNotNull())
    valid = G.valid_position(F.col("lng"), F.col("lat"))
    pos = F.when(valid, F.struct(F.col("last_ts").isNotNull().alias("has_ts"),
                                 F.col("last_ts").alias("ts"), "lng", "lat"))
    folded = located.groupBy("city").agg(F.sum("events").alias("events"),
                                         F.max(pos).alias("_pos"))
    return folded.select("city", "events", F.col("_pos.lng").alias("lng"),
                         F.col("_pos.lat").alias("lat"))


def feed_city_ranking_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """City ranking feed with addresses placed by the vendor range table."""
    counts = _range_city_totals(Shop(spark, folder)).select("city", "events")
    return R.top_k(counts, "events", "city", R.TOP_CITIES).select(
        "rank", F.col("events").cast("string").alias("value"), F.col("city").alias("content"))


def feed_city_map_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """City map feed with positions from the vendor range table."""
    return map_markers(_range_city_totals(Shop(spark, folder)))


def feed_transaction_amount_live(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction amount feed with each payment priced at its arrival."""
    priced = payments_priced_at_arrival(spark, folder)
    return priced.agg(F.coalesce(F.sum("price"), F.lit(0).cast("bigint")).alias("value")
                      ).select(F.lit("").alias("name"), "value")


def feed_sex_split_live(spark: SparkSession, folder: str) -> DataFrame:
    """Sex split feed with each event bucketed by its user's sex at arrival."""
    sexed = events_with_sex_at_arrival(spark, folder).filter(F.col("sex").isNotNull())
    return sex_feed(sexed.groupBy("sex").agg(F.count(F.lit(1)).alias("events")))


def approx_hot_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate hot-search ranking from a bounded frequent-items sketch."""
    searches = Shop(spark, folder).distinct_events("keyword", of=E.search_events).select("keyword")
    return R.approx_top_k(searches, "keyword", R.TOP_KEYWORDS, "searches")


def approx_city_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate busiest-city ranking from a bounded frequent-items sketch, fed with the events of each address."""
    shop = Shop(spark, folder)
    counted = _address_partials(shop).withColumnRenamed("key", "ip").join(shop.geo_table.select("ip", "city"), "ip")
    return R.top_k(R.weighted_sketch(counted, "city", "events"), "events", "city", R.TOP_CITIES)


# ---------------------------------------------------------------------------
# Rolled files and fan-in


def backfill_dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The four totals rebuilt from rolled-file lines; every row counts, duplicates too."""
    shop = Shop(spark, folder)
    return M.totals_table(M.key_partials(shop.file_events), shop.lookups)


def merged_source_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The four totals over topic records and rolled files fanned into one source."""
    shop = Shop(spark, folder)
    events = E.parse_lines(merged_lines(shop), keep=["source", "origin"])
    return M.totals_table(M.key_partials(events), shop.lookups)
