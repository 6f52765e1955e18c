"""The four running totals: events per city, amount paid, events per sex, searches per keyword.

Plan shape. Each accepted event fans out into one row per lookup key it needs:
its address, its user, its goods id (payments) and its keyword (searches).
One aggregate keyed by (kind, key) folds those rows, so the shuffle carries one
row per distinct key rather than one per event, and map-side partial
aggregation absorbs hot keys (a gateway address or a popular keyword) before the
exchange. Only then are the per-key partials resolved through the lookup
tables, whose size is bounded by the number of keys, not by the traffic.

Position rule: a city's map position is that of its event with the greatest
(ts, lng, lat), a null time ranking lowest, among events whose geo row is
valid. An address has one geo row, so per address only the latest time matters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import loglines as L
from clickpulse.functions.buckets import FEMALE, MALE
from clickpulse.sources.topics import RECORD_KEY

# Fan-out kinds: raw lookup keys, and metrics already resolved at arrival time.
BY_IP, BY_USER, BY_GOODS, BY_KEYWORD = "ip", "user", "goods", "keyword"
RESOLVED_AMOUNT, RESOLVED_SEX = "amount", "sex"

# Metric names of the totals table.
CITY, AMOUNT, SEX, KEYWORD = "city", "amount", "sex", "keyword"

TOTALS_SCHEMA = "metric STRING, key STRING, value BIGINT, lng DOUBLE, lat DOUBLE"


@dataclass
class Lookups:
    """The three lookup tables, one row per key each."""

    geo_table: DataFrame
    price_table: DataFrame
    user_table: DataFrame


def contribution(kind: str, key: Column, delta: Column, ts: Column | None = None) -> Column:
    """One (kind, key, delta, ts) row of the fan-out, as a struct."""
    return F.struct(F.lit(kind).alias("kind"), key.alias("key"),
                    delta.cast("bigint").alias("delta"),
                    (ts if ts is not None else F.lit(None).cast("timestamp")).alias("ts"))


def event_contributions(accepted: Column | None = None, pay_prefix: str = L.PAY_PREFIX,
                        search_prefix: str = L.SEARCH_PREFIX) -> list[Column]:
    """The lookup-key contributions of an event row (null where they do not apply).

    Every event feeds 'ip' and 'user'; payments also feed 'goods', searches 'keyword'.
    With ``accepted``, rows where it is false contribute nothing.
    """
    url = F.col("url")
    one = F.lit(1)
    ok = accepted if accepted is not None else F.lit(True)
    return [
        F.when(ok, contribution(BY_IP, F.col("ip"), one, F.col("ts"))),
        F.when(ok, contribution(BY_USER, F.col("user_id"), one)),
        F.when(ok & L.is_payment(url, pay_prefix),
               contribution(BY_GOODS, L.goods_id_of(url), one)),
        F.when(ok & L.is_search(url, search_prefix),
               contribution(BY_KEYWORD, L.keyword_of(url), one))]


def explode_contributions(rows: DataFrame, parts: list[Column],
                          group_by: list[str] | None = None) -> DataFrame:
    """One row per non-null contribution: (group_by..., kind, key, delta, ts)."""
    keep = group_by or []
    return rows.select(*keep, F.inline(F.filter(F.array(*parts), lambda p: p.isNotNull())))


def fan_out_keys(events: DataFrame, group_by: list[str] | None = None,
                 pay_prefix: str = L.PAY_PREFIX, search_prefix: str = L.SEARCH_PREFIX
                 ) -> DataFrame:
    """One row per (event, lookup key): (group_by..., kind, key, delta, ts)."""
    return explode_contributions(
        events, event_contributions(None, pay_prefix, search_prefix), group_by)


def fold_keys(contributions: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Per (group_by..., kind, key): summed delta as ``events`` and the latest time."""
    keep = group_by or []
    return contributions.groupBy(*keep, "kind", "key").agg(
        F.sum("delta").alias("events"), F.max("ts").alias("last_ts"))


def key_partials(events: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Fan out and fold in one step: the per-key partials of a set of events."""
    return fold_keys(fan_out_keys(events, group_by), group_by)


def count_keys(events: DataFrame, kind: str, column: str) -> DataFrame:
    """The partials of one kind alone, keyed by ``column``; ``last_ts`` where events have a time."""
    last = F.max("ts") if "ts" in events.columns else F.lit(None).cast("timestamp")
    return events.groupBy(F.lit(kind).alias("kind"), F.col(column).alias("key")).agg(
        F.count(F.lit(1)).alias("events"), last.alias("last_ts"))


def _position(valid: Column, last_ts: Column, lng: Column, lat: Column) -> Column:
    """An ordering key for positions: greatest (ts, lng, lat) wins, null time lowest."""
    return F.when(valid, F.struct(last_ts.isNotNull().alias("has_ts"), last_ts.alias("ts"),
                                  lng.alias("lng"), lat.alias("lat")))


def city_totals(partials: DataFrame, geo_table: DataFrame, group_by: list[str] | None = None
                ) -> DataFrame:
    """Per city: event count and last valid position (null when it never had one)."""
    keep = group_by or []
    by_ip = partials.filter(F.col("kind") == BY_IP).select(
        *keep, F.col("key").alias("ip"), "events", "last_ts")
    located = by_ip.join(geo_table, "ip").filter(F.col("city").isNotNull())
    folded = located.groupBy(*keep, "city").agg(
        F.sum("events").alias("events"),
        F.max(_position(F.col("valid"), F.col("last_ts"), F.col("lng"), F.col("lat")))
        .alias("_pos"))
    return folded.select(*keep, "city", "events",
                         F.col("_pos.lng").alias("lng"), F.col("_pos.lat").alias("lat"),
                         F.col("_pos.ts").alias("ts"))


def amount_totals(partials: DataFrame, price_table: DataFrame,
                  group_by: list[str] | None = None) -> DataFrame:
    """Amount paid and payments priced; one row (zeros when none) without ``group_by``."""
    keep = group_by or []
    by_goods = partials.filter(F.col("kind") == BY_GOODS).select(
        *keep, F.col("key").alias("goods_id"), "events")
    priced = by_goods.join(price_table, "goods_id").filter(F.col("price").isNotNull())
    folded = priced.groupBy(*keep).agg(
        F.sum(F.col("events") * F.col("price")).alias("amount"),
        F.sum("events").alias("payments"))
    return folded.select(*keep,
                         F.coalesce("amount", F.lit(0).cast("bigint")).alias("amount"),
                         F.coalesce("payments", F.lit(0).cast("bigint")).alias("payments"))


def sex_totals(partials: DataFrame, user_table: DataFrame,
               group_by: list[str] | None = None) -> DataFrame:
    """Events per sex bucket through the user table; unknown users count in neither."""
    keep = group_by or []
    by_user = partials.filter(F.col("kind") == BY_USER).select(
        *keep, F.col("key").alias("user_id"), "events")
    known = by_user.join(user_table, "user_id").filter(F.col("sex").isNotNull())
    return known.groupBy(*keep, "sex").agg(F.sum("events").alias("events"))




def both_sexes(counts: DataFrame) -> DataFrame:
    """Exactly the two buckets, male then female order aside, zero when unseen."""
    buckets = counts.sparkSession.range(1).select(
        F.explode(F.array(F.lit(MALE), F.lit(FEMALE))).alias("sex"))
    return buckets.join(counts, "sex", "left").select(
        "sex", F.coalesce("events", F.lit(0).cast("bigint")).alias("events"))


def lookup_index(lookups: Lookups) -> DataFrame:
    """All three lookups as one table keyed by (kind, key).

    Each row says which metric a key feeds, under which metric key, with which
    weight (1 per event, or the unit price) and, for addresses, which position.
    Resolving every kind of partial through one join keeps the totals a single
    plan: the partials are computed once and joined once.
    """
    none = F.lit(None).cast("double")
    geo = lookups.geo_table.filter(F.col("city").isNotNull()).select(
        F.lit(BY_IP).alias("kind"), F.col("ip").alias("key"), F.lit(CITY).alias("metric"),
        F.col("city").alias("metric_key"), F.lit(1).cast("bigint").alias("weight"),
        "lng", "lat", F.col("valid"))
    prices = lookups.price_table.filter(F.col("price").isNotNull()).select(
        F.lit(BY_GOODS).alias("kind"), F.col("goods_id").alias("key"),
        F.lit(AMOUNT).alias("metric"), F.lit("").alias("metric_key"),
        F.col("price").cast("bigint").alias("weight"), none.alias("lng"), none.alias("lat"),
        F.lit(False).alias("valid"))
    users = lookups.user_table.filter(F.col("sex").isNotNull()).select(
        F.lit(BY_USER).alias("kind"), F.col("user_id").alias("key"),
        F.lit(SEX).alias("metric"), F.col("sex").alias("metric_key"),
        F.lit(1).cast("bigint").alias("weight"), none.alias("lng"), none.alias("lat"),
        F.lit(False).alias("valid"))
    return geo.unionByName(prices).unionByName(users)


#: Kinds that are metric keys already and need no lookup.
_SELF_RESOLVED = {BY_KEYWORD: KEYWORD, RESOLVED_AMOUNT: AMOUNT, RESOLVED_SEX: SEX}


def resolve_partials(partials: DataFrame, index: DataFrame,
                     group_by: list[str] | None = None) -> DataFrame:
    """Per-key partials turned into metric contributions (group_by..., metric, key, value, _pos).

    Partials whose key has no lookup row are dropped here: they are the misses.
    """
    keep = group_by or []
    joined = partials.join(index, ["kind", "key"], "left")
    own = F.lit(None).cast("string")
    for kind, metric in _SELF_RESOLVED.items():
        own = F.when(F.col("kind") == kind, F.lit(metric)).otherwise(own)
    metric = F.coalesce(F.col("metric"), own)
    metric_key = F.coalesce(F.col("metric_key"), F.when(own.isNotNull(), F.col("key")))
    weight = F.coalesce(F.col("weight"), F.lit(1).cast("bigint"))
    pos = _position(F.coalesce(F.col("valid"), F.lit(False)), F.col("last_ts"),
                    F.col("lng"), F.col("lat"))
    return joined.select(*keep, metric.alias("metric"), metric_key.alias("key"),
                         (F.col("events") * weight).alias("value"), pos.alias("_pos")
                         ).filter(F.col("metric").isNotNull())


def fold_contributions(resolved: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Sum resolved contributions per (group_by..., metric, key), keeping the last position."""
    keep = group_by or []
    folded = resolved.groupBy(*keep, "metric", "key").agg(
        F.sum("value").alias("value"), F.max("_pos").alias("_pos"))
    return folded.select(*keep, "metric", "key", "value",
                         F.col("_pos.lng").alias("lng"), F.col("_pos.lat").alias("lat"))


def always_present(spark) -> DataFrame:
    """Zero contributions that make 'amount' and both 'sex' rows exist on any input."""
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(k).alias("key"))
                     for m, k in ((AMOUNT, ""), (SEX, MALE), (SEX, FEMALE))])
    return spark.range(1).select(F.inline(rows)).select(
        "metric", "key", F.lit(0).cast("bigint").alias("value"),
        F.lit(None).cast("struct<has_ts:boolean,ts:timestamp,lng:double,lat:double>")
        .alias("_pos"))


def totals_table(partials: DataFrame, lookups: Lookups | None, index: DataFrame | None = None
                 ) -> DataFrame:
    """The four totals as (metric, key, value, lng, lat) rows from per-key partials.

    ``index`` may pass a lookup index already built from ``lookups``.
    """
    resolved = resolve_partials(partials, index if index is not None else lookup_index(lookups))
    return fold_contributions(resolved.unionByName(always_present(partials.sparkSession)))




def all_metrics(events: DataFrame, lookups: Lookups) -> DataFrame:
    """All four running totals of a set of accepted events, in one consistent table."""
    return totals_table(key_partials(events), lookups)


#: Metric fed by each looked-up kind of key.
LOOKED_UP = {BY_IP: CITY, BY_GOODS: AMOUNT, BY_USER: SEX}


def misses_of_partials(partials: DataFrame, lookups: Lookups | None,
                       index: DataFrame | None = None) -> DataFrame:
    """Looked-up keys with events but no usable lookup row, per metric."""
    wanted = partials.filter(F.col("kind").isin(*LOOKED_UP))
    found = (index if index is not None else lookup_index(lookups)).select("kind", "key")
    missing = wanted.join(found, ["kind", "key"], "left_anti")
    metric = F.lit(None).cast("string")
    for kind, name in LOOKED_UP.items():
        metric = F.when(F.col("kind") == kind, F.lit(name)).otherwise(metric)
    return missing.select(metric.alias("metric"), F.col("key").alias("lookup_key"), "events")


def lookup_misses(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Lookup keys that left events uncounted: addresses, goods ids and user ids."""
    return misses_of_partials(key_partials(events), lookups)


def metric_fan_out(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Per accepted event, one contribution row for each metric it feeds.

    Events fan out into their lookup keys first and resolve through the lookup
    index in one join, so the events meet the lookups once whatever their size.
    """
    keys = explode_contributions(events.withColumn("_ts", F.col("ts")), event_contributions(),
                                 RECORD_KEY + ["_ts"])
    per_event = keys.select(*RECORD_KEY, "_ts", "kind", "key", F.col("delta").alias("events"),
                            F.col("ts").alias("last_ts"))
    resolved = resolve_partials(per_event, lookup_index(lookups), RECORD_KEY + ["_ts"])
    return resolved.select(*RECORD_KEY, "metric", "key", F.col("value").alias("delta"),
                           F.col("_ts").alias("ts"), F.col("_pos.lng").alias("lng"),
                           F.col("_pos.lat").alias("lat"))
