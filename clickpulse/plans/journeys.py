"""Reports on what shoppers do over time: visits, sales by search, conversion, daily sales.

Users and goods are skewed, so every report first folds events to one row for each
user and second, or user and product, before a window or join brings a user's rows
together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpulse.functions import loglines as L
from clickpulse.operators import enrich as J
from clickpulse.plans.shop import Shop
from clickpulse.sources.topics import RECORD_KEY

#: URL prefixes of product views.
ITEM_PREFIX, STORE_PREFIX = "/item/", "/store/"
#: A visit ends when its user does nothing for longer than this.
SESSION_GAP_SECONDS = 1800


def sessions_of(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's visits: runs of events at most ``gap_seconds`` apart, with their counts by kind."""
    url, one = F.col("url"), F.lit(1).cast("bigint")
    kinds = {"searches": L.is_search(url), "items": url.startswith(ITEM_PREFIX),
             "stores": url.startswith(STORE_PREFIX), "payments": L.is_payment(url)}
    seconds = events.filter(F.col("ts").isNotNull()).groupBy("user_id", "ts").agg(
        F.count(one).alias("events"), *[F.count_if(test).alias(name) for name, test in kinds.items()])
    by_time = Window.partitionBy("user_id").orderBy("ts")
    pause = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(by_time))
    opened = seconds.withColumn("_opens", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = opened.withColumn("_session", F.sum("_opens").over(by_time))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        *[F.sum(name).alias(name) for name in ("events", *kinds)]).drop("_session")


def conversion_of(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Per product: users who viewed it, who paid for it, and who paid at or after a view."""
    views = events.filter(F.col("url").startswith(ITEM_PREFIX) | F.col("url").startswith(STORE_PREFIX)).select(
        F.regexp_replace(F.substring_index("url", "/", -1), r"\.html\z", "").alias("goods_id"), "user_id",
        F.lit(True).alias("viewed"), F.lit(False).alias("paid"), F.col("ts").alias("view_ts"), F.lit(None).cast("timestamp").alias("pay_ts"))
    paid = payments.select("goods_id", "user_id", F.lit(False), F.lit(True), F.lit(None).cast("timestamp"), "ts")
    pairs = views.union(paid).groupBy("goods_id", "user_id").agg(
        F.max("viewed").alias("viewed"), F.max("paid").alias("paid"),
        (F.max("pay_ts") >= F.min("view_ts")).alias("converted"))
    counts = pairs.groupBy("goods_id").agg(F.count_if("viewed").alias("viewers"), F.count_if("paid").alias("buyers"),
                                           F.count_if("converted").alias("converted"))
    return counts.withColumn("conversion", F.when(F.col("viewers") > 0, F.col("converted") / F.col("viewers")))


def keyword_sales_of(actions: DataFrame) -> DataFrame:
    """Per keyword: its searches, and the payments whose user searched for it last before paying.

    ``actions`` holds searches (with a ``keyword``) and payments (without one, ``paid``, and with a ``price``),
    each with ``user_id`` and ``ts``. Payments without an earlier search make one row with a null keyword.
    """
    folded = actions.groupBy("user_id", "ts", "paid", "keyword").agg(
        F.count(F.lit(1)).alias("actions"), F.coalesce(F.sum("price"), F.lit(0)).alias("amount"))
    # of searches in one second the greatest keyword counts as the last; those without a time lead to no payment
    so_far = (Window.partitionBy("user_id").orderBy(F.asc_nulls_first("ts"), "paid", "keyword")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asked = F.last(F.when(F.col("ts").isNotNull(), F.col("keyword")), ignorenulls=True).over(so_far)
    credited = folded.withColumn("keyword", F.when(F.col("paid"), asked).otherwise(F.col("keyword")))
    zero = F.lit(0).cast("bigint")
    return credited.groupBy("keyword").agg(
        F.coalesce(F.sum(F.when(~F.col("paid"), F.col("actions"))), zero).alias("searches"),
        F.coalesce(F.sum(F.when(F.col("paid"), F.col("actions"))), zero).alias("payments"), F.sum("amount").alias("amount"))


def city_sales_of(events: DataFrame, geo_table: DataFrame) -> DataFrame:
    """Per UTC day and city: events, distinct users, payments and the amount paid.

    ``events`` holds all events, payments (``paid``) with their ``price``.
    """
    placed = events.select("user_id", "ip", F.to_date("ts").alias("day"), "paid", "price").join(geo_table.select("ip", "city"), "ip", "left")
    return placed.groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("visitors"),
        F.count_if("paid").alias("payments"), F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("amount"))


def retention_of(events: DataFrame) -> DataFrame:
    """Per day on which users were first seen and number of days after it: how many of them were back that day."""
    days = events.filter(F.col("ts").isNotNull()).select("user_id", F.to_date("ts").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    active = days.withColumn("cohort_day", first).groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("active_users"))
    users = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_users", users).select(
        "cohort_day", "days_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def repeated_payments_of(payments: DataFrame) -> DataFrame:
    """Payments whose log line arrived as several records, and what all but the first of these add to the amount.

    ``payments`` holds ``user_id``, ``ip``, ``ts``, ``url``, ``goods_id``, ``price`` and the record's key and arrival. Lines
    without a time can't be told apart and are left out.
    """
    price = F.coalesce("price", F.lit(0)).cast("bigint")
    copies = payments.filter(F.col("ts").isNotNull()).groupBy("user_id", "ip", "ts", "url", "goods_id").agg(
        F.count(F.lit(1)).alias("copies"), (F.sum(price) - F.min_by(price, F.struct("kafka_ts", *RECORD_KEY))).alias("excess"))
    return copies.filter(F.col("copies") > 1)


# Jobs over a folder of stored tables


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits, with the searches, product views and payments made in them."""
    return sessions_of(Shop(spark, folder).events)


def goods_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, how many users viewed it, paid for it, and paid after viewing."""
    shop = Shop(spark, folder)
    return conversion_of(shop.events, shop.payments)


def _priced_events(shop: Shop, *columns: str, wanted: Column | None = None) -> DataFrame:
    """Accepted events with ``columns``, ``paid`` and, for payments, ``goods_id`` and the ``price`` at arrival; the log is read once."""
    paid = L.is_payment(F.col("url"))

    def marked(events: DataFrame) -> DataFrame:
        kept = events if wanted is None else events.filter(wanted | paid)
        # other events get a key that no product has and that spreads them over the tasks of the price join
        return kept.withColumns({"paid": paid, "keyword": F.when(L.is_search(F.col("url")), L.keyword_of(F.col("url"))),
                                 "goods_id": F.when(paid, L.goods_id_of(F.col("url"))).otherwise(F.concat(F.lit("\0"), "user_id"))})

    events = shop.distinct_events("kafka_ts", "paid", "goods_id", *columns, of=marked)
    priced = J.with_price_at_arrival(events, shop.tables.goods_prices)
    return priced.withColumns({c: F.when(F.col("paid"), F.col(c)) for c in ("goods_id", "price")})


def keyword_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The payments and amounts that each searched keyword led to, priced at arrival."""
    return keyword_sales_of(_priced_events(Shop(spark, folder), "user_id", "ts", "keyword", wanted=L.is_search(F.col("url"))))


def daily_city_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily report per city: events, visitors, payments and the amount paid."""
    shop = Shop(spark, folder)
    return city_sales_of(_priced_events(shop, "user_id", "ip", "ts"), shop.geo_table)


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the users first seen on a day come back on each later day."""
    return retention_of(Shop(spark, folder).distinct_events("user_id", "ts"))


def double_counted_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that the transaction amount counts more than once because their line was sent again."""
    events = _priced_events(Shop(spark, folder), "user_id", "ip", "ts", "url", wanted=F.lit(False))
    return repeated_payments_of(events)
