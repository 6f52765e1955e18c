"""Exports: the five dashboard feeds as JSON documents, and table writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import metrics as M
from clickpulse.operators import ranking as R
from clickpulse.plans import dashboard as D

#: Feed names as the dashboard requests them, with each record's fields in order.
FEED_FIELDS = {
    "citysort": ["value", "content"],
    "cityloca": ["lat", "lng", "value", "type"],
    "transactionamount": ["name", "value"],
    "sexratio": ["x", "y"],
    "searchhot": ["x", "y"],
}


def feed_document(feed: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """One row (feed, json): the feed's records as a JSON array in rank order.

    A feed without a rank column has one row. An empty feed gives '[]'.
    """
    ranked = feed if "rank" in feed.columns else feed.withColumn("rank", F.lit(1))
    records = F.array_sort(F.collect_list(F.struct("rank", *fields)))
    body = F.transform(records, lambda r: F.struct(*[r[f].alias(f) for f in fields]))
    return ranked.agg(F.to_json(body).alias("json")).select(F.lit(name).alias("feed"), "json")


def feeds_from_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """The five feeds, ranked, from a totals table (metric, key, value, lng, lat)."""
    def rows(metric: str) -> DataFrame:
        return totals.filter(F.col("metric") == metric)

    cities = rows(M.CITY).select(F.col("key").alias("city"), F.col("value").alias("events"),
                                 "lng", "lat")
    top = R.top_k(cities.select("city", "events"), "events", "city", R.TOP_CITIES)
    keywords = rows(M.KEYWORD).select(F.col("key").alias("keyword"),
                                      F.col("value").alias("searches"))
    hot = R.top_k(keywords, "searches", "keyword", R.TOP_KEYWORDS)
    sexes = rows(M.SEX).select(F.col("key").alias("sex"), F.col("value").alias("events"))
    amount = rows(M.AMOUNT).agg(F.coalesce(F.sum("value"), F.lit(0).cast("bigint"))
                                .alias("value"))
    return {
        "citysort": top.select("rank", F.col("events").cast("string").alias("value"),
                               F.col("city").alias("content")),
        "cityloca": D.map_markers(cities),
        "transactionamount": amount.select(F.lit("").alias("name"), "value"),
        "sexratio": D.sex_feed(sexes),
        "searchhot": hot.select("rank", F.col("keyword").alias("x"),
                                F.col("searches").cast("string").alias("y")),
    }


def feed_documents(totals: DataFrame) -> DataFrame:
    """(feed, json) rows for the five feeds of a totals table."""
    feeds = feeds_from_totals(totals)
    docs = [feed_document(feeds[name], name, fields) for name, fields in FEED_FIELDS.items()]
    out = docs[0]
    for doc in docs[1:]:
        out = out.unionByName(doc)
    return out


def publish_feed_json(spark: SparkSession, folder: str) -> DataFrame:
    """The five feeds as (feed, json) rows, all read from one computation of the totals.

    The totals are checkpointed (a small table: one row per counter) so the
    five feeds read them instead of recomputing the events five times.
    """
    totals = D.all_metrics(spark, folder).checkpoint(eager=True)
    return feed_documents(totals)


def write_feed_documents(documents: DataFrame, folder: str) -> None:
    """One JSON document per feed, under ``folder/feed=<name>/``."""
    documents.write.mode("overwrite").partitionBy("feed").text(folder)


def write_table(df: DataFrame, path: str) -> None:
    """Write a lookup table, quarantine or report as Parquet, replacing what was there."""
    df.write.mode("overwrite").parquet(path)
