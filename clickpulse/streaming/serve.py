"""Answer dashboard requests from the totals that a dashboard stream stores, while it runs on.

    python -m clickpulse.streaming.serve <store> [<feed>]

prints one JSON array for the feed, or a line ``<feed><TAB><array>`` for each of the five. ``<store>`` is
the stream's output folder. Set ``spark.clickpulse.state`` as for the stream.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.plans.export import FEED_FIELDS, feed_documents
from clickpulse.session import build_session
from clickpulse.streaming.dashboard import DashboardStream


def answer_request(spark: SparkSession, store: str, feed: str | None = None, state: str = "totals") -> DataFrame:
    """The feeds as (feed, json) rows: one by name, or all five, of the newest committed batch.

    The totals are read once, so all feeds of an answer belong to the same batch, whatever the stream
    commits meanwhile. Before the first batch the lists are empty and the sums 0.
    """
    if feed is not None and feed not in FEED_FIELDS:
        raise ValueError(f"no feed {feed!r}; there are {', '.join(FEED_FIELDS)}")
    documents = feed_documents(DashboardStream(spark, "", store, state=state).current_totals().checkpoint())
    return documents if feed is None else documents.filter(F.col("feed") == feed)


def main(argv: list[str] | None = None) -> None:
    args = sys.argv[1:] if argv is None else argv
    if not 1 <= len(args) <= 2:
        print(__doc__, file=sys.stderr)
        raise SystemExit(2)
    spark = build_session("clickpulse-serve")
    answer = answer_request(spark, *args, state=spark.conf.get("spark.clickpulse.state", "totals"))
    for row in answer.collect():
        print(row["json"] if len(args) == 2 else f"{row['feed']}\t{row['json']}")


if __name__ == "__main__":
    main()
