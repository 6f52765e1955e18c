"""clickpulse: a Spark-native clickstream analytics engine for a shop's access log.

Access-log lines arrive from Kafka topics or rolled log files. Each line is parsed
once, enriched from three lookup stores (goods prices, user profiles and IP
geolocation) and folded into four all-time running totals that feed five dashboard
feeds: the busiest cities, a city map, the total transaction amount, events by sex
and the most searched keywords.

Every operator is a plain ``DataFrame -> DataFrame`` function, so batch backfills
and Structured Streaming jobs share parsing, joins and aggregates.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
