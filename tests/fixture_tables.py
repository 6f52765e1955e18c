"""Builders for small stored tables that tests write and then read like real data."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from clickpulse.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, 9, 0, 0, tzinfo=dt.timezone.utc)


def geo_body(city: str, x: str | None, y: str | None) -> str:
    point = {} if x is None else {"x": x, "y": y}
    return json.dumps({"address": "CN", "content": {
        "address": city, "address_detail": {"city": city, "city_code": 1, "district": "",
                                            "province": "P", "street": "", "street_number": ""},
        "point": point}, "status": 0}, ensure_ascii=False)


def write_tables(spark: SparkSession, folder: str, *, lines: list[str | bytes | None],
                 prices: dict[str, str], users: dict[str, str | None],
                 geo: dict[str, tuple[str, str | None, str | None]],
                 file_lines: list[str] | None = None, arrival_step_s: int = 1) -> None:
    """Write the six stored tables for the given log lines and store contents."""
    rows = []
    for i, line in enumerate(lines):
        value = line.encode() if isinstance(line, str) else line
        rows.append((i, 0, "shop-access", None, value, T0 + dt.timedelta(seconds=i * arrival_step_s)))
    written = T0 - dt.timedelta(days=1)
    tables = {
        "log_messages": rows,
        "goods_prices": [(i, g, p, written) for i, (g, p) in enumerate(prices.items())],
        "user_profiles": [(i, u, s, written) for i, (u, s) in enumerate(users.items())],
        "geo_responses": [(i, ip, written, 200, geo_body(*answer)) for i, (ip, answer)
                          in enumerate(geo.items())],
        "log_file_lines": [("/logs/web-1/access.log", n + 1, "web-1", text)
                           for n, text in enumerate(file_lines or [])],
        "ip_ranges": [],
    }
    for name, data in tables.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
