"""The IPv4 range join and overlap report against brute force on made-up ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.ipv4 import ipv4_number, ipv4_text
from clickpulse.operators import enrich as J
from clickpulse.operators.lookups import invalid_ip_ranges, load_ip_ranges
from clickpulse.sources.tables import IP_RANGES


def dotted(n: int) -> str:
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


def made_up_ranges(seed: int = 7, count: int = 300):
    """Random ranges, some wide (crossing many blocks), many overlapping; plus bad rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(count):
        start = rnd.randrange(0, 1 << 24) + (10 << 24)
        width = rnd.choice([0, 1, 255, 256, 4095, 4096, 70000, rnd.randrange(1, 20000)])
        rows.append((1000 + i, dotted(start), dotted(min(start + width, (1 << 32) - 1)),
                     i, f"city{i % 37}" if i % 11 else None, "p", 100.0 + i % 5, 30.0))
    rows += [(5000, "10.0.0.300", "10.0.1.0", 1, "bad", "p", 1.0, 1.0),
             (5001, "10.0.2.0", "10.0.1.0", 1, "reversed", "p", 1.0, 1.0),
             (5002, "010.0.0.1", "10.0.0.9", 1, "zeros", "p", 1.0, 1.0),
             (5003, "10.0.0.1 ", "10.0.0.9", 1, "space", "p", 1.0, 1.0)]
    return rows


WIDE = [(1, "0.0.0.0", "255.255.255.255", 1, "all", "p", 1.0, 1.0),
        (2, "0.0.0.1", "255.255.255.254", 2, "nearly all", "p", 1.0, 1.0),
        (3, "8.0.0.0", "15.255.255.255", 3, "whole blocks", "p", 1.0, 1.0),
        (4, "255.255.255.255", "255.255.255.255", 4, "last", "p", 1.0, 1.0)]


def test_wide_ranges_take_few_pieces(spark):
    """Pieces cover their range exactly, however wide it is."""
    ranges = load_ip_ranges(spark.createDataFrame(WIDE + made_up_ranges(), IP_RANGES))
    pieces: dict[int, list] = {}
    for r in J.range_pieces(ranges).collect():
        assert r["piece_from"] >> r["level"] == r["piece_to"] >> r["level"] == r["block"]
        pieces.setdefault(r["range_id"], []).append((r["piece_from"], r["piece_to"]))
    for r in ranges.collect():
        own = sorted(pieces[r["range_id"]])
        assert own[0][0] == r["ip_from_num"] and own[-1][1] == r["ip_to_num"]
        assert all(a[1] + 1 == b[0] for a, b in zip(own, own[1:]))
        assert len(own) <= 2 * len(J.RANGE_LEVELS)
    assert len(pieces[1]) == 1


def test_loader_refuses_bad_bounds(spark):
    ranges = spark.createDataFrame(made_up_ranges(), IP_RANGES)
    loaded = {r["range_id"] for r in load_ip_ranges(ranges).collect()}
    refused = {r["range_id"]: r["reason"] for r in invalid_ip_ranges(ranges).collect()}
    assert 5002 in loaded  # 1 to 3 digits each: '010' is readable
    assert refused == {5000: "bad_ip_from", 5001: "reversed", 5003: "bad_ip_from"}


@pytest.fixture(params=["broadcast", "shuffled"])
def broadcast_bytes(spark, request):
    """The broadcast limit of the range join; 0, with Spark's own limit off, shuffles both sides."""
    if request.param == "broadcast":
        yield J.BROADCAST_MAX_BYTES
        return
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield 0
    spark.conf.set(setting, before)


def test_range_join_matches_brute_force(spark, broadcast_bytes):
    ranges = load_ip_ranges(spark.createDataFrame(made_up_ranges() + WIDE[2:], IP_RANGES))
    rnd = random.Random(3)
    loaded = [(r["range_id"], r["ip_from_num"], r["ip_to_num"], r["city"])
              for r in ranges.collect()]
    probes = [dotted(rnd.choice([lo, hi, (lo + hi) // 2, hi + 1, lo - 1]))
              for _, lo, hi, _ in loaded] + ["10.0.0.256", "1.2.3", "abc", ""]
    events = spark.createDataFrame([(i, ip) for i, ip in enumerate(probes)], "id BIGINT, ip STRING")
    placed = J.place_addresses(events, "ip", ranges, max_broadcast_bytes=broadcast_bytes)
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == (broadcast_bytes > 0)
    got = {r["id"]: r["range_id"] for r in placed.collect()}
    assert len(got) == len(probes)
    for i, ip in enumerate(probes):
        parts = ip.split(".")
        number = None
        if len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts):
            number = sum(int(p) << s for p, s in zip(parts, (24, 16, 8, 0)))
        covering = [(hi - lo, rid) for rid, lo, hi, _ in loaded
                    if number is not None and lo <= number <= hi]
        assert got[i] == (min(covering)[1] if covering else None), ip


def test_overlaps_match_brute_force(spark):
    ranges = load_ip_ranges(spark.createDataFrame(made_up_ranges() + WIDE, IP_RANGES))
    loaded = [(r["range_id"], r["ip_from_num"], r["ip_to_num"], r["city"])
              for r in ranges.collect()]
    want = set()
    for a in loaded:
        for b in loaded:
            if a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2]:
                want.add((a[0], b[0], dotted(max(a[1], b[1])), dotted(min(a[2], b[2])), a[3], b[3]))
    got = {tuple(r) for r in J.ip_range_overlaps(ranges).collect()}
    assert got == want and len(want) > 10


def test_address_numbers_round_trip(spark):
    df = spark.createDataFrame([("0.0.0.0",), ("255.255.255.255",), ("10.001.2.3",)], "ip STRING")
    rows = df.select(ipv4_text(ipv4_number(F.col("ip"))).alias("t")).collect()
    assert [r["t"] for r in rows] == ["0.0.0.0", "255.255.255.255", "10.1.2.3"]
