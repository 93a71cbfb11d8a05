"""IPv4 parsing, the range dimension, overlap pairs and the range lookup.

All ranges, labels and addresses here are made up for the tests.
"""

from __future__ import annotations

import ipaddress

import pytest
from pyspark.sql import functions as F

from edgelens.functions.ipv4 import ipv4_to_number, number_to_ipv4
from edgelens.operators.iprange import (
    build_geo_index,
    geolocate,
    ip_range_dimension,
    ip_range_overlaps,
    parse_ip_ranges,
    search_ip_ranges,
)
from edgelens.schemas import IP_RANGE

RANGES = [
    ("1.0.0.0", "1.0.0.255", "甲省", "联A"),
    ("1.0.1.0", "1.0.3.255", "乙省", "联B"),
    # gap 1.0.4.0 - 1.0.9.255
    ("1.0.10.0", "1.3.0.255", "丙省", "联C"),  # spans several /16 prefixes
    ("200.1.1.1", "200.1.1.1", "丁省", " CZ88.NET"),  # above 127.255.255.255, placeholder carrier
    ("200.1.1.1", "200.1.1.1", "丁省", " CZ88.NET"),  # repeated row
    ("9.9.9.9", "1.1.1.1", "反", "x"),  # start after end: dropped
    ("300.1.1.1", "300.1.1.9", "坏", "x"),  # unparsable: dropped
    # overlapping pair: the wide range starts first, the narrow one inside it
    ("50.0.0.0", "50.0.0.100", "宽", "W"),
    ("50.0.0.10", "50.0.0.20", "窄", "N"),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(RANGES, IP_RANGE)


def _num(ip: str) -> int:
    return int(ipaddress.IPv4Address(ip))


@pytest.mark.parametrize(
    "text, number",
    [
        ("0.0.0.0", 0),
        ("255.255.255.255", 4294967295),
        ("128.0.0.1", 2147483649),
        ("10.0.0.01", 167772161),
        ("300.1.1.1", None),
        ("1.2.3", None),
        ("1.2.3.4.5", None),
        ("::1", None),
        ("a.b.c.d", None),
        ("", None),
        (None, None),
    ],
)
def test_ipv4_to_number(spark, text, number):
    df = spark.createDataFrame([(text,)], "ip string")
    got = df.select(ipv4_to_number(F.col("ip")).alias("n")).collect()[0].n
    assert got == number
    if number is not None:
        back = df.select(number_to_ipv4(ipv4_to_number(F.col("ip"))).alias("d")).collect()[0].d
        assert back == str(ipaddress.IPv4Address(number))


def test_dimension_drops_bad_rows_blanks_placeholder_and_flags_overlaps(spark, raw):
    dim = {(r.ip_start, r.ip_end, r.location, r.carrier): r.overlaps for r in ip_range_dimension(raw).collect()}
    assert len(dim) == 6
    assert dim[(_num("200.1.1.1"), _num("200.1.1.1"), "丁省", "")] is False
    assert dim[(_num("50.0.0.0"), _num("50.0.0.100"), "宽", "W")] is True
    assert dim[(_num("50.0.0.10"), _num("50.0.0.20"), "窄", "N")] is True
    assert sum(dim.values()) == 2


def test_overlaps_match_brute_force(spark):
    # A denser made-up table: nested, touching and identical-interval rows.
    rows = [
        ("10.0.0.0", "10.0.255.255", "a", "1"),
        ("10.0.0.0", "10.0.255.255", "b", "1"),
        ("10.0.1.0", "10.2.0.0", "c", "1"),
        ("10.2.0.0", "10.2.0.0", "d", "1"),
        ("10.2.0.1", "10.3.0.0", "e", "1"),
        ("11.0.0.0", "11.0.0.5", "f", "1"),
        ("12.0.0.0", "13.0.0.0", "g", "1"),
        ("12.200.0.0", "12.200.0.9", "h", "1"),
    ]
    dim = ip_range_dimension(spark.createDataFrame(rows, IP_RANGE))
    got = {tuple(r) for r in ip_range_overlaps(dim).collect()}
    parsed = sorted((_num(a), _num(b), loc, car) for a, b, loc, car in rows)
    want = set()
    for i, x in enumerate(parsed):
        for y in parsed[i + 1 :]:
            if max(x[0], y[0]) <= min(x[1], y[1]):
                want.add(x + y)
    assert got == want
    flagged = {(r.ip_start, r.ip_end, r.location, r.carrier) for r in dim.where("overlaps").collect()}
    assert flagged == {p[:4] for p in want} | {p[4:] for p in want}


@pytest.mark.parametrize(
    "ip, location",
    [
        ("1.0.0.0", "甲省"),  # very first start
        ("1.0.0.255", "甲省"),  # inclusive end
        ("1.0.1.0", "乙省"),
        ("1.0.3.255", "乙省"),
        ("1.0.4.0", "未知国家"),  # gap
        ("1.0.9.255", "未知国家"),
        ("1.0.10.0", "丙省"),
        ("1.2.77.1", "丙省"),  # middle prefix of a multi-prefix range
        ("1.3.0.255", "丙省"),
        ("1.3.1.0", "未知国家"),
        ("200.1.1.1", "丁省"),
        ("200.1.1.2", "未知国家"),
        ("50.0.0.5", "宽"),
        ("50.0.0.15", "窄"),
        # greatest start at or below is the narrow range, which has ended:
        # the lookup rule leaves the address unlocated although the wide one covers it
        ("50.0.0.50", "未知国家"),
        ("300.1.1.1", "未知国家"),
        ("::1", "未知国家"),
        ("0.0.0.1", "未知国家"),
    ],
)
def test_lookup_rule(spark, raw, ip, location):
    index = build_geo_index(parse_ip_ranges(raw))
    df = spark.createDataFrame([(ip,)], "client_ip string")
    rows = geolocate(df, index).collect()
    assert len(rows) == 1
    assert rows[0].location == location
    if location == "未知国家":
        assert rows[0].carrier == "未知地区"


def test_lookup_plans_as_hash_join_not_nested_loop(spark, raw):
    index = build_geo_index(parse_ip_ranges(raw))
    df = spark.createDataFrame([("1.0.0.1",), ("50.0.0.15",)], "client_ip string")
    plan = geolocate(df, index)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "HashJoin" in plan


def test_salted_shuffle_lookup_matches_broadcast(spark, raw):
    from dataclasses import replace

    index = build_geo_index(parse_ip_ranges(raw))
    ips = [(f"1.{i % 5}.{i % 256}.{i % 7}",) for i in range(300)] + [("50.0.0.15",), ("200.1.1.1",), ("junk",)]
    df = spark.createDataFrame(ips, "client_ip string")
    broadcast = sorted((r.client_ip, r.location) for r in geolocate(df, index).collect())
    salted = geolocate(df, replace(index, broadcastable=False), salt_buckets=4)
    assert "BroadcastNestedLoopJoin" not in salted._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.client_ip, r.location) for r in salted.collect()) == broadcast


def test_lookup_keeps_every_row(spark, raw):
    index = build_geo_index(parse_ip_ranges(raw))
    ips = [(f"1.{i % 5}.{i % 256}.{i % 7}",) for i in range(500)] + [("junk",), (None,)]
    df = spark.createDataFrame(ips, "client_ip string")
    assert geolocate(df, index).count() == len(ips)


def test_empty_range_table_fails_at_start(spark):
    empty = spark.createDataFrame([], IP_RANGE)
    with pytest.raises(ValueError):
        build_geo_index(parse_ip_ranges(empty))


def test_search(spark, raw):
    got = {tuple(r) for r in search_ip_ranges(parse_ip_ranges(raw), "丁").collect()}
    assert got == {("200.1.1.1", "200.1.1.1", "丁省", "")}
    with pytest.raises(ValueError):
        search_ip_ranges(parse_ip_ranges(raw), "")
