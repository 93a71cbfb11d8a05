"""Range lookup and label matching against brute-force versions.

Ranges, labels, vocabularies and addresses are generated for the test.
"""

from __future__ import annotations

import ipaddress

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edgelens.operators.iprange import build_geo_index, geolocate, parse_ip_ranges
from edgelens.operators.labels import label_matches
from edgelens.schemas import IP_RANGE, VOCABULARY

# Addresses cluster in a few /16 prefixes so that ranges overlap, touch,
# nest and span prefix boundaries often.
BASES = [0x0A000000, 0x0A00FF00, 0x0A010000, 0xC0A80000, 0xFFFFFF00]
ADDR = st.tuples(st.sampled_from(BASES), st.integers(0, 0x2FF)).map(lambda t: min(t[0] + t[1], 0xFFFFFFFF))
LABELS = st.sampled_from(["甲", "乙", "丙", "丁"])


@st.composite
def range_rows(draw):
    a, b = draw(ADDR), draw(ADDR)
    return (min(a, b), max(a, b), draw(LABELS), draw(st.sampled_from(["x", "y"])))


def lookup(ranges, ip):
    """Greatest start at or below, then greatest end, smallest labels; check the end."""
    below = [r for r in set(ranges) if r[0] <= ip]
    if not below:
        return ("未知国家", "未知地区")
    top = max(r[0] for r in below)
    best = sorted((r for r in below if r[0] == top), key=lambda r: (-r[1], r[2], r[3]))[0]
    return (best[2], best[3]) if ip <= best[1] else ("未知国家", "未知地区")


def dotted(n: int) -> str:
    return str(ipaddress.IPv4Address(n))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(range_rows(), min_size=1, max_size=25), st.lists(ADDR, min_size=1, max_size=60))
def test_range_lookup_matches_brute_force(spark, ranges, ips):
    raw = spark.createDataFrame([(dotted(a), dotted(b), loc, car) for a, b, loc, car in ranges], IP_RANGE)
    index = build_geo_index(parse_ip_ranges(raw))
    facts = spark.createDataFrame([(i, dotted(ip)) for i, ip in enumerate(ips)], "i int, client_ip string")
    got = sorted((r.i, r.location, r.carrier) for r in geolocate(facts, index).collect())
    assert got == [(i, *lookup(ranges, ip)) for i, ip in enumerate(ips)]


NAMES = st.text(alphabet="青岚云泽星联通AB", min_size=1, max_size=3)
CODES = st.text(alphabet="QLYZXAB-", min_size=1, max_size=3)


def choose(text, vocab):
    """Exact name, else longest contained name, else contained code; ties by name."""
    by_name = [(n, c) for n, c in vocab if n in text]
    pool = by_name or [(n, c) for n, c in vocab if c in text]
    if not pool:
        return ("未知", "UNKNOW")
    return sorted(pool, key=lambda e: (-len(e[0]), e[0].encode("utf-8")))[0]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.dictionaries(NAMES, CODES, min_size=1, max_size=8),
    st.lists(st.text(alphabet="青岚云泽星联通AB QLYZX-", max_size=8), min_size=1, max_size=30, unique=True),
)
def test_label_rule_matches_brute_force(spark, vocab_map, texts):
    vocab = sorted(vocab_map.items())
    got = {
        r.t: (r.name, r.code)
        for r in label_matches(
            spark.createDataFrame([(t,) for t in texts], "t string"), "t", spark.createDataFrame(vocab, VOCABULARY)
        ).collect()
    }
    assert got == {t: choose(t, vocab) for t in texts}
