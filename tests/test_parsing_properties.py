"""Random access lines: Spark's parse against a plain-Python statement of the rules.

Every line here is generated and made up for the test.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgelens.operators.requests import structure_lines

TIME_TOKENS = st.one_of(
    st.integers(0, 9_999_999_999).map(lambda s: f"{s}.{s % 1000:03d}"),
    st.sampled_from(["1512270367", "1512270367.09", "-", "bad", "1.5.3", "12345678901.123", "1512270367.0901"]),
)
SIZES = st.one_of(st.integers(0, 5_000_000_000).map(str), st.sampled_from(["-", "12.5", "1e3", "99999999999999999999"]))
HOSTS = st.sampled_from(["a.example.com", "B.Example.net:8080", "c.example.org?x=1", "d.example.com"])
URLS = st.one_of(
    st.tuples(st.sampled_from(["http://", "https://", "http:///"]), HOSTS, st.sampled_from(["", "/", "/i.html", "//p/q?v=1"])).map(
        lambda t: "".join(t)
    ),
    st.sampled_from(["NONE://", "a.example.com:443", "-", "http://"]),
)
MIMES = st.sampled_from(["text/html", "TEXT/HTML", "text/html;charset=utf-8", "-", "image/png", None])
AGENTS = st.sampled_from(
    ["-", "", "Mozilla/5.0 (Windows NT 10.0; Win64; x64) Chrome/63.0 Safari/537.36", "curl/8.0", "a \" b", "  "]
)
GAPS = st.integers(1, 3).map(lambda n: " " * n)


@st.composite
def lines(draw):
    fields = [draw(TIME_TOKENS), str(draw(st.integers(0, 999))), "192.0.2." + str(draw(st.integers(0, 300))),
              "TCP_HIT/200", draw(SIZES), "GET", draw(URLS), "-", "NONE/-"]
    mime = draw(MIMES)
    text = ""
    for f in fields:
        text += f + draw(GAPS)
    if mime is None:
        return text.rstrip(" ") if draw(st.booleans()) else text
    return text + mime + draw(GAPS) + f'"-" "{draw(AGENTS)}" "-"'


def expected(message: str) -> tuple:
    """The parsing rules, stated directly in Python."""
    toks = [t for t in message.split(" ") if t != ""]

    def get(i):
        return toks[i] if i < len(toks) else None

    t0 = get(0)
    ms = int(t0.replace(".", "")) if t0 is not None and re.fullmatch(r"[0-9]{1,10}\.[0-9]{3}", t0) else None
    b = get(4)
    size = int(b) if b is not None and re.fullmatch(r"[0-9]+", b) and int(b) < 2**63 else None
    url = get(6)
    domain = None
    if url is not None:
        parts = [p for p in url.split("/") if p != ""]
        domain = parts[1] if len(parts) > 1 else None
    mime = get(9)
    pieces = [p for p in message.split('"') if p != " "]
    agent = pieces[2] if len(pieces) > 2 else None
    minute = None
    if ms is not None:
        local = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms, hours=8)
        minute = local.strftime("%Y%m%d%H%M")
    if ms is None:
        reason = "time"
    elif domain is None:
        reason = "domain"
    elif size is None:
        reason = "bytes"
    elif mime is None:
        reason = "mime"
    else:
        reason = None
    return (ms, get(2), size, url, domain, mime, agent, minute, minute[:8] if minute else None, reason)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines(), min_size=20, max_size=60))
def test_random_lines_follow_the_rules(spark, messages):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "i int, message string")
    got = (
        structure_lines(df)
        .select(
            "i",
            F.unix_millis("event_time").alias("ms"),
            "client_ip",
            "bytes",
            "url",
            "domain",
            "mime",
            "user_agent",
            "minute",
            "day",
            "reject_reason",
        )
        .orderBy("i")
        .collect()
    )
    assert [tuple(r)[1:] for r in got] == [expected(m) for m in messages]


AGENT_PARTS = st.sampled_from(
    ["Mozilla/5.0", "(", ")", "()", ";", ";;", " ", "  ", "MSIE 8.0", "Firefox/3.6", "Opera/9.80", "Safari/534.5",
     "Chrome/63.0", "Navigator/9.0", "Windows NT 6.1", "x64", "U", "星辰", "(Linux; Android 9)"]
)


def expected_labels(agent):
    """The user-agent rules, stated directly in Python."""
    if agent is None:
        return ("Other", "Other")
    u = agent.upper()
    op = u.find("(") + 1
    cp = u.find(")") + 1
    if cp <= op + 1:
        return ("Other", "Other")
    inner = u[op : cp - 2]
    parts = re.sub(";+$", "", inner).split(";")
    words = re.sub(" +$", "", u).split(" ")

    def part(i):
        return parts[i] if i < len(parts) else None

    def word(i):
        return words[i] if 0 <= i < len(words) else None

    if "MSIE" in u:
        b, o = part(1), part(2)
    elif "FIREFOX" in u and "NAVIGATOR" not in u:
        b, o = word(len(words) - 1), part(2)
    elif "OPERA" in u:
        b, o = word(0), part(0)
    elif "SAFARI" in u and "CHROME" not in u:
        b, o = word(len(words) - 1), part(2)
    elif "CHROME" in u:
        b, o = word(len(words) - 2), part(2)
    elif "NAVIGATOR" in u:
        b, o = word(len(words) - 1), part(2)
    else:
        return ("Other", "Other")
    if b is None or o is None:
        return ("Other", "Other")
    return (b.strip(" "), o.strip(" "))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.lists(AGENT_PARTS, max_size=8).map("".join)), min_size=30, max_size=80))
def test_random_agents_follow_the_rules(spark, agents):
    from edgelens.functions.user_agent import client_labels

    df = spark.createDataFrame([(i, a) for i, a in enumerate(agents)], "i int, ua string")
    got = df.select("i", client_labels(F.col("ua")).alias("c")).orderBy("i").collect()
    assert [(r.c.browser, r.c.os) for r in got] == [expected_labels(a) for a in agents]
