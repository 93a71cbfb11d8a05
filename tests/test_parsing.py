"""Envelope unwrapping, access-line fields, time buckets and reject reasons."""

from __future__ import annotations

import pytest

from edgelens.operators.requests import (
    rejected_requests,
    request_rows,
    split_archive_line,
    structure_archive,
    structure_logs,
    valid_requests,
)
from tests.records import AGENT, flat, line, nested, records


def _one(spark, value):
    rows = structure_logs(records(spark, [value])).collect()
    assert len(rows) == 1
    return rows[0]


def test_reference_example_minute(spark):
    r = _one(spark, flat(line()))
    assert (r.domain, r.minute, r.day, r.bytes, r.mime) == (
        "a.example.com",
        "201712031106",
        "20171203",
        1200,
        "text/html",
    )
    assert r.edge_host == "edge-1"
    assert r.client_ip == "192.0.2.7"
    assert r.user_agent == AGENT
    assert r.reject_reason is None


@pytest.mark.parametrize(
    "token, minute",
    [("1514350489.468", "201712271254"), ("1512319851.385", "201712040050")],
)
def test_minutes_in_utc_plus_8(spark, token, minute):
    r = _one(spark, flat(line(time=token)))
    assert r.minute == minute
    assert r.day == minute[:8]


@pytest.mark.parametrize("token", ["1512270367", "1512270367.09", "bad", "-", "1512270367.0901"])
def test_bad_time_tokens_reject(spark, token):
    r = _one(spark, flat(line(time=token)))
    assert r.reject_reason == "time"
    assert r.minute is None and r.day is None


@pytest.mark.parametrize("url", ["NONE://", "a.example.com:443"])
def test_urls_without_host_reject(spark, url):
    assert _one(spark, flat(line(url=url))).reject_reason == "domain"


@pytest.mark.parametrize(
    "url, domain",
    [
        ("http://A.example.com:8080/x", "A.example.com:8080"),
        ("http://a.example.com?x=1", "a.example.com?x=1"),
        ("https://b.example.com//p/q", "b.example.com"),
    ],
)
def test_domain_keeps_case_port_and_query(spark, url, domain):
    assert _one(spark, flat(line(url=url))).domain == domain


def test_sizes(spark):
    assert _one(spark, flat(line(size="3000000000"))).bytes == 3_000_000_000
    assert _one(spark, flat(line(size="0"))).bytes == 0
    dash = _one(spark, flat(line(size="-")))
    assert dash.bytes is None and dash.reject_reason == "bytes"


def test_line_cut_after_url_is_a_mime_reject(spark):
    r = _one(spark, flat(line(mime=None)))
    assert r.reject_reason == "mime"
    assert r.domain == "a.example.com"


def test_envelope_forms(spark):
    m = line()
    spaced = flat(m).replace('"message":', '"message": ')
    values = [flat(m), nested(m), spaced]
    rows = structure_logs(records(spark, values)).orderBy("kafka_offset").collect()
    assert [r.minute for r in rows] == ["201712031106"] * 3
    assert [r.edge_host for r in rows] == ["edge-1", "edge-2", "edge-1"]


@pytest.mark.parametrize(
    "value",
    [
        None,
        "plain text, not JSON",
        '{"message":"1512270367.090 42 192.0.2.7 TCP_HIT/200 1200 GET http://a.example.com/',
        '{"host":"edge-1"}',
        '{"message": 12, "host": "edge-1"}',
        '[{"message":"x"}]',
    ],
)
def test_bad_envelopes(spark, value):
    r = _one(spark, value)
    assert r.reject_reason == "envelope"
    assert r.edge_host is None


def test_host_must_be_a_string(spark):
    value = '{"message": %s, "host": {"name": "edge-9"}}' % ('"' + line().replace('"', '\\"') + '"')
    r = _one(spark, value)
    assert r.reject_reason is None
    assert r.edge_host is None


def test_levels_partition_every_record(spark):
    values = [
        flat(line()),
        flat(line(size="-")),
        flat(line(mime=None)),
        flat(line(time="bad")),
        "junk",
    ]
    s = structure_logs(records(spark, values))
    for level, expected in [("count", 3), ("bytes", 2), ("full", 1)]:
        assert valid_requests(s, level).count() == expected
        assert valid_requests(s, level).count() + rejected_requests(s, level).count() == len(values)


def test_request_rows_drop_replayed_copies(spark):
    v = flat(line())
    df = records(spark, [v, v, v]).unionByName(records(spark, [v]))  # offset 0 four times
    rows = request_rows(df, "count", ["domain", "minute"]).collect()
    assert len(rows) == 3  # offsets 0, 1, 2


@pytest.mark.parametrize(
    "stored",
    [
        "edge-1 {m}",
        "edge-1  {m}",
        "20171203\tedge-1 {m}",
    ],
)
def test_archive_forms_parse_alike(spark, stored):
    m = line()
    df = spark.createDataFrame([(stored.format(m=m), "20171203")], "value string, day string")
    r = structure_archive(df).collect()[0]
    assert (r.edge_host, r.domain, r.minute, r.bytes, r.reject_reason) == (
        "edge-1",
        "a.example.com",
        "201712031106",
        1200,
        None,
    )


def test_archive_null_host_and_missing_space(spark):
    df = spark.createDataFrame(
        [("null " + line(), "20171203"), ("- " + line(), "20171203"), ("lonely", "20171203")],
        "value string, day string",
    )
    rows = split_archive_line(df).collect()
    assert [r.edge_host for r in rows] == [None, None, None]
    assert rows[0].message == line()
    assert rows[2].message is None
