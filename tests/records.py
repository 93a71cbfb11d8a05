"""Builders for small, hand-made log records used by the tests.

Every host, address and line built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from edgelens.schemas import LOG_RECORD

AGENT = "Testzilla/1.2 (sample; MSIE 77.5b; Windows NT 99.2; Desk)"


def line(
    time: str = "1512270367.090",
    ip: str = "192.0.2.7",
    size: str = "1200",
    url: str = "http://a.example.com/i.html",
    mime: str | None = "text/html",
    agent: str = AGENT,
    status: str = "TCP_HIT/200",
) -> str:
    """One access line; ``mime=None`` cuts the line after the URL."""
    head = f"{time}     42 {ip} {status} {size} GET {url}"
    if mime is None:
        return head
    return f'{head}  - NONE/- {mime} "-" "{agent}" "-"'


def flat(message: str, host: str | None = "edge-1") -> str:
    doc = {"message": message, "@version": "1", "@timestamp": "2017-12-03T03:06:09.000Z", "type": "access"}
    if host is not None:
        doc["host"] = host
    doc["offset"] = "100"
    return json.dumps(doc)


def nested(message: str, host: str = "edge-2") -> str:
    doc = {
        "offset": 200,
        "source": "/logs/access.log",
        "prospector": {"type": "log"},
        "host": host,
        "message": message,
        "tags": ["plain"],
        "beat": {"name": host, "hostname": host, "version": "6.1.1"},
    }
    return json.dumps(doc)


def records(spark, values, topic: str = "t", start: int = 0, kafka_time: dt.datetime | None = None):
    """A record DataFrame with one row per value, at offsets start, start+1, ..."""
    when = kafka_time or dt.datetime(2017, 12, 3, 3, 6, 10)
    rows = [(topic, 0, start + i, when, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_RECORD)
