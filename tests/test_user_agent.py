"""Browser and OS labels: every rule, every failure path.

The user-agent strings are made up for the test in the shape browsers send.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edgelens.functions.user_agent import client_labels
from edgelens.operators.enrich import add_client

CASES = [
    ("Testzilla/1.2 (sample; MSIE 77.5b; Windows NT 99.2; Desk)", "MSIE 77.5B", "WINDOWS NT 99.2"),
    ("Testzilla/9.9 Firefox/901.4", "Other", "Other"),
    (
        "Testzilla/9.9 (Windows NT 99.2; Desk) Engine/7.1 (sample, no more) Chrome/901.0 Safari/7.1",
        "Other",
        "Other",
    ),
    ("Playbox/3.2 (Boxos; U; Room 8; Sofa)", "Other", "Other"),
    ("-", "Other", "Other"),
    ("Mozilla/4.0 (compatible; MSIE 8.0; Windows NT 6.1)", "MSIE 8.0", "WINDOWS NT 6."),
    (
        "Testzilla/9.9 (Desk; U; Windows NT 99.2; xx) Engine/7.1 Firefox/901.4",
        "FIREFOX/901.4",
        "WINDOWS NT 99.2",
    ),
    ("Opera/9.80 (Windows NT 6.1; U; en) Presto/2.8 Version/11.11", "OPERA/9.80", "WINDOWS NT 6.1"),
    (
        "Mozilla/5.0 (Macintosh; U; Intel Mac OS X 10_6_8; en-us) Version/5.1 Safari/534.50",
        "SAFARI/534.50",
        "INTEL MAC OS X 10_6_8",
    ),
    (
        "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 Chrome/63.0 Safari/537.36",
        "CHROME/63.0",
        "X6",
    ),
    (
        "Mozilla/5.0 (Windows; U; Windows NT 5.1; en-US) Firefox/2.0 Navigator/9.0",
        "NAVIGATOR/9.0",
        "WINDOWS NT 5.1",
    ),
    ("Mozilla/4.0 (compatible; MSIE 9.0;;)", "Other", "Other"),
    ("Opera/9.80 ()", "Other", "Other"),
    (None, "Other", "Other"),
    ("", "Other", "Other"),
    ("x)", "Other", "Other"),
    # One character before ')' gives an empty inner text: OPERA's parts[0] is ''.
    ("Opera (x)", "OPERA", ""),
]


@pytest.mark.parametrize("agent, browser, os", CASES)
def test_client_labels(spark, agent, browser, os):
    df = spark.createDataFrame([(agent,)], "ua string")
    got = df.select(client_labels(F.col("ua")).alias("c")).select("c.browser", "c.os").collect()[0]
    assert (got.browser, got.os) == (browser, os)


def test_no_python_udf_in_plan(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "ua string").select(client_labels(F.col("ua")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_each_step_is_computed_once(spark):
    agents = spark.createDataFrame([(i, case[0]) for i, case in enumerate(CASES)], "i int, user_agent string")
    labelled = add_client(agents)
    assert [tuple(row)[2:] for row in labelled.orderBy("i").collect()] == [tuple(case[1:]) for case in CASES]
    assert labelled._jdf.queryExecution().optimizedPlan().toString().lower().count("upper(") == 1
