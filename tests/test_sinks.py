"""Report stores, documents and topic records read back unchanged.

Domains, owners and counts here are made up for the test.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from edgelens.operators.documents import (
    bandwidth_documents,
    domain_request_documents,
    report_records,
)
from edgelens.sinks.reports import publish_report, write_documents, write_report


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _counts(spark):
    return spark.createDataFrame(
        [("a.example.com", "201712031106", "20171203", 3), ("b.example.com", "201712040001", "20171204", 1)],
        "domain string, minute string, day string, requests long",
    )


def test_report_routed_by_day_and_replaced_per_day(spark, tmp_path):
    store = str(tmp_path / "report")
    counts = _counts(spark)
    assert _rows(write_report(counts, store)) == _rows(counts)
    # Replacing one day keeps the other day and does not double the first.
    again = counts.where("day = '20171203'").withColumn("requests", F.lit(5).cast("long"))
    stored = write_report(again, store, replace=True)
    assert _rows(stored) == [("a.example.com", "201712031106", "20171203", 5), ("b.example.com", "201712040001", "20171204", 1)]


def test_fixed_store_appends(spark, tmp_path):
    store = str(tmp_path / "bandwidth")
    rows = spark.createDataFrame([("a.example.com", "201712031106", 120, 2.0)], "domain string, minute string, bytes long, bytes_per_sec double")
    write_report(rows, store, by_day=False)
    assert spark.read.parquet(store).count() == 1
    write_report(rows, store, by_day=False)
    assert spark.read.parquet(store).count() == 2


def test_documents_go_to_the_index_of_their_day(spark, tmp_path):
    target = str(tmp_path / "docs")
    docs = domain_request_documents(_counts(spark))
    stored = write_documents(docs, target)
    assert _rows(stored) == _rows(docs)
    indices = sorted(p.name for p in (tmp_path / "docs").iterdir() if p.name.startswith("index_name="))
    assert indices == ["index_name=spark-portal-20171203", "index_name=spark-portal-20171204"]
    bw = bandwidth_documents(
        spark.createDataFrame([("a.example.com", "201712031106", 120, 2.0)], "domain string, minute string, bytes long, bytes_per_sec double"),
        "edge-bandwidth",
    ).collect()[0]
    assert (bw.index_name, bw.doc_type, bw.uriHost, bw.timestamp, bw.reqSize) == (
        "edge-bandwidth", "bandwidth", "a.example.com", "201712031106", 2.0
    )


def test_topic_records_are_json_without_debug_text(spark, tmp_path):
    owners = spark.createDataFrame([(None, "201712031106", "20171203", 4)], "owner_id int, minute string, day string, requests long")
    records = report_records("ip_totalcount", _counts(spark)).unionByName(report_records("ip_totalcount_sum", owners))
    publish_report(records, "reports", path=str(tmp_path / "topics"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "topics" / "reports")).collect()]
    docs = sorted((json.loads(v) for v in lines), key=lambda d: sorted(d))
    assert len(docs) == 3
    assert {"uriHost": "a.example.com", "totalIPCount": 3, "add_time": "201712031106", "media_index": "20171203"} in docs
    assert {"userId": None, "totalIPCountSum": 4, "add_time": "201712031106", "media_index": "20171203"} in docs


def test_landed_bucketed_records_need_no_dedup_shuffle(spark, data_dir, tmp_path):
    import os

    from edgelens.operators import reports as rep
    from edgelens.operators.requests import request_rows
    from edgelens.plans.inputs import Inputs
    from edgelens.sinks.reports import land_records
    from edgelens.sources.logs import read_log_table

    records = Inputs(spark, os.path.join(data_dir, "sf0.001")).records()
    land_records(records, "landed_records_test", 4)
    try:
        landed = read_log_table(spark, "landed_records_test")
        report = rep.requests_by_domain(request_rows(landed, "count", ["domain", "minute"]))
        direct = rep.requests_by_domain(request_rows(records, "count", ["domain", "minute"]))
        assert _rows(report) == _rows(direct)
        def position_exchanges(df):
            plan = df._jdf.queryExecution().executedPlan().toString()
            return [line for line in plan.splitlines() if "Exchange" in line and "kafka_offset" in line]

        assert position_exchanges(report) == []
        assert position_exchanges(direct) != []
    finally:
        spark.sql("DROP TABLE IF EXISTS landed_records_test")
