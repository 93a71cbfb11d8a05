"""Invariants and plan shapes on the given tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgelens.operators.requests import request_rows, structure_archive, valid_requests
from edgelens.sources.archive import RECORD_END, read_archive
from edgelens.plans import backfill, batch, live
from edgelens.plans.inputs import Inputs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_valid_plus_rejected_is_every_record(spark, folder):
    structured = batch.structured_requests(spark, folder)
    positions = Inputs(spark, folder).records().select("topic", "kafka_partition", "kafka_offset").distinct()
    assert structured.count() == positions.count()
    rejected = batch.rejected_lines(spark, folder).count()
    assert structured.where("reject_reason is null").count() + rejected == positions.count()


def test_owner_totals_equal_domain_totals(spark, folder):
    by_owner = batch.requests_by_owner(spark, folder).groupBy("minute").agg(F.sum("requests").alias("o"))
    full = batch.file_types_by_domain(spark, folder).groupBy("minute").agg(F.sum("requests").alias("d"))
    assert by_owner.join(full, "minute", "full").where("o is null or d is null or o <> d").count() == 0


def test_known_owner_counts_are_bounded_by_domain_counts(spark, folder):
    known = batch.requests_by_known_owner(spark, folder)
    assert known.where("owner_id is null or owner_id = 0").count() == 0
    per_minute = known.groupBy("minute").agg(F.sum("requests").alias("k"))
    domain = batch.requests_by_domain(spark, folder).groupBy("minute").agg(F.sum("requests").alias("d"))
    assert per_minute.join(domain, "minute").where("k > d").count() == 0
    owned = batch.owned_domain_requests(spark, folder).agg(F.sum("requests")).first()[0]
    unowned = batch.unowned_domain_traffic(spark, folder).agg(F.sum("requests")).first()[0]
    total = batch.requests_by_domain(spark, folder).agg(F.sum("requests")).first()[0]
    assert owned + unowned == total


def test_left_joins_keep_the_request_count(spark, folder):
    n = batch.structured_requests(spark, folder).where("reject_reason is null").count()
    assert batch.requests_with_owner(spark, folder).count() == n
    enriched = batch.enriched_requests(spark, folder)
    assert enriched.count() == n
    nulls = [c for c in enriched.columns if c != "owner_id" and enriched.where(F.col(c).isNull()).count()]
    assert nulls == []


def test_approximate_clients_within_bounds(spark, folder):
    approx = batch.distinct_clients_by_domain_approx(spark, folder)
    exact = (
        request_rows(Inputs(spark, folder).records(), "count", ["domain", "day", "client_ip"])
        .groupBy("domain", "day")
        .agg(F.countDistinct("client_ip").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    joined = approx.join(exact, ["domain", "day"], "full")
    assert joined.where("exact is null or clients_estimate is null").count() == 0
    assert joined.where("requests <> n or clients_estimate < 1").count() == 0
    err = joined.select((F.abs(F.col("clients_estimate") - F.col("exact")) / F.col("exact")).alias("e"))
    assert err.where("e > 0.10").count() == 0
    assert err.where("e > 0.04").count() <= 0.05 * err.count()


def test_backfill_rerun_replaces_instead_of_adding(spark, folder, tmp_path):
    store = str(tmp_path / "backfill")
    first = {tuple(r) for r in backfill.backfill_domain_requests(spark, folder, store=store).collect()}
    second = {tuple(r) for r in backfill.backfill_domain_requests(spark, folder, store=store).collect()}
    assert first == second
    assert spark.read.parquet(store).count() == len(first)


def test_archive_read_touches_only_its_day(spark, tmp_path):
    lines = [("h 1 2", "20250618"), ("h 3 4", "20250619"), ("h 5 6", "19700101")]
    root = str(tmp_path / "archive")
    spark.createDataFrame(lines, "value string, day string").write.partitionBy("day").option(
        "lineSep", RECORD_END
    ).text(root)

    df = read_archive(spark, root, "20250619", fmt="text")
    assert [tuple(r) for r in df.collect()] == [("h 3 4", "20250619")]
    assert "PartitionFilters: [isnotnull(day" in _plan(df)


def test_report_plans_have_no_python_and_no_nested_loop(spark, folder):
    for job in (batch.geo_by_domain, batch.enriched_requests, batch.browsers_by_owner):
        plan = _plan(job(spark, folder))
        assert "NestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(batch.requests_by_domain(spark, folder))
    assert "ReadSchema: struct<topic:string,kafka_partition:int,kafka_offset:bigint,value:string>" in plan


def test_all_reports_stream_runs(spark, folder, tmp_path):
    rows = live.live_all_reports(spark, folder, root=str(tmp_path / "all"))
    reports = {r.report for r in rows.select("report").distinct().collect()}
    assert len(reports) == 12
    by_domain = rows.where("report = 'requests_by_domain'").agg(F.sum("requests")).first()[0]
    by_geo = rows.where("report = 'geo_by_owner'").agg(F.sum("requests")).first()[0]
    assert by_domain == by_geo


def test_backfill_all_reports_agree_with_single_report_backfills(spark, folder, tmp_path):
    store = str(tmp_path / "all")
    first = Counter(tuple(r) for r in backfill.backfill_all_reports(spark, folder, store=store).collect())
    allr = backfill.backfill_all_reports(spark, folder, store=store)
    assert Counter(tuple(r) for r in allr.collect()) == first
    lines = Inputs(spark, folder).archive_day("20250619")
    full = valid_requests(structure_archive(lines), "full")
    expected = {tuple(r) for r in full.groupBy("domain", "minute").count().collect()}
    got = {
        (r.domain, r.minute, r.requests)
        for r in allr.where("report = 'requests_by_domain'").collect()
    }
    assert got == expected
    per_report = {r.report: r.n for r in allr.groupBy("report").agg(F.sum("requests").alias("n")).collect()}
    total = full.count()
    for report in ("requests_by_domain", "requests_by_owner", "file_types_by_owner", "browsers_by_domain",
                   "os_by_owner", "geo_by_domain", "geo_by_owner"):
        assert per_report[report] == total


def test_clients_over_period_within_bounds(spark, folder):
    got = batch.distinct_clients_over_period(spark, folder)
    exact = (
        request_rows(Inputs(spark, folder).records(), "count", ["domain", "day", "client_ip"])
        .groupBy("domain")
        .agg(F.countDistinct("client_ip").alias("exact"), F.count(F.lit(1)).alias("n"),
             F.min("day").alias("d0"), F.max("day").alias("d1"))
    )
    joined = got.join(exact, "domain", "full")
    assert joined.where("exact is null or clients_estimate is null").count() == 0
    assert joined.where("requests <> n or first_day <> d0 or last_day <> d1").count() == 0
    err = joined.select((F.abs(F.col("clients_estimate") - F.col("exact")) / F.col("exact")).alias("e"))
    assert err.where("e > 0.10").count() == 0
    assert err.where("e > 0.04").count() <= 0.05 * err.count()
