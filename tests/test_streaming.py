"""Streams: any batch split, late records, replays and restarts give the batch result.

Records are made up for the tests and landed as several Parquet files, one
micro-batch per file.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from edgelens.operators import reports as rep
from edgelens.operators.requests import request_rows
from edgelens.plans import live
from edgelens.sinks.reports import compact_day, current_report, write_table
from edgelens.sources.archive import RECORD_END, archived_text, read_text_archive
from edgelens.streaming.jobs import gather_by_day
from tests.records import flat, line, records

T0 = dt.datetime(2017, 12, 3, 3, 6, 10)


def _batch_files(spark):
    """Three made-up record batches with a late line, replays and bad rows."""
    b1 = records(spark, [flat(line()), flat(line(url="http://b.example.com/x")), flat(line(size="0"))],
                 start=0, kafka_time=T0)
    b2 = records(spark, [flat(line(time="1512270400.000")), "junk", flat(line(mime=None))],
                 start=3, kafka_time=T0 + dt.timedelta(minutes=1))
    # b3: a record whose event is hours older than its arrival, and a replay
    # of offset 0 (same position, same content) from the first batch.
    late = records(spark, [flat(line(time="1512259567.000"))], start=6, kafka_time=T0 + dt.timedelta(minutes=2))
    replay = records(spark, [flat(line())], start=0, kafka_time=T0)
    b3 = late.unionByName(replay)
    return [b1, b2, b3]


def _land(spark, folder, batches):
    target = f"{folder}/log_envelopes.parquet"
    for b in batches:
        b.coalesce(1).write.mode("append").parquet(target)
    owners = f"{folder}/domain_owners.parquet"
    # A made-up owner table: one owned domain, the other left without entry.
    spark.createDataFrame([("a.example.com", 101)], "domain string, owner_id int").write.mode(
        "overwrite"
    ).parquet(owners)
    return target


@pytest.fixture()
def landed(spark, tmp_path):
    batches = _batch_files(spark)
    folder = str(tmp_path / "landing")
    _land(spark, folder, batches)
    whole = batches[0].unionByName(batches[1]).unionByName(batches[2])
    return folder, whole


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_partials_merge_to_the_batch_result(spark, landed, tmp_path):
    folder, whole = landed
    root = str(tmp_path / "run")
    opts = {"maxFilesPerTrigger": "1"}
    partials = live.stream_report_partials(spark, folder, root=root, options=opts)
    assert partials.select("batch_id").distinct().count() == 3
    assert partials.where("requests < 1").count() == 0
    assert partials.groupBy("batch_id", "domain", "minute").count().where("count > 1").count() == 0
    expected = rep.requests_by_domain(request_rows(whole, "count", ["domain", "minute"]))
    merged = rep.merge_partials(partials, ["domain", "minute", "day"], ["requests"])
    assert _as_set(merged.select("domain", "minute", "day", "requests")) == _as_set(expected)
    # the late record adds a row for its original minute in the last batch
    late_minute = "201712030806"  # three hours before 201712031106
    assert partials.where((F.col("minute") == late_minute) & (F.col("batch_id") == 2)).count() == 1


def test_compacted_day_keeps_the_report(spark, tmp_path):
    b1, b2, b3 = _batch_files(spark)
    folder, root = str(tmp_path / "landing"), str(tmp_path / "run")
    day = "20171203"
    _land(spark, folder, [b1, b2])
    first = live.compacted_domain_requests(spark, folder, day, root)
    assert _as_set(first) == _as_set(live.live_domain_requests(spark, folder, root=root))
    again = live.compacted_domain_requests(spark, folder, day, root)
    assert _as_set(again) == _as_set(first)
    files = spark.read.parquet(f"{root}/compacted").select("day", "batch_id").distinct().collect()
    assert len(files) == 1
    # A late record of the closed day counts before and after it is taken in.
    _land(spark, folder, [b3])
    expected = _as_set(live.live_domain_requests(spark, folder, root=root))
    assert expected != _as_set(first)
    other_day = live.compacted_domain_requests(spark, folder, "20171204", root)
    assert _as_set(other_day) == expected
    assert _as_set(live.compacted_domain_requests(spark, folder, day, root)) == expected


def test_late_records_join_a_compacted_day_whose_stream_files_are_gone(spark, tmp_path):
    schema = "domain string, minute string, requests long, day string, batch_id long"
    keys, measures, compacted = ["domain", "minute", "day"], ["requests"], str(tmp_path / "compacted")
    early = [("a.example.com", "201712031106", n, "20171203", n) for n in (1, 2, 3)]
    late = [("a.example.com", "201712031106", 10, "20171203", 4)]
    compact_day(spark.createDataFrame(early, schema), compacted, "20171203", keys, measures)
    # From here on the rows of the first three batches exist in the compacted table only.
    for rows in (late, late, []):
        partials = spark.createDataFrame(rows, schema)
        assert [r.requests for r in current_report(partials, compacted, keys, measures).collect()] == [16]
        compact_day(partials, compacted, "20171203", keys, measures)


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, tmp_path):
    b1, b2, b3 = _batch_files(spark)
    folder = str(tmp_path / "landing")
    root = str(tmp_path / "run")
    _land(spark, folder, [b1, b2])
    live.live_domain_requests(spark, folder, root=root).collect()
    _land(spark, folder, [b3])
    after = live.live_domain_requests(spark, folder, root=root)
    whole = b1.unionByName(b2).unionByName(b3)
    expected = rep.requests_by_domain(request_rows(whole, "count", ["domain", "minute"]))
    assert _as_set(after.select("domain", "minute", "day", "requests")) == _as_set(expected)


def test_bandwidth_stream_equals_batch(spark, landed, tmp_path):
    folder, whole = landed
    got = live.live_bandwidth(spark, folder, root=str(tmp_path / "bw"), options={"maxFilesPerTrigger": "1"})
    expected = rep.bandwidth_by_domain(request_rows(whole, "bytes", ["domain", "minute", "bytes"]))
    assert _as_set(got) == _as_set(expected)


def test_replayed_batch_replaces_its_own_partials(spark, tmp_path):
    store = str(tmp_path / "store")
    partial = spark.createDataFrame(
        [("a.example.com", "201712031106", 2, "20171203", 5)],
        "domain string, minute string, requests long, day string, batch_id long",
    )
    other = partial.withColumn("batch_id", F.lit(6).cast("long"))
    write_table(other, store, ["day", "batch_id"], replace_partitions=True)
    for _ in range(2):
        write_table(partial, store, ["day", "batch_id"], replace_partitions=True)
    stored = spark.read.parquet(store)
    assert stored.count() == 2
    merged = rep.merge_partials(stored, ["domain", "minute"], ["requests"]).collect()
    assert merged[0].requests == 4


def test_archive_stream_then_backfill_equals_direct_report(spark, landed, tmp_path):
    from edgelens.operators.requests import structure_archive, valid_requests

    folder, whole = landed
    archived = live.archive_stream(spark, folder, root=str(tmp_path / "arch"), options={"maxFilesPerTrigger": "1"})
    assert archived.count() == 7  # offsets 0-6, each archived once despite the replay
    assert archived.where("day = '19700101'").count() == 1  # the junk record
    day = archived.where("day <> '19700101'").select("day").distinct().collect()
    for row in day:
        lines = archived.where(F.col("day") == row.day)
        backfilled = rep.requests_by_domain(
            valid_requests(structure_archive(lines), "count").select("domain", "minute")
        )
        direct = rep.requests_by_domain(request_rows(whole, "count", ["domain", "minute"])).where(
            F.col("day") == row.day
        )
        assert _as_set(backfilled) == _as_set(direct)


@pytest.mark.parametrize("seed", [3, 11])
def test_any_split_merges_to_the_batch_result(spark, data_dir, tmp_path, seed):
    # Land a sample of real records in four random batches, one file each.
    import os

    from edgelens.plans.inputs import Inputs

    records = Inputs(spark, os.path.join(data_dir, "sf0.001")).records()
    parts = records.randomSplit([1.0, 1.0, 1.0, 1.0], seed=seed)
    folder = str(tmp_path / "landing")
    _land(spark, folder, parts)
    merged = live.live_domain_requests(spark, folder, root=str(tmp_path / "run"), options={"maxFilesPerTrigger": "1"})
    expected = rep.requests_by_domain(request_rows(records, "count", ["domain", "minute"]))
    assert _as_set(merged.select("domain", "minute", "day", "requests")) == _as_set(expected)


def test_production_stream_quarantines_rejects(spark, landed, tmp_path):
    folder, whole = landed
    root = tmp_path / "prod"
    reports = live.live_request_reports(spark, folder, root=str(root), options={"maxFilesPerTrigger": "1"})
    totals = {r.report: r.n for r in reports.groupBy("report").agg(F.sum("requests").alias("n")).collect()}
    full = request_rows(whole, "full", ["domain"]).count()
    assert totals == {"ip_totalcount": full, "ip_totalcount_sum": full}
    quarantined = spark.read.parquet(str(root / "quarantine"))
    reasons = sorted(r.reject_reason for r in quarantined.collect())
    assert reasons == ["envelope", "mime"]  # the junk record and the line cut after the URL
    assert quarantined.where("value is null").count() == 0


def test_per_batch_archive_matches_the_day_archive(spark, landed, tmp_path):
    folder, _ = landed
    opts = {"maxFilesPerTrigger": "1"}
    per_batch = live.archive_stream_per_batch(spark, folder, root=str(tmp_path / "pb"), options=opts)
    plain = live.archive_stream(spark, folder, root=str(tmp_path / "plain"), options=opts)
    from collections import Counter

    assert Counter(tuple(r) for r in per_batch.select("value", "day").collect()) == Counter(
        tuple(r) for r in plain.collect()
    )
    assert per_batch.select("batch_id").distinct().count() == 3
    # each archived line sits in exactly one batch folder
    assert per_batch.groupBy("value").agg(F.countDistinct("batch_id").alias("n")).where("n > 1").count() == 0


def test_any_text_is_archived_as_one_record(spark, tmp_path):
    marks = ["\u001e", "\u001b", "\n", "\r", "0", "1", "\u001e\n", "x", " ", "é"]
    chosen = random.Random(3)
    texts = ["", *marks, *("".join(chosen.choices(marks, k=chosen.randint(2, 9))) for _ in range(500))]
    batch = spark.createDataFrame([(text, "20171203") for text in texts], "value string, day string")
    archived_text(batch).write.option("lineSep", RECORD_END).partitionBy("day").text(f"{tmp_path}/archive")
    assert sorted(r.value for r in read_text_archive(spark, f"{tmp_path}/archive").collect()) == sorted(texts)


def test_writing_tasks_grow_with_the_batch(spark, tmp_path):
    def files(rows):
        lines = spark.range(0, rows, 1, 20).select(F.sha2(F.col("id").cast("string"), 256).alias("value"))
        lines = gather_by_day(lines.withColumn("day", F.lit("20171203")))
        lines.write.mode("overwrite").partitionBy("day").text(str(tmp_path / str(rows)))
        return len(list((tmp_path / str(rows) / "day=20171203").glob("*.txt")))

    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100KB")
    try:
        assert files(100) == 1 and files(20_000) > 8
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
