"""Streaming jobs run over the landed topic records.

Each function starts the stream over ``log_envelopes`` read with the file
source, lets it process everything available (``availableNow``; in
production the jobs keep their 60 s or 300 s processing-time triggers),
then reads back what the stream stored and returns the final result:
partial rows merged per report key, or the archived lines.

Stores and checkpoints go to a fresh folder under the cluster's checkpoint
location unless ``root`` names one; rerunning with the same ``root``
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from edgelens.config import fresh_folder
from edgelens.operators import reports as rep
from edgelens.operators.summaries import response_times
from edgelens.plans.inputs import Inputs
from edgelens.sinks.reports import compact_day, current_report
from edgelens.sources.archive import read_text_archive
from edgelens.sources.logs import read_log_stream
from edgelens.streaming import jobs

RUN_TO_END = {"availableNow": True}

REPORTS_TOPIC = "edge-request-reports"


def _records_stream(inputs: Inputs, options: dict[str, str] | None = None) -> DataFrame:
    # A stream can't read a single file, but it can read a pattern that only
    # this file, or this folder, matches.
    path = inputs.path("log_envelopes")
    return read_log_stream(inputs.spark, f"{path[:-1]}[{path[-1]}]", options=options)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def _root(spark: SparkSession, purpose: str, root: str | None) -> str:
    return (root or fresh_folder(spark, purpose)).rstrip("/")


def _read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


_PARTIAL_REQUESTS = StructType(
    [
        StructField("domain", StringType()),
        StructField("minute", StringType()),
        StructField("requests", LongType()),
        StructField("day", StringType()),
        StructField("batch_id", LongType()),
    ]
)


def _run_domain_partials(spark: SparkSession, folder: str, root: str | None, options) -> str:
    inputs = Inputs(spark, folder)
    base = _root(spark, "domain_request_partials", root)
    query = jobs.stream_report(
        _records_stream(inputs, options),
        jobs.domain_request_partials(inputs.tz),
        f"{base}/store",
        f"{base}/checkpoint",
        trigger=RUN_TO_END,
    )
    _finish(query)
    return f"{base}/store"


def stream_report_partials(
    spark: SparkSession, folder: str, root: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Per-batch partial request counts per (domain, minute), as stored."""
    store = _run_domain_partials(spark, folder, root, options)
    return _read_store(spark, store, _PARTIAL_REQUESTS).select(
        "batch_id", "domain", "minute", "day", "requests"
    )


def merge_report_partials(
    spark: SparkSession, folder: str, root: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """The partials a request stream stored, merged into one row per key."""
    store = _run_domain_partials(spark, folder, root, options)
    partials = _read_store(spark, store, _PARTIAL_REQUESTS)
    return rep.merge_partials(partials, ["domain", "minute", "day"], ["requests"])


def compacted_domain_requests(
    spark: SparkSession,
    folder: str,
    day: str = "20250620",
    root: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Per-domain minute counts of the stream after the partials of a past ``day`` were merged.

    Meant to run once a day with the ``root`` of the stream: the day's many
    small files are then read as a few, and the report stays the same.
    """
    root = _root(spark, "compacted_domain_requests", root)
    partials = _read_store(spark, _run_domain_partials(spark, folder, root, options), _PARTIAL_REQUESTS)
    keys, measures = ["domain", "minute", "day"], ["requests"]
    compact_day(partials, f"{root}/compacted", day, keys, measures)
    return current_report(partials, f"{root}/compacted", keys, measures)


def live_domain_requests(
    spark: SparkSession, folder: str, root: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Stream of per-domain minute counts, stored by day, then merged."""
    return merge_report_partials(spark, folder, root, options)


def live_owner_requests(
    spark: SparkSession, folder: str, root: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Stream of per-customer minute counts (real owners), stored by day, merged."""
    inputs = Inputs(spark, folder)
    base = _root(spark, "live_owner_requests", root)
    query = jobs.stream_report(
        _records_stream(inputs, options),
        jobs.known_owner_partials(inputs.owners, inputs.tz),
        f"{base}/store",
        f"{base}/checkpoint",
        trigger=RUN_TO_END,
    )
    _finish(query)
    schema = StructType(
        [
            StructField("owner_id", IntegerType()),
            StructField("minute", StringType()),
            StructField("requests", LongType()),
            StructField("day", StringType()),
            StructField("batch_id", LongType()),
        ]
    )
    partials = _read_store(spark, f"{base}/store", schema)
    return rep.merge_partials(partials, ["owner_id", "minute", "day"], ["requests"])


def live_bandwidth(
    spark: SparkSession, folder: str, root: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Stream of per-domain minute byte partials in one store, merged."""
    inputs = Inputs(spark, folder)
    base = _root(spark, "live_bandwidth", root)
    query = jobs.stream_report(
        _records_stream(inputs, options),
        jobs.bandwidth_partials(inputs.tz),
        f"{base}/store",
        f"{base}/checkpoint",
        by_day=False,
        trigger=RUN_TO_END,
    )
    _finish(query)
    schema = StructType(
        [
            StructField("domain", StringType()),
            StructField("minute", StringType()),
            StructField("bytes", LongType()),
            StructField("batch_id", LongType()),
        ]
    )
    merged = rep.merge_partials(_read_store(spark, f"{base}/store", schema), ["domain", "minute"], ["bytes"])
    return merged.select("domain", "minute", "bytes", (F.col("bytes") / F.lit(60)).alias("bytes_per_sec"))


def live_request_reports(
    spark: SparkSession, folder: str, root: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Production stream: both request reports published to one topic.

    Rejected records are kept apart in a quarantine table beside the topic.
    Returns the published records parsed back and summed per report key.
    """
    inputs = Inputs(spark, folder)
    base = _root(spark, "live_request_reports", root)
    query = jobs.publish_request_reports(
        _records_stream(inputs, options),
        inputs.owners,
        REPORTS_TOPIC,
        f"{base}/checkpoint",
        path=f"{base}/topics",
        trigger=RUN_TO_END,
        tz=inputs.tz,
        quarantine=f"{base}/quarantine",
    )
    _finish(query)
    doc = StructType(
        [
            StructField("uriHost", StringType()),
            StructField("totalIPCount", LongType()),
            StructField("userId", IntegerType()),
            StructField("totalIPCountSum", LongType()),
            StructField("add_time", StringType()),
            StructField("media_index", StringType()),
        ]
    )
    lines = spark.read.schema("value string").text(f"{base}/topics/{REPORTS_TOPIC}")
    docs = lines.select(F.from_json("value", doc).alias("d")).select("d.*")
    is_domain = F.col("totalIPCount").isNotNull()
    rows = docs.select(
        F.when(is_domain, F.lit("ip_totalcount")).otherwise(F.lit("ip_totalcount_sum")).alias("report"),
        F.when(is_domain, F.col("uriHost")).alias("domain"),
        F.when(~is_domain, F.col("userId")).alias("owner_id"),
        F.col("add_time").alias("minute"),
        F.col("media_index").alias("day"),
        F.coalesce("totalIPCount", "totalIPCountSum").alias("requests"),
    )
    return rep.merge_partials(rows, ["report", "domain", "owner_id", "minute", "day"], ["requests"])


def live_all_reports(
    spark: SparkSession, folder: str, root: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Main stream: all twelve per-minute reports from one parsed stream.

    Each batch is parsed and labelled once and every report is derived in
    one aggregation, written as partial rows partitioned by report, day and
    batch.  Returns every report merged, in one long table: ``report``
    names the report, its key columns are filled and the others are NULL;
    page views are in ``requests`` and ``bytes`` is set for file types.
    """
    inputs = Inputs(spark, folder)
    base = _root(spark, "live_all_reports", root)
    geo = inputs.geo_index(labelled=True)
    query = jobs.stream_report(
        _records_stream(inputs, options),
        jobs.all_report_partials(inputs.owners, geo, inputs.tz),
        f"{base}/store",
        f"{base}/checkpoint",
        trigger=RUN_TO_END,
        partition_by=["report"],
    )
    _finish(query)
    schema = StructType(
        [
            StructField("domain", StringType()),
            StructField("owner_id", IntegerType()),
            StructField("mime", StringType()),
            StructField("browser", StringType()),
            StructField("os", StringType()),
            StructField("province", StringType()),
            StructField("isp", StringType()),
            StructField("minute", StringType()),
            StructField("requests", LongType()),
            StructField("bytes", LongType()),
            StructField("report", StringType()),
            StructField("day", StringType()),
            StructField("batch_id", LongType()),
        ]
    )
    partials = _read_store(spark, f"{base}/store", schema)
    keys = [c for c in rep.ALL_REPORT_COLUMNS if c not in ("requests", "bytes")]
    merged = partials.groupBy(*keys).agg(
        F.sum("requests").cast("long").alias("requests"),
        F.sum("bytes").cast("long").alias("bytes"),
    )
    return merged.select(*rep.ALL_REPORT_COLUMNS)


def live_response_times(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    options: dict[str, str] | None = None,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Stream of response times and distinct clients per domain, for dashboards over any range of days.

    The stream stores sketches per day and batch.  The days from ``first`` to
    ``last`` are answered from these, each for itself and all together.
    """
    inputs = Inputs(spark, folder)
    base = _root(spark, "live_response_times", root)
    query = jobs.stream_report(
        _records_stream(inputs, options),
        jobs.response_time_partials(inputs.tz),
        f"{base}/store",
        f"{base}/checkpoint",
        trigger=RUN_TO_END,
    )
    _finish(query)
    schema = "domain string, requests long, times binary, clients binary, day string, batch_id long"
    return response_times(spark.read.schema(schema).parquet(f"{base}/store"), first, last)


def archive_stream(
    spark: SparkSession, folder: str, root: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Archive every record's line into day folders; return what was stored."""
    inputs = Inputs(spark, folder)
    base = _root(spark, "archive_stream", root)
    query = jobs.archive_stream(
        _records_stream(inputs, options), f"{base}/archive", f"{base}/checkpoint", trigger=RUN_TO_END, tz=inputs.tz
    )
    _finish(query)
    return read_text_archive(spark, f"{base}/archive")


def archive_stream_per_batch(
    spark: SparkSession, folder: str, root: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Archive variant with batch folders; return lines with their batch id."""
    inputs = Inputs(spark, folder)
    base = _root(spark, "archive_stream_per_batch", root)
    query = jobs.archive_stream_per_batch(
        _records_stream(inputs, options), f"{base}/archive", f"{base}/checkpoint", trigger=RUN_TO_END, tz=inputs.tz
    )
    _finish(query)
    stored = read_text_archive(spark, f"{base}/archive", "value string, batch_id long, day string")
    return stored.select("value", "day", "batch_id")
