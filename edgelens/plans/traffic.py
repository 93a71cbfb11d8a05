"""Traffic analyses over the landed records: visits, billing, hotlinks, quality, hot objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.config import UNDATED_DAY
from edgelens.operators import traffic
from edgelens.operators.reports import PAGE_MIME
from edgelens.operators.requests import request_rows, structure_archive, valid_requests
from edgelens.plans.inputs import Inputs


def visits_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, their page views and mean length per domain and local day."""
    inputs = Inputs(spark, folder)
    columns = ["domain", "client_ip", "user_agent", "event_time"]
    views = request_rows(inputs.records(), "full", columns, inputs.tz, where=F.col("mime") == F.lit(PAGE_MIME))
    return traffic.visits_by_domain(views, inputs.tz)


def customer_bandwidth_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Billed bandwidth per customer and day.

    A day that has an archive folder is billed from its archived lines, any
    other day from the landed records.
    """
    inputs = Inputs(spark, folder)
    archive = inputs.archive_day(None).where(F.col("day") != UNDATED_DAY)
    lines = structure_archive(archive.withColumn("folder_day", F.col("day")), inputs.tz)
    archived = traffic.bytes_by_minute(valid_requests(lines, "bytes").where("day = folder_day"))
    landed = traffic.bytes_by_minute(
        request_rows(inputs.records(), "bytes", ["domain", "minute", "bytes"], inputs.tz)
    )
    archived_days = archive.select("day").distinct()
    others = landed.withColumn("day", F.substring("minute", 1, 8)).join(archived_days, "day", "left_anti")
    minutes = archived.withColumn("source", F.lit("archive")).unionByName(
        others.drop("day").withColumn("source", F.lit("stream"))
    )
    return traffic.customer_bandwidth_billing(minutes, inputs.owner_dim())


def hotlinked_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes that pages of other sites pull from customers' domains."""
    inputs = Inputs(spark, folder)
    columns = ["domain", "referer_domain", "day", "bytes"]
    rows = request_rows(inputs.records(), "bytes", columns, inputs.tz, derive=traffic.add_referer_domain)
    return traffic.hotlinked_traffic(rows, inputs.owner_dim())


def service_quality_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Cache hits, errors and slow responses per domain and local hour."""
    inputs = Inputs(spark, folder)
    columns = ["domain", "hour", "hit", "status", "elapsed_ms", "bytes"]
    rows = request_rows(inputs.records(), "bytes", columns, inputs.tz, derive=traffic.add_service_fields)
    return traffic.service_quality_by_domain(rows)


def hot_objects_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """The ten objects that cost each domain the most bytes per local day."""
    inputs = Inputs(spark, folder)
    rows = request_rows(
        inputs.records(), "bytes", ["domain", "day", "object", "bytes"], inputs.tz, derive=traffic.add_object
    )
    return traffic.hot_objects_by_domain(rows)
