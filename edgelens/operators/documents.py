"""Reports rendered as the search-index documents existing dashboards read.

Field names and type names are those the dashboards already query.  Each
document carries the index it belongs to (routed by day, except for
bandwidth) and its type; no document id is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PORTAL_INDEX_PREFIX = "spark-portal-"
AREA_INDEX_PREFIX = "spark-portal-area-"
TYPE_PREFIX = "logstashIndexDF_"


def _day_index(prefix: str, day_col: str = "day") -> F.Column:
    return F.concat(F.lit(prefix), F.col(day_col)).alias("index_name")


def domain_request_documents(domain_counts: DataFrame) -> DataFrame:
    """Per-domain minute counts as ``ip_totalcount`` documents."""
    return domain_counts.select(
        _day_index(PORTAL_INDEX_PREFIX),
        F.lit(TYPE_PREFIX + "ip_totalcount").alias("doc_type"),
        F.col("domain").alias("uriHost"),
        F.col("requests").alias("totalIPCount"),
        F.col("minute").alias("add_time"),
        F.col("day").alias("media_index"),
    )


def owner_request_documents(owner_counts: DataFrame) -> DataFrame:
    """Per-customer minute counts as ``ip_totalcount_sum`` documents."""
    return owner_counts.select(
        _day_index(PORTAL_INDEX_PREFIX),
        F.lit(TYPE_PREFIX + "ip_totalcount_sum").alias("doc_type"),
        F.col("owner_id").alias("userId"),
        F.col("requests").alias("totalIPCountSum"),
        F.col("minute").alias("add_time"),
        F.substring("minute", 1, 8).alias("media_index"),
    )


def geo_documents(geo: DataFrame) -> DataFrame:
    """Per-domain province and ISP counts as ``area_count`` documents."""
    return geo.select(
        _day_index(AREA_INDEX_PREFIX),
        F.lit(TYPE_PREFIX + "area_count").alias("doc_type"),
        F.col("domain").alias("uriHost"),
        F.col("province").alias("countryCN"),
        F.col("isp").alias("areaCN"),
        F.col("requests").alias("mimeIPCount"),
        F.col("minute").alias("add_time"),
        F.col("day").alias("media_index"),
    )


def bandwidth_documents(bandwidth: DataFrame, index_name: str) -> DataFrame:
    """Per-domain minute bandwidth as ``bandwidth`` documents in one index."""
    return bandwidth.select(
        F.lit(index_name).alias("index_name"),
        F.lit("bandwidth").alias("doc_type"),
        F.col("domain").alias("uriHost"),
        F.col("minute").alias("timestamp"),
        F.col("bytes_per_sec").cast("double").alias("reqSize"),
    )


def report_records(report: str, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
    """One JSON ``value`` per row of a request report, for a topic.

    Domain rows carry ``uriHost, totalIPCount, add_time, media_index``;
    owner rows ``userId, totalIPCountSum, add_time, media_index``.  With
    ``batch_id`` each also carries it as ``batchId``.
    """
    batch = [] if batch_id is None else [F.lit(batch_id).cast("long").alias("batchId")]
    if report == "ip_totalcount":
        doc = F.struct(
            F.col("domain").alias("uriHost"),
            F.col("requests").alias("totalIPCount"),
            F.col("minute").alias("add_time"),
            F.col("day").alias("media_index"),
            *batch,
        )
    elif report == "ip_totalcount_sum":
        doc = F.struct(
            F.col("owner_id").alias("userId"),
            F.col("requests").alias("totalIPCountSum"),
            F.col("minute").alias("add_time"),
            F.col("day").alias("media_index"),
            *batch,
        )
    else:
        raise ValueError(f"no topic record layout for report {report!r}")
    return rows.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))


# Reports behind the dashboards' further documents: type suffix, and the
# document fields with the report columns that fill them.
DASHBOARD_DOCUMENTS = {
    "file_types_by_domain": (
        "filetype_totalsize",
        {"uriHost": "domain", "mime": "mime", "fileCount": "requests", "totalFileSize": "bytes"},
    ),
    "file_types_by_owner": (
        "filetype_totalsize_sum",
        {"userId": "owner_id", "mime": "mime", "fileCountSum": "requests", "totalFileSizeSum": "bytes"},
    ),
    "page_views_by_domain": ("pv_count", {"uriHost": "domain", "fileCount": "requests"}),
    "page_views_by_owner": ("pv_count_sum", {"userId": "owner_id", "pvCountSum": "requests"}),
    "browsers_by_domain": ("browser_count", {"uriHost": "domain", "name": "browser", "browserCount": "requests"}),
    "browsers_by_owner": ("browser_count_sum", {"userId": "owner_id", "name": "browser", "browserCountSum": "requests"}),
    "os_by_domain": ("os_count", {"uriHost": "domain", "userId": "owner_id", "os_name": "os", "osCount": "requests"}),
    "geo_by_owner": (
        "area_count_sum",
        {"userId": "owner_id", "countryCN": "province", "areaCN": "isp", "mimeIPCountSum": "requests"},
    ),
}
DASHBOARD_COLUMNS = (
    "index_name string, doc_type string, uriHost string, userId int, mime string, name string, os_name string, "
    "countryCN string, areaCN string, fileCount long, totalFileSize long, fileCountSum long, totalFileSizeSum long, "
    "pvCountSum long, browserCount long, browserCountSum long, osCount long, mimeIPCountSum long, "
    "add_time string, media_index string"
)


def dashboard_documents(reports: DataFrame, report: str) -> DataFrame:
    """The rows of one report of ``all_minute_reports`` as documents with their own fields only."""
    suffix, fields = DASHBOARD_DOCUMENTS[report]
    prefix = AREA_INDEX_PREFIX if suffix.startswith("area") else PORTAL_INDEX_PREFIX
    return reports.where(F.col("report") == report).select(
        _day_index(prefix),
        F.lit(TYPE_PREFIX + suffix).alias("doc_type"),
        *(F.col(column).alias(field) for field, column in fields.items()),
        F.col("minute").alias("add_time"),
        F.col("day").alias("media_index"),
    )
