"""Batch jobs over the landed topic records and the dimension tables.

Each function takes ``(spark, folder)`` and returns the finished result.
Request-level jobs validate, derive and project before the one shuffle that
removes replayed copies (hashed on the record position, so it is even
whatever the domain skew); reports then aggregate with map-side partial
steps.  Owner reports attach owners to aggregated domain rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.operators import reports as rep
from edgelens.operators.enrich import (
    ENRICHED_COLUMNS,
    add_client,
    client_labels as classify_agents,
)
from edgelens.operators.iprange import geolocate
from edgelens.operators.iprange import ip_range_overlaps as range_overlap_pairs
from edgelens.operators.iprange import search_ip_ranges
from edgelens.operators.owners import add_owner
from edgelens.operators.owners import owner_conflicts as conflicting_owners
from edgelens.operators.requests import (
    dedupe_positions,
    reject_reason_counts as count_outcomes,
    rejected_requests,
    request_rows,
    structure_logs,
    unwrap_envelopes as unwrap,
    valid_requests,
)
from edgelens.config import fresh_folder, materialize
from edgelens.operators import documents as docs
from edgelens.plans.inputs import BANDWIDTH_INDEX, RANGE_SEARCH_TEXT, VENDOR_PLACEHOLDER, Inputs
from edgelens.schemas import POSITION
from edgelens.sinks.reports import write_documents, write_quarantine, write_table

STRUCTURED_COLUMNS = POSITION + [
    "edge_host",
    "event_time",
    "minute",
    "day",
    "client_ip",
    "bytes",
    "url",
    "domain",
    "mime",
    "user_agent",
    "reject_reason",
]


# ---------------------------------------------------------------- records


def unwrap_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Access line and edge host of every record, one row per position."""
    cols = POSITION + ["kafka_time", "message", "edge_host"]
    return dedupe_positions(unwrap(Inputs(spark, folder).records()).select(*cols))


def structured_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as one typed request row, or with its reject reason."""
    return dedupe_positions(structure_logs(Inputs(spark, folder).records()).select(*STRUCTURED_COLUMNS))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Records failing full validation, raw value and first reason kept.

    The rows are written to a quarantine table (a fresh folder under the
    checkpoint location) and read back from there.
    """
    cols = POSITION + ["kafka_time", "value", "reject_reason"]
    rejected = dedupe_positions(
        rejected_requests(structure_logs(Inputs(spark, folder).records()), "full").select(*cols)
    )
    return write_quarantine(rejected)


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records received per local day, split by validation outcome."""
    rows = structure_logs(Inputs(spark, folder).records()).select(*POSITION, "kafka_time", "reject_reason")
    return count_outcomes(dedupe_positions(rows))


def client_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Browser and OS labels for each distinct agent of valid requests."""
    valid = valid_requests(structure_logs(Inputs(spark, folder).records()), "full")
    return classify_agents(valid)


# ------------------------------------------------------------- dimensions


def owner_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One owner per exact domain string; the greatest owner id wins."""
    return Inputs(spark, folder).owner_dim()


def owner_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Domains listed with more than one owner, and the owner kept."""
    return conflicting_owners(Inputs(spark, folder).owners())


def ip_range_dimension(spark: SparkSession, folder: str, placeholder: str = VENDOR_PLACEHOLDER) -> DataFrame:
    """Numeric ranges with the vendor placeholder blanked and overlaps flagged."""
    return Inputs(spark, folder).range_dim(placeholder)


def ip_range_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of ranges that share at least one address."""
    return range_overlap_pairs(Inputs(spark, folder).range_dim())


def location_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Province and ISP names and codes for every label pair of the ranges."""
    inputs = Inputs(spark, folder)
    return inputs.labels(inputs.parsed_ranges())


def ip_range_search(spark: SparkSession, folder: str, text: str = RANGE_SEARCH_TEXT) -> DataFrame:
    """Ranges whose location or carrier contains ``text``, bounds dotted."""
    return search_ip_ranges(Inputs(spark, folder).parsed_ranges(), text)


# ------------------------------------------------------ enriched requests


def requests_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid request with its owner; unowned domains keep NULL."""
    inputs = Inputs(spark, folder)
    rows = request_rows(inputs.records(), "full", ["domain", "minute"])
    return add_owner(rows, inputs.owner_dim()).select(
        *POSITION, "domain", "minute", "owner_id"
    )


def geolocated_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid request's client located in the range table, or not."""
    inputs = Inputs(spark, folder)
    geo = inputs.geo_index(labelled=False)
    rows = request_rows(
        inputs.records(), "full", ["client_ip", "ip_number", "location", "carrier"],
        derive=lambda df: geolocate(df, geo),
    )
    return rows.select(*POSITION, "client_ip", "ip_number", "location", "carrier")


def _enriched(inputs: Inputs, columns: list[str]) -> DataFrame:
    """Deduplicated full-level requests with client and location labels.

    Client labels and the two broadcast lookups (range, labels) are map-side
    steps, so they run before the deduplicating shuffle, which then carries
    only ``columns``.  Owners are attached later, to aggregated rows.
    """
    geo = inputs.geo_index(labelled=True)

    def derive(df: DataFrame) -> DataFrame:
        return geolocate(add_client(df), geo)

    return request_rows(inputs.records(), "full", columns, inputs.tz, derive=derive)


def enriched_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The full enriched record: domain, time, size, type, client, owner, place."""
    inputs = Inputs(spark, folder)
    cols = [c for c in ENRICHED_COLUMNS if c not in POSITION and c != "owner_id"]
    rows = _enriched(inputs, cols)
    return add_owner(rows, inputs.owner_dim()).select(*ENRICHED_COLUMNS)


# -------------------------------------------------------- domain reports


def _count_rows(inputs: Inputs, columns: list[str]) -> DataFrame:
    return request_rows(inputs.records(), "count", columns, inputs.tz)


def _full_rows(inputs: Inputs, columns: list[str], where=None) -> DataFrame:
    return request_rows(inputs.records(), "full", columns, inputs.tz, where=where)


def requests_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per served domain and local minute (level count)."""
    return rep.requests_by_domain(_count_rows(Inputs(spark, folder), ["domain", "minute"]))


def file_types_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per domain, MIME type and local minute."""
    rows = _full_rows(Inputs(spark, folder), ["domain", "mime", "minute", "bytes"])
    return rep.file_types_by_domain(rows)


def page_views_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Page views (MIME exactly text/html) per domain and local minute."""
    rows = _full_rows(
        Inputs(spark, folder), ["domain", "minute", "mime"], where=F.col("mime") == F.lit(rep.PAGE_MIME)
    )
    return rep.page_views_by_domain(rows)


def browsers_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per domain, browser label and local minute."""
    inputs = Inputs(spark, folder)
    rows = request_rows(inputs.records(), "full", ["domain", "browser", "minute"], inputs.tz, derive=add_client)
    return rep.browsers_by_domain(rows)


def os_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per domain (with its owner), OS label and local minute."""
    inputs = Inputs(spark, folder)
    rows = request_rows(inputs.records(), "full", ["domain", "os", "minute"], inputs.tz, derive=add_client)
    return rep.os_by_domain(rows, inputs.owner_dim())


def geo_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per domain, client province, client ISP and local minute."""
    rows = _enriched(Inputs(spark, folder), ["domain", "province", "isp", "minute"])
    return rep.geo_by_domain(rows)


def bandwidth_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero response bytes per domain and minute, and bytes per second."""
    inputs = Inputs(spark, folder)
    rows = request_rows(
        inputs.records(), "bytes", ["domain", "minute", "bytes"], inputs.tz, where=F.col("bytes") != 0
    )
    return rep.bandwidth_by_domain(rows)


def distinct_clients_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct client addresses and requests per domain and minute."""
    rows = _count_rows(Inputs(spark, folder), ["domain", "minute", "client_ip"])
    return rep.distinct_clients_by_domain(rows)


def distinct_clients_by_domain_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct client estimate per domain and local day."""
    rows = _count_rows(Inputs(spark, folder), ["domain", "day", "client_ip"])
    return rep.distinct_clients_by_domain_approx(rows)


def distinct_clients_over_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct clients per domain over every day in the records.

    Daily sketches are merged, so a client seen on several days counts once;
    the same merge serves any longer period from stored daily sketches.
    """
    rows = _count_rows(Inputs(spark, folder), ["domain", "day", "client_ip"])
    return rep.distinct_clients_over_period(rep.client_sketches_by_domain(rows))


def daily_traffic_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Daily requests, bytes and page views per domain."""
    rows = _full_rows(Inputs(spark, folder), ["domain", "day", "bytes", "mime"])
    return rep.daily_traffic_by_domain(rows)


# --------------------------------------------------------- owner reports


def requests_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per owner and minute (full level); unowned traffic is one group."""
    inputs = Inputs(spark, folder)
    counts = rep.requests_by_domain(_full_rows(inputs, ["domain", "minute"]))
    return rep.requests_by_owner(counts, inputs.owner_dim())


def file_types_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per owner, MIME type and minute."""
    inputs = Inputs(spark, folder)
    domain_rows = rep.file_types_by_domain(_full_rows(inputs, ["domain", "mime", "minute", "bytes"]))
    return rep.file_types_by_owner(domain_rows, inputs.owner_dim())


def page_views_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per owner and minute, filtered on MIME text/html."""
    inputs = Inputs(spark, folder)
    rows = _full_rows(inputs, ["domain", "minute", "mime"], where=F.col("mime") == F.lit(rep.PAGE_MIME))
    return rep.page_views_by_owner(rep.page_views_by_domain(rows), inputs.owner_dim())


def browsers_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per owner, browser label and minute."""
    inputs = Inputs(spark, folder)
    rows = request_rows(inputs.records(), "full", ["domain", "browser", "minute"], inputs.tz, derive=add_client)
    return rep.browsers_by_owner(rep.browsers_by_domain(rows), inputs.owner_dim())


def os_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per owner, OS label and minute."""
    return rep.os_by_owner(os_by_domain(spark, folder))


def geo_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per owner, client province, client ISP and minute."""
    inputs = Inputs(spark, folder)
    domain_rows = rep.geo_by_domain(_enriched(inputs, ["domain", "province", "isp", "minute"]))
    return rep.geo_by_owner(domain_rows, inputs.owner_dim())


def all_minute_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All twelve per-minute reports in one pass over the requests.

    The batch twin of the main stream: four breakdowns per domain
    and minute, owners attached to them, every report summed from those.
    Long rows: ``report`` names the report and its key columns are filled.
    """
    inputs = Inputs(spark, folder)
    rows = _enriched(inputs, ["domain", "minute", "bytes", "mime", "browser", "os", "province", "isp"])
    return rep.all_minute_reports(rows, inputs.owner_dim())


def owned_domain_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Domain minute counts of real customers only, with the owner."""
    inputs = Inputs(spark, folder)
    counts = rep.requests_by_domain(_count_rows(inputs, ["domain", "minute"]))
    return rep.owned_domain_requests(counts, inputs.owner_dim())


def requests_by_known_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per real customer and minute; unowned and owner 0 dropped."""
    return rep.requests_by_known_owner(owned_domain_requests(spark, folder))


def bandwidth_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero bytes and bytes per second per owner and minute."""
    inputs = Inputs(spark, folder)
    return rep.bandwidth_by_owner(bandwidth_by_domain(spark, folder), inputs.owner_dim())


def daily_traffic_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Daily requests, bytes and page views per owner."""
    inputs = Inputs(spark, folder)
    return rep.daily_traffic_by_owner(daily_traffic_by_domain(spark, folder), inputs.owner_dim())


def unowned_domain_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Served domains with no real customer, per local day."""
    inputs = Inputs(spark, folder)
    return rep.unowned_domain_traffic(_count_rows(inputs, ["domain", "day"]), inputs.owner_dim())


# -------------------------------------------------------------- documents


def _indexed(spark: SparkSession, documents: DataFrame, target: str | None, purpose: str) -> DataFrame:
    return write_documents(documents, target or fresh_folder(spark, purpose))


def domain_request_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Per-domain minute counts written as documents to the index of their day."""
    rendered = docs.domain_request_documents(requests_by_domain(spark, folder))
    return _indexed(spark, rendered, target, "domain_request_documents")


def owner_request_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Per-customer minute counts written as documents to the index of their day."""
    rendered = docs.owner_request_documents(requests_by_known_owner(spark, folder))
    return _indexed(spark, rendered, target, "owner_request_documents")


def geo_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Per-domain province and ISP counts written to the geographic index of their day."""
    rendered = docs.geo_documents(geo_by_domain(spark, folder))
    return _indexed(spark, rendered, target, "geo_documents")


def bandwidth_documents(
    spark: SparkSession, folder: str, target: str | None = None, index_name: str = BANDWIDTH_INDEX
) -> DataFrame:
    """Per-domain minute bandwidth appended to one fixed index."""
    rendered = docs.bandwidth_documents(bandwidth_by_domain(spark, folder), index_name)
    return _indexed(spark, rendered, target, "bandwidth_documents")


def dashboard_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """File types, page views, browsers, systems and customer geography as documents.

    All eight kinds come from one pass over the requests.  Each is written to
    the index of its day with its own fields only; the result shows them side
    by side, with the fields of the other kinds null.
    """
    target = target or fresh_folder(spark, "dashboard_documents")
    reports = materialize(all_minute_reports(spark, folder), "minute-reports")
    for report in docs.DASHBOARD_DOCUMENTS:
        write_table(docs.dashboard_documents(reports, report), target, ["index_name", "doc_type"])
    columns = [column.split()[0] for column in docs.DASHBOARD_COLUMNS.split(", ")]
    return spark.read.schema(docs.DASHBOARD_COLUMNS).parquet(target).select(*columns)
