"""Per-minute and per-day traffic reports.

Every report is a hash aggregation with a map-side partial step, so even
the hottest domain reaches the shuffle as one partial row per task and
key.  Owner reports never re-read requests: they roll up the matching
domain report after attaching owners to its (much smaller) rows, since the
owner depends only on the domain.  ``day`` is always the first eight
characters of ``minute`` and is derived after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgelens.operators.owners import add_owner

PAGE_MIME = "text/html"


def _day_of(minute: str = "minute") -> Column:
    return F.substring(F.col(minute), 1, 8).alias("day")


def _count() -> Column:
    return F.count(F.lit(1))


def requests_by_domain(requests: DataFrame) -> DataFrame:
    """``[domain, minute, day, requests]``: requests per domain and minute."""
    return (
        requests.groupBy("domain", "minute")
        .agg(_count().alias("requests"))
        .select("domain", "minute", _day_of(), "requests")
    )


def file_types_by_domain(requests: DataFrame) -> DataFrame:
    """``[domain, mime, minute, day, requests, bytes]``; MIME as written."""
    return (
        requests.groupBy("domain", "mime", "minute")
        .agg(_count().alias("requests"), F.sum("bytes").cast("long").alias("bytes"))
        .select("domain", "mime", "minute", _day_of(), "requests", "bytes")
    )


def page_views_by_domain(requests: DataFrame) -> DataFrame:
    """``[domain, minute, day, page_views]``: MIME exactly ``text/html``."""
    return (
        requests.where(F.col("mime") == F.lit(PAGE_MIME))
        .groupBy("domain", "minute")
        .agg(_count().alias("page_views"))
        .select("domain", "minute", _day_of(), "page_views")
    )


def browsers_by_domain(enriched: DataFrame) -> DataFrame:
    """``[domain, browser, minute, day, requests]``."""
    return (
        enriched.groupBy("domain", "browser", "minute")
        .agg(_count().alias("requests"))
        .select("domain", "browser", "minute", _day_of(), "requests")
    )


def os_by_domain(enriched: DataFrame, owner_dim: DataFrame) -> DataFrame:
    """``[domain, owner_id, os, minute, day, requests]``.

    The owner rides along because it depends only on the domain; it is
    attached to the aggregated rows rather than to every request.
    """
    counts = enriched.groupBy("domain", "os", "minute").agg(_count().alias("requests"))
    return add_owner(counts, owner_dim).select(
        "domain", "owner_id", "os", "minute", _day_of(), "requests"
    )


def geo_by_domain(enriched: DataFrame) -> DataFrame:
    """``[domain, province, isp, minute, day, requests]``."""
    return (
        enriched.groupBy("domain", "province", "isp", "minute")
        .agg(_count().alias("requests"))
        .select("domain", "province", "isp", "minute", _day_of(), "requests")
    )


def bandwidth_by_domain(requests: DataFrame) -> DataFrame:
    """``[domain, minute, bytes, bytes_per_sec]``; zero-byte rows excluded.

    A minute whose requests all have zero bytes therefore has no row.
    """
    return (
        requests.where(F.col("bytes") != 0)
        .groupBy("domain", "minute")
        .agg(F.sum("bytes").cast("long").alias("bytes"))
        .select("domain", "minute", "bytes", (F.col("bytes") / F.lit(60)).alias("bytes_per_sec"))
    )


def distinct_clients_by_domain(requests: DataFrame) -> DataFrame:
    """``[domain, minute, day, clients, requests]``: exact distinct addresses.

    Planned as an expand-free two-step aggregation: first on (domain,
    minute, client_ip), which spreads the hot domain over its many clients,
    then per (domain, minute).
    """
    per_client = requests.groupBy("domain", "minute", "client_ip").agg(_count().alias("_n"))
    return (
        per_client.groupBy("domain", "minute")
        .agg(F.count("client_ip").alias("clients"), F.sum("_n").alias("requests"))
        .select(
            "domain",
            "minute",
            _day_of(),
            F.col("clients").cast("long").alias("clients"),
            F.col("requests").cast("long").alias("requests"),
        )
    )


def client_sketches_by_domain(requests: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """``[domain, day, client_sketch, requests]``: one HLL sketch per domain-day.

    With ``lg_config_k=12`` (4,096 registers) the relative standard error is
    about 1.6%.  Sketches are built with map-side partial merges, so a hot
    domain never brings its addresses to one task, and stored daily sketches
    can be merged for any period without rescanning requests.
    """
    return requests.groupBy("domain", "day").agg(
        F.hll_sketch_agg(F.col("client_ip"), lg_config_k).alias("client_sketch"),
        _count().alias("requests"),
    )


def distinct_clients_by_domain_approx(requests: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """``[domain, day, clients_estimate, requests]`` from HLL sketches (at least 1)."""
    return client_sketches_by_domain(requests, lg_config_k).select(
        "domain",
        "day",
        F.greatest(F.hll_sketch_estimate("client_sketch"), F.lit(1)).cast("long").alias("clients_estimate"),
        "requests",
    )


def distinct_clients_over_period(sketches: DataFrame) -> DataFrame:
    """``[domain, first_day, last_day, clients_estimate, requests]`` per domain.

    Merges the daily sketches of ``client_sketches_by_domain`` over all the
    days they cover: a client seen on several days counts once.
    """
    return sketches.groupBy("domain").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.greatest(F.hll_sketch_estimate(F.hll_union_agg("client_sketch")), F.lit(1))
        .cast("long")
        .alias("clients_estimate"),
        F.sum("requests").cast("long").alias("requests"),
    )


def daily_traffic_by_domain(requests: DataFrame) -> DataFrame:
    """``[domain, day, requests, bytes, page_views]`` per local day."""
    return requests.groupBy("domain", "day").agg(
        _count().alias("requests"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.count(F.when(F.col("mime") == F.lit(PAGE_MIME), F.lit(1))).alias("page_views"),
    )


def roll_up_to_owner(
    domain_rows: DataFrame,
    owner_dim: DataFrame,
    keys: list[str],
    measures: list[str],
    known_only: bool = False,
) -> DataFrame:
    """Sum a domain report's ``measures`` per owner and ``keys``.

    Domains without an owner entry form one NULL-owner group (unless
    ``known_only``, which also drops owner 0).
    """
    with_owner = add_owner(domain_rows, owner_dim, known_only=known_only)
    return with_owner.groupBy("owner_id", *keys).agg(
        *[F.sum(m).cast("long").alias(m) for m in measures]
    )


def requests_by_owner(domain_counts: DataFrame, owner_dim: DataFrame) -> DataFrame:
    """``[owner_id, minute, day, requests]``; unowned traffic is one group."""
    return roll_up_to_owner(domain_counts, owner_dim, ["minute"], ["requests"]).select(
        "owner_id", "minute", _day_of(), "requests"
    )


def file_types_by_owner(file_types: DataFrame, owner_dim: DataFrame) -> DataFrame:
    """``[owner_id, mime, minute, day, requests, bytes]``."""
    return roll_up_to_owner(file_types, owner_dim, ["mime", "minute"], ["requests", "bytes"]).select(
        "owner_id", "mime", "minute", _day_of(), "requests", "bytes"
    )


def page_views_by_owner(page_views: DataFrame, owner_dim: DataFrame) -> DataFrame:
    """``[owner_id, minute, day, page_views]``, filtered on MIME upstream."""
    return roll_up_to_owner(page_views, owner_dim, ["minute"], ["page_views"]).select(
        "owner_id", "minute", _day_of(), "page_views"
    )


def browsers_by_owner(browsers: DataFrame, owner_dim: DataFrame) -> DataFrame:
    """``[owner_id, browser, minute, day, requests]``."""
    return roll_up_to_owner(browsers, owner_dim, ["browser", "minute"], ["requests"]).select(
        "owner_id", "browser", "minute", _day_of(), "requests"
    )


def os_by_owner(os_rows: DataFrame) -> DataFrame:
    """``[owner_id, os, minute, day, requests]`` from ``os_by_domain`` rows."""
    return (
        os_rows.groupBy("owner_id", "os", "minute")
        .agg(F.sum("requests").cast("long").alias("requests"))
        .select("owner_id", "os", "minute", _day_of(), "requests")
    )


def geo_by_owner(geo: DataFrame, owner_dim: DataFrame) -> DataFrame:
    """``[owner_id, province, isp, minute, day, requests]``."""
    return roll_up_to_owner(geo, owner_dim, ["province", "isp", "minute"], ["requests"]).select(
        "owner_id", "province", "isp", "minute", _day_of(), "requests"
    )


def owned_domain_requests(domain_counts: DataFrame, owner_dim: DataFrame) -> DataFrame:
    """``[domain, owner_id, minute, day, requests]`` for real customers only."""
    return add_owner(domain_counts, owner_dim, known_only=True).select(
        "domain", "owner_id", "minute", "day", "requests"
    )


def requests_by_known_owner(owned: DataFrame) -> DataFrame:
    """``[owner_id, minute, day, requests]``: no NULL owner, no owner 0."""
    return (
        owned.groupBy("owner_id", "minute")
        .agg(F.sum("requests").cast("long").alias("requests"))
        .select("owner_id", "minute", _day_of(), "requests")
    )


def bandwidth_by_owner(bandwidth: DataFrame, owner_dim: DataFrame) -> DataFrame:
    """``[owner_id, minute, bytes, bytes_per_sec]`` from summed domain bytes."""
    return roll_up_to_owner(bandwidth, owner_dim, ["minute"], ["bytes"]).select(
        "owner_id", "minute", "bytes", (F.col("bytes") / F.lit(60)).alias("bytes_per_sec")
    )


def daily_traffic_by_owner(daily: DataFrame, owner_dim: DataFrame) -> DataFrame:
    """``[owner_id, day, requests, bytes, page_views]``."""
    return roll_up_to_owner(daily, owner_dim, ["day"], ["requests", "bytes", "page_views"])


def unowned_domain_traffic(requests: DataFrame, owner_dim: DataFrame) -> DataFrame:
    """``[domain, day, owner_id, requests]`` for domains with no real owner."""
    per_day = requests.groupBy("domain", "day").agg(_count().alias("requests"))
    return (
        add_owner(per_day, owner_dim)
        .where(F.col("owner_id").isNull() | (F.col("owner_id") == 0))
        .select("domain", "day", "owner_id", "requests")
    )


def merge_partials(partials: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Sum per-batch partial rows into one final row per report key.

    Idempotent: merging merged rows again changes nothing.
    """
    return partials.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


# ------------------------------------------------------ all reports at once

_KEYS = ["domain", "owner_id", "mime", "browser", "os", "province", "isp"]

# The breakdowns counted from the requests, each with the columns it adds to
# domain and minute, and the reports it feeds with their own keys.
_BREAKDOWNS = [
    (
        ["mime"],
        {
            "file_types_by_domain": ["domain", "mime"],
            "file_types_by_owner": ["owner_id", "mime"],
            "requests_by_domain": ["domain"],
            "requests_by_owner": ["owner_id"],
            "page_views_by_domain": ["domain"],
            "page_views_by_owner": ["owner_id"],
        },
    ),
    (["browser"], {"browsers_by_domain": ["domain", "browser"], "browsers_by_owner": ["owner_id", "browser"]}),
    (["os"], {"os_by_domain": ["domain", "owner_id", "os"], "os_by_owner": ["owner_id", "os"]}),
    (
        ["province", "isp"],
        {"geo_by_domain": ["domain", "province", "isp"], "geo_by_owner": ["owner_id", "province", "isp"]},
    ),
]

ALL_REPORT_COLUMNS = ["report"] + _KEYS + ["minute", "day", "requests", "bytes"]


def _share(report: str, keys: list[str]) -> Column:
    """What one breakdown row adds to ``report``; NULL when it adds nothing."""
    columns = {key: F.col(key) if key in keys else F.lit(None) for key in _KEYS}
    columns["bytes"] = F.col("bytes") if report.startswith("file_types") else F.lit(None)
    types = {"owner_id": "int", "bytes": "long"}
    share = F.struct(
        F.lit(report).alias("report"), *[c.cast(types.get(name, "string")).alias(name) for name, c in columns.items()]
    )
    return F.when(F.col("mime") == F.lit(PAGE_MIME), share) if report.startswith("page_views") else share


def all_minute_reports(enriched: DataFrame, owner_dim: DataFrame) -> DataFrame:
    """All twelve per-minute reports, per domain and per owner, in one pass.

    ``enriched`` has ``domain, minute, bytes, mime, browser, os, province,
    isp``.  Requests are counted once in four breakdowns per domain and minute
    (MIME type, browser, system, place), with map-side partials.  Owners are
    attached to those counts, and every report is summed from the breakdown
    that has its keys.  The result is long: ``report`` names the report, its
    keys are filled and the other key columns are NULL; ``requests`` holds page
    views for the page-view reports and ``bytes`` is set only for the file-type
    reports.
    """
    grain = ["domain", "minute"]
    added = [column for columns, _ in _BREAKDOWNS for column in columns]
    counts = enriched.groupingSets([grain + columns for columns, _ in _BREAKDOWNS], *grain, *added).agg(
        _count().alias("requests"),
        F.sum("bytes").alias("bytes"),
        *[F.grouping(columns[0]).alias(f"_without_{columns[0]}") for columns, _ in _BREAKDOWNS],
    )
    owned = add_owner(counts, owner_dim)
    shares = F.coalesce(
        *[
            F.when(F.col(f"_without_{columns[0]}") == 0, F.array(*[_share(*report) for report in reports.items()]))
            for columns, reports in _BREAKDOWNS
        ]
    )
    return (
        owned.select("minute", "requests", F.inline(shares))
        .where(F.col("report").isNotNull())
        .groupBy("report", *_KEYS, "minute")
        .agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
        .withColumn("day", _day_of())
        .select(*ALL_REPORT_COLUMNS)
    )
