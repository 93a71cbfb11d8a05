"""Backfills: rebuild one archived day's reports from the day-partitioned archive.

The day is the only runtime argument.  Only that day's archive folder is
read (a partition filter on ``day``), the owner table is read once per run,
and results go to their own stores, partitioned by the backfilled day
(``backfill_day``), never into the live partial stores.  A rerun replaces
exactly the ``backfill_day=D`` partition, so counts never double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgelens.config import fresh_folder
from edgelens.operators import reports as rep
from edgelens.operators.enrich import add_client
from edgelens.operators.iprange import geolocate
from edgelens.operators.requests import structure_archive, valid_requests
from edgelens.plans.inputs import BACKFILL_DAY, Inputs
from edgelens.plans.live import archive_stream

ARCHIVE_REQUEST_COLUMNS = [
    "value",
    "edge_host",
    "event_time",
    "minute",
    "day",
    "client_ip",
    "bytes",
    "domain",
    "mime",
    "user_agent",
    "reject_reason",
]


def archive_day_lines(spark: SparkSession, folder: str, day: str = BACKFILL_DAY) -> DataFrame:
    """Every archived line of ``day``, repeats kept, read from that day only."""
    return Inputs(spark, folder).archive_day(day)


def structured_archive_requests(spark: SparkSession, folder: str, day: str = BACKFILL_DAY) -> DataFrame:
    """One typed request row (or reject reason) per archived line of ``day``."""
    return structure_archive(Inputs(spark, folder).archive_day(day)).select(*ARCHIVE_REQUEST_COLUMNS)


def _store_day(rows: DataFrame, store: str, day: str) -> DataFrame:
    """Replace partition ``backfill_day=day`` of ``store``, even by no rows, and read it back."""
    partition = f"{store.rstrip('/')}/backfill_day={day}"
    rows.write.mode("overwrite").parquet(partition)
    return rows.sparkSession.read.schema(rows.schema).parquet(partition)


def _archived_requests(inputs: Inputs, day: str, level: str) -> DataFrame:
    return valid_requests(structure_archive(inputs.archive_day(day)), level)


def backfill_domain_requests(
    spark: SparkSession,
    folder: str,
    day: str = BACKFILL_DAY,
    store: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Rebuild ``day``'s per-domain minute request counts (every archived row counts).

    ``archive`` is a text archive as the archiving stream writes it; without
    it the lines come from the folder's archive table.
    """
    inputs = Inputs(spark, folder, archive=archive, archive_format="text" if archive else "parquet")
    rows = _archived_requests(inputs, day, "count").select("domain", "minute")
    counts = rep.requests_by_domain(rows)
    return _store_day(counts, store or fresh_folder(spark, "backfill_domain_requests"), day)


def backfill_owner_requests(
    spark: SparkSession, folder: str, day: str = BACKFILL_DAY, store: str | None = None
) -> DataFrame:
    """Rebuild ``day``'s per-customer minute request counts (real owners only)."""
    inputs = Inputs(spark, folder)
    rows = _archived_requests(inputs, day, "count").select("domain", "minute")
    owned = rep.owned_domain_requests(rep.requests_by_domain(rows), inputs.owner_dim())
    counts = rep.requests_by_known_owner(owned)
    return _store_day(counts, store or fresh_folder(spark, "backfill_owner_requests"), day)


def backfill_domain_bandwidth(
    spark: SparkSession, folder: str, day: str = BACKFILL_DAY, store: str | None = None
) -> DataFrame:
    """Rebuild ``day``'s per-domain minute bandwidth from non-zero sizes."""
    inputs = Inputs(spark, folder)
    rows = _archived_requests(inputs, day, "bytes").select("domain", "minute", "bytes")
    bandwidth = rep.bandwidth_by_domain(rows)
    return _store_day(bandwidth, store or fresh_folder(spark, "backfill_domain_bandwidth"), day)


def backfill_all_reports(
    spark: SparkSession, folder: str, day: str = BACKFILL_DAY, store: str | None = None
) -> DataFrame:
    """Rebuild every per-minute report of one archived day, for days the main
    stream missed.

    The archived lines of ``day`` are parsed at level full (every archived
    row counts, repeats included, as in the other backfills), labelled with
    client and location, and all twelve reports are derived in one
    pass (see ``reports.all_minute_reports``).  The long rows
    replace the ``backfill_day=day`` partition of ``store``.
    """
    inputs = Inputs(spark, folder)
    geo = inputs.geo_index(labelled=True)
    rows = _archived_requests(inputs, day, "full")
    located = geolocate(add_client(rows), geo).select(
        "domain", "minute", "bytes", "mime", "browser", "os", "province", "isp"
    )
    reports = rep.all_minute_reports(located, inputs.owner_dim())
    return _store_day(reports, store or fresh_folder(spark, "backfill_all_reports"), day)


def archive_then_backfill(
    spark: SparkSession, folder: str, day: str = "20250620", root: str | None = None
) -> DataFrame:
    """Archive the log stream, then rebuild one day's request counts from that archive.

    With the same ``root`` a later run archives only records that are new, and
    replaces the stored report of ``day``.
    """
    root = (root or fresh_folder(spark, "archive_then_backfill")).rstrip("/")
    archive_stream(spark, folder, root=root)
    return backfill_domain_requests(spark, folder, day, f"{root}/report", f"{root}/archive")
