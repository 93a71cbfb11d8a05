"""Micro-batch report and archive streams.

Reports aggregate **each micro-batch on its own** into per-minute partial
rows (no aggregation state across batches).  A record that arrives minutes
or hours after its event simply adds another partial row for its original
minute; ``merge_partials`` sums them.  A watermarked window aggregate would
instead drop such late records, so it is not used.  Every measure is
additive, so partials merged in any split equal the batch result.

Replays: the positions of all records seen so far are kept as bitmaps (see
``streaming.positions``), so a copy never counts twice and no record is ever
dropped as late.  Partials are written
with dynamic partition overwrite into ``day``/``batch_id`` folders, so a
batch replayed after a failure replaces its own partials instead of adding
to them.  Batch ids restart with a new checkpoint, so each store belongs to
exactly one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgelens.config import LOCAL_TZ
from edgelens.operators import reports as rep
from edgelens.operators.archive import to_archive_records
from edgelens.operators.documents import report_records
from edgelens.operators.enrich import add_client
from edgelens.operators.iprange import GeoIndex, geolocate
from edgelens.operators.owners import owner_dimension
from edgelens.operators.requests import structure_logs, valid_requests, validity
from edgelens.operators.summaries import response_summaries
from edgelens.operators.traffic import add_service_fields
from edgelens.schemas import POSITION
from edgelens.sinks.reports import publish_report, write_table
from edgelens.sources.archive import RECORD_END, archived_text
from edgelens.streaming.positions import remember, unseen

REPORT_TRIGGER = {"processingTime": "60 seconds"}
ARCHIVE_TRIGGER = {"processingTime": "300 seconds"}

OwnerLoader = Callable[[], DataFrame]


@dataclass
class BatchReport:
    """A per-batch report.

    ``prepare`` is stateless and runs on the stream *before* position
    de-duplication: it validates, labels and projects to the narrow columns
    the report needs (keeping the record position), so the
    de-duplication shuffle carries only those.  ``build`` turns one
    de-duplicated batch of prepared rows into partial report rows.
    """

    prepare: Callable[[DataFrame], DataFrame]
    build: Callable[[DataFrame, int], DataFrame]


def narrow_requests(
    level: str,
    columns: list[str],
    tz: str = LOCAL_TZ,
    derive: Callable[[DataFrame], DataFrame] | None = None,
    where=None,
    keep_rejects: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Stateless step: valid requests at ``level`` with only ``columns`` kept.

    With ``keep_rejects`` the records rejected at ``level`` stay in the
    stream too, carrying ``kafka_time``, their raw ``value`` and
    ``reject_reason`` (both NULL on valid rows), so a batch can quarantine
    them; ``split_rejects`` separates the two kinds again.
    """

    def prepare(records: DataFrame) -> DataFrame:
        rows = structure_logs(records, tz)
        if not keep_rejects:
            rows = valid_requests(rows, level)
            if derive is not None:
                rows = derive(rows)
            if where is not None:
                rows = rows.where(where)
            return rows.select(*POSITION, *columns)
        ok = validity(level)
        rows = rows.withColumn("_ok", ok)
        if derive is not None:
            rows = derive(rows)
        if where is not None:
            rows = rows.where(~F.col("_ok") | where)
        rejected = ~F.col("_ok")
        return rows.select(
            *POSITION,
            *columns,
            "_ok",
            F.when(rejected, F.col("kafka_time")).alias("_kafka_time"),
            F.when(rejected, F.col("value")).alias("_value"),
            F.when(rejected, F.col("reject_reason")).alias("_reason"),
        )

    return prepare


def split_rejects(batch: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``columns``, rejected records) of a prepared batch."""
    valid = batch.where("_ok").select(*columns)
    rejected = batch.where(~F.col("_ok")).select(
        *POSITION,
        F.col("_kafka_time").alias("kafka_time"),
        F.col("_value").alias("value"),
        F.col("_reason").alias("reject_reason"),
    )
    return valid, rejected


def quarantine_batch(rejected: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch's rejected records; a replayed batch replaces them."""
    write_table(
        rejected.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"], replace_partitions=True
    )


def gather_by_day(rows: DataFrame) -> DataFrame:
    """Bring the rows of each ``day`` together, in as many tasks as their bytes need.

    Without this every task would write a file for every day it has seen.  Spark
    splits large days and joins small ones by its advisory partition size.
    """
    return rows.hint("rebalance", "day") if "day" in rows.columns else rows.hint("rebalance")


def _start(
    records: DataFrame,
    per_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict,
    name: str | None,
) -> StreamingQuery:
    """Run ``per_batch`` on the records of each batch that no earlier batch had.

    The positions are kept beside Spark's own files in ``checkpoint``: the two
    belong together.
    """
    positions = f"{checkpoint.rstrip('/')}/positions"

    def once(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        fresh = unseen(rows, positions, batch_id).persist()
        try:
            per_batch(fresh, batch_id)
            remember(fresh, positions, batch_id)
        finally:
            fresh.unpersist()
            rows.unpersist()

    writer = records.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def stream_report(
    records: DataFrame,
    report: BatchReport,
    store: str,
    checkpoint: str,
    by_day: bool = True,
    trigger: dict | None = None,
    name: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Write one report's per-batch partials to ``store``.

    ``report.prepare`` narrows the raw record stream; ``report.build``
    turns one de-duplicated batch into partial rows.  They land in
    ``day=/batch_id=`` folders
    (``batch_id=`` only when ``by_day`` is false; ``partition_by`` adds
    leading partition columns such as ``report``).
    """
    parts = list(partition_by or []) + (["day", "batch_id"] if by_day else ["batch_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        partial = report.build(batch, batch_id)
        partial = gather_by_day(partial).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_table(partial, store, parts, replace_partitions=True)

    return _start(report.prepare(records), per_batch, checkpoint, trigger or REPORT_TRIGGER, name)


# ------------------------------------------------------- per-batch reports


def domain_request_partials(tz: str = LOCAL_TZ) -> BatchReport:
    """Requests per (domain, minute) of one batch, level count."""
    return BatchReport(
        narrow_requests("count", ["domain", "minute"], tz),
        lambda batch, batch_id: rep.requests_by_domain(batch),
    )


def known_owner_partials(load_owners: OwnerLoader, tz: str = LOCAL_TZ) -> BatchReport:
    """Requests per (real owner, minute) of one batch.

    The owner table is re-read for every batch, and owners are attached to
    the batch's per-domain counts rather than to its requests.
    """

    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        owned = rep.owned_domain_requests(rep.requests_by_domain(batch), owner_dimension(load_owners()))
        return rep.requests_by_known_owner(owned)

    return BatchReport(narrow_requests("count", ["domain", "minute"], tz), build)


def bandwidth_partials(tz: str = LOCAL_TZ) -> BatchReport:
    """Summed non-zero bytes per (domain, minute) of one batch.

    Integer bytes are stored; bytes per second are derived after merging,
    so split batches cannot differ from the batch result in the last digit.
    A bad size rejects the line (level bytes) instead of failing the job.
    """

    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("domain", "minute").agg(F.sum("bytes").cast("long").alias("bytes"))

    return BatchReport(
        narrow_requests("bytes", ["domain", "minute", "bytes"], tz, where=F.col("bytes") != 0), build
    )


def publish_request_reports(
    records: DataFrame,
    load_owners: OwnerLoader,
    topic: str,
    checkpoint: str,
    kafka_servers: str | None = None,
    path: str | None = None,
    trigger: dict | None = None,
    tz: str = LOCAL_TZ,
    name: str | None = None,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Production stream: domain and owner request counts to one topic.

    Each batch validates at level full, counts per (domain, minute), then
    rolls those counts up per owner (owner table re-read per batch; unowned
    traffic is one group) and publishes both as JSON records.  Without
    Kafka, records go to ``path/topic/batch_id=N`` text folders, replaced on
    replay.  A Kafka topic gets the records of a batch that is repeated after a
    failure again; each carries its ``batchId``, so readers can drop the
    repeats.  With ``quarantine`` the records rejected at level full are kept
    apart in that table.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if quarantine:
            batch, rejected = split_rejects(batch, ["domain", "minute"])
            quarantine_batch(rejected, quarantine, batch_id)
        domain_counts = rep.requests_by_domain(batch).persist()
        try:
            owner_counts = rep.requests_by_owner(domain_counts, owner_dimension(load_owners()))
            values = report_records("ip_totalcount", domain_counts, batch_id).unionByName(
                report_records("ip_totalcount_sum", owner_counts, batch_id)
            )
            if kafka_servers:
                publish_report(values, topic, kafka_servers=kafka_servers)
            else:
                values.write.mode("overwrite").text(f"{path.rstrip('/')}/{topic}/batch_id={batch_id}")
        finally:
            domain_counts.unpersist()

    if not kafka_servers and not path:
        raise ValueError("either kafka_servers or path is required")
    prepared = narrow_requests("full", ["domain", "minute"], tz, keep_rejects=bool(quarantine))(records)
    return _start(prepared, per_batch, checkpoint, trigger or REPORT_TRIGGER, name)


def all_report_partials(load_owners: OwnerLoader, geo: GeoIndex, tz: str = LOCAL_TZ) -> BatchReport:
    """Every delivered per-minute report of one batch, from one parse.

    Records are validated at level full and labelled before de-duplication
    (client labels are a native expression, the range lookup a broadcast
    join against the prebuilt ``geo`` index); per batch the owner table is
    re-read and four breakdowns of the batch yield all twelve reports as
    long rows (see ``reports.all_minute_reports``).
    """

    def derive(rows: DataFrame) -> DataFrame:
        return geolocate(add_client(rows), geo)

    columns = ["domain", "minute", "bytes", "mime", "browser", "os", "province", "isp"]

    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        return rep.all_minute_reports(batch.select(*columns), owner_dimension(load_owners()))

    return BatchReport(narrow_requests("full", columns, tz, derive=derive), build)


def response_time_partials(tz: str = LOCAL_TZ) -> BatchReport:
    """Requests, response times and clients per (domain, day) of one batch, as mergeable sketches."""
    return BatchReport(
        narrow_requests("bytes", ["domain", "day", "elapsed_ms", "client_ip"], tz, derive=add_service_fields),
        lambda batch, batch_id: response_summaries(batch),
    )


# ----------------------------------------------------------------- archive


def archive_stream(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    tz: str = LOCAL_TZ,
    name: str | None = None,
) -> StreamingQuery:
    """Archive raw lines as text, one folder per local event day.

    Each batch has a folder of its own inside the day's, so no batch overwrites
    another, and one that is repeated after a failure replaces its own lines.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = gather_by_day(archived_text(batch)).select("value", "day", F.lit(batch_id).alias("batch_id"))
        writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.option("lineSep", RECORD_END).partitionBy("day", "batch_id").text(path)

    narrowed = to_archive_records(structure_logs(records, tz), keep=POSITION)
    return _start(narrowed, per_batch, checkpoint, trigger or ARCHIVE_TRIGGER, name)


def archive_stream_per_batch(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    tz: str = LOCAL_TZ,
    name: str | None = None,
) -> StreamingQuery:
    """Archive variant: ``path/batch_id=N/day=D/`` text folders per batch.

    A replayed batch rewrites its own ``batch_id`` folder.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = gather_by_day(archived_text(batch)).select("value", "day")
        lines.write.mode("overwrite").option("lineSep", RECORD_END).partitionBy("day").text(
            f"{path.rstrip('/')}/batch_id={batch_id}"
        )

    narrowed = to_archive_records(structure_logs(records, tz), keep=POSITION)
    return _start(narrowed, per_batch, checkpoint, trigger or REPORT_TRIGGER, name)
