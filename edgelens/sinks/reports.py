"""Report stores, search-index documents, quarantine and topic records.

Without a search-index connector on the classpath, a "report store" is a
Parquet table whose partition folders play the role of the per-day
indices; with one, ``write_documents(..., fmt="es")`` routes each document
to the index named in its row.  Writes that must be repeatable (backfills,
replayed micro-batches) use dynamic partition overwrite, so a rerun
replaces exactly the partitions it produces and nothing else.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgelens.config import fresh_folder
from edgelens.operators.reports import merge_partials


def _read_back(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    # Partition columns come back last; restore the written column order.
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path).select(*df.columns)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    replace_partitions: bool = False,
    fmt: str = "parquet",
) -> None:
    """Append ``df`` to a table, or replace only the partitions it writes."""
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.save(path)


def write_quarantine(rejected: DataFrame, path: str | None = None) -> DataFrame:
    """Store rejected records in their own table and return it as stored."""
    target = path or fresh_folder(rejected.sparkSession, "quarantine")
    write_table(rejected, target)
    return _read_back(rejected, target)


def write_report(
    report: DataFrame, path: str, by_day: bool = True, replace: bool = False
) -> DataFrame:
    """Write a report routed by ``day`` (or to one fixed store) and read it back.

    ``replace=True`` replaces the days present in ``report`` and keeps all
    other days, so rerunning a day's job does not double its counts.
    """
    write_table(report, path, ["day"] if by_day else None, replace_partitions=replace)
    return _read_back(report, path)


def _compacted_rows(partials: DataFrame, compacted: str) -> DataFrame:
    """Rows of the table ``compacted``: none before its first day is merged."""
    try:
        return partials.sparkSession.read.schema(partials.schema).parquet(compacted)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return partials.limit(0)


def compact_day(partials: DataFrame, compacted: str, day: str, keys: list[str], measures: list[str]) -> None:
    """Merge the partial rows of ``day``, one for each key, into the table ``compacted``.

    A stream leaves a few files per batch, which add up to thousands a day.  The
    merged rows carry the last ``batch_id`` that went into them, so
    ``current_report`` neither loses nor repeats rows that arrive later.
    Running it again merges the rows merged before with those of later batches
    only.  So the stream's own files may be expired once their day is compacted.
    """
    closed = _compacted_rows(partials, compacted).where(F.col("day") == day)
    through = closed.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    late = partials.where((F.col("day") == day) & (F.col("batch_id") > through))
    last = late.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    rows = closed.where(F.col("batch_id") == through).unionByName(late.where(F.col("batch_id") <= last))
    merged = merge_partials(rows, [k for k in keys if k != "day"], measures)
    merged.write.mode("overwrite").parquet(f"{compacted.rstrip('/')}/day={day}/batch_id={last}")


def current_report(partials: DataFrame, compacted: str, keys: list[str], measures: list[str]) -> DataFrame:
    """The report summed from compacted days and the partial rows not in them yet.

    Both tables are cut to the folders needed: only (day, last batch) of the
    compacted days, a few for each day, come to the driver.
    """
    closed = _compacted_rows(partials, compacted)
    last = {r["day"]: r["last"] for r in closed.groupBy("day").agg(F.max("batch_id").alias("last")).collect()}
    if not last:
        return merge_partials(partials, keys, measures)
    known = F.create_map(*(F.lit(v) for entry in last.items() for v in entry))
    through = F.coalesce(F.try_element_at(known, F.col("day")), F.lit(-1))
    rows = closed.where(F.col("batch_id") == through).unionByName(partials.where(F.col("batch_id") > through))
    return merge_partials(rows, keys, measures)


def write_documents(
    docs: DataFrame,
    target: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write documents to the index named in ``index_name`` of each row.

    ``fmt="es"`` uses the search-index connector with a per-row resource
    pattern (``{index_name}/{doc_type}``) and writes only the document
    fields, with no document id.  Other formats store the documents partitioned by index
    and type, and return them as stored.
    """
    if fmt == "es":
        (
            docs.write.format("es")
            .options(**(options or {}))
            .option("es.resource", target if "{" in target else "{index_name}/{doc_type}")
            .option("es.mapping.exclude", "index_name,doc_type")
            .mode("append")
            .save()
        )
        return docs
    write_table(docs, target, ["index_name", "doc_type"])
    return _read_back(docs, target, fmt)


def publish_report(
    records: DataFrame,
    topic: str,
    kafka_servers: str | None = None,
    path: str | None = None,
) -> None:
    """Send ``value`` records to a topic, without a key.

    With ``kafka_servers`` the Kafka sink is used (connector required);
    otherwise the records are appended as text lines under ``path/topic``,
    which keeps the same one-record-per-line payload for tests and replays.
    """
    values = records.select(F.col("value").cast("string").alias("value"))
    if kafka_servers:
        values.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option(
            "topic", topic
        ).save()
        return
    if not path:
        raise ValueError("either kafka_servers or path is required")
    values.write.mode("append").text(f"{path.rstrip('/')}/{topic}")


def land_records(records: DataFrame, table: str, buckets: int) -> None:
    """Append topic records to a table bucketed on the record position.

    Every copy of a record lands in the same bucket, so jobs that read the
    table de-duplicate records without a shuffle, and hashing the whole
    position keeps buckets even when one topic partition is busy.
    """
    records.write.mode("append").bucketBy(buckets, "topic", "kafka_partition", "kafka_offset").saveAsTable(table)
