"""The log topic, read as a table (backfills, tests) or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.schemas import LOG_RECORD


def read_log_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed topic records ``[topic, kafka_partition, kafka_offset, kafka_time, value]``."""
    return spark.read.schema(LOG_RECORD).format(fmt).load(path)


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    """Records landed with ``sinks.reports.land_records`` (bucketed on position)."""
    return spark.table(table).select(*[f.name for f in LOG_RECORD.fields])


def read_log_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    kafka_servers: str | None = None,
    topics: str | None = None,
    spread: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of topic records with the ``LOG_RECORD`` columns.

    With ``kafka_servers`` and a comma-separated ``topics`` list the records
    come from Kafka (the connector must be on the classpath); the value is
    decoded as UTF-8 text and the key is ignored.  Otherwise ``path`` is a
    folder (or glob) of landed record files read with the file source;
    ``options`` such as ``maxFilesPerTrigger`` pass through.

    ``spread`` asks Kafka to split offset ranges into at least that many tasks
    per micro-batch (``minPartitions``), so that parsing is not left to as few
    tasks as there are topic partitions.  Files set their own splits.
    """
    opts = dict(options or {})
    if kafka_servers and spread:
        opts.setdefault("minPartitions", str(spread))
    if kafka_servers:
        if not topics:
            raise ValueError("topics are required with kafka_servers")
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topics)
            .options(**opts)
            .load()
        )
        return raw.select(
            F.col("topic"),
            F.col("partition").cast("int").alias("kafka_partition"),
            F.col("offset").cast("long").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_time"),
            F.col("value").cast("string").alias("value"),
        )
    if not path:
        raise ValueError("either path or kafka_servers is required")
    return spark.readStream.schema(LOG_RECORD).format(fmt).options(**opts).load(path)
