"""Owner table, IP range table and label vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.schemas import DOMAIN_OWNER, IP_RANGE, VOCABULARY


def load_owners(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    jdbc_url: str | None = None,
    table: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Raw ``[domain, owner_id]`` rows of the customer table.

    From a database with ``jdbc_url`` and ``table`` (only the two columns
    are selected, so the projection runs in the database), or from files at
    ``path``.  Credentials belong in ``properties``, never in code.  Call it
    once per run or per micro-batch so that owner changes are picked up.
    """
    if jdbc_url:
        if not table:
            raise ValueError("table is required with jdbc_url")
        raw = spark.read.jdbc(jdbc_url, table, properties=dict(properties or {}))
        return raw.select(
            F.col("domain").cast("string").alias("domain"),
            F.col("owner_id").cast("int").alias("owner_id"),
        )
    if not path:
        raise ValueError("either path or jdbc_url is required")
    return spark.read.schema(DOMAIN_OWNER).format(fmt).load(path)


def read_ip_ranges(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Vendor ``[begin_ip, end_ip, location, carrier]`` rows."""
    reader = spark.read.schema(IP_RANGE)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)


def read_vocabulary(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A ``[name, code]`` label vocabulary (province or ISP)."""
    return spark.read.schema(VOCABULARY).format(fmt).load(path)
