"""The day-partitioned archive of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.schemas import ARCHIVE_LINE

# Ends each record of a text archive.  A record may hold line breaks of its own,
# so a line break alone does not end one.
RECORD_END = "\u001e\n"

# Archived text never holds the first character of ``RECORD_END``: it and the
# escape character itself are written as the escape character and a digit.
ESCAPES = {"\u001b": "\u001b0", "\u001e": "\u001b1"}


def archived_text(records: DataFrame) -> DataFrame:
    """``records`` with ``value`` escaped for a text archive; ``read_text_archive`` restores it."""
    value = F.col("value")
    for plain, written in ESCAPES.items():
        value = F.replace(value, F.lit(plain), F.lit(written))
    return records.withColumn("value", value)


def read_text_archive(spark: SparkSession, path: str, columns: str = "value string, day string") -> DataFrame:
    """All records of a text archive, whatever text they hold.

    ``columns`` are ``value`` and the folder levels to return.
    """
    lines = spark.read.schema(columns).option("lineSep", RECORD_END).text(path)
    value = F.col("value")
    for plain, written in reversed(ESCAPES.items()):
        value = F.replace(value, F.lit(written), F.lit(plain))
    lines = lines.withColumn("value", value)
    return lines.select(*(column.split()[0] for column in columns.split(", ")))


def read_archive(spark: SparkSession, path: str, day: str | None = None, fmt: str = "parquet") -> DataFrame:
    """``[value, day]`` lines of one archived day ``day`` (``yyyyMMdd``), or of all days.

    The archive is laid out as ``<path>/day=<yyyyMMdd>/...`` (text or
    Parquet) or as one table with a ``day`` column.  The equality filter on
    ``day`` is a partition filter in the first layout, so only that day's
    folder is listed and read, and a pushed-down row-group filter in the
    second.  ``day`` is declared a string so folder names are not guessed
    as integers.
    """
    if day is not None and not (len(day) == 8 and day.isdigit()):
        raise ValueError(f"day must be yyyyMMdd, got {day!r}")
    if fmt == "text":
        lines = read_text_archive(spark, path)
    else:
        lines = spark.read.schema(ARCHIVE_LINE).format(fmt).load(path)
    return lines if day is None else lines.where(F.col("day") == F.lit(day))
