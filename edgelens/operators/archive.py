"""Archive records: raw lines keyed by the local day of their event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgelens.config import UNDATED_DAY


def to_archive_records(structured: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``[value, day]`` lines to store in one folder per local event day.

    ``structured`` is the output of ``structure_logs`` (it carries
    ``message``, ``edge_host``, ``event_time``, ``day`` and the raw
    ``value``).  A record with a message and a valid event time is stored as
    ``edge_host + " " + message`` (host ``-`` when unknown) under its day;
    domain, size or MIME problems do not matter here.  Anything else goes,
    as its raw text ('' for NULL), to the ``19700101`` folder.  ``keep``
    names extra columns to carry along (such as the record position).
    """
    archivable = F.col("message").isNotNull() & F.col("event_time").isNotNull()
    value = F.when(
        archivable, F.concat(F.coalesce(F.col("edge_host"), F.lit("-")), F.lit(" "), F.col("message"))
    ).otherwise(F.coalesce(F.col("value"), F.lit("")))
    day = F.when(archivable, F.col("day")).otherwise(F.lit(UNDATED_DAY))
    return structured.select(*(keep or []), value.alias("value"), day.alias("day"))
