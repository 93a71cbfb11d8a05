"""How completely and how soon the log lines of each edge host arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgelens.config import LOCAL_TZ
from edgelens.functions.timebuckets import local_minute

# A record that arrives this long after its request is late.
LATE_SECONDS = 60


def edge_log_delivery(records: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Delivery per edge host and hour of arrival.

    ``records`` has ``[edge_host, kafka_time, event_time, reject_reason]``, one row a
    record.  Every host gets a row for every hour in which any record arrived,
    so a silent host shows.  A busy host is reduced to one row a minute first.
    """
    delay = (F.unix_micros("kafka_time") - F.unix_micros("event_time")) / 1_000_000
    minutes = records.groupBy("edge_host", local_minute(F.col("kafka_time"), tz).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("reject_reason").alias("rejected"),
        F.count_if(delay > LATE_SECONDS).alias("late"),
        F.max(delay).alias("max_delay_sec"),
    )
    hourly = minutes.groupBy("edge_host", F.substring("minute", 1, 10).alias("hour")).agg(
        *(F.sum(c).alias(c) for c in ("records", "rejected", "late")),
        F.max("max_delay_sec").alias("max_delay_sec"),
        F.count(F.lit(1)).alias("minutes"),
    )
    # Only the names of the hours reach the driver.
    hours = [row["hour"] for row in hourly.select("hour").distinct().collect()] or [None]
    hosts = hourly.select(F.col("edge_host").alias("host")).distinct()
    expected = hosts.select("host", F.explode(F.array(*map(F.lit, hours))).alias("at"))
    same = F.col("host").eqNullSafe(F.col("edge_host")) & (F.col("at") == F.col("hour"))
    return expected.join(hourly, same, "left").select(
        F.col("host").alias("edge_host"),
        F.col("at").alias("hour"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "rejected", "late")),
        "max_delay_sec",
        (60 - F.coalesce("minutes", F.lit(0))).cast("int").alias("silent_minutes"),
    )
