"""Hours in which a domain's traffic breaks down or surges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Square roots of request counts vary alike at every level of traffic: by about a
# half for independent requests.  A difference beyond this is no accident.
SENSITIVITY = 3.0


def hourly_requests(requests: DataFrame) -> DataFrame:
    """Requests per domain, day and hour of day from ``[domain, minute]``."""
    day, hour = F.substring("minute", 1, 8), F.substring("minute", 9, 2).cast("int")
    return requests.groupBy("domain", day.alias("day"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("requests"))


def _hour_number(day: Column, hour: Column) -> Column:
    """Hours since 1970, so that successive hours are successive numbers."""
    date = F.make_date(*(F.substring(day, a, n).cast("int") for a, n in ((1, 4), (5, 2), (7, 2))))
    return F.unix_date(date) * 24 + hour


def traffic_incidents(hourly: DataFrame, sensitivity: float = SENSITIVITY) -> DataFrame:
    """Peaks and drops per domain from the counts of ``hourly_requests``.

    The usual level of an hour is the median of the same hour on all earlier
    days, hours without requests included.  Successive hours that are all too
    high, or all too low, are one incident.  The first day has nothing to be
    compared with.
    """
    # Only the names of the days reach the driver: one a day.
    days = [row["day"] for row in hourly.select("day").distinct().orderBy("day").collect()]
    if not days:
        days = [None]
    every_hour = (
        hourly.select("domain")
        .distinct()
        .select("domain", F.explode(F.array(*map(F.lit, days))).alias("day"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    )
    counts = every_hour.join(hourly, ["domain", "day", "hour"], "left").fillna(0, ["requests"])
    earlier = Window.partitionBy("domain", "hour").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    change = F.sqrt("requests") - F.sqrt("expected")
    unusual = (
        counts.withColumn("expected", F.percentile("requests", F.lit(0.5)).over(earlier))
        .withColumn("kind", F.when(change > sensitivity, "peak").when(change < -sensitivity, "drop"))
        .where("kind is not null")
        .withColumn("at", _hour_number(F.col("day"), F.col("hour")))
    )
    # Successive hours keep the same distance to their rank.
    in_time = Window.partitionBy("domain", "kind").orderBy("at")
    name = F.concat("day", F.lpad(F.col("hour").cast("string"), 2, "0"))
    return (
        unusual.withColumns({"incident": F.col("at") - F.row_number().over(in_time), "name": name})
        .groupBy("domain", "kind", "incident")
        .agg(
            F.min("name").alias("start_hour"),
            F.max("name").alias("end_hour"),
            F.sum("requests").alias("requests"),
            F.sum("expected").alias("expected"),
        )
        .drop("incident")
    )
