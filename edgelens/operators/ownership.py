"""Who owned a domain when a request was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def owner_periods(changes: DataFrame) -> DataFrame:
    """``[domain, owner_id, valid_from, valid_to]`` from ``[domain, owner_id, since]``.

    Each row of ``changes`` says who owns a domain from an instant on; a null
    ``since`` means from the beginning.  A period ends right before the next one
    begins, and the last one never (null).  Repeated rows change nothing, and
    reports of an owner who already has the domain don't end its period.  Of
    several owners since the same instant the one with the greatest id counts.
    """
    since = changes.groupBy("domain", "since").agg(F.max("owner_id").alias("owner_id"))
    in_time = Window.partitionBy("domain").orderBy(F.col("since").asc_nulls_first())
    known = F.lag(F.struct("owner_id")).over(in_time)
    handovers = since.withColumn("known", known).where("known is null or not (known.owner_id <=> owner_id)")
    return handovers.select(
        "domain", "owner_id", F.col("since").alias("valid_from"), F.lead("since").over(in_time).alias("valid_to")
    )


def requests_by_owner_at_time(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """Requests per minute and real customer who owned the domain at ``event_time``.

    ``requests`` has ``[domain, event_time, minute]``.  Only minutes in which a domain
    changes hands are told apart by the instant.  So requests are counted per
    domain and minute first, each half of such a minute for itself.
    """
    begins = F.col("valid_from").isNull() | (F.col("event_time") >= F.col("valid_from"))
    ends = F.col("valid_to").isNull() | (F.col("event_time") < F.col("valid_to"))
    changing = periods.where("valid_from is not null").groupBy("domain").agg(F.sort_array(F.collect_list("valid_from")).alias("changes"))
    placed = requests.join(changing, "domain", "left").withColumn(
        "owner_no", F.coalesce(F.size(F.filter("changes", lambda change: change <= F.col("event_time"))), F.lit(0))
    )
    counts = placed.groupBy("domain", "minute", "owner_no").agg(
        F.count(F.lit(1)).alias("requests"), F.min("event_time").alias("event_time")
    )
    owned = counts.join(periods, "domain").where(begins & ends & (F.col("owner_id") != 0))
    return owned.groupBy("owner_id", "minute", F.substring("minute", 1, 8).alias("day")).agg(
        F.sum("requests").alias("requests")
    )
