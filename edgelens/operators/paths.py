"""Paths that visitors often take through a site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgelens.config import materialize
from edgelens.operators.traffic import VISIT_GAP_MS

LEAST_VISITS = 2


def visited_pages(views: DataFrame) -> DataFrame:
    """``[domain, visitor, visit, place, page]`` from ``[domain, visitor, event_time, page]``.

    A visit ends when the visitor stays away for over half an hour.  Pages are
    numbered in the order seen, at the same instant by name; a page seen again
    right after itself counts once.
    """
    in_time = Window.partitionBy("domain", "visitor").orderBy("event_time", "page")
    at = F.unix_millis("event_time")
    starts = F.when(at - F.lag(at).over(in_time) <= VISIT_GAP_MS, 0).otherwise(1)
    moves = (F.col("starts") == 1) | (F.col("page") != F.lag("page").over(in_time))
    return (
        views.withColumn("starts", starts)
        .withColumns({"visit": F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)), "moves": moves})
        .where("moves")
        .withColumn("place", F.row_number().over(in_time))
        .select("domain", "visitor", "visit", "place", "page")
    )


def frequent_paths(pages: DataFrame, least_visits: int = LEAST_VISITS) -> DataFrame:
    """``[domain, path, visits]`` of all paths of two or more pages in ``least_visits`` visits.

    A path can only be frequent if both its parts without the last and without the
    first page are.  So paths are made longer page by page, from those places
    only at which two frequent ones overlap, until none is left.  Each length
    is written to the shared checkpoint folder before the next one is tried.
    """
    visit = ["domain", "visitor", "visit"]
    in_visit = Window.partitionBy(*visit).orderBy("place")
    following = F.lead(F.struct("place", "path")).over(in_visit)
    here = materialize(pages.select(*visit, "place", F.array("page").alias("path")), "visited-pages")
    found = []
    while True:
        longer = here.withColumn("next", following).where(F.col("next.place") == F.col("place") + 1)
        longer = longer.select(*visit, "place", F.concat("path", F.slice("next.path", -1, 1)).alias("path"))
        counted = longer.groupBy("path", *visit).agg(F.count(F.lit(1)).alias("times"))
        counted = counted.groupBy("domain", "path").agg(F.count(F.lit(1)).alias("visits"))
        frequent = materialize(counted.where(F.col("visits") >= least_visits), "frequent-paths")
        if frequent.isEmpty():
            break
        found.append(frequent)
        here = materialize(longer.join(frequent, ["domain", "path"], "left_semi").select(*here.columns), "path-places")
    everything = found[0] if found else frequent
    for frequent in found[1:]:
        everything = everything.unionByName(frequent)
    return everything.select("domain", F.array_join("path", " > ").alias("path"), "visits")
