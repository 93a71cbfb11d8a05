"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgelens.config import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = both.where("b > a").join(least, "a")
    return larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.union(least.select("a", F.col("least").alias("b"))).distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every linked node has one parent, and no parent has a parent."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select(F.col("b"), F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not its component's smallest.

    ``root`` is the smallest node that can be reached.  Links may repeat and
    point either way; a null end links nothing.  Each step halves long chains,
    keeps at most as many links as before, and is written to the shared
    checkpoint folder, so a lost executor costs one step at most.
    """
    kept = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    kept = materialize(kept, "links")
    while not _is_settled(kept):
        kept = materialize(_small_star(_large_star(kept)), "links")
    return kept.select(F.col("a").alias("node"), F.col("b").alias("root"))
