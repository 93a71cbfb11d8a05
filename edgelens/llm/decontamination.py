"""Benchmark items inside training documents, by MinHash containment search.

A test item is short and a document may be very long, so their similarity is
tiny even if the document holds the whole item; what counts is the share of
the item's shingles that the document contains.  The search keeps the smallest
shingle hashes of each item.  A document that holds ``threshold`` of an item's
shingles can miss only so many of them, so keeping one more than that finds
every such document.  How many that is depends on the item's size: items are
partitioned by size, and a document is only compared with partitions of which
it is long enough to hold an item.  Hits are verified on the shingles themselves.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgelens.config import materialize
from edgelens.llm.texts import SPACE_CLASS

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def words(text: Column) -> Column:
    """Lower-case words between ASCII white space."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE_CLASS + "+"), "")


def shingles(of: Column, build, size: int = SHINGLE_WORDS) -> Column:
    """``build`` applied to each run of ``size`` words; fewer words make one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(of) - size + 1, F.lit(1)))
    return F.when(F.size(of) > 0, F.transform(starts, lambda i: build(of, i, size)))


def all_runs(of: Column, build, short_sizes: list[int]) -> Column:
    """The shingles of a document, and its runs of the length of each item too short for a shingle."""
    return F.concat(shingles(of, build), *(shingles(of, build, size) for size in short_sizes))


def short_item_sizes(items: DataFrame) -> list[int]:
    """Numbers of words, below that of a shingle, which occur among the items: four at most."""
    sizes = items.select(F.size(words(F.col("text"))).alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1))
    return sorted(row["n"] for row in sizes.distinct().collect())


def hashed(of: Column, start: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(of, start + (n - 1)) for n in range(size)))


def joined(of: Column, start: Column, size: int) -> Column:
    return F.array_join(F.slice(of, start, size), " ")


def item_sketches(items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(hash, least_shingles): the MinHash values by which documents are looked up.

    Of each item with n shingles the floor((1 - threshold) * upper) + 1
    smallest hashes are kept, where upper is the largest size of its
    partition (sizes double from one partition to the next), or all n.
    ``least_shingles`` is how many shingles a document needs at least.
    """
    own = items.select("item_id", words(F.col("text")).alias("words"))
    hashes = own.select("item_id", F.explode(shingles(F.col("words"), hashed)).alias("hash")).distinct()
    sized = hashes.withColumn("n", F.count("*").over(Window.partitionBy("item_id")))
    lower = F.pow(F.lit(2), F.floor(F.log2("n")))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("hash"))
    kept = F.floor((F.lit(2) * lower - 1) * F.lit(1 - threshold) + 1e-9) + 1
    return (
        sized.withColumn("rank", rank)
        .where(F.col("rank") <= kept)
        .groupBy("hash")
        .agg(F.min(F.ceil(lower * threshold - 1e-9)).alias("least_shingles"))
    )


def find_contained_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, item_id, containment) where a document holds enough of an item.

    ``containment`` is the share of the item's distinct five-word shingles,
    letter case ignored, that occur in the document.  A text of one to four
    words is one shingle, and an item of that kind is looked for among all runs of
    as many words; a text without words contains nothing and is contained nowhere.  Repeated rows give one result, and rows without an id
    none.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null").select("item_id", "text")
    sketches = materialize(item_sketches(items, threshold), "item-sketches")

    short = short_item_sizes(items)
    parts = docs.select("doc_id", words(F.col("text")).alias("words"))
    hashes = parts.select(
        "doc_id",
        F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1)).alias("n"),
        F.explode(all_runs(F.col("words"), hashed, short)).alias("hash"),
    )
    hits = hashes.join(sketches, "hash").where("n >= least_shingles").select("doc_id").distinct()
    candidates = materialize(hits, "contaminated-candidates")

    own = items.select("item_id", F.explode(shingles(words(F.col("text")), joined)).alias("shingle")).distinct()
    own = own.withColumn("n", F.count("*").over(Window.partitionBy("item_id")))
    suspects = docs.join(candidates, "doc_id").select("doc_id", words(F.col("text")).alias("words"))
    held = suspects.select("doc_id", F.explode(all_runs(F.col("words"), joined, short)).alias("shingle"))
    shared = held.join(own, "shingle").groupBy("doc_id", "item_id", "n").agg(F.countDistinct("shingle").alias("shared"))
    containment = F.col("shared") / F.col("n")
    return shared.where(containment >= threshold).select("doc_id", "item_id", containment.alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that contain a benchmark item; rows without an id stay."""
    found = materialize(find_contained_items(docs, items, threshold).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti")
