"""Phrases that occur word for word in documents, with how often they do.

Each phrase is looked up by one run of its words, that which the fewest other
phrases share, so a common opening doesn't bring up every phrase that has it.
Where a document has such a run, the words around it are compared with the
whole phrase.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgelens.config import materialize

# Words of the run by which a phrase is looked up; shorter phrases are looked up whole.
RUN_WORDS = 5

NO_WORD = r"[^\p{L}\p{M}\p{N}]+"

# States the result of ``find_phrases`` over the tables documents and benchmark.
CONTAINED_PHRASES_SQL = r"""
WITH texts AS (
    SELECT DISTINCT doc_id, list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{M}\p{N}]+'), lambda w: w <> '') AS words
    FROM documents
), phrases AS (
    SELECT DISTINCT item_id, list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{M}\p{N}]+'), lambda w: w <> '') AS words
    FROM benchmark
), hits AS (
    SELECT doc_id, item_id, t.words AS held, p.words AS phrase
    FROM texts t JOIN phrases p
      ON contains(' ' || array_to_string(t.words, ' ') || ' ', ' ' || array_to_string(p.words, ' ') || ' ')
    WHERE len(p.words) > 0
)
SELECT doc_id, item_id,
       len(list_filter(range(1, len(held) + 1), lambda i: held[i:i + len(phrase) - 1] = phrase))::BIGINT AS occurrences
FROM hits
"""


def words(text: Column) -> Column:
    """Lower-case runs of letters, marks and numbers."""
    return F.array_remove(F.split(F.lower(text), NO_WORD), "")


def runs(of: Column, size: Column) -> Column:
    """(place, run) for each run of ``size`` words, the run as a hash; none if there are fewer words."""
    places = F.when(F.size(of) >= size, F.sequence(F.lit(1), F.size(of) - size + 1))
    each = F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(of, i, size)).alias("run")))
    return F.coalesce(each, F.array().cast("array<struct<place:int,run:bigint>>"))


def lookup_runs(phrases: DataFrame) -> DataFrame:
    """(phrase, run, place): for each distinct phrase the run of its words that is rarest among them."""
    size = F.least(F.size("phrase"), F.lit(RUN_WORDS))
    found = phrases.select("phrase").distinct().select("phrase", F.inline(runs(F.col("phrase"), size)))
    shared = found.withColumn("shared", F.count("*").over(Window.partitionBy("run")))
    rarest = shared.groupBy("phrase").agg(F.min(F.struct("shared", "run", "place")).alias("rarest"))
    return rarest.select("phrase", "rarest.run", "rarest.place")


def find_phrases(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, occurrences) where all words of an item follow one another in a document.

    Words are runs of letters, marks and numbers, letter case ignored;
    ``occurrences`` counts the words at which the item begins, overlapping
    finds included.  Items of any length are found in documents of any length.
    Null texts, items without words and rows without an id give no row;
    repeated rows change nothing.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    phrases = items.where("item_id is not null").select("item_id", words(F.col("text")).alias("phrase"))
    phrases = materialize(phrases.where(F.size("phrase") > 0).distinct(), "phrases")
    lookup = materialize(lookup_runs(phrases), "phrase-runs")

    # At most RUN_WORDS different lengths.
    lengths = phrases.select(F.least(F.size("phrase"), F.lit(RUN_WORDS)).alias("n")).distinct().collect()
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    every = [runs(F.col("words"), F.lit(n)) for n in sorted(row["n"] for row in lengths)]
    if not every:
        return docs.join(phrases, F.lit(False)).select("doc_id", "item_id", F.lit(0).cast("long").alias("occurrences"))
    held = texts.select("doc_id", F.inline(F.concat(*every))).withColumnRenamed("place", "at")
    begins = (F.col("at") - F.col("place") + 1).alias("begins")
    places = held.join(lookup, "run").select("doc_id", "phrase", begins).where("begins > 0")
    places = materialize(places, "phrase-places")

    suspects = docs.join(places.select("doc_id").distinct(), "doc_id", "left_semi")
    suspects = suspects.select("doc_id", words(F.col("text")).alias("words"))
    same = F.slice("words", F.col("begins"), F.size("phrase")) == F.col("phrase")
    found = places.join(suspects, "doc_id").where(same)
    counts = found.groupBy("doc_id", "phrase").agg(F.count_distinct("begins").alias("occurrences"))
    return counts.join(phrases, "phrase").select("doc_id", "item_id", "occurrences")
