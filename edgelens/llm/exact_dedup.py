"""Exact duplicates: which row stays for every text, found by comparing the texts' bytes.

Copies are counted where they are read, so a text that a third of all rows
share costs one row a task.  Only these counts are grouped by hash and text.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgelens.config import materialize
from edgelens.llm.texts import SPACE_CLASS


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null becomes ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_CLASS + "+", " ")


def exact_duplicates(docs: DataFrame, key_bits: int = 64) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are identical once each run of ASCII white space
    is one space; null counts as empty.  Of equal texts the row with the
    smallest doc_id stays; rows that repeat that id all count as kept.  Rows
    without a doc_id are counted, and kept only if no equal text has an id.
    ``text_sha256`` is the digest of the normalised text.

    ``key_bits`` shortens the hash; fewer bits only make more texts meet.
    """
    text = normalised(F.col("text"))
    key = F.shiftleft(F.xxhash64("text"), 64 - key_bits)
    texts = docs.select("doc_id", text.alias("text")).withColumn("key", key)
    entries = materialize(
        texts.select("doc_id", "key", F.unhex(F.sha2("text", 256)).alias("digest")), "text-keys"
    )

    classes = texts.groupBy("key", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index = classes.withColumn("digest", F.unhex(F.sha2("text", 256))).drop("text")
    return entries.join(index, ["key", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
