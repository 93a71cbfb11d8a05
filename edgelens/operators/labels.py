"""Normalising free-text location and carrier labels to a vocabulary.

Rule, for one text and one vocabulary: an entry whose name equals the text
wins; otherwise take the entries whose name occurs in the text or, when
there are none, those whose code occurs in it (case-sensitive); among them
the longest name, then the smallest name by code point.  No candidate gives
``未知`` / ``UNKNOW``.

Instead of testing every text against every entry (a nested-loop join),
each distinct text is exploded into its substrings no longer than the
longest vocabulary entry, and those substrings are equi-joined with the
entry names and codes.  The exact-name rule is the special case where the
whole text is the longest matching name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgelens.config import (
    BROADCAST_BYTES,
    UNKNOWN_LABEL_CODE,
    UNKNOWN_LABEL_NAME,
    UNLOCATED_CARRIER,
    UNLOCATED_LOCATION,
)
from edgelens.operators.joins import ROW_BYTES


def _vocab_shape(vocab: DataFrame) -> tuple[int, int]:
    """(entries, longest name or code) of a vocabulary, in one pass."""
    row = vocab.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.greatest(F.length("name"), F.length("code"))).alias("width"),
    ).first()
    return int(row["n"]), int(row["width"] or 0)


def _substrings(text: F.Column, width: int) -> F.Column:
    """Distinct non-empty substrings of ``text`` no longer than ``width``."""
    n = F.length(text)
    return F.array_distinct(
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                lambda p: F.transform(
                    F.sequence(F.lit(1), F.greatest(F.least(F.lit(width), n - p + 1), F.lit(1))),
                    lambda k: F.substring(text, p, k),
                ),
            )
        )
    )


# Piece every text carries, matched by one lowest-ranked key per kind that
# stands for "no entry matched".
_NO_MATCH = "\u0000"


def tagged_label_matches(texts: DataFrame, vocab: DataFrame, kinds: list[str]) -> DataFrame:
    """Chosen entry per ``(kind, text)``, for several vocabularies at once.

    ``texts`` has ``[kind, text]`` (distinct), ``vocab`` has ``[kind, name,
    code]`` and ``kinds`` lists the kinds of ``texts``; a text is matched
    only against entries of its own kind.  Names and codes are looked up in
    one equi-join on a keyed table (name keys rank before code keys), and
    every text also carries a piece that only the "unknown" key of its kind
    matches, so each text has at least one candidate and no join back to
    ``texts`` is needed.  Returns ``[kind, text, name, code]``, one row per
    input text.
    """
    entries_n, width = _vocab_shape(vocab)
    no_match = texts.sparkSession.createDataFrame(
        [(k, _NO_MATCH, UNKNOWN_LABEL_NAME, UNKNOWN_LABEL_CODE, 2) for k in kinds],
        "kind string, _key string, name string, code string, _rank int",
    )
    keys = (
        vocab.select("kind", F.col("name").alias("_key"), "name", "code", F.lit(0).alias("_rank"))
        .unionByName(vocab.select("kind", F.col("code").alias("_key"), "name", "code", F.lit(1).alias("_rank")))
        .unionByName(no_match)
    )
    # Two keys for each entry, each with three texts of at most 4 bytes a character.
    if 2 * entries_n * (12 * width + ROW_BYTES) <= BROADCAST_BYTES:
        keys = F.broadcast(keys)
    subs = F.coalesce(_substrings(F.col("text"), width), F.array().cast("array<string>"))
    pieces = texts.select(
        "kind", "text", F.explode(F.array_union(subs, F.array(F.lit(_NO_MATCH)))).alias("_piece")
    ).where(F.length("_piece") > 0)
    candidates = pieces.join(keys, (pieces["kind"] == keys["kind"]) & (F.col("_piece") == F.col("_key"))).select(
        pieces["kind"], "text", "_rank", "name", "code"
    )
    return (
        candidates.groupBy("kind", "text")
        .agg(F.min(F.struct("_rank", (-F.length("name")).alias("_neg_len"), "name", "code")).alias("_best"))
        .select("kind", "text", F.col("_best.name").alias("name"), F.col("_best.code").alias("code"))
    )


def label_matches(texts: DataFrame, text_col: str, vocab: DataFrame) -> DataFrame:
    """``[text_col, name, code]``: the chosen vocabulary entry for each text.

    ``texts`` should hold distinct texts; the result has one row per text.
    """
    tagged = texts.select(F.lit("v").alias("kind"), F.col(text_col).alias("text"))
    chosen = tagged_label_matches(tagged, vocab.select(F.lit("v").alias("kind"), "name", "code"), ["v"])
    return chosen.select(F.col("text").alias(text_col), "name", "code")


def label_table(ranges: DataFrame, province_vocab: DataFrame, isp_vocab: DataFrame) -> DataFrame:
    """``[kind, text, name, code]`` for every location (kind ``province``)
    and carrier (kind ``isp``) of the ranges, plus the texts given to
    clients outside every range.  Province depends only on the location and
    ISP only on the carrier, so the two are matched independently, in one
    pass.
    """
    spark = ranges.sparkSession
    unlocated = spark.createDataFrame(
        [("province", UNLOCATED_LOCATION), ("isp", UNLOCATED_CARRIER)], "kind string, text string"
    )
    texts = (
        ranges.select(F.lit("province").alias("kind"), F.col("location").alias("text"))
        .unionByName(ranges.select(F.lit("isp").alias("kind"), F.col("carrier").alias("text")))
        .unionByName(unlocated)
        .distinct()
    )
    vocab = province_vocab.select(F.lit("province").alias("kind"), "name", "code").unionByName(
        isp_vocab.select(F.lit("isp").alias("kind"), "name", "code")
    )
    return tagged_label_matches(texts, vocab, ["province", "isp"])


def location_labels(dim: DataFrame, province_vocab: DataFrame, isp_vocab: DataFrame) -> DataFrame:
    """Province and ISP names and codes for every (location, carrier) pair.

    Covers the pairs of the range dimension plus the pair given to clients
    outside every range.
    """
    unlocated = dim.sparkSession.createDataFrame(
        [(UNLOCATED_LOCATION, UNLOCATED_CARRIER)], "location string, carrier string"
    )
    pairs = dim.select("location", "carrier").unionByName(unlocated).distinct()
    table = label_table(dim, province_vocab, isp_vocab)
    provinces = table.where(F.col("kind") == "province").select(
        F.col("text").alias("location"), F.col("name").alias("province"), F.col("code").alias("province_code")
    )
    isps = table.where(F.col("kind") == "isp").select(
        F.col("text").alias("carrier"), F.col("name").alias("isp"), F.col("code").alias("isp_code")
    )
    return (
        pairs.join(provinces, "location", "left")
        .join(isps, "carrier", "left")
        .select("location", "carrier", "province", "province_code", "isp", "isp_code")
    )


def normalize_labels(df: DataFrame, column: str, vocab: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``<prefix>name`` and ``<prefix>code`` for the free text in ``column``.

    Each distinct text is matched once and the result joined back to ``df``, so
    ``df`` itself is never exploded.
    """
    chosen = label_matches(df.select(column).distinct(), column, vocab).select(
        column, F.col("name").alias(f"{prefix}name"), F.col("code").alias(f"{prefix}code")
    )
    return df.join(chosen, column, "left")
