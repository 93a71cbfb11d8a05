"""The text operators applied to whole tables, one function per job.

Each takes a session and the folder of the tables, reads every row of its
table, and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.config import fresh_folder
from edgelens.llm import (
    alignment,
    decontamination,
    disclosure,
    exact_dedup,
    filter_audit,
    language_model,
    main_text,
    mixing,
    phrases,
    piece_counts,
    quality,
    simhash,
    token_store,
    toxicity,
    word_pieces,
)
from edgelens.llm.texts import held_out, share_package

TOKENIZER_FILE, PIECE_MODEL_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_OF_DOCUMENT = 2

# From these scores on, a document counts as label 1.
GOOD, TOXIC = 0.3, 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match pieces of every document, to plan token budgets."""
    return piece_counts.count_pieces(table(spark, folder, "documents"), tokenizer_json())


def document_word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Words, pieces and unknown words of every document under the folder's vocabulary, to judge how well it fits."""
    vocabulary = table(spark, folder, "word_pieces").select("piece").collect()
    return word_pieces.count_word_pieces(table(spark, folder, "documents"), [row["piece"] for row in vocabulary])


def _with_decision(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those never used for fitting."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return _with_decision(quality.score_quality(docs, model), GOOD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those never used for fitting."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return _with_decision(toxicity.score_toxicity(docs, model), TOXIC)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document, and how many share its text."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mixing.mixed_amounts(table(spark, folder, "documents"))


def contained_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item that a document contains."""
    return decontamination.find_contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def benchmark_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items occur word for word in which documents, and how often."""
    return phrases.find_phrases(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document.

    ``base_sha256`` digests the spans found by pattern; ``spans`` lists them
    together with the terms that would give a protected value away.
    """
    found = disclosure.find_personal_data(table(spark, folder, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
        for n, kind in enumerate(disclosure.KINDS)
    ]
    everything = F.array_sort(F.concat("base", "terms"))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(disclosure.spans_text(F.col("base")), 256).alias("base_sha256"),
        disclosure.spans_text(everything).alias("spans"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as ORC files; position, length and checksum of each as read back."""
    return stored_tokens(table(spark, folder, "documents"))


def stored_tokens(docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` to a new folder and digest them from there."""
    share_package(docs.sparkSession)
    path = fresh_folder(docs.sparkSession, "token-ids")
    token_store.write_token_ids(docs, tokenizer_json(), path, END_OF_DOCUMENT)
    return token_store.token_digests(docs.sparkSession, path)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes at each place of every order, per language."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE), "rb") as file:
        piece_model = file.read()
    return alignment.align_tokenizers(table(spark, folder, "documents"), tokenizer_json(), piece_model)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; one document in seven is kept out of the training counts."""
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(table(spark, folder, "documents"), unseen)
