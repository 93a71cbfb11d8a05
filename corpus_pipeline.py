"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder of tables) and returns what it keeps,
which is written as Parquet and read again as the next stage's documents.
``run`` applies them all to the folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgelens.config import materialize
from edgelens.llm import jobs
from edgelens.llm.decontamination import drop_contaminated
from edgelens.llm.mixing import mix
from edgelens.llm.simhash import keep_one_of_each
from edgelens.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, jobs.table(spark, folder, "labels")), jobs.TOXIC)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in ORC files; returns the position, length and checksum of each document in them."""
    return jobs.stored_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
