"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgelens.config import share_package

# White space as the word rules of this package understand it: the space and
# the five ASCII control characters from tab to carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Documents whose id falls in this fold are kept out of every training sample.
FOLDS, HELD_OUT_FOLD = 5, 0


def held_out(doc_id: Column) -> Column:
    """True for the documents on which classifiers are measured, never fitted."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Columns of ``docs`` plus ``label`` for at most ``most`` labelled documents.

    The sample is the ``most`` labelled ids with the smallest hashes, so it is
    random, the same on every run, and free of held-out documents.  Ids are
    chosen before any text is read, and repeated ids count once.  The chosen
    ids are broadcast: there are at most ``most`` of them, 12 bytes each.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias(label))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return docs.drop(label).join(F.broadcast(chosen), "doc_id")


def map_batches(
    df: DataFrame, schema: StructType, batch_rows: Callable[[dict[str, list]], dict[str, list]]
) -> DataFrame:
    """Apply ``batch_rows`` (columns in, columns out) to each Arrow batch of ``df``."""
    share_package(df.sparkSession)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = batch_rows(batch.to_pydict())
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
