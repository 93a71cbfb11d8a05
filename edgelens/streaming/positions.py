"""The record positions that a stream has handled, one bit for each.

A stream must count a record once even if a copy arrives days later or after
a restart, so it can't forget positions.  Offsets are dense, so they are kept
as bitmaps of 32,768 offsets: full ones compress to a few bytes, and memory
doesn't grow with the stream's age.

Each batch writes the bitmaps of its own positions.  Every ``FAN_IN`` batches
are merged into one part, every ``FAN_IN`` such parts into a larger one, and so
on, so a batch looks into few parts however long the stream has run.  The parts
that hold the batches before batch n follow from n alone: a batch that is
repeated after a failure ignores its own earlier attempt and rewrites it.

Inside a part, the bitmaps lie in one folder for each range of ``RANGE_BUCKETS``
bitmaps.  New records have offsets beyond the old ones, so a batch opens the
folders of the ranges that it touches and none of its older history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgelens.schemas import POSITION

FAN_IN = 32

# 1,024 bitmaps cover 33.5 million offsets.
RANGE_BUCKETS = 1024

BITMAP = ["topic", "kafka_partition", "bucket"]
BITMAPS = "topic string, kafka_partition int, bucket long, bits binary, offsets long"


def parts_before(batch_id: int) -> list[tuple[int, int]]:
    """(level, number) of the parts that hold all batches before ``batch_id``.

    Part i of level k covers ``FAN_IN ** k`` batches, from ``i * FAN_IN ** k`` on.
    """
    parts, level, rest = [], 0, batch_id
    while rest:
        rest, own = divmod(rest, FAN_IN)
        parts += [(level, rest * FAN_IN + i) for i in range(own)]
        level += 1
    return parts


def _range_of(bucket: Column) -> Column:
    return F.floor(bucket / RANGE_BUCKETS)


def _read(like: DataFrame, store: str, parts: list[tuple[int, int]]) -> DataFrame:
    """The bitmaps of ``parts``; ``offsets``, the range they belong to, is a folder level."""
    paths = [f"{store}/level={level}/part={number}" for level, number in parts]
    reader = like.sparkSession.read.schema(BITMAPS + ", level int, part long").option("basePath", store)
    return reader.parquet(*paths).drop("level", "part")


def _write(bitmaps: DataFrame, store: str, level: int, number: int) -> None:
    ranged = bitmaps.withColumn("offsets", _range_of(F.col("bucket"))).hint("rebalance", "offsets")
    ranged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("offsets").parquet(
        f"{store}/level={level}/part={number}"
    )


def known_bitmaps(batch: DataFrame, store: str, parts: list[tuple[int, int]]) -> DataFrame:
    """The bitmaps in ``parts`` of the offset ranges that ``batch`` touches.

    A batch touches one or two ranges of each topic partition, and those of late
    copies; only their numbers reach the driver.
    """
    touched = batch.select(_range_of(F.bitmap_bucket_number("kafka_offset")).alias("offsets")).distinct().collect()
    return _read(batch, store, parts).where(F.col("offsets").isin([row["offsets"] for row in touched])).drop("offsets")


def unseen(batch: DataFrame, store: str, batch_id: int) -> DataFrame:
    """One row for each position of ``batch`` that no earlier batch has handled.

    A bitmap covers a bounded number of offsets, so no join key is hot, and
    the rows are shuffled once for both the lookup and the copies inside the batch.
    ``batch`` is read twice, so it should be persisted.
    """
    rows = batch.withColumn("bucket", F.bitmap_bucket_number("kafka_offset"))
    parts = parts_before(batch_id)
    if parts:
        known = known_bitmaps(batch, store, parts).alias("known")
        bit = F.bitmap_bit_position("kafka_offset")
        byte = F.conv(F.hex(F.substring("known.bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
        same = [F.col(f"rows.{c}") == F.col(f"known.{c}") for c in BITMAP]
        rows = rows.alias("rows").join(known, [*same, is_set], "left_anti")
    return rows.dropDuplicates([*POSITION, "bucket"]).drop("bucket")


def remember(rows: DataFrame, store: str, batch_id: int) -> None:
    """Add the positions of ``rows`` to ``store`` as those of batch ``batch_id``."""
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("kafka_offset")).alias("bits")
    own = rows.groupBy("topic", "kafka_partition", F.bitmap_bucket_number("kafka_offset").alias("bucket")).agg(bits)
    _write(own, store, 0, batch_id)
    level, done = 0, batch_id + 1
    while done % FAN_IN == 0:
        done //= FAN_IN
        merged = _read(rows, store, [(level, n) for n in range((done - 1) * FAN_IN, done * FAN_IN)])
        level += 1
        merged = merged.groupBy(*BITMAP).agg(F.bitmap_or_agg("bits").alias("bits"))
        _write(merged, store, level, done - 1)
