"""Record positions kept as bitmaps, against a plain set of positions."""

from __future__ import annotations

import random

from edgelens.streaming import positions
from edgelens.streaming.positions import parts_before, remember, unseen

SCHEMA = "topic string, kafka_partition int, kafka_offset long, payload string"


def test_parts_cover_every_earlier_batch_once(monkeypatch):
    monkeypatch.setattr(positions, "FAN_IN", 3)
    for n in range(100):
        covered = [b for level, i in parts_before(n) for b in range(i * 3**level, (i + 1) * 3**level)]
        assert sorted(covered) == list(range(n))


def test_each_position_comes_out_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(positions, "FAN_IN", 2)
    store, random_numbers, seen = str(tmp_path), random.Random(5), set()
    # Offsets at the edges of bytes and bitmaps, in two topics.
    offsets = [0, 1, 7, 8, 9, 32767, 32768, 32769, 32770, 65536, 65537, 10**12]
    for batch_id in range(5):
        rows = [(random_numbers.choice("ab"), 0, random_numbers.choice(offsets), "x") for _ in range(9)]
        batch = spark.createDataFrame(rows, SCHEMA)
        # Every batch is repeated once, as after a failure.
        for _ in range(2):
            fresh = unseen(batch, store, batch_id).persist()
            got = [tuple(r) for r in fresh.collect()]
            assert len(got) == len(set(got)) and set(got) == set(rows) - seen
            remember(fresh, store, batch_id)
        seen |= set(rows)


def test_only_touched_ranges_are_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(positions, "RANGE_BUCKETS", 2)
    store = str(tmp_path)
    for batch_id, start in enumerate((0, 70_000, 140_000)):
        remember(spark.createDataFrame([("a", 0, start, "x"), ("b", 1, start + 5, "x")], SCHEMA), store, batch_id)
    batch = spark.createDataFrame([("a", 0, 140_000, "x"), ("a", 0, 140_001, "x")], SCHEMA)
    read = positions.known_bitmaps(batch, store, parts_before(3))
    opened = {row.path for row in read.select("_metadata.file_path", "bucket").toDF("path", "bucket").collect()}
    assert opened and all("part=2/offsets=2/" in path for path in opened)
    assert "PartitionFilters: [isnotnull(offsets" in read._jdf.queryExecution().toString()
    assert [row.kafka_offset for row in unseen(batch, store, 3).collect()] == [140_001]
