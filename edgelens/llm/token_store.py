"""Token ids of a corpus in ORC files, in ascending document order.

ORC keeps integer columns run-length encoded in stripes.  Row indexes let a
reader skip rows by document id, Bloom filters let it skip whole stripes, and
every stripe can be read by its own task.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from edgelens.llm.piece_counts import byte_alphabet

STORED = StructType(
    [
        StructField("doc_id", LongType()),
        # The task that wrote the document, and the ids it wrote before it.
        StructField("part", IntegerType()),
        StructField("start_in_part", LongType()),
        StructField("n_tokens", LongType()),
        StructField("token_ids", ArrayType(IntegerType(), False)),
    ]
)
DIGESTS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("part", IntegerType()),
        StructField("start_in_part", LongType()),
        StructField("n_tokens", LongType()),
        StructField("ids_crc32", LongType()),
    ]
)

ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(64 * 1024 * 1024),
    "compression": "zstd",
}

# White space with the text after it.  A byte-level tokenizer never joins
# characters across the start of white space, so each such chunk has the same
# ids wherever it stands, and a worker encodes a repeated chunk only once.
CHUNK = re.compile(r"\s*\S+|\s+")
# A line break, letters, and ASCII marks other than the apostrophe are separate
# units of the tokenizer.
LETTERS = "[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+"
MARKS = r"[!-&(-/:-@\[-`{-~]*"
WORD_AND_MARKS = re.compile(f"(\n?)({LETTERS})({MARKS})")
SPACED_WORD = f"^(?P<word>{LETTERS})(?P<marks>{MARKS})$"

# Texts are cut into chunks in groups of about this many bytes.
GROUP_BYTES = 8_000_000
# Distinct words that a worker remembers before it forgets those not met for longest.
REMEMBERED_WORDS = 1_200_000
# Longer words are not remembered.
WORD_BYTES = 64


class ChunkIds:
    """Ids of text chunks as little-endian unsigned 32-bit integers; words with a space before them are remembered."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.written = {byte: char for char, byte in byte_alphabet().items()}
        self.line_break = self.whole("\n")
        self.marks = {"": b""}
        # Words, their ids, and the group of texts that each was last met in.
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())
        self.met, self.group = np.zeros(0, np.int64), 0

    def part(self, text: str) -> bytes:
        """Ids of one chunk with its own white space."""
        space = text[0] == " "
        word = WORD_AND_MARKS.fullmatch(text, space)
        if not word or space and word[1]:
            return self.whole(text)
        return (self.line_break if word[1] else b"") + self.letters_only(" " * space + word[2]) + self.marks_only(word[3])

    def marks_only(self, text: str) -> bytes:
        ids = self.marks.get(text)
        if ids is None:
            ids = self.whole(text)
            if len(text) <= 3:
                self.marks[text] = ids
        return ids

    def letters_only(self, text: str) -> bytes:
        """Ids of letters, with or without a space before them."""
        if text.isascii():
            text = text.replace(" ", self.written[0x20])
        else:
            text = text.encode().decode("latin-1").translate(self.written)
        return array("I", [token.id for token in self.model.tokenize(text)]).tobytes()

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids that the tokenizer gives the whole text."""
        return b"".join(map(self.part, CHUNK.findall(text)))

    def word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, each with a space before it."""
        places = pc.index_in(words, value_set=self.words)
        unknown = places.is_null()
        new = words.filter(unknown)
        learned = pa.array([self.letters_only(" " + word) for word in new.to_numpy(zero_copy_only=False)], pa.large_binary())
        places, unknown = places.fill_null(0).to_numpy().copy(), unknown.to_numpy(zero_copy_only=False)
        self.group += 1
        self.met[places[~unknown]] = self.group
        places[unknown] = np.arange(len(self.words), len(self.words) + len(new))
        found = pa.concat_arrays([self.ids, learned]).take(pa.array(places))
        short = pc.less_equal(pc.binary_length(new), WORD_BYTES)
        self.words = pa.concat_arrays([self.words, new.filter(short)])
        self.ids = pa.concat_arrays([self.ids, learned.filter(short)])
        self.met = np.r_[self.met, np.full(len(self.words) - len(self.met), self.group)]
        if len(self.words) > REMEMBERED_WORDS:
            kept = np.argsort(-self.met, kind="stable")[: REMEMBERED_WORDS * 3 // 4]
            self.words, self.ids, self.met = self.words.take(pa.array(kept)), self.ids.take(pa.array(kept)), self.met[kept]
        return found

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text ends; a null text has none.

        Single spaces cut the texts into chunks.  Each distinct chunk is
        encoded once, and its ids are put in all places where it stands.
        """
        cut = pc.split_pattern(texts.fill_null(""), " ")
        starts, chunks = cut.offsets.to_numpy(), cut.values.dictionary_encode()
        distinct, places = chunks.dictionary, chunks.indices.to_numpy()
        words, marks = (part.dictionary_encode() for part in pc.extract_regex(distinct, SPACED_WORD).flatten())
        after = pa.array(map(self.marks_only, marks.dictionary.to_pylist()), pa.large_binary())
        ids = pc.binary_join_element_wise(
            self.word_ids(words.dictionary).take(words.indices), after.take(marks.indices), pa.scalar(b"", pa.large_binary())
        )
        # The other chunks.  One that is empty or ends with white space has no
        # ids of its own, because the space next to it belongs to a longer run.
        others = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
        of_others = distinct.take(pa.array(others)).to_pylist()
        in_run = np.zeros(len(distinct), bool)
        in_run[others] = [not chunk or chunk[-1].isspace() for chunk in of_others]
        encoded = [b"" if run else self.encode(" " + chunk) for chunk, run in zip(of_others, in_run[others], strict=True)]
        entry = np.arange(len(distinct))
        entry[others] = np.arange(len(distinct), len(distinct) + len(others))
        # No space stands before the first chunk of a text.  Texts with runs are encoded whole.
        first = distinct.take(pa.array(places[starts[:-1]])).to_pylist()
        run_at = in_run[places]
        run_at[starts[:-1]] = [chunk[-1:].isspace() for chunk in first]
        places = entry[places]
        nothing = len(distinct) + len(others)
        for n in np.unique(np.searchsorted(starts, np.flatnonzero(run_at), "right") - 1).tolist():
            places[starts[n] : starts[n + 1]] = nothing
            first[n] = texts[n].as_py()
        places[starts[:-1]] = np.arange(nothing + 1, nothing + 1 + len(first))
        rest = pa.array([*encoded, b"", *map(self.encode, first)], pa.large_binary())
        _, ends, data = pa.concat_arrays([ids, rest]).take(pa.array(places)).buffers()
        ends = np.frombuffer(ends, np.int64)[starts[1:]] // 4
        return np.frombuffer(data, "<i4", ends[-1]), ends


@lru_cache(maxsize=1)
def chunk_ids(tokenizer_json: str) -> ChunkIds:
    return ChunkIds(tokenizer_json)


def groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``GROUP_BYTES`` of text each, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + GROUP_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def write_token_ids(docs: DataFrame, tokenizer_json: str, path: str, end_id: int) -> None:
    """Encode every row of ``docs`` into a new ORC folder at ``path``.

    Files follow each other in ascending ``doc_id`` order, rows without an id
    first.  ``end_id`` is appended to each document, so an empty or null text
    is stored as that one id.  Repeated rows are stored as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    arrow = to_arrow_schema(STORED)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, start = chunk_ids(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in groups(batch):
                ids, ends = known.encode_all(piece["text"])
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                sizes = np.diff(ends, prepend=0)
                tokens = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids))
                columns = [
                    piece["doc_id"],
                    pa.array(np.full(len(ends), part, np.int32)),
                    pa.array(start + ends - sizes),
                    pa.array(sizes),
                    tokens.cast(arrow.field("token_ids").type),
                ]
                start += int(ends[-1])
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    in_order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(encode, STORED).write.options(**ORC_OPTIONS).orc(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; a filter on ``doc_id`` skips stripes and row groups."""
    return spark.read.schema(STORED).orc(path)


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """(part, part_start): ids in all files before each part, from the count columns alone."""
    parts = read_token_ids(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("part_start"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document.

    ``start`` counts the ids of all documents before it; the checksum is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    arrow = to_arrow_schema(DIGESTS)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["token_ids"]
            ids, at = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
            at = at - at[0]
            sizes = np.diff(at).astype(np.int64)
            crcs = [zlib.crc32(ids[a:b].data) for a, b in zip(at[:-1], at[1:], strict=True)]
            columns = [batch["doc_id"], batch["part"], batch["start_in_part"], pa.array(sizes), pa.array(crcs, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    digests = read_token_ids(spark, path).mapInArrow(digest, DIGESTS)
    # One row for each task that wrote: a small table.
    placed = digests.join(F.broadcast(token_offsets(spark, path)), "part")
    return placed.select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
