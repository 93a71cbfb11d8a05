"""How the tokens of one tokenizer correspond to those of another.

Both cut the same bytes, so their tokens are compared by the offsets at which
they end.  Where both end, a group of corresponding tokens ends.  Most stretches
of a text are alike in both: then the two lists of ends agree entry by entry at
some index shift, and whole runs are skipped by comparing ever longer slices.
Only where the lists disagree is a group resolved token by token, which gives
the next shift.  Tokens of both end before white space, so a word that
comes again, with the space before it, has the same groups and is aligned once.

A model's token can stand in for another's if the two overlap often, so the
overlapping pairs of ids are counted over the whole corpus and reported back
to each document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from edgelens.config import PACKED_ROWS, materialize
from edgelens.llm.piece_counts import byte_alphabet
from edgelens.llm.texts import share_package

LONGS, INTS = ArrayType(LongType(), False), ArrayType(IntegerType(), False)
COUNTS = ("n_a", "n_b", "n_groups", "n_links")

# A block of documents: an entry per document, the distinct pairs of the block
# with their counts, and for each link the place of its pair.
BLOCKS = StructType(
    [
        StructField("block", LongType()),
        StructField("doc_id", ArrayType(LongType())),
        *(StructField(name, LONGS) for name in COUNTS),
        StructField("groups_sha256", ArrayType(StringType())),
        StructField("pairs", LONGS),
        StructField("counts", LONGS),
        StructField("links", INTS),
    ]
)
ALIGNED = StructType(
    [
        StructField("doc_id", LongType()),
        *(StructField(name, LongType()) for name in (*COUNTS, "n_best", "count_sum")),
        StructField("groups_sha256", StringType()),
    ]
)
BLOCK_CHARS = 2_000_000

# White space after which no token of either tokenizer goes on.  A carriage
# return ends some tokens, so a chunk isn't cut in front of it.
SPACES = "\t-\r \x85\xa0  -     　"
CHUNK = re.compile(rf"[{SPACES}]++(?:[^{SPACES}]++(?:\r[{SPACES}]*+)?)*+")
REMEMBERED_CHUNKS = 250_000
CHUNK_CHARS = 48

# Texts are aligned in groups of about this size, and their new chunks this many at once.
GROUP_CHARS = 200_000
LEARNED_AT_ONCE = 2_000

# A text without tokens.
NOTHING = (0, 0, 0, 0), "", np.zeros(0, np.int64)


def matching_runs(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """(i, j, run, i_end, j_end) from the increasing offsets at which tokens end.

    From tokens i and j on, ``run`` tokens of both lists match one to one.  The
    group after them reaches to before i_end and j_end; it is empty at the end
    of the text.  Both lists end at the same offset.
    """
    i = j = 0
    n = len(a)
    while i < n:
        start, start_b, probe = i, j, 1
        while i < n:
            ends = a[i : i + probe]
            if ends == b[j : j + probe]:
                i, j, probe = i + len(ends), j + len(ends), probe * 2
            elif probe == 1:
                break
            else:
                probe = probe // 2
        end, end_b = i, j
        if i < n:
            while a[end] != b[end_b]:
                if a[end] < b[end_b]:
                    end += 1
                else:
                    end_b += 1
            end, end_b = end + 1, end_b + 1
        yield start, start_b, i - start, end, end_b
        i, j = end, end_b


def group_ends(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both lists whether a group ends with it."""
    a_last, b_last = bytearray(len(a_ends)), bytearray(len(b_ends))
    for i, j, run, i_end, j_end in matching_runs(a_ends, b_ends):
        a_last[i : i + run] = b_last[j : j + run] = b"\1" * run
        a_last[i_end - 1] = b_last[j_end - 1] = 1
    return np.frombuffer(a_last, np.uint8), np.frombuffer(b_last, np.uint8)


def group_names(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, names: list[str]) -> list[str]:
    """The ids of the groups with their marks, which joined read ``a1,a2|b1;a3|b2;``.

    ``names`` holds for each id its text followed by a comma, a bar and a semicolon.
    """
    # A group's tokens of the first kind come before those of the second.
    group = [np.cumsum(last, dtype=np.int64) - last for last in (a_last, b_last)]
    order = np.argsort(np.r_[2 * group[0], 2 * group[1] + 1], kind="stable")
    written = np.r_[a * 3 + a_last, b * 3 + b_last * 2][order]
    return list(map(names.__getitem__, written.tolist()))


class AlignedChunks(dict):
    """For a chunk of text the token counts of both tokenizers, its groups and the id pairs of its links.

    The entry is None if a tokenizer loses a byte of the chunk.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        super().__init__()
        self.met_again: set[str] = set()
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_alphabet()
        vocabulary = sorted(self.a.get_vocab(with_added_tokens=True).items(), key=lambda entry: entry[1])
        self.a_bytes = [b""] * (vocabulary[-1][1] + 1)
        for token, n in vocabulary:
            self.a_bytes[n] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        pieces = range(self.b.vocab_size())
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(n)[3:-1], 16)])
            if self.b.is_byte(n)
            else self.b.id_to_piece(n).replace("▁", " ").encode()
            for n in pieces
        ]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t], np.int64) for t in (self.a_bytes, self.b_bytes))
        self.names = [f"{n}{mark}" for n in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]
        # The second tokenizer puts a space before a text; a letter takes it, and is cut off again.
        self.lead = len(self.b.encode("a"))

    def learn(self, chunks: list[str]) -> None:
        """Align new chunks, all in one pass: where one ends, tokens of both end.

        If a tokenizer loses a byte, halves are tried until its chunk stands alone.
        """
        if self._learn_joined(chunks):
            return
        if len(chunks) == 1:
            self[chunks[0]] = None
            return
        half = len(chunks) // 2
        self.learn(chunks[:half])
        self.learn(chunks[half:])

    def _learn_joined(self, chunks: list[str]) -> bool:
        """Align the text that the chunks make up; False if a tokenizer loses a byte of it."""
        text = "".join(chunks)
        a_ids = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b_ids = self.b.encode("a" + text)[self.lead :]
        if not b"".join(map(self.a_bytes.__getitem__, a_ids)) == text.encode() == b"".join(map(self.b_bytes.__getitem__, b_ids)):
            return False
        a, b = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        written = group_names(a, b, *group_ends(a_ends.tolist(), b_ends.tolist()), self.names)
        # Between two neighbouring ends lies exactly one pair of overlapping tokens.
        ends = np.sort(np.r_[a_ends, b_ends], kind="stable")
        ends = ends[np.r_[True, ends[1:] != ends[:-1]]]
        pairs = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        pairs = pairs.tobytes()
        chunk_ends = np.cumsum([len(chunk.encode()) for chunk in chunks])
        stops = [(np.searchsorted(of, chunk_ends) + 1).tolist() for of in (a_ends, b_ends, ends)]
        i = j = link = 0
        for chunk, i_end, j_end, end in zip(chunks, *stops, strict=True):
            self[chunk] = i_end - i, j_end - j, "".join(written[i + j : i_end + j_end]), pairs[8 * link : 8 * end]
            i, j, link = i_end, j_end, end
        return True

    def align(self, texts: list[str | None]) -> list[tuple[tuple[int, ...], str, np.ndarray]]:
        """For each text (counts as in ``COUNTS``, digest of the groups, pair of each link) of a space and it."""
        cut = [CHUNK.findall(" " + (text or "")) for text in texts]
        chunks = set().union(*cut)
        unknown = [chunk for chunk in chunks if chunk not in self]
        self.met_again.update(chunks.difference(unknown))
        # White space at the end of a text would run into that of the chunk after it.
        last = [chunk for chunk in unknown if chunk[-1].isspace()]
        inner = [chunk for chunk in unknown if not chunk[-1].isspace()] if last else unknown
        for start in range(0, len(inner), LEARNED_AT_ONCE):
            self.learn(inner[start : start + LEARNED_AT_ONCE])
        for chunk in last:
            self.learn([chunk])
        aligned = [self._joined(chunks) if text else NOTHING for text, chunks in zip(texts, cut, strict=True)]
        for chunk in unknown:
            if len(chunk) > CHUNK_CHARS:
                del self[chunk]
        if len(self) >= REMEMBERED_CHUNKS:
            self.forget()
        return aligned

    def _joined(self, chunks: list[str]) -> tuple[tuple[int, ...], str, np.ndarray]:
        found = list(map(self.__getitem__, chunks))
        if None in found:
            return NOTHING
        n_a, n_b, groups, pairs = zip(*found, strict=True)
        digest = hashlib.sha256("".join(groups)[:-1].encode()).hexdigest()
        pairs = np.frombuffer(b"".join(pairs), np.int64)
        n_a, n_b = sum(n_a), sum(n_b)
        return (n_a, n_b, n_a + n_b - len(pairs), len(pairs)), digest, pairs

    def forget(self) -> None:
        """Keep the chunks that came again since the last time, unless they fill half the memory."""
        kept = {chunk: self[chunk] for chunk in self.met_again if chunk in self}
        self.clear()
        if 2 * len(kept) < REMEMBERED_CHUNKS:
            self.update(kept)

    def clear(self) -> None:
        super().clear()
        self.met_again.clear()


@lru_cache(maxsize=1)
def aligned_chunks(tokenizer_json: str, piece_model: bytes) -> AlignedChunks:
    # Spark already runs one worker per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return AlignedChunks(tokenizer_json, piece_model)


def aligned_blocks(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """The documents aligned and packed into ``BLOCKS`` rows."""
    share_package(docs.sparkSession)
    models = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))
    schema = to_arrow_schema(BLOCKS)

    def pack(number: int, ids: list, aligned: list) -> pa.RecordBatch:
        counts, digests, pairs = zip(*aligned, strict=True)
        distinct, links, n = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        row = [number, ids, *map(list, zip(*counts, strict=True)), list(digests), distinct, n, links.astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, number = aligned_chunks(*models.value), TaskContext.get().partitionId() << 32
        ids, aligned, texts, waiting, chars = [], [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc_id)
                texts.append(text.as_py())
                waiting += len(texts[-1] or "")
                if waiting >= GROUP_CHARS:
                    aligned += chunks.align(texts)
                    texts, waiting, chars = [], 0, chars + waiting
                if chars >= BLOCK_CHARS:
                    yield pack(number, ids, aligned)
                    ids, aligned, chars, number = [], [], 0, number + 1
        if ids:
            yield pack(number, ids, aligned + chunks.align(texts))
        # The worker process lives on while the executor does other work.
        chunks.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCKS)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, count, best): links of each id pair in the corpus, and whether its second id has none with more."""
    entries = blocks.select(F.inline(F.arrays_zip("pairs", "counts"))).groupBy("pairs").agg(F.sum("counts").alias("count"))
    totals = entries.select(F.col("pairs").alias("pair"), "count", F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b"))
    highest = totals.groupBy("b").agg(F.max("count").alias("highest"))
    return totals.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_tokenizers(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs``.

    A space and the text are cut by a byte-level tokenizer (a) and by a
    piece tokenizer (b) that puts the space itself; special tokens' strings are
    plain text.  A group ends wherever tokens of both end.  A link is a pair of
    tokens that share a byte; ``count_sum`` adds up how many links of the corpus
    have the same two ids, and ``n_best`` counts those whose b id has no more
    frequent partner.  ``groups_sha256`` digests the groups' ids.

    Texts that are null or empty, or that either tokenizer changes, have no
    tokens: zeros and an empty digest.  Repeated rows count each; rows without
    a doc_id are kept.  No documents give no rows.
    """
    blocks = materialize(aligned_blocks(docs, tokenizer_json, piece_model), "aligned-blocks", PACKED_ROWS)
    totals = materialize(pair_counts(blocks), "token-pairs")
    asked = blocks.select(F.col("block").alias("asked_by"), F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(totals, "pair").select("asked_by", "place", "count", "best")
    schema = to_arrow_schema(ALIGNED)

    def report(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = {name: block[name].combine_chunks().flatten() for name in block.column_names if name != "block"}
        # For each pair of the block: its count, and 1 if it is a best one.
        values = np.zeros((2, answers.num_rows), np.int64)
        values[:, answers["place"].to_numpy()] = answers["count"].to_numpy(), answers["best"].to_numpy()
        sums = np.c_[np.zeros((2, 1), np.int64), np.cumsum(values[:, row["links"].to_numpy()], axis=1)]
        ends = np.r_[0, np.cumsum(row["n_links"].to_numpy())]
        count_sum, n_best = np.diff(sums[:, ends])
        columns = row | {"count_sum": pa.array(count_sum), "n_best": pa.array(n_best)}
        return pa.table([columns[name] for name in schema.names], schema=schema)

    documents = blocks.drop("pairs", "counts")
    return documents.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(report, ALIGNED)
