"""Log-probability of every document under a word-pair model of the corpus.

How likely a word is after another is estimated three ways: from the pair's
count, from the word's count, and as one of all known words.  A common context
deserves more trust in its pairs than a rare one, so the estimates are mixed with
weights that depend on how frequent the context is.  The weights are learned
by deleted interpolation: an eighth of the training documents is set aside,
the other counts predict it, and expectation-maximisation finds the weights
under which it is most likely.

Counts of all pairs grow with the corpus and fit nowhere as a whole.  Documents
are packed into blocks of numbers, in which each distinct word and pair occurs
once.  Blocks send these keys, sorted, to the shelf that counts their key range,
and get the totals back in the same order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, ShortType, StructField, StructType

from edgelens.config import PACKED_ROWS, materialize
from edgelens.llm.texts import share_package

LONGS, INTS = ArrayType(LongType()), ArrayType(IntegerType(), False)

BLOCKS = StructType(
    [
        StructField("block", LongType()),
        # Whether all documents of the block are set aside to learn the weights.
        StructField("deleted", BooleanType()),
        StructField("doc_id", LONGS),
        StructField("held_out", ArrayType(BooleanType(), False)),
        StructField("n_tokens", INTS),
        # Hashes of the distinct words in unsigned order, and for each token the place of its word.
        StructField("words", LONGS),
        StructField("tokens", INTS),
    ]
)
# Keys that a block sends to a shelf; pairs and words are counted apart.
ORDERS = StructType(
    [
        StructField("pairs", BooleanType()),
        StructField("shelf", IntegerType()),
        StructField("block", LongType()),
        StructField("deleted", BooleanType()),
        # The 48 bits of each key after those of the shelf: fewer bytes to shuffle.
        StructField("high", ArrayType(ShortType(), False)),
        StructField("low", INTS),
        StructField("counts", INTS),
    ]
)
TOTALS = StructType(
    [
        StructField("pairs", BooleanType()),
        StructField("shelf", IntegerType()),
        StructField("asked_by", LongType()),
        StructField("set_aside", BooleanType()),
        # Counts in the training documents that are kept, and in those set aside.
        StructField("kept", LONGS),
        StructField("deleted", LONGS),
        # Distinct training keys of the shelf, in one of its rows.
        StructField("distinct", LongType()),
    ]
)
# Counts that predict the tokens set aside: of context, word and pair, and how often each case occurs.
CASES = StructType([StructField(name, LONGS) for name in ("context", "word", "pair", "n")])
EXPECTED = StructType([StructField("bucket", IntegerType()), StructField("estimate", IntegerType()), StructField("n", DoubleType())])
SCORES = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("held_out", BooleanType()),
        *(StructField(name, LongType()) for name in ("n_tokens", "n_known", "train_tokens")),
        StructField("base_score", DoubleType()),
        StructField("score", DoubleType()),
    ]
)

BLOCK_CHARS = 8_000_000
SHELF_TOKENS = 2_000_000
# Contexts are grouped by the binary length of their count.
BUCKETS, ESTIMATES = 64, 3
EM_STEPS = 12
DELETED_SHARE = 8

# A word of its own behind each text; the byte occurs in no UTF-8 text.
END = b" \xff "
SPACE = re.compile(rb"[\x20\x09-\x0D]")
IS_SPACE = np.array([bool(SPACE.match(bytes([b]))) for b in range(256)])
HASHED_BYTES = 1 << 20

BYTE_KEYS = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def _scattered(keys: np.ndarray) -> np.ndarray:
    """Keys whose bits, the leading ones too, all depend on all bits of ``keys``."""
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ keys >> np.uint64(32)


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``BASE`` and of its inverse modulo 2^64."""
    return tuple(
        np.cumprod(np.r_[np.uint64(1), np.full(count, base, np.uint64)]) for base in (BASE, pow(BASE, -1, 1 << 64))
    )


def word_hashes(text: np.ndarray) -> np.ndarray:
    """64-bit hash of each word in an array of bytes.

    A word's hash is a polynomial of its bytes.  One running sum over the text
    gives them all: the part between a word's ends, moved to the same power.
    """
    space = np.r_[True, IS_SPACE[text], True]
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    size = 1 << max(len(text), HASHED_BYTES).bit_length()
    powers, inverse = _powers(size)
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_KEYS[text] * powers[: len(text)])]
    return _scattered((sums[ends] - sums[starts]) * inverse[starts])


END_KEY = word_hashes(np.frombuffer(END, np.uint8))[0]


def token_hashes(texts: list[str | None]) -> np.ndarray:
    """Hashes of the words of all texts, A-Z in lower case, each text followed by ``END_KEY``."""
    data = b"".join((text or "").encode().lower() + END for text in texts)
    hashes, start = [np.zeros(0, np.uint64)], 0
    while start < len(data):
        space = SPACE.search(data, start + HASHED_BYTES)
        stop = space.end() if space else len(data)
        hashes.append(word_hashes(np.frombuffer(data, np.uint8, stop - start, start)))
        start = stop
    return np.concatenate(hashes)


def pair_keys(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(contexts, keys): for each token the place of the word before it, and the key of the two.

    The first word of a text comes after the end of another.
    """
    contexts = np.r_[np.searchsorted(words, END_KEY), tokens[:-1]]
    return contexts, _scattered(words[contexts] * np.uint64(BASE) + words[tokens])


def token_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` packed into ``BLOCKS`` rows; ``held_out`` marks documents that teach the model nothing."""
    share_package(docs.sparkSession)
    schema = to_arrow_schema(BLOCKS)

    def pack(number: int, deleted: bool, ids: list, held_out: list, texts: list) -> pa.RecordBatch:
        hashes = token_hashes(texts)
        words, tokens = np.unique(hashes, return_inverse=True)
        sizes = np.diff(np.r_[-1, np.flatnonzero(hashes == END_KEY)])
        row = [number, deleted, ids, held_out, sizes.astype(np.int32), words.view(np.int64), tokens.astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: dict[bool, tuple[list, list, list]] = {False: ([], [], []), True: ([], [], [])}
        chars = {False: 0, True: 0}
        for batch in batches:
            for doc_id, out, deleted, text in zip(*(batch[n] for n in ("doc_id", "held_out", "deleted", "text")), strict=True):
                deleted, text = deleted.as_py(), text.as_py()
                for values, value in zip(waiting[deleted], (doc_id.as_py(), out.as_py(), text), strict=True):
                    values.append(value)
                chars[deleted] += len(text or "")
                if chars[deleted] >= BLOCK_CHARS:
                    yield pack(number, deleted, *waiting[deleted])
                    waiting[deleted], chars[deleted], number = ([], [], []), 0, number + 1
        for deleted, columns in waiting.items():
            if columns[0]:
                yield pack(number, deleted, *columns)
                number += 1

    doc_id = F.col("doc_id").cast("long")
    deleted = ~F.col("held_out") & (F.pmod(F.xxhash64("doc_id"), F.lit(DELETED_SHARE)) == 0)
    rows = docs.select(doc_id.alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return rows.withColumn("deleted", deleted).mapInArrow(run, BLOCKS)


def key_orders(blocks: DataFrame, shelf_bits: int) -> DataFrame:
    """The words and pairs of each block with their training counts, cut by their leading ``shelf_bits`` bits."""
    schema = to_arrow_schema(ORDERS)
    shelves = np.arange(1 << shelf_bits, dtype=np.uint64) << np.uint64(64 - shelf_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row] for name in batch.schema.names}
                words, tokens, taught = _unpacked(block["words"]).view(np.uint64), _unpacked(block["tokens"]), _taught(block)
                pairs, place = np.unique(pair_keys(words, tokens)[1], return_inverse=True)
                for is_pair, keys, places in ((False, words, tokens), (True, pairs, place)):
                    counts = np.bincount(places[taught], minlength=len(keys)).astype(np.int32)
                    cuts = np.r_[np.searchsorted(keys, shelves), len(keys)]
                    full = np.flatnonzero(np.diff(cuts))
                    offsets = np.r_[cuts[full], len(keys)].astype(np.int32)
                    rest = keys << np.uint64(shelf_bits) >> np.uint64(16)
                    lists = (rest >> np.uint64(32)).astype(np.uint16).view(np.int16), rest.astype(np.uint32).view(np.int32), counts
                    columns = [
                        pa.array(np.full(len(full), is_pair)),
                        pa.array(full.astype(np.int32)),
                        pa.array(np.full(len(full), block["block"].as_py())),
                        pa.array(np.full(len(full), block["deleted"].as_py())),
                        *(pa.ListArray.from_arrays(offsets, x).cast(t) for x, t in zip(lists, schema.types[-3:], strict=True)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return blocks.select("block", "deleted", "held_out", "n_tokens", "words", "tokens").mapInArrow(run, ORDERS)


def _unpacked(value: pa.ListScalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False)


def _taught(block: dict[str, pa.Scalar]) -> np.ndarray:
    """For each token of a block whether the model may learn from it."""
    return np.repeat(~_unpacked(block["held_out"]), _unpacked(block["n_tokens"]))


def count_keys(orders: DataFrame) -> DataFrame:
    """``TOTALS``: for each row of ``orders`` the corpus-wide counts of its keys, in their order."""
    schema = to_arrow_schema(TOTALS)

    def count(shelf: pa.Table) -> pa.Table:
        shelf = shelf.combine_chunks()
        lists = shelf["counts"].chunk(0)
        high, low, counts = (shelf[n].chunk(0).flatten().to_numpy() for n in ("high", "low", "counts"))
        keys = high.view(np.uint16).astype(np.int64) << 32 | low.view(np.uint32)
        distinct, place = np.unique(keys, return_inverse=True)
        set_aside = np.repeat(shelf["deleted"].to_numpy(), np.diff(lists.offsets.to_numpy()))
        totals = [np.bincount(place, counts * part, len(distinct)).astype(np.int64) for part in (~set_aside, set_aside)]
        trained = np.zeros(shelf.num_rows, np.int64)
        trained[0] = np.count_nonzero(totals[0] + totals[1])
        offsets = pa.array(lists.offsets.to_numpy() - lists.offsets[0].as_py())
        answers = [pa.ListArray.from_arrays(offsets, total[place]) for total in totals]
        return pa.table([shelf["pairs"], shelf["shelf"], shelf["block"], shelf["deleted"], *answers, pa.array(trained)], schema=schema)

    return orders.groupBy("pairs", "shelf").applyInArrow(count, TOTALS)


class Counted:
    """A block together with the corpus-wide counts of its words and pairs."""

    def __init__(self, block: pa.Table, totals: pa.Table) -> None:
        self.block = {name: block[name][0] for name in block.column_names}
        self.words, self.tokens = _unpacked(self.block["words"]).view(np.uint64), _unpacked(self.block["tokens"])
        self.contexts, keys = pair_keys(self.words, self.tokens)
        _, self.first, self.pairs, self.n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        in_order = totals.sort_by([("pairs", "ascending"), ("shelf", "ascending")])
        sent = np.r_[0, len(self.words), len(self.words) + len(self.first)]
        # Counts of the words, then of the pairs.
        kept, deleted = (in_order[n].combine_chunks().flatten().to_numpy() for n in ("kept", "deleted"))
        self.kept = [kept[a:b] for a, b in zip(sent[:-1], sent[1:], strict=True)]
        self.all = [(kept + deleted)[a:b] for a, b in zip(sent[:-1], sent[1:], strict=True)]

    def of_pairs(self, counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each distinct pair the counts of its context, its word and itself."""
        return counts[0][self.contexts[self.first]], counts[0][self.tokens[self.first]], counts[1]


def estimates(context: np.ndarray, word: np.ndarray, pair: np.ndarray, tokens: int, words: int) -> np.ndarray:
    """The three estimates of a word after a context; one without counts equals the next simpler one."""
    uniform = np.full(len(word), 1 / (words + 1))
    single = word / tokens if tokens else uniform
    return np.stack([np.where(context > 0, pair / np.maximum(context, 1), single), single, uniform])


def bucket(context: np.ndarray) -> np.ndarray:
    return np.frexp(context.astype(np.float64))[1]


def learn_weights(cases: DataFrame, tokens: int, words: int) -> np.ndarray:
    """Weight of each estimate per bucket of context frequency, by expectation-maximisation.

    Each step shares every token set aside among the estimates by how much
    they contribute to its probability; the shares of a bucket are its next
    weights.  Only these few sums reach the driver.
    """
    schema = to_arrow_schema(EXPECTED)
    weights = np.full((ESTIMATES, BUCKETS), 1 / ESTIMATES)
    for _ in range(EM_STEPS):

        def share(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            expected = np.zeros((ESTIMATES, BUCKETS))
            for batch in batches:
                context, word, pair, n = (batch[name].flatten().to_numpy() for name in CASES.names)
                of = bucket(context)
                parts = weights[:, of] * estimates(context, word, pair, tokens, words)
                parts *= n / parts.sum(axis=0)
                expected += [np.bincount(of, part, BUCKETS) for part in parts]
            estimate, of = np.nonzero(expected)
            columns = [of.astype(np.int32), estimate.astype(np.int32), expected[estimate, of]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=schema)

        sums = np.zeros((ESTIMATES, BUCKETS))
        for row in cases.mapInArrow(share, EXPECTED).groupBy("bucket", "estimate").agg(F.sum("n").alias("n")).collect():
            sums[row["estimate"], row["bucket"]] = row["n"]
        # One more token for each estimate: none gets a weight of zero, nor an unseen bucket no weights.
        weights = (sums + 1) / (sums + 1).sum(axis=0)
    return weights


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Tokens are the words between ASCII white space, with A-Z in lower case, and
    an end for each text.  The model learns from all rows but those that
    ``held_out`` marks.  ``n_known`` tokens occur in training, which has
    ``train_tokens``.  ``score`` is the text's log10 probability; ``base_score``
    is the one under counts of single words, each plus one.

    A null text counts as empty: its end is its only token.  Repeated rows count
    each, rows without a doc_id too.  Words and pairs are told apart
    by hashes; of a billion, a few are taken for another, however large the corpus.
    Without training rows all words are equally likely.  No documents give no rows.
    """
    # Hashes and places hardly repeat within a block, so a dictionary of them would only take space.
    plain = PACKED_ROWS | {"parquet.enable.dictionary": "false"}
    blocks = materialize(token_blocks(docs, held_out), "token-blocks", plain)
    sizes = blocks.select(F.inline(F.arrays_zip("held_out", "n_tokens"))).agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.lit(0))
    )
    n_all, tokens = sizes.first()
    shelf_bits = max(1, (n_all // SHELF_TOKENS).bit_length())
    totals = materialize(count_keys(key_orders(blocks, shelf_bits)), "key-totals", PACKED_ROWS)
    words = totals.where("not pairs").agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    deleted_tokens = blocks.where("deleted").select(F.explode("n_tokens").alias("n")).agg(F.sum("n")).first()[0] or 0

    def cases(block: pa.Table, totals: pa.Table) -> pa.Table:
        counted = Counted(block, totals)
        columns = [*counted.of_pairs(counted.kept), counted.n]
        return pa.table([pa.array([c], pa.list_(pa.int64())) for c in columns], schema=to_arrow_schema(CASES))

    answers = totals.drop("distinct")
    aside = blocks.where("deleted")
    asked = answers.where("set_aside").groupBy("asked_by")
    predicted = materialize(aside.groupBy("block").cogroup(asked).applyInArrow(cases, CASES), "em-cases", PACKED_ROWS)
    weights = learn_weights(predicted, tokens - deleted_tokens, words)

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        counted = Counted(block, totals)
        context, word, pair = counted.of_pairs(counted.all)
        mixed = np.log10((weights[:, bucket(context)] * estimates(context, word, pair, tokens, words)).sum(axis=0))
        single = counted.all[0]
        base = np.log10((single + 1) / (tokens + words + 1))
        sizes = _unpacked(counted.block["n_tokens"]).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        columns = [
            counted.block["doc_id"].values,
            counted.block["held_out"].values,
            pa.array(sizes),
            pa.array(np.add.reduceat((single > 0).astype(np.int64)[counted.tokens], starts)),
            pa.array(np.full(len(sizes), tokens)),
            pa.array(np.add.reduceat(base[counted.tokens], starts)),
            pa.array(np.add.reduceat(mixed[counted.pairs], starts)),
        ]
        return pa.table(columns, schema=to_arrow_schema(SCORES))

    return blocks.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(score, SCORES)
