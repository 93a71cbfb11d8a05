"""Near-duplicate documents: SimHash fingerprints joined through binary tries.

The fingerprints form a binary trie that is joined with itself.  Pairs of
nodes are walked down together; each step adds the bits in which the two
sides differ, and a pair is dropped once it exceeds the error budget.

To spread that join over a cluster, the trie is built once for each of
``budget + 1`` bit blocks, with that block first.  Two fingerprints within
the budget agree in one block at least, so in one of the tries they hang below
the same block node, and the subtree below each such node is joined on its own.
A subtree that is too large for one task is divided in the same way once more,
by blocks of the other bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from edgelens.config import materialize
from edgelens.llm.components import connected
from edgelens.llm.texts import map_batches

BITS = 64
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
HASH_SEED = 42

FINGERPRINTS = StructType([StructField("doc_id", LongType()), StructField("fingerprint", LongType())])
LINKS = StructType([StructField("a", LongType()), StructField("b", LongType())])

# Shingle hashes counted, and node pairs walked, at a time: bounds of memory.
HASHES_AT_ONCE = 1 << 18
# Fingerprints below one block node from which on they are divided by a second block.
SUBTREE_FINGERPRINTS = 20_000
PAIRS_AT_ONCE = 1 << 20

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
BYTE_OFFSETS = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    Words are what stands between ASCII white space, with A-Z in lower case.
    A bit is set if it is set in over half of the shingles' hashes, repeats
    included.  Fewer words than a shingle make one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    counts = np.zeros(8 * 256, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = words[start : min(start + HASHES_AT_ONCE, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], ">u8")
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_OFFSETS).ravel(), minlength=8 * 256)
    set_bits = counts.reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(2 * set_bits.ravel() > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``; a null text has no words."""

    def rows(batch: dict[str, list]) -> dict[str, list]:
        return {"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, shingle_words) for t in batch["text"]]}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), FINGERPRINTS, rows)


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give linked entries the smallest label of their component."""
    while True:
        a, b = labels[i], labels[j]
        differ = a != b
        if not differ.any():
            return labels
        i, j, a, b = i[differ], j[differ], a[differ], b[differ]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter


def join_tries(values: np.ndarray, shared_bits: int, budget: int) -> np.ndarray:
    """Component label of each entry of ``values`` (sorted, distinct, unsigned).

    Entries are linked if they agree in their first ``shared_bits`` bits and
    differ in at most ``budget`` of the others.  A trie node is a range of
    entries with a common prefix, ``depth`` bits long.  Node pairs are walked
    depth first in portions, so memory stays bounded however many there are.
    """
    labels = np.arange(len(values))
    block = values >> np.uint64(BITS - shared_bits)
    first = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]) if len(values) else np.array([], int)
    last = np.r_[first[1:], len(values)].astype(int)
    some = last - first > 1
    roots, ends = first[some], last[some]
    ones_before: dict[int, np.ndarray] = {}
    todo = [(shared_bits, roots, ends, roots, ends, np.zeros(len(roots), np.int8))]
    while todo:
        depth, a, a_end, b, b_end, differing = todo.pop()
        # Two leaves: the rest of their bits decides at once.
        leaves = (a_end - a == 1) & (b_end - b == 1)
        if leaves.any():
            i, j = a[leaves], b[leaves]
            near = np.bitwise_count(values[i] ^ values[j]) <= budget
            labels = _merge(labels, i[near], j[near])
            inner = ~leaves
            a, a_end, b, b_end, differing = a[inner], a_end[inner], b[inner], b_end[inner], differing[inner]
        if not len(a):
            continue
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            todo += [(depth, *(x[p] for x in (a, a_end, b, b_end, differing))) for p in (slice(half), slice(half, None))]
            continue
        if depth not in ones_before:
            ones = (values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones_before[depth] = np.r_[0, np.cumsum(ones.astype(np.int64))]
        ones = ones_before[depth]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same, more = a == b, (differing + 1).astype(np.int8)
        # Children: 0 with 0, 1 with 1, 0 with 1, and 1 with 0 unless both sides are one node.
        a, a_end = np.r_[a, a_mid, a, a_mid[~same]], np.r_[a_mid, a_end, a_mid, a_end[~same]]
        b, b_end = np.r_[b, b_mid, b_mid, b[~same]], np.r_[b_mid, b_end, b_end, b_mid[~same]]
        differing = np.r_[differing, differing, more, more[~same]]
        alone = (a == b) & (a_end - a == 1)
        keep = (a < a_end) & (b < b_end) & (differing <= budget) & ~alone
        todo.append((depth + 1, *(x[keep] for x in (a, a_end, b, b_end, differing))))
    return labels


def _turned(bits: Column, by: int, fixed: int) -> Column:
    """``bits`` with all but the first ``fixed`` turned left by ``by`` places."""
    if not by:
        return bits
    rest = (1 << BITS - fixed) - 1
    signed = F.lit(rest if fixed else -1).cast("long")
    low = bits.bitwiseAND(signed)
    turned = F.shiftleft(low, by).bitwiseOR(F.shiftrightunsigned(low, BITS - fixed - by)).bitwiseAND(signed)
    return bits.bitwiseAND(F.lit(~rest if fixed else 0).cast("long")).bitwiseOR(turned)


def subtrees(distinct: DataFrame, budget: int = MAX_DIFFERING_BITS) -> DataFrame:
    """(shared, trie, subtree, doc_id, bits): the fingerprints of each subtree that is joined on its own.

    Those of one subtree have the first ``shared`` bits of ``bits`` in common.
    """
    blocks = budget + 1
    width = BITS // blocks
    second = (BITS - width) // blocks
    rows = distinct.where(F.col("doc_id").isNotNull())

    def by_block(rows: DataFrame, fixed: int, step: int, trie: Column) -> DataFrame:
        tries = F.array(
            *(F.struct((trie * blocks + n).alias("trie"), _turned(F.col("bits"), n * step, fixed).alias("bits")) for n in range(blocks))
        )
        exploded = rows.select("doc_id", F.inline(tries))
        return exploded.select(
            F.lit(fixed + step).alias("shared"), "trie", F.shiftrightunsigned("bits", BITS - fixed - step).alias("subtree"), "doc_id", "bits"
        )

    first = by_block(rows.select("doc_id", F.col("fingerprint").alias("bits")), 0, width, F.lit(0))
    large = first.groupBy("trie", "subtree").count().where(F.col("count") > SUBTREE_FINGERPRINTS).drop("count")
    large = materialize(large, "large-subtrees")
    if large.isEmpty():
        return first
    again = by_block(first.join(large, ["trie", "subtree"], "left_semi"), width, second, F.col("trie"))
    return first.join(large, ["trie", "subtree"], "left_anti").select(*again.columns).unionByName(again)


def near_links(distinct: DataFrame, budget: int = MAX_DIFFERING_BITS) -> DataFrame:
    """Links (a, b) that connect all documents of ``distinct`` within ``budget`` bits.

    ``distinct`` has one ``doc_id`` for each ``fingerprint``.  A subtree yields
    at most one link for each entry, whatever the number of near pairs in it;
    following the links reaches every document that following the pairs would.
    """
    place = ["shared", "trie", "subtree"]
    spread = subtrees(distinct, budget).repartition(*place).sortWithinPartitions(*place)

    def links(shared: int, ids: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(bits, kind="stable")
        ids, labels = ids[order], join_tries(bits[order], shared, budget)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], names=["a", "b"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join whole subtrees; the last one of a batch waits for its end in a later batch."""
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def ready() -> Iterator[pa.RecordBatch]:
            if waiting:
                keys, ids, bits = (np.concatenate(parts, axis=-1) for parts in zip(*waiting, strict=True))
                for trie in np.unique(keys[:2], axis=1).T:
                    own = (keys[:2] == trie[:, None]).all(axis=0)
                    yield links(int(trie[0]), ids[own], bits[own])
                waiting.clear()

        for batch in batches:
            columns = {n: batch[n].to_numpy(zero_copy_only=False).astype(np.int64) for n in batch.schema.names}
            keys, ids, bits = np.stack([columns[n] for n in place]), columns["doc_id"], columns["bits"].view(np.uint64)
            if waiting and (waiting[-1][0][:, -1] != keys[:, 0]).any():
                yield from ready()
            others = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
            start = others[-1] + 1 if len(others) else 0
            if start:
                waiting.append((keys[:, :start], ids[:start], bits[:start]))
                yield from ready()
            waiting.append((keys[:, start:], ids[start:], bits[start:]))
        yield from ready()

    return spread.mapInArrow(join, LINKS)


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, budget: int = MAX_DIFFERING_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits.  ``component_id`` is
    the smallest doc_id reachable over links between fingerprints that differ
    in at most ``budget`` bits, the document itself included.  Equal
    fingerprints are joined once, so thousands of copies cost one entry.  Rows
    without a doc_id take the component of their fingerprint, null if it has
    no document with an id.
    """
    own = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(own.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    roots = connected(near_links(distinct, budget))
    components = distinct.join(roots, distinct.doc_id == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )
    return own.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, budget: int = MAX_DIFFERING_BITS) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each near-duplicate group.

    Rows that repeat that id come out once; rows without an id stay.
    """
    groups = materialize(near_duplicates(docs, shingle_words, budget), "near-duplicates")
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)
