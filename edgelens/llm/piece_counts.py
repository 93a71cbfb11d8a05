"""Token counts by greedy longest match, without building the tokens.

The vocabulary becomes a trie with failure links.  A node that no longer
match can follow knows how many pieces a greedy tokenizer would have cut off
by then, and where in the trie the rest of the text continues, so a word is
counted in time linear in its bytes however its pieces overlap.
"""

from __future__ import annotations

import json
from collections import deque
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from edgelens.llm.texts import map_batches

COUNTS = StructType(
    [StructField("doc_id", LongType()), StructField("n_words", LongType()), StructField("n_pieces", LongType())]
)

# Distinct words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000


def byte_alphabet() -> dict[str, int]:
    """Characters that byte-level vocabularies write for each of the 256 bytes.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    ascending order, are written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def vocabulary_pieces(tokenizer_json: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file, as bytes; special tokens are left out."""
    tokenizer = json.loads(tokenizer_json)
    special = {token["content"] for token in tokenizer.get("added_tokens", [])}
    alphabet = byte_alphabet()
    return [bytes(alphabet[c] for c in piece) for piece in tokenizer["model"]["vocab"] if piece not in special]


class PieceCounter:
    """Counts greedy longest-match pieces; each of the 256 bytes is a piece at least."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.children: list[dict[int, int]] = [{}]
        final = [False]
        for piece in [*pieces, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in piece:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(final)
                    self.children.append({})
                    final.append(False)
                node = self.children[node][byte]
            final[node] = bool(node)
        # Where the match continues once the node's text can't be extended,
        # and how many pieces are cut off on the way.
        self.failure = [0] * len(final)
        self.popped = [0] * len(final)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                queue.append(node)
                if final[node]:
                    self.popped[node] = 1
                    continue
                at, popped = self.failure[parent], self.popped[parent]
                while byte not in self.children[at]:
                    popped += self.popped[at]
                    at = self.failure[at]
                self.failure[node], self.popped[node] = self.children[at][byte], popped

    def count(self, text: bytes) -> int:
        """Pieces of ``text``: repeatedly the longest piece that starts the rest."""
        children, failure, popped = self.children, self.failure, self.popped
        node = total = 0
        for byte in text:
            while byte not in children[node]:
                total += popped[node]
                node = failure[node]
            node = children[node][byte]
        while node:
            total += popped[node]
            node = failure[node]
        return total


@lru_cache(maxsize=2)
def counter_of(tokenizer_json: str) -> PieceCounter:
    return PieceCounter(vocabulary_pieces(tokenizer_json))


class WordCounts(dict):
    """Pieces of each word, with the space before it, counted when first asked for."""

    def __init__(self, counter: PieceCounter) -> None:
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        pieces = self.counter.count(b" " + word.encode())
        if len(word) <= 64:
            self[word] = pieces
        return pieces


@lru_cache(maxsize=2)
def words_of(tokenizer_json: str) -> WordCounts:
    return WordCounts(counter_of(tokenizer_json))


def count_pieces(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, n_words, n_pieces) for every row of ``docs``.

    Words stand between white space; each is matched together with one
    leading space, as byte-level vocabularies write words.  A null or empty
    text has no words and no pieces.  ``tokenizer_json`` is the content of a
    byte-level tokenizer file; it travels to the workers once, as a broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def rows(batch: dict[str, list]) -> dict[str, list]:
        pieces = words_of(shared.value)
        words = [(text or "").split() for text in batch["text"]]
        return {
            "doc_id": batch["doc_id"],
            "n_words": [len(w) for w in words],
            "n_pieces": [sum(map(pieces.__getitem__, w)) for w in words],
        }

    return map_batches(docs.select("doc_id", "text"), COUNTS, rows)
