"""Word pieces of documents under a vocabulary with starting and continuing pieces.

A vocabulary of this kind writes '##' before pieces that continue a word.  The
automaton has one trie for each kind.  Where a match can't go on, it continues
in the trie of continuing pieces, and the node knows how many pieces greedy
longest match has cut off by then, so a word takes time linear in its length.
A node without such a way on means that nothing fits: the word is unknown.
"""

from __future__ import annotations

from collections import deque
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from edgelens.llm.texts import map_batches

CONTINUES = "##"

# A run of letters, marks and numbers, or any other single character but white space.
WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+|\P{White_Space}")

COUNTS = StructType([StructField(name, LongType()) for name in ("doc_id", "words", "pieces", "unknown_words")])

# Distinct words whose counts a worker remembers before it starts afresh, and the longest of them.
REMEMBERED_WORDS = 300_000
REMEMBERED_LENGTH = 64

START, CONTINUE = 0, 1


class WordPieces(dict):
    """Pieces of each word, counted when first asked for; 0 for an unknown word."""

    def __init__(self, vocabulary: tuple[str, ...]) -> None:
        super().__init__()
        self.children: list[dict[str, int]] = [{}, {}]
        whole = [False, False]
        for piece in vocabulary:
            node = CONTINUE if piece.startswith(CONTINUES) else START
            text = piece.removeprefix(CONTINUES)
            for char in text:
                if char not in self.children[node]:
                    self.children[node][char] = len(whole)
                    self.children.append({})
                    whole.append(False)
                node = self.children[node][char]
            whole[node] = bool(text)
        self.failure: list[int | None] = [None] * len(whole)
        self.popped = [0] * len(whole)
        queue = deque([START, CONTINUE])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                queue.append(node)
                if whole[node]:
                    self.failure[node], self.popped[node] = CONTINUE, 1
                elif self.failure[parent] is not None:
                    at, popped = self._follow(self.failure[parent], char)
                    self.failure[node], self.popped[node] = at, self.popped[parent] + popped

    def _follow(self, node: int | None, char: str) -> tuple[int | None, int]:
        """The node after ``char`` and the pieces cut off before it; no node if nothing fits."""
        popped = 0
        while node is not None and char not in self.children[node]:
            popped += self.popped[node]
            node = self.failure[node]
        return (None if node is None else self.children[node][char]), popped

    def count(self, word: str) -> int:
        """Pieces of ``word`` by greedy longest match, 0 if it can't be cut so."""
        node, total = START, 0
        for char in word:
            node, popped = self._follow(node, char)
            if node is None:
                return 0
            total += popped
        while node != CONTINUE:
            total += self.popped[node]
            node = self.failure[node]
            if node is None:
                return 0
        return total

    def __missing__(self, word: str) -> int:
        pieces = self.count(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = pieces
        return pieces


@lru_cache(maxsize=2)
def pieces_of(vocabulary: tuple[str, ...]) -> WordPieces:
    return WordPieces(vocabulary)


def count_word_pieces(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(doc_id, words, pieces, unknown_words) for every row of ``docs``.

    Each word is cut from its start by the longest piece that fits; an unknown
    word counts as one piece.  Letter case and Unicode form matter.  A null
    text or one without words has zeros.  Pieces that are null or stand for no
    text never fit, and repeated ones change nothing.  The vocabulary travels
    to the workers once, as a broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted({piece for piece in vocabulary if piece})))

    def rows(batch: dict[str, list]) -> dict[str, list]:
        known = pieces_of(shared.value)
        found = {name: [] for name in COUNTS.names[1:]}
        for text in batch["text"]:
            counts = [known[word] for word in WORD.findall(text or "")]
            unknown = counts.count(0)
            found["words"].append(len(counts))
            found["pieces"].append(sum(counts) + unknown)
            found["unknown_words"].append(unknown)
        return {"doc_id": batch["doc_id"], **found}

    return map_batches(docs.select("doc_id", "text"), COUNTS, rows)
