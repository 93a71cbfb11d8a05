"""Word pieces and phrase search against plain restatements of their rules.

All texts and vocabularies here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest
import regex

from edgelens.llm import jobs
from edgelens.llm.phrases import CONTAINED_PHRASES_SQL, find_phrases
from edgelens.llm.word_pieces import WordPieces, count_word_pieces

DOCS = "doc_id long, text string, words string, phrase string, run string"


def documents(spark, rows):
    return spark.createDataFrame([(*row, "w", "p", "r") for row in rows], DOCS)


def cut(word: str, vocabulary: list[str]) -> int:
    """Pieces by trying every length, 0 if at some point nothing fits."""
    pieces, at = 0, 0
    while at < len(word):
        known = {p.removeprefix("##") for p in vocabulary if p.startswith("##") == (at > 0)}
        ends = [end for end in range(at + 1, len(word) + 1) if word[at:end] in known]
        if not ends:
            return 0
        pieces, at = pieces + 1, max(ends)
    return pieces


def test_pieces_equal_trying_every_length():
    chosen = random.Random(3)
    for _ in range(300):
        vocabulary = ["".join(chosen.choices("ab#é", k=chosen.randint(1, 5))) for _ in range(8)]
        vocabulary += ["##" + piece for piece in chosen.sample(vocabulary, 5)] + ["##", "a", "##a"]
        known = WordPieces(tuple(vocabulary))
        for _ in range(20):
            word = "".join(chosen.choices("aab#é", k=chosen.randint(1, 12)))
            assert known[word] == cut(word, vocabulary), (vocabulary, word)


def test_word_pieces_of_documents(spark):
    vocabulary = ["un", "##able", "##a", "able", ".", "##", "", None, "é", "un"]
    texts = ["unable able.", "Unable", "una unab", None, "", " \t　\x85", "é é", "able" * 30_000, "..\U0001f600"]
    rows = [*enumerate(texts), (0, texts[0]), (None, "un")]
    found = count_word_pieces(documents(spark, rows), vocabulary)
    assert found.columns == ["doc_id", "words", "pieces", "unknown_words"]
    expected = [(3, 4, 0), (1, 1, 1), (2, 3, 1), *[(0, 0, 0)] * 3, (2, 2, 1), (1, 30_000, 0), (3, 3, 1)]
    everything = [(n, *counts) for n, counts in enumerate(expected)] + [(0, *expected[0]), (None, 1, 1, 0)]
    assert Counter(map(tuple, found.collect())) == Counter(everything)
    assert count_word_pieces(documents(spark, []), vocabulary).collect() == []
    assert count_word_pieces(documents(spark, [(1, "un")]), []).first()[1:] == (1, 1, 1)


def plain_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def contained(docs, items):
    found = {}
    for doc_id, text in docs:
        held = plain_words(text)
        for item_id, item in items:
            phrase = plain_words(item)
            times = sum(held[n : n + len(phrase)] == phrase for n in range(len(held))) if phrase else 0
            if times and doc_id is not None and item_id is not None:
                found[doc_id, item_id] = times
    return found


@pytest.fixture(scope="module")
def texts():
    chosen = random.Random(7)
    mark = [" ", ", ", "\n", " - ", "…"]

    def text(n):
        return "".join(chosen.choice(["a", "B", "ça", "7", "Ab"]) + chosen.choice(mark) for _ in range(n))

    docs = [(n, text(chosen.choice([0, 1, 3, 8, 40, 400]))) for n in range(60)]
    items = [(n, text(chosen.choice([0, 1, 2, 3, 4, 5, 6, 7, 9]))) for n in range(60)]
    long = "one two three four five six seven eight"
    docs += [(100, f"x {long}! {long.upper()}"), (101, long), (102, None), (103, "two three four five six"), (None, long)]
    items += [(100, long), (101, long), (102, None), (103, "..."), (104, "eight one"), (105, "eight"), (None, "one")]
    return [*docs, docs[0], docs[60]], [*items, items[5], items[60]]


def test_phrases_equal_comparing_all_places(spark, texts):
    docs, items = texts
    found = find_phrases(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    rows = [tuple(row) for row in found.collect()]
    assert {row[:2]: row[2] for row in rows} == contained(docs, items)
    assert len(rows) == len(contained(docs, items)) > 100


def test_phrases_of_empty_tables(spark):
    none, one = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    for docs, items in [([], one), ([(1, "a")], none), ([], none)]:
        found = find_phrases(documents(spark, docs), items)
        assert found.columns == ["doc_id", "item_id", "occurrences"]
        assert found.collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_benchmark_phrases_equal_sql(spark, data_dir, scale):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{scale}/{name}.parquet')")
    found = jobs.benchmark_phrases(spark, f"{data_dir}/{scale}").collect()
    assert Counter(map(tuple, found)) == Counter(con.execute(CONTAINED_PHRASES_SQL).fetchall())
