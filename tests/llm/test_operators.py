"""Operators on small odd tables: nulls, empty and long texts, repeats, clashing columns.

All documents, labels and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edgelens.llm import decontamination, disclosure, exact_dedup, jobs, main_text, mixing, piece_counts, quality
from edgelens.llm import simhash, token_store, toxicity
from edgelens.llm.components import connected

# The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size string, rate string, words string"
LONG = "many words make one very long text " * 3_000
ITEM = "seven brown foxes looked at nine lazy dogs near the old stone mill"


def documents(spark, rows):
    return spark.createDataFrame([(*row, "en", source, None, "k", "s", "r", "w") for *row, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [
        (1, "One text,  twice here", "a"), (2, "One text,\ntwice here", "a"), (3, None, None), (4, "", "b"), (5, " \t", "b"),
        (6, LONG, "b"), (7, LONG + "end", None), (8, f"Before. {ITEM.upper()} after", "c"), (8, f"Before. {ITEM.upper()} after", "c"),
        (None, "no id at all", "c"), (None, None, "c"), (9, "single", "a"),
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, []).limit(0)


def test_exact_duplicates(odd, empty):
    for key_bits in (64, 1):  # with one bit nearly all texts share a hash
        found = {(r.doc_id, r.text_sha256[:6]): r for r in exact_dedup.exact_duplicates(odd, key_bits).collect()}
        digest = hashlib.sha256(b"One text, twice here").hexdigest()
        assert found[2, digest[:6]].asDict() == {
            "doc_id": 2, "keep_id": 1, "group_size": 2, "kept": False, "text_sha256": digest
        }
        kept = sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in found.values() if r.kept)
        assert kept == [(0, None, 1), (1, 1, 2), (3, 3, 3), (5, 5, 1), (6, 6, 1), (7, 7, 1), (8, 8, 2), (9, 9, 1)]
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_near_duplicates(odd, empty):
    rows = [(r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(odd).collect()]
    assert len(rows) == 12 and {(2, 1), (4, 3), (5, 3), (7, 6), (8, 8), (0, 3), (9, 9)} <= set(rows)
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 3, 6, 8, 9]
    assert simhash.near_duplicates(empty).count() == simhash.keep_one_of_each(empty).count() == 0


@pytest.mark.parametrize("most", [10**6, 30])
def test_near_pairs_are_found_across_all_blocks(spark, monkeypatch, most):
    """Compare all pairs; many fingerprints share a block, and with a low bound those are divided again."""
    monkeypatch.setattr(simhash, "SUBTREE_FINGERPRINTS", most)
    chosen = random.Random(7)
    values = {chosen.getrandbits(64) for _ in range(60)} | {0xABCD << 48 | chosen.getrandbits(48) for _ in range(150)}
    for value in sorted(values):
        for bits in (2, 3, 4):
            values.add(value ^ sum(1 << bit for bit in chosen.sample(range(64), bits)))
    values = sorted(values)
    component = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 3 and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    rows = [(n, v - (1 << 64) if v >> 63 else v) for n, v in enumerate(values)]
    links = simhash.near_links(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    roots = {r.node: r.root for r in connected(links).collect()}
    assert [roots.get(n, n) for n in range(len(values))] == component and len(set(component)) < len(values)


def test_long_chains_are_one_component(spark):
    links = spark.range(1, 41).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected(links).collect()} == {(n, 1) for n in range(2, 42)}


def test_mixing(spark, odd, empty):
    rows = mixing.mixed_amounts(odd).collect()
    assert len(rows) == 12 and all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    sizes = {r.source_size: r.target for r in rows}
    assert sum(sizes.values()) == pytest.approx(1.5 * sum(sizes)) and all(t <= 2 * s for s, t in sizes.items())
    taken = sum(r.taken for r in mixing.mixed_amounts(odd).collect())
    mixed = mixing.mix(odd)
    assert mixed.columns == odd.columns and taken == sum(r.taken for r in rows)
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == taken
    assert mixing.mixed_amounts(empty).count() == mixing.mix(empty).count() == 0


def test_targets_share_what_limits_cut_off(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90), ("c", 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights a 3, b 1, c 2, null 3: a stops at 20, c at 0, null at 180; b gets the other 100.
    assert targets == {"a": 20, "b": pytest.approx(100), "c": 0, None: 180}


def test_decontamination(spark, odd, empty):
    items = spark.createDataFrame([(1, ITEM), (2, "no id at all"), (3, None), (4, ""), (5, "single"), (None, ITEM)], "item_id long, text string")
    found = decontamination.find_contained_items(odd, items)
    assert sorted(tuple(r) for r in found.collect()) == [(8, 1, 1.0), (9, 5, 1.0)]
    clean = decontamination.drop_contaminated(odd, items)
    assert clean.columns == odd.columns and clean.count() == 9
    partly = documents(odd.sparkSession, [(1, ITEM.replace("mill", "inn"), "a"), (2, ITEM.replace("nine", "ten"), "a")])
    assert [r.doc_id for r in decontamination.find_contained_items(partly, items).collect()] == [1]
    assert decontamination.find_contained_items(empty, items).count() == 0
    assert decontamination.find_contained_items(odd, items.limit(0)).count() == 0


def test_contained_items_equal_brute_force(spark):
    chosen = random.Random(9)
    texts = [" ".join(chosen.choices("abcd", k=chosen.choice([0, 1, 2, 3, 4, 5, 7, 12, 40]))) for _ in range(120)]
    items = spark.createDataFrame(list(enumerate(texts[:40])), "item_id long, text string")

    def runs(text, size):
        words = text.split()
        return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()

    expected = set()
    for n, text in enumerate(texts):
        for item, wanted in enumerate(texts[:40]):
            parts = runs(wanted, min(5, len(wanted.split()) or 1))
            held = parts & (runs(text, 5) | runs(text, len(wanted.split()) or 1) if len(wanted.split()) < 5 else runs(text, 5))
            if parts and len(held) >= 0.8 * len(parts):
                expected.add((n, item))
    docs = documents(spark, [(n, text, "a") for n, text in enumerate(texts)])
    found = decontamination.find_contained_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) > 100


def test_personal_data(spark, odd, empty, tmp_path):
    text = "é jo@x.example.org 10.0.0.1 300.1.1.1 4111 1111 1111 1111 or +1 (202) 555-0100, a@b"
    docs = documents(spark, [(1, text, "a"), (2, None, "a"), (3, "7 " * 50_000, "a")])
    found = {r.doc_id: r for r in disclosure.find_personal_data(docs).collect()}
    spans = [(disclosure.KINDS[s.kind], text[s.start : s.stop]) for s in found[1].base]
    assert spans == [("email", "jo@x.example.org"), ("ip", "10.0.0.1"), ("phone", "+1 (202) 555-0100")]
    assert found[2].base == found[3].base == []
    cleaned = docs.where("doc_id = 1").select(disclosure.sanitised(F.col("text"), disclosure.personal_spans(F.col("text"))))
    assert cleaned.first()[0] == "é [email] [ip] 300.1.1.1 4111 1111 1111 1111 or [phone], a@b"
    assert disclosure.find_personal_data(odd).count() == 12 and disclosure.find_personal_data(empty).count() == 0


def test_terms_that_reveal_a_person_are_marked(spark):
    rows = [(n, f"Note {n} says that Zorblax wrote from zb@x.example.org on day {n}", "a") for n in range(4)]
    rows += [(n, f"Note {n} says that somebody wrote from nowhere on day {n}", "a") for n in range(4, 60)]
    found = {r.doc_id: r for r in disclosure.find_personal_data(documents(spark, rows)).collect()}
    assert [rows[0][1][s.start : s.stop] for s in found[0].terms] == ["Zorblax"]
    assert found[30].terms == []


def test_terms_far_from_a_value_and_in_two_documents_are_marked(spark):
    filler = " ".join(f"and then {n}" for n in range(60))
    rows = [
        (1, f"Dear Quixworth, {filler} yours, q@x.example.org", "a"), (2, f"A call from Quixworth. {filler} See q@x.example.org!", "a"),
        # Near copies of one passage say nothing about its words.
        (3, "Plumtree ate seven green figs beside old Barnaby, 10.1.2.3", "a"), (4, "Plumtree ate seven green figs beside old Barnaby 10.1.2.3 twice", "a"),
        # One document alone doesn't either.
        (5, "Lonely Wickham has 10.9.9.9", "a"),
    ]
    rows += [(n, f"{filler} dear call from a yours see", "a") for n in range(6, 30)]
    found = {r.doc_id: r for r in disclosure.find_personal_data(documents(spark, rows)).collect()}
    marked = {n: [text[s.start : s.stop] for s in found[n].terms] for n, text, _ in rows}
    assert marked.pop(1) == marked.pop(2) == ["Quixworth"] and not any(marked.values())


def test_base_spans_equal_the_plain_patterns(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, hit):
        digits = [int(c) for c in hit if c.isdigit()]
        doubled = sum(sum(divmod(2 * d, 10)) if n % 2 else d for n, d in enumerate(reversed(digits)))
        return {
            "email": True,
            "ip": kind != "ip" or all(int(part) <= 255 for part in hit.split(".")),
            "card": 12 <= len(digits) <= 19 and doubled % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    chosen = random.Random(6)
    pieces = ["a", "b.c", "@", "@x.y", ".", "-", " ", "+1", "(2) ", "10.0.0.1", "255", "256", "4111 1111 1111 1111", "7", "\U0001f600", "\n"]
    rows = [(n, "".join(chosen.choices(pieces, k=chosen.randint(1, 14))), "a") for n in range(3_000)]
    for row in disclosure.find_personal_data(documents(spark, rows)).collect():
        text = rows[row.doc_id][1]
        expected = [
            (hit.start(), n, hit.end())
            for n, (kind, pattern) in enumerate(plain.items())
            for hit in re.finditer(pattern, text)
            if valid(kind, hit[0])
        ]
        assert [tuple(span) for span in row.base] == sorted(expected), text


def test_classifiers_learn_and_take_any_text(spark, odd, empty):
    good = [(n, f"Quiet prose number {n}, with a comma and an end.", "a") for n in range(100)]
    bad = [(n, f"BUY!! NOW!! {n}!! you idiot", "a") for n in range(100, 200)]
    docs = documents(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"), (F.col("doc_id") >= 100).cast("int").alias("toxic"))
    better = quality.fit_quality(docs, labels)
    worse = toxicity.fit_toxicity(docs, labels)
    assert all((r.score > 0.5) == (r.doc_id < 100) for r in quality.score_quality(docs, better).collect())
    assert all((r.score > 0.5) == (r.doc_id >= 100) for r in toxicity.score_toxicity(docs, worse).collect())
    assert toxicity.drop_toxic(docs, worse).count() == 100
    for table in (odd, empty):
        for scored in (quality.score_quality(table, better), toxicity.score_toxicity(table, worse)):
            scores = [r.score for r in scored.collect()]
            assert len(scores) == table.count() and all(0 <= s <= 1 for s in scores)
    none = labels.limit(0)
    assert quality.fit_quality(docs, none) and toxicity.fit_toxicity(docs, none).score("you idiot") < 0.5


def test_pages(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (None, None, "<p>a", "x")], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in main_text.extract_main_text(pages).collect()] == [(1, "u", "", 0), (None, None, "a", 1)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_files(spark, odd, empty, tmp_path):
    content = jobs.tokenizer_json()
    path = str(tmp_path / "ids")
    token_store.write_token_ids(odd, content, path, 2)
    stored = token_store.read_token_ids(spark, path)
    assert stored.where("doc_id = 3").first().token_ids == [2]
    digests = token_store.token_digests(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in digests] == [None, None, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9]
    at = 0
    ids = {r.doc_id: r.token_ids for r in stored.where("doc_id is not null").collect()}
    for row in digests:
        assert row.start == at
        at += row.n_tokens
        if row.doc_id:
            packed = b"".join(i.to_bytes(4, "little") for i in ids[row.doc_id])
            assert (row.n_tokens, row.ids_crc32) == (len(ids[row.doc_id]), zlib.crc32(packed))
    token_store.write_token_ids(empty, content, str(tmp_path / "none"), 2)
    assert token_store.token_digests(spark, str(tmp_path / "none")).count() == 0
    counts = {r.doc_id: r for r in piece_counts.count_pieces(odd, content).collect()}
    assert counts[3].n_pieces == 0 and counts[6].n_words == len(re.findall(r"\S+", LONG))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_runs_on_odd_tables(spark, data_dir):
    stored = corpus_pipeline.run(spark, os.path.join(data_dir, "odd"))
    assert stored.count() > 0 and stored.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
