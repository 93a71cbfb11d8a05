"""Filter audit, tokenizer alignment and language model against plain restatements of their rules.

All documents and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from edgelens.config import PACKED_ROWS, materialize
from edgelens.llm import alignment, filter_audit, jobs, language_model

SCHEMA = "doc_id long, text string, lang string, part string, failed string, block string, deleted string, held_out string"


def documents(spark, rows):
    return spark.createDataFrame([(*row, "p", "f", "b", "d", "h") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    chosen = random.Random(5)
    words = ["One", "two", "three", "FOUR", "five#", "6", "septème", "the", "a▁b", "<|endoftext|>", "</s>", "x\r", "\U0001f600"]
    texts = [" ".join(chosen.choices(words, k=n)) for n in (1, 5, 30, 250, 400, 3_000)]
    texts += [" ".join(f"w{n}" for n in range(n)) for n in (150, 250)]
    texts += [None, "", " \t\n ", "two  spaces", "the end ", "\r\n;\r", "same text", "tail\xa0　."]
    rows = [(n, text, chosen.choice(["en", "de", None, ""])) for n, text in enumerate(texts * 2)]
    return [*rows, rows[3], (None, "same text", "en"), (None, None, None)]


def test_filter_audit(spark, rows):
    labels = [(n, n % 2, n % 3 == 0) for n in range(0, 30, 2)] + [(None, 1, True), (4, 1, False)]
    labels = [(doc_id, good, int(toxic)) for doc_id, good, toxic in labels]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_filters(documents(spark, rows), table).collect()}

    first = defaultdict(lambda: math.inf)
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first[text or ""], doc_id)
    judged = []
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        own = [] if doc_id is None else [label for label in labels if label[0] == doc_id]
        judged.append((lang or "", {f for f in failed if failed[f]}, any(x[1] for x in own), any(x[2] for x in own)))

    parts = {part for part, *_ in judged}
    assert len(found) == len(parts) * 600
    shares = Counter()
    for order in permutations("ABCDE"):
        for part in parts:
            docs, gone = [d for d in judged if d[0] == part], set()
            for step, name in enumerate(order, 1):
                row = found[part, "".join(order), step]
                removed = [d for d in docs if name in d[1] and not d[1] & gone]
                before = [d for d in docs if name in d[1] and d[1] & gone]
                gone.add(name)
                shares[part, name] += len(removed)
                assert tuple(row)[3:9] == (
                    sum(not d[1] & gone for d in docs),
                    len(removed),
                    len(before),
                    sum(d[1] == {name} for d in docs),
                    sum(d[2] for d in removed),
                    sum(d[3] for d in removed),
                )
    assert all(row.shapley == shares[part, order[step - 1]] for (part, order, step), row in found.items())
    assert filter_audit.audit_filters(documents(spark, rows).limit(0), table).count() == 0


def test_matching_runs_skip_one_to_one_stretches():
    a = [*range(1, 101), 103, 104, *range(105, 120)]
    b = [*range(1, 101), 102, 104, *range(105, 120)]
    assert list(alignment.matching_runs(a, b)) == [(0, 0, 100, 102, 102), (102, 102, 15, 117, 117)]
    for seed in range(200):
        chosen = random.Random(seed)
        a, b = (sorted({40, *chosen.sample(range(1, 40), chosen.randint(0, 39))}) for _ in range(2))
        names = [f"{n}{mark}" for n in range(41) for mark in ",|;"]
        text = "".join(alignment.group_names(np.array(a), np.array(b), *alignment.group_ends(a, b), names))[:-1]
        pairs = [tuple(side.split(",")[-1] for side in group.split("|")) for group in text.split(";")]
        assert pairs == [(str(end), str(end)) for end in sorted({*a} & {*b})]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_alignment(spark, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE), "rb") as file:
        model = file.read()
    tokens = alignment.AlignedChunks(jobs.tokenizer_json(), model)
    expected, counts = [], Counter()
    for doc_id, text, _ in rows:
        whole = (" " + (text or "")).encode()
        a = tokens.a.encode(whole.decode(), add_special_tokens=False).ids
        b = tokens.b.encode(text or "")
        owners = [[n for n, i in enumerate(ids) for _ in names[i]] for ids, names in ((a, tokens.a_bytes), (b, tokens.b_bytes))]
        if not text or not whole == b"".join(tokens.a_bytes[i] for i in a) == b"".join(tokens.b_bytes[i] for i in b):
            expected.append((doc_id, 0, 0, 0, [], ""))
            continue
        together = sorted(set(zip(*owners, strict=True)))
        groups = [([together[0][0]], [together[0][1]])]
        for (i, j), (next_i, next_j) in zip(together, together[1:], strict=False):
            if i != next_i and j != next_j:
                groups.append(([], []))
            for side, old, new in zip(groups[-1], (i, j), (next_i, next_j), strict=True):
                if old != new or not side:
                    side.append(new)
        written = ";".join(f"{','.join(str(a[i]) for i in x)}|{','.join(str(b[j]) for j in y)}" for x, y in groups)
        links = [(a[i], b[j]) for i, j in together]
        counts.update(links)
        expected.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest()))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = [
        (doc_id, n_a, n_b, groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for doc_id, n_a, n_b, groups, links, digest in expected
    ]
    found = alignment.align_tokenizers(documents(spark, rows), jobs.tokenizer_json(), model)
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert 0 < sum(not row[1] for row in expected) < len(expected)
    assert alignment.align_tokenizers(documents(spark, rows).limit(0), jobs.tokenizer_json(), model).count() == 0


def test_language_model(spark, rows, monkeypatch):
    monkeypatch.setattr(language_model, "HASHED_BYTES", 64)
    unseen = F.col("doc_id") % 4 == 1
    found = language_model.score_documents(documents(spark, rows), unseen).collect()
    split = [(doc_id, [*(text or "").encode().lower().split(), b"\xff"]) for doc_id, text, _ in rows]
    taught = Counter(w for doc_id, words in split if doc_id is None or doc_id % 4 != 1 for w in words)
    total = sum(taught.values())
    expected = Counter(
        (doc_id, doc_id is not None and doc_id % 4 == 1, len(words), sum(w in taught for w in words), total,
         round(sum(math.log10((taught[w] + 1) / (total + len(taught) + 1)) for w in words), 6))
        for doc_id, words in split
    )
    assert Counter((*row[:5], round(row.base_score, 6)) for row in found) == expected
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert language_model.score_documents(documents(spark, rows).limit(0), unseen).count() == 0
    untaught = language_model.score_documents(documents(spark, rows[:3]), F.lit(True)).collect()
    assert all(r.score == r.base_score == r.n_known == 0 for r in untaught)


def test_estimates_after_a_context_sum_to_one():
    pair, word = np.array([3, 1, 0, 0, 0]), np.array([5, 2, 2, 1, 0])  # the last stands for all unknown words
    for context in (4, 0):
        parts = language_model.estimates(np.full(5, context), word, pair * (context > 0), 10, 4)
        assert parts.sum(axis=1) == pytest.approx(1)


def test_weights_maximise_the_likelihood(spark):
    """Compare with a search over a grid of weights, for one frequency of contexts."""
    cases = [([4, 4, 4], [5, 2, 1], [3, 0, 0], [6, 3, 1])]
    weights = language_model.learn_weights(spark.createDataFrame(cases, language_model.CASES), 20, 9)
    parts = language_model.estimates(*map(np.array, cases[0][:3]), 20, 9)

    def likelihood(mixture):
        return float(np.array(cases[0][3]) @ np.log(np.array(mixture) @ parts))

    grid = [(x / 20, y / 20, 1 - (x + y) / 20) for x in range(1, 20) for y in range(1, 20 - x)]
    found = weights[:, language_model.bucket(np.array([4]))[0]]
    assert found.sum() == pytest.approx(1) and likelihood(found) > max(map(likelihood, grid)) - 0.5


def test_packed_rows_are_read_a_few_at_a_time(spark):
    packed = spark.range(0, 12, 1, 1).selectExpr("id", "transform(sequence(1, 600000), n -> xxhash64(id, n)) as words")
    stored = materialize(packed, "packed-rows", PACKED_ROWS)
    groups = []
    for path in stored.inputFiles():
        file = pq.ParquetFile(path.removeprefix("file://")).metadata
        groups += [file.row_group(n).num_rows for n in range(file.num_row_groups)]
    assert sum(groups) == 12 and max(groups) <= 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_alignment_remembers_words_that_come_again(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE), "rb") as file:
        chunks = alignment.AlignedChunks(jobs.tokenizer_json(), file.read())
    monkeypatch.setattr(alignment, "REMEMBERED_CHUNKS", 40)
    learned = []
    monkeypatch.setattr(chunks, "learn", lambda new, learn=chunks.learn: (learned.extend(new), learn(new)))
    texts = [f"often {' '.join(f'once{i}x{n}' for n in range(9))} \r" for i in range(30)]
    one_by_one = [chunks.align([text])[0] for text in texts]
    assert learned.count(" often") == 1 and len(chunks) <= 50
    chunks.clear()
    together = chunks.align([*texts, None, ""])
    assert [found[:2] for found in together] == [*(found[:2] for found in one_by_one), *[((0, 0, 0, 0), "")] * 2]


@pytest.mark.parametrize("operator", ["language model", "alignment"])
def test_blocks_of_documents_are_stored_as_packed_rows(spark, monkeypatch, operator):
    stored = {}

    def noted(df, purpose, options=None):
        stored[purpose] = options or {}
        return materialize(df, purpose, options)

    docs = spark.createDataFrame([(n, f"some text {n}") for n in range(20)], "doc_id long, text string")
    if operator == "alignment":
        monkeypatch.setattr(alignment, "materialize", noted)
        with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE), "rb") as file:
            alignment.align_tokenizers(docs, jobs.tokenizer_json(), file.read())
        packed = ["aligned-blocks"]
    else:
        monkeypatch.setattr(language_model, "materialize", noted)
        language_model.score_documents(docs, F.lit(False))
        packed = ["token-blocks", "key-totals", "em-cases"]
    assert all(PACKED_ROWS.items() <= stored[purpose].items() for purpose in packed)
