"""Formulas and searches against versions that try every possibility."""

from __future__ import annotations

import os
import random
from itertools import combinations, groupby, product

import numpy as np
import pytest

import corpus_pipeline
from edgelens.llm import jobs
from edgelens.llm.mixing import WEIGHTS, source_targets
from edgelens.llm.quality import FactorisationMachine
from edgelens.llm.toxicity import DISGUISES, LETTERS, WRONGLY_DOUBLED, Channel, _count_letters


@pytest.mark.parametrize("seed", range(3))
def test_margins_equal_the_sum_over_all_pairs(seed):
    chosen = np.random.default_rng(seed)
    weights, vectors, x = chosen.normal(size=7), chosen.normal(size=(7, 3)), chosen.normal(size=(5, 7))
    mean, scale = chosen.normal(size=7), chosen.uniform(0.5, 2, 7)
    model = FactorisationMachine(0.25, weights, vectors, mean, scale)
    for row, margin in zip(x, model.margins(x), strict=True):
        z = [min(max(value, -4), 4) for value in (row - mean) / scale]
        pairs = sum(vectors[i] @ vectors[j] * z[i] * z[j] for i, j in combinations(range(7), 2))
        assert margin == pytest.approx(0.25 + sum(w * value for w, value in zip(weights, z, strict=True)) + pairs)


def readings(token: str) -> dict[str, float]:
    """Every word that a disguised token can stand for, with the price of its doubled letters."""
    parts = []
    for char, run in groupby(token):
        n = len(list(run))
        if char == " ":
            parts.append([("", 0.0), (" ", 0.0)])
        elif char.isalpha():
            parts.append([(char, WRONGLY_DOUBLED if n == 2 else 0.0), (char * 2, 0.0)] if n > 1 else [(char, 0.0)])
        elif DISGUISES[char]:
            parts.append([(letter * k, 0.0) for letter in DISGUISES[char] for k in ((1, 2) if n > 2 else (n,))])
    found: dict[str, float] = {}
    for path in product(*parts):
        word, price = "".join(part for part, _ in path), sum(price for _, price in path)
        if "  " not in word:
            found[word] = max(price, found.get(word, price))
    return found


def test_decoding_finds_the_likeliest_of_all_readings():
    channel = Channel.of(_count_letters(["you are an idiot and a loser", "the moron said so", "all better letters"] * 20))
    chosen = random.Random(3)
    alphabet = ["i", "d", "o", "oo", "t", "mmm", "r", "n", " ", "-", *DISGUISES, "000", "11"]
    for _ in range(300):
        # Made-up disguised words.
        token = "a" + "".join(chosen.choices(alphabet, k=chosen.randint(1, 7))) + "e"
        totals = {}
        for word, price in readings(token).items():
            codes = [0, 0, *(LETTERS.get(c, 0) for c in word), 0]
            totals[word] = price + sum(channel.log_p[abc] for abc in zip(codes, codes[1:], codes[2:], strict=False))
        assert totals[channel.decode(token)] == pytest.approx(max(totals.values())), token


def test_repeated_letters_are_the_likeliest_of_all_readings():
    channel = Channel.of(_count_letters(["you are an idiot and a loser", "the moron said so", "all better letters"] * 20))
    chosen = random.Random(4)
    for _ in range(300):
        # Made-up stretched words; the model does not know the Cyrillic letter.
        token = "".join(letter * chosen.choice((1, 1, 2, 3)) for letter in chosen.choices("aelmotrд", k=chosen.randint(1, 8)))
        totals = {}
        for word, price in readings(token).items():
            codes = [0, 0, *(LETTERS.get(c, 0) for c in word), 0]
            totals[word] = price + sum(channel.log_p[abc] for abc in zip(codes, codes[1:], codes[2:], strict=False))
        assert totals[channel.decode(token)] == pytest.approx(max(totals.values())), token


@pytest.mark.parametrize("seed", range(6))
def test_targets_equal_repeated_sharing(spark, seed):
    chosen = random.Random(seed)
    sizes = [chosen.choice([0, 1, 10, 1_000, 50_000]) * chosen.randint(1, 9) for _ in range(chosen.randint(1, 9))]
    names = [*(f"source {n}" for n in range(len(sizes) - 1)), None]
    weights = [WEIGHTS[n % len(WEIGHTS)] for n in range(len(sizes))]
    left, targets, shared = 1.5 * sum(sizes), [2.0 * size for size in sizes], set(range(len(sizes)))
    while shared:
        level = left / sum(weights[n] for n in shared)
        full = {n for n in shared if level * weights[n] > 2 * sizes[n]}
        if not full:
            for n in shared:
                targets[n] = level * weights[n]
            break
        left -= sum(2 * sizes[n] for n in full)
        shared -= full
    table = spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size long")
    found = {row.source: row.target for row in source_targets(table).collect()}
    assert found == {name: pytest.approx(target, abs=1e-6) for name, target in zip(names, targets, strict=True)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_jobs_on_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "pages", "labels", "benchmark"):
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        table.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    for job in (jobs.page_texts, jobs.document_pieces, jobs.source_mix, jobs.personal_data, corpus_pipeline.run):
        assert job(spark, folder).count() == 0, job
