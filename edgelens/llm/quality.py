"""Quality of documents by a factorisation machine.

Features are the hashed words of a text, statistics of its structure and its
length.  Besides a weight, each feature has a short vector, and every pair of
features interacts by the product of their vectors.  The sum over all pairs
is half of (square of the sum - sum of the squares), so a document is scored
in time linear in its features.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from edgelens.llm.texts import labelled_sample, map_batches

WORD_BUCKETS = 512
FACTORS = 4
TRAINING_DOCUMENTS = 8_000

# Characters counted as structure; the rest is letters, digits and space.
MARKS = b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"""

SCORES = StructType([StructField("doc_id", LongType()), StructField("score", DoubleType())])
FEATURES = StructType([StructField("label", IntegerType()), StructField("features", BinaryType())])


@lru_cache(maxsize=200_000)
def bucket(word: str) -> int:
    return zlib.crc32(word.encode()) % WORD_BUCKETS


def structure(text: str, words: list[str], distinct: int) -> list[float]:
    """Statistics of the whole text, each between 0 and about 1."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(data, minlength=256) / max(len(data), 1)
    n = max(len(words), 1)
    lines = text.split("\n")
    repeats = sum(map(str.__eq__, words, words[1:]))
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    return [
        np.log1p(len(text)) / 12,
        np.log1p(len(words)) / 10,
        min(len(text) / n / 20, 2),
        distinct / n,
        repeats / n,
        len(set(lines)) / len(lines),
        np.log1p(len(lines)) / 8,
        upper,
        upper / (upper + lower) if upper + lower else 0,
        counts[48:58].sum(),
        counts[128:].sum(),
        counts[[9, 10, 11, 12, 13, 32]].sum(),
        *np.sqrt(counts[list(MARKS)]),
        float(not words),
    ]


STATISTICS = 12 + len(MARKS) + 1
WIDTH = WORD_BUCKETS + STATISTICS


def features(text: str | None) -> np.ndarray:
    """The feature vector of a text; null is an empty text."""
    text = text or ""
    words = text.split()
    counted = Counter(words)
    out = np.zeros(WIDTH, np.float32)
    if words:
        buckets = np.fromiter(map(bucket, counted), np.int64, len(counted))
        hashed = np.sqrt(np.bincount(buckets, np.fromiter(counted.values(), float, len(counted)), WORD_BUCKETS))
        out[:WORD_BUCKETS] = hashed / np.sqrt(len(words))
    out[WORD_BUCKETS:] = structure(text, words, len(counted))
    return out


@dataclass
class FactorisationMachine:
    """Bias, weights (features) and vectors (features x factors) on standardised features."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -4, 4)
        pairs = 0.5 * ((x @ self.vectors) ** 2 - (x**2) @ (self.vectors**2)).sum(axis=1)
        return self.bias + x @ self.weights + pairs

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, epochs: int = 30, rate: float = 0.01, decay: float = 0.03) -> FactorisationMachine:
    """Fit to labels 0 and 1 by logistic loss with Adam steps; the same input gives the same model.

    Without labels of both kinds the model gives every text their share of 1,
    or 0.5 if there are none.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    random = np.random.default_rng(0)
    mean, scale = (x.mean(0), np.maximum(x.std(0), 1e-2)) if len(y) else (np.zeros(WIDTH), np.ones(WIDTH))
    model = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(WIDTH), np.zeros((WIDTH, FACTORS)), mean, scale
    )
    if len(np.unique(y)) < 2:
        return model
    model.vectors = random.normal(0, 0.01, (WIDTH, FACTORS))
    moments = [[np.zeros(s), np.zeros(s)] for s in ((), WIDTH, (WIDTH, FACTORS))]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 64)):
            step += 1
            raw = x[rows]
            error = (model.scores(raw) - y[rows]) / len(rows)
            z = np.clip((raw - mean) / scale, -4, 4)
            slopes = [
                error.sum(),
                z.T @ error + decay * model.weights,
                z.T @ (error[:, None] * (z @ model.vectors)) - model.vectors * ((z**2).T @ error)[:, None] + decay * model.vectors,
            ]
            moves = []
            for moment, slope in zip(moments, slopes, strict=True):
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.999 * moment[1] + 0.001 * slope**2
                moves.append(rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8))
            model.bias -= float(moves[0])
            model.weights = model.weights - moves[1]
            model.vectors = model.vectors - moves[2]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> FactorisationMachine:
    """Fit on at most ``most`` labelled documents outside the held-out fold.

    Tasks turn the texts into features; the driver gets 2 KB for each document.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels.select("doc_id", "quality"), "quality", most)

    def rows(batch: dict[str, list]) -> dict[str, list]:
        return {"label": batch["quality"], "features": [features(t).astype(np.float16).tobytes() for t in batch["text"]]}

    table = map_batches(sample.select("quality", "text"), FEATURES, rows).toArrow().sort_by([("features", "ascending")])
    x = np.frombuffer(b"".join(table["features"].to_pylist()), np.float16).reshape(-1, WIDTH).astype(np.float32)
    return fit(x, table["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: 0 to 1, higher for better text.

    The score depends on the text alone.  A null or empty text has a score too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: dict[str, list]) -> dict[str, list]:
        scores = [s for i in range(0, len(batch["text"]), 1000) for s in _scores(shared.value, batch["text"][i : i + 1000])]
        return {"doc_id": batch["doc_id"], "score": scores}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), SCORES, rows)


def _scores(model: FactorisationMachine, texts: list[str | None]) -> list[float]:
    return model.scores(np.stack([features(t) for t in texts])).tolist()
