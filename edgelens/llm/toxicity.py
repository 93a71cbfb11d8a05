"""Toxicity of documents, disguised words included.

Writers hide insults behind digits and symbols (1d10t), repeated letters and
spaced-out letters.  Such a token is read as the output of a noisy channel: a
lattice of the letters each character may stand for, and the most likely path
under a letter model of the corpus (Viterbi) is the restored word.  Between
letters written apart the path may keep or drop each space.  Restored words are
then scored by how much more often words with the same beginning
occur in toxic documents than in others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from edgelens.llm.texts import labelled_sample, map_batches

TRAINING_DOCUMENTS = 10_000

SCORES = StructType([StructField("doc_id", LongType()), StructField("score", DoubleType())])
TRIPLES = StructType([StructField("triple", IntegerType()), StructField("n", LongType())])
EVIDENCE = StructType(
    [StructField("word", StringType()), StructField("toxic", LongType()), StructField("other", LongType())]
)
STRENGTHS = StructType([StructField("label", IntegerType()), StructField("strength", DoubleType())])

# What a character in a disguised word may stand for, besides itself if a letter.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "(": "c", "*": "", "_": "", "-": "", ".": "", "#": "",
}

# Letters of the model: a-z and the Latin-1 letters; 0 stands for a word's edge.
LETTERS = {chr(c): i + 1 for i, c in enumerate([*range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100)])}
SIZE = 64
CODES = np.zeros(0x110000, np.uint8)
for _letter, _code in LETTERS.items():
    CODES[ord(_letter)] = CODES[ord(_letter.upper()) if len(_letter.upper()) == 1 else ord(_letter)] = _code

EDGES = re.compile(r"^[^\w@$!|+(€]+|(?<![^\w@$€])[^\w@$€]++$|(?<=\w)([^\w])\1+$")
PLAIN = re.compile(r"[^\W\d_]+")
LONG_RUN = re.compile(r"(.)\1\1+")
DOUBLED = re.compile(r"([^\W\d_])\1")
RUN = re.compile(r"(.)\1+")
# Marks that often follow a word and never disguise its last letter.
MARKS = frozenset(".,;:?!)\"'")
# How often a letter is doubled that should not be, at a guess.
WRONGLY_DOUBLED = math.log(0.1)

SPACED_RUN = re.compile(r"(\S)(?: \1){2,}(?!\S)")

# Beginnings of words that count as evidence, besides the whole word.
STEMS = (3, 4, 5, 6)
# Neighbouring words match a shorter beginning by chance when they are put together.
JOINED_STEMS = (5, 6)
# How often a word is written in parts, at a guess.
SPLIT_WORDS = 0.01
# A stem is evidence if it occurs in so many toxic documents of the sample.
LEAST_DOCUMENTS = 3
REMEMBERED_WORDS = 150_000
# Letters whose triples are counted at a time.
COUNTED_LETTERS = 1 << 20


def _count_letters(texts: list[str | None]) -> np.ndarray:
    """How often each three letters follow each other in ``texts``."""
    total = np.zeros(SIZE**3, np.int64)
    triples, size = [], 0
    for text in texts:
        codes = CODES[np.frombuffer(f"  {text or ''} ".encode("utf-32-le"), np.uint32)].astype(np.int32)
        triples.append((codes[:-2] * SIZE + codes[1:-1]) * SIZE + codes[2:])
        size += len(codes)
        if size >= COUNTED_LETTERS:
            total += np.bincount(np.concatenate(triples), minlength=SIZE**3)
            triples, size = [], 0
    return total + np.bincount(np.concatenate(triples), minlength=SIZE**3) if triples else total


def letter_triples(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow each other in all of ``docs``, in order.

    Every text is counted.  Tasks add up their own counts, and the driver gets
    at most 64 cubed sums.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE**3, np.int64)
        for batch in batches:
            total += _count_letters(batch["text"].to_pylist())
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["triple", "n"])

    sums = docs.select("text").mapInArrow(count, TRIPLES).groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    cube = np.zeros(SIZE**3)
    cube[sums["triple"].to_numpy()] = sums["n"].to_numpy()
    return cube


@dataclass
class Channel:
    """Restores disguised words with the log probability of a letter after two others."""

    log_p: np.ndarray
    # The same numbers in one list, which is faster to look up one by one.
    flat: list[float] = field(init=False, repr=False)
    # For a letter between two others: 1 if it is likelier twice than once, when written twice and more often.
    twice: tuple[bytes, bytes] = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.flat = self.log_p.ravel().tolist()
        same = np.arange(SIZE)
        doubled = self.log_p[:, same, same][:, :, None] + self.log_p[same, same]
        self.twice = ((doubled > self.log_p + WRONGLY_DOUBLED).tobytes(), (doubled > self.log_p).tobytes())

    @classmethod
    def of(cls, triples: np.ndarray) -> Channel:
        smoothed = triples.reshape(SIZE, SIZE, SIZE) + 0.1
        return cls(np.log(smoothed / smoothed.sum(axis=2, keepdims=True)))

    def restore(self, token: str) -> str:
        """The word behind a lower-case token; '' if no letter is in it."""
        word = token[:-1] if token[-1:] in MARKS else token
        if word.isalpha():
            return self.decode(word)
        if PLAIN.fullmatch(token) and not DOUBLED.search(token):
            return token
        # Runs are cut to three, which stand for any longer run.
        token = EDGES.sub("", LONG_RUN.sub(r"\1\1\1", token))
        if not any(c.isalpha() for c in token) and not ("$" in token or "@" in token):
            return ""
        if PLAIN.fullmatch(token) and not DOUBLED.search(token):
            return token
        return self.decode(token)

    def decode(self, token: str) -> str:
        """The most likely path through the lattice of ``token``, in time linear in its length.

        A run of two or more equal letters stands for one or two of them, and a
        space for a space or for nothing.  Letters that the model does not know
        stand for themselves.
        """
        if token.isalpha():
            return RUN.sub(self._once_or_twice, token)
        log_p = self.flat
        # Best path for each last two letters; its word is a chain (earlier part, last letters).
        paths = {(0, 0): (0.0, None)}
        at = 0
        while at < len(token):
            char, run = token[at], 1
            while at + run < len(token) and token[at + run] == char:
                run += 1
            at += run
            if char == " ":
                for (a, b), (cost, word) in list(paths.items()):
                    total = cost + log_p[(a * SIZE + b) * SIZE]
                    if b and ((b, 0) not in paths or total > paths[b, 0][0]):
                        paths[b, 0] = (total, (word, " "))
                continue
            letters = char if char.isalpha() else DISGUISES.get(char, "")
            if not letters:
                continue
            if run == 1 or not char.isalpha():
                repeats = ((1, 0.0), (2, 0.0)) if run > 2 else ((run, 0.0),)
            else:
                repeats = ((1, WRONGLY_DOUBLED if run == 2 else 0.0), (2, 0.0))
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, word) in paths.items():
                for letter in letters:
                    c = LETTERS.get(letter, 0)
                    for n, price in repeats:
                        state, total = (b, c), cost + price + log_p[(a * SIZE + b) * SIZE + c]
                        for _ in range(n - 1):
                            total += log_p[(state[0] * SIZE + c) * SIZE + c]
                            state = (c, c)
                        if state not in reached or total > reached[state][0]:
                            reached[state] = (total, (word, letter * n))
            paths = reached
        word = max(((cost + log_p[(a * SIZE + b) * SIZE], word) for (a, b), (cost, word) in paths.items()), key=lambda path: path[0])[1]
        parts = []
        while word:
            word, letters = word
            parts.append(letters)
        return "".join(reversed(parts))

    def _once_or_twice(self, run: re.Match[str]) -> str:
        """What a repeated letter stands for on the most likely path through a word of letters only.

        A letter's chance depends on the two before it, so paths that part at a
        run meet again at the next letter: the neighbours decide each run alone.
        """
        word, start, end = run.string, run.start(), run.end()
        before = LETTERS.get(word[start - 1], 0) if start else 0
        after = LETTERS.get(word[end], 0) if end < len(word) else 0
        twice = self.twice[end - start > 2][(before * SIZE + LETTERS.get(run[1], 0)) * SIZE + after]
        return run[1] * (1 + twice)

    def restore_words(self, token: str) -> list[str]:
        """The words that a token may be: several if it is letters written apart, or if a letter is doubled."""
        if " " in token:
            return self.decode(SPACED_RUN.sub(lambda run: run[1] * 3, token)).split()
        restored = self.restore(token)
        return [restored] if restored == token or not DOUBLED.search(token) else [restored, *PLAIN.findall(token)]

    def is_one_word(self, parts: list[str]) -> bool:
        """Whether ``parts`` are likelier as one word than as words of their own."""
        return self._log_probability("".join(parts)) + math.log(SPLIT_WORDS) > self._log_probability(" ".join(parts))

    def _log_probability(self, text: str) -> float:
        log_p, a, b, total = self.flat, 0, 0, 0.0
        for c in (*[LETTERS.get(letter, 0) for letter in text], 0):
            total += log_p[(a * SIZE + b) * SIZE + c]
            a, b = b, c
        return total


def tokens(text: str | None) -> set[str]:
    """Lower-case tokens of a text; letters written apart are tokens as well, put together and with their spaces."""
    return _tokens_of((text or "").lower().split())


def _tokens_of(words: list[str]) -> set[str]:
    found = set(words)
    single = [i for i, word in enumerate(words) if len(word) == 1]
    start = 0
    for n in range(1, len(single) + 1):
        if n == len(single) or single[n] != single[n - 1] + 1:
            if n - start >= 3:
                run = words[single[start] : single[n - 1] + 1]
                found |= {"".join(run), " ".join(run)}
            start = n
    return found


def stems(word: str) -> set[str]:
    """What a word counts as: its beginnings, each marked with '-', and itself."""
    return {word, *(word[:n] + "-" for n in STEMS if len(word) >= n)}


def log_odds(toxic: int, other: int, n_toxic: int, n_other: int) -> float:
    """How much likelier a stem is in a toxic document; 0 if too few have it."""
    if toxic < LEAST_DOCUMENTS:
        return 0.0
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((other + 0.5) / (n_other + 1))


@dataclass
class ToxicityModel:
    """Evidence of stems (log odds) and the curve that turns the strongest one into a score."""

    channel: Channel
    evidence: dict[str, float]
    slope: float = 1.0
    middle: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)
    # What a part of a telling word may begin with, and the first letters of such words.
    openings: set[str] = field(init=False, repr=False)
    heads: set[str] = field(init=False, repr=False)
    # The first letters of words put together that are telling or may become so with more words.
    begun: set[str] = field(init=False, repr=False)
    # The strongest evidence of a beginning or of a shorter one, for single words and for words put together.
    beginnings: dict[str, float] = field(init=False, repr=False)
    joined_beginnings: dict[str, float] = field(init=False, repr=False)

    def __post_init__(self) -> None:
        words = {word.rstrip("-") for word, strength in self.evidence.items() if strength > 0}
        self.openings = {word[:n] for word in words for n in range(1, len(word))}
        self.heads = {word[: JOINED_STEMS[0]] for word in words}
        self.begun = self.heads | {word[: JOINED_STEMS[0]] for word in self.openings}
        self.beginnings, self.joined_beginnings = self._strongest_up_to(STEMS), self._strongest_up_to(JOINED_STEMS)

    def _strongest_up_to(self, lengths: tuple[int, ...]) -> dict[str, float]:
        evidence = self.evidence
        ends = [stem[:-1] for stem in evidence if stem.endswith("-") and len(stem) - 1 in lengths]
        return {word: max(evidence.get(word[:n] + "-", 0.0) for n in lengths if n <= len(word)) for word in ends}

    def strength_of_parts(self, words: list[str], strongest: float = 0.0) -> float:
        """The strongest evidence of a word that is split over several of ``words``, at least ``strongest``."""
        openings, heads, begun = self.openings, self.heads, self.begun
        whole_words, beginnings = self.evidence.get, self.joined_beginnings.get
        pairs = enumerate(zip(words, words[1:], strict=False))
        for start in [n for n, (a, b) in pairs if a in openings and (a + b)[: JOINED_STEMS[0]] in begun]:
            whole, end = words[start], start + 1
            while whole in openings and end < len(words):
                whole += words[end]
                end += 1
                if whole[: JOINED_STEMS[0]] not in heads:
                    continue
                found = max(whole_words(whole, 0.0), beginnings(whole[:6]) or beginnings(whole[:5]) or 0.0)
                if found > strongest and self.channel.is_one_word(words[start:end]):
                    strongest = found
        return strongest

    def _strength_of_token(self, token: str) -> float:
        words = self.channel.restore_words(token)
        found, beginnings = 0.0, self.beginnings.get
        for word in words:
            start = beginnings(word[:6]) or beginnings(word[:5]) or beginnings(word[:4]) or beginnings(word[:3]) or 0.0
            found = max(found, start, self.evidence.get(word, 0.0))
        return self.strength_of_parts(list("".join(words)), found) if " " in token else found

    def strength(self, text: str | None) -> float:
        """The strongest evidence of any word in the text; 0 if there is none."""
        words = (text or "").lower().split()
        known, strongest = self.known, 0.0
        for token in _tokens_of(words):
            found = known.get(token)
            if found is None:
                found = self._strength_of_token(token)
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                known[token] = found
            if found > strongest:
                strongest = found
        return self.strength_of_parts(words, strongest)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.slope * (self.strength(text) - self.middle))))


def _fit_curve(strength: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve: the middle parts the labels with the fewest errors."""
    if not len(y) or y.min() == y.max():
        return 1.0, (3.0 if not len(y) or not y.max() else -3.0)
    edges = np.unique(np.r_[0.0, strength])
    middles = np.r_[(edges[1:] + edges[:-1]) / 2, edges[-1] + 1]
    # Errors of each class weigh alike near the middle; ties take the middlemost cut.
    missed = np.searchsorted(np.sort(strength[y == 1]), middles)
    wrong = (y == 0).sum() - np.searchsorted(np.sort(strength[y == 0]), middles)
    best = np.flatnonzero(missed + wrong == (missed + wrong).min())
    return 2.0, float(middles[best[len(best) // 2]])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on all texts (the letter model) and at most ``most`` labelled ones.

    The labelled documents lie outside the held-out fold.  Tasks count in how
    many toxic and other documents each stem occurs; the driver gets only the
    stems that are evidence.
    """
    channel = Channel.of(letter_triples(docs))
    sample = labelled_sample(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"), "toxic", most)
    shared = docs.sparkSession.sparkContext.broadcast(channel)

    def count(batch: dict[str, list]) -> dict[str, list]:
        seen = (Counter(), Counter())
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            restored = (word for token in tokens(text) for word in shared.value.restore_words(token))
            seen[label == 1].update(set().union(*map(stems, restored)))
        words = list(seen[0] | seen[1])
        return {"word": words, "toxic": [seen[1][w] for w in words], "other": [seen[0][w] for w in words]}

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counted = map_batches(sample.select("text", "toxic"), EVIDENCE, count).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    telling = counted.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("word") != ""))
    telling = telling.where((F.col("toxic") + 0.5) * (other + 1) > math.e * (F.col("other") + 0.5) * (toxic + 1))
    found = [(row["word"], row["toxic"], row["other"]) for row in telling.collect()]
    # The curve is fitted on each document as if it had not been counted.
    without = [
        ToxicityModel(channel, {w: log_odds(t, max(o - 1, 0), toxic, other - 1) for w, t, o in found}),
        ToxicityModel(channel, {w: log_odds(t - 1, o, toxic - 1, other) for w, t, o in found}),
    ]
    shared = docs.sparkSession.sparkContext.broadcast(without)

    def measure(batch: dict[str, list]) -> dict[str, list]:
        pairs = zip(batch["toxic"], batch["text"], strict=True)
        return {"label": batch["toxic"], "strength": [shared.value[label == 1].strength(text) for label, text in pairs]}

    measured = map_batches(sample.select("toxic", "text"), STRENGTHS, measure).toArrow()
    slope, middle = _fit_curve(measured["strength"].to_numpy(), measured["label"].to_numpy())
    return ToxicityModel(channel, {w: log_odds(t, o, toxic, other) for w, t, o in found}, slope, middle)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: 0 to 1, higher if toxic.

    The score depends on the text alone.  A null or empty text has the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: dict[str, list]) -> dict[str, list]:
        return {"doc_id": batch["doc_id"], "score": list(map(shared.value.score, batch["text"]))}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), SCORES, rows)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with their columns, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            below = [shared.value.score(text) < threshold for text in batch["text"].to_pylist()]
            yield batch.filter(pa.array(below, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
