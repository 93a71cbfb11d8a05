"""What each filter of a cleaning chain removes, alone and together with the others.

Filters overlap, so what one of them removes depends on those before it.  Each
document is reduced to the set of filters that it fails.  From the counts of
these sets follows how many documents every coalition of filters removes, and
from the coalitions everything else: a filter's removals at its place in a
chain are the difference of two coalitions, and its fair share of all removals
is its Shapley value, the exact solution of a weighted least-squares problem.
"""

from __future__ import annotations

from fractions import Fraction
from functools import lru_cache
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from edgelens.llm.texts import SPACE_CLASS, map_batches

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKUP = r"[#$%&*|]"

# What is counted for each coalition: all documents, good ones and toxic ones.
MEASURES = ("documents", "good", "toxic")

AUDIT = StructType(
    [
        StructField("part", StringType()),
        StructField("filter_order", StringType()),
        StructField("step", IntegerType()),
        *(
            StructField(name, LongType())
            for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
        ),
    ]
)


def failed_by_text(text: Column) -> Column:
    """Bits of the filters A to D that ``text`` fails by itself."""
    words = F.array_remove(F.split(text, SPACE_CLASS + "+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [
        F.size(words) < MIN_WORDS,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
        capitals.cast("long") * 100 > F.length(text).cast("long") * MAX_CAPITALS_PERCENT,
        text.rlike(MARKUP),
    ]
    return sum((F.when(failed, 1 << n).otherwise(0) for n, failed in enumerate(fails)), F.lit(0))


def failure_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): documents of each language by the filters they fail.

    A document fails the last filter if another one with a smaller doc_id has
    the same text, which is told from the texts' SHA-256.  Copies are counted
    before they meet, so a text that a third of all documents share is a few rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        failed_by_text(text).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    judged = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = own.join(judged, "doc_id", "left").select(
        *own.columns,
        F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"),
        F.col("doc_id").isNull().alias("unnumbered"),
    )
    kind = ["digest", "failed", "part", "good", "toxic", "unnumbered"]
    rows = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    first = F.min(F.when(~F.col("unnumbered"), F.struct("doc_id", "n")))
    copies = rows.groupBy(*kind).agg(F.sum("n").alias("n"), first.alias("first"))

    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    unique = F.when(F.col("unnumbered"), F.col("n")).when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    copy_bit = 1 << (len(FILTERS) - 1)
    split = F.array(
        F.struct(F.col("failed"), F.col("unique").alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(copy_bit)).alias("failed"), (F.col("n") - F.col("unique")).alias("n")),
    )
    counted = copies.withColumn("unique", unique).select("part", "good", "toxic", F.inline(split)).where("n > 0")
    return counted.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def coalition_removals(sets: DataFrame) -> DataFrame:
    """(part, documents, good, toxic): per part what each coalition of filters removes.

    The arrays are indexed by coalition, a set of bits like ``failed``.  Their
    first entry, of the coalition without filters, holds all documents instead
    of none.
    """

    def removed(measure: str) -> list[Column]:
        by_coalition = (F.when(F.col("failed").bitwiseAND(F.lit(c)) != 0, F.col(measure)) for c in range(1, 1 << len(FILTERS)))
        return [F.sum(measure), *(F.coalesce(F.sum(hit), F.lit(0)) for hit in by_coalition)]

    return sets.groupBy("part").agg(*(F.array(*removed(m)).alias(m) for m in MEASURES))


@lru_cache(maxsize=4)
def shapley_weights(players: int) -> tuple[tuple[Fraction, ...], ...]:
    """For each player the factor of each coalition's value in the player's share.

    The shares s minimise the sum over coalitions C, weighted by the Shapley
    kernel, of (value(C) - sum of s in C)^2, where all shares together must equal
    the value of the full coalition.  With a multiplier for that condition the
    minimum solves a linear system.  It is solved here in exact fractions for
    all right-hand sides at once, as the shares are linear in the values.
    """
    full = (1 << players) - 1
    kernel = {
        c: Fraction(players - 1, comb(players, c.bit_count()) * c.bit_count() * (players - c.bit_count()))
        for c in range(1, full)
    }
    holds = [[c >> p & 1 for c in range(full + 1)] for p in range(players)]
    # One row per player and one for the condition: unknowns, multiplier, then factors of the values.
    system = [
        [sum((w * holds[p][c] * holds[q][c] for c, w in kernel.items()), Fraction(0)) for q in range(players)]
        + [Fraction(1)]
        + [kernel.get(c, Fraction(0)) * holds[p][c] for c in range(full + 1)]
        for p in range(players)
    ]
    system.append([Fraction(1)] * players + [Fraction(0)] + [Fraction(int(c == full)) for c in range(full + 1)])
    for n in range(players + 1):
        pivot = next(r for r in range(n, players + 1) if system[r][n])
        system[n], system[pivot] = system[pivot], system[n]
        system[n] = [x / system[n][n] for x in system[n]]
        for r in range(players + 1):
            if r != n and system[r][n]:
                factor = system[r][n]
                system[r] = [x - factor * y for x, y in zip(system[r], system[n], strict=True)]
    return tuple(tuple(row[players + 1 :]) for row in system[:players])


def chain_steps(documents: list[int], good: list[int], toxic: list[int]) -> list[dict[str, object]]:
    """One row per order of the filters and step, from the removals of all coalitions of one part."""
    everything, players = documents[0], len(FILTERS)
    documents, good, toxic = ([0, *removed[1:]] for removed in (documents, good, toxic))
    full = (1 << players) - 1
    shares = [sum(f * v for f, v in zip(factors, documents, strict=True)) for factors in shapley_weights(players)]
    rows = []
    for order in permutations(range(players)):
        before = 0
        for step, player in enumerate(order, 1):
            after = before | 1 << player
            removed = documents[after] - documents[before]
            rows.append(
                {
                    "filter_order": "".join(FILTERS[p] for p in order),
                    "step": step,
                    "kept": everything - documents[after],
                    "removed": removed,
                    "redundant": documents[1 << player] - removed,
                    "unique_fails": documents[full] - documents[full ^ 1 << player],
                    "good_lost": good[after] - good[before],
                    "toxic_lost": toxic[after] - toxic[before],
                    "shapley": int(shares[player] * factorial(players)),
                }
            )
            before = after
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of every filter at every step of every order, per language.

    The filters remove a document that (A) has under 200 words, (B) has fewer
    than 50 distinct words in 100, (C) has more than 3 capitals A-Z in 100
    characters, (D) holds one of ``#$%&*|``, or (E) repeats the text of a
    smaller doc_id, whether that one was removed or not.  Per step, ``kept``
    and ``removed`` count documents; ``redundant`` those that fail the filter but
    were gone before; ``unique_fails`` those that fail no other; ``good_lost`` and
    ``toxic_lost`` the removed ones labelled so.  ``shapley`` is the filter's
    removals summed over all orders: the number of orders times its Shapley value.

    Null texts count as empty and null languages as ''.  Repeated rows count
    each; rows without a doc_id never fail E.  Repeated labels of a document
    count as 1 if one of them is.  No documents give no rows.
    """

    def steps(batch: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in AUDIT.names}
        for part, *removals in zip(batch["part"], *(batch[m] for m in MEASURES), strict=True):
            for row in chain_steps(*removals):
                out["part"].append(part)
                for name, value in row.items():
                    out[name].append(value)
        return out

    return map_batches(coalition_removals(failure_sets(docs, labels)), AUDIT, steps)
