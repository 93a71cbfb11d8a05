"""Mixing sources to target weights.

The words of each source are added up, and a repetition rate per source brings
it to its share of the mix.  A document then goes in floor(rate) times, and
once more with a probability equal to the fraction, drawn from a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgelens.config import materialize
from edgelens.llm.texts import WORD

# Weights of the sources in code-point order of their names, repeating; the
# share of all words that the mix holds; and the most repeats of one source.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0

# Draws per source among which the one that comes closest to its target is used.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _drawn(doc_id: Column, seed: Column, rate: Column) -> Column:
    """How often a document goes into the mix: the same on every run."""
    uniform = F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("int")).cast("int")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size), one row per source.

    Targets follow the weights and add up to ``share`` of all words.  None is
    above ``most_repeats`` times its source; what that cuts off is shared among
    the others by weight until none is above.  Null is the last source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1))
    # Sources reach their limit in the order of limit / weight.  Once those
    # before a source are at theirs, the rest is shared at this level per
    # weight; the first source whose limit is not below it sets the level,
    # which is the highest of those that leave a source below its limit.
    limit = F.col("source_size") * F.lit(most_repeats)
    everything = Window.partitionBy()
    full = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rest = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum(limit).over(full), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    leveled = weighed.withColumn("level", rest / open_weight)
    level = F.max(F.when(F.col("level") <= limit / F.col("weight"), F.col("level"))).over(everything)
    target = F.least(limit, F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return leveled.select("source", "source_size", target.cast("double").alias("target"))


def source_plan(sized: DataFrame, **targets) -> DataFrame:
    """(source, source_size, target, rate, seed) from ``sized`` (doc_id, source, size).

    Long documents make a single draw miss its target, so each source uses the
    seed, out of ``SEEDS``, whose draw comes closest.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, **targets).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    plan = materialize(plan, "source-targets")
    rates = plan.select(F.col("source").alias("of"), "rate")
    taken = [
        F.sum(F.col("size") * _drawn(F.col("doc_id"), F.lit(n), F.col("rate"))).alias(f"taken{n}") for n in range(SEEDS)
    ]
    draws = sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(*taken)
    joined = plan.join(draws, F.col("source").eqNullSafe(F.col("of")))
    misses = [F.struct(F.abs(F.col(f"taken{n}") - F.col("target")).alias("miss"), F.lit(n).alias("n")) for n in range(SEEDS)]
    return materialize(
        joined.select("source", "source_size", "target", "rate", F.least(*misses)["n"].alias("seed")), "source-plan"
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words), written once: counting reads every text."""
    return materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def mixed_amounts(docs: DataFrame, **targets) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``taken`` is the number of words that the mix takes from the document,
    repeats counted; it is 0, one or two times its size.  A null source is a
    source of its own.  Rows of a source that have no doc_id are taken equally often.
    """
    sized = sized_documents(docs)
    plan = source_plan(sized, **targets).withColumnRenamed("source", "of")
    copies = _drawn(F.col("doc_id"), F.col("seed"), F.col("rate"))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken")
    )


def mix(docs: DataFrame, **targets) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    plan = source_plan(sized_documents(docs), **targets).alias("plan")
    copies = _drawn(F.col("doc.doc_id"), F.col("plan.seed"), F.col("plan.rate"))
    joined = docs.alias("doc").join(plan, F.col("doc.source").eqNullSafe(F.col("plan.source")))
    return joined.select(F.explode(F.array_repeat(F.struct("doc.*"), copies)).alias("row")).select("row.*")
