"""What rejected log lines have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word belongs to a template if it stands at its place in this share of the
# lines with the same reject reason, and in two lines at least.
CONSTANT_SHARE = 0.3
VARIABLE = "*"


def line_templates(lines: DataFrame, constant_share: float = CONSTANT_SHARE) -> DataFrame:
    """``[reject_reason, template, records, example]`` from ``[reject_reason, line]``.

    Digits are written as 0 and runs of them as one, so numbers of the same form
    are equal.  Words that are frequent at their place make up the template; runs
    of others appear as ``*``.  A missing line has the template ''.  The example
    is the smallest line of its template.
    """
    shape = F.regexp_replace(F.coalesce("line", F.lit("")), "[0-9]+", "0")
    words = F.filter(F.split(shape, " "), lambda word: word != "")
    # Equal shapes are counted before their words are looked at.
    shapes = lines.groupBy("reject_reason", words.alias("words")).agg(
        F.count(F.lit(1)).alias("records"), F.min("line").alias("example")
    )
    totals = lines.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("total"))
    places = shapes.select("reject_reason", "records", F.posexplode("words").alias("place", "word"))
    frequent = places.groupBy("reject_reason", "place", "word").agg(F.sum("records").alias("records")).join(totals, "reject_reason")
    # At most 1 / constant_share words for each place of the longest line.
    constant = (
        frequent.where((F.col("records") >= F.col("total") * constant_share) & (F.col("records") > 1))
        .groupBy("reject_reason")
        .agg(F.collect_set(F.struct("place", "word")).alias("constant"))
    )
    kept = F.transform(
        "words",
        lambda word, n: F.when(F.array_contains("constant", F.struct(n.alias("place"), word.alias("word"))), word).otherwise(VARIABLE),
    )
    text = F.regexp_replace(F.array_join(kept, " "), r"(?<![^ ])\*(?: \*)+(?![^ ])", VARIABLE)
    templates = shapes.join(constant, "reject_reason", "left").withColumn("template", F.coalesce(text, F.lit("")))
    return templates.groupBy("reject_reason", "template").agg(
        F.sum("records").alias("records"), F.min("example").alias("example")
    )
