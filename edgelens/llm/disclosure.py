"""Personal data in documents, and the terms that give it away.

Addresses and numbers of persons are found by pattern.  Removing them is not
enough if a rare word beside them, such as a name, leads to the same person.
So the corpus is asked which terms reveal a protected value: if documents with a
term mostly hold the same value, the term leaves little to know about it.  What
it leaves is measured in bits, as the surprise at finding the value in a document
with the term.  Terms that leave less than a threshold are marked too, and are
generalised or removed with the rest.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgelens.config import materialize

KINDS = ("email", "ip", "card", "phone")
# Patterns that can't start inside a run which has just failed to match: the
# result is that of the plain pattern, in time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

# A term is marked if it leaves at most this many bits about a value.  One unrelated
# document is added to those with the term, so that a single one proves nothing:
# a pair seen in two documents of two leaves 0.58 bits, in one of one a whole bit.
BITS_LEFT = 0.75
# Documents that have this share of their terms only in common are copies of each
# other, which says nothing about single terms.
COPY_SHARE = 0.2
TERM = r"[\p{L}\p{N}]"

SPAN = "struct<start:int,kind:int,stop:int>"


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def find_spans(text: Column, pattern: Column, kind: int, valid=lambda hit: F.lit(True)) -> Column:
    """Array of (start, kind, stop) in code points of the valid matches in ``text``.

    The text between matches and the matches themselves alternate, so their
    lengths give the positions.
    """
    between, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    empty = F.array().cast(f"array<{SPAN}>")

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["between"])
        stop = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop")).cast(SPAN)
        found = F.when(pair["hit"].isNotNull() & valid(pair["hit"]), F.array_append(seen["spans"], span))
        return F.struct(stop.alias("at"), found.otherwise(seen["spans"]).alias("spans"))

    pairs = F.arrays_zip(between.alias("between"), hits.alias("hit"))
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.aggregate(pairs, start, step, lambda seen: seen["spans"])


def personal_spans(text: Column) -> Column:
    """Sorted spans of all kinds; texts without '@' or digits are not searched."""
    none = F.array().cast(f"array<{SPAN}>")
    found = [
        F.when(
            text.contains("@") if kind == "email" else text.rlike(PATTERNS[kind]),
            find_spans(text, F.lit(PATTERNS[kind]), n, lambda hit, kind=kind: _is_valid(kind, hit)),
        ).otherwise(none)
        for n, kind in enumerate(KINDS)
    ]
    numbers = F.when(text.rlike("[0-9]"), F.concat(*found[1:])).otherwise(none)
    return F.array_sort(F.concat(found[0], numbers))


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}]+"), "")


def revealing_terms(searched: DataFrame, bits_left: float = BITS_LEFT) -> DataFrame:
    """(term) for the terms that reveal a protected value somewhere in the corpus.

    ``searched`` has ``text`` and its ``base`` spans.  All terms of a document count,
    however far they are from the value.  Only values in two different texts can
    be judged; they are few, so terms are paired with these alone, and pairs as
    well as terms are counted before they are joined.
    """
    text = F.col("text")
    value = F.explode(F.array_distinct(F.transform("base", lambda s: F.substring(text, s["start"] + 1, s["stop"] - s["start"]))))
    held = searched.where(F.size("base") > 0).select(
        value.alias("value"), F.xxhash64("text").alias("key"), F.array_distinct(_terms(sanitised(text, F.col("base")))).alias("terms")
    )
    held = materialize(held, "protected-values")
    several = F.min("key") < F.max("key")
    values = held.groupBy("value").agg(several.alias("several"), F.count("*").alias("n_value"), F.max(F.size("terms")).alias("n_terms"))
    values = values.where("several").drop("several")
    pairs = (
        held.join(values.select("value"), "value", "left_semi")
        .select("value", "key", F.explode("terms").alias("term"))
        .groupBy("value", "term")
        .agg(several.alias("several"), F.count("*").alias("n_both"))
        .where("several")
    )
    terms = searched.select(F.explode(F.array_distinct(_terms(text))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    left = F.log2((F.col("n_term") + 1) / F.col("n_both"))
    revealing = pairs.join(terms.withColumnRenamed("term", "word"), (F.col("term") == F.col("word")) & (left <= bits_left))

    known = F.log2(F.lit(float(max(searched.count(), 1))) / F.col("n_value"))
    found = revealing.groupBy("value").agg(F.collect_set("term").alias("found")).join(values, "value")
    # A value that most documents hold has nothing to reveal.
    single = (known > bits_left) & (F.size("found") <= F.greatest(F.col("n_terms") * COPY_SHARE, F.lit(1)))
    return found.where(single).select(F.explode("found").alias("term")).distinct()


def find_personal_data(docs: DataFrame, bits_left: float = BITS_LEFT) -> DataFrame:
    """(doc_id, base, terms) for every row of ``docs``.

    ``base`` and ``terms`` are sorted arrays of (start, kind, stop) in code
    points: the addresses and numbers found by pattern, with ``kind`` an index
    of ``KINDS``, and the terms that reveal them, with the kind after those.
    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    # Written once with its rows numbered, so that later steps find the same rows.
    searched = materialize(
        docs.select("doc_id", text.alias("text")).select(
            "doc_id", "text", F.monotonically_increasing_id().alias("row"), personal_spans(F.col("text")).alias("base")
        ),
        "personal-data",
    )
    revealing = materialize(revealing_terms(searched, bits_left), "revealing-terms")
    words = searched.select("row", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    held = words.join(revealing, "term").groupBy("row").agg(F.array_sort(F.collect_set("term")).alias("held"))
    held = materialize(held, "held-terms")

    one_of = F.concat(F.lit(f"(?iu)(?<!{TERM})(?:"), F.array_join("held", "|"), F.lit(f")(?!{TERM})"))
    none = F.array().cast(f"array<{SPAN}>")
    found = F.when(F.col("held").isNotNull(), find_spans(F.col("text"), one_of, len(KINDS))).otherwise(none)
    return searched.join(held, "row", "left").select("doc_id", "base", found.alias("terms"))


def spans_text(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, (*KINDS, "term")))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))),
        ",",
    )


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, and terms removed.

    ``spans`` are sorted; a span that starts inside an earlier one is covered by it.
    """
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS), F.lit(""))

    def step(seen: Column, span: Column) -> Column:
        before = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        longer = F.greatest(seen["at"], span["stop"])
        return F.when(
            span["start"] >= seen["at"],
            F.struct(longer.alias("at"), F.concat(seen["text"], before, F.get(names, span["kind"])).alias("text")),
        ).otherwise(F.struct(longer.alias("at"), seen["text"].alias("text")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
