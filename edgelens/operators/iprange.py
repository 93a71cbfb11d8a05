"""IPv4 range dimension and the range join that locates clients.

Spark has no range join: ``ip between start and end`` alone plans as a
nested-loop join.  Here the range table is first turned into *disjoint*
lookup intervals that encode the vendor-file lookup rule (the range with
the greatest start at or below the address, checked against its end).
Each interval is then listed under every /16 prefix it touches; a request
joins on its own prefix with an equi-join and keeps ``between`` as the
residual condition.  Because the intervals are disjoint, the prefix table
has at most (distinct starts + 65,536) rows and each address matches at
most one interval.

Work that needs the global order of the ranges (overlap flags, the next
start) is done as a two-level scan: windows inside each /16 bucket, plus a
window over the per-bucket summaries, which number at most 65,536.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgelens.config import (
    DEFAULT_CARRIER_PLACEHOLDER,
    JOIN_SALT_BUCKETS,
    materialize,
    UNLOCATED_CARRIER,
    UNLOCATED_LOCATION,
)
from edgelens.functions.ipv4 import ipv4_to_number, number_to_ipv4
from edgelens.operators.joins import fits_broadcast

PREFIX_BITS = 16

_RANGE_ORDER = ["ip_start", "ip_end", "location", "carrier"]


def parse_ip_ranges(
    ranges: DataFrame, placeholder: str = DEFAULT_CARRIER_PLACEHOLDER, distinct: bool = True
) -> DataFrame:
    """Numeric ``[ip_start, ip_end, location, carrier]`` rows.

    Rows whose bounds do not parse, or whose start exceeds the end, are left
    out; the vendor's no-data carrier ``placeholder`` becomes ''.  Repeated
    rows collapse unless ``distinct`` is false (for consumers that group by
    start anyway, which saves a shuffle).
    """
    carrier = F.when(F.col("carrier") == F.lit(placeholder), F.lit("")).otherwise(F.col("carrier"))
    parsed = (
        ranges.select(
            ipv4_to_number(F.col("begin_ip")).alias("ip_start"),
            ipv4_to_number(F.col("end_ip")).alias("ip_end"),
            F.col("location"),
            carrier.alias("carrier"),
        )
        .where(
            F.col("ip_start").isNotNull()
            & F.col("ip_end").isNotNull()
            & (F.col("ip_start") <= F.col("ip_end"))
        )
    )
    return parsed.distinct() if distinct else parsed


def ip_range_dimension(
    ranges: DataFrame, placeholder: str = DEFAULT_CARRIER_PLACEHOLDER
) -> DataFrame:
    """Numeric inclusive ranges, placeholder carrier blanked, overlaps flagged.

    ``overlaps`` is true when the row shares an address with another row.
    """
    scanned = _with_neighbours(_by_bucket(parse_ip_ranges(ranges, placeholder)), _RANGE_ORDER)
    overlaps = F.coalesce(F.col("_prev_end") >= F.col("ip_start"), F.lit(False)) | F.coalesce(
        F.col("_next_start") <= F.col("ip_end"), F.lit(False)
    )
    return scanned.select(*_RANGE_ORDER, overlaps.alias("overlaps"))


def _by_bucket(rows: DataFrame) -> DataFrame:
    """Rows hash-partitioned by the /16 bucket of their start (``_b``).

    Later groupings and windows keyed by ``_b`` (plus more columns) reuse
    this partitioning instead of adding exchanges of their own.
    """
    return rows.withColumn("_b", F.shiftright(F.col("ip_start"), PREFIX_BITS)).repartition("_b")


def _with_neighbours(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_prev_end`` (max end of all earlier rows) and ``_next_start``.

    "Earlier" and "next" follow the total order ``order``, which starts with
    ``ip_start``.  ``rows`` must come from ``_by_bucket``.  Computed per /16
    bucket, then stitched across buckets with a scan over the bucket
    summaries.
    """
    in_bucket = Window.partitionBy("_b").orderBy(*order)
    bucketed = rows.withColumn(
        "_prev_end_in", F.max("ip_end").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_next_start_in", F.lead("ip_start").over(in_bucket))

    # At most 65,536 bucket rows: a single ordered scan over them is bounded.
    across = Window.orderBy("_b")
    summary = (
        rows.groupBy("_b")
        .agg(F.max("ip_end").alias("_bmax"), F.min("ip_start").alias("_bmin"))
        .withColumn(
            "_prev_end_before", F.max("_bmax").over(across.rowsBetween(Window.unboundedPreceding, -1))
        )
        .withColumn("_next_start_after", F.lead("_bmin").over(across))
        .select("_b", "_prev_end_before", "_next_start_after")
    )
    return (
        bucketed.join(F.broadcast(summary), "_b")
        .withColumn("_prev_end", F.greatest("_prev_end_in", "_prev_end_before"))
        .withColumn("_next_start", F.coalesce("_next_start_in", "_next_start_after"))
        .drop("_b", "_prev_end_in", "_next_start_in", "_prev_end_before", "_next_start_after")
    )


def ip_range_overlaps(dim: DataFrame) -> DataFrame:
    """Every unordered pair of distinct dimension rows sharing an address.

    Only rows already flagged as overlapping take part.  Both rows of a pair
    cover the /16 prefix where their intersection starts, and the pair is
    emitted only under that prefix, so each pair appears exactly once.
    """
    flagged = dim.where("overlaps").select(*_RANGE_ORDER)
    exploded = flagged.withColumn(
        "_p",
        F.explode(
            F.sequence(
                F.shiftright("ip_start", PREFIX_BITS), F.shiftright("ip_end", PREFIX_BITS)
            )
        ),
    )
    short = {"ip_start": "start", "ip_end": "end", "location": "location", "carrier": "carrier"}
    a = exploded.select("_p", *[F.col(c).alias(f"a_{short[c]}") for c in _RANGE_ORDER])
    b = exploded.select("_p", *[F.col(c).alias(f"b_{short[c]}") for c in _RANGE_ORDER])
    meet = F.greatest("a_start", "b_start")
    cond = (
        (F.shiftright(meet, PREFIX_BITS) == F.col("_p"))
        & (meet <= F.least("a_end", "b_end"))
        & (
            F.struct("a_start", "a_end", "a_location", "a_carrier")
            < F.struct("b_start", "b_end", "b_location", "b_carrier")
        )
    )
    return (
        a.join(b, "_p")
        .where(cond)
        .select(
            "a_start", "a_end", "a_location", "a_carrier", "b_start", "b_end", "b_location", "b_carrier"
        )
    )


def lookup_intervals(dim: DataFrame) -> DataFrame:
    """Disjoint intervals that reproduce the vendor lookup rule.

    For each distinct start ``s`` the winning row is the one with the
    greatest end, then smallest location, then smallest carrier.  Addresses
    from ``s`` up to the next distinct start minus one have ``s`` as their
    greatest start at or below; they are located when they do not pass the
    winner's end.  So the winner answers exactly ``[s, min(end, next-1)]``.
    """
    winners = (
        _by_bucket(dim)
        .groupBy("_b", "ip_start")
        .agg(F.min(F.struct((-F.col("ip_end")).alias("neg_end"), "location", "carrier")).alias("_w"))
        .select(
            "_b",
            "ip_start",
            (-F.col("_w.neg_end")).alias("ip_end"),
            F.col("_w.location").alias("location"),
            F.col("_w.carrier").alias("carrier"),
        )
    )
    scanned = _with_neighbours(winners, ["ip_start"])
    eff_end = F.when(F.col("_next_start").isNull(), F.col("ip_end")).otherwise(
        F.least(F.col("ip_end"), F.col("_next_start") - F.lit(1))
    )
    return scanned.select("ip_start", eff_end.alias("ip_end"), "location", "carrier")


@dataclass
class GeoIndex:
    """Materialised lookup table for ``geolocate``.

    ``table`` lists each disjoint lookup interval under every /16 prefix it
    touches, with its location and carrier and, when labels were given,
    the normalised province and ISP names.  It is materialised once, so
    each use (a job, or every micro-batch of a stream) reads it instead of
    recomputing the range scans.
    """

    table: DataFrame
    broadcastable: bool
    unlocated_province: str | None = None
    unlocated_isp: str | None = None

    @property
    def labelled(self) -> bool:
        return "_lk_province" in self.table.columns


def build_geo_index(
    ranges: DataFrame,
    province_vocab: DataFrame | None = None,
    isp_vocab: DataFrame | None = None,
) -> GeoIndex:
    """Build and materialise the prefix index of parsed range rows.

    ``ranges`` has ``[ip_start, ip_end, location, carrier]`` (the output of
    ``parse_ip_ranges`` or ``ip_range_dimension``; repeated rows are fine).
    With both vocabularies the index also carries the normalised province
    and ISP names.  The label table is materialised once, since several
    steps read it.  Fails when the range table has no usable row.
    """
    from edgelens.operators.labels import label_table

    ranges = ranges.select(*_RANGE_ORDER)
    if ranges.limit(1).count() == 0:
        raise ValueError("the IP range table is missing or has no usable rows")
    intervals = lookup_intervals(ranges)
    cols = [
        F.col("ip_start").alias("_lk_start"),
        F.col("ip_end").alias("_lk_end"),
        F.col("location").alias("_lk_location"),
        F.col("carrier").alias("_lk_carrier"),
    ]
    unlocated = (None, None)
    if province_vocab is not None and isp_vocab is not None:
        table = materialize(label_table(ranges, province_vocab, isp_vocab), "ip_labels")
        for kind, text_col, out in (("province", "location", "province"), ("isp", "carrier", "isp")):
            names = table.where(F.col("kind") == kind).select(
                F.col("text").alias(text_col), F.col("name").alias(out)
            )
            intervals = intervals.join(names, text_col, "left")
        cols += [F.col("province").alias("_lk_province"), F.col("isp").alias("_lk_isp")]
        picked = {
            r["kind"]: r["name"]
            for r in table.where(
                ((F.col("kind") == "province") & (F.col("text") == F.lit(UNLOCATED_LOCATION)))
                | ((F.col("kind") == "isp") & (F.col("text") == F.lit(UNLOCATED_CARRIER)))
            ).collect()
        }
        unlocated = (picked.get("province"), picked.get("isp"))
    prefixes = F.explode(
        F.sequence(F.shiftright("ip_start", PREFIX_BITS), F.shiftright("ip_end", PREFIX_BITS))
    )
    table = materialize(intervals.select(prefixes.alias("_lk_prefix"), *cols), "ip_prefix_index")
    return GeoIndex(table, fits_broadcast(table), *unlocated)


def geolocate(
    df: DataFrame,
    index: GeoIndex,
    ip_col: str = "client_ip",
    salt_buckets: int = JOIN_SALT_BUCKETS,
) -> DataFrame:
    """Add ``ip_number``, ``location`` and ``carrier`` (and labels) per row.

    Rows whose address is unparsable or outside every range stay, located
    at ``未知国家`` / ``未知地区``.  The index is broadcast when its checked
    size allows.  Otherwise both sides shuffle on the /16 prefix plus a salt
    (index rows copied once per salt, each request picking a salt from a
    hash of its own row), so one busy prefix is spread over many tasks.
    With a labelled index, ``province`` and ``isp`` are added as well.
    """
    facts = df.withColumn("ip_number", ipv4_to_number(F.col(ip_col))).withColumn(
        "_prefix", F.shiftright("ip_number", PREFIX_BITS)
    )
    cond = (F.col("_prefix") == F.col("_lk_prefix")) & F.col("ip_number").between(
        F.col("_lk_start"), F.col("_lk_end")
    )
    if index.broadcastable:
        lookup = F.broadcast(index.table)
    else:
        facts = facts.withColumn(
            "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets)).cast("int")
        )
        lookup = index.table.withColumn("_lk_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        cond = cond & (F.col("_salt") == F.col("_lk_salt"))
    out = (
        facts.join(lookup, cond, "left")
        .withColumn("location", F.coalesce("_lk_location", F.lit(UNLOCATED_LOCATION)))
        .withColumn("carrier", F.coalesce("_lk_carrier", F.lit(UNLOCATED_CARRIER)))
    )
    if index.labelled:
        out = out.withColumn(
            "province", F.coalesce("_lk_province", F.lit(index.unlocated_province))
        ).withColumn("isp", F.coalesce("_lk_isp", F.lit(index.unlocated_isp)))
    return out.drop(*[c for c in out.columns if c.startswith("_lk_")], "_prefix", "_salt")


def search_ip_ranges(dim: DataFrame, text: str) -> DataFrame:
    """Ranges whose location or carrier contains ``text``, bounds dotted."""
    if not text:
        raise ValueError("search text must not be empty")
    return dim.where(F.col("location").contains(text) | F.col("carrier").contains(text)).select(
        number_to_ipv4(F.col("ip_start")).alias("begin_ip"),
        number_to_ipv4(F.col("ip_end")).alias("end_ip"),
        "location",
        "carrier",
    )
