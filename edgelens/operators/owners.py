"""The domain-to-customer dimension and the joins that use it.

The owner of a request depends only on its domain, so reports attach
owners to already aggregated domain rows (a few rows per domain and
minute) rather than to every request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _owner_or_zero() -> F.Column:
    # A NULL owner in the customer table means "no real customer", like 0.
    return F.coalesce(F.col("owner_id"), F.lit(0)).cast("int")


def owner_dimension(owners: DataFrame) -> DataFrame:
    """One row per exact domain string; the greatest owner id wins.

    Domains are compared exactly: case, spaces and Unicode form matter and
    nothing is trimmed.  NULL owners count as 0.
    """
    return owners.groupBy("domain").agg(F.max(_owner_or_zero()).alias("owner_id"))


def owner_conflicts(owners: DataFrame) -> DataFrame:
    """Domains listed with two or more distinct owners, and the kept owner.

    Rows are first counted per (domain, owner) with a map-side partial
    aggregation, so a domain listed many times reaches its group as one row
    per distinct owner, not one row per listing.
    """
    pairs = owners.groupBy("domain", _owner_or_zero().alias("owner")).agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("domain")
        .agg(
            F.sort_array(F.collect_list("owner")).alias("owner_ids"),
            F.sum("n").alias("row_count"),
            F.max("owner").alias("kept_owner"),
        )
        .where(F.size("owner_ids") >= 2)
    )


def add_owner(df: DataFrame, owner_dim: DataFrame, known_only: bool = False) -> DataFrame:
    """Attach ``owner_id`` by exact domain.

    ``known_only=False``: left join; a domain without an entry keeps its
    rows with a NULL owner.  ``known_only=True``: inner join that also drops
    owner 0, the "no real customer" id.
    """
    if known_only:
        return df.join(owner_dim.where(F.col("owner_id") != 0), "domain")
    return df.join(owner_dim, "domain", "left")
