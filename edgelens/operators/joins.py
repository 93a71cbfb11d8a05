"""The size check that a table must pass before it is broadcast by hint.

Other joins are left to Spark, which picks the strategy by bytes and splits
hot keys at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgelens.config import BROADCAST_BYTES

# Space that a row takes besides its text.
ROW_BYTES = 64


def fits_broadcast(table: DataFrame, most: int = BROADCAST_BYTES) -> bool:
    """Whether the rows of ``table`` take at most about ``most`` bytes of memory."""
    texts = [F.coalesce(F.octet_length(n), F.lit(0)) for n, kind in table.dtypes if kind == "string"]
    row_bytes = sum(texts, F.lit(ROW_BYTES))
    return table.agg(F.coalesce(F.sum(row_bytes), F.lit(0))).first()[0] <= most
