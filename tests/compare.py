"""Comparing a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "log_envelopes",
    "archive_lines",
    "domain_owners",
    "ip_ranges",
    "province_vocab",
    "isp_vocab",
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    # Timestamps are read as epoch microseconds so the session zone plays no part.
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    cols = df.columns
    sel = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
    rows = []
    for r in df.select(*sel).collect():
        rows.append(tuple(("ts", r[c]) if c in ts_cols and r[c] is not None else r[c] for c in cols))
    return cols, rows


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets; else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(folder, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (
        f"rows: spark {sum(s.values())} duckdb {sum(d.values())}\n"
        f"only spark: {only_s}\nonly duckdb: {only_d}"
    )
