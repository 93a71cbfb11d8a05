"""From raw records or archived lines to typed request rows.

``structure_logs`` replaces the three hand-written parsers of a classic
log pipeline (full, count-only and bandwidth) with one set of native
expressions; each consumer then keeps the validation level it needs.
Rejected records keep their first failing check in ``reject_reason`` and
never reach a report.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgelens.config import LEVELS, LOCAL_TZ
from edgelens.functions import access_line as al
from edgelens.functions.envelope import envelope_host, envelope_message, parse_envelope
from edgelens.functions.timebuckets import local_day, local_minute
from edgelens.schemas import POSITION


@lru_cache(maxsize=8)
def _envelope_expressions(gateway) -> tuple[Column, Column, Column]:
    """Envelope expressions, built once per process (see ``_line_expressions``)."""
    return (
        parse_envelope(F.col("value")).alias("_env"),
        envelope_message(F.col("_env")).alias("message"),
        envelope_host(F.col("_env"), F.col("message")).alias("edge_host"),
    )


def unwrap_envelopes(records: DataFrame) -> DataFrame:
    """Add ``message`` and ``edge_host`` read from each record's JSON value."""
    env, message, host = _envelope_expressions(records.sparkSession.sparkContext._gateway)
    with_message = records.select("*", env).select("*", message)
    return with_message.select(*[c for c in with_message.columns if c != "_env"], host)


def dedupe_positions(df: DataFrame) -> DataFrame:
    """One row per record position (topic, partition, offset).

    Rows at one position are full copies (replays), and every derived column
    is a deterministic function of the record, so the distinct rows of a
    projection that includes the position are exactly one row per record.
    ``distinct`` plans as a hash aggregate with a map-side partial step (a
    ``first()`` per column would force a sort-based aggregate); its shuffle
    is hashed on the whole narrow row, which spreads evenly whatever the
    domain skew.  Project to the needed columns first.
    """
    missing = [c for c in POSITION if c not in df.columns]
    if missing:
        raise ValueError(f"dedupe_positions needs the position columns, missing {missing}")
    return df.distinct()


@lru_cache(maxsize=64)
def _line_expressions(line: str, tz: str, gateway) -> tuple[Column, ...]:
    """The parse expressions for a line column, built once per process.

    Column expressions are immutable trees, so every job can share them; this
    saves hundreds of calls into the JVM per job.  ``gateway`` ties the
    cache to the JVM connection the columns were built on.
    """
    tok = F.col("_tok")
    fields = F.struct(
        al.event_time(F.get(tok, 0)).alias("event_time"),
        al.whole_number(F.get(tok, 4)).alias("bytes"),
        F.get(tok, 6).alias("url"),
        F.get(tok, 9).alias("mime"),
        al.url_domain(F.get(tok, 6)).alias("domain"),
    )
    reason = al.reject_reason(
        F.col(line), F.col("event_time"), F.col("domain"), F.col("bytes"), F.col("mime")
    )
    ts = F.col("event_time")
    return (
        al.tokens(F.col(line)).alias("_tok"),
        F.inline(F.array(fields)),
        F.inline(F.array(F.struct(reason.alias("reject_reason")))),
        F.get(tok, 2).alias("client_ip"),
        al.user_agent(F.col(line)).alias("user_agent"),
        local_minute(ts, tz).alias("minute"),
        local_day(ts, tz).alias("day"),
    )


def structure_lines(df: DataFrame, line: str = "message", tz: str = LOCAL_TZ) -> DataFrame:
    """Add the typed request fields parsed from the access line ``line``.

    The parsed fields, and then ``reject_reason``, are emitted through
    one-row generators.  Filters downstream (validity, ``bytes <> 0``, a
    MIME test) then stay above the parse instead of being pushed below it
    with the JSON and split expressions inlined, which would parse every
    record twice.  Fields nobody reads (``user_agent``, ``minute``, ``day``
    ...) are projected above the generators and pruned when unused.
    """
    tokens, fields, reason, client_ip, agent, minute, day = _line_expressions(
        line, tz, df.sparkSession.sparkContext._gateway
    )
    fenced = df.select("*", tokens).select("*", fields).select("*", reason)
    return fenced.select(
        *[c for c in fenced.columns if c != "_tok"], client_ip, agent, minute, day
    )


def structure_logs(records: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Records ``[position, kafka_time, value]`` to typed request rows."""
    return structure_lines(unwrap_envelopes(records), "message", tz)


def split_archive_line(lines: DataFrame) -> DataFrame:
    """Add ``edge_host`` and ``message`` to archived ``value`` lines.

    Archive lines are ``edge_host + " " + access line``; some carry two
    spaces after the host, some a leading ``yyyyMMdd<TAB>`` written by the
    archiver, and hosts that were unknown are stored as ``null`` or ``-``.
    """
    body = F.regexp_replace(F.col("value"), r"\A[0-9]{8}\t", "")
    host = F.regexp_extract(body, r"\A([^ ]*) ", 1)
    has_space = F.instr(body, " ") > 0
    message = F.when(has_space, F.regexp_replace(body, r"\A[^ ]* +", ""))
    return lines.withColumn(
        "edge_host", F.when(has_space & ~host.isin("null", "-"), host)
    ).withColumn("message", message)


def structure_archive(lines: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Archived ``[value, day]`` lines to typed request rows.

    The stored folder ``day`` is replaced by the day derived from the line's
    own event time, exactly as for live records.
    """
    return structure_lines(split_archive_line(lines).drop("day"), "message", tz)


def validity(level: str) -> Column:
    """Predicate: the row is usable at validation level ``level``."""
    if level not in LEVELS:
        raise ValueError(f"unknown validation level {level!r}; use one of {sorted(LEVELS)}")
    reason = F.col("reject_reason")
    tolerated = LEVELS[level]
    if not tolerated:
        return reason.isNull()
    return reason.isNull() | reason.isin(*tolerated)


def valid_requests(df: DataFrame, level: str = "full") -> DataFrame:
    """Rows usable at ``level``: count, bytes or full."""
    return df.where(validity(level))


def rejected_requests(df: DataFrame, level: str = "full") -> DataFrame:
    """Rows not usable at ``level``: the exact complement of ``valid_requests``."""
    return df.where(~validity(level))


def request_rows(
    records: DataFrame,
    level: str,
    columns: list[str],
    tz: str = LOCAL_TZ,
    derive: Callable[[DataFrame], DataFrame] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Deduplicated requests valid at ``level`` with only ``columns`` kept.

    Validation, the optional per-row ``derive`` step (labels, map-side
    lookups), the optional filter ``where`` and the projection all run
    before the deduplicating shuffle: copies of a record are identical, so
    they pass or fail together, and the shuffle carries only the narrow
    projected row.
    """
    keep = list(dict.fromkeys(POSITION + columns))
    rows = valid_requests(structure_logs(records, tz), level)
    if derive is not None:
        rows = derive(rows)
    if where is not None:
        rows = rows.where(where)
    return dedupe_positions(rows.select(*keep))


def reject_reason_counts(structured: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Records per receive day and outcome (a reject reason or ``valid``)."""
    return (
        structured.select(
            local_day(F.col("kafka_time"), tz).alias("receive_day"),
            F.coalesce(F.col("reject_reason"), F.lit("valid")).alias("outcome"),
        )
        .groupBy("receive_day", "outcome")
        .agg(F.count(F.lit(1)).alias("records"))
    )
