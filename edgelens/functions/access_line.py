"""Field expressions for one squid-style access line.

Layout, with one or more spaces between fields::

    time elapsed client_ip cache/status bytes method url ident origin mime \
    "referer" "user_agent" "extra"

Fields are addressed by position after splitting on single spaces and
dropping the empty pieces, so runs of spaces never shift a field.  All
look-ups use ``get``/``try_cast`` so a short or malformed line yields NULL
fields instead of a task failure under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds with exactly three decimals, e.g. 1512270367.090.
_TIME_TOKEN = r"\A[0-9]{1,10}\.[0-9]{3}\z"
_DIGITS = r"\A[0-9]+\z"


def tokens(line: Column) -> Column:
    """Space-separated fields of the line, empty pieces removed."""
    return F.array_remove(F.split(line, " "), "")


def event_time(token0: Column) -> Column:
    """Instant of a ``seconds.mmm`` token; NULL for any other shape."""
    return F.when(
        token0.rlike(_TIME_TOKEN),
        F.timestamp_millis(F.regexp_replace(token0, r"\.", "").try_cast("long")),
    )


def whole_number(token: Column) -> Column:
    """A size or duration: the token when it is all ASCII digits and fits BIGINT."""
    return F.when(token.rlike(_DIGITS), token.try_cast("long"))


def cache_result(token3: Column) -> Column:
    """Text before the first '/' of a token such as ``TCP_MEM_HIT/200``."""
    return F.regexp_extract(token3, r"\A[^/]*", 0)


def http_status(token3: Column) -> Column:
    """Text after the first '/' when it is exactly three digits, else NULL."""
    return F.regexp_extract(token3, r"\A[^/]*/([0-9]{3})\z", 1).try_cast("int")


def url_domain(url: Column) -> Column:
    """Second non-empty piece of the URL split on '/': host as served.

    Port, case and a query string glued to the host are kept; ``NONE://``
    and bare ``host:443`` targets have no second piece and give NULL.
    """
    return F.get(F.array_remove(F.split(url, "/"), ""), 1)


def referer_domain(line: Column) -> Column:
    """Host of the page a request came from; NULL for '-', an empty or a missing referer."""
    return url_domain(F.get(F.array_remove(F.split(line, '"'), " "), 1))


def user_agent(line: Column) -> Column:
    """Second quoted field: third piece of the line split on '"'.

    Pieces that are a single space (the gaps between quoted fields) are
    dropped first, so an empty referer still leaves the agent in place.
    """
    return F.get(F.array_remove(F.split(line, '"'), " "), 2)


def reject_reason(message: Column, ts: Column, domain: Column, size: Column, mime: Column) -> Column:
    """First failed check, in order: envelope, time, domain, bytes, mime."""
    return (
        F.when(message.isNull(), F.lit("envelope"))
        .when(ts.isNull(), F.lit("time"))
        .when(domain.isNull(), F.lit("domain"))
        .when(size.isNull(), F.lit("bytes"))
        .when(mime.isNull(), F.lit("mime"))
    )
