"""Reading the access line and the edge host out of a shipper envelope.

Two shippers feed the topics: a flat form (``message``, ``host``, ``offset``
as a string, ...) and a nested form (``source``, ``prospector``, ``beat``,
``tags``, ...).  Only ``message`` and ``host`` matter and key order varies,
so the envelope is parsed as JSON with a two-member schema; every other
member is skipped by the parser without being materialised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgelens.schemas import ENVELOPE_CORRUPT_FIELD, ENVELOPE_DDL


def parse_envelope(value: Column) -> Column:
    """Parse the raw record text into ``struct<record, closed, _corrupt>``.

    The JSON reader stops after the first complete value, so it would accept an
    object with anything behind it.  Here the text stands in an array with a
    member after it: only a text that is one JSON value gives one element and
    lets the reader come to ``closed``.
    """
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": ENVELOPE_CORRUPT_FIELD,
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    return F.from_json(F.concat(F.lit('{"record":['), value, F.lit('],"closed":true}')), ENVELOPE_DDL, options)


def _member(envelope: Column, name: str) -> Column:
    return F.get(envelope.getField("record"), 0).getField(name)


def _string_member(member: Column) -> Column:
    """The member as text when it is a JSON string, else NULL."""
    return F.when(
        F.schema_of_variant(member) == F.lit("STRING"),
        F.variant_get(member, "$", "string"),
    )


def envelope_message(envelope: Column) -> Column:
    """The ``message`` string of a complete JSON object, else NULL.

    NULL when the text is not JSON (for example truncated), is not a single
    object, lacks ``message``, or holds something other than a string there.
    """
    complete = envelope.getField(ENVELOPE_CORRUPT_FIELD).isNull() & envelope.getField("closed")
    single = F.size(envelope.getField("record")) == 1
    return F.when(complete & single, _string_member(_member(envelope, "message")))


def envelope_host(envelope: Column, message: Column) -> Column:
    """The ``host`` string, NULL when missing, not a string, or no message."""
    return F.when(message.isNotNull(), _string_member(_member(envelope, "host")))
