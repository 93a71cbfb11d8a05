"""IPv4 text to number and back, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_to_number(text: Column) -> Column:
    """Unsigned 32-bit value of a dotted quad, as BIGINT.

    Only exactly four groups of 1-3 ASCII digits, each at most 255, parse;
    IPv6, out-of-range octets such as ``300.1.1.1`` and junk give NULL.
    """
    groups = F.split(text, r"\.")
    octets = [F.get(groups, i).try_cast("long") for i in range(4)]
    in_range = F.greatest(*octets) <= F.lit(255)
    number = (
        F.shiftleft(octets[0], 24)
        + F.shiftleft(octets[1], 16)
        + F.shiftleft(octets[2], 8)
        + octets[3]
    )
    return F.when(text.rlike(_DOTTED) & in_range, number)


def number_to_ipv4(number: Column) -> Column:
    """Dotted quad, without leading zeros, of a 32-bit value."""
    return F.concat_ws(
        ".",
        *[F.shiftright(number, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)],
    )
