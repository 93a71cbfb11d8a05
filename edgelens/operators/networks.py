"""The client networks behind a domain's load, as narrow as possible."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from edgelens.config import share_package
from edgelens.functions.ipv4 import number_to_ipv4

# A network is reported from this share of its domain's requests, and this many, on.
SHARE_PERCENT, LEAST_REQUESTS = 1, 5

ADDRESS_BITS, WIDEST_BITS = 32, 8

# Down to this prefix length, addresses are spread by their first bits, so that
# no task has to take all addresses of a busy domain.
SPREAD_BITS = 16


def _first_bits(number: Column, bits: Column | int) -> Column:
    """``number`` with all but its leading ``bits`` of 32 cleared."""
    size = F.expr("1L") * F.pow(F.lit(2), F.lit(ADDRESS_BITS) - bits).cast("long")
    return number - F.pmod(number, size)


def _is_heavy(own, total, share_percent: float, least_requests: int):
    """Whether a network with ``own`` of ``total`` requests is reported; for columns and for arrays."""
    return (own * 100 >= total * share_percent) & (own >= least_requests)


def _widened(rows: DataFrame, narrowest: int, widest: int, share_percent: float, least_requests: int) -> DataFrame:
    """Judge the networks of ``narrowest`` bits, and what they pass on, down to but without ``widest`` bits.

    Heavy networks keep their rows; the other requests end in networks of ``widest`` bits.
    """
    share_package(rows.sparkSession)
    names = ["domain", "hour", "domain_requests", "bits", "network", "own_requests"]
    rows = rows.select(*names)
    schema = to_arrow_schema(rows.schema)

    def judge(table: pa.Table, starts: np.ndarray) -> pa.Table:
        """The rows of whole networks of ``widest`` bits, which begin at ``starts``."""
        within = np.zeros(len(table), np.int64)
        within[starts] = 1
        within = np.cumsum(within)
        total, bits, network, own = (table[name].to_numpy() for name in names[2:])
        earlier = np.flatnonzero(bits != narrowest)
        done = [(earlier, bits[earlier], network[earlier], own[earlier])]
        row = np.flatnonzero(bits == narrowest)
        network, own = network[row], own[row]
        for length in range(narrowest, widest, -1):
            heavy = _is_heavy(own, total[row], share_percent, least_requests)
            done.append((row[heavy], np.full(np.count_nonzero(heavy), length), network[heavy], own[heavy]))
            dropped = ADDRESS_BITS - length + 1
            row, network, own = row[~heavy], network[~heavy] >> dropped << dropped, own[~heavy]
            if len(row):
                # In order, the parts of a wider network are neighbours.
                first = np.flatnonzero(np.r_[True, (np.diff(within[row]) != 0) | (np.diff(network) != 0)])
                row, network, own = row[first], network[first], np.add.reduceat(own, first)
        done.append((row, np.full(len(row), widest), network, own))
        row, *values = map(np.concatenate, zip(*done, strict=True))
        columns = [*table.select(names[:3]).take(pa.array(row)).columns, *map(pa.array, values)]
        return pa.table(columns, names=names).cast(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = schema.empty_table()
        for batch in batches:
            table = pa.concat_tables([waiting, pa.Table.from_batches([batch]).cast(schema)]).combine_chunks()
            if len(table):
                starts = first_rows(table)
                yield from judge(table.slice(0, starts[-1]), starts[:-1]).to_batches()
                waiting = table.slice(starts[-1])
        if len(waiting):
            yield from judge(waiting, np.array([0])).to_batches()

    def first_rows(table: pa.Table) -> np.ndarray:
        """Where another domain, hour or network of ``widest`` bits begins."""
        keys = [table[name].combine_chunks().dictionary_encode().indices.to_numpy() for name in names[:2]]
        keys.append(table["network"].to_numpy() >> ADDRESS_BITS - widest)
        return np.flatnonzero(np.r_[True, np.any([np.diff(key) != 0 for key in keys], axis=0)])

    spread = F.shiftright("network", ADDRESS_BITS - widest)
    in_order = rows.repartition("domain", "hour", spread).sortWithinPartitions("domain", "hour", "network")
    return in_order.mapInArrow(run, rows.schema)


def heavy_networks(
    requests: DataFrame, share_percent: float = SHARE_PERCENT, least_requests: int = LEAST_REQUESTS
) -> DataFrame:
    """Heavy networks per domain and hour from ``[domain, hour, ip_number]``.

    Networks are judged from single addresses to 8 bits.  The requests of one
    that isn't heavy pass to the network a bit wider; those of a heavy one stay
    with it (``own_requests``).  ``requests`` are all requests from the network.

    Addresses are counted first.  Then each task reads them in order, first
    down to 16 bits and then down to 8, and holds only those of one such
    network at a time: at most 65,536.
    """
    of = ["domain", "hour"]
    addresses = requests.groupBy(*of, F.col("ip_number").alias("network")).agg(F.count(F.lit(1)).alias("own_requests"))
    totals = addresses.groupBy(*of).agg(F.sum("own_requests").alias("domain_requests"))
    rows = addresses.join(totals, of).withColumn("bits", F.lit(ADDRESS_BITS))
    for narrowest, widest in ((ADDRESS_BITS, SPREAD_BITS), (SPREAD_BITS, WIDEST_BITS)):
        rows = _widened(rows, narrowest, widest, share_percent, least_requests)
    heavy = _is_heavy(F.col("own_requests"), F.col("domain_requests"), share_percent, least_requests)
    found = rows.where((F.col("bits") > WIDEST_BITS) | heavy)

    # Own requests of heavy networks don't overlap, so a domain has few of them.
    network = F.struct("network", "bits", "own_requests")
    together = found.groupBy(*of, "domain_requests").agg(F.collect_list(network).alias("all"))

    def inside(outer: Column) -> Column:
        def add(total: Column, n: Column) -> Column:
            within = (n["bits"] >= outer["bits"]) & (_first_bits(n["network"], outer["bits"]) == outer["network"])
            return total + F.when(within, n["own_requests"]).otherwise(0)

        return F.aggregate("all", F.lit(0).cast("long"), add)

    each = F.transform("all", lambda n: F.struct(n.alias("n"), inside(n).alias("requests")))
    return together.select(*of, "domain_requests", F.inline(each)).select(
        *of,
        F.concat(number_to_ipv4(F.col("n.network")), F.lit("/"), F.col("n.bits").cast("string")).alias("network"),
        F.col("n.own_requests").alias("own_requests"),
        "requests",
        "domain_requests",
    )
