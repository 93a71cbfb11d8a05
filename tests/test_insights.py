"""Load, incident, path and trend analyses against plain restatements of their rules.

All requests, domains and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from edgelens.operators import delivery, incidents, networks, ownership, paths, templates
from edgelens.plans import live
from tests.records import flat, line, records

START = dt.datetime(2025, 6, 20, 10)


def test_heavy_networks_equal_brute_force(spark):
    chosen = random.Random(4)
    rows = [("a", "h", chosen.choice([7 << 24, 7 << 24 | 5 << 16, 200 << 24]) + chosen.choice([3, 70_000, chosen.randrange(1 << 24)]))
            for _ in range(900)]
    rows += [("a", "h", (200 << 24) + n) for n in range(6)] + [("b", "h", 2**32 - 1)] * 5 + [("b", "i", 1)] * 4
    expected = set()
    for of in {row[:2] for row in rows}:
        own = Counter(row[2] for row in rows if row[:2] == of)
        total = sum(own.values())
        for bits in range(32, 7, -1):
            wider = Counter()
            for network, n in own.items():
                if n * 100 >= total * 2 and n >= 5:
                    inside = sum(row[:2] == of and row[2] >> 32 - bits == network for row in rows)
                    first = network << 32 - bits
                    dotted = ".".join(str(first >> s & 255) for s in (24, 16, 8, 0))
                    expected.add((*of, f"{dotted}/{bits}", n, inside, total))
                else:
                    wider[network >> 1] += n
            own = wider
    table = spark.createDataFrame(rows, "domain string, hour string, ip_number long")
    found = [tuple(row) for row in networks.heavy_networks(table, share_percent=2).collect()]
    assert len(found) == len(expected) > 5 and set(found) == expected
    assert networks.heavy_networks(table.limit(0)).count() == 0


def test_heavy_networks_need_no_hash_table_per_prefix_length(spark):
    table = spark.createDataFrame([("a", "h", 1)] * 5, "domain string, hour string, ip_number long")
    plan = networks.heavy_networks(table)._jdf.queryExecution().sparkPlan().toString()
    # Two steps each to count addresses (also for the totals), add up totals and collect the result.
    assert plan.count("HashAggregate") <= 8


def test_heavy_networks_larger_than_a_batch(spark):
    rows = spark.range(30_000).selectExpr("'a' domain", "'h' hour", "id + (9L << 24) ip_number")
    found = networks.heavy_networks(rows.union(rows.selectExpr("'b'", "hour", "ip_number"))).collect()
    for domain in "ab":
        of = [row for row in found if row.domain == domain]
        # 512 addresses are the first to be a hundredth of 30,000; the last 304 pass on up to 8 bits.
        assert sorted(row.own_requests for row in of) == [304] + [512] * 58
        assert all(row.domain_requests == 30_000 for row in of)


def test_frequent_paths_equal_brute_force(spark):
    chosen = random.Random(8)
    views = []
    for visitor in range(12):
        at = START
        for _ in range(40):
            at += dt.timedelta(minutes=chosen.choice([0, 1, 5, 30, 31]))
            views.append((chosen.choice("xxxy"), str(visitor), at, chosen.choice("abc")))
    visits, last = defaultdict(list), {}
    for domain, visitor, at, page in sorted(views, key=lambda v: (v[0], v[1], v[2], v[3])):
        if (domain, visitor) not in last or at - last[domain, visitor][0] > dt.timedelta(minutes=30):
            number = last.get((domain, visitor), (0, 0))[1] + 1
        last[domain, visitor] = (at, number)
        pages = visits[domain, visitor, number]
        if not pages or pages[-1] != page:
            pages.append(page)
    counts = Counter()
    for (domain, *_), pages in visits.items():
        parts = {tuple(pages[i:j]) for i in range(len(pages)) for j in range(i + 2, len(pages) + 1)}
        counts.update((domain, " > ".join(part)) for part in parts)
    table = spark.createDataFrame(views, "domain string, visitor string, event_time timestamp, page string")
    found = {(r.domain, r.path): r.visits for r in paths.frequent_paths(paths.visited_pages(table)).collect()}
    assert found == {path: n for path, n in counts.items() if n > 1} and max(len(p) for _, p in found) > 13
    assert paths.frequent_paths(paths.visited_pages(table.limit(0))).count() == 0


def test_incidents(spark):
    rows = [("a", f"202506{day}", hour, 100) for day in (29, 30) for hour in range(24)]
    rows += [("a", "20250701", hour, 400 if hour < 2 else 100) for hour in range(24) if hour not in (5, 6)]
    rows = [row for row in rows if row[1:3] != ("20250630", 23)] + [("a", "20250630", 23, 300), ("quiet", "20250701", 3, 9)]
    hourly = spark.createDataFrame(rows, "domain string, day string, hour int, requests long")
    found = sorted(tuple(row) for row in incidents.traffic_incidents(hourly).collect())
    assert found == [
        ("a", "drop", "2025070105", "2025070106", 0, 200.0),
        ("a", "drop", "2025070123", "2025070123", 100, 200.0),
        ("a", "peak", "2025063023", "2025070101", 1100, 300.0),
    ]
    assert incidents.traffic_incidents(hourly.limit(0)).count() == 0


def test_owner_of_the_moment(spark):
    def at(*minutes_seconds):
        return START + dt.timedelta(minutes=minutes_seconds[0], seconds=minutes_seconds[1])

    changes = [("a", 1, None), ("a", 1, at(1, 0)), ("a", 2, at(5, 30)), ("a", 2, at(5, 30)), ("a", 0, at(9, 0)), ("b", 3, at(5, 0))]
    periods = ownership.owner_periods(spark.createDataFrame(changes, "domain string, owner_id int, since timestamp"))
    assert sorted((r.domain, r.owner_id, r.valid_to is None) for r in periods.collect()) == [
        ("a", 0, True), ("a", 1, False), ("a", 2, False), ("b", 3, True)
    ]
    times = [at(0, 0), at(5, 29), at(5, 30), at(5, 59), at(8, 59), at(9, 0)]
    rows = [(domain, t, t.strftime("%Y%m%d%H%M")) for domain in "abc" for t in times]
    requests = spark.createDataFrame(rows, "domain string, event_time timestamp, minute string")
    found = {(r.owner_id, r.minute[-2:]): r.requests for r in ownership.requests_by_owner_at_time(requests, periods).collect()}
    assert found == {(1, "00"): 1, (1, "05"): 1, (2, "05"): 2, (2, "08"): 1, (3, "05"): 3, (3, "08"): 1, (3, "09"): 1}


def test_templates_of_planted_rejects(spark):
    rows = [("time", f"17{n}.1 {n} GET /{word} cut off") for n, word in enumerate("abcdefghijkl")]
    rows += [("time", None), ("envelope", "single line here")]
    found = templates.line_templates(spark.createDataFrame(rows, "reject_reason string, line string")).collect()
    assert {(r.reject_reason, r.template, r.records) for r in found} == {
        ("time", "0.0 0 GET * cut off", 12), ("time", "", 1), ("envelope", "*", 1)
    }


def test_silent_hosts_show(spark):
    minute = dt.timedelta(minutes=1)
    rows = [("a", START, START - 2 * minute, None), ("a", START + minute, None, "time"), (None, START + 60 * minute, START + 61 * minute, None)]
    table = spark.createDataFrame(rows, "edge_host string, kafka_time timestamp, event_time timestamp, reject_reason string")
    assert {tuple(row) for row in delivery.edge_log_delivery(table).collect()} == {
        ("a", "2025062018", 2, 1, 1, 120.0, 58), ("a", "2025062019", 0, 0, 0, None, 60),
        (None, "2025062018", 0, 0, 0, None, 60), (None, "2025062019", 1, 0, 0, -60.0, 59),
    }


def test_live_response_times(spark, tmp_path):
    """Late and repeated records in several batches, within the stated bounds of the exact result."""
    chosen, folder = random.Random(2), str(tmp_path)
    lines = [
        line(ip=f"10.0.{chosen.randrange(9)}.{chosen.randrange(250)}", time=f"{1512270367 - chosen.choice([0, 86400])}.090")
        .replace(" 42 ", f" {int(chosen.expovariate(0.01))} ")
        for _ in range(3_000)
    ]
    for start in (0, 1_000, 500, 2_000):
        part = records(spark, [flat(text) for text in lines[start : start + 1_000]], start=start, kafka_time=START)
        part.coalesce(1).write.mode("append").parquet(f"{folder}/log_envelopes.parquet")
    found = live.live_response_times(spark, folder, options={"maxFilesPerTrigger": "1"}).collect()
    assert len(found) == 3
    for row in found:
        day = {"20171203": "1512270367", "20171202": "1512183967"}.get(row.period, "")
        own = [text.split() for text in lines if text.startswith(day)]
        times, clients = sorted(int(fields[1]) for fields in own), {fields[2] for fields in own}
        assert row.requests == len(own) and abs(row.clients_estimate - len(clients)) <= 0.04 * len(clients)
        for share, value in ((50, row.p50_ms), (95, row.p95_ms), (99, row.p99_ms)):
            assert sum(t < value for t in times) <= (share + 0.5) / 100 * len(times)
            assert sum(t <= value for t in times) >= (share - 0.5) / 100 * len(times)
