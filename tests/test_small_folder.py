"""Jobs on a folder of a dozen made-up records, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from edgelens.operators.requests import unwrap_envelopes
from edgelens.plans import backfill, batch, live
from edgelens.schemas import ARCHIVE_LINE, DOMAIN_OWNER, IP_RANGE, VOCABULARY
from tests.records import flat, line, records

MINUTE, DAY = "201712031106", "20171203"
MSIE, SYSTEM = "MSIE 77.5B", "WINDOWS NT 99.2"


def save(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def folder(spark, tmp_path):
    """Two domains of customer 7, one without owner; two places; one line break in a record."""
    target = str(tmp_path / "tables")
    other = "http://b.example.com/x"
    lines = [
        line(ip="10.0.0.1", size="100"),
        line(ip="10.0.0.2", size="50"),
        line(ip="10.0.0.2", size="7", mime="image/png"),
        line(ip="10.0.1.9", size="30", url=other),
        line(ip="10.0.1.9", size="1", url="http://c.example.com/", mime="image/png", agent="-"),
    ]
    landed = records(spark, [flat(text) for text in lines])
    # A copy of the first record, and a record whose agent holds a line break.
    landed = landed.union(records(spark, [flat(lines[0])]))
    landed = landed.union(records(spark, [flat(line(url=other, size="2", mime="a/b", agent="one\ntwo"))], start=5))
    landed.coalesce(1).write.parquet(f"{target}/log_envelopes.parquet")
    save(spark, [("a.example.com", 7), ("b.example.com", 7)], DOMAIN_OWNER, target, "domain_owners")
    ranges = [("10.0.0.0", "10.0.0.255", "东岭省", "枫讯"), ("10.0.1.0", "10.0.1.255", "西屿省", "枫讯")]
    save(spark, ranges, IP_RANGE, target, "ip_ranges")
    save(spark, [("东岭", "DL"), ("西屿", "XY"), ("未知", "UNKNOW")], VOCABULARY, target, "province_vocab")
    save(spark, [("枫讯", "FX"), ("未知", "UNKNOW")], VOCABULARY, target, "isp_vocab")
    return target


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reports_by_hand(spark, folder):
    a, b, c = "a.example.com", "b.example.com", "c.example.com"
    expected = {
        "file_types_by_domain": [
            (a, "image/png", MINUTE, DAY, 1, 7), (a, "text/html", MINUTE, DAY, 2, 150), (b, "a/b", MINUTE, DAY, 1, 2),
            (b, "text/html", MINUTE, DAY, 1, 30), (c, "image/png", MINUTE, DAY, 1, 1),
        ],
        "file_types_by_owner": [
            (7, "a/b", MINUTE, DAY, 1, 2), (7, "image/png", MINUTE, DAY, 1, 7), (7, "text/html", MINUTE, DAY, 3, 180),
            (None, "image/png", MINUTE, DAY, 1, 1),
        ],
        "page_views_by_domain": [(a, MINUTE, DAY, 2), (b, MINUTE, DAY, 1)],
        "page_views_by_owner": [(7, MINUTE, DAY, 3)],
        "browsers_by_domain": [
            (a, MSIE, MINUTE, DAY, 3), (b, MSIE, MINUTE, DAY, 1), (b, "Other", MINUTE, DAY, 1), (c, "Other", MINUTE, DAY, 1)
        ],
        "browsers_by_owner": [(7, MSIE, MINUTE, DAY, 4), (7, "Other", MINUTE, DAY, 1), (None, "Other", MINUTE, DAY, 1)],
        "os_by_domain": [
            (a, 7, SYSTEM, MINUTE, DAY, 3), (b, 7, SYSTEM, MINUTE, DAY, 1), (b, 7, "Other", MINUTE, DAY, 1),
            (c, None, "Other", MINUTE, DAY, 1),
        ],
        "os_by_owner": [(7, SYSTEM, MINUTE, DAY, 4), (7, "Other", MINUTE, DAY, 1), (None, "Other", MINUTE, DAY, 1)],
        "daily_traffic_by_domain": [(a, DAY, 3, 157, 2), (b, DAY, 2, 32, 1), (c, DAY, 1, 1, 0)],
        "daily_traffic_by_owner": [(7, DAY, 5, 189, 3), (None, DAY, 1, 1, 0)],
    }
    for name, wanted in expected.items():
        assert rows(getattr(batch, name)(spark, folder)) == sorted(wanted, key=str), name


def test_dashboard_documents_by_hand(spark, folder):
    documents = [r.asDict() for r in batch.dashboard_documents(spark, folder).collect()]
    filled = [{k: v for k, v in d.items() if v is not None and k not in ("add_time", "media_index")} for d in documents]
    by_type = {}
    for document in filled:
        by_type.setdefault(document.pop("doc_type").removeprefix("logstashIndexDF_"), []).append(document)
    portal, area = f"spark-portal-{DAY}", f"spark-portal-area-{DAY}"
    assert by_type["pv_count_sum"] == [{"index_name": portal, "userId": 7, "pvCountSum": 3}]
    assert {"index_name": portal, "uriHost": "a.example.com", "mime": "image/png", "fileCount": 1, "totalFileSize": 7} in (
        by_type["filetype_totalsize"]
    )
    assert {"index_name": portal, "uriHost": "c.example.com", "os_name": "Other", "osCount": 1} in by_type["os_count"]
    assert {"index_name": area, "userId": 7, "countryCN": "东岭", "areaCN": "枫讯", "mimeIPCountSum": 3} in (
        by_type["area_count_sum"]
    )
    sizes = {"filetype_totalsize": 5, "filetype_totalsize_sum": 4, "pv_count": 2, "browser_count": 4, "browser_count_sum": 3}
    assert sizes.items() <= {k: len(v) for k, v in by_type.items()}.items() and len(by_type) == 8


def test_changed_ranges_and_labels_are_seen(spark, folder):
    def places():
        return {r.province for r in batch.geo_by_domain(spark, folder).collect()}

    assert "东岭" in places()
    save(spark, [("10.0.0.0", "10.0.1.255", "西屿省", "枫讯")], IP_RANGE, folder, "ip_ranges")
    assert "东岭" not in places()
    save(spark, [("西", "X"), ("未知", "UNKNOW")], VOCABULARY, folder, "province_vocab")
    assert "西" in places()


def test_only_one_json_object_is_an_envelope(spark):
    good = '{"message":"a","host":"h"}'
    bad = [good + " more", good + good, f"{good},{good}", good + "]}", "{'message':'a'}", '{"message":"a","n":NaN}', "[]", ""]
    df = unwrap_envelopes(spark.createDataFrame([(v,) for v in [good, f" {good} ", *bad]], "value string"))
    assert [r.message for r in df.collect()] == ["a", "a"] + [None] * len(bad)


def test_rerun_of_a_day_without_valid_lines_empties_its_report(spark, tmp_path):
    store, tables = str(tmp_path / "store"), str(tmp_path / "tables")
    archived = [("h " + line(), DAY), ("h " + line(time="1512356767.090"), "20171204")]
    save(spark, archived, ARCHIVE_LINE, tables, "archive_lines")
    for day in (DAY, "20171204"):
        assert backfill.backfill_domain_requests(spark, tables, day, store).count() == 1
    save(spark, [("broken", DAY), archived[1]], ARCHIVE_LINE, tables, "archive_lines")
    assert backfill.backfill_domain_requests(spark, tables, DAY, store).count() == 0
    assert [r.backfill_day for r in spark.read.parquet(store).collect()] == [20171204]


def test_archive_keeps_line_breaks_and_feeds_the_backfill(spark, folder, tmp_path):
    root = str(tmp_path / "run")
    report = rows(backfill.archive_then_backfill(spark, folder, DAY, root))
    assert report == rows(batch.requests_by_domain(spark, folder))
    # A copy of an old record arrives after a restart; a sibling file is not part of the table.
    records(spark, [flat(line(ip="10.0.0.1", size="100"))]).write.mode("append").parquet(f"{folder}/log_envelopes.parquet")
    records(spark, [flat(line())], start=90).write.parquet(f"{folder}/log_envelopes.parquet_old")
    assert rows(backfill.archive_then_backfill(spark, folder, DAY, root)) == report
    assert live.archive_stream(spark, folder, root=root).count() == 6


def test_a_copy_counts_once_however_late(spark, folder, tmp_path):
    root = str(tmp_path / "live")
    first = rows(live.live_domain_requests(spark, folder, root=root))
    late = dt.datetime(2017, 12, 9)
    records(spark, [flat(line(ip="10.0.0.1", size="100"))], kafka_time=late).write.mode("append").parquet(
        f"{folder}/log_envelopes.parquet"
    )
    assert rows(live.live_domain_requests(spark, folder, root=root)) == first
