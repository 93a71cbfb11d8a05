"""Label normalisation and the owner dimension and joins.

Vocabulary entries, domains and owners here are made up for the tests.
"""

from __future__ import annotations

import pytest

from edgelens.operators.joins import fits_broadcast
from edgelens.operators.labels import label_matches
from edgelens.operators.owners import add_owner, owner_conflicts, owner_dimension
from edgelens.schemas import DOMAIN_OWNER, VOCABULARY

PROVINCES = [("北京", "BJ"), ("浙江", "ZJ"), ("广东", "GD"), ("青", "QG"), ("青岚", "QL"), ("未知", "UNKNOW")]
ISPS = [("星岭", "XLG"), ("星岭通", "XLT"), ("大海星岭", "DHX"), ("枫讯", "FXN"), ("暮云", "SOL"), ("朝霞", "SOL")]


@pytest.mark.parametrize(
    "vocab, text, name, code",
    [
        (PROVINCES, "北京", "北京", "BJ"),  # exact name
        (PROVINCES, "浙江省杭州市", "浙江", "ZJ"),  # contains the name
        (PROVINCES, "GD-IDC", "广东", "GD"),  # contains the code
        (PROVINCES, "法国", "未知", "UNKNOW"),  # no match
        (PROVINCES, "", "未知", "UNKNOW"),
        (PROVINCES, "青岚省安宁市", "青岚", "QL"),  # longest name wins
        (PROVINCES, "青", "青", "QG"),
        (PROVINCES, "BJ 广东", "广东", "GD"),  # a name match beats a code match
        (ISPS, "星岭通机房", "星岭通", "XLT"),
        (ISPS, "大海星岭通", "大海星岭", "DHX"),  # three names match: the longest wins
        (ISPS, "枫讯ADSL", "枫讯", "FXN"),
        (ISPS, "SOL-IDC", "暮云", "SOL"),  # shared code: smallest name by code point
        (ISPS, " IPDB.EXAMPLE", "未知", "UNKNOW"),
    ],
)
def test_label_rule(spark, vocab, text, name, code):
    texts = spark.createDataFrame([(text,)], "t string")
    got = label_matches(texts, "t", spark.createDataFrame(vocab, VOCABULARY)).collect()
    assert [(r.name, r.code) for r in got] == [(name, code)]


OWNERS = [
    ("a.example.com", 101),
    ("b.example.com", 101),  # two domains, one owner
    ("zero.example.com", 0),
    ("null.example.com", None),
    ("dup.example.com", 7),
    ("dup.example.com", 9),  # duplicated domain: the greatest id wins
    ("dup.example.com", 9),
    ("A.example.com", 5),  # differs only by case
    ("a.example.com ", 6),  # differs only by a trailing space
]


@pytest.fixture()
def owners(spark):
    return spark.createDataFrame(OWNERS, DOMAIN_OWNER)


def test_owner_dimension(spark, owners):
    dim = {r.domain: r.owner_id for r in owner_dimension(owners).collect()}
    assert dim == {
        "a.example.com": 101,
        "b.example.com": 101,
        "zero.example.com": 0,
        "null.example.com": 0,
        "dup.example.com": 9,
        "A.example.com": 5,
        "a.example.com ": 6,
    }


def test_owner_conflicts(spark, owners):
    rows = [tuple(r) for r in owner_conflicts(owners).collect()]
    assert rows == [("dup.example.com", [7, 9], 3, 9)]


@pytest.mark.parametrize("broadcast_below", ["10MB", "-1"])
def test_left_and_known_only_joins(spark, owners, broadcast_below):
    # Spark may broadcast the owners or shuffle both sides.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_below)
    facts = spark.createDataFrame(
        [("a.example.com", 1), ("zero.example.com", 2), ("null.example.com", 3), ("nobody.example.com", 4),
         ("A.example.com", 5)] * 3,
        "domain string, n int",
    )
    dim = owner_dimension(owners)
    left = sorted((r.domain, r.n, r.owner_id) for r in add_owner(facts, dim).collect())
    assert len(left) == 15
    assert ("nobody.example.com", 4, None) in left
    assert ("zero.example.com", 2, 0) in left
    known = sorted({(r.domain, r.owner_id) for r in add_owner(facts, dim, known_only=True).collect()})
    assert known == [("A.example.com", 5), ("a.example.com", 101)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_broadcast_check_counts_bytes(spark):
    table = spark.createDataFrame([("é" * 50, 1), (None, 2)], "text string, n int")
    assert fits_broadcast(table, 228) and not fits_broadcast(table, 227)
    assert fits_broadcast(table.limit(0), 0)


def test_normalize_labels_adds_columns_and_keeps_rows(spark):
    from edgelens.operators.labels import normalize_labels

    df = spark.createDataFrame([(1, "浙江省杭州市"), (2, "法国"), (3, "浙江省杭州市"), (4, "GD-IDC")], "i int, loc string")
    out = normalize_labels(df, "loc", spark.createDataFrame(PROVINCES, VOCABULARY), prefix="province_")
    rows = sorted((r.i, r.province_name, r.province_code) for r in out.collect())
    assert rows == [(1, "浙江", "ZJ"), (2, "未知", "UNKNOW"), (3, "浙江", "ZJ"), (4, "广东", "GD")]
