"""Traffic analyses against reference SQL and against rows worked out by hand."""

from __future__ import annotations

import os

import pytest
from edgelens.operators.requests import structure_logs
from edgelens.plans import traffic, traffic_sql
from tests.compare import diff
from tests.records import flat, records

PAIRS = {
    "visits": (traffic.visits_by_domain, traffic_sql.VISITS_BY_DOMAIN_SQL),
    "billing": (traffic.customer_bandwidth_billing, traffic_sql.CUSTOMER_BANDWIDTH_BILLING_SQL),
    "hotlinks": (traffic.hotlinked_traffic, traffic_sql.HOTLINKED_TRAFFIC_SQL),
    "quality": (traffic.service_quality_by_domain, traffic_sql.SERVICE_QUALITY_BY_DOMAIN_SQL),
    "objects": (traffic.hot_objects_by_domain, traffic_sql.HOT_OBJECTS_BY_DOMAIN_SQL),
}
START = 1512270000  # 11:00:00 local time on 3 December 2017


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_dir, name, tables):
    job, sql = PAIRS[name]
    folder = os.path.join(data_dir, tables)
    assert diff(job(spark, folder), folder, sql) is None


def rows(df):
    return sorted(tuple(row) for row in df.collect())


def parsed(spark, lines):
    return structure_logs(records(spark, [flat(text) for text in lines]))
