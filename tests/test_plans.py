"""Test physical plan properties that affect performance on a cluster."""

import re

import pytest

from tests.support import assert_scalable_plan, get_executed_plan, settings
from tillwright.queries import churn_data, products, retention, revenue, segments
from tillwright.queries.catalogue import discover_queries, get_reference_sql

REPORTS = discover_queries([churn_data, products, retention, revenue, segments])


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if not get_reference_sql(name)]
)
def test_reports_without_reference_sql_have_scalable_plans(spark, tiny_shop, name):
    assert_scalable_plan(REPORTS[name](spark, tiny_shop))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_shop):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(revenue.monthly_revenue(spark, tiny_shop))
    scanned_columns = {
        tuple(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: (.*)", plan)
    }
    assert scanned_columns == {
        ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
        ("order_id", "price", "freight_value"),
    }
    assert "EqualNullSafe(order_status,delivered)" in plan
    assert "GreaterThan(price,0.00)" in plan
