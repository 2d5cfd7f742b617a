"""Verify that each query with reference SQL returns the same results as that SQL."""

import pytest

from tests.support import assert_matches_sql, assert_scalable_plan
from tillwright.queries.catalogue import QUERIES, get_reference_sql

SORTED_REPORTS = {
    "monthly_revenue",
    "customer_retention",
    "rfm_segments",
    "category_performance",
    "category_summary",
}


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, any_shop, name):
    result_df = QUERIES[name](spark, any_shop)
    assert_matches_sql(
        result_df, any_shop, get_reference_sql(name), ordered=name in SORTED_REPORTS
    )
    assert_scalable_plan(result_df)
