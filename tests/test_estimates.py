"""Test that approximate aggregates and clusters are within tolerance of exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from tests import shops
from tests.support import (
    assert_same_rows,
    force_shuffle_partitions,
    collect_rows,
    fetch_sql_rows,
)
from tillwright.operators import rfm
from tillwright.queries import retention, revenue, segments
from tillwright.queries.modelling import WITH_STAR


def test_approx_distinct_buyers_are_within_tolerance_at_every_cube_level(
    spark, any_shop
):
    exact = fetch_sql_rows(
        any_shop,
        f"""
        {WITH_STAR},
        dated AS (
            SELECT *, date_trunc('month', purchase_date)::DATE AS month
            FROM purchases WHERE purchase_date IS NOT NULL
        )
        SELECT ['month_state', 'month', 'state', 'all'][grouping(month, state) + 1], month, state,
               count(*) AS orders, count(DISTINCT [unique_customer_id])
        FROM dated GROUP BY CUBE (month, state) HAVING orders > 0
        """,
    )
    estimated = collect_rows(retention.approx_distinct_buyers(spark, any_shop))
    for (*cell, estimate), (*exact_cell, exact_count) in zip(
        estimated, collect_rows(exact), strict=True
    ):
        assert cell == exact_cell
        assert estimate == pytest.approx(exact_count, rel=0.03, abs=1)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, any_shop):
    orders = fetch_sql_rows(
        any_shop,
        f"""
        {WITH_STAR}
        SELECT year(purchase_date), month(purchase_date), sum(price)::DOUBLE, delivery_days
        FROM purchases JOIN fact_order_items USING (order_id)
        WHERE purchase_date IS NOT NULL
        GROUP BY order_id, purchase_date, delivery_days
        """,
    )
    groups = defaultdict(list)
    for year, month, value, days in orders:
        groups[year, month, "order_value"].append(value)
        if days is not None and days >= 0:
            groups[year, month, "delivery_days"].append(days)

    for row in revenue.approx_order_percentiles(spark, any_shop).collect():
        values = sorted(groups.pop((row.year, row.month, row.measure)))
        assert row.value_count == len(values)
        tolerance = 0.002 * len(values) + 1
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
    assert not groups


def test_approx_rfm_scores_follow_quartiles_and_score_ties_equally(spark, any_shop):
    result = segments.approx_rfm_segments(spark, any_shop)
    assert_same_rows(
        result.select(result.columns[:4]),
        fetch_sql_rows(any_shop, segments.RFM_BASE_SQL),
    )
    customers = result.toPandas()
    assert (customers.r_score[customers.recency_days.isna()] == 4).all()
    quartile_buckets = (
        4 - customers.r_score,
        customers.f_score - 1,
        customers.m_score - 1,
    )
    for measure, buckets in zip(rfm.MEASURES, quartile_buckets):
        values = customers[measure].dropna()
        ranks = values.rank(method="min") - 1
        tolerance = 0.01 * len(values) + 1
        assert (buckets.groupby(values).nunique() == 1).all()
        for quartile in (1, 2, 3):
            is_above = buckets[values.index] >= quartile
            assert (ranks[is_above] >= quartile * len(values) / 4 - tolerance).all()
            assert (ranks[~is_above] < quartile * len(values) / 4 + tolerance).all()


@pytest.mark.parametrize("name", ["sample_shop", "messy_shop"])
def test_clusters_are_compact_ordered_by_spend_and_deterministic(spark, request, name):
    shop = request.getfixturevalue(name)
    result = segments.rfm_clusters(spark, shop)
    expected = fetch_sql_rows(
        shop, f"FROM ({segments.RFM_BASE_SQL}) WHERE recency_days IS NOT NULL"
    )
    assert_same_rows(result.drop("cluster"), expected)
    customers = result.toPandas()
    points = np.column_stack(
        [customers.recency_days, np.log(customers[["frequency", "monetary"]])]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[customers.cluster == label].mean(axis=0) for label in range(1, 5)]
    )
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1

    assert (nearest_cluster == customers.cluster).mean() >= 0.98
    assert ((points - centroids[customers.cluster - 1]) ** 2).sum() <= 0.55 * (
        points**2
    ).sum()
    assert customers.groupby("cluster").monetary.mean().is_monotonic_increasing
    with force_shuffle_partitions(spark, 3):
        assert_same_rows(segments.rfm_clusters(spark, shop), result)


@pytest.mark.parametrize(
    ("prices", "clusters"),
    [
        ([], []),
        (["5.00", "5.00"], [1, 1]),
        (["9.00", "5.00", "9.00"], [2, 1, 2]),
        (["1.00", "900.00", "900.01", "900.02", "1.00"], [1, 2, 3, 4, 1]),
    ],
)
def test_up_to_four_distinct_rfm_points_get_separate_clusters(
    spark, tmp_path, prices, clusters
):
    ids = [str(number) for number in range(len(prices))]
    tables = {
        "raw_customers": [(customer, customer) for customer in ids],
        "raw_orders": [
            shops.order(customer, customer, "2024-01-01 10:00:00") for customer in ids
        ],
        "raw_order_items": [
            shops.order_line(order_id, "p1", price)
            for order_id, price in zip(ids, prices)
        ],
    }
    customers = segments.rfm_clusters(spark, shops.write_parquet(tables, tmp_path))
    assert [row[-1] for row in collect_rows(customers)] == clusters
