"""Test that customer value forecasts are accurate and free of data leakage."""

from pyspark.sql import functions as F

from tests.support import assert_same_rows, compute_pairwise_auc, fetch_sql_rows
from tillwright.operators import customer_value, dashboard, sales
from tillwright.queries import jobs
from tillwright.queries.dashboard import ORDERS_MASTER_SQL
from tillwright.queries.inputs import load_star_schema
from tillwright.sources.models import load_model, save_model

HISTORIES_SQL = f"""
SELECT unique_customer_id, count(*) FILTER (past), count(*) FILTER (NOT past),
       sum(if(past, 0, revenue::DECIMAL(18, 2)))::DOUBLE
FROM (
    SELECT *, purchase_date <= max(purchase_date) OVER () - 180 AS past FROM ({ORDERS_MASTER_SQL})
)
GROUP BY ALL
HAVING bool_or(past)
"""


def test_forecasts_cover_all_customers_known_at_cutoff(spark, any_shop):
    forecasts = jobs.customer_value_job(spark, any_shop)
    valid_df = forecasts.filter(
        "return_probability BETWEEN 0 AND 1 AND expected_revenue >= 0"
    )
    histories = valid_df.drop("return_probability", "expected_revenue")
    assert_same_rows(histories, fetch_sql_rows(any_shop, HISTORIES_SQL))


def test_forecasts_are_accurate_without_data_leakage(spark, sample_shop, tmp_path):
    orders = dashboard.master_orders(load_star_schema(spark, sample_shop))
    cutoff = sales.days_before_latest(orders, customer_value.HORIZON_DAYS)
    save_model(spark, customer_value.fit_value_model(orders, cutoff), tmp_path)
    rows = customer_value.value_forecasts(
        load_model(spark, tmp_path), orders, cutoff
    ).collect()
    assert (
        compute_pairwise_auc(
            (row.actual_orders > 0, row.return_probability) for row in rows
        )
        > 0.75
    )
    returning_count = sum(row.actual_orders > 0 for row in rows)
    assert 0.7 < sum(row.return_probability for row in rows) / returning_count < 1.4
    typical_customers = [row for row in rows if row.past_orders < 10]
    actual_revenue = float(sum(row.actual_revenue for row in typical_customers))
    assert (
        0.6
        < sum(row.expected_revenue for row in typical_customers) / actual_revenue
        < 1.6
    )

    past_orders = orders.filter(F.col("purchase_date") <= cutoff).repartition(3)
    model = customer_value.fit_value_model(past_orders, cutoff)
    past_only_forecasts = customer_value.value_forecasts(model, past_orders, cutoff)
    assert_same_rows(
        [row[:4] for row in past_only_forecasts.collect()], [row[:4] for row in rows]
    )
