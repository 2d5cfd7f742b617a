"""Order fulfilment performance queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.frames import cast_decimals_to_double
from tillwright.operators import fulfilment
from tillwright.queries.churn_data import FIRST_ORDERS_SQL, ORDER_REVIEW_SCORES_SQL
from tillwright.queries.inputs import load_reviews, load_star_schema
from tillwright.queries.modelling import CLEAN_ORDERS_SQL, WITH_STAR
from tillwright.queries.sql_terms import rounded_ratio_sql
from tillwright.sources.raw import read_raw_table

SELLER_SCORECARD_SQL = f"""
{WITH_STAR},
served AS (SELECT seller_id, order_id, days_early, sum(price) AS amount FROM sold GROUP BY ALL)
SELECT seller_id, state AS seller_state, sum(amount)::DOUBLE AS total_revenue,
       count(*) AS total_orders, count(*) FILTER (days_early < 0) AS late_orders,
       avg(review_score) AS avg_review_score, count(churned) AS first_order_count,
       count(*) FILTER (churned = 0) AS returned_customers
FROM served
JOIN dim_sellers USING (seller_id)
LEFT JOIN ({ORDER_REVIEW_SCORES_SQL}) USING (order_id)
LEFT JOIN ({FIRST_ORDERS_SQL}) USING (order_id)
GROUP BY seller_id, state
"""


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, late orders, average review score and retained new customers per seller."""
    star = load_star_schema(spark, data_dir)
    reviews = load_reviews(spark, data_dir)
    return cast_decimals_to_double(fulfilment.seller_scorecard(star, reviews))


DELIVERY_BY_ROUTE_SQL = f"""
{WITH_STAR},
shipments AS (
    SELECT DISTINCT order_id, s.state AS seller_state, p.state AS customer_state, delivery_days,
           days_early
    FROM purchases p JOIN fact_order_items USING (order_id) JOIN dim_sellers s USING (seller_id)
    WHERE delivery_days >= 0
)
SELECT seller_state, customer_state, count(*) AS total_orders,
       {rounded_ratio_sql("sum(delivery_days)", "count(*)")} AS avg_delivery_days,
       count(*) FILTER (days_early < 0) AS late_orders,
       {rounded_ratio_sql("100 * late_orders", "count(days_early)")} AS late_pct
FROM shipments
GROUP BY seller_state, customer_state
"""


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average delivery time and late delivery rate by seller state and customer state."""
    return cast_decimals_to_double(
        fulfilment.delivery_by_route(load_star_schema(spark, data_dir))
    )


def _mean_hours_sql(seconds_column: str) -> str:
    non_negative_filter = f"FILTER ({seconds_column} >= 0)"
    return rounded_ratio_sql(
        f"sum({seconds_column}) {non_negative_filter}",
        f"3600 * count(*) {non_negative_filter}",
    )


FULFILMENT_FUNNEL_SQL = f"""
WITH steps AS (
    SELECT *, date_diff('second', purchase, approval) AS approving,
           date_diff('second', approval, handover) AS packing,
           date_diff('second', handover, delivery) AS carrying
    FROM ({CLEAN_ORDERS_SQL}) orders(id, account, status, purchase, approval, handover, delivery)
    WHERE purchase IS NOT NULL
)
SELECT year(purchase)::INT AS year, month(purchase)::INT AS month, count(*) AS placed_orders,
       count(approval) AS approved_orders, count(handover) AS shipped_orders,
       count(*) FILTER (is_delivered) AS delivered_orders,
       {rounded_ratio_sql("100 * delivered_orders", "placed_orders")} AS delivered_pct,
       {_mean_hours_sql("approving")} AS avg_hours_to_approve,
       {_mean_hours_sql("packing")} AS avg_hours_to_ship,
       {_mean_hours_sql("carrying")} AS avg_hours_in_transit
FROM steps
GROUP BY 1, 2
"""


def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and average durations for each fulfilment stage by purchase month."""
    orders = read_raw_table(spark, data_dir, "raw_orders")
    return cast_decimals_to_double(fulfilment.fulfilment_funnel(orders))
