"""Dashboard extracts and aggregate tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.frames import cast_decimals_to_double
from tillwright.operators import dashboard, retention
from tillwright.queries.inputs import load_star_schema
from tillwright.queries.modelling import WITH_STAR
from tillwright.queries.sql_terms import rounded_ratio_sql
from tillwright.sources.raw import read_raw_table

_MASTER_LINES = f"""
{WITH_STAR},
master_lines AS (
    SELECT *
    FROM purchases JOIN fact_order_items USING (order_id) JOIN dim_date ON date = purchase_date
)
"""

ORDERS_MASTER_SQL = f"""
{_MASTER_LINES}
SELECT order_id, purchase_date, order_status, is_delivered, unique_customer_id,
       city AS customer_city, state AS customer_state, year, month, month_name, quarter, weekday,
       is_weekend, sum(price)::DOUBLE AS revenue, sum(freight)::DOUBLE AS freight,
       count(quantity) AS item_count
FROM master_lines
GROUP BY ALL
"""


def orders_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order with its customer attributes, date attributes and totals."""
    return cast_decimals_to_double(
        dashboard.orders_master(load_star_schema(spark, data_dir))
    )


CUSTOMER_SUMMARY_SQL = f"""
{WITH_STAR}
SELECT unique_customer_id, city, state, count(DISTINCT order_id) AS total_orders,
       sum(price)::DOUBLE AS total_spent, min(purchase_date) AS first_order_date,
       max(purchase_date) AS last_order_date,
       ['One-time', 'Returning', 'Loyal'][least(total_orders, 3)] AS customer_type
FROM purchases JOIN fact_order_items USING (order_id)
GROUP BY unique_customer_id, city, state
"""


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, spend, first and last order dates and type per customer and location."""
    return cast_decimals_to_double(
        dashboard.customer_summary(load_star_schema(spark, data_dir))
    )


CUSTOMER_TYPE_SPLIT_SQL = f"""
WITH customers AS ({CUSTOMER_SUMMARY_SQL})
SELECT customer_type, count(*) AS customer_count,
       {rounded_ratio_sql("100 * count(*)", "SELECT count(*) FROM customers")} AS percentage
FROM customers
GROUP BY customer_type
"""


def customer_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of one-time, returning and loyal rows in the customer summary."""
    customers = dashboard.customer_summary(load_star_schema(spark, data_dir))
    return cast_decimals_to_double(retention.customer_type_split(customers))


EXECUTIVE_KPIS_SQL = f"""
{_MASTER_LINES},
people AS (
    SELECT count(DISTINCT order_id) AS orders, sum(price) AS spent
    FROM master_lines
    GROUP BY unique_customer_id
)
SELECT coalesce(sum(spent), 0)::DOUBLE AS total_revenue,
       coalesce(sum(orders), 0)::BIGINT AS total_orders, count(*) AS unique_customers,
       {rounded_ratio_sql("100 * count(*) FILTER (orders = 1)", "count(*)")} AS churn_rate_pct,
       {rounded_ratio_sql("sum(spent)", "sum(orders)")} AS avg_order_value
FROM people
"""


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, order count, unique customers, churn rate and average order value."""
    orders_master_df = dashboard.orders_master(load_star_schema(spark, data_dir))
    return cast_decimals_to_double(dashboard.executive_kpis(orders_master_df))


REVENUE_BY_STATE_SQL = f"""
{_MASTER_LINES}
SELECT state AS customer_state, count(DISTINCT order_id) AS total_orders,
       sum(price)::DOUBLE AS total_revenue
FROM master_lines
GROUP BY state
"""


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by customer state."""
    orders_master_df = dashboard.orders_master(load_star_schema(spark, data_dir))
    return cast_decimals_to_double(dashboard.revenue_by_state(orders_master_df))


REVENUE_BY_ZIP_SQL = f"""
{_MASTER_LINES},
points AS (
    SELECT DISTINCT zip_code, lat, lng FROM raw_geolocation g(zip_code, lat, lng)
    WHERE NOT isnan(lat) AND NOT isnan(lng)
),
totals AS (
    SELECT zip_code, count(DISTINCT order_id) AS total_orders, sum(price)::DOUBLE AS total_revenue
    FROM master_lines
    GROUP BY zip_code
)
SELECT totals.*, count(lat) AS point_count, median(lat) AS lat, median(lng) AS lng
FROM totals LEFT JOIN points USING (zip_code)
GROUP BY ALL
"""


def revenue_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and median coordinates by customer zip code."""
    geolocation = read_raw_table(spark, data_dir, "raw_geolocation")
    return cast_decimals_to_double(
        dashboard.revenue_by_zip(load_star_schema(spark, data_dir), geolocation)
    )


DASHBOARD_CUBE_SQL = f"""
{_MASTER_LINES},
cube_lines AS (
    SELECT date_trunc('month', date)::DATE AS month_start, state AS customer_state,
           category_english AS category, order_id, [unique_customer_id] AS person, price
    FROM master_lines JOIN dim_products USING (product_id)
)
SELECT grouping(month_start, customer_state, category)::INT AS level, month_start, customer_state,
       category, sum(price)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT person) AS unique_customers
FROM cube_lines
GROUP BY CUBE (month_start, customer_state, category)
HAVING count(*) > 0
"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of revenue, order count and unique customers by month, state and category."""
    return cast_decimals_to_double(
        dashboard.dashboard_cube(load_star_schema(spark, data_dir))
    )
