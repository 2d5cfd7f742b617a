"""Revenue time series queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.frames import cast_decimals_to_double
from tillwright.operators import estimates, revenue
from tillwright.queries.churn_data import FIRST_ORDERS_SQL
from tillwright.queries.inputs import load_star_schema
from tillwright.queries.modelling import WITH_STAR
from tillwright.queries.sql_terms import rounded_ratio_sql

MONTHLY_REVENUE_SQL = f"""
{WITH_STAR}
SELECT year(purchase_date)::INT AS year, month(purchase_date)::INT AS month,
       monthname(purchase_date) AS month_name, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(price)::DOUBLE AS total_revenue,
       {rounded_ratio_sql("sum(price)", "count(*)")} AS avg_order_value, sum(freight)::DOUBLE AS total_freight
FROM sold
WHERE purchase_date IS NOT NULL
GROUP BY ALL
ORDER BY year, month
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, revenue and freight by month."""
    return cast_decimals_to_double(
        revenue.monthly_revenue(load_star_schema(spark, data_dir))
    )


MONTHLY_REVENUE_GROWTH_SQL = f"""
{WITH_STAR},
earned AS (
    SELECT date_trunc('month', purchase_date) AS start, sum(price) AS amount FROM sold GROUP BY 1
),
months AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM earned
)
SELECT year(m.start)::INT AS year, month(m.start)::INT AS month,
       coalesce(this.amount, 0)::DOUBLE AS total_revenue,
       {rounded_ratio_sql("100 * (coalesce(this.amount, 0) - prior.amount)", "prior.amount")}
           AS mom_growth_pct,
       {rounded_ratio_sql("100 * (coalesce(this.amount, 0) - older.amount)", "older.amount")}
           AS yoy_growth_pct,
       (SELECT sum(amount) FROM earned WHERE earned.start <= m.start)::DOUBLE AS cumulative_revenue
FROM months m
LEFT JOIN earned this ON this.start = m.start
LEFT JOIN earned prior ON prior.start = m.start - INTERVAL 1 MONTH
LEFT JOIN earned older ON older.start = m.start - INTERVAL 1 YEAR
"""


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth, year-over-year growth and cumulative revenue."""
    return cast_decimals_to_double(
        revenue.monthly_revenue_growth(load_star_schema(spark, data_dir))
    )


DAILY_REVENUE_TREND_SQL = f"""
{WITH_STAR},
days AS (
    SELECT purchase_date AS day, count(DISTINCT order_id) AS n, sum(price) AS amount
    FROM sold
    GROUP BY day
)
SELECT date, is_weekend,
       coalesce(sum(n) FILTER (day = date), 0)::BIGINT AS total_orders,
       coalesce(sum(amount) FILTER (day = date), 0)::DOUBLE AS revenue,
       coalesce(sum(amount) FILTER (date - day < 7), 0)::DOUBLE AS revenue_7d,
       coalesce(sum(amount) FILTER (date - day < 28), 0)::DOUBLE AS revenue_28d,
       coalesce(sum(amount) FILTER (year(day) = year(date)), 0)::DOUBLE AS revenue_ytd
FROM dim_date LEFT JOIN days ON day <= date
GROUP BY date, is_weekend
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every calendar day, with rolling and year-to-date totals."""
    return cast_decimals_to_double(
        revenue.daily_revenue_trend(load_star_schema(spark, data_dir))
    )


NEW_VS_RETURNING_REVENUE_SQL = f"""
{WITH_STAR},
marked AS (
    SELECT *, order_id IN (SELECT order_id FROM ({FIRST_ORDERS_SQL})) AS is_new
    FROM purchases JOIN fact_order_items USING (order_id)
    WHERE purchase_date IS NOT NULL
)
SELECT year(purchase_date)::INT AS year, month(purchase_date)::INT AS month,
       count(DISTINCT order_id) FILTER (is_new) AS new_orders,
       count(DISTINCT order_id) FILTER (NOT is_new) AS repeat_orders,
       sum(if(is_new, price, 0))::DOUBLE AS new_revenue,
       sum(if(is_new, 0, price))::DOUBLE AS repeat_revenue,
       {rounded_ratio_sql("100 * sum(if(is_new, 0, price))", "sum(price)")} AS repeat_revenue_pct
FROM marked
GROUP BY ALL
"""


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue between first orders and repeat orders."""
    return cast_decimals_to_double(
        revenue.new_vs_returning_revenue(load_star_schema(spark, data_dir))
    )


def approx_order_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value and delivery time by month."""
    return estimates.approx_order_percentiles(load_star_schema(spark, data_dir))
