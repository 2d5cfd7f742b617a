"""Category and product queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.frames import cast_decimals_to_double
from tillwright.operators import categories, co_purchase
from tillwright.queries.inputs import load_star_schema
from tillwright.queries.modelling import WITH_STAR
from tillwright.queries.sql_terms import rounded_ratio_sql

_CATEGORY_FIGURES = f"""
{WITH_STAR},
listed AS (SELECT * FROM sold JOIN dim_products USING (product_id))
SELECT category_english AS category, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(price)::DOUBLE AS total_revenue,
       {rounded_ratio_sql("sum(price)", "count(*)")} AS avg_item_price,
       {rounded_ratio_sql("sum(freight)", "count(freight)")} AS avg_freight,
       {rounded_ratio_sql("100 * sum(price)", "SELECT sum(price) FROM listed")} AS revenue_share_pct
FROM listed
GROUP BY category_english
"""

CATEGORY_PERFORMANCE_SQL = (
    f"{_CATEGORY_FIGURES} ORDER BY total_revenue DESC, category LIMIT 20"
)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by revenue, with their share of total revenue."""
    return cast_decimals_to_double(
        categories.category_performance(load_star_schema(spark, data_dir))
    )


CATEGORY_SUMMARY_SQL = f"""
SELECT category, total_orders, total_revenue, avg_item_price AS avg_price, avg_freight
FROM ({_CATEGORY_FIGURES})
ORDER BY total_revenue DESC, category
"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, average price and average freight per category."""
    return cast_decimals_to_double(
        categories.category_summary(load_star_schema(spark, data_dir))
    )


TOP_CATEGORIES_SQL = f"""
SELECT ranked_by,
       row_number() OVER (
           PARTITION BY ranked_by
           ORDER BY if(ranked_by = 'revenue', total_revenue, total_orders) DESC, category
       )::INT AS position,
       category, total_orders, total_revenue
FROM (SELECT *, unnest(['revenue', 'orders']) AS ranked_by FROM ({CATEGORY_SUMMARY_SQL}))
QUALIFY position <= 10
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue and the top ten by order count."""
    summary = categories.category_summary(load_star_schema(spark, data_dir))
    return cast_decimals_to_double(categories.top_categories(summary))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
{WITH_STAR},
products AS (
    SELECT category_english AS category, product_id, count(*) AS units,
           count(DISTINCT order_id) AS total_orders, sum(price) AS amount
    FROM sold JOIN dim_products USING (product_id)
    GROUP BY ALL
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY amount DESC, product_id)::INT AS position,
       product_id, units, total_orders, amount::DOUBLE AS total_revenue,
       {rounded_ratio_sql("100 * amount", "sum(amount) OVER (PARTITION BY category)")} AS category_share_pct
FROM products
QUALIFY position <= 5
"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    return cast_decimals_to_double(
        categories.top_products_per_category(load_star_schema(spark, data_dir))
    )


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of products that are repeatedly bought together."""
    return co_purchase.co_purchase_groups(load_star_schema(spark, data_dir))
