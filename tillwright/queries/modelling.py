"""Queries for the cleaned tables and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators import cleaning
from tillwright.queries.inputs import load_star_schema
from tillwright.queries.sql_terms import (
    normalize_code_sql,
    normalize_name_sql,
    parse_timestamp_sql,
    zero_if_missing_sql,
)
from tillwright.sources.raw import load_raw_tables, read_raw_table

CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {", ".join(f"{parse_timestamp_sql(name)} AS {name}" for name in cleaning.ORDER_TIMESTAMP_COLUMNS)},
       order_status IS NOT DISTINCT FROM 'delivered' AS is_delivered
FROM raw_orders
"""


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with parsed timestamps and an ``is_delivered`` flag."""
    return cleaning.clean_orders(read_raw_table(spark, data_dir, "raw_orders"))


CLEAN_ORDER_ITEMS_SQL = f"""
SELECT * REPLACE ({parse_timestamp_sql("shipping_limit_date")} AS shipping_limit_date)
FROM raw_order_items
WHERE price > 0
"""


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to order items with a positive price and parse their shipping deadline."""
    return cleaning.clean_order_items(
        read_raw_table(spark, data_dir, "raw_order_items")
    )


CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id AS unique_customer_id, customer_zip_code_prefix AS zip_code,
       {normalize_name_sql("customer_city")} AS city, {normalize_code_sql("customer_state")} AS state
FROM raw_customers
"""


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer accounts with renamed columns and normalized city and state."""
    return cleaning.clean_customers(read_raw_table(spark, data_dir, "raw_customers"))


CLEAN_SELLERS_SQL = f"""
SELECT * REPLACE ({normalize_name_sql("seller_city")} AS seller_city,
                  {normalize_code_sql("seller_state")} AS seller_state)
FROM raw_sellers
"""


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sellers with normalized city and state."""
    return cleaning.clean_sellers(read_raw_table(spark, data_dir, "raw_sellers"))


CLEAN_PRODUCTS_SQL = f"""
SELECT product_id, product_category_name,
       {", ".join(f"{zero_if_missing_sql(name)} AS {name}" for name in cleaning.PRODUCT_MEASURES)},
       {normalize_name_sql("replace(coalesce(t.product_category_name_english, 'unknown'), '_', ' ')")}
           AS product_category_name_english
FROM raw_products LEFT JOIN raw_translations t USING (product_category_name)
"""


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with English category names and missing measures filled with 0."""
    raw_tables = load_raw_tables(spark, data_dir)
    return cleaning.clean_products(
        raw_tables["raw_products"], raw_tables["raw_translations"]
    )


DIM_CUSTOMERS_SQL = CLEAN_CUSTOMERS_SQL


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, with one row per account."""
    return load_star_schema(spark, data_dir)["dim_customers"]


DIM_PRODUCTS_SQL = f"""
SELECT product_id, product_category_name_english AS category_english, product_weight_g AS weight_g,
       product_length_cm AS length_cm, product_height_cm AS height_cm, product_width_cm AS width_cm
FROM ({CLEAN_PRODUCTS_SQL})
"""


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with category, weight and size."""
    return load_star_schema(spark, data_dir)["dim_products"]


DIM_SELLERS_SQL = (
    f"SELECT * FROM ({CLEAN_SELLERS_SQL}) sellers(seller_id, zip_code, city, state)"
)


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension."""
    return load_star_schema(spark, data_dir)["dim_sellers"]


FACT_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp::DATE AS purchase_date,
       order_purchase_timestamp AS purchase_timestamp, order_delivered_customer_date,
       order_estimated_delivery_date, is_delivered
FROM ({CLEAN_ORDERS_SQL})
"""


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table, with one row per order regardless of status."""
    return load_star_schema(spark, data_dir)["fact_orders"]


FACT_ORDER_ITEMS_SQL = """
SELECT order_id, product_id, seller_id, price, freight_value AS freight, order_item_id AS quantity
FROM raw_order_items
WHERE price > 0
"""


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order item fact table, with one row per unit sold and exact decimal amounts."""
    return load_star_schema(spark, data_dir)["fact_order_items"]


DIM_DATE_SQL = f"""
SELECT day::DATE AS date, year(day)::INT AS year, month(day)::INT AS month,
       monthname(day) AS month_name, quarter(day)::INT AS quarter, dayname(day) AS weekday,
       isodow(day) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS day
    FROM ({FACT_ORDERS_SQL})
)
"""


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, covering every date from the first purchase to the last."""
    return load_star_schema(spark, data_dir)["dim_date"]


# Shared CTE prefix for every SQL statement that queries the star schema.
WITH_STAR = f"""
WITH dim_customers AS ({DIM_CUSTOMERS_SQL}),
dim_products AS ({DIM_PRODUCTS_SQL}),
dim_sellers AS ({DIM_SELLERS_SQL}),
dim_date AS ({DIM_DATE_SQL}),
fact_orders AS ({FACT_ORDERS_SQL}),
fact_order_items AS ({FACT_ORDER_ITEMS_SQL}),
today AS (SELECT max(purchase_date) FROM fact_orders),
delivered AS (
    SELECT *, order_delivered_customer_date::DATE - purchase_date AS delivery_days,
           order_estimated_delivery_date::DATE - order_delivered_customer_date::DATE AS days_early
    FROM fact_orders
    WHERE is_delivered
),
purchases AS (SELECT * FROM delivered JOIN dim_customers USING (customer_id)),
sold AS (SELECT * FROM delivered JOIN fact_order_items USING (order_id))
"""
