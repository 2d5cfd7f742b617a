"""The star schema: four dimension tables and two fact tables, built from the raw exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.times import calendar_fields
from tillwright.operators import cleaning
from tillwright.sources.tables import LazyTables, Tables

# Raw source tables for the star schema.
STAR_SOURCES = (
    "raw_customers",
    "raw_order_items",
    "raw_orders",
    "raw_products",
    "raw_sellers",
    "raw_translations",
)

# Star schema tables and their columns, as exposed to reports and user SQL.
STAR_COLUMNS = {
    "dim_customers": ("customer_id", "unique_customer_id", "zip_code", "city", "state"),
    "dim_products": (
        "product_id",
        "category_english",
        "weight_g",
        "length_cm",
        "height_cm",
        "width_cm",
    ),
    "dim_sellers": ("seller_id", "zip_code", "city", "state"),
    "dim_date": (
        "date",
        "year",
        "month",
        "month_name",
        "quarter",
        "weekday",
        "is_weekend",
    ),
    "fact_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "purchase_date",
        "purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "is_delivered",
    ),
    "fact_order_items": (
        "order_id",
        "product_id",
        "seller_id",
        "price",
        "freight",
        "quantity",
    ),
}

# fact_order_items has no primary key: two units of the same product can have identical rows.
PRIMARY_KEYS = {
    "dim_customers": ("customer_id",),
    "dim_products": ("product_id",),
    "dim_sellers": ("seller_id",),
    "dim_date": ("date",),
    "fact_orders": ("order_id",),
}

# Maps each fact table's foreign key columns to the tables they reference.
FOREIGN_KEYS = {
    "fact_orders": {"customer_id": "dim_customers"},
    "fact_order_items": {
        "order_id": "fact_orders",
        "product_id": "dim_products",
        "seller_id": "dim_sellers",
    },
}


def _select_star_columns(
    table_name: str, cleaned: DataFrame, **source_columns: str
) -> DataFrame:
    """Select a star table's columns by name; ``source_columns`` overrides their source names."""
    columns = STAR_COLUMNS[table_name]
    return cleaned.selectExpr(
        *(f"{source_columns.get(name, name)} AS {name}" for name in columns)
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, with one row per account.

    Most orders create a new account, so this dimension is as large as a fact table.
    """
    return cleaning.clean_customers(customers)


def dim_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product, with English category, weight and size."""
    size_columns = {
        name: f"product_{name}"
        for name in ("weight_g", "length_cm", "height_cm", "width_cm")
    }
    cleaned = cleaning.clean_products(products, translations)
    return _select_star_columns(
        "dim_products",
        cleaned,
        category_english=cleaning.ENGLISH_CATEGORY,
        **size_columns,
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension: one row per seller, with their address."""
    return _select_star_columns(
        "dim_sellers",
        cleaning.clean_sellers(sellers),
        zip_code="seller_zip_code_prefix",
        city="seller_city",
        state="seller_state",
    )


def fact_orders(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the order fact table, with one row per order of any status.

    Input columns named in ``extra_columns`` are appended after the standard columns.
    """
    return (
        cleaning.clean_orders(orders)
        .withColumnRenamed("order_purchase_timestamp", "purchase_timestamp")
        .withColumn("purchase_date", F.to_date("purchase_timestamp"))
        .select(*STAR_COLUMNS["fact_orders"], *extra_columns)
    )


def fact_order_items(line_items: DataFrame) -> DataFrame:
    """Build the line item fact table, with one row per unit sold.

    ``quantity`` is the line number within the order and must not be summed.
    """
    cleaned = cleaning.clean_order_items(line_items)
    return _select_star_columns(
        "fact_order_items", cleaned, freight="freight_value", quantity="order_item_id"
    )


def dim_date(order_fact: DataFrame, legacy_anchor: bool = False) -> DataFrame:
    """Build the date dimension, with one row for every date from the first purchase to the last.

    ``legacy_anchor`` reproduces calendars generated in 24-hour steps from the first purchase
    timestamp. These omit the final date if the last purchase has an earlier time of day than the
    first purchase.
    """
    range_column = "purchase_timestamp" if legacy_anchor else "purchase_date"
    date_range = order_fact.agg(
        F.sequence(
            F.min(range_column), F.max(range_column), F.expr("INTERVAL 1 DAY")
        ).alias("days")
    )
    dates = date_range.select(
        F.explode(F.col("days").cast("array<date>")).alias("date")
    )
    return dates.select("date", *calendar_fields("date"))


def build_star(raw_tables: Tables) -> Tables:
    """Build the six star schema tables lazily from the raw tables, without validation or writes."""
    builders = {
        "dim_customers": lambda: dim_customers(raw_tables["raw_customers"]),
        "dim_products": lambda: dim_products(
            raw_tables["raw_products"], raw_tables["raw_translations"]
        ),
        "dim_sellers": lambda: dim_sellers(raw_tables["raw_sellers"]),
        "dim_date": lambda: dim_date(fact_orders(raw_tables["raw_orders"])),
        "fact_orders": lambda: fact_orders(raw_tables["raw_orders"]),
        "fact_order_items": lambda: fact_order_items(raw_tables["raw_order_items"]),
    }
    return LazyTables(builders, lambda name: builders[name]())
