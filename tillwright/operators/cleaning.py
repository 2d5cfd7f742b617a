"""Cleaning rules that convert each raw export to a typed, standardised table. Bad values never raise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.text import normalise_code, normalise_name
from tillwright.functions.times import parse_time

# Order columns that hold timestamps as strings.
ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Numeric product columns.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

LOCAL_CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"
UNKNOWN_CATEGORY = "Unknown"


def has_positive_price() -> Column:
    """Return whether an order line has a positive price, or null if the price is null."""
    return F.col("price") > 0


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse the five timestamp columns and flag orders whose status is exactly ``delivered``.

    No rows are dropped, and timestamps are neither imputed nor validated against each other.
    """
    parsed_timestamps = {name: parse_time(name) for name in ORDER_TIMESTAMP_COLUMNS}
    is_delivered = F.col("order_status").eqNullSafe("delivered")
    return orders.withColumns({**parsed_timestamps, "is_delivered": is_delivered})


def clean_order_items(items: DataFrame) -> DataFrame:
    """Filter to order lines with a positive price and parse their shipping deadline.

    Each row represents one unit, so rows are not deduplicated. Freight is not validated.
    """
    return items.filter(has_positive_price()).withColumn(
        "shipping_limit_date", parse_time("shipping_limit_date")
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Rename the customer columns for readability and normalise city and state."""
    return customers.select(
        "customer_id",
        F.col("customer_unique_id").alias("unique_customer_id"),
        F.col("customer_zip_code_prefix").alias("zip_code"),
        normalise_name("customer_city").alias("city"),
        normalise_code("customer_state").alias("state"),
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Normalise seller city and state."""
    return sellers.withColumns(
        {
            "seller_city": normalise_name("seller_city"),
            "seller_state": normalise_code("seller_state"),
        }
    )


def clean_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add the English category name, defaulting to ``Unknown``, and fill missing measures with 0.

    Names are normalised in the lookup table, once per category rather than once per product.
    """
    display_name = normalise_name(F.translate(ENGLISH_CATEGORY, "_", " "))
    lookup = translations.select(LOCAL_CATEGORY, display_name.alias(ENGLISH_CATEGORY))
    category = F.coalesce(ENGLISH_CATEGORY, F.lit(UNKNOWN_CATEGORY))
    return (
        products.fillna(0, subset=PRODUCT_MEASURES)
        .join(lookup, LOCAL_CATEGORY, "left")
        .select(*products.columns, category.alias(ENGLISH_CATEGORY))
    )
