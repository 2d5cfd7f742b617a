"""Schemas and readers for the shop's raw exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwright.sources.csv_files import read_csv_table
from tillwright.sources.files import Location
from tillwright.sources.tables import LazyTables, Tables


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_MONEY_TYPE = "decimal(18,2)"
_ORDER_COLUMNS = _string_columns(
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Column names match the source exports, including the "lenght" typo. Timestamps remain strings
# until cleaning, and zip codes are strings to preserve leading zeros.
RAW_COLUMNS = {
    "raw_customers": _string_columns(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        **_string_columns("geolocation_city", "geolocation_state"),
    },
    "raw_order_items": {
        "order_id": "string",
        "order_item_id": "int",
        **_string_columns("product_id", "seller_id", "shipping_limit_date"),
        "price": _MONEY_TYPE,
        "freight_value": _MONEY_TYPE,
    },
    "raw_order_updates": {
        "update_id": "bigint",
        "updated_at": "timestamp_ntz",
        **_ORDER_COLUMNS,
    },
    "raw_orders": _ORDER_COLUMNS,
    "raw_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": _MONEY_TYPE,
    },
    "raw_products": {
        **_string_columns("product_id", "product_category_name"),
        "product_name_lenght": "double",
        "product_description_lenght": "double",
        "product_photos_qty": "double",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "raw_reviews": {
        **_string_columns("review_id", "order_id"),
        "review_score": "int",
        **_string_columns("review_comment_title", "review_comment_message"),
        **_string_columns("review_creation_date", "review_answer_timestamp"),
    },
    "raw_sellers": _string_columns(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    ),
    "raw_translations": _string_columns(
        "product_category_name", "product_category_name_english"
    ),
}

RAW_SCHEMAS = {
    table: ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    for table, columns in RAW_COLUMNS.items()
}

# The nine tables in a full export. The order change feed is delivered separately.
EXPORTED_TABLES = tuple(name for name in RAW_SCHEMAS if name != "raw_order_updates")

FileNames = Mapping[str, str]


def resolve_raw_path(
    spark: SparkSession, folder: str, table: str, files: FileNames | None = None
) -> str:
    """Resolve a table's path from ``files``, falling back to ``.parquet`` and then ``.csv``."""
    if files and table in files:
        return f"{folder}/{files[table]}"
    parquet_path = f"{folder}/{table}.parquet"
    return (
        parquet_path
        if Location(spark, parquet_path).exists()
        else f"{folder}/{table}.csv"
    )


def _read_csv_or_parquet(
    spark: SparkSession, path: str, schema: str | None
) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.load(path, "parquet", schema)
    return read_csv_table(spark, path, schema)


def read_raw_table(
    spark: SparkSession, folder: str, table: str, files: FileNames | None = None
) -> DataFrame:
    """Read one raw table from ``folder`` using its declared schema."""
    return _read_csv_or_parquet(
        spark, resolve_raw_path(spark, folder, table, files), RAW_SCHEMAS.get(table)
    )


def load_raw_tables(
    spark: SparkSession, folder: str, files: FileNames | None = None
) -> Tables:
    """Lazily load a folder of CSV or Parquet exports as typed tables.

    ``files`` maps table names to file or folder names. It may also add tables that have no
    declared schema, in which case CSV columns are read as strings.
    """
    names = [*EXPORTED_TABLES, *(files or ())]
    return LazyTables(names, lambda name: read_raw_table(spark, folder, name, files))


def load_raw_tables_for_audit(
    spark: SparkSession, folder: str, files: FileNames | None = None
) -> Tables:
    """Load the raw tables as stored for auditing, keeping all columns and reading CSV as strings."""
    names = [*EXPORTED_TABLES, *(files or ())]
    return LazyTables(
        names,
        lambda name: _read_csv_or_parquet(
            spark, resolve_raw_path(spark, folder, name, files), None
        ),
    )


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read a reviews export. Reviews are not in the star schema; only models and SQL use them."""
    return _read_csv_or_parquet(spark, path, RAW_SCHEMAS["raw_reviews"])
