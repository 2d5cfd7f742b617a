"""Data quality checks and dry runs on raw exports before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.frames import union_labelled
from tillwright.operators import audit, cleaning, star
from tillwright.sources.csv_files import export_and_read
from tillwright.sources.raw import FileNames, load_raw_tables, load_raw_tables_for_audit
from tillwright.sources.tables import Tables, load_tables_concurrently

AUDIT_EXPORT = "audit_raw"


def run_audit(
    spark: SparkSession, raw_dir: str, output_dir: str, files: FileNames | None = None
) -> DataFrame:
    """Audit each raw export for missing values and duplicate rows; export and return the report.

    All columns in a file are checked. Values that do not match their declared type are not missing.
    """
    report = audit.audit_tables(
        load_tables_concurrently(
            spark, load_raw_tables_for_audit(spark, raw_dir, files)
        )
    )
    return export_and_read(report.orderBy("table"), output_dir, AUDIT_EXPORT)


def clean_tables(
    spark: SparkSession, raw_dir: str, files: FileNames | None = None
) -> Tables:
    """Return the five cleaned tables and the date dimension, keyed by name. Nothing is written."""
    raw = load_tables_concurrently(
        spark, load_raw_tables(spark, raw_dir, files), star.STAR_SOURCES
    )
    return {
        "orders": cleaning.clean_orders(raw["raw_orders"]),
        "customers": cleaning.clean_customers(raw["raw_customers"]),
        "products": cleaning.clean_products(
            raw["raw_products"], raw["raw_translations"]
        ),
        "order_items": cleaning.clean_order_items(raw["raw_order_items"]),
        "sellers": cleaning.clean_sellers(raw["raw_sellers"]),
        "dim_date": star.dim_date(star.fact_orders(raw["raw_orders"])),
    }


def table_shapes(tables: Tables) -> DataFrame:
    """Fully evaluate each table as a dry run and return its row and column counts."""

    def compute_shape(table: DataFrame) -> DataFrame:
        # Always true, but prevents the column pruning that Spark applies to a plain count.
        is_evaluated = F.xxhash64(*table.columns) >= -(2**63)
        return table.agg(
            F.count_if(is_evaluated).alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
        )

    return union_labelled(
        {name: compute_shape(table) for name, table in tables.items()}, "table_name"
    )
