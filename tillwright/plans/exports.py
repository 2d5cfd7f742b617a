"""CSV exports of reports and dashboard extracts from the stored star schema."""

import json
from collections.abc import Mapping
from enum import Enum
from importlib import resources
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import sum_or_zero
from tillwright.functions.concurrency import run_concurrently
from tillwright.functions.frames import union_labelled
from tillwright.operators import categories, dashboard
from tillwright.plans.load import read_star, select_star_tables
from tillwright.sources.csv_files import export_and_read, sanitize_export_name
from tillwright.sources.files import Location
from tillwright.sources.raw import read_reviews
from tillwright.sources.sql_files import run_sql_file
from tillwright.sources.tables import Tables, register_tables
from tillwright.sources.warehouse import Warehouse

MANIFEST = "reports.json"
REVIEWS = "reviews"


class BundledReports(Enum):
    """SQL report directories bundled with the library."""

    STANDARD = "sql"
    REVIEWS = "sql/reviews"


# A path, a bundled directory, or None for the standard reports.
SqlFolder = str | BundledReports | None

# Maps each dashboard extract to its builder and the control column summed to check completeness.
EXTRACTS = {
    "orders_master": (dashboard.orders_master, "revenue"),
    "category_summary": (categories.category_summary, "total_revenue"),
    "customer_summary": (dashboard.customer_summary, "total_spent"),
}


def _export_all(spark: SparkSession, results: Tables, output_dir: str) -> Tables:
    return run_concurrently(
        spark, results, lambda name: export_and_read(results[name], output_dir, name)
    )


def _summarize_exports(
    exports: Tables, control_columns: Mapping[str, str | None], label: str
) -> DataFrame:
    """Return the row count, column count and control total of each export."""

    def compute_stats(df: DataFrame, control_column: str | None) -> DataFrame:
        control_total = (
            sum_or_zero(F.col(control_column).cast("decimal(28,2)"))
            if control_column
            else F.lit(None)
        )
        return df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            control_total.alias("control_total"),
        )

    return union_labelled(
        {name: compute_stats(exports[name], control_columns[name]) for name in exports},
        label,
    )


def _read_report_file(spark: SparkSession, sql_dir: SqlFolder, file: str) -> str:
    report_dir = sql_dir or BundledReports.STANDARD
    if isinstance(report_dir, BundledReports):
        return (resources.files(__package__) / report_dir.value / file).read_text(
            encoding="utf-8"
        )
    return (Location(spark, report_dir) / file).read_text()


def read_manifest(
    spark: SparkSession, sql_dir: SqlFolder = None
) -> dict[str, dict[str, str]]:
    """Read the manifest that maps report names to a ``file`` and optional ``control_column``."""
    return json.loads(_read_report_file(spark, sql_dir, MANIFEST))


def export_reports(
    spark: SparkSession, warehouse_dir: str, output_dir: str, sql_dir: SqlFolder = None
) -> Tables:
    """Run the SQL reports listed in ``reports.json``, export the results and read them back.

    Reports can query the stored star schema and, if :func:`store_reviews` has run, ``reviews``.
    ``sql_dir`` defaults to the four standard reports. All queries are parsed before any export is
    overwritten.
    """
    warehouse_tables = Warehouse(spark, warehouse_dir).tables()
    register_tables(select_star_tables(warehouse_tables))
    if REVIEWS in warehouse_tables:
        register_tables({REVIEWS: warehouse_tables[REVIEWS]})
    results = {
        name: spark.sql(_read_report_file(spark, sql_dir, entry["file"]))
        for name, entry in read_manifest(spark, sql_dir).items()
    }
    return _export_all(spark, results, output_dir)


def run_reports(
    spark: SparkSession, warehouse_dir: str, output_dir: str, sql_dir: SqlFolder = None
) -> DataFrame:
    """Run :func:`export_reports` and return row counts, column counts and control totals."""
    manifest = read_manifest(spark, sql_dir)
    control_columns = {
        name: entry.get("control_column") for name, entry in manifest.items()
    }
    return _summarize_exports(
        export_reports(spark, warehouse_dir, output_dir, sql_dir),
        control_columns,
        "report",
    )


def store_reviews(spark: SparkSession, reviews_path: str, warehouse_dir: str) -> None:
    """Overwrite the warehouse ``reviews`` table from an export, leaving star tables unchanged."""
    with Warehouse(spark, warehouse_dir).update() as update:
        update.replace(REVIEWS, read_reviews(spark, reviews_path))


def run_extracts(spark: SparkSession, warehouse_dir: str, output_dir: str) -> DataFrame:
    """Export the dashboard extracts and return row counts, column counts and control totals."""
    star = read_star(Warehouse(spark, warehouse_dir))
    results = {
        name: build_extract(star) for name, (build_extract, _) in EXTRACTS.items()
    }
    control_columns = {
        name: control_column for name, (_, control_column) in EXTRACTS.items()
    }
    return _summarize_exports(
        _export_all(spark, results, output_dir), control_columns, "extract"
    )


def export_sql_file(
    spark: SparkSession, tables: Tables, sql_file: str, output_dir: str
) -> DataFrame:
    """Run a Spark SQL file against ``tables``, export the result and read it back.

    The export is named after the file. Duplicate column names are numbered, and arrays, maps and
    structs are serialized as JSON.
    """
    register_tables(tables)
    export_name = sanitize_export_name(PurePosixPath(sql_file).stem)
    return export_and_read(run_sql_file(spark, sql_file), output_dir, export_name)
