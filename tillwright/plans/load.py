"""Load the star schema into the warehouse using one of three key violation policies.

Every load writes its tables before validating them, so raw files are parsed once and the checks
read only key columns. All six tables are then committed atomically.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.concurrency import run_concurrently
from tillwright.functions.frames import create_literal_df
from tillwright.functions.times import month_start
from tillwright.operators import keys
from tillwright.operators.audit import table_row_counts
from tillwright.operators.star import FOREIGN_KEYS, STAR_COLUMNS, build_star, dim_date
from tillwright.sources.raw import FileNames, load_raw_tables
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import LazyTables, Tables, override_tables
from tillwright.sources.warehouse import Update, Warehouse

# Partition column of the stored order fact, so filters on month benefit from partition pruning.
ORDER_MONTH = "purchase_month"

# Maps each fact table to the quarantine table for its orphan rows.
QUARANTINES = {fact: f"quarantined_{fact}" for fact in FOREIGN_KEYS}

# Reports stored in the warehouse and updated incrementally as the star schema changes.
MONTHLY_REPORT = "monthly_revenue"
CUSTOMER_EXTRACT = "customer_summary"

# Snapshot of each month's revenue, taken when the monthly report was stored.
STARTING_REVENUE = "monthly_revenue_as_stored"

_ENTITY_DIMENSIONS = ("dim_customers", "dim_products", "dim_sellers")


class KeyViolationError(ValueError):
    """Raised when a load is rejected for key violations. ``checks`` holds the key check results."""

    def __init__(self, checks: DataFrame):
        violations = "; ".join(describe_violations(checks))
        super().__init__(f"The load breaks keys and was refused. {violations}")
        self.checks = checks


def describe_violations(checks: DataFrame) -> list[str]:
    """Return one message per table that fails a key check, listing the violated keys."""
    return [
        f"{row.table_name}: {row.violating_rows} rows break {row.broken_keys}"
        for row in checks.filter("violating_rows > 0").collect()
    ]


def read_star(warehouse: Warehouse) -> Tables:
    """Read all six star schema tables from the same warehouse version."""
    return select_star_tables(warehouse.tables())


def select_star_tables(stored: Tables) -> Tables:
    """Select the star schema tables from a warehouse's tables, dropping storage-only columns."""

    def open_table(name: str) -> DataFrame:
        if name not in stored:
            raise KeyError(f"The warehouse has no table {name}: load the star first")
        return stored[name].select(*STAR_COLUMNS[name])

    return LazyTables(STAR_COLUMNS, open_table)


def with_order_month(orders: DataFrame) -> DataFrame:
    """Add the ``ORDER_MONTH`` partition column to order fact rows."""
    return orders.withColumn(ORDER_MONTH, month_start("purchase_date"))


def stage_tables(
    update: Update, star: Tables, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Stage the named star schema tables concurrently and drop tables derived from the old ones."""

    def stage_table(name: str) -> DataFrame:
        if name == "fact_orders":
            return update.replace(
                name, with_order_month(star[name]), partition_by=[ORDER_MONTH]
            )
        return update.replace(name, star[name])

    update.forget(
        *QUARANTINES.values(), MONTHLY_REPORT, STARTING_REVENUE, CUSTOMER_EXTRACT
    )
    return run_concurrently(update.spark, names, stage_table)


def _stage_full_star(update: Update, star: Tables) -> Tables:
    staged = stage_tables(update, star, (*FOREIGN_KEYS, *_ENTITY_DIMENSIONS))
    return {
        **staged,
        "dim_date": update.replace("dim_date", dim_date(staged["fact_orders"])),
    }


def _require_valid_keys(spark: SparkSession, staged: Tables) -> DataFrame:
    lazy_checks = keys.check_keys(staged)
    rows = lazy_checks.collect()
    checks = create_literal_df(spark, rows, lazy_checks.schema.toDDL())
    if any(row.violating_rows for row in rows):
        raise KeyViolationError(checks)
    return checks


def write_star(star: Tables, warehouse: Warehouse) -> None:
    """Overwrite the star schema without validation, rebuilding ``dim_date`` from the written orders."""
    with warehouse.update() as update:
        _stage_full_star(update, star)


def load_and_report(star: Tables, warehouse: Warehouse) -> DataFrame:
    """Load all rows and report each table's row count and key violations."""
    write_star(star, warehouse)
    return keys.check_keys(read_star(warehouse))


def load_strictly(star: Tables, warehouse: Warehouse) -> DataFrame:
    """Load the star schema, or raise ``KeyViolationError`` without committing if a key check fails."""
    with warehouse.update() as update:
        return _require_valid_keys(warehouse.spark, _stage_full_star(update, star))


def _split_valid_and_orphan_rows(
    fact_df: DataFrame, parents: Tables
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized fact table into valid rows and orphan rows with a ``reason`` column."""
    orphan_keys = materialize(keys.find_orphan_keys(fact_df, parents), "unknown-ids")
    checked = keys.with_orphan_reasons(fact_df, parents, orphan_keys)
    orphans = checked.filter("size(reasons) > 0").withColumn(
        "reason", F.array_join("reasons", ", ")
    )
    return checked.filter("size(reasons) = 0").drop("reasons"), orphans.drop("reasons")


def load_with_quarantine(star: Tables, warehouse: Warehouse) -> DataFrame:
    """Load the star schema, moving orphan rows to quarantine with all their columns and a ``reason``.

    Quarantining an order cascades to its line items, but the date dimension still covers its date.
    Null or duplicate primary keys cannot be fixed automatically, so they fail the load. Returns
    the loaded and quarantined row counts of each table.
    """
    spark = warehouse.spark
    facts = run_concurrently(
        spark, FOREIGN_KEYS, lambda fact: materialize(star[fact], fact)
    )
    dimensions = override_tables(star, dim_date=dim_date(facts["fact_orders"]))
    with warehouse.update() as update:
        staged, orphans = (
            stage_tables(update, dimensions, (*_ENTITY_DIMENSIONS, "dim_date")),
            {},
        )
        for fact, quarantine in QUARANTINES.items():
            parents = keys.get_parent_tables(fact, staged)
            valid_rows, orphans[quarantine] = _split_valid_and_orphan_rows(
                facts[fact], parents
            )
            staged |= stage_tables(update, {fact: valid_rows}, [fact])
        run_concurrently(
            spark, orphans, lambda name: update.replace(name, orphans[name])
        )
        _require_valid_keys(spark, staged)

    stored = warehouse.tables()
    loaded_counts = table_row_counts(select_star_tables(stored)).toDF(
        "table_name", "loaded_rows"
    )
    quarantine_tables = {fact: stored[name] for fact, name in QUARANTINES.items()}
    quarantined_counts = table_row_counts(quarantine_tables).toDF(
        "table_name", "quarantined_rows"
    )
    return loaded_counts.join(quarantined_counts, "table_name", "left").fillna(0)


LOAD_POLICIES = {
    "report": load_and_report,
    "refuse": load_strictly,
    "quarantine": load_with_quarantine,
}


def run_load(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    broken_keys: str = "report",
    files: FileNames | None = None,
) -> DataFrame:
    """Clean the raw exports and overwrite the star schema using one of the ``LOAD_POLICIES``."""
    star = build_star(load_raw_tables(spark, raw_dir, files))
    return LOAD_POLICIES[broken_keys](star, Warehouse(spark, warehouse_dir))
