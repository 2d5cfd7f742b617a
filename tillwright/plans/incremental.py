"""Incremental updates of warehouse tables from a batch of changes, avoiding a full rebuild.

Each job writes only the changed rows, commits all its tables atomically, and is idempotent:
replaying the same batch is a no-op.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.frames import Aggregators, roll_up
from tillwright.functions.times import month_start
from tillwright.operators import dashboard, retention, revenue, sales, star
from tillwright.plans.load import (
    CUSTOMER_EXTRACT,
    MONTHLY_REPORT,
    ORDER_MONTH,
    STARTING_REVENUE,
    read_star,
    with_order_month,
)
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import Tables, override_tables
from tillwright.sources.warehouse import Batch, Warehouse

# Updates to an order are sequenced by these columns, regardless of arrival order.
UPDATE_ORDER = ("updated_at", "update_id")


def _with_tracking_columns(orders: DataFrame) -> DataFrame:
    """Ensure the order fact has the change-tracking columns, which are absent until its first merge."""
    if "change" in orders.columns:
        return orders.fillna("unchanged", "change")
    return orders.selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
        "CAST(NULL AS BIGINT) AS update_id",
        "'unchanged' AS change",
    )


def read_tracked_orders(warehouse: Warehouse) -> DataFrame:
    """Read the order fact with each order's latest update and its ``change`` since the full load."""
    return _with_tracking_columns(warehouse.read("fact_orders")).drop(ORDER_MONTH)


def _compute_order_changes(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Build new fact rows for orders whose latest update is newer than the stored version.

    ``counted_on`` is the date the old row's revenue was attributed to, or null if it was not counted.
    """
    row_number = F.row_number().over(
        Window.partitionBy("order_id").orderBy(*map(F.desc, UPDATE_ORDER))
    )
    latest = star.fact_orders(
        updates.withColumn("age", row_number).filter("age = 1"), *UPDATE_ORDER
    )
    stored = _with_tracking_columns(
        warehouse.read("fact_orders", matching=updates.select("order_id"))
    )
    previous = stored.select(
        "order_id",
        F.struct(*UPDATE_ORDER).alias("stored_update"),
        F.col("change").alias("stored_change"),
        F.when(F.col("is_delivered"), F.col("purchase_date")).alias("counted_on"),
    )
    is_first_update = F.isnull("stored_update.update_id")
    change_type = F.when(F.col("stored_change") != "inserted", "updated").otherwise(
        "inserted"
    )
    return (
        latest.join(previous, "order_id", "left")
        .filter(is_first_update | (F.struct(*UPDATE_ORDER) > F.col("stored_update")))
        .select(*latest.columns, change_type.alias("change"), "counted_on")
    )


def _recompute_affected_months(stored: Tables, changes: DataFrame) -> DataFrame:
    """Recompute the monthly report for months in which a changed order was or is now counted."""
    dates = F.array("counted_on", F.when(F.col("is_delivered"), F.col("purchase_date")))
    affected_months = (
        changes.select(F.explode(dates).alias("date"))
        .select(month_start("date"))
        .dropna()
    )
    months = [month for (month,) in affected_months.distinct().collect()]

    report = stored[MONTHLY_REPORT]
    if not months:
        return report
    orders = stored["fact_orders"].filter(F.col(ORDER_MONTH).isin(months))
    baseline = stored.get(STARTING_REVENUE, report)
    recomputed = revenue.monthly_revenue(
        sales.filter_star_by_orders(stored, orders)
    ).join(
        baseline.select("year", "month", "previous_revenue"), ["year", "month"], "left"
    )
    return report.filter(
        ~F.make_date("year", "month", F.lit(1)).isin(months)
    ).unionByName(recomputed)


def merge_order_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert a batch of the order change feed into the stored order fact.

    Each order takes all its values from its latest update, so duplicates, late-arriving older
    updates and batch boundaries do not affect the result. The date dimension and monthly report,
    if present, are updated in the same commit; the customer extract is not.
    """
    with warehouse.update() as update:
        changes = materialize(
            _compute_order_changes(warehouse, updates), "order-changes"
        )
        if changes.isEmpty():
            return
        stored = warehouse.tables()
        new_rows = with_order_month(changes.drop("counted_on"))
        orders = update.upsert("fact_orders", new_rows, ["order_id"])
        if "dim_date" in stored:
            known_dates = changes.select("purchase_date").union(
                stored["dim_date"].select("date")
            )
            update.replace("dim_date", star.dim_date(known_dates))
        if MONTHLY_REPORT in stored:
            restated = _recompute_affected_months(
                override_tables(stored, fact_orders=orders), changes
            )
            update.replace(MONTHLY_REPORT, restated)


def store_monthly_revenue(warehouse: Warehouse) -> None:
    """Build and store the monthly revenue report that :func:`merge_order_updates` maintains.

    ``previous_revenue`` snapshots each month's current revenue until the report is stored again.
    """
    report = revenue.monthly_revenue(read_star(warehouse))
    with warehouse.update() as update:
        report = report.selectExpr("*", "total_revenue AS previous_revenue")
        written = update.replace(MONTHLY_REPORT, report)
        update.replace(
            STARTING_REVENUE, written.select("year", "month", "previous_revenue")
        )


def merge_with_stored_aggregates(
    warehouse: Warehouse,
    table: str,
    new_aggregates: DataFrame,
    keys: Sequence[str],
    combiners: Aggregators,
) -> DataFrame:
    """Combine partial aggregates with the stored rows for the same keys, if the table exists.

    ``was_stored`` flags the keys that already had a stored row.
    """
    columns = [*keys, *combiners]
    partials = new_aggregates.select(*columns, F.lit(False).alias("was_stored"))
    if table in warehouse.tables():
        stored = warehouse.read(table, matching=new_aggregates.select(*keys))
        partials = partials.unionByName(
            stored.select(*columns, F.lit(True).alias("was_stored"))
        )
    return roll_up(partials, keys, {**combiners, "was_stored": F.max})


def store_customer_summary(warehouse: Warehouse, historical_sales: Tables) -> None:
    """Build and store the customer extract that :func:`merge_customer_summary` maintains."""
    with warehouse.update() as update:
        summary = dashboard.customer_summary(historical_sales)
        update.replace(
            CUSTOMER_EXTRACT,
            summary.selectExpr("*", "true AS was_stored", "'' AS batch"),
        )


def merge_customer_summary(
    warehouse: Warehouse, new_sales: Tables, batch_name: str
) -> None:
    """Merge a star schema of new, not yet counted orders into the stored customer extract.

    Historical orders are not read. A batch whose name has already been merged is skipped.
    """
    batch = Batch(f"{CUSTOMER_EXTRACT}/{batch_name}")
    key = dashboard.CUSTOMER_KEY
    aggregations = dashboard.CUSTOMER_AGGREGATIONS
    with warehouse.update(batch) as update:
        if warehouse.holds(batch):
            return
        batch_summary = materialize(
            dashboard.customer_summary(new_sales), "customer-additions"
        )
        merged = merge_with_stored_aggregates(
            warehouse, CUSTOMER_EXTRACT, batch_summary, key, aggregations
        )
        upserts = merged.select(
            "*", retention.customer_type(), F.lit(batch_name).alias("batch")
        )
        update.upsert(CUSTOMER_EXTRACT, upserts, key)


def read_tracked_customers(warehouse: Warehouse, batch_name: str) -> DataFrame:
    """Read the customer extract with each row's ``change`` in the latest batch, ``batch_name``."""
    change_type = (
        F.when(F.col("batch") != batch_name, "unchanged")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        warehouse.read(CUSTOMER_EXTRACT)
        .withColumn("change", change_type)
        .drop("was_stored", "batch")
    )
