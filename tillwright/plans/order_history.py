"""Maintain an SCD Type 2 history of order statuses for point-in-time lookups."""

from pyspark.sql import DataFrame

from tillwright.operators.history import VERSION_COLUMNS, status_periods
from tillwright.sources.scratch import materialized
from tillwright.sources.warehouse import Warehouse

ORDER_HISTORY = "order_history"

# A late-arriving update can split a validity period, so the underlying versions are stored too.
ORDER_VERSIONS = "order_versions"


def start_history(warehouse: Warehouse, raw_orders: DataFrame) -> None:
    """Overwrite the history with one open-ended validity period per raw order."""
    null_update_columns = "bigint(NULL)", "CAST(NULL AS TIMESTAMP_NTZ)"
    initial_versions = raw_orders.selectExpr(
        "order_id", "order_status", *null_update_columns
    )
    with warehouse.update() as update:
        versions = update.replace(
            ORDER_VERSIONS, initial_versions.toDF(*VERSION_COLUMNS)
        )
        periods = versions.selectExpr(
            "order_id",
            "1 AS period_number",
            "order_status",
            "update_id",
            "updated_at AS valid_from",
            "updated_at AS valid_to",
            "true AS is_current",
        )
        update.replace(ORDER_HISTORY, periods)


def merge_into_history(warehouse: Warehouse, updates: DataFrame) -> None:
    """Recompute the validity periods of the orders affected by a change feed batch.

    Updates are ordered by event time, not arrival, and already stored updates are ignored. A new
    version never reduces an order's period count, so the upsert overwrites all its old rows.
    """
    with warehouse.update() as update:
        stored = warehouse.read(ORDER_VERSIONS, matching=updates.select("order_id"))
        incoming = updates.select(*VERSION_COLUMNS).distinct()
        with materialized(
            incoming.join(stored, "update_id", "left_anti"), "new-versions"
        ) as new_versions:
            if new_versions.isEmpty():
                return
            existing_versions = warehouse.read(
                ORDER_VERSIONS, matching=new_versions.select("order_id")
            )
            periods = status_periods(existing_versions.unionByName(new_versions))
            update.upsert(ORDER_HISTORY, periods, ["order_id", "period_number"])
            update.append(ORDER_VERSIONS, new_versions.select(*VERSION_COLUMNS))
