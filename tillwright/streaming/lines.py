"""Streaming jobs for order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwright.functions.arithmetic import sum_or_zero
from tillwright.functions.frames import cached
from tillwright.functions.joins import semi_join
from tillwright.operators import cleaning, keys, sales
from tillwright.operators.revenue import year_and_month
from tillwright.operators.star import fact_order_items
from tillwright.plans.incremental import merge_with_stored_aggregates
from tillwright.plans.load import read_star
from tillwright.sources.scratch import materialized
from tillwright.sources.tables import Tables
from tillwright.sources.warehouse import Update, Warehouse
from tillwright.streaming.runner import start_stream

ORDER_ITEMS_FACT_TABLE = "fact_order_items"
REJECTED_ORDER_ITEMS_TABLE = "rejected_order_items"
RUNNING_REVENUE_TABLE = "running_monthly_revenue"
COUNTED_ORDERS_TABLE = "running_monthly_revenue_orders"

_MONTH_KEYS = ["year", "month"]


def ingest_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    star: Tables | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid raw lines to the fact table and invalid ones to ``rejected_order_items``.

    Rejected lines keep all their columns and get the first ``reason`` that applies: ``bad_price``,
    ``unknown_order``, ``unknown_product`` or ``unknown_seller``. Null IDs pass validation.
    """
    reason = F.when(cleaning.has_positive_price(), F.get("reasons", 0)).otherwise(
        "bad_price"
    )

    def write_batch(batch_df: DataFrame, update: Update) -> None:
        parents = keys.get_parent_tables(
            ORDER_ITEMS_FACT_TABLE, star or read_star(warehouse)
        )
        # Prefilter the parent tables to avoid shuffling them for a small batch.
        referenced = {
            column: semi_join(parents[column], batch_df, [column]) for column in parents
        }
        with materialized(
            keys.find_orphan_keys(batch_df, referenced), "unknown-ids"
        ) as orphans_df:
            flagged_df = keys.with_orphan_reasons(batch_df, parents, orphans_df)
            checked_df = flagged_df.withColumn("reason", reason).drop("reasons")
            update.append(
                ORDER_ITEMS_FACT_TABLE,
                fact_order_items(checked_df.filter("reason IS NULL")),
            )
            update.append(
                REJECTED_ORDER_ITEMS_TABLE, checked_df.filter("reason IS NOT NULL")
            )

    return start_stream(lines, warehouse, ORDER_ITEMS_FACT_TABLE, write_batch, interval)


def summarize_ingest_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total price for loaded lines and for each rejection reason."""
    tables = warehouse.tables()
    loaded_df = tables[ORDER_ITEMS_FACT_TABLE].selectExpr(
        "'loaded' AS outcome", "price"
    )
    return (
        loaded_df.union(tables[REJECTED_ORDER_ITEMS_TABLE].select("reason", "price"))
        .groupBy("outcome")
        .agg(F.count("*").alias("row_count"), sum_or_zero("price").alias("total_price"))
    )


def find_already_counted_orders(
    warehouse: Warehouse, orders_df: DataFrame
) -> DataFrame:
    """Return the order IDs in ``orders_df`` that earlier batches counted in the same ``period``.

    ``period`` has low cardinality, so its values are collected and pushed down as a filter. Parquet
    statistics then let the scan skip other months, so a batch does not read the whole history.
    """
    keys_df = orders_df.select("period", "order_id")
    if COUNTED_ORDERS_TABLE not in warehouse.tables():
        return keys_df.drop("period").limit(0)
    periods = orders_df.agg(F.collect_set("period")).first()[0]
    counted_df = warehouse.read(COUNTED_ORDERS_TABLE, matching=keys_df)
    return counted_df.filter(F.col("period").isin(periods)).drop("period")


def track_monthly_revenue(
    lines: DataFrame,
    warehouse: Warehouse,
    star: Tables | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain monthly order, line, revenue and freight totals in ``running_monthly_revenue``.

    An order's lines may arrive in different batches. To avoid double counting, the IDs of counted
    orders are stored by month in a second table that is updated in the same commit.
    """
    aggregations = {
        "total_orders": F.count_if(F.isnull("counted")),
        "line_count": F.sum("line_count"),
        "total_revenue": F.sum("revenue"),
        "total_freight": F.sum("freight"),
    }

    def write_batch(batch_df: DataFrame, update: Update) -> None:
        delivered_df = sales.delivered_orders(star or read_star(warehouse), dated=True)
        order_totals_df = (
            sales.line_totals(fact_order_items(batch_df))
            .join(delivered_df.select("order_id", *year_and_month()), "order_id")
            .withColumn("period", F.col("year") * 100 + F.col("month"))
        )
        with cached(order_totals_df):
            counted_df = find_already_counted_orders(
                warehouse, order_totals_df
            ).withColumn("counted", F.lit(True))
            orders_df = order_totals_df.join(counted_df, "order_id", "left")
            batch_totals_df = orders_df.groupBy(*_MONTH_KEYS).agg(
                *(expr.alias(name) for name, expr in aggregations.items())
            )
            merged_df = merge_with_stored_aggregates(
                warehouse,
                RUNNING_REVENUE_TABLE,
                batch_totals_df,
                _MONTH_KEYS,
                dict.fromkeys(aggregations, F.sum),
            )
            new_orders_df = orders_df.filter("counted IS NULL").select(
                "period", "order_id"
            )
            update.append(
                COUNTED_ORDERS_TABLE, new_orders_df.sortWithinPartitions("period")
            )
            update.upsert(
                RUNNING_REVENUE_TABLE, merged_df.drop("was_stored"), _MONTH_KEYS
            )

    return start_stream(lines, warehouse, RUNNING_REVENUE_TABLE, write_batch, interval)
