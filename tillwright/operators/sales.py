"""Star schema views shared by the reports.

Revenue is the sum of line item prices for delivered orders, excluding freight. An *account* is a
``customer_id``, and a *customer* is the ``unique_customer_id`` (``PERSON_KEY``) it belongs to. All
null ``unique_customer_id`` values are treated as one customer.

Line items may be skewed by order, and orders by account or customer. Line items are therefore
pre-aggregated before joining to orders, and orders before joining to accounts. An aggregation by
order or account shares its shuffle with the subsequent join. Grouping by additional keys, such as
category, requires an extra shuffle.

Row-level joins to dimensions use no join hints, because every dimension except ``dim_date`` grows
with the business. Spark broadcasts a dimension below the session's broadcast threshold. Above it,
both sides are shuffled and adaptive query execution splits partitions skewed by a hot product,
seller or account key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.frames import Aggregators, roll_up
from tillwright.functions.joins import prefilter_by_bitmap
from tillwright.functions.times import days_between
from tillwright.sources.tables import LazyTables, Tables, override_tables

PERSON_KEY = "unique_customer_id"


def delivered_orders(star: Tables, dated: bool = False) -> DataFrame:
    """Return delivered orders, excluding those with a null purchase date if ``dated`` is set."""
    orders = star["fact_orders"].filter("is_delivered")
    return orders.filter(F.col("purchase_date").isNotNull()) if dated else orders


def latest_purchase_date(star: Tables) -> Column:
    """Return the latest purchase date across all order statuses, used as the reference date."""
    return star["fact_orders"].agg(F.max("purchase_date")).scalar()


def days_before_latest(df: DataFrame, days: int) -> date | None:
    """Return the latest ``purchase_date`` minus ``days``, or None if there is no purchase date."""
    (cutoff,) = df.agg(F.date_sub(F.max("purchase_date"), days)).first()
    return cutoff


def line_totals(line_items: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate line item sums and counts by order and any additional ``group_columns``."""
    return line_items.groupBy("order_id", *group_columns).agg(
        F.sum("price").alias("revenue"),
        F.sum("freight").alias("freight"),
        F.count("*").alias("line_count"),
        F.count("freight").alias("freight_count"),
        F.count("quantity").alias("item_count"),
    )


def delivered_orders_with_lines(star: Tables, dated: bool = False) -> DataFrame:
    """Return delivered orders that have line items, joined to their :func:`line_totals`."""
    return delivered_orders(star, dated).join(
        line_totals(star["fact_order_items"]), "order_id"
    )


def dated_orders_with_totals(star: Tables) -> DataFrame:
    """Return all dated, delivered orders with their :func:`line_totals` (null if no line items)."""
    totals = line_totals(star["fact_order_items"])
    return delivered_orders(star, dated=True).join(totals, "order_id", "left")


def with_customer(orders: DataFrame, star: Tables) -> DataFrame:
    """Add each order's unique customer ID and address, dropping orders with no matching account."""
    accounts = star["dim_customers"].withColumnsRenamed(
        {"city": "customer_city", "state": "customer_state"}
    )
    return orders.join(accounts, "customer_id")


def with_category(line_items: DataFrame, star: Tables) -> DataFrame:
    """Add ``category`` to each line item, dropping those with no matching product."""
    categories = star["dim_products"].selectExpr(
        "product_id", "category_english AS category"
    )
    return line_items.join(categories, "product_id")


def with_seller_state(line_items: DataFrame, star: Tables) -> DataFrame:
    """Add ``seller_state`` to each line item, dropping those with no matching seller."""
    seller_states = star["dim_sellers"].selectExpr("seller_id", "state AS seller_state")
    return line_items.join(seller_states, "seller_id")


def roll_up_by_customer(
    orders: DataFrame,
    star: Tables,
    aggregations: Aggregators,
    keys: Sequence[str] = (PERSON_KEY,),
) -> DataFrame:
    """Aggregate order columns by account, then by ``keys`` from the customer dimension."""
    account_totals = roll_up(orders, ["customer_id"], aggregations)
    return roll_up(
        account_totals.join(star["dim_customers"], "customer_id"), keys, aggregations
    )


def filter_star_by_orders(star: Tables, orders: DataFrame) -> Tables:
    """Restrict the star schema to a batch of order facts and their line items and accounts.

    Unrelated line items and accounts are filtered at scan time, which avoids shuffling the full
    stored tables even if the batch is too large to broadcast. The prefilter allows false
    positives, so callers must still join the results to the orders.
    """
    join_keys = {"fact_order_items": "order_id", "dim_customers": "customer_id"}

    def load_table(name: str) -> DataFrame:
        table = star[name]
        return (
            prefilter_by_bitmap(table, orders, join_keys[name])
            if name in join_keys
            else table
        )

    return override_tables(LazyTables(star, load_table), fact_orders=orders)


def delivery_days() -> Column:
    """Return the number of calendar days from purchase to delivery."""
    return days_between("purchase_date", "order_delivered_customer_date")


def days_early() -> Column:
    """Return the number of calendar days from actual to estimated delivery; negative if late."""
    return days_between(
        "order_delivered_customer_date", "order_estimated_delivery_date"
    )
