"""Denormalised dashboard extracts and the aggregate tables for each dashboard page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import percent, rounded_ratio, sum_or_zero
from tillwright.functions.ranking import compute_exact_medians
from tillwright.functions.times import calendar_fields, month_start
from tillwright.operators import retention, sales
from tillwright.operators.sales import PERSON_KEY
from tillwright.sources.tables import Tables

CUSTOMER_KEY = (PERSON_KEY, "city", "state")

# Metrics of the customer extract, mapped to the functions that merge their partial aggregates.
CUSTOMER_AGGREGATIONS = {
    "total_orders": F.sum,
    "total_spent": F.sum,
    **retention.ORDER_HISTORY_AGGREGATIONS,
}


def master_orders(star: Tables) -> DataFrame:
    """Return the dashboard's orders: delivered, dated, with order lines and a known account."""
    return sales.with_customer(
        sales.delivered_orders_with_lines(star, dated=True), star
    )


def orders_master(star: Tables) -> DataFrame:
    """Build the dashboard's main table: each order with its customer, calendar fields and totals.

    The date dimension covers all purchases, so its fields are derived from the date without a join.
    """
    return master_orders(star).select(
        "order_id",
        "purchase_date",
        "order_status",
        "is_delivered",
        PERSON_KEY,
        "customer_city",
        "customer_state",
        *calendar_fields("purchase_date"),
        "revenue",
        "freight",
        "item_count",
    )


def customer_summary(star: Tables) -> DataFrame:
    """Summarise orders, spend, first and last purchase and buyer type by customer and location.

    A customer who ordered to two locations has two rows. Orders without lines are excluded.
    """
    orders = retention.with_order_history_columns(
        sales.delivered_orders_with_lines(star)
    )
    order_spend = orders.withColumnRenamed("revenue", "total_spent")
    customers = sales.roll_up_by_customer(
        order_spend, star, CUSTOMER_AGGREGATIONS, CUSTOMER_KEY
    )
    return customers.select("*", retention.customer_type())


def executive_kpis(master: DataFrame) -> DataFrame:
    """Compute headline KPIs from :func:`orders_master`. Customers with one order count as churned."""
    customer_totals = master.groupBy(PERSON_KEY).agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    return customer_totals.agg(
        sum_or_zero("revenue").alias("total_revenue"),
        sum_or_zero("orders").alias("total_orders"),
        F.count("*").alias("unique_customers"),
        percent(F.count_if(F.col("orders") == 1), F.count("*")).alias("churn_rate_pct"),
        rounded_ratio(F.sum("revenue"), F.sum("orders")).alias("avg_order_value"),
    )


def revenue_by_state(master: DataFrame) -> DataFrame:
    """Aggregate order count and revenue from :func:`orders_master` by customer state."""
    return master.groupBy("customer_state").agg(
        F.count("*").alias("total_orders"), F.sum("revenue").alias("total_revenue")
    )


def zip_median_coordinates(geolocation: DataFrame) -> DataFrame:
    """Return the count and median of each zip code's distinct points. Medians are robust to outliers."""
    points = (
        geolocation.select(
            F.col("geolocation_zip_code_prefix").alias("zip_code"),
            F.col("geolocation_lat").alias("lat"),
            F.col("geolocation_lng").alias("lng"),
        )
        .filter(F.isnotnull("zip_code"))
        .dropna(subset=["lat", "lng"])
        .distinct()
    )
    counts = points.groupBy("zip_code").agg(F.count("*").alias("point_count"))
    return counts.join(
        compute_exact_medians(points, "zip_code", ["lat", "lng"]), "zip_code"
    )


def revenue_by_zip(star: Tables, geolocation: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by customer zip code, and add median coordinates."""
    orders = sales.delivered_orders_with_lines(star, dated=True).withColumns(
        {"total_orders": F.lit(1), "total_revenue": F.col("revenue")}
    )
    totals = sales.roll_up_by_customer(
        orders, star, {"total_orders": F.sum, "total_revenue": F.sum}, keys=["zip_code"]
    )
    return totals.join(zip_median_coordinates(geolocation), "zip_code", "left").fillna(
        0, "point_count"
    )


def dashboard_cube(star: Tables) -> DataFrame:
    """Build a cube of revenue, orders and unique customers over month, state and category.

    Distinct counts are not additive, so each subtotal has its own row. ``level`` is a bitmask of
    the rolled-up dimensions: 4 for month, 2 for state and 1 for category.
    """
    dimensions = ["month_start", "customer_state", "category"]
    category_totals = sales.line_totals(
        sales.with_category(star["fact_order_items"], star), "category"
    )
    orders = sales.with_customer(sales.delivered_orders(star, dated=True), star)
    # An order has one month and one state. Flagging one category per order makes order counts
    # additive at every level, so only customers need a distinct count.
    is_first_category = F.col("category") == F.min("category").over(
        Window.partitionBy("order_id")
    )
    order_categories = category_totals.join(orders, "order_id").withColumns(
        {"month_start": month_start("purchase_date"), "is_marked": is_first_category}
    )
    order_count = F.when(F.grouping("category") == 0, F.count("*")).otherwise(
        F.count_if("is_marked")
    )
    cube = order_categories.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("revenue").alias("total_revenue"),
        order_count.alias("total_orders"),
        (F.count_distinct(PERSON_KEY) + F.max(F.isnull(PERSON_KEY).cast("int"))).alias(
            "unique_customers"
        ),
    )
    return cube.select(
        "level", *dimensions, "total_revenue", "total_orders", "unique_customers"
    )
