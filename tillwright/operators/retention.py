"""Customer retention, cohort and repeat purchase analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import (
    percent,
    rounded_ratio,
    sum_or_zero,
    window_sum,
)
from tillwright.functions.frames import fill_gaps
from tillwright.functions.times import month_from_index, month_index
from tillwright.operators import sales
from tillwright.operators.sales import PERSON_KEY
from tillwright.sources.tables import Tables

# Aggregate functions for merging a customer's partial order histories.
ORDER_HISTORY_AGGREGATIONS = {
    "total_orders": F.sum,
    "first_order_date": F.min,
    "last_order_date": F.max,
}


def with_order_history_columns(orders: DataFrame) -> DataFrame:
    """Add the ``ORDER_HISTORY_AGGREGATIONS`` columns, initialized from each individual order."""
    purchase_date = F.col("purchase_date")
    return orders.withColumns(
        {
            "total_orders": F.lit(1),
            "first_order_date": purchase_date,
            "last_order_date": purchase_date,
        }
    )


def customer_type(suffix: str = "") -> Column:
    """Classify ``total_orders`` as ``One-time`` (1), ``Returning`` (2) or ``Loyal`` (3 or more)."""
    order_count = F.col("total_orders")
    label = (
        F.when(order_count == 1, "One-time")
        .when(order_count == 2, "Returning")
        .otherwise("Loyal")
    )
    return F.concat(label, F.lit(suffix)).alias("customer_type")


def buyer_type() -> Column:
    """Return :func:`customer_type` with the retention report's suffix, e.g. ``Loyal buyer``."""
    return customer_type(" buyer")


def order_histories(star: Tables) -> DataFrame:
    """Return each customer's delivered order count and first and last order dates.

    Includes orders without line items.
    """
    orders = with_order_history_columns(sales.delivered_orders(star))
    return sales.roll_up_by_customer(orders, star, ORDER_HISTORY_AGGREGATIONS)


def customer_type_split(customers: DataFrame) -> DataFrame:
    """Return the row count and percentage per ``customer_type``, sorted by descending count."""
    return (
        customers.groupBy("customer_type")
        .agg(F.count("*").alias("customer_count"))
        .withColumn(
            "percentage", percent("customer_count", window_sum("customer_count"))
        )
        .orderBy(F.desc("customer_count"), "customer_type")
    )


def customer_retention(star: Tables) -> DataFrame:
    """Count customers with one, two, or three or more delivered orders."""
    return customer_type_split(order_histories(star).select(buyer_type()))


def _dated_customer_orders(star: Tables) -> DataFrame:
    return sales.with_customer(sales.delivered_orders(star, dated=True), star)


def active_periods(star: Tables, period: Column) -> DataFrame:
    """Collect each customer's distinct order days or months into a sorted ``periods`` array.

    The array size is bounded by the date range, regardless of the customer's order count.
    """
    periods = F.sort_array(F.collect_set(period))
    return (
        _dated_customer_orders(star).groupBy(PERSON_KEY).agg(periods.alias("periods"))
    )


def _build_cohort_grid(cohort_activity: DataFrame, value_column: str) -> DataFrame:
    """Build a gap-filled cohort-by-month grid through the latest month.

    The input must have ``cohort``, ``month`` and ``active_customers`` columns.
    """
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
    )
    latest_month = F.max("month").over(Window.partitionBy())
    grid = fill_gaps(
        with_cohort_size,
        "month",
        value_column,
        by=["cohort", "cohort_size"],
        last=latest_month,
    )
    return grid.select(
        month_from_index(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_size",
        value_column,
    )


def cohort_retention(star: Tables) -> DataFrame:
    """Return the monthly retention rate of each cohort, defined by month of first purchase."""
    cohort_activity = (
        active_periods(star, month_index("purchase_date"))
        .select(
            F.col("periods")[0].alias("cohort"), F.explode("periods").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"))
    )
    return _build_cohort_grid(cohort_activity, "active_customers").withColumn(
        "retention_pct", percent("active_customers", "cohort_size")
    )


def cohort_revenue(star: Tables) -> DataFrame:
    """Return monthly and cumulative revenue for the cohorts in :func:`cohort_retention`.

    ``revenue_per_buyer`` is the cumulative revenue per acquired customer as of each month.
    """
    customer_months = (
        sales.with_customer(sales.dated_orders_with_totals(star), star)
        .groupBy(PERSON_KEY, month_index("purchase_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    cohort_activity = (
        customer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy(PERSON_KEY))
        )
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        _build_cohort_grid(cohort_activity, "revenue")
        .withColumn("cumulative_revenue", cumulative_revenue)
        .withColumn(
            "revenue_per_buyer", rounded_ratio("cumulative_revenue", "cohort_size")
        )
    )


def _first_two_orders(star: Tables) -> DataFrame:
    """Return each customer's ``first`` and ``second`` dated orders as (ID, purchase date) structs.

    Spark applies the window group limit before and after the shuffle, so no single task receives
    all the orders of a high-volume customer.
    """
    order_window = Window.partitionBy(PERSON_KEY).orderBy(
        "purchase_timestamp", "order_id"
    )
    earliest_orders = (
        _dated_customer_orders(star)
        .withColumn("nth", F.row_number().over(order_window))
        .filter("nth <= 2")
    )

    def get_nth_order(n: int) -> Column:
        return F.max(F.when(F.col("nth") == n, F.struct("order_id", "purchase_date")))

    return earliest_orders.groupBy(PERSON_KEY).agg(
        get_nth_order(1).alias("first"), get_nth_order(2).alias("second")
    )


def repurchase_curve(star: Tables) -> DataFrame:
    """Return the Kaplan-Meier estimate of the cumulative repurchase rate by days since first order.

    Customers without a second order are right-censored at the latest purchase date in the data,
    so they stay in the risk set only for their observation period.
    """
    observation_end = F.coalesce(
        "second.purchase_date", sales.latest_purchase_date(star)
    )
    durations = (
        _first_two_orders(star)
        .withColumn("days", F.datediff(observation_end, "first.purchase_date"))
        .groupBy("days")
        .agg(
            F.count("second").alias("returned"),
            F.count_if(F.isnull("second")).alias("censored"),
        )
    )
    at_risk = F.sum(F.col("returned") + F.col("censored")).over(
        Window.orderBy(F.desc("days"))
    )
    survival_probability = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        Window.orderBy("days")
    )
    return durations.select(
        "days", at_risk.alias("at_risk"), "returned", "censored"
    ).withColumn("repurchase_share", 1 - survival_probability)


def next_category_flows(star: Tables) -> DataFrame:
    """Count customers per category transition from their first order to their second.

    Each order's category set is bounded by the number of product categories. Customers with the
    same pair of sets are aggregated before the sets are exploded.
    """
    order_categories = (
        sales.with_category(star["fact_order_items"], star)
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("category")))
    )
    basket_transitions = (
        _first_two_orders(star)
        .selectExpr("first.order_id AS first_order", "second.order_id AS second_order")
        .join(order_categories.toDF("second_order", "targets"), "second_order")
        .join(order_categories.toDF("first_order", "origins"), "first_order")
        .groupBy("origins", "targets")
        .agg(F.count("*").alias("people"))
    )
    # Count only the first target category so each customer is counted once per origin category.
    first_target_count = F.when(
        F.col("to_category") == F.col("targets")[0], F.col("people")
    )
    category_transitions = (
        basket_transitions.withColumn("from_category", F.explode("origins"))
        .withColumn("to_category", F.explode("targets"))
        .groupBy("from_category", "to_category")
        .agg(
            F.sum("people").alias("customer_count"),
            F.sum(first_target_count).alias("counted_once"),
        )
    )
    return (
        category_transitions.withColumn(
            "from_customers", window_sum("counted_once", "from_category")
        )
        .withColumn("share_pct", percent("customer_count", "from_customers"))
        .drop("counted_once")
    )
