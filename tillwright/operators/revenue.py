"""Daily and monthly revenue reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import percent, rounded_ratio, sum_or_zero
from tillwright.functions.frames import fill_gaps
from tillwright.functions.times import (
    month_from_index,
    month_index,
    month_name,
    month_start,
)
from tillwright.operators import sales
from tillwright.operators.sales import PERSON_KEY
from tillwright.sources.tables import Tables


def year_and_month(day: Column | str = "purchase_date") -> list[Column]:
    """Return the ``year`` and ``month`` key columns for monthly reports."""
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def monthly_revenue(star: Tables) -> DataFrame:
    """Aggregate orders, customers, revenue and freight for each month with sales, oldest first.

    Two column names are kept for dashboard compatibility: ``unique_customers`` counts accounts
    (``customer_id``), and ``avg_order_value`` is the mean price per line item, not per order.
    """
    orders = sales.delivered_orders_with_lines(star, dated=True)
    monthly_totals = orders.groupBy(*year_and_month()).agg(
        F.count("*").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("line_count").alias("line_count"),
        F.sum("freight").alias("total_freight"),
    )
    return monthly_totals.select(
        "year",
        "month",
        month_name(F.col("month")).alias("month_name"),
        "total_orders",
        "unique_customers",
        "total_revenue",
        rounded_ratio("total_revenue", "line_count").alias("avg_order_value"),
        "total_freight",
    ).orderBy("year", "month")


def monthly_revenue_growth(star: Tables) -> DataFrame:
    """Return revenue, growth and a running total for every month from the first sale to the last.

    Month-over-month and year-over-year growth are null when the comparison month had no revenue.
    """
    monthly_totals = (
        sales.delivered_orders_with_lines(star, dated=True)
        .groupBy(month_index("purchase_date").alias("index"))
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    month_window = Window.orderBy("index")

    def compute_growth_pct(lag_months: int) -> Column:
        prior_revenue = F.lag("total_revenue", lag_months).over(month_window)
        return percent(F.col("total_revenue") - prior_revenue, prior_revenue)

    return fill_gaps(monthly_totals, "index", "total_revenue").select(
        *year_and_month(month_from_index(F.col("index"))),
        "total_revenue",
        compute_growth_pct(1).alias("mom_growth_pct"),
        compute_growth_pct(12).alias("yoy_growth_pct"),
        F.sum("total_revenue").over(month_window).alias("cumulative_revenue"),
    )


def daily_revenue_trend(star: Tables) -> DataFrame:
    """Return orders and revenue per calendar day, with 7-day, 28-day and year-to-date revenue."""
    daily_totals = (
        sales.delivered_orders_with_lines(star)
        .groupBy(F.col("purchase_date").alias("date"))
        .agg(F.count("*").alias("total_orders"), F.sum("revenue").alias("revenue"))
    )
    revenue = F.zeroifnull("revenue")

    def compute_rolling_revenue(window_days: int) -> Column:
        return F.sum(revenue).over(
            Window.orderBy("date").rowsBetween(1 - window_days, 0)
        )

    calendar_totals = star["dim_date"].join(daily_totals, "date", "left")
    return calendar_totals.select(
        "date",
        "is_weekend",
        F.zeroifnull("total_orders").alias("total_orders"),
        revenue.alias("revenue"),
        compute_rolling_revenue(7).alias("revenue_7d"),
        compute_rolling_revenue(28).alias("revenue_28d"),
        F.sum(revenue)
        .over(Window.partitionBy("year").orderBy("date"))
        .alias("revenue_ytd"),
    )


def new_vs_returning_revenue(star: Tables) -> DataFrame:
    """Split monthly order counts and revenue into customers' first orders and repeat orders.

    A first order without line items contributes no revenue, but later orders still count as
    repeat orders.
    """
    customer_months = (
        sales.with_customer(sales.dated_orders_with_totals(star), star)
        .groupBy(PERSON_KEY, month_start("purchase_date").alias("month_start"))
        .agg(
            F.count("revenue").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.min(F.struct("purchase_timestamp", "order_id", "revenue")).alias(
                "earliest"
            ),
        )
    )
    # Each customer's window partition has at most one row per month, regardless of order count.
    is_first_month = F.col("month_start") == F.min("month_start").over(
        Window.partitionBy(PERSON_KEY)
    )
    grouped_by_month = (
        customer_months.withColumn(
            "new", F.when(is_first_month, F.col("earliest.revenue"))
        )
        .filter("orders > 0")
        .groupBy(*year_and_month("month_start"))
    )
    repeat_revenue = F.sum("revenue") - sum_or_zero("new")
    return grouped_by_month.agg(
        F.count("new").alias("new_orders"),
        (F.sum("orders") - F.count("new")).alias("repeat_orders"),
        sum_or_zero("new").alias("new_revenue"),
        repeat_revenue.alias("repeat_revenue"),
        percent(repeat_revenue, F.sum("revenue")).alias("repeat_revenue_pct"),
    )
