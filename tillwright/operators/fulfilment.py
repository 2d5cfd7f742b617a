"""Order fulfilment metrics by seller, route and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import percent, rounded_ratio
from tillwright.functions.joins import join_skewed
from tillwright.functions.times import seconds_between
from tillwright.operators import cleaning, sales
from tillwright.operators.churn.features import LABEL, first_orders, order_review_scores
from tillwright.operators.revenue import year_and_month
from tillwright.sources.tables import Tables


def seller_scorecard(star: Tables, reviews: DataFrame) -> DataFrame:
    """Compute each seller's revenue, late orders, review score and returning first-time buyers.

    An order counts once per seller. A repeat purchase from any seller makes a buyer a returning one.
    """
    outcomes = (
        sales.delivered_orders(star)
        .select("order_id", (sales.days_early() < 0).alias("is_late"))
        .join(order_review_scores(reviews), "order_id", "left")
        .join(first_orders(star).select("order_id", LABEL), "order_id", "left")
    )
    seller_orders = sales.line_totals(star["fact_order_items"], "seller_id")
    metrics = {
        "total_revenue": F.sum("revenue"),
        "total_orders": F.count("*"),
        "late_orders": F.count_if("is_late"),
        "avg_review_score": F.avg("review_score"),
        "first_order_count": F.count(LABEL),
        "returned_customers": F.count_if(F.col(LABEL) == 0),
    }
    sellers = (
        join_skewed(seller_orders, outcomes, ["order_id"])
        .groupBy("seller_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return sales.with_seller_state(sellers, star).select(
        "seller_id", "seller_state", *metrics
    )


def delivery_by_route(star: Tables) -> DataFrame:
    """Compute delivery time and late rate for each seller state to customer state route.

    An order counts once per origin state. Orders with a null or negative delivery time are
    excluded, and ``late_pct`` covers only orders with an estimated delivery date.
    """
    deliveries = sales.delivered_orders(star).select(
        "order_id",
        "customer_id",
        sales.delivery_days().alias("days"),
        (sales.days_early() < 0).alias("is_late"),
    )
    origins = sales.with_seller_state(star["fact_order_items"], star)
    return (
        sales.with_customer(deliveries.filter("days >= 0"), star)
        .join(origins.select("order_id", "seller_state").distinct(), "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("total_orders"),
            rounded_ratio(F.sum("days"), F.count("*")).alias("avg_delivery_days"),
            F.count_if("is_late").alias("late_orders"),
            percent(F.count_if("is_late"), F.count("is_late")).alias("late_pct"),
        )
    )


def fulfilment_funnel(raw_orders: DataFrame) -> DataFrame:
    """Compute the order count and mean duration of each fulfilment stage by purchase month.

    Unlike the revenue reports, this includes undelivered orders. A stage's mean duration excludes
    orders whose start and end timestamps are missing or out of sequence.
    """
    purchase_col, approval_col, shipment_col, delivery_col, _ = (
        cleaning.ORDER_TIMESTAMP_COLUMNS
    )

    def mean_hours(start: str, end: str) -> Column:
        seconds = F.when(F.col(start) <= F.col(end), seconds_between(start, end))
        return rounded_ratio(F.sum(seconds), F.count(seconds) * 3600)

    orders = cleaning.clean_orders(raw_orders).filter(F.isnotnull(purchase_col))
    return orders.groupBy(*year_and_month(purchase_col)).agg(
        F.count("*").alias("placed_orders"),
        F.count(approval_col).alias("approved_orders"),
        F.count(shipment_col).alias("shipped_orders"),
        F.count_if("is_delivered").alias("delivered_orders"),
        percent(F.count_if("is_delivered"), F.count("*")).alias("delivered_pct"),
        mean_hours(purchase_col, approval_col).alias("avg_hours_to_approve"),
        mean_hours(approval_col, shipment_col).alias("avg_hours_to_ship"),
        mean_hours(shipment_col, delivery_col).alias("avg_hours_in_transit"),
    )
