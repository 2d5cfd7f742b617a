"""Churn labels and the first-order feature table used for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import percent
from tillwright.functions.frames import explode_structs, named_struct
from tillwright.operators import retention, sales
from tillwright.operators.sales import PERSON_KEY
from tillwright.sources.tables import Tables

LABEL = "churned"

# Composite key of the feature table.
ROW_KEY = (PERSON_KEY, "category", "seller_state")

# Model inputs in feature vector order. Never include total_orders: it would leak the label.
NUMERIC_FEATURES = (
    "total_price",
    "total_freight",
    "item_count",
    "delivery_days",
    "days_early_or_late",
    "review_score",
)
TEXT_FEATURES = ("category", "seller_state")

# Imputation defaults for missing review scores and missing text values.
NEUTRAL_REVIEW_SCORE = 3.0
UNKNOWN = "unknown"

_DELIVERY_TIMESTAMP_COLUMNS = (
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def first_orders(star: Tables, *extra_cols: str) -> DataFrame:
    """Return each person's first delivered order, labelled as churned if it is their only one.

    Null purchase timestamps sort last, and ties are broken by the smallest order id. The label has
    no horizon, so even yesterday's first-time buyer counts as churned. ``extra_cols`` lists
    additional order columns to return.

    Uses a min aggregate rather than a window, so a reseller's orders never all land in one task.
    """
    sort_key = F.struct(
        F.isnull("purchase_timestamp").alias("undated"),
        "purchase_timestamp",
        "order_id",
        *extra_cols,
    )
    # Most accounts have one order, so pre-aggregating by account would not shrink this join.
    customers = (
        sales.with_customer(sales.delivered_orders(star), star)
        .groupBy(PERSON_KEY)
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("total_orders"))
    )
    return customers.select(
        PERSON_KEY,
        "first.order_id",
        F.to_date("first.purchase_timestamp").alias("purchase_date"),
        "total_orders",
        (F.col("total_orders") == 1).cast("int").alias(LABEL),
        *(f"first.{name}" for name in extra_cols),
    )


def churn_horizon_labels(star: Tables, horizon_days: int = 180) -> DataFrame:
    """Label each person by whether they ordered again, on a later day, within the horizon.

    The label is null if the horizon extends past the end of the data, even for those who have
    already returned. Labelling only those would understate churn among recent buyers.
    """
    customers = retention.active_periods(star, F.col("purchase_date")).selectExpr(
        PERSON_KEY,
        "get(periods, 0) AS first_order_date",
        "get(periods, 1) AS return_date",
    )
    days_to_return = F.datediff("return_date", "first_order_date")
    horizon_elapsed = F.date_add(
        "first_order_date", horizon_days
    ) <= sales.latest_purchase_date(star)
    churned = F.when(days_to_return <= horizon_days, 0).otherwise(1)
    return customers.withColumns(
        {"days_to_return": days_to_return, LABEL: F.when(horizon_elapsed, churned)}
    )


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Return the mean review score of each order that has reviews."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def order_features(orders: DataFrame, star: Tables, reviews: DataFrame) -> DataFrame:
    """Add model features to orders, returning one row per order, category and seller state.

    Excludes line items with unknown products or sellers, and orders with a null or negative
    delivery time.
    """
    line_items = sales.with_category(
        sales.with_seller_state(star["fact_order_items"], star), star
    )
    order_totals = sales.line_totals(line_items, *TEXT_FEATURES).selectExpr(
        "order_id",
        "revenue AS total_price",
        "freight AS total_freight",
        "item_count",
        *TEXT_FEATURES,
    )
    return (
        orders.filter(sales.delivery_days() >= 0)
        .join(order_totals, "order_id")
        .join(order_review_scores(reviews), "order_id", "left")
        .select(
            *orders.columns,
            *order_totals.columns[1:],
            sales.delivery_days().alias("delivery_days"),
            sales.days_early().alias("days_early_or_late"),
            F.coalesce("review_score", F.lit(NEUTRAL_REVIEW_SCORE)).alias(
                "review_score"
            ),
        )
    )


def churn_features(star: Tables, reviews: DataFrame) -> DataFrame:
    """Return :func:`order_features` and the churn label for each person's first order.

    Anyone whose first order has no valid delivery time is excluded, with no fallback to later ones.
    """
    first_orders_df = first_orders(star, *_DELIVERY_TIMESTAMP_COLUMNS)
    return order_features(first_orders_df, star, reviews).drop(
        *_DELIVERY_TIMESTAMP_COLUMNS
    )


def churn_rate(features: DataFrame) -> DataFrame:
    """Return a single row with the feature table's row count and percentage of churned rows."""
    churned_count = F.count_if(F.col(LABEL) == 1)
    return features.agg(
        F.count("*").alias("row_count"),
        percent(churned_count, F.count("*"), digits=1).alias("churn_rate_pct"),
    )


def churn_by_first_experience(features: DataFrame) -> DataFrame:
    """Compute churn rates by the first order's review, punctuality, category and seller state."""
    days_early = F.col("days_early_or_late")
    punctuality = (
        F.when(days_early > 0, "early")
        .when(days_early == 0, "on_time")
        .when(days_early < 0, "late")
    )
    buckets = {
        "review": F.floor("review_score").cast("string"),
        "punctuality": punctuality,
        **{name: F.col(name) for name in TEXT_FEATURES},
    }
    bucket_structs = (
        named_struct(driver=name, bucket=F.coalesce(bucket, F.lit(UNKNOWN)))
        for name, bucket in buckets.items()
    )
    return (
        features.select(LABEL, explode_structs(bucket_structs))
        .groupBy("driver", "bucket")
        .agg(F.count("*").alias("row_count"), F.sum(LABEL).alias("churned_rows"))
        .withColumn("churn_rate_pct", percent("churned_rows", "row_count"))
    )
