"""Streaming jobs for orders and order updates."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwright.functions.frames import cached
from tillwright.functions.joins import prefilter_by_bitmap
from tillwright.operators import retention, sales
from tillwright.operators.churn import features, forest, metrics
from tillwright.operators.sales import PERSON_KEY
from tillwright.operators.star import fact_orders
from tillwright.plans.incremental import UPDATE_ORDER, merge_with_stored_aggregates
from tillwright.plans.load import read_star
from tillwright.sources.tables import Tables
from tillwright.sources.warehouse import Update, Warehouse
from tillwright.streaming.runner import deduplicate_stream, start_stream

ORDER_STATES_TABLE = "order_states"
BUYERS_TABLE = "buyers"
ORDER_SCORES_TABLE = "order_churn_scores"


def track_order_states(
    updates: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each order's latest status and distinct update count in ``order_states``."""
    state_columns = ["order_status", "is_delivered", "delivered_at"]
    changes_df = (
        fact_orders(updates, *UPDATE_ORDER)
        .withColumnRenamed("order_delivered_customer_date", "delivered_at")
        .select("order_id", *UPDATE_ORDER, *state_columns)
    )
    states_df = (
        deduplicate_stream(changes_df)
        .groupBy("order_id")
        .agg(
            F.max(F.struct(*UPDATE_ORDER, *state_columns)).alias("newest"),
            F.count("*").alias("update_count"),
        )
    )
    latest_columns = (
        f"newest.{name}" for name in ["update_id", "updated_at", *state_columns]
    )
    return start_stream(
        states_df.select("order_id", *latest_columns, "update_count"),
        warehouse,
        ORDER_STATES_TABLE,
        lambda batch_df, update: update.upsert(
            ORDER_STATES_TABLE, batch_df, ["order_id"]
        ),
        interval,
    )


def track_buyers(
    orders: DataFrame,
    warehouse: Warehouse,
    star: Tables | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``buyers``: delivered orders, first and last purchase and buyer type per person."""

    def write_batch(batch_df: DataFrame, update: Update) -> None:
        batch_star = sales.filter_star_by_orders(
            star or read_star(warehouse), fact_orders(batch_df)
        )
        with cached(retention.order_histories(batch_star)) as histories_df:
            merged_df = merge_with_stored_aggregates(
                warehouse,
                BUYERS_TABLE,
                histories_df,
                [PERSON_KEY],
                retention.ORDER_HISTORY_AGGREGATIONS,
            )
            buyers_df = merged_df.drop("was_stored").select("*", retention.buyer_type())
            update.upsert(BUYERS_TABLE, buyers_df, [PERSON_KEY])

    return start_stream(orders, warehouse, BUYERS_TABLE, write_batch, interval)


def score_orders(
    orders: DataFrame,
    reviews: DataFrame,
    model: PipelineModel,
    warehouse: Warehouse,
    star: Tables | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append churn scores to ``order_churn_scores``, treating each delivered order as a first order."""
    output_columns = [
        *features.TEXT_FEATURES,
        PERSON_KEY,
        "total_price",
        "delivery_days",
        "review_score",
    ]

    def write_batch(batch_df: DataFrame, update: Update) -> None:
        batch_star = sales.filter_star_by_orders(
            star or read_star(warehouse), fact_orders(batch_df)
        )
        batch_reviews_df = prefilter_by_bitmap(reviews, batch_df, "order_id")
        purchases_df = sales.with_customer(
            sales.delivered_orders(batch_star), batch_star
        )
        features_df = features.order_features(
            purchases_df, batch_star, batch_reviews_df
        )
        scored_df = forest.churn_scores(model, features_df)
        update.append(
            ORDER_SCORES_TABLE,
            scored_df.select("order_id", *output_columns, metrics.SCORE),
        )

    return start_stream(orders, warehouse, ORDER_SCORES_TABLE, write_batch, interval)
