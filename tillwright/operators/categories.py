"""Revenue reports by category and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import percent, rounded_ratio, window_sum
from tillwright.functions.frames import explode_structs, named_struct
from tillwright.operators import sales
from tillwright.sources.tables import Tables

RANKING_METRICS = {"revenue": "total_revenue", "orders": "total_orders"}


def _aggregate_by_category(star: Tables, *extra_aggs: Column) -> DataFrame:
    """Aggregate sales metrics by category. An order counts once in each category it contains."""
    order_totals = sales.line_totals(
        sales.with_category(star["fact_order_items"], star), "category"
    )
    return (
        order_totals.join(sales.delivered_orders(star), "order_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("total_orders"),
            *extra_aggs,
            F.sum("revenue").alias("total_revenue"),
            rounded_ratio(F.sum("revenue"), F.sum("line_count")).alias("avg_price"),
            rounded_ratio(F.sum("freight"), F.sum("freight_count")).alias(
                "avg_freight"
            ),
        )
    )


def category_summary(star: Tables) -> DataFrame:
    """Return orders, revenue and mean line price and freight per category, top revenue first."""
    return _aggregate_by_category(star).orderBy(F.desc("total_revenue"), "category")


def category_performance(star: Tables, limit: int = 20) -> DataFrame:
    """Return the top categories by revenue, with their share of revenue across all categories.

    ``unique_customers`` counts accounts, not people.
    """
    return (
        _aggregate_by_category(
            star, F.count_distinct("customer_id").alias("unique_customers")
        )
        .withColumnRenamed("avg_price", "avg_item_price")
        .withColumn(
            "revenue_share_pct", percent("total_revenue", window_sum("total_revenue"))
        )
        .orderBy(F.desc("total_revenue"), "category")
        .limit(limit)
    )


def top_categories(summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of a :func:`category_summary` by revenue and by order count."""
    candidates = summary.select(
        "*",
        explode_structs(
            named_struct(ranked_by=name, score=F.col(metric_col))
            for name, metric_col in RANKING_METRICS.items()
        ),
    )
    rank_window = Window.partitionBy("ranked_by").orderBy(F.desc("score"), "category")
    return (
        candidates.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= k)
        .select("ranked_by", "position", "category", "total_orders", "total_revenue")
    )


def top_products_per_category(star: Tables, k: int = 5) -> DataFrame:
    """Return each category's top ``k`` products by revenue, with their share of its revenue."""
    product_totals = (
        sales.line_totals(star["fact_order_items"], "product_id")
        .join(sales.delivered_orders(star), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(
            F.sum("line_count").alias("units"),
            F.count("*").alias("total_orders"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    metric_cols = ["units", "total_orders", "total_revenue"]
    with_subtotals = (
        sales.with_category(product_totals, star)
        .groupingSets(
            [["category", "product_id"], ["category"]], "category", "product_id"
        )
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    # A category's subtotal ranks just ahead of its top product, so it passes the rank limit. Spark
    # applies that limit before the shuffle, so no task processes all products of a large category.
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("total_revenue"), F.asc_nulls_first("product_id")
    )
    top_ranked = (
        with_subtotals.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k + 1)
        .withColumn(
            "subtotal", F.max("total_revenue").over(Window.partitionBy("category"))
        )
    )
    return top_ranked.filter("rank > 1").select(
        "category",
        (F.col("rank") - 1).alias("position"),
        "product_id",
        *metric_cols,
        percent("total_revenue", "subtotal").alias("category_share_pct"),
    )
