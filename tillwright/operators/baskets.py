"""Product co-occurrence counts that avoid the pair explosion caused by bulk orders.

Candidate pairs are generated from every order of a product except its largest, which is only used
to update the counts of existing candidates. Any pair omitted this way co-occurs in exactly one
order. An order of a million products is the largest for each of them and so generates no pairs, and
no input costs more than enumerating every pair in every order would.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.joins import join_skewed
from tillwright.operators import sales
from tillwright.session import get_shuffle_partitions
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import Tables

# Approximate number of products per order for which a single task generates pairs.
_PRODUCTS_PER_BLOCK = 128


def delivered_order_products(star: Tables, fewest_products: int = 1) -> DataFrame:
    """Return distinct (order, product) pairs for delivered orders that meet ``fewest_products``."""
    order_products = (
        star["fact_order_items"].select("order_id", "product_id").dropna().distinct()
    )
    eligible_orders = (
        order_products.groupBy("order_id")
        .count()
        .filter(F.col("count") >= fewest_products)
    )
    orders = eligible_orders.join(sales.delivered_orders(star), "order_id").select(
        "order_id"
    )
    return join_skewed(order_products, orders, ["order_id"], "left_semi")


def with_basket_sizes(order_products: DataFrame) -> DataFrame:
    """Add each order's ``basket`` size and each product's ``largest`` order, then materialize."""
    basket_sizes = order_products.groupBy("order_id").agg(F.count("*").alias("basket"))
    with_sizes = join_skewed(order_products, basket_sizes, ["order_id"])
    largest_order = F.max(F.struct("basket", "order_id")).order_id.alias("largest")
    enriched = join_skewed(
        with_sizes, with_sizes.groupBy("product_id").agg(largest_order), ["product_id"]
    )
    return materialize(enriched, "holdings")


def affinities(order_products: DataFrame) -> DataFrame:
    """Count ``shared_orders`` for each (``product_id``, ``partner``) pair.

    Expects the output of :func:`with_basket_sizes`. A pair is omitted only when its sole shared
    order is the product's largest.
    """
    pair_sources = order_products.filter("order_id != largest AND basket > 1")
    block_counts = F.ceil(F.count("*") / _PRODUCTS_PER_BLOCK).alias("blocks")
    block_counts = pair_sources.groupBy("order_id").agg(block_counts)
    products = join_skewed(pair_sources, block_counts, ["order_id"]).selectExpr(
        "order_id",
        "pmod(xxhash64(product_id), blocks) AS block",
        "product_id",
        "largest",
    )
    partners = join_skewed(order_products, block_counts, ["order_id"]).selectExpr(
        "order_id", "explode(sequence(0, blocks - 1)) AS block", "product_id AS partner"
    )
    # The join's input is small and its output large, so its partitions must not be coalesced.
    repartitioned = products.repartition(
        get_shuffle_partitions(order_products.sparkSession), "order_id", "block"
    )
    pairs = repartitioned.join(partners, ["order_id", "block"]).filter(
        "product_id != partner"
    )
    largest_order_lookup = order_products.selectExpr(
        "order_id AS largest", "product_id AS partner", "1 AS more"
    )
    return (
        pairs.groupBy("product_id", "largest", "partner")
        .count()
        .transform(join_skewed, largest_order_lookup, ["largest", "partner"], "left")
        .selectExpr(
            "product_id", "partner", "count + coalesce(more, 0) AS shared_orders"
        )
    )
