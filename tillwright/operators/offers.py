"""Win-back product recommendations for one-time buyers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.joins import join_skewed
from tillwright.operators import baskets, sales
from tillwright.operators.churn.features import first_orders
from tillwright.operators.sales import PERSON_KEY
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import Tables

# Number of salt buckets that each key's candidates are spread over in the first top-k pass.
_NUM_SALT_BUCKETS = 64


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join; integers compress so well in Parquet that millions of rows look small."""
    return df.hint("merge")


def _join_top_k(
    requests: DataFrame, candidates: DataFrame, key: str, *order_by: Column | str
) -> DataFrame:
    """Join each request to the top ``wanted`` candidates for its key.

    A salted pass prunes the candidates first, so no single task sorts all partners of a best-seller.
    """
    top_k = join_skewed(
        candidates, requests.groupBy(key).agg(F.max("wanted").alias("most")), [key]
    )
    for partition_cols in (
        [key, F.pmod(F.xxhash64("partner"), _NUM_SALT_BUCKETS)],
        [key],
    ):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        top_k = top_k.withColumn("rank", rank).filter("rank <= most")
    ranked = materialize(top_k.drop("most"), "best-partners")
    candidate_counts = ranked.groupBy(key).agg(F.max("rank").alias("length"))
    ranks = F.explode(F.sequence(F.lit(1), F.least("wanted", "length")))
    exploded_requests = join_skewed(requests, candidate_counts, [key]).withColumn(
        "rank", ranks
    )
    return join_skewed(exploded_requests, _disable_broadcast(ranked), [key, "rank"])


def _assign_surrogate_keys(ids: DataFrame, label: str) -> DataFrame:
    """Materialize a column of distinct ids as ``id``, with a surrogate ``number`` increasing in row order."""
    key_mapping = ids.toDF("id").withColumn("number", F.monotonically_increasing_id())
    return _disable_broadcast(materialize(key_mapping, label))


def _remap_column(rows: DataFrame, column: str, replacements: DataFrame) -> DataFrame:
    """Replace a column's values using an (old, new) lookup table. Unmatched rows are dropped."""
    joined = join_skewed(rows, replacements.toDF(column, "replacement"), [column])
    return joined.drop(column).withColumnRenamed("replacement", column)


def _select_top_offers(
    order_products: DataFrame, target_orders: DataFrame, max_offers: int
) -> DataFrame:
    """Return the top co-purchased products for each target order, with the ``source`` product of each."""
    basket_items = _disable_broadcast(baskets.with_basket_sizes(order_products))
    # Over-fetch by the basket size, since already purchased products may rank highest.
    target_items = join_skewed(basket_items, target_orders, ["order_id"])
    target_items = materialize(
        target_items.withColumn("wanted", F.col("basket") + max_offers), "first-baskets"
    )

    sort_order = F.desc("shared_orders"), "partner"
    affinity_candidates = _join_top_k(
        target_items, baskets.affinities(basket_items), "product_id", *sort_order
    )
    # Pairs omitted from the affinities share only one order, the largest, so they rank by id alone.
    larger_orders = target_items.filter("order_id != largest").groupBy(
        "order_id", "largest"
    )
    largest_order_candidates = _join_top_k(
        larger_orders.agg(
            F.min("product_id").alias("product_id"), F.max("wanted").alias("wanted")
        ),
        basket_items.selectExpr(
            "order_id AS largest", "product_id AS partner", "1L AS shared_orders"
        ),
        "largest",
        "partner",
    )
    # Union in purchased products with a null count. Nulls sort first, so the filter excludes them.
    already_purchased = target_items.selectExpr("order_id", "product_id AS partner")
    sort_key = F.struct(
        (-F.col("shared_orders")).alias("negated"), F.col("product_id").alias("source")
    )
    candidates = (
        affinity_candidates.unionByName(
            largest_order_candidates, allowMissingColumns=True
        )
        .unionByName(already_purchased, allowMissingColumns=True)
        .groupBy("order_id", "partner")
        .agg(F.min(sort_key).alias("best"))
        .selectExpr(
            "order_id", "partner", "-best.negated AS shared_orders", "best.source"
        )
        .filter("shared_orders IS NOT NULL")
    )
    position = F.row_number().over(Window.partitionBy("order_id").orderBy(*sort_order))
    return candidates.withColumn("position", position).filter(
        F.col("position") <= max_offers
    )


def win_back_offers(star: Tables, max_offers: int = 3) -> DataFrame:
    """Recommend to each one-time buyer the products most often co-purchased with one they bought.

    ``shared_orders`` is the co-occurrence count and ``because_of`` is the purchased product. Ties
    are broken by the smaller id. Only known products in delivered orders count, and products
    already in the buyer's order are excluded.

    Ids are long and compress poorly, so pairs and candidates use integer surrogate keys instead.
    Product keys are assigned in id order, which preserves tie-breaking.
    """
    product_ids = star["dim_products"].select("product_id").dropna().distinct()
    product_keys = _assign_surrogate_keys(
        product_ids.orderBy("product_id"), "product-numbers"
    )
    order_ids = sales.delivered_orders(star).select("order_id").dropna().distinct()
    order_keys = _assign_surrogate_keys(order_ids, "order-numbers")
    lines = star["fact_order_items"].select("order_id", "product_id").dropna()
    order_products = _remap_column(
        _remap_column(lines, "order_id", order_keys), "product_id", product_keys
    ).distinct()
    order_products = _disable_broadcast(materialize(order_products, "baskets"))
    buyers = first_orders(star).filter("churned = 1").select("order_id", PERSON_KEY)
    buyers = _disable_broadcast(
        materialize(_remap_column(buyers, "order_id", order_keys), "one-time-buyers")
    )
    product_id_lookup = product_keys.select("number", "id")
    return (
        _select_top_offers(order_products, buyers.select("order_id"), max_offers)
        .transform(_remap_column, "partner", product_id_lookup)
        .transform(_remap_column, "source", product_id_lookup)
        .transform(join_skewed, buyers, ["order_id"])
        .selectExpr(
            PERSON_KEY,
            "position",
            "partner AS product_id",
            "shared_orders",
            "source AS because_of",
        )
    )
