"""Groups of products that are repeatedly bought together.

Two products are linked if they co-occur in at least two orders. Products with identical order sets
have the same links, so each such equivalence class (``kind``) is reduced to one representative, and
links are counted from class sizes instead of being enumerated. For example, a million products
shared by two bulk orders collapse into a single class.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.joins import join_skewed
from tillwright.operators import baskets
from tillwright.operators.components import connected_components
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import Tables

_FINGERPRINT_COLUMNS = ("high", "low")


def _group_products_by_order_set(order_products: DataFrame) -> DataFrame:
    """Map each product in multiple orders to its class's minimum product id (``kind``) and size.

    Order sets are identified by a 128-bit hash, so they never need to be collected.
    """
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), "order_id")).alias(half)
        for half in _FINGERPRINT_COLUMNS
    )
    products = order_products.groupBy("product_id").agg(
        *hash_halves, F.count("*").alias("orders")
    )
    products = products.filter("orders > 1")
    classes = products.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("product_id").alias("kind"), F.count("*").alias("kind_size")
    )
    return join_skewed(products, classes, _FINGERPRINT_COLUMNS).select(
        "product_id", "kind", "kind_size"
    )


def co_purchase_groups(star: Tables) -> DataFrame:
    """Return each linked product with its group id, group size and link count.

    A group is a connected component of the co-purchase graph, identified by its minimum product id.
    """
    order_products = materialize(
        baskets.delivered_order_products(star, fewest_products=2), "baskets"
    )
    products = materialize(_group_products_by_order_set(order_products), "kinds")
    representatives = products.filter("product_id = kind").select(
        "product_id", "kind_size"
    )
    basket_items = baskets.with_basket_sizes(
        join_skewed(order_products, representatives, ["product_id"], "left_semi")
    )
    links = materialize(
        baskets.affinities(basket_items).filter("shared_orders > 1"), "links"
    )

    partners = join_skewed(links, representatives.toDF("partner", "size"), ["partner"])
    external_link_counts = (
        partners.groupBy("product_id").sum("size").toDF("kind", "outside")
    )
    groups = connected_components(links.select("product_id", "partner")).toDF(
        "kind", "group_id"
    )
    members = join_skewed(
        products, external_link_counts.join(groups, "kind"), ["kind"], "left"
    ).selectExpr(
        "product_id",
        "coalesce(group_id, kind) AS group_id",
        "kind_size - 1 + coalesce(outside, 0) AS linked_products",
    )
    members = materialize(members.filter("linked_products > 0"), "linked-products")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members_with_size = join_skewed(members, group_sizes, ["group_id"])
    return members_with_size.select(
        "product_id", "group_id", "group_size", "linked_products"
    )
