"""Test co-purchase groups, offers and connected components against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests import shops
from tests.support import assert_same_rows, force_shuffle_partitions, fetch_sql_rows
from tillwright.operators.baskets import affinities
from tillwright.operators.co_purchase import co_purchase_groups
from tillwright.operators.components import connected_components
from tillwright.operators.offers import win_back_offers
from tillwright.queries import products
from tillwright.queries.inputs import load_star_schema


def compute_reference_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        src_nodes = components.setdefault(src, {src})
        dst_nodes = components.setdefault(dst, {dst})
        if src_nodes is not dst_nodes:
            src_nodes |= dst_nodes
            components.update(dict.fromkeys(dst_nodes, src_nodes))
    return components


def compute_reference_groups(order_items) -> list[tuple]:
    baskets = defaultdict(set)
    for order_id, product in order_items:
        baskets[order_id].add(product)
    pairs = Counter(
        pair for basket in baskets.values() for pair in combinations(sorted(basket), 2)
    )
    edges = [pair for pair, order_count in pairs.items() if order_count > 1]
    degrees = Counter(product for edge in edges for product in edge)
    groups = compute_reference_components(edges)
    return [
        (item, min(group), len(group), degrees[item]) for item, group in groups.items()
    ]


def test_groups_match_brute_force_reference(spark, any_shop):
    order_items = fetch_sql_rows(
        any_shop,
        """
        SELECT order_id, product_id FROM raw_order_items JOIN raw_orders USING (order_id)
        WHERE price > 0 AND product_id IS NOT NULL AND order_status = 'delivered'
        """,
    )
    groups = products.co_purchase_groups(spark, any_shop)
    assert_same_rows(groups, compute_reference_groups(order_items))


def flatten_baskets(baskets) -> list[tuple[str, str]]:
    return [
        (f"o{n}", f"p{item}") for n, basket in enumerate(baskets) for item in basket
    ]


def write_basket_shop(baskets, output_dir) -> str:
    """Write a Parquet shop dataset with one customer and one order per basket."""
    indices = range(len(baskets))
    order_items = flatten_baskets(baskets)
    tables = {
        "raw_customers": [(f"c{n}", f"u{n}") for n in indices],
        "raw_orders": [shops.order(f"o{n}", f"c{n}", None) for n in indices],
        "raw_order_items": [shops.order_line(*item, "1.00") for item in order_items],
        "raw_products": list({(product,) for _, product in order_items}),
    }
    return shops.write_parquet(tables, output_dir)


def restocking(draw: random.Random) -> list:
    return [draw.sample(range(260), 240) for _ in range(200)]


def best_seller(draw: random.Random) -> list:
    return [
        {draw.randrange(900) * (n % 3 > 0), *draw.sample(range(900), 2)}
        for n in range(6000)
    ]


def bulk_orders(draw: random.Random) -> list:
    return [
        range(400),
        range(100, 450),
        range(350, 500, 2),
        *[range(600, 608)] * 5,
        *([0, *draw.sample(range(380, 700), draw.randrange(6))] for _ in range(150)),
        *([800 + step, 801 + step] for step in range(20) for _ in range(2)),
    ]


@pytest.mark.parametrize("pattern", [bulk_orders, restocking, best_seller])
def test_groups_keep_all_edges_with_large_baskets_and_skew(spark, tmp_path, pattern):
    baskets = pattern(random.Random(11))
    groups = co_purchase_groups(
        load_star_schema(spark, write_basket_shop(baskets, tmp_path))
    )
    assert_same_rows(groups, compute_reference_groups(flatten_baskets(baskets)))


def test_huge_orders_avoid_pair_enumeration(spark, tmp_path):
    repeated = range(100_000)
    resold = range(100_000, 140_000)
    baskets = [repeated, repeated, resold, *([item, item + 1] for item in resold[::2])]
    groups = co_purchase_groups(
        load_star_schema(spark, write_basket_shop(baskets, tmp_path))
    )
    sizes = groups.groupBy("group_size", "linked_products").count()
    assert_same_rows(sizes, [(100_000, 99_999, 100_000), (2, 1, 40_000)])


def test_offers_match_brute_force_reference(spark, tmp_path):
    baskets = bulk_orders(random.Random(3))
    product_sets = [{f"p{item}" for item in basket} for basket in baskets]
    affinity = defaultdict(Counter)
    for basket in product_sets:
        for product in basket:
            affinity[product].update(basket)
    expected = []
    for n, basket in enumerate(product_sets):
        candidates = (
            (-count, offer, item)
            for item in basket
            for offer, count in affinity[item].items()
        )
        best_offers = {}
        for neg_count, offer, item in sorted(
            row for row in candidates if row[1] not in basket
        ):
            best_offers.setdefault(
                offer, (f"u{n}", len(best_offers) + 1, offer, -neg_count, item)
            )
        expected += list(best_offers.values())[:3]
    assert_same_rows(
        win_back_offers(load_star_schema(spark, write_basket_shop(baskets, tmp_path))),
        expected,
    )


def test_offers_use_integer_keys_and_break_ties_by_product_id(
    spark, tmp_path, monkeypatch
):
    input_types = set()

    def affinities_spy(df):
        input_types.update(data_type for _, data_type in df.dtypes)
        return affinities(df)

    monkeypatch.setattr("tillwright.operators.baskets.affinities", affinities_spy)
    star = load_star_schema(spark, write_basket_shop([[5], range(5, 120)], tmp_path))
    with force_shuffle_partitions(spark, 5):
        offers = win_back_offers(star).select("position", "product_id", "because_of")
        assert_same_rows(
            offers, [(1, "p10", "p5"), (2, "p100", "p5"), (3, "p101", "p5")]
        )
    assert input_types == {"bigint"}


def test_connected_components_handle_shuffled_chain_star_and_ring(spark):
    nodes = random.Random(5).sample(range(300), 300)
    chain = nodes[:200]
    star = nodes[200:280]
    ring = nodes[280:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring),
    ]
    components = connected_components(
        spark.createDataFrame(edges * 2, "one int, other int")
    )
    assert_same_rows(
        components,
        [
            (node, min(group))
            for node, group in compute_reference_components(edges).items()
        ],
    )
