"""Test star schema loads under each key violation policy, using synthetic invalid rows."""

import pytest

from tests import shops
from tests.support import assert_same_rows, collect_rows
from tillwright.operators import keys
from tillwright.operators.audit import table_row_counts
from tillwright.operators.star import STAR_COLUMNS
from tillwright.plans import intake, load
from tillwright.queries.inputs import load_star_schema

ORPHANS = {
    "raw_orders": [
        shops.order("stray", "nobody", "2019-01-01 00:00:00"),
        shops.order("guest", None, None),
    ],
    "raw_order_items": [
        shops.order_line("stray", "p1", "1.00"),
        shops.order_line("o1", "nothing", "2.00", seller="no one"),
        shops.order_line(None, None, "3.00", seller=None),
    ],
}
BAD_KEYS = {
    "raw_sellers": [("s1",), (None,)],
    "raw_orders": [shops.order("o1", "nobody", None)],
}


@pytest.fixture
def star_with(spark, tmp_path):
    """Return a factory that builds the tiny shop's star schema with extra raw rows."""

    def build_star(extra_rows: shops.RawRows):
        tables = {
            name: [*rows, *extra_rows.get(name, ())]
            for name, rows in shops.TINY_TABLES.items()
        }
        return load_star_schema(spark, shops.write_parquet(tables, tmp_path / "raw"))

    return build_star


def test_csv_load_is_idempotent(spark, tmp_path, tiny_shop, warehouse):
    raw_dir = shops.write_csv(shops.TINY_TABLES, tmp_path / "raw")
    (tmp_path / "raw" / "raw_orders.csv").rename(tmp_path / "raw" / "orders 2018.csv")
    for _ in range(2):
        load.run_load(
            spark, raw_dir, warehouse.root, files={"raw_orders": "orders 2018.csv"}
        )
    actual = load.read_star(warehouse)
    expected = load_star_schema(spark, tiny_shop)
    for name in STAR_COLUMNS:
        assert actual[name].dtypes == expected[name].dtypes
        assert_same_rows(actual[name], expected[name])


def test_dry_run_reports_cleaned_table_shapes(spark, tmp_path):
    cleaned_tables = intake.clean_tables(
        spark, shops.write_csv(shops.TINY_TABLES, tmp_path)
    )
    expected = [
        ("orders", 9, 9),
        ("customers", 9, 5),
        ("products", 4, 10),
        ("order_items", 10, 7),
        ("sellers", 2, 4),
        ("dim_date", 60, 7),
    ]
    assert_same_rows(intake.table_shapes(cleaned_tables), expected)


def test_lenient_load_keeps_invalid_rows_and_counts_each_once(star_with, warehouse):
    checks_df = load.load_and_report(star_with(ORPHANS | BAD_KEYS), warehouse)
    expected = [
        ("dim_sellers", 4, 3, 0, 3),
        ("fact_orders", 10, 2, 1, 2),
        ("fact_order_items", 13, 0, 2, 2),
    ]
    assert_same_rows(
        checks_df.filter("violating_rows > 0").drop("broken_keys"), expected
    )
    assert_same_rows(
        keys.primary_key_violations(load.read_star(warehouse)).drop("key_number"),
        [("dim_sellers", "s1", 2), ("dim_sellers", None, 1), ("fact_orders", "o1", 2)],
    )


def test_failed_strict_load_reports_violations_and_leaves_tables_unchanged(
    spark, tiny_shop, star_with, warehouse
):
    load.load_strictly(load_star_schema(spark, tiny_shop), warehouse)
    counts_before = collect_rows(table_row_counts(warehouse.tables()))
    with pytest.raises(load.KeyViolationError) as exc_info:
        load.load_strictly(star_with(ORPHANS), warehouse)
    exc_info.match("fact_orders: 1 rows break foreign key customer_id")
    exc_info.match(
        "fact_order_items: 1 rows break foreign key product_id, foreign key seller_id"
    )
    assert_same_rows(table_row_counts(warehouse.tables()), counts_before)
    assert warehouse.superseded_folders() == []


def test_orphans_and_their_order_items_are_quarantined_with_reasons(
    star_with, warehouse
):
    star = star_with(ORPHANS)
    load.load_with_quarantine(star, warehouse)
    orphan_orders_df, orphan_items_df = map(warehouse.read, load.QUARANTINES.values())
    assert orphan_orders_df.columns == [*STAR_COLUMNS["fact_orders"], "reason"]
    assert_same_rows(
        orphan_orders_df.select("order_id", "reason"), [("stray", "unknown_customer")]
    )
    assert_same_rows(
        orphan_items_df.select("order_id", "reason"),
        [("stray", "unknown_order"), ("o1", "unknown_product, unknown_seller")],
    )
    assert keys.foreign_key_violations(load.read_star(warehouse)).isEmpty()
    assert_same_rows(warehouse.read("dim_date"), star["dim_date"])

    load.write_star(star, warehouse)
    assert set(warehouse.tables()) == set(STAR_COLUMNS)


def test_quarantine_load_fails_on_primary_key_violations(star_with, warehouse):
    with pytest.raises(
        load.KeyViolationError, match="dim_sellers: 3 rows break primary key"
    ):
        load.load_with_quarantine(star_with(BAD_KEYS), warehouse)
    assert not warehouse.tables()
