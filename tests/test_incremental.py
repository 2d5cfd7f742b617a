"""Verify that incremental merges match a full rebuild, regardless of how updates are batched."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests import shops
from tests.support import assert_matches_sql, assert_same_rows, collect_rows
from tillwright.operators import dashboard, sales
from tillwright.plans import incremental, load, order_history
from tillwright.queries.inputs import load_star_schema
from tillwright.queries.jobs import FACT_ORDERS_UPSERT_SQL
from tillwright.sources.raw import RAW_SCHEMAS, read_raw_table
from tillwright.sources.tables import override_tables


@pytest.fixture
def merge(spark, tiny_shop, warehouse):
    """Store the tiny shop and its monthly report; return a function that upserts order rows."""
    load.write_star(load_star_schema(spark, tiny_shop), warehouse)
    incremental.store_monthly_revenue(warehouse)

    def merge_orders(*orders: tuple) -> None:
        rows = [
            (update_id, datetime(2018, 4, 1), *order)
            for update_id, order in enumerate(orders)
        ]
        updates_df = spark.createDataFrame(rows, RAW_SCHEMAS["raw_order_updates"])
        incremental.merge_order_updates(warehouse, updates_df)

    return merge_orders


def test_late_and_replayed_batches_converge_to_latest_state(
    spark, messy_shop, warehouse
):
    with warehouse.update() as update:
        load.stage_tables(update, load_star_schema(spark, messy_shop), ["fact_orders"])
    updates_df = read_raw_table(spark, messy_shop, "raw_order_updates")
    for day in (2, 3, 1, 2):
        incremental.merge_order_updates(
            warehouse, updates_df.filter(f"day(updated_at) = {day}")
        )
    orders_df = incremental.read_tracked_orders(warehouse).drop("updated_at")
    assert_matches_sql(orders_df, messy_shop, FACT_ORDERS_UPSERT_SQL)


def test_merge_adds_and_removes_only_affected_months(merge, warehouse):
    changes = [
        shops.order("o3", "c3", "2018-04-02 10:00:00"),
        shops.order("o6", "c6", "2018-02-10 12:00:00", status="canceled"),
        shops.order("o7", "c7", "not known"),
    ]
    expected = [(1, Decimal(90), Decimal(90)), (4, Decimal(40), None)]
    for _ in range(2):
        merge(*changes)
        report_df = warehouse.read(load.MONTHLY_REPORT)
        assert_same_rows(
            report_df.select("month", "total_revenue", "previous_revenue"), expected
        )
    assert collect_rows(warehouse.read("dim_date").select("date"))[-1] == (
        date(2018, 4, 2),
    )


def test_previous_revenue_is_independent_of_batching(merge, warehouse):
    merge(*(shops.order(f"o{n}", f"c{n}", None) for n in (3, 6, 7)))
    merge(shops.order("o2", "c2", "2018-02-15 10:00:00"))
    merge(shops.order("o4", "c4", None))
    report_df = warehouse.read(load.MONTHLY_REPORT).select(
        "total_revenue", "previous_revenue"
    )
    assert_same_rows(
        report_df, [(Decimal(65), Decimal(90)), (Decimal(20), Decimal(110))]
    )


def test_late_update_splits_existing_validity_interval(spark, tiny_shop, warehouse):
    def at_minute(minutes: int) -> datetime:
        return datetime(2018, 4, 1) + timedelta(minutes=minutes)

    first_batch = [
        (1, 10, "canceled"),
        (2, 70, "canceled"),
        (4, 200, None),
        (5, 200, "shipped"),
    ]
    late_batch = [(3, 20, "on_hold"), (3, 20, "on_hold"), (6, 300, "shipped")]
    order_history.start_history(
        warehouse, read_raw_table(spark, tiny_shop, "raw_orders")
    )
    for batch in (first_batch, late_batch, first_batch):
        rows = [
            (
                update_id,
                at_minute(minute),
                *shops.order("o8", "c8", None, status=status),
            )
            for update_id, minute, status in batch
        ]
        updates_df = spark.createDataFrame(rows, RAW_SCHEMAS["raw_order_updates"])
        order_history.merge_into_history(warehouse, updates_df)
    history_df = warehouse.read(order_history.ORDER_HISTORY)
    expected = [
        ("o8", 1, "canceled", None, None, at_minute(20), False),
        ("o8", 2, "on_hold", 3, at_minute(20), at_minute(70), False),
        ("o8", 3, "canceled", 2, at_minute(70), at_minute(200), False),
        ("o8", 4, None, 4, at_minute(200), at_minute(200), False),
        ("o8", 5, "shipped", 5, at_minute(200), None, True),
        ("o9", 1, "delivered", None, None, None, True),
    ]
    assert_same_rows(history_df.filter("order_id >= 'o8'"), expected)


def test_interrupted_merge_leaves_all_tables_unchanged(merge, warehouse, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    rows_before = {name: collect_rows(df) for name, df in warehouse.tables().items()}
    monkeypatch.setattr(incremental.revenue, "monthly_revenue", raise_interrupted)
    with pytest.raises(InterruptedError):
        merge(shops.order("o3", "c3", "2018-04-02 10:00:00"))
    assert {
        name: collect_rows(df) for name, df in warehouse.tables().items()
    } == rows_before


def test_customer_summary_merge_is_idempotent_per_batch(spark, messy_shop, warehouse):
    star = load_star_schema(spark, messy_shop)
    orders_df = star["fact_orders"]
    initial_df, *batches = (
        orders_df.filter(f"pmod(hash(order_id), 3) = {bucket}") for bucket in range(3)
    )
    incremental.store_customer_summary(
        warehouse, override_tables(star, fact_orders=initial_df)
    )
    for batch_id in (0, 1, 0):
        new_sales = sales.filter_star_by_orders(star, batches[batch_id])
        incremental.merge_customer_summary(warehouse, new_sales, f"batch {batch_id}")
    merged_df = incremental.read_tracked_customers(warehouse, "batch 1").drop("change")
    assert_same_rows(merged_df, dashboard.customer_summary(star))
