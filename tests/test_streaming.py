"""Test that streaming results match batch results regardless of file boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import shops
from tests.support import assert_same_rows, get_executed_plan, settings, fetch_sql_rows
from tillwright.operators import retention, revenue, sales
from tillwright.operators.churn import features, forest
from tillwright.plans import load
from tillwright.queries.inputs import load_reviews, load_star_schema
from tillwright.queries.sql_terms import parse_timestamp_sql
from tillwright.sources.raw import read_raw_table
from tillwright.streaming import lines, orders, reviews
from tillwright.streaming.runner import read_feed, start_stream

pytestmark = pytest.mark.slow


@pytest.fixture
def star(spark, messy_shop):
    return load_star_schema(spark, messy_shop)


@pytest.fixture
def replay(spark, tmp_path):
    """Stream a table of the dirty dataset as three files, simulating a crash after the second."""

    def replay_table(table: str, start_query) -> None:
        rows = shops.generate_dirty_tables()[table]
        feed_dir = tmp_path / "feed"

        def run_stream() -> None:
            start_query(
                read_feed(spark, str(feed_dir), table, files_per_batch=1)
            ).awaitTermination()

        shops.write_stream_file(feed_dir, table, rows[0::3])
        shops.write_stream_file(feed_dir, table, rows[1::3])
        run_stream()
        # Simulate the worst case: a crash after the sink commit but before the checkpoint commit.
        (commits_dir,) = (tmp_path / "warehouse" / "streams").glob("*/commits")
        for filename in ("1", ".1.crc"):
            (commits_dir / filename).unlink()
        shops.write_stream_file(feed_dir, table, rows[2::3])
        run_stream()

    return replay_table


def test_failed_batch_is_rolled_back_and_reprocessed(spark, tmp_path, warehouse):
    feed_dir = tmp_path / "feed"
    failures = [InterruptedError("power cut")]
    shops.write_stream_file(feed_dir, "raw_sellers", [("s1",), ("s2",)])

    def write_batch(batch_df, update):
        update.append("first", batch_df)
        if failures:
            raise failures.pop()
        update.append("second", batch_df)

    def run_stream():
        sellers_df = read_feed(spark, str(feed_dir), "raw_sellers")
        start_stream(sellers_df, warehouse, "sellers", write_batch).awaitTermination()

    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream()
    assert not warehouse.tables()
    run_stream()
    assert [df.count() for df in warehouse.tables().values()] == [2, 2]


def test_concurrent_streams_commit_each_batch_to_shared_warehouse(
    spark, tmp_path, tiny_shop, warehouse
):
    load.write_star(load_star_schema(spark, tiny_shop), warehouse)
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    queries = [
        start_query(
            read_feed(spark, str(feed_dir), "raw_order_items"),
            warehouse,
            interval="1 second",
        )
        for start_query in (lines.ingest_lines, lines.track_monthly_revenue)
    ]
    try:
        for file_count in (1, 2):
            shops.write_stream_file(
                feed_dir, "raw_order_items", [shops.order_line("o9", "p1", "5.00")]
            )
            for query in queries:
                query.processAllAvailable()
            month = warehouse.read(lines.RUNNING_REVENUE_TABLE).first()
            assert (month.total_orders, month.total_revenue) == (1, 5 * file_count)
            assert (
                warehouse.read(lines.ORDER_ITEMS_FACT_TABLE).count() == 10 + file_count
            )
    finally:
        for query in queries:
            query.stop()


def test_order_states_reflect_latest_updates(spark, messy_shop, warehouse, replay):
    replay("raw_order_updates", lambda df: orders.track_order_states(df, warehouse))
    order_window = Window.partitionBy("order_id").orderBy("updated_at", "update_id")
    expected = (
        read_raw_table(spark, messy_shop, "raw_order_updates")
        .distinct()
        .withColumn("update_count", F.row_number().over(order_window))
        .withColumn("next", F.lead("update_id").over(order_window))
        .filter("next IS NULL")
    )
    columns = ["order_id", "update_id", "updated_at", "order_status", "update_count"]
    assert_same_rows(
        warehouse.read(orders.ORDER_STATES_TABLE).select(columns),
        expected.select(columns),
    )


def test_buyers_table_includes_full_order_history(star, warehouse, replay):
    replay("raw_orders", lambda df: orders.track_buyers(df, warehouse, star))
    expected = retention.order_histories(star).select("*", retention.buyer_type())
    assert_same_rows(warehouse.read(orders.BUYERS_TABLE), expected)


def test_streaming_scores_match_batch_scores(
    spark, messy_shop, star, warehouse, replay, sample_training
):
    (model, _), reviews_df = sample_training, load_reviews(spark, messy_shop)
    replay(
        "raw_orders",
        lambda df: orders.score_orders(df, reviews_df, model, warehouse, star),
    )
    orders_df = sales.with_customer(sales.delivered_orders(star), star)
    expected = forest.churn_scores(
        model, features.order_features(orders_df, star, reviews_df)
    )
    scores_df = warehouse.read(orders.ORDER_SCORES_TABLE)
    assert_same_rows(scores_df, expected.select(scores_df.columns))


def test_order_lines_are_loaded_or_rejected_with_all_columns(
    messy_shop, star, warehouse, replay
):
    load.write_star(
        {**star, "fact_order_items": star["fact_order_items"].limit(0)}, warehouse
    )
    replay("raw_order_items", lambda df: lines.ingest_lines(df, warehouse))
    validated_rows = fetch_sql_rows(
        messy_shop,
        """
        SELECT *, CASE WHEN (price > 0) IS NOT TRUE THEN 'bad_price'
            WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'unknown_order'
            WHEN product_id NOT IN (SELECT product_id FROM raw_products) THEN 'unknown_product'
            WHEN seller_id NOT IN (SELECT seller_id FROM raw_sellers) THEN 'unknown_seller' END
        FROM raw_order_items
        """,
    )
    expected_loaded = [
        (order_id, product, seller, price, freight, line_number)
        for order_id, line_number, product, seller, _, price, freight, reason in validated_rows
        if not reason
    ]
    assert_same_rows(load.read_star(warehouse)["fact_order_items"], expected_loaded)
    assert_same_rows(
        warehouse.read(lines.REJECTED_ORDER_ITEMS_TABLE),
        [row for row in validated_rows if row[-1]],
    )


def test_order_spanning_multiple_batches_is_counted_once(star, warehouse, replay):
    replay(
        "raw_order_items", lambda df: lines.track_monthly_revenue(df, warehouse, star)
    )
    monthly_df = warehouse.read(lines.RUNNING_REVENUE_TABLE).drop("line_count")
    assert_same_rows(
        monthly_df, revenue.monthly_revenue(star).select(monthly_df.columns)
    )


def test_counted_orders_lookup_pushes_down_period_filter(spark, warehouse):
    schema = "period int, order_id string"
    for row in [(202301, "o1"), (202302, "o2"), (202303, "o3")]:
        with warehouse.update() as update:
            update.append(
                lines.COUNTED_ORDERS_TABLE, spark.createDataFrame([row], schema)
            )
    batch_df = spark.createDataFrame([(202302, "o2"), (202302, "o4")], schema)
    counted_df = lines.find_already_counted_orders(warehouse, batch_df)
    scans = [
        line
        for line in get_executed_plan(counted_df).splitlines()
        if "FileScan" in line
    ]
    assert scans and all("EqualTo(period,202302)" in scan for scan in scans)
    assert_same_rows(counted_df, [("o2",)])
    assert lines.find_already_counted_orders(warehouse, batch_df.limit(0)).isEmpty()


def test_detects_duplicate_reviews_across_batches(messy_shop, warehouse, replay):
    replay("raw_reviews", lambda df: reviews.audit_reviews(df, warehouse))
    expected = fetch_sql_rows(
        messy_shop,
        f"""
        SELECT ({parse_timestamp_sql("review_answer_timestamp")})::DATE, count(*),
               sum(7 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])),
               count(*) - count(DISTINCT raw_reviews), avg(review_score)
        FROM raw_reviews
        GROUP BY 1
        """,
    )
    assert_same_rows(warehouse.read(reviews.REVIEW_AUDIT_TABLE), expected)


@pytest.mark.parametrize("table", ["fact_order_items", "dim_customers"])
def test_batch_too_large_to_broadcast_does_not_shuffle_static_tables(spark, table):
    df = spark.range(30_000).selectExpr(
        "id",
        "md5(string(nullif(id, 0))) AS order_id",
        "hex(nullif(id, 0)) AS customer_id",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = sales.filter_star_by_orders({table: df}, df.filter("id % 3 = 0"))[
            table
        ]
        matched_ids = {row.id for row in filtered_df.collect()}
    assert matched_ids >= set(range(0, 30_000, 3)) and len(matched_ids) < 10_050
    assert "BroadcastHashJoin" in get_executed_plan(filtered_df)
    assert "SortMergeJoin" not in get_executed_plan(filtered_df)
