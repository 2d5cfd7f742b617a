"""Verify that no single task processes a hot key holding a third of a table's rows.

The queries run in a separate process, with broadcast joins disabled and Spark's size thresholds
scaled down to the synthetic dataset. Shuffle records read per task come from the Spark event log.
"""

import json
import random
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from multiprocessing import get_context
from pathlib import Path

import pytest

from tests import shops, support
from tillwright.functions.concurrency import run_concurrently
from tillwright.queries.catalogue import QUERIES
from tillwright.queries.inputs import load_star_schema
from tillwright.sources.raw import read_raw_table
from tillwright.sources.warehouse import Warehouse
from tillwright.streaming import lines, orders, reviews
from tillwright.streaming.runner import read_feed

pytestmark = pytest.mark.slow

ROW_COUNT = 24_000
HOT_KEY_ROW_COUNT = ROW_COUNT // 3

SCALED_DOWN_CLUSTER_CONF = {
    "spark.shuffle.compress": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}

CHECKED_QUERIES = (
    "audit_tables",
    "category_performance",
    "co_purchase_groups",
    "cohort_revenue",
    "customer_summary_merge",
    "customer_value_job",
    "dashboard_cube",
    "delivery_by_route",
    "feature_roc_auc",
    "monthly_revenue_refresh",
    "new_vs_returning_revenue",
    "next_category_flows",
    "orders_master",
    "payment_reconciliation",
    "revenue_by_zip",
    "rfm_segments",
    "seller_scorecard",
    "star_load_quarantine",
    "stratified_split",
    "top_products_per_category",
    "win_back_offers_job",
)

# Stream name -> (source table, start function, whether it needs the star schema).
STREAMS = {
    "buyers": ("raw_orders", orders.track_buyers, True),
    "lines": ("raw_order_items", lines.ingest_lines, True),
    "order_states": ("raw_order_updates", orders.track_order_states, False),
    "revenue": ("raw_order_items", lines.track_monthly_revenue, True),
    "reviews": ("raw_reviews", reviews.audit_reviews, False),
}


def generate_skewed_tables() -> dict[str, list[tuple]]:
    """Generate raw tables in which each foreign key is ``0`` in about a third of the rows."""
    rng = random.Random(1)
    start_time = datetime(2023, 1, 1)

    def skewed_key(cardinality: int = ROW_COUNT) -> str:
        return "0" if rng.random() < 1 / 3 else str(rng.randrange(cardinality))

    def make_order(order_id: str) -> tuple:
        purchased_at = start_time + timedelta(days=400 - int(skewed_key(400)))
        return shops.order(
            order_id,
            skewed_key(),
            str(purchased_at),
            str(purchased_at + timedelta(days=5)),
        )

    ids = [str(i) for i in range(ROW_COUNT)]
    return {
        "raw_customers": [
            (customer_id, skewed_key(), skewed_key(50), "Saltby", skewed_key(9))
            for customer_id in ids
        ],
        "raw_geolocation": [(skewed_key(50), rng.random(), rng.random()) for _ in ids],
        "raw_order_items": [
            shops.order_line(
                skewed_key(), skewed_key(), f"1{skewed_key(99)}", seller=skewed_key(99)
            )
            for _ in ids
        ],
        "raw_order_updates": [
            (update_id, start_time, *make_order(skewed_key()))
            for update_id in range(ROW_COUNT)
        ],
        "raw_orders": [make_order(order_id) for order_id in ids],
        "raw_payments": [(skewed_key(), 1, "card", 1, Decimal(10)) for _ in ids],
        "raw_products": [(product_id, skewed_key(9)) for product_id in ids],
        "raw_reviews": [("r", skewed_key(), 5) for _ in ids],
        "raw_sellers": [
            (seller_id, None, None, skewed_key(9)) for seller_id in ids[:99]
        ],
        "raw_translations": [(category, category) for category in ids[:9]],
    }


def run_with_event_log(folder: Path) -> None:
    event_log_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = support.create_local_session(
        folder, SCALED_DOWN_CLUSTER_CONF | event_log_conf
    )
    data_dir = str(folder)

    def run_query(name: str) -> None:
        spark.sparkContext.setLocalProperty("query", name)
        if name in STREAMS:
            table, start_stream, needs_star = STREAMS[name]
            stream_df = read_feed(
                spark.newSession(), f"{data_dir}/{table}.parquet", table
            )
            static_inputs = [load_star_schema(spark, data_dir)] if needs_star else []
            start_stream(
                stream_df, Warehouse(spark, f"{data_dir}/{name}"), *static_inputs
            ).awaitTermination()
            return
        if name == "careless":
            result_df = read_raw_table(spark, data_dir, "raw_order_items").repartition(
                16, "order_id"
            )
        else:
            result_df = QUERIES[name](spark, data_dir)
        result_df.write.format("noop").mode("append").save()

    run_concurrently(
        spark, [*STREAMS, *CHECKED_QUERIES, "careless"], run_query, threads=4
    )
    spark.stop()


@pytest.fixture(scope="module")
def swamped_stages(tmp_path_factory) -> dict[str, list[list[int]]]:
    """Map each query to its skewed stages, each a list of shuffle records read per task."""
    folder = tmp_path_factory.mktemp("lopsided")
    for table, rows in generate_skewed_tables().items():
        for part in range(8):
            shops.write_stream_file(folder / f"{table}.parquet", table, rows[part::8])
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_with_event_log, folder).result()

    query_by_stage = {}
    records_read_by_stage = defaultdict(list)
    (event_log_path,) = folder.glob("local-*")
    for event in map(json.loads, event_log_path.read_bytes().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            query_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                "query"
            ]
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            shuffle_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
            records_read_by_stage[event["Stage ID"]].append(
                shuffle_metrics["Total Records Read"]
            )

    skewed_stages = {query: [] for query in query_by_stage.values()}
    for stage_id, rows in records_read_by_stage.items():
        if max(rows) > max(0.8 * HOT_KEY_ROW_COUNT, 0.15 * sum(rows)):
            skewed_stages[query_by_stage[stage_id]].append(rows)
    return skewed_stages


def test_detects_skew_in_naive_repartition(swamped_stages):
    assert swamped_stages["careless"]


@pytest.mark.parametrize("name", [*CHECKED_QUERIES, *STREAMS])
def test_query_has_no_skewed_stages(swamped_stages, name):
    assert swamped_stages[name] == []
