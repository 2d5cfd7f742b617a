"""Batch jobs that read the raw exports, write to a scratch folder and return the stored results.

They demonstrate each job's effect without modifying a real warehouse.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.frames import cast_decimals_to_double
from tillwright.operators import sales
from tillwright.operators.audit import table_row_counts
from tillwright.operators.star import STAR_COLUMNS
from tillwright.plans import churn, exports, incremental, load, marketing, order_history
from tillwright.queries import (
    churn_data,
    dashboard,
    products,
    retention,
    revenue,
    segments,
)
from tillwright.queries.inputs import (
    load_reviews,
    load_star_schema,
    materialize_churn_features,
)
from tillwright.queries.modelling import FACT_ORDERS_SQL, WITH_STAR
from tillwright.sources.raw import read_raw_table
from tillwright.sources.scratch import create_scratch_folder
from tillwright.sources.tables import override_tables
from tillwright.sources.warehouse import Warehouse


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, str(create_scratch_folder(spark, "warehouse")))


def _build_star_warehouse(spark: SparkSession, data_dir: str) -> str:
    warehouse = _create_scratch_warehouse(spark)
    load.write_star(load_star_schema(spark, data_dir), warehouse)
    return str(warehouse.root)


def _build_warehouse_with_facts(
    spark: SparkSession, data_dir: str, *facts: str
) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    with warehouse.update() as update:
        load.stage_tables(update, load_star_schema(spark, data_dir), facts)
    return warehouse


def _create_output_folder(spark: SparkSession) -> str:
    return str(create_scratch_folder(spark, "exports"))


def _split_at_first_week(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    in_first_week = (
        F.col("updated_at") < feed.agg(F.date_add(F.min("updated_at"), 7)).scalar()
    )
    return feed.filter(in_first_week), feed.filter(~in_first_week)


def _foreign_key_predicate(column: str, parent_table: str) -> str:
    return f"({column} IS NULL OR {column} IN (SELECT {column} FROM {parent_table}))"


def _referential_integrity_predicates(orders: str) -> dict[str, str]:
    """Map each star schema table to a SQL predicate that validates its foreign keys."""
    parent_tables = {
        "order_id": orders,
        "product_id": "dim_products",
        "seller_id": "dim_sellers",
    }
    return dict.fromkeys(STAR_COLUMNS, "true") | {
        "fact_orders": _foreign_key_predicate("customer_id", "dim_customers"),
        "fact_order_items": " AND ".join(
            _foreign_key_predicate(*foreign_key)
            for foreign_key in parent_tables.items()
        ),
    }


_KEPT_ORDERS = (
    f"fact_orders WHERE {_foreign_key_predicate('customer_id', 'dim_customers')}"
)

STAR_LOAD_QUARANTINE_SQL = WITH_STAR + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) FILTER ({valid_predicate}) AS loaded_rows,
           count(*) FILTER (NOT ({valid_predicate})) AS quarantined_rows
    FROM {table}
    """
    for table, valid_predicate in _referential_integrity_predicates(
        _KEPT_ORDERS
    ).items()
)


def star_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, quarantine key violations, and count loaded and quarantined rows."""
    return load.load_with_quarantine(
        load_star_schema(spark, data_dir), _create_scratch_warehouse(spark)
    )


_OFFERED = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS offered_rows,
           count(*) FILTER (NOT ({valid_predicate})) AS violating_rows
    FROM {table}
    """
    for table, valid_predicate in _referential_integrity_predicates(
        "fact_orders"
    ).items()
)

STAR_LOAD_STRICT_SQL = f"""
{WITH_STAR},
offered AS (SELECT *, max(violating_rows) OVER () = 0 AS accepted FROM ({_OFFERED}))
SELECT offered.*, if(accepted, offered_rows, loaded_rows) AS stored_rows
FROM offered JOIN ({STAR_LOAD_QUARANTINE_SQL}) USING (table_name)
"""


def star_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse with the valid rows, attempt a strict full load, and report the outcome."""
    star = load_star_schema(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    load.load_with_quarantine(star, warehouse)
    try:
        checks, accepted = load.load_strictly(star, warehouse), True
    except load.KeyViolationError as error:
        checks, accepted = error.checks, False
    source_counts = checks.selectExpr(
        "table_name", "row_count AS offered_rows", "violating_rows"
    )
    stored_counts = table_row_counts(load.read_star(warehouse)).toDF(
        "table_name", "stored_rows"
    )
    return source_counts.withColumn("accepted", F.lit(accepted)).join(
        stored_counts, "table_name"
    )


def _export_summary_sql(label: str, export_specs: dict[str, tuple[str, str]]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS "{label}", count(*) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {statement}))::INT AS column_count,
               coalesce(sum({control_column}::DECIMAL(18, 2)), 0)::DOUBLE AS control_total
        FROM ({statement})
        """ for name, (statement, control_column) in export_specs.items())


SQL_REPORTS_JOB_SQL = _export_summary_sql(
    "report",
    {
        "monthly_revenue": (revenue.MONTHLY_REVENUE_SQL, "total_revenue"),
        "customer_retention": (retention.CUSTOMER_RETENTION_SQL, "customer_count"),
        "rfm_segments": (segments.RFM_SEGMENTS_SQL, "monetary"),
        "category_performance": (products.CATEGORY_PERFORMANCE_SQL, "total_revenue"),
    },
)


def sql_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four SQL reports against a stored star schema and summarize their CSV exports."""
    summary = exports.run_reports(
        spark, _build_star_warehouse(spark, data_dir), _create_output_folder(spark)
    )
    return cast_decimals_to_double(summary)


BI_EXPORT_JOB_SQL = _export_summary_sql(
    "extract",
    {
        "orders_master": (dashboard.ORDERS_MASTER_SQL, "revenue"),
        "category_summary": (products.CATEGORY_SUMMARY_SQL, "total_revenue"),
        "customer_summary": (dashboard.CUSTOMER_SUMMARY_SQL, "total_spent"),
    },
)


def bi_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three dashboard extracts from a stored star schema and summarize the CSV files."""
    summary = exports.run_extracts(
        spark, _build_star_warehouse(spark, data_dir), _create_output_folder(spark)
    )
    return cast_decimals_to_double(summary)


USER_SQL_FILE_SQL = f"""
{WITH_STAR}
SELECT nullif(state, '') AS customer_state, days_early < 0 AS was_late,
       count(DISTINCT order_id) AS reviewed_orders, avg(review_score) AS avg_review_score
FROM purchases JOIN raw_reviews USING (order_id)
WHERE review_score IS NOT NULL
GROUP BY ALL
"""


def user_sql_file(
    spark: SparkSession, data_dir: str, sql_file: str | None = None
) -> DataFrame:
    """Run a SQL file against the star schema and ``reviews``, and export its result.

    The default file is an example that compares review scores of late and on-time deliveries.
    """
    tables = override_tables(
        load_star_schema(spark, data_dir), reviews=load_reviews(spark, data_dir)
    )
    example_resource = (
        resources.files("tillwright.plans") / "sql" / "satisfaction_by_state.sql"
    )
    with resources.as_file(example_resource) as example_path:
        sql_path = sql_file or f"file:{example_path}"
        return exports.export_sql_file(
            spark, tables, sql_path, _create_output_folder(spark)
        )


_UPDATED_ORDERS = """
WITH newest AS (
    SELECT DISTINCT ON (order_id) * FROM raw_order_updates ORDER BY updated_at DESC, update_id DESC
)
SELECT * EXCLUDE (updated_at),
       if(order_id IN (SELECT order_id FROM raw_orders), 'updated', 'inserted') AS change
FROM newest
UNION ALL BY NAME
SELECT *, 'unchanged' AS change FROM raw_orders ANTI JOIN newest USING (order_id)
"""


def _with_order_updates_sql(statement: str) -> str:
    """Wrap a SQL statement so that it reads ``raw_orders`` with the change feed applied."""
    return f"""
    WITH updated AS MATERIALIZED ({_UPDATED_ORDERS})
    FROM (WITH raw_orders AS (FROM updated) FROM ({statement}))
    """


FACT_ORDERS_UPSERT_SQL = f"""
SELECT facts.*, update_id, change
FROM ({_with_order_updates_sql(FACT_ORDERS_SQL)}) facts JOIN ({_UPDATED_ORDERS}) USING (order_id)
"""


def fact_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into ``fact_orders`` in two batches: the first week, then the rest."""
    warehouse = _build_warehouse_with_facts(spark, data_dir, "fact_orders")
    feed = read_raw_table(spark, data_dir, "raw_order_updates")
    for batch in _split_at_first_week(feed):
        incremental.merge_order_updates(warehouse, batch)
    return incremental.read_tracked_orders(warehouse).drop("updated_at")


MONTHLY_REVENUE_REFRESH_SQL = f"""
SELECT restated.*, original.total_revenue AS previous_revenue
FROM ({_with_order_updates_sql(revenue.MONTHLY_REVENUE_SQL)}) restated
LEFT JOIN ({revenue.MONTHLY_REVENUE_SQL}) original USING (year, month)
"""


def monthly_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored monthly revenue report for the months affected by the change feed."""
    warehouse = _build_warehouse_with_facts(
        spark, data_dir, "fact_orders", "fact_order_items"
    )
    incremental.store_monthly_revenue(warehouse)
    feed = read_raw_table(spark, data_dir, "raw_order_updates")
    incremental.merge_order_updates(warehouse, feed)
    return cast_decimals_to_double(
        warehouse.read(load.MONTHLY_REPORT).orderBy("year", "month")
    )


CUSTOMER_SUMMARY_MERGE_SQL = f"""
{WITH_STAR},
recent AS (
    SELECT (unique_customer_id, city, state) AS customer, count(DISTINCT order_id) AS new_orders
    FROM purchases JOIN fact_order_items USING (order_id)
    WHERE purchase_date > (FROM today) - 30
    GROUP BY ALL
)
SELECT summary.*,
       CASE WHEN new_orders = total_orders THEN 'inserted'
            WHEN new_orders > 0 THEN 'updated' ELSE 'unchanged' END AS change
FROM ({dashboard.CUSTOMER_SUMMARY_SQL}) summary
LEFT JOIN recent ON customer IS NOT DISTINCT FROM (unique_customer_id, city, state)
"""


def customer_summary_merge(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Store the customer summary for earlier orders, then merge in the last ``days`` days."""
    star = load_star_schema(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    batch_id = f"last {days} days"
    orders = star["fact_orders"]
    is_recent = (
        F.col("purchase_date") > sales.days_before_latest(orders, days)
    ).eqNullSafe(True)
    historical_orders = orders.filter(~is_recent)
    recent_orders = orders.filter(is_recent)
    incremental.store_customer_summary(
        warehouse, override_tables(star, fact_orders=historical_orders)
    )
    incremental.merge_customer_summary(
        warehouse, sales.filter_star_by_orders(star, recent_orders), batch_id
    )
    return cast_decimals_to_double(
        incremental.read_tracked_customers(warehouse, batch_id)
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, days: int = 180
) -> DataFrame:
    """Score customers acquired in the last ``days`` days with a saved churn model.

    The model is trained on earlier customers, saved, and reloaded for scoring.
    """
    features = materialize_churn_features(spark, data_dir)
    model_dir = str(create_scratch_folder(spark, "model"))
    cutoff = sales.days_before_latest(features, days)
    churn.train_on_earlier_buyers(features, cutoff, model_dir)
    return churn.score_new_buyers(
        features, cutoff, model_dir, _create_output_folder(spark)
    )


def customer_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's repurchase and spend in the last 180 days from earlier orders."""
    warehouse_dir = _build_star_warehouse(spark, data_dir)
    model_dir = create_scratch_folder(spark, "model")
    return cast_decimals_to_double(
        marketing.run_value_forecast(
            spark, warehouse_dir, str(model_dir), _create_output_folder(spark)
        )
    )


WIN_BACK_OFFERS_JOB_SQL = f"""
{WITH_STAR},
held AS (SELECT DISTINCT order_id, product_id FROM sold SEMI JOIN dim_products USING (product_id)),
affinity AS (
    SELECT one.product_id, other.product_id AS partner, count(*) AS shared_orders
    FROM held one JOIN held other USING (order_id)
    GROUP BY ALL
),
candidates AS (
    SELECT DISTINCT ON (unique_customer_id, partner)
           unique_customer_id, partner, shared_orders, product_id AS because_of
    FROM ({churn_data.FIRST_ORDERS_SQL}) JOIN held USING (order_id) JOIN affinity USING (product_id)
    ANTI JOIN (SELECT order_id, product_id AS partner FROM held) USING (order_id, partner)
    WHERE churned = 1
    ORDER BY shared_orders DESC, because_of
)
SELECT unique_customer_id, (row_number() OVER best)::INT AS "position", partner AS product_id,
       shared_orders, because_of
FROM candidates
WINDOW best AS (PARTITION BY unique_customer_id ORDER BY shared_orders DESC, partner)
QUALIFY "position" <= 3
"""


def win_back_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top three co-purchase recommendations for each one-time customer."""
    warehouse_dir = _build_star_warehouse(spark, data_dir)
    return marketing.run_win_back_offers(
        spark, warehouse_dir, _create_output_folder(spark)
    )


ORDER_HISTORY_JOB_SQL = """
WITH versions AS (
    SELECT order_id, order_status, update_id, updated_at FROM raw_order_updates
    UNION SELECT order_id, order_status, NULL, NULL FROM raw_orders
),
changes AS (
    FROM versions
    WINDOW life AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, update_id)
    QUALIFY row_number() OVER life = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER life
)
SELECT order_id, (row_number() OVER life)::INT AS period_number, order_status, update_id,
       updated_at AS valid_from, lead(updated_at) OVER life AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW life AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, update_id)
"""


def order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 status history for each order.

    The first week of the change feed is merged last to simulate late-arriving data.
    """
    warehouse = _create_scratch_warehouse(spark)
    feed = read_raw_table(spark, data_dir, "raw_order_updates")
    order_history.start_history(
        warehouse, read_raw_table(spark, data_dir, "raw_orders")
    )
    for batch in reversed(_split_at_first_week(feed)):
        order_history.merge_into_history(warehouse, batch)
    return warehouse.read(order_history.ORDER_HISTORY)
