"""Data quality queries: raw table audits, key constraint checks and reconciliations."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.frames import cast_decimals_to_double, union_labelled
from tillwright.operators import audit, keys, reconciliation
from tillwright.operators.cleaning import ORDER_TIMESTAMP_COLUMNS, PRODUCT_MEASURES
from tillwright.operators.star import PRIMARY_KEYS, STAR_COLUMNS, build_star
from tillwright.queries.inputs import load_star_schema
from tillwright.queries.modelling import CLEAN_ORDERS_SQL, WITH_STAR
from tillwright.queries.sql_terms import rounded_ratio_sql, parse_timestamp_sql
from tillwright.sources.raw import (
    EXPORTED_TABLES,
    RAW_COLUMNS,
    load_raw_tables,
    load_raw_tables_for_audit,
    read_raw_table,
)
from tillwright.sources.tables import Tables, load_tables_concurrently, override_tables


def _load_audit_tables(spark: SparkSession, data_dir: str) -> Tables:
    return load_tables_concurrently(spark, load_raw_tables_for_audit(spark, data_dir))


def _union_all_sql(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)


def _nan_to_null_exprs(table: str) -> dict[str, str]:
    """Map each column of a raw table to a SQL expression that converts any NaN to null."""
    return {
        name: f"nullif({name}, 'NaN')" if data_type == "double" else name
        for name, data_type in RAW_COLUMNS[table].items()
    }


def _table_audit_sql(table: str) -> str:
    column_exprs = _nan_to_null_exprs(table).values()
    return f"""
    SELECT '{table}' AS "table", count(*) AS "rows", {len(column_exprs)}::BIGINT AS "columns",
           {" + ".join(f"count(*) - count({expr})" for expr in column_exprs)} AS "nulls",
           {rounded_ratio_sql('100 * "nulls"', '"rows" * "columns"')} AS "null_%",
           count(*) - count(DISTINCT ({", ".join(column_exprs)})) AS duplicates
    FROM {table}
    """


AUDIT_TABLES_SQL = _union_all_sql(map(_table_audit_sql, EXPORTED_TABLES))


def audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column, null and duplicate counts for each raw table."""
    return cast_decimals_to_double(
        audit.audit_tables(_load_audit_tables(spark, data_dir))
    )


NULL_PROFILE_SQL = f"SELECT * EXCLUDE (duplicates) FROM ({AUDIT_TABLES_SQL})"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and null counts for each raw table.

    Unlike the full audit, this avoids the shuffle needed to count duplicates.
    """
    raw_tables = _load_audit_tables(spark, data_dir)
    profiles = {name: audit.null_profile(df) for name, df in raw_tables.items()}
    return cast_decimals_to_double(union_labelled(profiles, "table"))


DUPLICATE_COUNT_SQL = f'SELECT "table", duplicates FROM ({AUDIT_TABLES_SQL})'


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each raw table, excluding first occurrences."""
    raw_tables = _load_audit_tables(spark, data_dir)
    return union_labelled(
        {name: audit.duplicate_count(raw_tables[name]) for name in raw_tables}, "table"
    )


DUPLICATE_ROWS_SQL = f"""
SELECT *, count(*) - 1 AS duplicates
FROM (
    SELECT {", ".join(f"{expr} AS {name}" for name, expr in _nan_to_null_exprs("raw_geolocation").items())}
    FROM raw_geolocation
)
GROUP BY ALL
HAVING count(*) > 1
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated rows in the geolocation table, which holds most of the duplicates."""
    return audit.duplicate_rows(read_raw_table(spark, data_dir, "raw_geolocation"))


COLUMN_NULL_PROFILE_SQL = _union_all_sql(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({expr}) AS null_count,
           {rounded_ratio_sql("100 * null_count", "row_count")} AS null_pct
    FROM {table}
    """ for table in EXPORTED_TABLES for name, expr in _nan_to_null_exprs(table).items()
)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each column of the raw tables."""
    return cast_decimals_to_double(
        audit.column_null_profile(_load_audit_tables(spark, data_dir))
    )


TABLE_ROW_COUNTS_SQL = WITH_STAR + _union_all_sql(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in STAR_COLUMNS
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each star schema table."""
    return audit.table_row_counts(load_star_schema(spark, data_dir))


def _primary_key_violations_sql(table: str, key: str, number: str | None = None) -> str:
    return f"""
    SELECT '{table}' AS table_name, {key}::VARCHAR AS key, {number or "NULL"}::INT AS key_number,
           count(*) AS row_count
    FROM {table}
    GROUP BY 2, 3
    HAVING count(*) > 1 OR count({key}) = 0 OR count({number or key}) = 0
    """


PRIMARY_KEY_VIOLATIONS_SQL = WITH_STAR + _union_all_sql(
    [
        _primary_key_violations_sql("dim_customers", "customer_id"),
        _primary_key_violations_sql("dim_products", "product_id"),
        _primary_key_violations_sql("dim_sellers", "seller_id"),
        _primary_key_violations_sql("dim_date", "date"),
        _primary_key_violations_sql("fact_orders", "order_id"),
        _primary_key_violations_sql("raw_order_items", "order_id", "order_item_id"),
        _primary_key_violations_sql("raw_payments", "order_id", "payment_sequential"),
        _primary_key_violations_sql("raw_reviews", "review_id"),
    ]
)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate keys in the star schema and raw order items, payments and reviews."""
    raw_tables = load_raw_tables(spark, data_dir)
    tables = override_tables(
        build_star(raw_tables), **{name: raw_tables[name] for name in keys.NATURAL_KEYS}
    )
    return keys.primary_key_violations(tables, PRIMARY_KEYS | keys.NATURAL_KEYS)


def _foreign_key_violations_sql(fact_table: str, column: str, parent_table: str) -> str:
    return f"""
    SELECT '{fact_table}' AS table_name, '{column}' AS "column", {column} AS key, count(*) AS row_count
    FROM {fact_table} ANTI JOIN {parent_table} USING ({column})
    WHERE {column} IS NOT NULL
    GROUP BY {column}
    """


FOREIGN_KEY_VIOLATIONS_SQL = WITH_STAR + _union_all_sql(
    [
        _foreign_key_violations_sql("fact_orders", "customer_id", "raw_customers"),
        _foreign_key_violations_sql("fact_order_items", "order_id", "raw_orders"),
        _foreign_key_violations_sql("fact_order_items", "product_id", "raw_products"),
        _foreign_key_violations_sql("fact_order_items", "seller_id", "raw_sellers"),
    ]
)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the two fact tables that have no matching parent row."""
    return keys.foreign_key_violations(load_star_schema(spark, data_dir))


def _cleaning_loss_sql(table: str, column: str, rule: str, predicate: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           count(*) FILTER ({predicate}) AS affected_rows, count(*) AS table_rows
    FROM {table}
    """


def _invalid_timestamp_loss_sql(table: str, column: str) -> str:
    invalid_predicate = (
        f"{column} IS NOT NULL AND ({parse_timestamp_sql(column)}) IS NULL"
    )
    return _cleaning_loss_sql(table, column, "invalid_time", invalid_predicate)


_UNTRANSLATED = """
(product_category_name IN (
    SELECT product_category_name FROM raw_translations
    WHERE product_category_name_english IS NOT NULL
)) IS NOT TRUE
"""

CLEANING_LOSS_REPORT_SQL = _union_all_sql(
    [
        *(
            _invalid_timestamp_loss_sql("raw_orders", name)
            for name in ORDER_TIMESTAMP_COLUMNS
        ),
        _invalid_timestamp_loss_sql("raw_order_items", "shipping_limit_date"),
        _cleaning_loss_sql(
            "raw_order_items", "price", "dropped", "price IS NULL OR price <= 0"
        ),
        _cleaning_loss_sql(
            "raw_products", "product_category_name", "unknown_category", _UNTRANSLATED
        ),
        *(
            _cleaning_loss_sql(
                "raw_products", name, "zero_filled", f"{name} IS NULL OR isnan({name})"
            )
            for name in PRODUCT_MEASURES
        ),
    ]
)


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and values nulled or filled during cleaning, by column."""
    return audit.cleaning_loss_report(load_raw_tables(spark, data_dir))


ORDER_TIMELINE_ANOMALIES_SQL = f"""
WITH times AS (
    SELECT order_id, is_delivered, order_purchase_timestamp AS purchase,
           order_approved_at AS approval, order_delivered_carrier_date AS handover,
           order_delivered_customer_date AS delivery
    FROM ({CLEAN_ORDERS_SQL})
)
SELECT order_id, 'no_purchase_time' AS problem, NULL::BIGINT AS gap_seconds
FROM times WHERE purchase IS NULL
UNION ALL
SELECT order_id, 'delivered_without_time', NULL FROM times WHERE is_delivered AND delivery IS NULL
UNION ALL
""" + _union_all_sql(
    f"SELECT order_id, '{earlier_event}_before_{later_event}', date_diff('second', {earlier_event}, {later_event}) "
    f"FROM times WHERE {earlier_event} < {later_event}"
    for earlier_event, later_event in (
        name.split("_before_") for name in audit.TIMELINE_CHECKS
    )
)


def order_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with missing or out-of-sequence timestamps."""
    return audit.order_timeline_anomalies(read_raw_table(spark, data_dir, "raw_orders"))


REVENUE_RECONCILIATION_SQL = f"""
{WITH_STAR},
reports(report, needs_date, needs_customer, needs_product) AS (
    VALUES ('monthly_revenue', true, false, false), ('rfm_base', false, true, false),
           ('orders_master', true, true, false), ('category_summary', false, false, true),
           ('customer_summary', false, true, false)
),
checked AS (
    SELECT price, purchase_date, c.customer_id, p.product_id
    FROM sold
    LEFT JOIN raw_customers c USING (customer_id)
    LEFT JOIN raw_products p USING (product_id)
),
placed AS (
    SELECT report, coalesce(price, 0) AS price,
           CASE WHEN needs_date AND purchase_date IS NULL THEN 'no_date'
                WHEN needs_customer AND customer_id IS NULL THEN 'no_customer'
                WHEN needs_product AND product_id IS NULL THEN 'no_product'
                ELSE 'shown' END AS place
    FROM reports LEFT JOIN checked ON true
)
SELECT report, sum(price)::DOUBLE AS delivered_revenue,
       sum(if(place = 'shown', price, 0))::DOUBLE AS report_revenue,
       sum(if(place = 'no_date', price, 0))::DOUBLE AS no_date,
       sum(if(place = 'no_customer', price, 0))::DOUBLE AS no_customer,
       sum(if(place = 'no_product', price, 0))::DOUBLE AS no_product
FROM placed
GROUP BY report
"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report with total delivered revenue and break down any shortfall by cause."""
    return cast_decimals_to_double(
        reconciliation.revenue_reconciliation(load_star_schema(spark, data_dir))
    )


PAYMENT_RECONCILIATION_SQL = f"""
{WITH_STAR},
ledger AS (
    SELECT order_id, price + coalesce(freight, 0) AS debit, NULL AS credit FROM fact_order_items
    UNION ALL
    SELECT order_id, NULL, coalesce(payment_value, 0) FROM raw_payments
)
SELECT order_id, order_status, coalesce(sum(debit), 0)::DECIMAL(18, 2) AS billed,
       coalesce(sum(credit), 0)::DECIMAL(18, 2) AS paid,
       (paid - billed)::DECIMAL(18, 2) AS difference,
       CASE WHEN count(credit) = 0 THEN 'no_payment' WHEN count(debit) = 0 THEN 'no_lines'
            WHEN paid < billed THEN 'underpaid' ELSE 'overpaid' END AS problem
FROM raw_orders JOIN ledger USING (order_id)
GROUP BY order_id, order_status
HAVING paid <> billed
"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total payments differ from price plus freight."""
    raw_tables = load_raw_tables(spark, data_dir)
    return reconciliation.payment_reconciliation(
        build_star(raw_tables), raw_tables["raw_payments"]
    )
