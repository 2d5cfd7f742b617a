"""Data quality profiles of raw tables: row counts, nulls, duplicates and the impact of cleaning."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import percent, sum_or_zero
from tillwright.functions.frames import (
    explode_structs,
    create_literal_df,
    quoted,
    named_struct,
    union_labelled,
)
from tillwright.functions.times import parse_time, seconds_between
from tillwright.operators import cleaning
from tillwright.sources.tables import Tables

# Anomaly name -> pair of timestamp columns in their expected chronological order.
TIMELINE_CHECKS = {
    "approval_before_purchase": ("order_purchase_timestamp", "order_approved_at"),
    "handover_before_approval": ("order_approved_at", "order_delivered_carrier_date"),
    "delivery_before_handover": (
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ),
    "delivery_before_purchase": (
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    ),
}


def _nan_to_null_exprs(df: DataFrame) -> list[str]:
    """Return one SQL expression per column, converting NaN to null in floating-point columns."""
    return [
        (
            f"nanvl({quoted(name)}, NULL)"
            if data_type in ("float", "double")
            else quoted(name)
        )
        for name, data_type in df.dtypes
    ]


def count_null_cells(df: DataFrame) -> Column:
    """Return an expression that counts the null or NaN values in each row."""
    return F.expr(
        " + ".join(f"bigint({expr} IS NULL)" for expr in _nan_to_null_exprs(df))
    )


def _fingerprint_rows(df: DataFrame) -> DataFrame:
    """Reduce each row to its null count (``gaps``) and a 128-bit hash (``high`` and ``low``).

    Duplicate detection shuffles these fingerprints instead of full rows. For a trillion rows, the
    probability of any hash collision is about one in 10**15.
    """
    # Spark's hash functions skip nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(
        f"{expr} IS NULL, {expr}" for expr in _nan_to_null_exprs(df)
    )
    hash_columns = (
        F.expr(f"xxhash64('{half}', {hash_inputs}) AS {half}")
        for half in ("high", "low")
    )
    return df.select(count_null_cells(df).alias("gaps"), *hash_columns)


def _with_null_percentage(profile: DataFrame) -> DataFrame:
    return profile.withColumn(
        "null_%", percent("nulls", F.col("rows") * F.col("columns"))
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row with the table's shape and the count and percentage of null or NaN cells."""
    profile = df.agg(
        F.count("*").alias("rows"),
        F.lit(len(df.columns)).cast("long").alias("columns"),
        sum_or_zero(count_null_cells(df)).alias("nulls"),
    )
    return _with_null_percentage(profile)


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row with the number of exact duplicate rows, excluding first occurrences.

    All null and NaN values are treated as equal.
    """
    return _fingerprint_rows(df).selectExpr(
        "count(*) - count(DISTINCT high, low) AS duplicates"
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row with its duplicate count, excluding the first occurrence."""
    normalized_df = df.selectExpr(*_nan_to_null_exprs(df)).toDF(*df.columns)
    num_duplicates = F.expr("count(*) - 1 AS duplicates")
    return (
        normalized_df.groupBy(*map(quoted, df.columns))
        .agg(num_duplicates)
        .filter("duplicates > 0")
    )


def audit_tables(tables: Tables) -> DataFrame:
    """Compute :func:`null_profile` and :func:`duplicate_count` metrics in one scan per table."""
    fingerprints = union_labelled(
        {name: _fingerprint_rows(df) for name, df in tables.items()}, "table"
    )
    counts = fingerprints.groupBy("table").agg(
        F.count("*").alias("rows"),
        F.sum("gaps").alias("nulls"),
        (F.count("*") - F.count_distinct("high", "low")).alias("duplicates"),
    )
    column_counts = [(name, len(df.columns)) for name, df in tables.items()]
    column_counts_df = create_literal_df(
        fingerprints.sparkSession, column_counts, "table string, columns bigint"
    )
    profiles = _with_null_percentage(
        column_counts_df.join(counts, "table", "left").fillna(0)
    )
    return profiles.select("table", "rows", "columns", "nulls", "null_%", "duplicates")


def table_row_counts(tables: Tables) -> DataFrame:
    """Return the row count of each table."""
    counts = {
        name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
    }
    return union_labelled(counts, "table_name")


def column_null_profile(tables: Tables) -> DataFrame:
    """Return the count and percentage of null or NaN values in each column of each table."""

    def profile_table(df: DataFrame) -> DataFrame:
        null_counts = ", ".join(
            f"count(*) - count({expr})" for expr in _nan_to_null_exprs(df)
        )
        nulls_by_column = F.map_from_arrays(
            F.lit(df.columns), F.expr(f"array({null_counts})")
        )
        return df.agg(F.count("*").alias("row_count"), nulls_by_column.alias("gaps"))

    profiles = {name: profile_table(df) for name, df in tables.items()}
    return (
        union_labelled(profiles, "table_name")
        .select("*", F.explode("gaps").alias("column_name", "null_count"))
        .select("table_name", "column_name", "row_count", "null_count")
        .withColumn("null_pct", percent("null_count", "row_count"))
    )


def _count_rule_matches(
    df: DataFrame, rules: Iterable[tuple[str, str, Column]]
) -> DataFrame:
    match_counts = (
        named_struct(column_name=column, rule=rule, affected_rows=F.count_if(condition))
        for column, rule, condition in rules
    )
    counts_df = df.agg(
        F.array(*match_counts).alias("hits"), F.count("*").alias("table_rows")
    )
    return counts_df.select(F.inline("hits"), "table_rows")


def cleaning_loss_report(raw_tables: Tables) -> DataFrame:
    """Count the raw rows each cleaning rule drops, nulls or fills, to help detect bad exports."""

    def build_invalid_time_rule(name: str) -> tuple[str, str, Column]:
        return name, "invalid_time", F.isnotnull(name) & parse_time(name).isNull()

    order_item_rules = [
        build_invalid_time_rule("shipping_limit_date"),
        ("price", "dropped", ~cleaning.has_positive_price().eqNullSafe(True)),
    ]
    product_rules = [
        (
            cleaning.LOCAL_CATEGORY,
            "unknown_category",
            F.isnull(cleaning.ENGLISH_CATEGORY),
        ),
        *(
            (name, "zero_filled", F.isnull(name) | F.isnan(name))
            for name in cleaning.PRODUCT_MEASURES
        ),
    ]
    products = raw_tables["raw_products"].join(
        raw_tables["raw_translations"], cleaning.LOCAL_CATEGORY, "left"
    )
    reports = {
        "raw_orders": _count_rule_matches(
            raw_tables["raw_orders"],
            map(build_invalid_time_rule, cleaning.ORDER_TIMESTAMP_COLUMNS),
        ),
        "raw_order_items": _count_rule_matches(
            raw_tables["raw_order_items"], order_item_rules
        ),
        "raw_products": _count_rule_matches(products, product_rules),
    }
    return union_labelled(reports, "table_name")


def order_timeline_anomalies(raw_orders: DataFrame) -> DataFrame:
    """Return one row per order and timestamp anomaly (missing or out of sequence).

    These anomalies exclude orders from the revenue reports and churn features. ``gap_seconds`` is
    the difference between two out-of-sequence timestamps.
    """
    null_checks = {
        "no_purchase_time": F.isnull("order_purchase_timestamp"),
        "delivered_without_time": F.col("is_delivered")
        & F.isnull("order_delivered_customer_date"),
    }
    checks = [
        named_struct(problem=name, gap_seconds=None, found=null_checks[name])
        for name in null_checks
    ]
    for name, (earlier_column, later_column) in TIMELINE_CHECKS.items():
        gap = seconds_between(later_column, earlier_column)
        checks.append(named_struct(problem=name, gap_seconds=gap, found=gap > 0))
    check_results = cleaning.clean_orders(raw_orders).select(
        "order_id", explode_structs(checks)
    )
    return check_results.filter("found").drop("found")
