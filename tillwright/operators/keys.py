"""Validation of primary and foreign key constraints, which Parquet does not enforce.

Keys are aggregated before they are joined, so a check shuffles only the distinct values of a key
column and hot keys cause no skew.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.frames import union_labelled
from tillwright.functions.joins import join_skewed
from tillwright.operators.star import FOREIGN_KEYS, PRIMARY_KEYS, STAR_COLUMNS
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import Tables

# Expected unique keys of the raw exports that have no primary key in the star schema.
NATURAL_KEYS = {
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_payments": ("order_id", "payment_sequential"),
    "raw_reviews": ("review_id",),
}


def _row_count() -> Column:
    return F.expr("count(*) AS row_count")


def _is_invalid_key(key: Sequence[str]) -> Column:
    """Return whether a key value is duplicated (``row_count > 1``) or has a null column."""
    return F.expr(
        " OR ".join(["row_count > 1", *(f"{column} IS NULL" for column in key)])
    )


def primary_key_violations(
    tables: Tables, keys: Mapping[str, Sequence[str]] = PRIMARY_KEYS
) -> DataFrame:
    """Return one row per table and key value that is duplicated or has a null column.

    A key's first column is reported as ``key``, and its optional numeric second as ``key_number``.
    """

    def find_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
        number_expr = key[1] if len(key) > 1 else "NULL"
        return (
            df.groupBy(*key)
            .agg(_row_count())
            .filter(_is_invalid_key(key))
            .selectExpr(
                f"string({key[0]}) AS key",
                f"int({number_expr}) AS key_number",
                "row_count",
            )
        )

    violations = {
        name: find_violations(tables[name], key) for name, key in keys.items()
    }
    return union_labelled(violations, "table_name")


def get_parent_tables(fact: str, star: Tables) -> dict[str, DataFrame]:
    """Return the tables that a fact table references, keyed by foreign key column."""
    return {column: star[parent] for column, parent in FOREIGN_KEYS[fact].items()}


def find_orphan_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``column`` and ``key`` missing from its parent table. Nulls are ignored."""

    def find_column_orphans(column: str) -> DataFrame:
        key_counts = df.filter(F.isnotnull(column)).groupBy(column).agg(_row_count())
        return key_counts.join(parents[column], column, "left_anti").withColumnRenamed(
            column, "key"
        )

    return union_labelled(
        {column: find_column_orphans(column) for column in parents}, "column"
    )


def foreign_key_violations(star: Tables) -> DataFrame:
    """Run :func:`find_orphan_keys` on both fact tables and union the results."""
    violations = {
        fact: find_orphan_keys(star[fact], get_parent_tables(fact, star))
        for fact in FOREIGN_KEYS
    }
    return union_labelled(violations, "table_name")


def orphan_reason(column: str) -> str:
    """Return the reason code for an orphan key in ``column``, such as ``unknown_seller``."""
    return f"unknown_{column.removesuffix('_id')}"


def with_orphan_reasons(
    df: DataFrame, columns: Iterable[str], orphan_keys: DataFrame
) -> DataFrame:
    """Add ``reasons``: an array with the :func:`orphan_reason` of each column holding an orphan key.

    ``orphan_keys`` is the :func:`find_orphan_keys` result for ``df``. Materialize it first so that
    Spark knows its size and, if it is small, can broadcast it instead of shuffling ``df``.
    """
    flagged, reasons = df, []
    for column in columns:
        reason = orphan_reason(column)
        orphan_ids = orphan_keys.filter(f"`column` = '{column}'").select(
            "key", F.lit(reason)
        )
        if not orphan_ids.isEmpty():
            flagged = join_skewed(
                flagged, orphan_ids.toDF(column, reason), [column], "left"
            )
            reasons.append(reason)
    reasons_array = F.array_compact(F.array(*reasons).cast("array<string>"))
    return flagged.withColumn("reasons", reasons_array).drop(*reasons)


def _check_table_keys(
    table_name: str, df: DataFrame, orphan_keys: DataFrame
) -> DataFrame:
    primary_key = PRIMARY_KEYS.get(table_name, ())
    foreign_keys = FOREIGN_KEYS.get(table_name, {})
    reasons = {column: orphan_reason(column) for column in foreign_keys}
    violation_flags = {
        f"primary key {' and '.join(primary_key)}": "is_bad_key",
        **{f"foreign key {column}": reason for column, reason in reasons.items()},
    }
    key_stats = (
        with_orphan_reasons(df, foreign_keys, orphan_keys)
        .groupBy(*primary_key)
        .agg(
            _row_count(),
            F.expr("count_if(size(reasons) > 0) AS orphans"),
            *(
                F.bool_or(F.array_contains("reasons", reason)).alias(reason)
                for reason in reasons.values()
            ),
        )
        .withColumn(
            "is_bad_key", _is_invalid_key(primary_key) if primary_key else F.lit(False)
        )
    )
    violated_constraints = (
        F.when(F.bool_or(flag), constraint)
        for constraint, flag in violation_flags.items()
    )
    return key_stats.agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(if(is_bad_key, row_count, 0)) AS bad_key_rows"),
        F.expr("sum(orphans) AS orphan_rows"),
        F.expr("sum(if(is_bad_key, row_count, orphans)) AS violating_rows"),
        F.concat_ws(", ", *violated_constraints).alias("broken_keys"),
    )


def check_keys(star: Tables) -> DataFrame:
    """Return the row count, violation counts and violated keys per table of a stored star schema.

    ``bad_key_rows`` have a null or duplicate primary key, ``orphan_rows`` lack a parent, and
    ``violating_rows`` have either violation. A row counts at most once in each.
    """
    orphan_keys = materialize(foreign_key_violations(star), "unknown-ids")
    checks = {
        name: _check_table_keys(
            name, star[name], orphan_keys.filter(f"table_name = '{name}'")
        )
        for name in STAR_COLUMNS
    }
    return union_labelled(checks, "table_name").fillna(0)
