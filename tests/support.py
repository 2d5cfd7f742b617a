"""Test helpers for creating Spark sessions, comparing results and inspecting query plans."""

import csv
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillwright.session import build_session
from tillwright.sources.raw import RAW_COLUMNS

_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_local_session(
    base_dir: Path, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Create a local session tuned for many short queries, storing its files in ``base_dir``."""
    session = build_session(
        "tillwright-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.driver.memory": "6g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalogue"),
            "spark.ui.showConsoleProgress": "false",
            **(extra_conf or {}),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load each raw table in ``data_dir`` by name."""
    connection = duckdb.connect()
    for table in RAW_COLUMNS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create(table)
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(query).fetchall()


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def collect_rows(
    result: DataFrame | Iterable[tuple], ordered: bool = False
) -> list[tuple]:
    rows = [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]
    return rows if ordered else sorted(rows, key=_sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-14, abs_tol=1e-14)
    return actual == expected


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that DataFrames or lists of tuples match, allowing for floating-point rounding."""
    actual = collect_rows(actual, ordered)
    expected = collect_rows(expected, ordered)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, query: str, ordered=False
) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``query``."""
    expected = connect_duckdb(data_dir).sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual_df, expected.fetchall(), ordered)


def read_export(export_dir: Path | str) -> list[dict[str, str]]:
    """Read the records of a CSV export in part-file order, without Spark."""
    records = []
    for part_file in sorted(Path(export_dir).glob("part-*.csv")):
        with open(part_file, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def compute_pairwise_auc(rows: Iterable[tuple[int, float]]) -> float:
    """Compute ROC AUC from (label, score) rows by comparing every positive-negative pair."""
    labels, scores = np.array(list(rows), dtype=float).T
    margins = scores[labels == 1, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, it includes the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Python UDFs, cross joins or broadcasts that bypass the size limit."""
    with settings(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(df.select("*"))
    assert not re.findall("Python|Pandas|Arrow|Cartesian|NestedLoop|Broadcast", plan)


def force_shuffle_partitions(spark: SparkSession, n_partitions: int):
    """Temporarily set the shuffle partition count and disable AQE partition coalescing."""
    return settings(
        spark,
        {
            "spark.sql.shuffle.partitions": n_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
