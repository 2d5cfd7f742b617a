"""Utilities for working with mappings of table names to DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.concurrency import run_concurrently

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """Named tables that are loaded on first access, so a job reads only the files it needs."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if self._tables[name] is None:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def override_tables(tables: Tables, **overrides: DataFrame) -> Tables:
    """Return a new mapping with the given tables replaced or added, without loading the others."""
    return LazyTables(
        [*tables, *overrides],
        lambda name: overrides[name] if name in overrides else tables[name],
    )


def load_tables_concurrently(
    spark: SparkSession, tables: Tables, names: Iterable[str] = ()
) -> Tables:
    """Load the named tables (default: all) concurrently, as schema inference runs a Spark job."""
    return run_concurrently(spark, names or tables, lambda name: tables[name])


def register_tables(tables: Tables) -> None:
    """Register each table as a temporary view, replacing any existing view of the same name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
