"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillwright.queries import (
    churn_data,
    churn_model,
    dashboard,
    fulfilment,
    jobs,
    modelling,
    products,
    quality,
    retention,
    revenue,
    segments,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    quality,
    modelling,
    revenue,
    retention,
    segments,
    products,
    fulfilment,
    dashboard,
    churn_data,
    churn_model,
    jobs,
)


def discover_queries(modules: Iterable[ModuleType]) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(_MODULES)


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
