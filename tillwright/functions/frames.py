"""Small DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

Aggregators = Mapping[str, Callable[[str], Column]]


def quoted(column: str) -> str:
    """Quote a column name as a Spark identifier, since file headers may contain any character."""
    return f"`{column.replace('`', '``')}`"


def union_labelled(frames: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's key as a leading ``label_col``."""
    labelled = (
        frame.select(F.lit(label).alias(label_col), "*")
        for label, frame in frames.items()
    )
    return reduce(lambda acc, frame: acc.unionByName(frame), labelled)


def named_struct(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def looked_up(column: str, mapping: Mapping[object, object]) -> Column:
    """Look up the column's value in a small mapping, returning null for missing keys."""
    cases = (F.when(F.col(column) == key, value) for key, value in mapping.items())
    return F.coalesce(*cases, F.lit(None))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one output row per struct."""
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small literal DataFrame without the Python worker that ``createDataFrame`` needs."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        F.inline(records.cast(f"array<struct<{schema}>>"))
    )


def roll_up(
    frame: DataFrame, keys: Sequence[str], aggregators: Aggregators
) -> DataFrame:
    """Aggregate by ``keys``, preserving column names so the result can be re-aggregated."""
    return frame.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregators.items())
    )


def fill_gaps(
    series: DataFrame,
    index_col: str,
    value_col: str,
    by: Sequence[str] = (),
    last: Column | None = None,
) -> DataFrame:
    """Fill gaps in a short series by adding a zero-valued row for each missing integer index.

    Each ``by`` group spans its minimum index to its maximum, or to ``last`` if provided.
    """
    next_index = F.lead(index_col).over(Window.partitionBy(*by).orderBy(index_col))
    end_index = F.coalesce(next_index - 1, F.col(index_col) if last is None else last)
    exploded = series.withColumn("_until", end_index).select(
        *by,
        value_col,
        F.posexplode(F.sequence(index_col, "_until")).alias("_gap", index_col),
    )
    filled_value = F.when(F.col("_gap") == 0, F.col(value_col)).otherwise(0)
    return exploded.select(*by, index_col, filled_value.alias(value_col))


def cast_decimals_to_double(frame: DataFrame) -> DataFrame:
    """Cast a final result's decimal columns to double, for tools that prefer floating point."""
    decimal_cols = [
        field.name for field in frame.schema if isinstance(field.dataType, DecimalType)
    ]
    return frame.withColumns(
        {name: F.col(name).cast("double") for name in decimal_cols}
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
