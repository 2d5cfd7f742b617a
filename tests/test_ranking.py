"""Verify that distributed ntiles and medians match the results of a global sort."""

import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, force_shuffle_partitions
from tillwright.functions.ranking import compute_exact_medians, build_ntile_columns


def people(spark, size: int):
    """Build a DataFrame with many tied values. The first ID is null and the second is empty."""
    rng = random.Random(size)
    ids = [None, "", "é", "Z", *(f"p{n}" for n in range(size))][:size]
    values = [rng.choice([1.0, 1.0, 1.0, -0.5, rng.random()]) for _ in ids]
    table = pa.table(
        {"id": pa.array(ids, pa.string()), "value": pa.array(values, pa.float64())}
    )
    return spark.createDataFrame(table)


@pytest.mark.parametrize(
    ("size", "tiles", "ranges"),
    [
        (0, 4, 4),
        (1, 4, 4),
        (3, 4, 17),
        (5, 4, 4),
        (402, 4, 1),
        (403, 4, 17),
        (997, 10, 17),
    ],
)
def test_distributed_ntile_matches_builtin_ntile(spark, size, tiles, ranges):
    df = people(spark, size)
    sort_exprs = {"rising": F.col("value"), "falling": -F.col("value")}
    builtin_ntiles = {
        name: F.ntile(tiles).over(Window.orderBy(sort_expr, F.asc_nulls_last("id")))
        for name, sort_expr in sort_exprs.items()
    }
    with force_shuffle_partitions(spark, ranges):
        distributed_ntiles = build_ntile_columns(df, sort_exprs, ["id"], tiles)
    assert_same_rows(df.withColumns(distributed_ntiles), df.withColumns(builtin_ntiles))


def test_ntile_excludes_null_values_from_ranking(spark):
    df = spark.range(8).withColumn("value", F.when(F.col("id") % 2 == 1, F.col("id")))
    ntile_df = df.withColumns(
        build_ntile_columns(df, {"tile": F.col("value")}, ["id"], tiles=2)
    )
    assert [row.tile for row in ntile_df.orderBy("id").collect()] == [None, 1] * 2 + [
        None,
        2,
    ] * 2


@pytest.mark.parametrize("ranges", [1, 13])
def test_medians_are_exact_across_group_sizes(spark, ranges):
    rng = random.Random(3)
    groups = {
        name: {(float(rng.randrange(9)), rng.uniform(-90, 90)) for _ in range(size)}
        for name, size in {"one": 1, "two": 2, "odd": 31, "hot": 900, None: 4}.items()
    }
    points = [(name, *point) for name, group in groups.items() for point in group]
    df = spark.createDataFrame(points, "name string, x double, y double")
    expected = [
        (name, *map(statistics.median, zip(*group))) for name, group in groups.items()
    ]
    with force_shuffle_partitions(spark, ranges):
        assert_same_rows(compute_exact_medians(df, "name", ["x", "y"]), expected)
