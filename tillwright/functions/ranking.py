"""Exact ranks, ntiles and medians for groups that are too large for one task.

``ntile``, ``row_number`` and ``median`` shuffle an entire group to one partition. These functions
find only the few keys at the target ranks:

1. Range-partition the keys and compute each range's row count, minimum key and maximum key.
2. Use the cumulative counts to find the ranges that contain a target rank.
3. Rank the keys within those ranges' bounds and select the target positions.

Step 3 selects rows by key comparison, not by partition ID. The result is therefore independent
of the range boundaries that Spark samples, and no checkpoint is needed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillwright.functions.frames import explode_structs, named_struct
from tillwright.functions.joins import join_skewed
from tillwright.session import get_shuffle_partitions

RankSelector = Callable[[Column], Column]

# Use enough ranges that those containing a cut point cover only a small fraction of the keys.
_MIN_RANGES = 64


def sort_key(value: Column, tie_break: Sequence[str]) -> Column:
    """Build a struct that sorts by ``value``, then by the ``tie_break`` columns with nulls last."""
    fields = {"value": value}
    for position, name in enumerate(tie_break):
        fields[f"is_null_{position}"] = F.isnull(name)
        fields[f"tie_{position}"] = F.col(name)
    return named_struct(**fields)


def assign_range_ids(
    frame: DataFrame, sort_cols: Sequence[str], at_least: int = 1
) -> DataFrame:
    """Range-partition by ``sort_cols`` and add the partition ID as ``range_id``.

    Range boundaries are sampled, so use the result in only one branch of a query plan.
    """
    if at_least > get_shuffle_partitions(frame.sparkSession):
        partitioned = frame.repartitionByRange(at_least, *sort_cols)
    else:
        partitioned = frame.repartitionByRange(*sort_cols)
    return partitioned.withColumn("range_id", F.spark_partition_id())


def _find_ranges_for_ranks(
    partitioned_keys: DataFrame, by: Sequence[str], rank_selector: RankSelector
) -> DataFrame:
    """Return the bounds of ranges containing target ranks, with the ranks' local ``positions``."""
    ranges = partitioned_keys.groupBy(*by, "range_id").agg(
        F.count("*").alias("size"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    group_window = Window.partitionBy(*by)
    range_stats = ranges.select(
        "*",
        F.sum("size").over(group_window).alias("total"),
        (F.sum("size").over(group_window.orderBy("range_id")) - F.col("size")).alias(
            "before"
        ),
    )
    offsets = F.transform(
        rank_selector(F.col("total")), lambda rank: rank - F.col("before")
    )
    positions = F.filter(offsets, lambda offset: offset.between(1, F.col("size")))
    return range_stats.select(
        *by, "range_id", "low", "high", positions.alias("positions")
    ).filter(F.size("positions") > 0)


def _select_keys_at_positions(
    keys: DataFrame, ranges: DataFrame, by: Sequence[str]
) -> DataFrame:
    keys_in_range = join_skewed(keys, ranges, by).filter(
        F.expr("key BETWEEN low AND high")
    )
    position = F.row_number().over(Window.partitionBy(*by, "range_id").orderBy("key"))
    return (
        keys_in_range.withColumn("position", position)
        .filter(F.array_contains("positions", F.col("position")))
        .select(*by, "key")
    )


def select_keys_at_ranks(
    keys: DataFrame, by: Sequence[str], rank_selector: RankSelector
) -> DataFrame:
    """Select the keys at the given ranks within each ``by`` group, ranked by the ``key`` column.

    ``rank_selector`` maps a group's size to an array of 1-based ranks. Keys must be unique
    within a group; use :func:`sort_key` to break ties.
    """
    return _select_keys_at_positions(
        keys,
        _find_ranges_for_ranks(assign_range_ids(keys, [*by, "key"]), by, rank_selector),
        by,
    )


def _key_literal(key: Row, key_type: DataType) -> Column:
    return F.struct(*map(F.lit, key)).cast(key_type)


def collect_cut_points(
    keys: DataFrame, by: str, rank_selector: RankSelector
) -> list[tuple[object, Column]]:
    """Collect (group, key literal) pairs for a few groups, as in :func:`select_keys_at_ranks`.

    Both the broadcast and the collected result contain at most one row per group and rank.
    """
    partitioned_keys = assign_range_ids(keys, [by, "key"], at_least=_MIN_RANGES)
    cut_points = _select_keys_at_positions(
        keys,
        F.broadcast(_find_ranges_for_ranks(partitioned_keys, [by], rank_selector)),
        [by],
    )
    key_type = keys.schema["key"].dataType
    return [(group, _key_literal(key, key_type)) for group, key in cut_points.collect()]


def build_ntile_columns(
    population: DataFrame,
    measures: Mapping[str, Column],
    tie_break: Sequence[str],
    tiles: int,
) -> dict[str, Column]:
    """Build an expression per measure equivalent to ``ntile(tiles)`` over the whole population.

    Rows are ordered by the measure, then by ``tie_break``, which must uniquely identify them. Rows
    with a null measure are not ranked and get a null tile. All measures must have the same type and
    are computed together. The population is scanned three times, so it should be cheap to read.
    """
    sort_keys = {
        name: sort_key(measure, tie_break) for name, measure in measures.items()
    }
    keys = population.select(
        explode_structs(
            named_struct(measure=name, key=key) for name, key in sort_keys.items()
        )
    ).filter(F.col("key.value").isNotNull())

    def get_boundary_ranks(group_size: Column) -> Column:
        base_size = F.call_function("div", group_size, F.lit(tiles))
        remainder = group_size % tiles
        return F.array(
            *(
                base_size * tile + F.least(remainder, F.lit(tile))
                for tile in range(1, tiles)
            )
        )

    tile_numbers = dict.fromkeys(measures, F.lit(1))
    for name, cut_point in collect_cut_points(keys, "measure", get_boundary_ranks):
        tile_numbers[name] += (sort_keys[name] > cut_point).cast("int")
    return {
        name: F.when(measures[name].isNotNull(), tile)
        for name, tile in tile_numbers.items()
    }


def compute_exact_medians(
    frame: DataFrame, by: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact median of each numeric column per ``by`` group, for groups of any size.

    Rows must be distinct and ``columns`` must not contain nulls.
    """

    def build_key(name: str) -> Column:
        return sort_key(F.col(name), [other for other in columns if other != name])

    def get_median_ranks(group_size: Column) -> Column:
        return F.array(F.shiftright(group_size + 1, 1), F.shiftright(group_size, 1) + 1)

    keys = frame.select(
        by,
        explode_structs(
            named_struct(measure=name, key=build_key(name)) for name in columns
        ),
    )
    median_keys = select_keys_at_ranks(keys, [by, "measure"], get_median_ranks)
    return median_keys.groupBy(by).agg(
        *(
            F.avg(F.when(F.col("measure") == name, F.col("key.value"))).alias(name)
            for name in columns
        )
    )
