"""Helpers that prepare DataFrames for MLlib estimators."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Random seed for all data splits and model fits.
SEED = 42

# Target partition count, adjusted if partitions would be too small or too large.
_DEFAULT_PARTITIONS = 8
_MIN_ROWS_PER_PARTITION = 4_000
ROWS_PER_PARTITION = 50_000

# Each partition reports statistics on every iteration, so cap the count and let partitions grow.
_MAX_PARTITIONS = 20_000


def repartition_deterministically(
    frame: DataFrame,
    keys: Sequence[str],
    row_count: int,
    max_partition_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Repartition and sort deterministically by ``keys``, which must uniquely identify each row.

    MLlib draws random numbers per partition and in row order. This layout makes a seeded fit
    independent of input file splits, cluster size and task retries.
    Partitions hold up to about ``max_partition_rows``; lower it to increase parallelism.
    """
    target_rows = min(
        max(math.ceil(row_count / _DEFAULT_PARTITIONS), _MIN_ROWS_PER_PARTITION),
        max_partition_rows,
    )
    num_partitions = min(math.ceil(row_count / target_rows), _MAX_PARTITIONS)
    return frame.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def build_z_score_columns(
    frame: DataFrame, features: Mapping[str, Column]
) -> dict[str, Column]:
    """Build z-score expressions from each feature's mean and population stddev in ``frame``.

    Constant features become 0. The moments are rounded to ten significant digits, because the
    remaining digits depend on Spark's summation order.
    """
    moments = frame.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in features.values()
        )
    ).first()

    def standardise(
        feature: Column, mean: float, stddev: float, has_variance: bool
    ) -> Column:
        return (
            (feature - float(f"{mean:.10g}")) / float(f"{stddev:.10g}")
            if has_variance
            else F.lit(0.0)
        )

    return {
        name: standardise(features[name], *stats)
        for name, stats in zip(features, moments)
    }
