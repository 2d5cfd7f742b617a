"""Train/test splits, cross-validation folds and class weights.

``randomSplit`` and ``sampleBy`` only approximate the requested fractions, and select different rows
when the partitioning changes. Here rows are ordered by a seeded 64-bit hash of their key and split
at an exact rank, so the same data always gives the same splits, even after an executor is lost.
"""

import math
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.frames import create_literal_df, looked_up
from tillwright.functions.learning import SEED
from tillwright.functions.ranking import build_ntile_columns
from tillwright.session import get_shuffle_partitions

# Fraction of rows held out for testing.
TEST_SIZE = 0.2

# Caps the number of bucket counts collected to the driver, regardless of cluster size.
_MAX_BUCKET_BITS = 16

ClassSizes = Mapping[Hashable, int]


def class_sizes(df: DataFrame, label_col: str) -> ClassSizes:
    """Return the number of rows in each class."""
    return dict(df.groupBy(label_col).count().collect())


def allocate_test_sizes(
    class_counts: ClassSizes, test_size: float = TEST_SIZE
) -> dict[Hashable, int]:
    """Return the number of test rows per class for a stratified split.

    The total is rounded up and allocated by largest remainder; ties go to the smaller label.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    total_rows = sum(class_counts.values())
    total_test_rows = math.ceil(total_rows * Fraction(str(test_size)))
    exact_quotas = {
        label: Fraction(total_test_rows * count, total_rows)
        for label, count in class_counts.items()
    }
    test_counts = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    labels_by_remainder = sorted(
        exact_quotas, key=lambda label: (-(exact_quotas[label] % 1), label)
    )
    for label in labels_by_remainder[: total_test_rows - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def _hash_split_keys(keys: Sequence[str], seed: int) -> Column:
    # Spark's hash functions skip nulls, so include a null indicator for each key.
    return F.xxhash64(F.lit(seed), *map(F.isnull, keys), *keys)


def _find_test_hash_thresholds(
    hashes_df: DataFrame, test_size: float
) -> dict[Hashable, int]:
    """Return the largest hash in each class's test set, given (label, hash) rows.

    Hashes are uniformly distributed, so their leading bits divide a class into evenly sized
    buckets, a few per shuffle partition. The bucket counts identify the bucket containing the
    threshold, and only that bucket is sorted.
    """
    bucket_bits = min(
        (4 * get_shuffle_partitions(hashes_df.sparkSession)).bit_length(),
        _MAX_BUCKET_BITS,
    )
    bucketed = hashes_df.toDF("label", "lot").withColumn(
        "bucket", F.shiftright("lot", 64 - bucket_bits)
    )
    bucket_counts = sorted(bucketed.groupBy("bucket", "label").count().collect())

    class_counts = Counter()
    for _, label, row_count in bucket_counts:
        class_counts[label] += row_count
    remaining_quotas = allocate_test_sizes(class_counts, test_size)
    boundary_buckets = {}
    for bucket, label, row_count in bucket_counts:
        if label in boundary_buckets:
            continue
        if row_count < remaining_quotas[label]:
            remaining_quotas[label] -= row_count
        else:
            boundary_buckets[label] = bucket

    thresholds = (
        bucketed.filter(F.col("bucket") == looked_up("label", boundary_buckets))
        .withColumn(
            "nth", F.row_number().over(Window.partitionBy("label").orderBy("lot"))
        )
        .filter(F.col("nth") == looked_up("label", remaining_quotas))
    )
    return dict(thresholds.select("label", "lot").collect())


def stratified_split(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    grouped: bool = False,
) -> DataFrame:
    """Add an ``is_test`` flag to rows identified by ``keys``, preserving the class ratio exactly.

    With ``grouped``, rows of a class may share a key; they then count once and land in the same
    split. The input is scanned three times, so pass a materialized table.
    """
    key_hash = _hash_split_keys(keys, seed)
    hashes_df = df.select(label_col, key_hash)
    thresholds = _find_test_hash_thresholds(
        hashes_df.distinct() if grouped else hashes_df, test_size
    )
    return df.withColumn(
        "is_test", (key_hash <= looked_up(label_col, thresholds)).eqNullSafe(True)
    )


def with_folds(
    df: DataFrame, keys: Sequence[str], folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold``. Rows with equal ``keys`` share a fold; groups are spread evenly."""
    groups = df.select(*keys).distinct()
    return df.withColumns(
        build_ntile_columns(groups, {"fold": _hash_split_keys(keys, seed)}, keys, folds)
    )


def compute_class_weights(class_counts: ClassSizes) -> dict[Hashable, float]:
    """Return per-class sample weights that give every class the same total weight."""
    return {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def balanced_class_weights(
    df: DataFrame, label_col: str, test_size: float = TEST_SIZE
) -> DataFrame:
    """Return per-class ``train_rows`` and :func:`compute_class_weights` for a stratified split."""
    class_counts = class_sizes(df, label_col)
    train_counts = Counter(class_counts) - Counter(
        allocate_test_sizes(class_counts, test_size)
    )
    weight_rows = [
        (label, train_counts[label], weight)
        for label, weight in compute_class_weights(train_counts).items()
    ]
    schema = (
        f"{label_col} {dict(df.dtypes)[label_col]}, train_rows bigint, weight double"
    )
    return create_literal_df(df.sparkSession, sorted(weight_rows), schema)
