"""Test that train/test splits and folds have exact sizes and are deterministic."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, force_shuffle_partitions, collect_rows
from tillwright.operators.churn import splits
from tillwright.operators.churn.features import LABEL, ROW_KEY
from tillwright.operators.sales import PERSON_KEY
from tillwright.queries import churn_data


def assert_stratified_split(samples: list[tuple[int, bool]]) -> None:
    """Check per-class test counts in (label, is_test) pairs. Class 0's count is rounded half up."""
    test_count = math.ceil(len(samples) / 5)
    retained = sum(label == 0 for label, _ in samples)
    test_retained = math.floor(
        Fraction(test_count * retained, len(samples) or 1) + Fraction(1, 2)
    )
    actual_counts = Counter(label for label, is_test in samples if is_test)
    assert (actual_counts[0], actual_counts[1]) == (
        test_retained,
        test_count - test_retained,
    )
    assert all(is_test is not None for _, is_test in samples)


def test_split_holds_out_20_percent_of_each_class(spark, any_shop):
    split_df = churn_data.stratified_split(spark, any_shop)
    assert_stratified_split(collect_rows(split_df.select(LABEL, "is_test")))


def test_train_and_test_customers_are_disjoint(spark, any_shop):
    split_df = churn_data.person_level_split(spark, any_shop)
    assignments = set(collect_rows(split_df.select(PERSON_KEY, LABEL, "is_test")))
    assert len(assignments) == len({customer for customer, _, _ in assignments})
    assert_stratified_split([(label, is_test) for _, label, is_test in assignments])


@pytest.mark.parametrize(("returners", "churners"), [(0, 1), (6, 0), (1, 1), (3, 9)])
def test_split_handles_single_class_and_rounding_ties(spark, returners, churners):
    df = spark.range(returners + churners).selectExpr(
        "id", f"int(id >= {returners}) AS label"
    )
    split_df = splits.stratified_split(df, "label", ["id"])
    assert_stratified_split(collect_rows(split_df.select("label", "is_test")))


def test_split_depends_on_seed_but_not_partitioning(spark, sample_features):
    def get_test_keys(df, seed: int) -> list[tuple]:
        split_df = splits.stratified_split(df, LABEL, ROW_KEY, seed=seed)
        return collect_rows(split_df.filter("is_test").select(*ROW_KEY))

    baseline_keys = get_test_keys(sample_features, seed=42)
    with force_shuffle_partitions(spark, 11):
        assert_same_rows(
            get_test_keys(sample_features.repartition(5), seed=42), baseline_keys
        )
    overlap = set(baseline_keys) & set(get_test_keys(sample_features, seed=43))
    assert 0.14 < len(overlap) / len(baseline_keys) < 0.26


def test_split_is_independent_of_dates_and_features(sample_training):
    _, scores_df = sample_training
    for predicate in (
        "year(purchase_date) < 2024",
        "total_price < 80",
        "category < 'M'",
    ):
        fractions = (
            scores_df.groupBy(F.expr(predicate))
            .agg(F.expr("avg(int(is_test))"))
            .collect()
        )
        assert all(0.14 < fraction < 0.26 for _, fraction in fractions)


def test_customers_are_assigned_evenly_to_folds(messy_features):
    assignments = set(
        collect_rows(
            splits.with_folds(messy_features, [PERSON_KEY], 3).select(
                PERSON_KEY, "fold"
            )
        )
    )
    fold_sizes = Counter(fold for _, fold in assignments)
    assert len(assignments) == len(dict(assignments))
    assert sorted(fold_sizes) == [1, 2, 3]
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_split_rejects_invalid_test_size(messy_features):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.stratified_split(messy_features, LABEL, ROW_KEY, test_size=1)
