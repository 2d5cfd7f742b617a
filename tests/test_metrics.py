"""Test churn model metrics against hand-computed and brute-force results."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests.support import (
    assert_same_rows,
    compute_pairwise_auc,
    force_shuffle_partitions,
)
from tillwright.functions.frames import create_literal_df
from tillwright.operators.churn import metrics, monitoring
from tillwright.operators.churn.features import LABEL, ROW_KEY
from tillwright.operators.churn.metrics import PREDICTION, SCORE
from tillwright.operators.sales import PERSON_KEY


@pytest.fixture(scope="module")
def scores(sample_training):
    return sample_training[1]


@pytest.fixture
def outcomes(spark):
    return lambda *pairs: create_literal_df(
        spark, pairs, f"{LABEL} int, {PREDICTION} int"
    )


def test_classification_metrics_match_hand_computed_values(outcomes):
    scored_df = outcomes((0, 0), (0, 1), *[(1, 0)] * 3, *[(1, 1)] * 5)
    expected = [
        ("Returned", 1 / 4, 1 / 2, 1 / 3, 2),
        ("Churned", 5 / 6, 5 / 8, 5 / 7, 8),
        ("accuracy", None, None, 0.6, 10),
        ("macro avg", 13 / 24, 9 / 16, 11 / 21, 10),
        ("weighted avg", 43 / 60, 0.6, 67 / 105, 10),
    ]
    assert_same_rows(metrics.classification_report(scored_df), expected, ordered=True)
    expected_matrix = [(0, 0, 1, 2), (0, 1, 1, 2), (1, 0, 3, 8), (1, 1, 5, 8)]
    assert_same_rows(metrics.confusion_matrix(scored_df), expected_matrix)


def test_missing_class_yields_zero_metrics_and_null_auc(outcomes):
    scored_df = outcomes((1, 1), (1, 1))
    assert metrics.classification_report(scored_df).first() == ("Returned", 0, 0, 0, 0)
    assert [row.row_count for row in metrics.confusion_matrix(scored_df).collect()] == [
        0,
        0,
        0,
        2,
    ]
    assert_same_rows(metrics.roc_auc(scored_df, PREDICTION), [(None, 2, 0)])


@pytest.mark.parametrize("score", [SCORE, "review_score"])
@pytest.mark.parametrize("ranges", [1, 7])
def test_roc_auc_matches_pairwise_auc_and_spark_evaluator(spark, scores, score, ranges):
    with force_shuffle_partitions(spark, ranges):
        auc = metrics.roc_auc(scores, score).first().roc_auc
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=LABEL, numBins=0
    )
    assert auc == pytest.approx(
        compute_pairwise_auc(scores.select(LABEL, score).collect()), abs=1e-12
    )
    assert auc == pytest.approx(evaluator.evaluate(scores), abs=1e-12)


def test_deciles_split_sorted_scores_evenly(scores):
    sorted_pdf = scores.toPandas().sort_values(
        [SCORE, *ROW_KEY], ascending=[False, True, True, True]
    )
    buckets = (
        sorted_pdf.iloc[indices]
        for indices in np.array_split(range(len(sorted_pdf)), 10)
    )
    deciles = metrics.score_deciles(scores).collect()
    for decile_number, (decile, bucket) in enumerate(
        zip(deciles, buckets, strict=True), start=1
    ):
        churn_rate = bucket[LABEL].mean()
        expected_stats = (
            bucket[LABEL].sum(),
            bucket[SCORE].mean(),
            churn_rate,
            churn_rate / sorted_pdf[LABEL].mean(),
        )
        assert tuple(decile) == pytest.approx(
            (decile_number, len(bucket), *expected_stats)
        )


def test_categories_are_ranked_by_mean_score(scores):
    groups = scores.toPandas().groupby("category")
    expected = [
        (name, len(rows), rows[LABEL].mean(), rows[SCORE].mean())
        for name, rows in groups
    ]
    expected.sort(key=lambda row: -row[-1])
    assert_same_rows(metrics.churn_risk_by_category(scores), expected, ordered=True)


def test_customers_are_ranked_by_max_score_with_null_ids_last_in_ties(spark):
    rows = [("b", 0.2, 1), ("b", 0.9, 1), (None, 0.9, 0), ("a", 0.9, 1), ("c", 0.5, 1)]
    scored_df = create_literal_df(
        spark, rows, f"{PERSON_KEY} string, {SCORE} double, {LABEL} int"
    )
    expected = [(1, "a", 0.9, 1), (2, "b", 0.9, 1), (3, None, 0.9, 0)]
    assert_same_rows(metrics.high_risk_customers(scored_df, k=3), expected)


def test_only_calibrated_scores_approximate_observed_churn_rates(scores):
    bins_pdf = monitoring.calibration_table(scores).toPandas()

    def compute_calibration_error(column: str) -> float:
        return np.average(
            abs(bins_pdf[column] - bins_pdf.observed_churn_rate),
            weights=bins_pdf.row_count,
        )

    assert bins_pdf.row_count.sum() == scores.where("is_test").count()
    assert compute_calibration_error("expected_churn_rate") < 0.05
    assert compute_calibration_error("avg_churn_probability") > 0.2
