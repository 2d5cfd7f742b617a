"""Test model queries against brute-force results for the messy shop, and on empty input."""

from collections import Counter

import numpy as np
import pytest

from tests.support import assert_same_rows, compute_pairwise_auc
from tillwright.operators.churn import forest
from tillwright.operators.churn.features import LABEL, ROW_KEY
from tillwright.operators.churn.metrics import SCORE
from tillwright.queries import churn_model
from tillwright.queries.catalogue import discover_queries

MODEL_QUERIES = discover_queries([churn_model])

# Row counts for queries that return rows even when there are no orders.
EXPECTED_ROW_COUNTS = {
    "churn_classification_report": 5,
    "churn_confusion_matrix": 4,
    "churn_feature_importance": 8,
    "churn_model_tuning": 9,
    "churn_roc_auc": 1,
}


@pytest.fixture(scope="module")
def training(messy_features):
    return forest.train_with_holdout(messy_features)


@pytest.fixture(scope="module")
def scores(training) -> list:
    return training[1].collect()


@pytest.fixture(scope="module")
def held_out(scores) -> list:
    return [row for row in scores if row.is_test]


@pytest.fixture
def run(spark, messy_shop, training, monkeypatch):
    """Return a query runner for the messy shop that reuses one model to avoid retraining."""
    monkeypatch.setattr(forest, "train_with_holdout", lambda _: training)
    return lambda name: MODEL_QUERIES[name](spark, messy_shop)


def test_scores_all_rows_and_predicts_churn_above_threshold(run, scores):
    result_df = run("churn_scores").select(*ROW_KEY, "churn_prediction")
    expected = [
        (*(row[name] for name in ROW_KEY), int(row[SCORE] > 0.5)) for row in scores
    ]
    assert_same_rows(result_df, expected)


def test_classification_metrics_use_only_holdout_rows(run, held_out):
    confusion_counts = Counter((row[LABEL], row.churn_prediction) for row in held_out)
    class_counts = Counter(row[LABEL] for row in held_out)
    expected = [
        (label, pred, confusion_counts[label, pred], class_counts[label])
        for label in (0, 1)
        for pred in (0, 1)
    ]
    assert_same_rows(run("churn_confusion_matrix"), expected)

    report = {row.label: row for row in run("churn_classification_report").collect()}
    assert report["Returned"].recall == pytest.approx(
        confusion_counts[0, 0] / class_counts[0]
    )
    assert report["accuracy"].f1 == pytest.approx(
        (confusion_counts[0, 0] + confusion_counts[1, 1]) / len(held_out)
    )


def test_roc_auc_uses_holdout_probabilities(run, held_out):
    auc, churned_count, returned_count = run("churn_roc_auc").first()
    assert auc == pytest.approx(
        compute_pairwise_auc((row[LABEL], row[SCORE]) for row in held_out)
    )
    assert churned_count + returned_count == len(held_out)


def test_deciles_and_calibration_bins_cover_holdout_rows(run, held_out):
    scores_desc = sorted((row[SCORE] for row in held_out), reverse=True)
    expected_deciles = [
        (len(bucket), bucket.mean()) for bucket in np.array_split(scores_desc, 10)
    ]
    deciles_df = run("churn_score_deciles").select("row_count", "avg_churn_probability")
    assert_same_rows(deciles_df, expected_deciles, ordered=True)
    bin_counts = Counter(int(score * 10) / 10 for score in scores_desc)
    assert_same_rows(
        run("churn_calibration").select("score_from", "row_count"), bin_counts.items()
    )


def test_risk_reports_use_all_rows(run, scores):
    category_counts = Counter(row.category for row in scores)
    category_risk_df = run("churn_risk_by_category").select("category", "row_count")
    assert_same_rows(category_risk_df, category_counts.items())

    sorted_rows = sorted(scores, key=lambda row: row[SCORE])
    max_scores = {row.unique_customer_id: row[SCORE] for row in sorted_rows}
    ranked = sorted(
        max_scores.items(), key=lambda pair: (-pair[1], pair[0] is None, pair[0])
    )
    high_risk_df = (
        run("high_risk_customers")
        .orderBy("position")
        .select("unique_customer_id", SCORE)
    )
    assert_same_rows(high_risk_df, ranked[:100], ordered=True)


@pytest.mark.slow
@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_query_handles_empty_input(spark, empty_shop, name):
    assert len(
        MODEL_QUERIES[name](spark, empty_shop).collect()
    ) == EXPECTED_ROW_COUNTS.get(name, 0)
