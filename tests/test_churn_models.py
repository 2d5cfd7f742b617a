"""Tests for the quality and reproducibility of the random forest and logistic baseline."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    compute_pairwise_auc,
    force_shuffle_partitions,
    collect_rows,
)
from tillwright.operators.churn import baselines, forest, metrics
from tillwright.operators.churn.depths import scores_by_depth
from tillwright.operators.churn.encoding import MODEL_FEATURES
from tillwright.operators.churn.features import LABEL, NUMERIC_FEATURES, ROW_KEY
from tillwright.operators.churn.metrics import SCORE
from tillwright.queries import churn_model, jobs
from tillwright.sources.models import load_model, save_model

pytestmark = pytest.mark.slow

PREDICTIVE_FEATURES = ("delivery_days", "days_early_or_late", "review_score")


def test_forest_beats_chance_on_holdout_set(sample_training):
    model, scores = sample_training
    holdout_df = scores.where("is_test")
    report = {
        row.label: row for row in metrics.classification_report(holdout_df).collect()
    }
    assert 0.6 < compute_pairwise_auc(holdout_df.select(LABEL, SCORE).collect()) < 0.9
    assert report["macro avg"].recall >= 0.55
    assert metrics.high_risk_customers(scores).where(f"{LABEL} = 1").count() >= 92
    assert (model.stages[-1].getNumTrees, model.stages[-1].getMaxDepth()) == (100, 6)


def test_forest_learns_synthetic_label_from_messy_data(spark, messy_features):
    relabelled_df = messy_features.withColumn(LABEL, F.expr("int(review_score <= 3)"))
    model, scores = forest.train_with_holdout(relabelled_df)
    assert (
        compute_pairwise_auc(scores.where("is_test").select(LABEL, SCORE).collect())
        > 0.99
    )
    assert forest.feature_importance(spark, model).first().feature == "review_score"


@pytest.mark.parametrize("categories", [10, 300])
def test_max_bins_is_independent_of_category_cardinality(sample_features, categories):
    df = sample_features.withColumn(
        "category", F.expr(f"hex(crc32(order_id) % {categories})")
    )
    assert (
        forest.train_churn_model(df, max_depth=1).stages[-1].getMaxBins()
        == forest.MAX_BINS
    )


def test_importances_sum_to_one_and_rank_predictive_feature_first(
    spark, sample_training
):
    names, importances, ranks = zip(
        *forest.feature_importance(spark, sample_training[0]).collect()
    )
    assert sorted(names) == sorted(MODEL_FEATURES)
    assert names[0] in PREDICTIVE_FEATURES
    assert sum(importances) == pytest.approx(1)
    assert (list(importances), ranks) == (
        sorted(importances, reverse=True),
        tuple(range(1, 9)),
    )


def test_scores_are_independent_of_partitioning(
    spark, sample_features, sample_training
):
    with force_shuffle_partitions(spark, 3):
        _, repartitioned_scores = forest.train_with_holdout(
            sample_features.repartition(5)
        )
    assert collect_rows(repartitioned_scores) == collect_rows(sample_training[1])


def test_reloaded_model_matches_original_and_handles_unseen_categories(
    spark, tmp_path, sample_training, messy_features
):
    with pytest.raises(FileNotFoundError):
        load_model(spark, tmp_path)
    model, _ = sample_training
    save_model(spark, forest.train_churn_model(messy_features, max_depth=1), tmp_path)
    save_model(spark, model, tmp_path)

    unseen_df = messy_features.withColumn(
        "category", F.concat(F.lit("new "), "category")
    )
    scores = forest.churn_scores(load_model(spark, tmp_path), unseen_df)
    assert collect_rows(scores) == collect_rows(forest.churn_scores(model, unseen_df))
    assert scores.where(F.col(SCORE).between(0, 1)).count() == unseen_df.count()


def test_model_trained_on_earlier_buyers_ranks_recent_buyers(
    spark, sample_shop, sample_features
):
    scores = jobs.saved_model_scoring(spark, sample_shop)
    rows = sample_features.select(*ROW_KEY, "purchase_date").collect()
    latest_date = max(row.purchase_date for row in rows)
    recent_rows = [row for row in rows if (latest_date - row.purchase_date).days < 180]
    assert_same_rows(scores.select(*ROW_KEY, "purchase_date"), recent_rows)
    assert 0.58 < compute_pairwise_auc(scores.select(LABEL, SCORE).collect()) < 0.9


@pytest.mark.parametrize("label", [0, 1])
def test_forest_trained_on_single_class_predicts_that_class(messy_features, label):
    model = forest.train_churn_model(messy_features.where(F.col(LABEL) == label))
    scores = forest.churn_scores(model, messy_features).select(SCORE)
    assert collect_rows(scores.distinct()) == [(label,)]


def test_tuning_validates_each_row_once_per_depth_and_flags_best_depth(
    spark, sample_shop
):
    trials = churn_model.churn_model_tuning(spark, sample_shop).toPandas()
    by_depth = trials.groupby("max_depth")
    assert by_depth.fold.apply(sorted).to_dict() == dict.fromkeys([3, 6, 9], [1, 2, 3])
    assert (by_depth.validation_rows.transform("sum") == trials.feature_rows).all()
    assert trials.roc_auc.between(0.55, 0.9).all()
    assert (
        trials.is_best == (trials.max_depth == by_depth.roc_auc.mean().idxmax())
    ).all()


def test_tuning_fits_one_forest_per_fold(monkeypatch, messy_features):
    fitted_depths = []
    original_fit = RandomForestClassifier.fit

    def fit_spy(classifier, df):
        fitted_depths.append(classifier.getMaxDepth())
        return original_fit(classifier, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    assert forest.tune_depth(messy_features, depths=(2, 1), folds=2).count() == 4
    assert fitted_depths == [2, 2]


def test_truncated_forest_matches_forest_trained_at_same_depth(sample_features):
    models = {
        d: forest.train_churn_model(sample_features, max_depth=d) for d in (3, 6, 9)
    }
    scored_df = scores_by_depth(models[9], sample_features, list(models))
    actual = {
        row[:-1]: row.scores for row in scored_df.select(*ROW_KEY, "scores").collect()
    }
    for depth, model in models.items():
        rows = (
            forest.churn_scores(model, sample_features)
            .select(*ROW_KEY, SCORE)
            .collect()
        )
        assert {key: actual[key][depth] for key in actual} == {
            row[:-1]: row[-1] for row in rows
        }


@pytest.mark.parametrize("table", ["sample_features", "messy_features"])
def test_odds_ratios_match_newton_method_solution(request, table):
    features = request.getfixturevalue(table)
    pdf = features.toPandas()
    labels = pdf[LABEL].to_numpy()
    values = pdf[list(NUMERIC_FEATURES)].astype(float).fillna(0)
    design = np.column_stack(
        [(values - values.mean()) / values.std(ddof=0), np.ones(len(pdf))]
    )
    weights = 1 / (2 * np.bincount(labels)[labels])
    ridge = np.diag([0.01] * len(NUMERIC_FEATURES) + [0])
    coefs = np.zeros(design.shape[1])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (weights * (probabilities - labels)) + ridge @ coefs
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities)) @ design + ridge
        )
        coefs -= np.linalg.solve(hessian, gradient)

    expected = dict(zip([*NUMERIC_FEATURES, "intercept"], np.exp(coefs)))
    ratios = dict(baselines.logistic_odds_ratios(features).collect())
    assert ratios == pytest.approx(expected, rel=1e-5)


def test_odds_ratios_handle_constant_feature_and_single_class(messy_features):
    ratios = baselines.logistic_odds_ratios(
        messy_features.withColumn("item_count", F.lit(2))
    )
    assert dict(ratios.collect())["item_count"] == 1
    assert baselines.logistic_odds_ratios(
        messy_features.where(f"{LABEL} = 1")
    ).isEmpty()
