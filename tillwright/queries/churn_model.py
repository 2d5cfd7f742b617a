"""Churn model scoring and evaluation queries. Each query trains its own model reproducibly.

To get several outputs from one training run, use ``tillwright.plans.churn``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.frames import cast_decimals_to_double
from tillwright.operators.churn import baselines, forest, metrics, monitoring
from tillwright.plans.churn import SCORE_COLUMNS
from tillwright.queries.inputs import materialize_churn_features
from tillwright.sources.scratch import materialize


def _all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = forest.train_with_holdout(materialize_churn_features(spark, data_dir))
    return scores


def _held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _all_scores(spark, data_dir).filter("is_test")


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature row with its churn probability and predicted class."""
    return cast_decimals_to_double(_all_scores(spark, data_dir).select(*SCORE_COLUMNS))


def churn_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1 on the test set, with accuracy and averages."""
    return metrics.classification_report(_held_out_scores(spark, data_dir))


def churn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's confusion matrix on the test set."""
    return metrics.confusion_matrix(_held_out_scores(spark, data_dir))


def churn_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's ROC AUC on the test set."""
    return metrics.roc_auc(_held_out_scores(spark, data_dir))


def churn_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed churn by score decile on the test set, highest scores first."""
    return metrics.score_deciles(
        materialize(_held_out_scores(spark, data_dir), "churn-scores")
    )


def churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and observed churn rates for each score bin on the test set."""
    return monitoring.calibration_table(_all_scores(spark, data_dir))


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances."""
    model, _ = forest.train_with_holdout(materialize_churn_features(spark, data_dir))
    return forest.feature_importance(spark, model)


def churn_risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by the mean churn score of customers whose first order included them."""
    return metrics.churn_risk_by_category(_all_scores(spark, data_dir))


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 customers with the highest churn risk."""
    return metrics.high_risk_customers(_all_scores(spark, data_dir))


def churn_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ROC AUC at tree depths 3, 6 and 9, using 3-fold cross-validation grouped by customer."""
    return forest.tune_depth(materialize_churn_features(spark, data_dir))


def churn_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression baseline and return the odds ratio of each numeric feature."""
    return baselines.logistic_odds_ratios(materialize_churn_features(spark, data_dir))
