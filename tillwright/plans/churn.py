"""Churn model training, evaluation, persistence and batch scoring."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.concurrency import run_concurrently
from tillwright.operators.churn import forest, metrics
from tillwright.operators.churn.features import (
    LABEL,
    ROW_KEY,
    churn_features,
    churn_rate,
)
from tillwright.plans.load import read_star
from tillwright.sources.csv_files import export_csv
from tillwright.sources.models import load_model, save_model
from tillwright.sources.raw import read_reviews
from tillwright.sources.scratch import materialize
from tillwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCORES_EXPORT = "churn_scores"
NEW_BUYERS_EXPORT = "new_buyer_scores"

# Score export columns, in the order the dashboard expects.
SCORE_COLUMNS = (
    "unique_customer_id",
    "total_price",
    "total_freight",
    "delivery_days",
    "days_early_or_late",
    "review_score",
    "item_count",
    "category",
    "seller_state",
    "churned",
    "churn_probability",
    "churn_prediction",
)


def read_features(
    spark: SparkSession, warehouse_dir: str, reviews_path: str
) -> DataFrame:
    """Materialize churn features from the warehouse and a reviews export as a scratch table."""
    star = read_star(Warehouse(spark, warehouse_dir))
    return materialize(
        churn_features(star, read_reviews(spark, reviews_path)), "churn-features"
    )


def run_churn_model(
    spark: SparkSession,
    warehouse_dir: str,
    reviews_path: str,
    model_dir: str,
    output_dir: str,
) -> DataFrame:
    """Train and save the random forest, then export its metrics and a score for every feature row.

    Evaluation uses only the test set. Returns all scores, with test rows flagged by ``is_test``.
    """
    features = read_features(spark, warehouse_dir, reviews_path)
    log.info(
        "Training on %d feature rows, %s%% of them churned",
        *churn_rate(features).first()
    )
    model, predictions = forest.train_with_holdout(features)
    save_model(spark, model, model_dir)

    scores = materialize(predictions.select(*SCORE_COLUMNS, "is_test"), "churn-scores")
    test_scores = scores.filter("is_test")
    exports = {
        SCORES_EXPORT: scores.drop("is_test"),
        "churn_rate": churn_rate(features),
        "churn_classification_report": metrics.classification_report(test_scores),
        "churn_roc_auc": metrics.roc_auc(test_scores),
        "churn_confusion_matrix": metrics.confusion_matrix(test_scores),
        "churn_feature_importance": forest.feature_importance(spark, model),
    }
    run_concurrently(
        spark, exports, lambda name: export_csv(exports[name], output_dir, name)
    )
    return scores


def train_on_earlier_buyers(features: DataFrame, cutoff: date, model_dir: str) -> None:
    """Train and save a model on customers acquired on or before ``cutoff``, with no holdout set."""
    model = forest.train_churn_model(features.filter(F.col("purchase_date") <= cutoff))
    save_model(features.sparkSession, model, model_dir)


def score_new_buyers(
    features: DataFrame, cutoff: date, model_dir: str, output_dir: str
) -> DataFrame:
    """Export and return the saved model's scores for customers acquired after ``cutoff``."""
    model = load_model(features.sparkSession, model_dir)
    predictions = forest.churn_scores(
        model, features.filter(F.col("purchase_date") > cutoff)
    )
    columns = [*ROW_KEY, "purchase_date", LABEL, metrics.SCORE, metrics.PREDICTION]
    scores = materialize(predictions.select(*columns), "churn-scores")
    export_csv(scores, output_dir, NEW_BUYERS_EXPORT)
    return scores
