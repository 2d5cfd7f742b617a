"""Interpretable churn baselines for assessing features and benchmarking the random forest."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.frames import (
    explode_structs,
    create_literal_df,
    looked_up,
    named_struct,
)
from tillwright.functions.learning import build_z_score_columns
from tillwright.operators.churn import metrics, splits
from tillwright.operators.churn.features import LABEL, NUMERIC_FEATURES

REVIEW_SCORES = range(1, 6)


def feature_roc_auc(features: DataFrame) -> DataFrame:
    """Compute each numeric feature's univariate ROC AUC; below 0.5, lower values predict churn."""
    feature_structs = (
        named_struct(feature=name, value=F.col(name).cast("double"))
        for name in NUMERIC_FEATURES
    )
    unpivoted = features.select(LABEL, explode_structs(feature_structs)).filter(
        F.isnotnull("value")
    )
    auc_by_feature = metrics.roc_auc(unpivoted, score="value", by=["feature"])
    feature_names = create_literal_df(
        features.sparkSession, zip(NUMERIC_FEATURES), "feature string"
    )
    count_cols = ["churned_rows", "returned_rows"]
    feature_metrics = feature_names.join(auc_by_feature, "feature", "left").fillna(
        0, count_cols
    )
    return feature_metrics.select("feature", *count_cols, "roc_auc")


def review_rule_baseline(features: DataFrame) -> DataFrame:
    """Evaluate the rule "predict churn if ``review_score <= threshold``" at each threshold."""
    threshold_structs = (
        F.struct(
            F.lit(threshold).alias("threshold"),
            *metrics.confusion_counts((F.col("review_score") <= threshold).cast("int")),
        )
        for threshold in REVIEW_SCORES
    )
    returned_metrics = metrics.class_metrics(0)
    churned_metrics = metrics.class_metrics(1)
    confusion_by_threshold = features.agg(
        F.array(*threshold_structs).alias("rules")
    ).select(F.inline("rules"))
    return confusion_by_threshold.withColumns(
        {
            **churned_metrics,
            "accuracy": metrics.accuracy(),
            "macro_recall": (returned_metrics["recall"] + churned_metrics["recall"])
            / 2,
        }
    )


def logistic_odds_ratios(features: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Compute the churn odds ratio for a one standard deviation increase in each feature.

    Fits a class-balanced logistic regression on a materialized feature table, minimising the mean
    log loss plus ``l2_penalty`` times the sum of squared coefficients. The result is empty unless
    both classes are present.
    """
    spark = features.sparkSession
    schema = "term string, odds_ratio double"
    class_weights = splits.compute_class_weights(splits.class_sizes(features, LABEL))
    if len(class_weights) < 2:
        return create_literal_df(spark, [], schema)

    z_score_cols = build_z_score_columns(
        features,
        {name: F.zeroifnull(F.col(name).cast("double")) for name in NUMERIC_FEATURES},
    )
    training_data = features.select(
        LABEL,
        array_to_vector(F.array(*z_score_cols.values())).alias("features"),
        looked_up(LABEL, class_weights).alias("weight"),
    )
    model = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-9,
    ).fit(training_data)
    coefficients = {
        **dict(zip(z_score_cols, model.coefficients)),
        "intercept": model.intercept,
    }
    return create_literal_df(
        spark, [(term, math.exp(value)) for term, value in coefficients.items()], schema
    )
