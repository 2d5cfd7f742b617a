"""Training, scoring and depth tuning for the churn random forest."""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import window_sum
from tillwright.functions.concurrency import run_concurrently
from tillwright.functions.frames import (
    cached,
    create_literal_df,
    looked_up,
    union_labelled,
)
from tillwright.functions.learning import (
    ROWS_PER_PARTITION,
    SEED,
    repartition_deterministically,
)
from tillwright.operators.churn import metrics, splits
from tillwright.operators.churn.depths import scores_by_depth
from tillwright.operators.churn.encoding import MODEL_FEATURES, fit_encoder
from tillwright.operators.churn.features import LABEL, ROW_KEY
from tillwright.operators.sales import PERSON_KEY
from tillwright.sources.scratch import materialize

log = logging.getLogger(__name__)

# Random forest hyperparameters.
TREES = 100
MAX_DEPTH = 6
# Candidate features per split: the square root of the eight features, rounded down.
FEATURES_PER_SPLIT = "2"
# Number of quantile bins used to find split thresholds for each feature, including category codes.
MAX_BINS = 128

# Rows scoring above this threshold are predicted to churn.
DECISION_THRESHOLD = 0.5

# Weights quantized to this step sum without rounding error, so the trees do not depend on the order
# in which the executors' partial sums are merged.
_WEIGHT_STEP = 2.0**-20

# Similar rows follow the same tree paths, so sorting them together speeds up training.
_TRAINING_ORDER = (
    "review_score",
    "item_count",
    "days_early_or_late",
    "delivery_days",
    *ROW_KEY,
)

# Label metadata that declares two classes to MLlib, even if the training data contains only one.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _prepare_training_data(
    train_df: DataFrame,
    class_counts: splits.ClassSizes,
    encoder: PipelineModel,
    rows_per_partition: int,
) -> DataFrame:
    """Return the label, weight and feature vector of each training row in deterministic order."""
    class_weights = {
        label: round(weight / _WEIGHT_STEP) * _WEIGHT_STEP
        for label, weight in splits.compute_class_weights(class_counts).items()
    }
    repartitioned = repartition_deterministically(
        train_df, _TRAINING_ORDER, sum(class_counts.values()), rows_per_partition
    )
    encoded = encoder.transform(repartitioned)
    return encoded.select(
        LABEL, looked_up(LABEL, class_weights).alias("weight"), "features"
    )


def _build_placeholder_training_data(spark: SparkSession) -> DataFrame:
    """Build two rows that differ only in label, so the fitted forest always predicts 0.5."""
    log.warning(
        "No feature rows to learn from: the model will give every row a score of 0.5"
    )
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(MODEL_FEATURES)))
    training_data = create_literal_df(
        spark, [(0, 1.0), (1, 1.0)], f"{LABEL} int, weight double"
    )
    return training_data.withColumn("features", zero_vector)


def train_churn_model(
    train_df: DataFrame,
    encoder: PipelineModel | None = None,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> PipelineModel:
    """Fit a class-balanced random forest and return a pipeline of the encoder and the forest.

    If no ``encoder`` is given, one is fitted on ``train_df``. Training is deterministic for the
    same rows. Because the classes are weighted equally, the probabilities rank customers by risk
    but are not calibrated to the observed churn rate.

    ``max_bins`` sets the split granularity regardless of the data; if there are more categories
    than bins, adjacent codes share a bin. ``rows_per_partition`` limits the rows per training task.
    """
    encoder = encoder or fit_encoder(train_df)
    class_counts = splits.class_sizes(train_df, LABEL)
    if class_counts:
        training_data = _prepare_training_data(
            train_df, class_counts, encoder, rows_per_partition
        )
    else:
        training_data = _build_placeholder_training_data(train_df.sparkSession)
    classifier = RandomForestClassifier(
        labelCol=LABEL,
        weightCol="weight",
        numTrees=TREES,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy=FEATURES_PER_SPLIT,
        bootstrap=bool(class_counts),
        seed=SEED,
    )
    with cached(training_data.withMetadata(LABEL, _TWO_CLASSES)) as cached_df:
        forest = classifier.fit(cached_df)
    # Copying drops the training summary, which would serialize the session into every scoring task.
    return PipelineModel([*encoder.stages, forest.copy()])


def churn_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``churn_probability`` and the binary ``churn_prediction`` to feature rows."""
    probability = vector_to_array("probability")[1].alias(metrics.SCORE)
    prediction = (F.col(metrics.SCORE) > DECISION_THRESHOLD).cast("int")
    scored = model.transform(features).select(*features.columns, probability)
    return scored.withColumn(metrics.PREDICTION, prediction)


def train_with_holdout(features: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Train on 80% of a materialized feature table; return the model and scores for all rows.

    ``is_test`` flags the holdout rows. Evaluate the model on those only.
    """
    split_df = splits.stratified_split(features, LABEL, ROW_KEY)
    model = train_churn_model(split_df.filter("NOT is_test"), fit_encoder(features))
    return model, churn_scores(model, split_df)


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's normalized Gini importance in descending order."""
    importances = dict(
        zip(MODEL_FEATURES, model.stages[-1].featureImportances.toArray().tolist())
    )
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], position)
        for position, name in enumerate(ranked_features, start=1)
    ]
    return create_literal_df(
        spark, rows, "feature string, importance double, position int"
    )


def _out_of_fold_scores(
    features: DataFrame, depths: Sequence[int], folds: int
) -> DataFrame:
    """Return each row's label and score at each depth, from a forest trained on the other folds."""
    folds_df = splits.with_folds(features, [PERSON_KEY], folds)
    encoder = fit_encoder(features)

    def score_fold(fold: int) -> DataFrame:
        is_validation = F.col("fold") == fold
        deepest_model = train_churn_model(
            folds_df.filter(~is_validation), encoder, max(depths)
        )
        scored = scores_by_depth(
            deepest_model, folds_df.filter(is_validation), depths
        ).select(LABEL, "scores")
        # Materialize each fold; otherwise every task of the union would load all the forests.
        materialized = materialize(scored, "fold-scores")
        return materialized.select(
            LABEL, F.explode("scores").alias("max_depth", metrics.SCORE)
        )

    return union_labelled(
        run_concurrently(features.sparkSession, range(1, folds + 1), score_fold), "fold"
    )


def tune_depth(
    features: DataFrame, depths: Sequence[int] = (3, 6, 9), folds: int = 3
) -> DataFrame:
    """Cross-validate tree depth on a materialized feature table; return a row per depth and fold.

    Folds are grouped by person to prevent leakage between training and validation. ``is_best``
    flags the depth with the highest mean ROC AUC, preferring the smaller depth on a tie. Only the
    deepest forest is trained for each fold; the shallower ones are obtained by truncating it.
    """
    trial_keys = ["max_depth", "fold"]
    auc_by_trial = metrics.roc_auc(
        _out_of_fold_scores(features, depths, folds), by=trial_keys
    )
    grid = [(depth, fold) for depth in depths for fold in range(1, folds + 1)]
    trials = (
        create_literal_df(features.sparkSession, grid, "max_depth int, fold int")
        .join(auc_by_trial, trial_keys, "left")
        .withColumn(
            "validation_rows", F.expr("coalesce(churned_rows + returned_rows, 0)")
        )
        .withColumn("mean_auc", F.avg("roc_auc").over(Window.partitionBy("max_depth")))
    )
    return trials.select(
        *trial_keys,
        window_sum("validation_rows", "max_depth").alias("feature_rows"),
        "validation_rows",
        "roc_auc",
        (F.rank().over(Window.orderBy(F.desc("mean_auc"), "max_depth")) == 1).alias(
            "is_best"
        ),
    )
