"""Exact evaluation metrics and reports for churn scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import (
    exact_mean,
    ratio_or_zero,
    sum_or_zero,
    window_sum,
)
from tillwright.functions.frames import explode_structs, named_struct
from tillwright.functions.ranking import assign_range_ids, build_ntile_columns
from tillwright.operators.churn.features import LABEL, ROW_KEY
from tillwright.operators.sales import PERSON_KEY

SCORE = "churn_probability"
PREDICTION = "churn_prediction"

# Display name of each label value in reports.
CLASS_NAMES = {0: "Returned", 1: "Churned"}

# Confusion matrix cells keyed by (actual, predicted) class. Churned is the positive class.
CONFUSION_CELLS = {
    (1, 1): "true_positives",
    (0, 1): "false_positives",
    (1, 0): "false_negatives",
    (0, 0): "true_negatives",
}


def confusion_counts(prediction: Column) -> list[Column]:
    """Build aggregate expressions counting the four ``CONFUSION_CELLS`` of a binary prediction."""
    return [
        F.count_if((F.col(LABEL) == actual) & (prediction == predicted)).alias(name)
        for (actual, predicted), name in CONFUSION_CELLS.items()
    ]


def _confusion_cell(actual: int, predicted: int) -> Column:
    return F.col(CONFUSION_CELLS[actual, predicted])


def _support(actual: int) -> Column:
    return _confusion_cell(actual, 0) + _confusion_cell(actual, 1)


def class_metrics(label: int) -> dict[str, Column]:
    """Compute a class's precision, recall and F1 from :func:`confusion_counts`; 0 if undefined."""
    true_positives = _confusion_cell(label, label)
    predicted_count = _confusion_cell(0, label) + _confusion_cell(1, label)
    return {
        "precision": ratio_or_zero(true_positives, predicted_count),
        "recall": ratio_or_zero(true_positives, _support(label)),
        "f1": ratio_or_zero(2 * true_positives, predicted_count + _support(label)),
    }


def accuracy() -> Column:
    """Compute the fraction of correct predictions from a row of :func:`confusion_counts`."""
    return ratio_or_zero(
        _confusion_cell(0, 0) + _confusion_cell(1, 1), _support(0) + _support(1)
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the row count for each (actual, predicted) pair, including empty cells."""
    cells = (
        named_struct(
            actual=actual,
            predicted=predicted,
            row_count=_confusion_cell(actual, predicted),
            actual_rows=_support(actual),
        )
        for actual, predicted in sorted(CONFUSION_CELLS)
    )
    return scored.agg(*confusion_counts(F.col(PREDICTION))).select(
        explode_structs(cells)
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Return per-class and averaged precision, recall and F1, with accuracy reported as ``f1``."""
    metrics_by_class = {label: class_metrics(label) for label in CLASS_NAMES}
    total_support = _support(0) + _support(1)

    def average_metrics(weights: dict[int, Column]) -> dict[str, Column]:
        return {
            name: ratio_or_zero(
                sum(
                    metrics_by_class[label][name] * weight
                    for label, weight in weights.items()
                ),
                sum(weights.values()),
            )
            for name in metrics_by_class[0]
        }

    report_rows = [
        *(
            named_struct(label=name, **metrics_by_class[label], support=_support(label))
            for label, name in CLASS_NAMES.items()
        ),
        named_struct(
            label="accuracy",
            precision=None,
            recall=None,
            f1=accuracy(),
            support=total_support,
        ),
        named_struct(
            label="macro avg",
            **average_metrics(dict.fromkeys(metrics_by_class, F.lit(1))),
            support=total_support
        ),
        named_struct(
            label="weighted avg",
            **average_metrics({label: _support(label) for label in metrics_by_class}),
            support=total_support
        ),
    ]
    return scored.agg(*confusion_counts(F.col(PREDICTION))).select(
        explode_structs(report_rows)
    )


def roc_auc(scored: DataFrame, score: str = SCORE, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, overall or per ``by`` group; null if only one class is present.

    AUC is the fraction of (churned, returned) pairs in which the churned row scores higher, with
    ties counting half (the normalized Mann-Whitney U statistic). It is accumulated over tied
    scores, then within score ranges, then across ranges. Pairs are never enumerated, and no single
    task processes all the scores.
    """
    churned_count = F.col("churned_rows").cast("decimal(16,0)")

    def merge_partials(
        partials: DataFrame, keys: Sequence[str], order_col: str
    ) -> DataFrame:
        """Merge partial counts; each one's churned rows outrank all returned rows in lower ones."""
        cumulative_returned = F.sum("returned_rows").over(
            Window.partitionBy(*keys).orderBy(order_col)
        )
        doubled_u_statistic = F.col("half_wins") + 2 * churned_count * (
            cumulative_returned - F.col("returned_rows")
        )
        count_cols = ("half_wins", "churned_rows", "returned_rows")
        return (
            partials.withColumn("half_wins", doubled_u_statistic)
            .groupBy(*keys)
            .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
        )

    counts_by_score = (
        scored.groupBy(*by, score)
        .agg(
            F.count_if(F.col(LABEL) == 1).alias("churned_rows"),
            F.count_if(F.col(LABEL) == 0).alias("returned_rows"),
        )
        .withColumn("half_wins", churned_count * F.col("returned_rows"))
    )
    counts_by_range = merge_partials(
        assign_range_ids(counts_by_score, [*by, score]),
        [*by, "range_id"],
        order_col=score,
    )
    pair_count = F.col("churned_rows").cast("double") * F.col("returned_rows")
    return merge_partials(counts_by_range, by, order_col="range_id").select(
        *by,
        F.try_divide("half_wins", 2 * pair_count).alias("roc_auc"),
        "churned_rows",
        "returned_rows"
    )


def score_deciles(scored: DataFrame) -> DataFrame:
    """Compute the churn rate and lift per decile of materialized scores, highest risk first."""
    ntile_cols = build_ntile_columns(
        scored, {"decile": -F.col(SCORE)}, tie_break=ROW_KEY, tiles=10
    )
    deciles = scored.groupBy(ntile_cols["decile"].alias("decile")).agg(
        F.count("*").alias("row_count"),
        F.sum(LABEL).alias("churned_rows"),
        exact_mean(SCORE).alias("avg_churn_probability"),
        F.avg(LABEL).alias("churn_rate"),
    )
    overall_rate = window_sum("churned_rows") / window_sum("row_count")
    return deciles.withColumn("lift", F.try_divide("churn_rate", overall_rate)).orderBy(
        "decile"
    )


def churn_risk_by_category(scored: DataFrame) -> DataFrame:
    """Return the mean score and observed churn per first-order category, highest risk first."""
    return (
        scored.groupBy("category")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(LABEL).alias("observed_churn_rate"),
            exact_mean(SCORE).alias("avg_churn_probability"),
        )
        .orderBy(F.desc("avg_churn_probability"), "category")
    )


def high_risk_customers(scored: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` customers by churn risk, using each person's maximum score."""
    sort_cols = [F.desc(SCORE), F.asc_nulls_last(PERSON_KEY)]
    customers = scored.groupBy(PERSON_KEY).agg(
        F.max(SCORE).alias(SCORE), F.max(LABEL).alias(LABEL)
    )
    position = F.row_number().over(Window.orderBy(*sort_cols)).alias("position")
    return customers.orderBy(*sort_cols).limit(k).select(position, "*")
