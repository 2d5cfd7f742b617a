"""Feature drift monitoring and probability calibration for the churn model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import exact_mean, window_sum
from tillwright.functions.frames import explode_structs, named_struct
from tillwright.operators.churn.features import LABEL, TEXT_FEATURES
from tillwright.operators.churn.metrics import SCORE


def _build_feature_bins() -> dict[str, Column]:
    """Build fixed bins for each feature: powers of two for amounts, three days for durations."""

    def bit_length(name: str) -> Column:
        return F.length(F.bin(F.floor(name)))

    return {
        **{
            name: bit_length(name)
            for name in ("total_price", "total_freight", "item_count")
        },
        **{
            name: F.floor(F.col(name) / 3)
            for name in ("delivery_days", "days_early_or_late")
        },
        "review_score": F.floor("review_score"),
        **{name: F.col(name) for name in TEXT_FEATURES},
    }


def feature_drift(features: DataFrame, cutoff: date | None) -> DataFrame:
    """Measure each feature's drift between rows dated after ``cutoff`` and the earlier rows.

    ``stability_index`` is the population stability index (PSI), null unless both periods have rows.
    A common rule of thumb is to retrain once it exceeds 0.25. Bin counts are smoothed by adding
    0.5, so a bin present in only one period does not make the PSI infinite.
    """
    bin_structs = (
        named_struct(feature=name, band=bin_col.cast("string"))
        for name, bin_col in _build_feature_bins().items()
    )
    is_recent = F.col("purchase_date") > cutoff
    bin_counts = (
        features.select("purchase_date", explode_structs(bin_structs))
        .groupBy("feature", "band")
        .agg(
            F.count_if(~is_recent).alias("earlier"),
            F.count_if(is_recent).alias("recent"),
        )
    )

    def bin_share(period: str) -> Column:
        smoothed_count = F.col(period) + 0.5
        return smoothed_count / window_sum(smoothed_count, "feature")

    psi_term = (bin_share("recent") - bin_share("earlier")) * F.log(
        bin_share("recent") / bin_share("earlier")
    )
    has_both_periods = F.least(F.sum("earlier"), F.sum("recent")) > 0
    return (
        bin_counts.withColumn("shift", psi_term)
        .groupBy("feature")
        .agg(
            F.sum("earlier").alias("earlier_rows"),
            F.sum("recent").alias("recent_rows"),
            F.when(has_both_periods, F.round(F.sum("shift"), 6)).alias(
                "stability_index"
            ),
        )
    )


def calibrated_probability(churn_prior: Column | float) -> Column:
    """Calibrate the forest's score using ``churn_prior``, the churn rate of the training data.

    The forest is trained with balanced class weights; Bayes' rule restores the true class prior.
    """
    churn_weight = F.col(SCORE) * churn_prior
    return_weight = (1 - F.col(SCORE)) * (1 - churn_prior)
    return F.try_divide(churn_weight, churn_weight + return_weight)


def calibration_table(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare raw score, calibrated probability and observed churn in equal-width score bins.

    ``scored`` must contain both splits: ``is_test`` rows are reported, and the rest give the prior.
    """
    churn_prior = scored.filter("NOT is_test").agg(F.avg(LABEL)).scalar()
    bin_start = (
        F.least(F.floor(F.col(SCORE) * num_bins), F.lit(num_bins - 1)) / num_bins
    )
    return (
        scored.filter("is_test")
        .withColumns(
            {"score_from": bin_start, "calibrated": calibrated_probability(churn_prior)}
        )
        .groupBy("score_from")
        .agg(
            F.count("*").alias("row_count"),
            exact_mean(SCORE).alias("avg_churn_probability"),
            exact_mean("calibrated").alias("expected_churn_rate"),
            F.avg(LABEL).alias("observed_churn_rate"),
        )
        .orderBy("score_from")
    )
