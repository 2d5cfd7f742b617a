"""Churn labels, features and exploratory queries that need no fitted model."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.frames import cast_decimals_to_double
from tillwright.operators.churn import baselines, encoding, features, monitoring, splits
from tillwright.operators.churn.features import LABEL, NUMERIC_FEATURES, ROW_KEY
from tillwright.operators.sales import PERSON_KEY, days_before_latest
from tillwright.queries.inputs import (
    load_churn_features,
    load_reviews,
    load_star_schema,
    materialize_churn_features,
)
from tillwright.queries.modelling import WITH_STAR
from tillwright.queries.sql_terms import rounded_ratio_sql

FIRST_ORDERS_SQL = f"""
{WITH_STAR}
SELECT unique_customer_id,
       first(order_id ORDER BY purchase_timestamp NULLS LAST, order_id) AS order_id,
       min(purchase_date) AS purchase_date, count(*) AS total_orders, (count(*) = 1)::INT AS churned
FROM purchases
GROUP BY unique_customer_id
"""


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first delivered order, labelled churned if it is their only one."""
    return features.first_orders(load_star_schema(spark, data_dir))


CHURN_HORIZON_LABELS_SQL = f"""
{WITH_STAR},
dated AS (
    SELECT *, min(purchase_date) OVER (PARTITION BY unique_customer_id) AS first_order_date
    FROM purchases
    WHERE purchase_date IS NOT NULL
)
SELECT unique_customer_id, first_order_date,
       min(purchase_date) FILTER (purchase_date > first_order_date) AS return_date,
       (return_date - first_order_date)::INT AS days_to_return,
       CASE WHEN first_order_date + 180 > (FROM today) THEN NULL
            WHEN days_to_return <= 180 THEN 0 ELSE 1 END AS churned
FROM dated
GROUP BY unique_customer_id, first_order_date
"""


def churn_horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label churn within 180 days of the first order; null if that horizon has not yet elapsed."""
    return features.churn_horizon_labels(load_star_schema(spark, data_dir))


ORDER_REVIEW_SCORES_SQL = """
SELECT order_id, avg(review_score) AS review_score FROM raw_reviews GROUP BY order_id
"""


def order_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score of each order."""
    return features.order_review_scores(load_reviews(spark, data_dir))


CHURN_FEATURES_SQL = f"""
{WITH_STAR},
baskets AS (
    SELECT order_id, sum(price)::DOUBLE AS total_price, sum(freight)::DOUBLE AS total_freight,
           count(quantity) AS item_count, category_english AS category, state AS seller_state,
           delivery_days, days_early AS days_early_or_late
    FROM sold JOIN dim_products USING (product_id) JOIN dim_sellers USING (seller_id)
    WHERE delivery_days >= 0
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(review_score, 3) AS review_score)
FROM ({FIRST_ORDERS_SQL})
JOIN baskets USING (order_id)
LEFT JOIN ({ORDER_REVIEW_SCORES_SQL}) USING (order_id)
"""

_WITH_FEATURES = f"WITH features AS MATERIALIZED ({CHURN_FEATURES_SQL})"


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket, delivery and review features of each customer's first order, with the label."""
    return cast_decimals_to_double(load_churn_features(spark, data_dir))


CHURN_RATE_SQL = f"""
{_WITH_FEATURES}
SELECT count(*) AS row_count, {rounded_ratio_sql("100 * sum(churned)", "count(*)", 1)} AS churn_rate_pct
FROM features
"""


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and churn rate of the feature table."""
    return cast_decimals_to_double(
        features.churn_rate(load_churn_features(spark, data_dir))
    )


CHURN_BY_FIRST_EXPERIENCE_SQL = f"""
{_WITH_FEATURES},
experiences AS (
    SELECT churned, unnest(['review', 'punctuality', 'category', 'seller_state']) AS driver,
           unnest([floor(review_score)::BIGINT::VARCHAR,
                   ['late', 'on_time', 'early'][sign(days_early_or_late) + 2],
                   category, seller_state]) AS met
    FROM features
)
SELECT driver, coalesce(met, 'unknown') AS bucket, count(*) AS row_count,
       sum(churned)::BIGINT AS churned_rows,
       {rounded_ratio_sql("100 * sum(churned)", "count(*)")} AS churn_rate_pct
FROM experiences
GROUP BY ALL
"""


def churn_by_first_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed churn by the first order's review, punctuality, category and seller state."""
    return cast_decimals_to_double(
        features.churn_by_first_experience(load_churn_features(spark, data_dir))
    )


ENCODE_CATEGORIES_SQL = f"""
{_WITH_FEATURES},
texts AS (
    SELECT unnest(['category', 'seller_state']) AS feature,
           unnest([category, coalesce(seller_state, 'unknown')]) AS value
    FROM features
)
SELECT feature, value, rank() OVER (PARTITION BY feature ORDER BY value)::INT - 1 AS code,
       count(*) AS row_count
FROM texts
GROUP BY feature, value
"""


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer encodings of category and seller state shared by training and scoring."""
    return encoding.encode_categories(load_churn_features(spark, data_dir))


CHURN_FEATURE_MATRIX_SQL = f"""
{_WITH_FEATURES}
SELECT unique_customer_id, category, seller_state,
       {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in NUMERIC_FEATURES)},
       dense_rank() OVER (ORDER BY category)::DOUBLE - 1 AS category_encoded,
       dense_rank() OVER (ORDER BY coalesce(seller_state, 'unknown'))::DOUBLE - 1
           AS seller_state_encoded,
       churned
FROM features
"""


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: eight non-null numeric features per row, plus the label."""
    features_df = materialize_churn_features(spark, data_dir)
    return encoding.assemble_features(features_df, encoding.fit_encoder(features_df))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of the feature rows, using exact stratification by label."""
    labels_df = materialize_churn_features(spark, data_dir).select(*ROW_KEY, LABEL)
    return splits.stratified_split(labels_df, LABEL, ROW_KEY)


def person_level_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of customers, so that none appears in both the train and test sets."""
    labels_df = materialize_churn_features(spark, data_dir).select(*ROW_KEY, LABEL)
    return splits.stratified_split(labels_df, LABEL, [PERSON_KEY], grouped=True)


BALANCED_CLASS_WEIGHTS_SQL = f"""
{_WITH_FEATURES},
quota AS (
    SELECT ceil(count(*) / 5)::BIGINT AS total,
           {rounded_ratio_sql("total * count(*) FILTER (churned = 0)", "count(*)", 0)} AS returned
    FROM features
),
classes AS (
    SELECT churned,
           count(*) - (SELECT if(churned = 0, returned, total - returned)::BIGINT FROM quota)
               AS train_rows
    FROM features
    GROUP BY churned
)
SELECT *, avg(train_rows) OVER () / train_rows AS weight FROM classes WHERE train_rows > 0
"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training weights that balance the minority (returning) and churned classes."""
    return splits.balanced_class_weights(load_churn_features(spark, data_dir), LABEL)


def _rank_sum_auc_sql(feature: str) -> str:
    return f"""
    SELECT '{feature}' AS feature, count(*) FILTER (churned = 1) AS churned_rows,
           count(*) FILTER (churned = 0) AS returned_rows,
           (sum(mid_rank * churned) - churned_rows * (churned_rows + 1) / 2)
               / nullif(churned_rows * returned_rows, 0) AS roc_auc
    FROM (
        SELECT churned, rank() OVER (ORDER BY {feature})
                        + (count(*) OVER (PARTITION BY {feature}) - 1) / 2 AS mid_rank
        FROM features
        WHERE {feature} IS NOT NULL
    )
    """


FEATURE_ROC_AUC_SQL = _WITH_FEATURES + " UNION ALL ".join(
    map(_rank_sum_auc_sql, NUMERIC_FEATURES)
)


def feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature as a churn predictor."""
    return baselines.feature_roc_auc(load_churn_features(spark, data_dir))


REVIEW_RULE_BASELINE_SQL = f"""
{_WITH_FEATURES},
outcomes AS (
    SELECT threshold::INT AS threshold,
           count(*) FILTER (review_score <= threshold AND churned = 1) AS tp,
           count(*) FILTER (review_score <= threshold AND churned = 0) AS fp,
           count(*) FILTER (review_score > threshold AND churned = 1) AS fn,
           count(*) FILTER (review_score > threshold AND churned = 0) AS tn
    FROM range(1, 6) thresholds(threshold) LEFT JOIN features ON true
    GROUP BY 1
)
SELECT threshold, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
       tn AS true_negatives, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       if(tp = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
       (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy,
       (recall + tn / greatest(tn + fp, 1)) / 2 AS macro_recall
FROM outcomes
"""


def review_rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline that predicts churn from a low first review score, at each threshold."""
    return baselines.review_rule_baseline(load_churn_features(spark, data_dir))


def _bin_counts_sql(feature: str, band: str) -> str:
    return f"""
    SELECT '{feature}' AS feature, count(*) FILTER (purchase_date <= (FROM cutoff)) AS earlier,
           count(*) FILTER (purchase_date > (FROM cutoff)) AS recent
    FROM features
    GROUP BY {band.format(feature)}
    """


_BANDS = {
    **dict.fromkeys(
        ["total_price", "total_freight", "item_count"], "len(bin(floor({})::BIGINT))"
    ),
    **dict.fromkeys(["delivery_days", "days_early_or_late"], "floor({} / 3)"),
    "review_score": "floor({})",
    **dict.fromkeys(["category", "seller_state"], "{}"),
}

CHURN_FEATURE_DRIFT_SQL = f"""
{_WITH_FEATURES},
cutoff AS (SELECT max(purchase_date) - 180 FROM features),
shares AS (
    SELECT *, (2 * earlier + 1) / sum(2 * earlier + 1) OVER (PARTITION BY feature) AS p,
           (2 * recent + 1) / sum(2 * recent + 1) OVER (PARTITION BY feature) AS q
    FROM ({" UNION ALL ".join(_bin_counts_sql(*pair) for pair in _BANDS.items())})
)
SELECT feature, sum(earlier)::BIGINT AS earlier_rows, sum(recent)::BIGINT AS recent_rows,
       if(earlier_rows > 0 AND recent_rows > 0, round(sum((q - p) * ln(q / p)), 6), NULL)
           AS stability_index
FROM shares
GROUP BY feature
"""


def churn_feature_drift(
    spark: SparkSession, data_dir: str, days: int = 180
) -> DataFrame:
    """Measure feature drift (PSI) between new customers in the last ``days`` days and earlier ones."""
    features_df = materialize_churn_features(spark, data_dir)
    return monitoring.feature_drift(features_df, days_before_latest(features_df, days))
