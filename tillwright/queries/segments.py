"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.frames import cast_decimals_to_double
from tillwright.operators import clusters, estimates, rfm
from tillwright.queries.inputs import load_star_schema
from tillwright.queries.modelling import WITH_STAR
from tillwright.queries.sql_terms import rounded_ratio_sql


def _rfm_metrics_sql(as_of: str = "(FROM today)", predicate: str = "true") -> str:
    return f"""
    SELECT unique_customer_id, {as_of} - max(purchase_date) AS recency_days,
           count(DISTINCT order_id) AS frequency, sum(price)::DOUBLE AS monetary
    FROM purchases JOIN fact_order_items USING (order_id)
    WHERE {predicate}
    GROUP BY unique_customer_id
    """


def _rfm_segments_sql(metrics_sql: str) -> str:
    orderings = zip(rfm.SCORES, ("-recency_days", "frequency", "monetary"))
    scores = ", ".join(
        f"ntile(4) OVER (ORDER BY {metric} NULLS LAST, unique_customer_id NULLS LAST) AS {score}"
        for score, metric in orderings
    )
    return f"""
    SELECT *, r_score + f_score + m_score AS total_rfm_score,
           (SELECT arg_max(name, floor)
            FROM (VALUES ('Champion', 10), ('Loyal', 7), ('At Risk', 5), ('Lost', 3)) s(name, floor)
            WHERE floor <= r_score + f_score + m_score) AS rfm_segment
    FROM (SELECT *, {scores} FROM ({metrics_sql}))
    """


RFM_BASE_SQL = f"{WITH_STAR} {_rfm_metrics_sql()}"


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value for each customer."""
    return cast_decimals_to_double(rfm.rfm_base(load_star_schema(spark, data_dir)))


RFM_SEGMENTS_SQL = f"""
{WITH_STAR} {_rfm_segments_sql(_rfm_metrics_sql())}
ORDER BY total_rfm_score DESC, unique_customer_id NULLS LAST
"""


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact quartile scores and RFM segment."""
    return cast_decimals_to_double(rfm.rfm_segments(load_star_schema(spark, data_dir)))


RFM_SEGMENT_SUMMARY_SQL = f"""
WITH people AS (SELECT *, monetary::DECIMAL(18, 2) AS spent FROM ({RFM_SEGMENTS_SQL}))
SELECT rfm_segment, count(*) AS customer_count,
       {rounded_ratio_sql("100 * count(*)", "SELECT count(*) FROM people")} AS customer_pct,
       {rounded_ratio_sql("sum(recency_days)", "count(recency_days)")} AS avg_recency_days,
       {rounded_ratio_sql("sum(frequency)", "count(*)")} AS avg_frequency,
       sum(spent)::DOUBLE AS total_monetary,
       {rounded_ratio_sql("100 * sum(spent)", "SELECT sum(spent) FROM people")} AS revenue_share_pct
FROM people
GROUP BY rfm_segment
"""


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer count and revenue by RFM segment."""
    segments = rfm.rfm_segments(load_star_schema(spark, data_dir))
    return cast_decimals_to_double(rfm.rfm_segment_summary(segments))


RFM_SEGMENT_MIGRATION_SQL = f"""
{WITH_STAR},
latest AS ({_rfm_segments_sql(_rfm_metrics_sql())}),
earlier AS ({_rfm_segments_sql(_rfm_metrics_sql("(FROM today) - 180", "purchase_date <= (FROM today) - 180"))}),
moves AS (
    SELECT coalesce(earlier.rfm_segment, 'New') AS from_segment, latest.rfm_segment AS to_segment,
           count(*) AS customer_count
    FROM latest
    LEFT JOIN earlier ON earlier.unique_customer_id IS NOT DISTINCT FROM latest.unique_customer_id
    GROUP BY ALL
)
SELECT *, {rounded_ratio_sql("100 * customer_count", "sum(customer_count) OVER (PARTITION BY from_segment)")}
              AS pct_of_from
FROM moves
"""


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between RFM segments over the last 180 days."""
    return cast_decimals_to_double(
        rfm.rfm_segment_migration(load_star_schema(spark, data_dir))
    )


REVENUE_CONCENTRATION_SQL = f"""
WITH people AS (
    SELECT monetary::DECIMAL(18, 2) AS spent,
           ntile(10) OVER (ORDER BY monetary DESC, unique_customer_id NULLS LAST)::INT AS decile
    FROM ({RFM_BASE_SQL})
)
SELECT decile, count(*) AS customer_count, min(spent)::DOUBLE AS lowest_spend,
       sum(spent)::DOUBLE AS total_revenue,
       {rounded_ratio_sql("100 * sum(spent)", "SELECT sum(spent) FROM people")} AS revenue_share_pct,
       {rounded_ratio_sql("100 * sum(sum(spent)) OVER (ORDER BY decile)", "SELECT sum(spent) FROM people")}
           AS cumulative_share_pct
FROM people
GROUP BY decile
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue share by customer spend decile, highest spenders first."""
    return cast_decimals_to_double(
        rfm.revenue_concentration(load_star_schema(spark, data_dir))
    )


def approx_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM segments using approximate quartile thresholds, so ties get the same score."""
    return cast_decimals_to_double(
        estimates.approx_rfm_segments(load_star_schema(spark, data_dir))
    )


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four clusters with k-means."""
    return cast_decimals_to_double(
        clusters.rfm_clusters(load_star_schema(spark, data_dir))
    )
