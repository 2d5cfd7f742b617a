"""Customer retention and repeat purchase queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.frames import cast_decimals_to_double
from tillwright.operators import estimates, retention
from tillwright.queries.inputs import load_star_schema
from tillwright.queries.modelling import WITH_STAR
from tillwright.queries.sql_terms import rounded_ratio_sql
from tillwright.sources.scratch import materialize

CUSTOMER_RETENTION_SQL = f"""
{WITH_STAR},
people AS (SELECT least(count(*), 3) AS orders FROM purchases GROUP BY unique_customer_id)
SELECT ['One-time buyer', 'Returning buyer', 'Loyal buyer'][orders] AS customer_type,
       count(*) AS customer_count,
       {rounded_ratio_sql("100 * count(*)", "SELECT count(*) FROM people")} AS percentage
FROM people
GROUP BY orders
ORDER BY customer_count DESC, customer_type
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with one, two, and three or more orders."""
    return cast_decimals_to_double(
        retention.customer_retention(load_star_schema(spark, data_dir))
    )


COHORT_RETENTION_SQL = f"""
{WITH_STAR},
activity AS (
    SELECT DISTINCT unique_customer_id, date_trunc('month', purchase_date)::DATE AS month,
           min(month) OVER (PARTITION BY unique_customer_id) AS cohort
    FROM purchases
    WHERE purchase_date IS NOT NULL
),
grid AS (
    SELECT cohort AS cohort_month, count(*) AS cohort_size,
           unnest(range(date_diff('month', cohort, (SELECT max(month) FROM activity)) + 1)) AS age
    FROM activity
    WHERE month = cohort
    GROUP BY cohort
)
SELECT cohort_month, age::INT AS months_since, cohort_size, count(month) AS active_customers,
       {rounded_ratio_sql("100 * count(month)", "cohort_size")} AS retention_pct
FROM grid LEFT JOIN activity ON cohort = cohort_month AND date_diff('month', cohort, month) = age
GROUP BY cohort_month, age, cohort_size
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly cohort's retention rate by months since first purchase."""
    return cast_decimals_to_double(
        retention.cohort_retention(load_star_schema(spark, data_dir))
    )


COHORT_REVENUE_SQL = f"""
{WITH_STAR},
dated AS (
    SELECT order_id, date_trunc('month', purchase_date)::DATE AS month,
           min(month) OVER (PARTITION BY unique_customer_id) AS cohort
    FROM purchases
    WHERE purchase_date IS NOT NULL
),
spending AS (
    SELECT cohort, date_diff('month', cohort, month) AS age, price
    FROM dated JOIN fact_order_items USING (order_id)
)
SELECT cohort_month, months_since, cohort_size,
       coalesce(sum(price) FILTER (age = months_since), 0)::DOUBLE AS revenue,
       coalesce(sum(price), 0)::DOUBLE AS cumulative_revenue,
       {rounded_ratio_sql("coalesce(sum(price), 0)", "cohort_size")} AS revenue_per_buyer
FROM ({COHORT_RETENTION_SQL}) LEFT JOIN spending ON cohort = cohort_month AND age <= months_since
GROUP BY cohort_month, months_since, cohort_size
"""


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's monthly revenue and cumulative revenue per buyer."""
    return cast_decimals_to_double(
        retention.cohort_revenue(load_star_schema(spark, data_dir))
    )


_FIRST_TWO_ORDERS = """
first_two AS (
    SELECT order_id, purchase_date, lead(order_id) OVER history AS next_order_id,
           lead(purchase_date) OVER history AS next_date
    FROM purchases
    WHERE purchase_date IS NOT NULL
    WINDOW history AS (PARTITION BY unique_customer_id ORDER BY purchase_timestamp, order_id)
    QUALIFY row_number() OVER history = 1
)
"""

REPURCHASE_CURVE_SQL = f"""
{WITH_STAR}, {_FIRST_TWO_ORDERS},
people AS (
    SELECT coalesce(next_date, (FROM today)) - purchase_date AS duration, next_date FROM first_two
),
steps AS (
    SELECT duration::INT AS days,
           (SELECT count(*) FROM people later WHERE later.duration >= people.duration) AS at_risk,
           count(next_date) AS returned, count(*) - count(next_date) AS censored
    FROM people
    GROUP BY duration
)
SELECT *, 1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS repurchase_share FROM steps
"""


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative repurchase rate by days since first order (Kaplan-Meier)."""
    return retention.repurchase_curve(load_star_schema(spark, data_dir))


NEXT_CATEGORY_FLOWS_SQL = f"""
{WITH_STAR}, {_FIRST_TWO_ORDERS},
bought AS (
    SELECT DISTINCT order_id, category_english FROM sold JOIN dim_products USING (product_id)
),
moves AS (
    SELECT f.order_id, a.category_english AS from_category, b.category_english AS to_category,
           count(DISTINCT f.order_id) OVER (PARTITION BY a.category_english) AS from_customers
    FROM first_two f
    JOIN bought a ON a.order_id = f.order_id
    JOIN bought b ON b.order_id = f.next_order_id
)
SELECT from_category, to_category, count(*) AS customer_count, from_customers,
       {rounded_ratio_sql("100 * count(*)", "from_customers")} AS share_pct
FROM moves
GROUP BY from_category, to_category, from_customers
"""


def next_category_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category transitions between repeat buyers' first and second orders."""
    return cast_decimals_to_double(
        retention.next_category_flows(load_star_schema(spark, data_dir))
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers from one materialized sketch per month and state."""
    sketches = materialize(
        estimates.buyer_sketches(load_star_schema(spark, data_dir)), "buyer-sketches"
    )
    return estimates.approx_distinct_buyers(sketches)
