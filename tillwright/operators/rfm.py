"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import percent, rounded_ratio, window_sum
from tillwright.functions.ranking import build_ntile_columns
from tillwright.operators import sales
from tillwright.operators.sales import PERSON_KEY
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import Tables

MEASURES = ("recency_days", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")

# Minimum total RFM score for each segment, in descending order.
SEGMENT_MIN_SCORES = {"Champion": 10, "Loyal": 7, "At Risk": 5, "Lost": 3}


def total_score(prefix: str = "") -> Column:
    """Return the sum of a customer's three RFM scores, from 3 to 12."""
    return sum(F.col(prefix + score) for score in SCORES)


def segment(prefix: str = "") -> Column:
    """Map a customer's total RFM score to a segment name."""
    total = total_score(prefix)
    return F.coalesce(
        *(
            F.when(total >= min_score, name)
            for name, min_score in SEGMENT_MIN_SCORES.items()
        )
    )


def _compute_rfm_measures(
    star: Tables, as_of_dates: Mapping[str, Column | date | None]
) -> DataFrame:
    """Compute each customer's RFM measures as of multiple dates in a single pass.

    The keys of ``as_of_dates`` are used as column name prefixes.
    """
    input_columns, aggregations, measures = {}, {}, []
    for prefix, as_of in as_of_dates.items():
        is_included = F.lit(True) if as_of is None else F.col("purchase_date") <= as_of
        reference_date = (
            sales.latest_purchase_date(star) if as_of is None else F.lit(as_of)
        )
        last_date = f"{prefix}last_date"
        recency, frequency, monetary = (prefix + name for name in MEASURES)
        input_columns |= {
            last_date: F.when(is_included, F.col("purchase_date")),
            frequency: F.when(is_included, 1),
            monetary: F.when(is_included, F.col("revenue")),
        }
        aggregations |= {last_date: F.max, frequency: F.sum, monetary: F.sum}
        measures += [
            F.datediff(reference_date, last_date).cast("long").alias(recency),
            frequency,
            monetary,
        ]
    orders = sales.delivered_orders_with_lines(star).withColumns(input_columns)
    return sales.roll_up_by_customer(orders, star, aggregations).select(
        PERSON_KEY, *measures
    )


def _with_quartile_scores(
    customers: DataFrame, prefixes: Iterable[str] = ("",)
) -> DataFrame:
    """Add exact quartile scores per prefix, null for customers with no orders as of that date."""
    sort_keys = {}
    for prefix in prefixes:
        recency, frequency, monetary = (F.col(prefix + name) for name in MEASURES)
        recency_sort_key = F.when(
            frequency.isNotNull(), F.coalesce(-recency, F.lit(float("inf")))
        )
        for score, measure in zip(SCORES, (recency_sort_key, frequency, monetary)):
            sort_keys[prefix + score] = measure.cast("double")
    materialized = materialize(customers, "rfm")
    quartiles = build_ntile_columns(
        materialized, sort_keys, tie_break=[PERSON_KEY], tiles=4
    )
    return materialized.withColumns(
        {name: quartile.cast("long") for name, quartile in quartiles.items()}
    )


def rfm_base(star: Tables, as_of: date | None = None) -> DataFrame:
    """Return days since last purchase, order count and spend for each customer with a purchase.

    Recency is relative to the latest purchase date in the data. If ``as_of`` is set, recency is
    relative to that date and only orders dated on or before it are included.
    """
    customers = _compute_rfm_measures(star, {"": as_of})
    return customers if as_of is None else customers.filter(F.isnotnull("frequency"))


def rfm_segments(star: Tables, as_of: date | None = None) -> DataFrame:
    """Return :func:`rfm_base` with a quartile score per measure (4 is best) and a segment name.

    Quartiles are equal in size, so tied values can span a quartile boundary. Ties are broken by
    unique customer ID to keep scores deterministic. Rows are sorted by descending total score.
    """
    return (
        _with_quartile_scores(rfm_base(star, as_of))
        .withColumns({"total_rfm_score": total_score(), "rfm_segment": segment()})
        .orderBy(F.desc("total_rfm_score"), F.asc_nulls_last(PERSON_KEY))
    )


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Summarize :func:`rfm_segments`: segment size, mean recency and frequency, revenue share."""
    totals = segments.groupBy("rfm_segment").agg(
        F.count("*").alias("customer_count"),
        rounded_ratio(F.sum("recency_days"), F.count("recency_days")).alias(
            "avg_recency_days"
        ),
        rounded_ratio(F.sum("frequency"), F.count("*")).alias("avg_frequency"),
        F.sum("monetary").alias("total_monetary"),
    )
    return totals.select(
        "rfm_segment",
        "customer_count",
        percent("customer_count", window_sum("customer_count")).alias("customer_pct"),
        "avg_recency_days",
        "avg_frequency",
        "total_monetary",
        percent("total_monetary", window_sum("total_monetary")).alias(
            "revenue_share_pct"
        ),
    )


def revenue_concentration(star: Tables) -> DataFrame:
    """Return the revenue share per customer spend decile, with the top spenders in decile 1."""
    customer_spend = materialize(
        rfm_base(star).select(PERSON_KEY, "monetary"), "spending"
    )
    ntile_columns = build_ntile_columns(
        customer_spend, {"decile": -F.col("monetary")}, tie_break=[PERSON_KEY], tiles=10
    )
    decile_totals = customer_spend.groupBy(ntile_columns["decile"].alias("decile")).agg(
        F.count("*").alias("customer_count"),
        F.min("monetary").alias("lowest_spend"),
        F.sum("monetary").alias("total_revenue"),
    )
    grand_total = window_sum("total_revenue")
    cumulative_revenue = F.sum("total_revenue").over(Window.orderBy("decile"))
    return decile_totals.select(
        "*",
        percent("total_revenue", grand_total).alias("revenue_share_pct"),
        percent(cumulative_revenue, grand_total).alias("cumulative_share_pct"),
    )


def rfm_segment_migration(star: Tables, lookback_days: int = 180) -> DataFrame:
    """Count customers per segment transition over the last ``lookback_days`` days.

    Customers with no earlier segment have a ``from_segment`` of ``New``.
    """
    as_of_dates = {
        "": None,
        "earlier_": F.date_sub(sales.latest_purchase_date(star), lookback_days),
    }
    transitions = _with_quartile_scores(
        _compute_rfm_measures(star, as_of_dates), as_of_dates
    ).groupBy(
        F.coalesce(segment("earlier_"), F.lit("New")).alias("from_segment"),
        segment().alias("to_segment"),
    )
    return transitions.agg(F.count("*").alias("customer_count")).withColumn(
        "pct_of_from",
        percent("customer_count", window_sum("customer_count", "from_segment")),
    )
