"""Approximate metrics from fixed-size sketches, for cases where exact results cost much more."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.frames import explode_structs, named_struct
from tillwright.functions.times import month_start
from tillwright.operators import dashboard, rfm, sales
from tillwright.operators.revenue import year_and_month
from tillwright.operators.sales import PERSON_KEY
from tillwright.sources.tables import Tables

# 2**14 registers: a standard error of 0.8% from at most 16 KB per sketch.
SKETCH_PRECISION = 14

# Bounds the relative rank error of a percentile at 1/10,000.
PERCENTILE_ACCURACY = 10_000

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(star: Tables) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of buyers for each month and state."""
    # Sketches ignore nulls and empty strings, but each counts as a customer, so hash the key first.
    buyer_hash = F.xxhash64(PERSON_KEY)
    return (
        sales.with_customer(sales.delivered_orders(star, dated=True), star)
        .groupBy(month_start("purchase_date").alias("month_start"), "customer_state")
        .agg(
            F.count("*").alias("total_orders"),
            F.hll_sketch_agg(buyer_hash, SKETCH_PRECISION).alias("buyers"),
        )
    )


def approx_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Return order counts and approximate distinct buyers by month and state, by each, and overall.

    Reads only the output of :func:`buyer_sketches`, so the orders are not rescanned.
    """
    levels = F.lit(["month_state", "month", "state", "all"])
    dimensions = ["month_start", "customer_state"]
    totals = sketches.cube(*dimensions).agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        F.sum("total_orders").alias("total_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )
    return totals.select("level", *dimensions, "total_orders", "approx_customers")


def approx_order_percentiles(star: Tables) -> DataFrame:
    """Estimate the monthly median and tail percentiles of order value and delivery time."""
    days = sales.delivery_days()
    measures = {
        "order_value": F.col("revenue"),
        "delivery_days": F.when(days >= 0, days),
    }
    structs = (
        named_struct(measure=name, value=value.cast("double"))
        for name, value in measures.items()
    )
    unpivoted = dashboard.master_orders(star).select(
        *year_and_month(), explode_structs(structs)
    )
    estimates = F.percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        unpivoted.filter(F.isnotnull("value"))
        .groupBy("year", "month", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def approx_rfm_segments(star: Tables) -> DataFrame:
    """Assign RFM segments using approximate quartile thresholds instead of ranks.

    Tied values get the same score, at the cost of unevenly sized groups.
    """
    customers = rfm.rfm_base(star)
    quartiles = [0.25, 0.5, 0.75]
    estimates = {
        name: F.percentile_approx(
            F.col(name).cast("double"), quartiles, PERCENTILE_ACCURACY
        )
        for name in rfm.MEASURES
    }
    thresholds = customers.agg(named_struct(**estimates)).scalar()

    def count_exceeded_thresholds(name: str) -> Column:
        exceeded = (
            F.col(name) > F.col("thresholds")[name][index]
            for index in range(len(quartiles))
        )
        return F.zeroifnull(sum(flag.cast("long") for flag in exceeded))

    scored = customers.withColumn("thresholds", thresholds).select(
        *customers.columns,
        (4 - count_exceeded_thresholds("recency_days")).alias("r_score"),
        (1 + count_exceeded_thresholds("frequency")).alias("f_score"),
        (1 + count_exceeded_thresholds("monetary")).alias("m_score"),
    )
    return scored.withColumn("rfm_segment", rfm.segment())
