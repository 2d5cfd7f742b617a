"""Order status history as validity periods (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwright.functions.joins import join_skewed

VERSION_COLUMNS = ("order_id", "order_status", "update_id", "updated_at")

_ORDER_HOUR_KEY = ["order_id", "hour"]


def _continues_previous_status(
    status_col: str, previous_status_col: str, window: WindowSpec
) -> Column:
    has_previous = F.row_number().over(window) > 1
    return has_previous & F.equal_null(
        status_col, F.lag(previous_status_col).over(window)
    )


def status_periods(versions: DataFrame) -> DataFrame:
    """Merge each order's consecutive distinct ``versions`` with the same status into numbered periods.

    A version with a null timestamp is the originally exported order, and sorts first. Runs are
    computed per hour and then merged across hours, so no single task sorts every version of a
    frequently updated order.
    """
    hour_window = Window.partitionBy(*_ORDER_HOUR_KEY).orderBy(
        "updated_at", "update_id"
    )
    runs = (
        versions.withColumn(
            "hour", F.left(F.col("updated_at").cast("string"), F.lit(13))
        )
        .withColumn(
            "repeats",
            _continues_previous_status("order_status", "order_status", hour_window),
        )
        .filter("NOT repeats")
        .withColumn("run", F.row_number().over(hour_window))
        .withColumn("next_run", F.lead("updated_at").over(hour_window))
    )
    hourly_summary = runs.groupBy(*_ORDER_HOUR_KEY).agg(
        F.max("run").alias("runs"),
        F.min_by(F.struct("order_status", "updated_at", "next_run"), "run").alias(
            "first"
        ),
        F.max_by("order_status", "run").alias("last_status"),
    )
    order_window = Window.partitionBy("order_id").orderBy("hour")
    later_hours_window = Window.partitionBy("order_id").orderBy(F.desc("hour"))
    later_hours_window = later_hours_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = _continues_previous_status(
        "first.order_status", "last_status", order_window
    ).cast("int")
    cumulative_periods = F.sum(F.col("runs") - F.col("carried")).over(order_window)
    first_change = F.expr("if(carried = 1, first.next_run, first.updated_at)")
    hourly_summary = hourly_summary.withColumn("carried", is_continuation).select(
        *_ORDER_HOUR_KEY,
        "carried",
        (cumulative_periods - F.col("runs")).alias("shift"),
        F.min(first_change).over(later_hours_window).alias("next_change"),
    )
    return (
        join_skewed(runs, hourly_summary, _ORDER_HOUR_KEY)
        .filter("run > carried")
        .selectExpr(
            "order_id",
            "int(run + shift) AS period_number",
            "order_status",
            "update_id",
            "updated_at AS valid_from",
            "coalesce(next_run, next_change) AS valid_to",
            "coalesce(next_run, next_change) IS NULL AS is_current",
        )
    )
