"""Forecasts of each buyer's repeat-purchase probability and expected revenue.

The model is trained on a historical snapshot: features are computed as of one horizon before the
cut-off, and labels come from orders between then and the cut-off, so no later order leaks into
training. The model has two parts: a logistic regression for whether a buyer returns, and the mean
spend of returning buyers.
"""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import sum_or_zero
from tillwright.functions.frames import cached
from tillwright.functions.learning import repartition_deterministically
from tillwright.operators.sales import PERSON_KEY
from tillwright.sources.scratch import materialized

HORIZON_DAYS = 180

# Features of the return-probability model, as SQL expressions over ``buyers_as_of``.
_FEATURE_EXPRS = (
    "ln(past_orders)",
    "double(past_orders > 1)",
    "ln(1 + recency_days)",
    "recency_days / 365",
    "ln(past_revenue / past_orders)",
)

# A returning buyer's spend is assumed to scale with this: one order, plus more at their past rate.
_ORDER_RATE_EXPR = (
    f"(1 + (past_orders - 1) * {HORIZON_DAYS} / (tenure_days + {HORIZON_DAYS}))"
)


def buyers_as_of(orders: DataFrame, cutoff: date | None) -> DataFrame:
    """Return the order history and horizon actuals of each buyer with an order by the cut-off."""
    age_days = F.datediff(F.lit(cutoff).cast("date"), "purchase_date")
    is_past = age_days >= 0
    is_in_horizon = age_days.between(-HORIZON_DAYS, -1)
    buyers = orders.groupBy(PERSON_KEY).agg(
        F.count_if(is_past).alias("past_orders"),
        F.sum(F.when(is_past, F.col("revenue"))).alias("past_revenue"),
        F.min(F.when(is_past, age_days)).alias("recency_days"),
        F.max(age_days).alias("tenure_days"),
        F.count_if(is_in_horizon).alias("actual_orders"),
        sum_or_zero(F.when(is_in_horizon, F.col("revenue"))).alias("actual_revenue"),
    )
    return buyers.filter("past_orders > 0")


def _format_coefficient(value: float) -> str:
    """Format as a SQL double to six significant digits; later ones depend on Spark's summation order."""
    return f"({value:.5e}D)"


def _fit_return_probability_expr(
    buyers: DataFrame, num_buyers: int, num_returned: int
) -> str:
    if not 0 < num_returned < num_buyers:
        return _format_coefficient((num_returned + 0.5) / (num_buyers + 1))
    training_df = repartition_deterministically(
        buyers, [PERSON_KEY], num_buyers
    ).select(
        F.expr("double(actual_orders > 0) AS label"),
        array_to_vector(F.array(*map(F.expr, _FEATURE_EXPRS))).alias("features"),
    )
    with cached(training_df):
        model = LogisticRegression(regParam=1 / num_buyers, maxIter=30, tol=1e-5).fit(
            training_df
        )
    terms = (
        f"{_format_coefficient(weight)} * {expr}"
        for weight, expr in zip(model.coefficients, _FEATURE_EXPRS)
    )
    return f"1 / (1 + exp(-({' + '.join([_format_coefficient(model.intercept), *terms])})))"


def fit_value_model(orders: DataFrame, cutoff: date | None) -> PipelineModel:
    """Fit the customer value model on the dated orders of known customers, up to ``cutoff``.

    The model adds ``return_probability`` and ``expected_revenue`` to :func:`buyers_as_of` output.
    If the training snapshot has no returning buyers, it predicts zero revenue.
    """
    training_snapshot = buyers_as_of(
        orders, cutoff and cutoff - timedelta(HORIZON_DAYS)
    )
    with materialized(training_snapshot, "value-rehearsal") as buyers:
        num_buyers, num_returned, spend = buyers.selectExpr(
            "count(*)",
            "count_if(actual_orders > 0)",
            f"sum(actual_revenue) / sum({_ORDER_RATE_EXPR}) FILTER (WHERE actual_orders > 0)",
        ).first()
        probability_expr = _fit_return_probability_expr(
            buyers, num_buyers, num_returned
        )
    forecast_exprs = {
        "return_probability": probability_expr,
        "expected_revenue": f"round(return_probability * {_ORDER_RATE_EXPR} * {_format_coefficient(spend or 0)}, 2)",
    }
    statements = (
        f"SELECT *, {expr} AS {name} FROM __THIS__"
        for name, expr in forecast_exprs.items()
    )
    return PipelineModel(
        [SQLTransformer(statement=statement) for statement in statements]
    )


def value_forecasts(
    model: PipelineModel, orders: DataFrame, cutoff: date | None
) -> DataFrame:
    """Return each buyer's forecast and actuals for the horizon after ``cutoff``."""
    forecasts = model.transform(buyers_as_of(orders, cutoff))
    metric_columns = (
        "return_probability",
        "expected_revenue",
        "actual_orders",
        "actual_revenue",
    )
    return forecasts.select(PERSON_KEY, "past_orders", *metric_columns)


def compare_forecast_to_actual(forecasts: DataFrame) -> DataFrame:
    """Return a one-row summary of forecast versus actual returning buyers and revenue."""

    def rounded_sum(column: str) -> Column:
        return F.round(sum_or_zero(column), 2)

    return forecasts.agg(
        F.count("*").alias("buyers"),
        rounded_sum("return_probability").alias("forecast_returners"),
        F.count_if(F.col("actual_orders") > 0).alias("actual_returners"),
        rounded_sum("expected_revenue").alias("forecast_revenue"),
        rounded_sum("actual_revenue").alias("actual_revenue"),
    )
