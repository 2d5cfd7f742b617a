"""Exact arithmetic for monetary amounts, means and ratios."""

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Fits any count or monetary total, with headroom to scale it without losing precision.
_OPERAND_TYPE = "decimal(30,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int = 2
) -> Column:
    """Divide counts or amounts, rounding half away from zero; null unless the denominator is > 0.

    Uses integer division. Doubles can misrepresent exact ties, and Spark's decimal division
    rounds to six places first, which causes double rounding for values just below a tie.
    """
    dividend = _to_column(numerator).cast(_OPERAND_TYPE)
    divisor = _to_column(denominator).cast(_OPERAND_TYPE)
    magnitude = F.call_function(
        "div", F.abs(dividend) * (2 * 10**digits) + divisor, divisor * 2
    )
    unscaled_value = magnitude * F.signum(dividend).cast("long")
    return F.when(divisor > 0, unscaled_value * F.lit(Decimal(1).scaleb(-digits)))


def percent(part: Column | str, total: Column | str, digits: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`rounded_ratio`."""
    return rounded_ratio(_to_column(part).cast(_OPERAND_TYPE) * 100, total, digits)


def window_sum(column: Column | str, *partition_cols: str) -> Column:
    """Sum a column over a window partitioned by ``partition_cols``, or over all rows if omitted.

    Each window partition runs in a single task, so use this only on small, aggregated reports.
    """
    return F.sum(column).over(Window.partitionBy(*partition_cols))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exact_mean(probability_col: str) -> Column:
    """Average a probability column as decimals, so the result is independent of summation order."""
    return F.avg(F.col(probability_col).cast("decimal(19,18)")).cast("double")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
