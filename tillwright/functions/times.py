"""Date and time expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only timestamp format in the raw exports: YYYY-MM-DD HH:MM:SS, excluding year 0000.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# English month and weekday names. Weeks start on Monday.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_time(column: str) -> Column:
    """Parse a string column as ``timestamp_ntz``; other formats and invalid dates become null."""
    text = F.col(column)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:59 to 00:01 is one day."""
    return F.datediff(end, start).cast("long")


def seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock difference in seconds between two ``timestamp_ntz`` columns."""
    return (F.col(end) - F.col(start)).cast("long")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Count months since the start of year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_from_index(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.make_date(F.floor(index / 12), index % 12 + 1, F.lit(1))


def month_name(month: Column) -> Column:
    """Return the full English name for a 1-based month number."""
    return F.element_at(F.lit(list(MONTH_NAMES)), month)


def calendar_fields(date_col: str) -> list[Column]:
    """Build the date dimension attributes for a date column."""
    weekday = F.weekday(date_col)
    return [
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        month_name(F.month(date_col)).alias("month_name"),
        F.quarter(date_col).alias("quarter"),
        F.get(F.lit(list(WEEKDAY_NAMES)), weekday).alias("weekday"),
        (weekday >= WEEKDAY_NAMES.index("Saturday")).alias("is_weekend"),
    ]
