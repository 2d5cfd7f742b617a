"""Test string, datetime and decimal expressions against Python. Edge-case strings are synthetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_rows
from tillwright.functions import text, times
from tillwright.functions.arithmetic import percent, rounded_ratio

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

texts = st.text(
    st.sampled_from("abzABZéÉçñÑжЖ019'-_.😀 \t\n\xa0\N{EM SPACE}"), max_size=12
)


def evaluate(spark, expression, **columns) -> list:
    rows = spark.createDataFrame(pa.table(columns)).select(expression).collect()
    return [value for (value,) in rows]


def test_white_space_matches_unicode_property():
    characters = "".join(map(chr, range(0x110000)))
    assert list(text.WHITE_SPACE) == regex.findall(r"\p{White_Space}", characters)


@few_examples
@given(st.lists(texts, min_size=50, max_size=100))
@example(["d'arnel", "HI-FI", "3d printing", "\xa0são  véu\t", " ", ""])
def test_name_and_code_normalisation_matches_python(spark, values):
    normalised = F.array(text.normalise_name("value"), text.normalise_code("value"))
    expected = [[value.strip().title(), value.strip().upper()] for value in values]
    assert evaluate(spark, normalised, value=[*values, None]) == [
        *expected,
        [None, None],
    ]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = ["2024-02-29 23:59:59", "2023-03-12 02:30:00", "0001-01-01 00:00:00"]
    invalid = [
        "2023-02-29 10:00:00",
        "2023-06-11 24:00:00",
        "2023-06-11 10:00:60",
        "2023-06-11",
        "2023-06-11T10:00:00",
        "2023-06-11 10:00:00 ",
        "2023-06-11 10:00:00\n",
        "２０２３-06-11 10:00:00",
        "pending",
        "",
        None,
    ]
    parsed = evaluate(
        spark, times.parse_time("value").cast("string"), value=valid + invalid
    )
    assert parsed == valid + [None] * len(invalid)


def test_durations_use_calendar_days_and_ignore_daylight_saving(spark):
    durations = F.array(
        times.days_between("start", "end"), times.seconds_between("start", "end")
    )
    df = spark.createDataFrame(
        [
            (datetime(2023, 1, 1, 23, 59), datetime(2023, 1, 2, 0, 1)),
            (datetime(2023, 3, 12, 1, 0), datetime(2023, 3, 12, 4, 0)),
        ],
        "start timestamp_ntz, end timestamp_ntz",
    )
    assert collect_rows(df.select(durations), ordered=True) == [
        ([1, 120],),
        ([0, 3 * 3600],),
    ]


def test_calendar_fields_match_python(spark):
    days = [date(2023, 12, 25) + timedelta(offset) for offset in range(0, 400, 3)]
    expected = [
        (
            day.year,
            day.month,
            f"{day:%B}",
            (day.month + 2) // 3,
            f"{day:%A}",
            day.weekday() > 4,
        )
        for day in days
    ]
    assert (
        evaluate(spark, F.struct(*times.calendar_fields("day")), day=days) == expected
    )


def round_half_away_from_zero(value: Fraction) -> Decimal:
    hundredths = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value > 0 else -hundredths) / 100


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(1, 10**12)), min_size=30
    )
)
@example([(1005, 10), (-1005, 10), (1, 8), (0, 3), (10**12 - 1, 2 * 10**12)])
def test_ratios_are_rounded_exactly(spark, pairs):
    amounts = pa.array(
        [Decimal(cents).scaleb(-2) for cents, _ in pairs], pa.decimal128(18, 2)
    )
    ratios = F.array(rounded_ratio("amount", "count"), percent("amount", "count"))
    expected = [
        [
            round_half_away_from_zero(Fraction(cents, count * scale))
            for scale in (100, 1)
        ]
        for cents, count in pairs
    ]
    assert (
        evaluate(spark, ratios, amount=amounts, count=[count for _, count in pairs])
        == expected
    )


def test_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    ratios = evaluate(
        spark, rounded_ratio("top", "bottom"), top=[1, 1, None], bottom=[0, None, 2]
    )
    assert ratios == [None, None, None]
