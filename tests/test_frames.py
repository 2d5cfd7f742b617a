"""Tests for the DataFrame, join and concurrency helpers."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillwright.functions.concurrency import run_concurrently
from tillwright.functions.frames import cached, fill_gaps, create_literal_df
from tillwright.functions.joins import join_null_safe, semi_join


def test_gaps_are_filled_within_each_group(spark):
    df = create_literal_df(
        spark, [("a", 1, 5), ("a", 3, 7), ("b", 3, 9)], "g string, i int, v int"
    )
    expected = [("a", 1, 5), ("a", 2, 0), ("a", 3, 7), ("b", 3, 9)]
    assert_same_rows(fill_gaps(df, "i", "v", by=["g"]), expected)
    extended_df = fill_gaps(df, "i", "v", by=["g"], last=F.lit(4))
    assert_same_rows(extended_df, [*expected, ("a", 4, 0), ("b", 4, 0)])


def test_null_safe_join_matches_null_but_not_empty_string(spark):
    left = create_literal_df(spark, [(None, 1), ("", 2), ("x", 3)], "key string, a int")
    right = create_literal_df(spark, [(None, 10), ("x", 30)], "key string, b int")
    joined_df = join_null_safe(left, right, ["key"], "left")
    assert_same_rows(joined_df, [(None, 1, 10), ("", 2, None), ("x", 3, 30)])


def test_semi_join_preserves_duplicates_without_fan_out(spark):
    left = create_literal_df(spark, [("x", 1), ("x", 1), ("y", 2)], "key string, a int")
    right = create_literal_df(
        spark, [("x", 7), ("x", 8), ("z", 9)], "key string, a int"
    )
    assert_same_rows(semi_join(left, right, ["key"]), [("x", 1), ("x", 1)])


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_run_concurrently_completes_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, range(4), lambda item: results.append(12 // item), threads=2
        )
    assert sorted(results) == [4, 6, 12]
