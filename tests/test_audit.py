"""Test data quality audits on tables with no declared schema."""

from decimal import Decimal

import pytest

from tests.support import assert_same_rows
from tillwright.operators import audit

NAN = float("nan")


@pytest.fixture
def table(spark):
    """Return rows that would collide under a naive hash, with column names that need quoting."""
    rows = [
        ("a", None, 1.0),
        (None, "a", 1.0),
        ("", "a", 1.0),
        ("ab", "c", 0.0),
        ("ab", "c", -0.0),
        ("a", "bc", 0.0),
        (None, None, NAN),
        (None, None, None),
        (None, None, None),
    ]
    return spark.createDataFrame(rows, "`a.b` string, `c``d` string, `null %` double")


def test_audit_counts_nan_as_missing_and_distinguishes_similar_rows(table):
    report_df = audit.audit_tables({"odd": table, "empty": table.limit(0)})
    assert_same_rows(
        report_df, [("odd", 9, 3, 11, Decimal("40.74"), 3), ("empty", 0, 3, 0, None, 0)]
    )


def test_null_and_duplicate_checks_match_full_audit(table):
    assert_same_rows(audit.null_profile(table), [(9, 3, 11, Decimal("40.74"))])
    assert_same_rows(audit.duplicate_count(table), [(3,)])
    assert_same_rows(
        audit.duplicate_rows(table), [("ab", "c", 0.0, 1), (None, None, None, 2)]
    )
    null_counts_df = audit.column_null_profile({"odd": table}).select(
        "column_name", "null_count"
    )
    assert_same_rows(null_counts_df, [("a.b", 4), ("c`d", 4), ("null %", 3)])
