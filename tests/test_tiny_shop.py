"""Test the main queries against hand-calculated results for nine synthetic orders."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows
from tillwright.operators import rfm
from tillwright.operators.star import dim_date
from tillwright.queries.catalogue import QUERIES
from tillwright.queries.inputs import load_star_schema


@pytest.fixture
def run(spark, tiny_shop):
    return lambda name: QUERIES[name](spark, tiny_shop)


def test_dim_date_includes_last_day_unless_legacy_anchor_is_set(spark, tiny_shop):
    orders_df = load_star_schema(spark, tiny_shop)["fact_orders"]
    assert dim_date(orders_df).count() == 60
    assert dim_date(orders_df, legacy_anchor=True).count() == 59


def test_monthly_revenue_averages_per_line_and_excludes_free_and_cancelled_lines(run):
    expected = [
        (2018, 1, "January", 4, 4, 90.0, 15.0, 8.5),
        (2018, 2, "February", 3, 3, 110.0, 36.67, 11.0),
    ]
    assert_same_rows(run("monthly_revenue"), expected, ordered=True)


def test_retention_includes_customers_without_order_lines(run):
    expected = [
        ("One-time buyer", 3, 60.0),
        ("Loyal buyer", 1, 20.0),
        ("Returning buyer", 1, 20.0),
    ]
    assert_same_rows(run("customer_retention"), expected, ordered=True)


def test_recency_is_relative_to_latest_order_of_any_status(run):
    expected = [
        ("u1", 26, 3, 110.0, 2, 4, 4, 10, "Champion"),
        ("u4", 18, 1, 45.0, 4, 2, 3, 9, "Loyal"),
        ("u3", 19, 1, 25.0, 3, 1, 2, 6, "At Risk"),
        ("u2", 40, 2, 20.0, 1, 3, 1, 5, "At Risk"),
    ]
    assert_same_rows(run("rfm_segments"), expected, ordered=True)


def test_rfm_base_excludes_orders_after_as_of_date(spark, tiny_shop):
    rfm_df = rfm.rfm_base(load_star_schema(spark, tiny_shop), as_of=date(2018, 1, 31))
    assert_same_rows(rfm_df, [("u1", 16, 2, Decimal(70)), ("u2", 11, 2, Decimal(20))])


def test_category_averages_round_half_up_and_untranslated_names_are_unknown(run):
    expected = [
        ("Toys", 3, 3, 115.0, 38.33, 3.83, 57.5),
        ("Trail Running", 3, 3, 65.0, 16.25, 1.63, 32.5),
        ("Unknown", 2, 2, 20.0, 10.0, 0.75, 10.0),
    ]
    assert_same_rows(run("category_performance"), expected, ordered=True)


def test_customer_summary_has_one_row_per_customer_location(run):
    expected = [
        (
            "u1",
            "Port Elm",
            "VL",
            2,
            70.0,
            date(2018, 1, 1),
            date(2018, 1, 15),
            "Returning",
        ),
        (
            "u1",
            "Val D'Arnel",
            "VL",
            1,
            40.0,
            date(2018, 2, 3),
            date(2018, 2, 3),
            "One-time",
        ),
    ]
    assert_same_rows(
        run("customer_summary").filter("unique_customer_id = 'u1'"), expected
    )


def test_executive_kpis_average_revenue_per_order(run):
    assert_same_rows(run("executive_kpis"), [(200.0, 7, 4, 50.0, 28.57)])


def test_churn_features_use_first_order_and_require_delivery_timestamp(run):
    expected = [
        ("u1", "o1", 3, 0, 20.0, 2.0, 2, "Trail Running", "VL", 1, 8, 4.5),
        ("u1", "o1", 3, 0, 30.0, 3.0, 1, "Toys", "KT", 1, 8, 4.5),
        ("u2", "o5", 2, 0, 15.0, 1.5, 1, "Unknown", "KT", 8, -2, 3.0),
        ("u4", "o7", 1, 1, 45.0, 4.5, 1, "Toys", "KT", 3, 6, 1.0),
    ]
    assert_same_rows(run("churn_features").drop("purchase_date"), expected)


def test_repurchase_curve_accounts_for_censored_customers(run):
    expected = [
        (0, 5, 1, 0, 0.2),
        (14, 4, 1, 0, 0.4),
        (17, 3, 0, 1, 0.4),
        (18, 2, 0, 1, 0.4),
        (19, 1, 0, 1, 0.4),
    ]
    assert_same_rows(run("repurchase_curve"), expected)


def test_cumulative_cohort_revenue_includes_repeat_orders(run):
    expected = [
        (date(2018, 1, 1), 0, 2, 90.0, 90.0, 45.0),
        (date(2018, 1, 1), 1, 2, 40.0, 130.0, 65.0),
        (date(2018, 2, 1), 0, 3, 70.0, 70.0, 23.33),
    ]
    assert_same_rows(run("cohort_revenue"), expected)
