"""Marketing campaign jobs: customer value forecasts and win-back offers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators import customer_value, dashboard, offers, sales
from tillwright.plans.load import read_star
from tillwright.sources.csv_files import export_csv
from tillwright.sources.models import save_model
from tillwright.sources.scratch import materialize, materialized
from tillwright.sources.warehouse import Warehouse

FORECASTS_EXPORT = "customer_value"
FORECAST_CHECK_EXPORT = "customer_value_check"
OFFERS_EXPORT = "win_back_offers"


def run_value_forecast(
    spark: SparkSession,
    warehouse_dir: str,
    model_dir: str,
    output_dir: str,
    cutoff: date | None = None,
) -> DataFrame:
    """Fit and save the value model, then export customer forecasts and forecast vs. actual totals.

    ``cutoff`` defaults to one forecast horizon before the last purchase, so actuals are available.
    Pass the last purchase date to forecast the future instead.
    """
    master_orders = dashboard.master_orders(read_star(Warehouse(spark, warehouse_dir)))
    with materialized(
        master_orders.select(sales.PERSON_KEY, "purchase_date", "revenue"), "orders"
    ) as orders:
        cutoff = cutoff or sales.days_before_latest(orders, customer_value.HORIZON_DAYS)
        model = customer_value.fit_value_model(orders, cutoff)
        forecasts = materialize(
            customer_value.value_forecasts(model, orders, cutoff), "forecasts"
        )
    save_model(spark, model, model_dir)
    export_csv(forecasts, output_dir, FORECASTS_EXPORT)
    export_csv(
        customer_value.compare_forecast_to_actual(forecasts),
        output_dir,
        FORECAST_CHECK_EXPORT,
    )
    return forecasts


def run_win_back_offers(
    spark: SparkSession, warehouse_dir: str, output_dir: str
) -> DataFrame:
    """Export and return three offers for every one-time buyer in the stored star schema."""
    star = read_star(Warehouse(spark, warehouse_dir))
    selected_offers = materialize(offers.win_back_offers(star), "offers")
    export_csv(selected_offers, output_dir, OFFERS_EXPORT)
    return selected_offers
