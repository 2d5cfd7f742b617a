"""Command-line interface with one sub-command per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators import sales
from tillwright.operators.star import fact_orders
from tillwright.plans import (
    churn,
    exports,
    incremental,
    intake,
    load,
    marketing,
    order_history,
    refresh,
    review_intake,
)
from tillwright.queries.catalogue import QUERIES
from tillwright.session import build_session
from tillwright.sources.csv_files import export_csv
from tillwright.sources.models import load_model
from tillwright.sources.raw import RAW_SCHEMAS, read_raw_table, read_reviews
from tillwright.sources.tables import Tables, override_tables
from tillwright.sources.warehouse import Warehouse
from tillwright.streaming import lines, orders, reviews
from tillwright.streaming.runner import read_feed

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator and value):
        raise argparse.ArgumentTypeError(
            f"expected a name, '=' and a value, not {text!r}"
        )
    return key, value


def _build_key_value_option(metavar: str, help_text: str) -> dict[str, object]:
    """Build the argparse settings for a repeatable ``KEY=VALUE`` option."""
    settings = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": metavar,
    }
    return {**settings, "help": f"{help_text}; may be repeated"}


_OPTIONS = {
    "raw": {"help": "folder of raw exports, as CSV or Parquet"},
    "warehouse": {"help": "warehouse folder"},
    "output": {"help": "folder for CSV exports"},
    "model": {"help": "folder of the saved model"},
    "reviews": {"help": "export of reviews, as CSV or Parquet"},
    "feed": {"help": "folder of Parquet files with new raw rows"},
    "sql-dir": {
        "help": "folder of SQL reports with a reports.json (default: the bundled ones)"
    },
    "sql-file": {"help": "file with one Spark SQL query"},
    "file": _build_key_value_option(
        "TABLE=NAME", "read a table from a file of another name"
    ),
    "conf": _build_key_value_option("KEY=VALUE", "a Spark setting"),
    "broken-keys": {
        "choices": list(load.LOAD_POLICIES),
        "default": "report",
        "help": "what to do about rows that break a key (default: keep and report them)",
    },
    "run-id": {"help": "names this refresh; give the same id again to resume it"},
    "until": {
        "choices": refresh.STAGES,
        "default": refresh.STAGES[-1],
        "help": "the last stage",
    },
    "after": {
        "type": date.fromisoformat,
        "help": "score people who first bought after this date",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "forecast from this date (default: 180 days before the last purchase)",
    },
    "input": {"help": "folder of CSV exports of reviews"},
    "batch": {"help": "names this batch, so that it is merged only once"},
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str], Sequence[str]]] = {}


def _register_command(
    name: str, *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a sub-command with its options. The function's docstring is its help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, required, optional
        return handler

    return register


def _read_star_schema(spark: SparkSession, args: argparse.Namespace) -> Tables:
    return load.read_star(Warehouse(spark, args.warehouse))


@_register_command("audit", "raw", "output", optional=["file"])
def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count missing values and duplicate rows in the raw exports."""
    return intake.run_audit(spark, args.raw, args.output, dict(args.file))


@_register_command("clean", "raw", optional=["file"])
def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the raw exports as a dry run, and show the shape of each result."""
    return intake.table_shapes(intake.clean_tables(spark, args.raw, dict(args.file)))


@_register_command("load", "raw", "warehouse", optional=["broken-keys", "file"])
def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the raw exports and overwrite the warehouse's star schema."""
    return load.run_load(
        spark, args.raw, args.warehouse, args.broken_keys, dict(args.file)
    )


@_register_command("reports", "warehouse", "output", optional=["sql-dir"])
def _reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the SQL reports against the star schema and export the results."""
    return exports.run_reports(spark, args.warehouse, args.output, args.sql_dir)


@_register_command(
    "review-reports", "warehouse", "reviews", "output", optional=["sql-dir"]
)
def _review_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store reviews in the warehouse; export them with purchase details, or run custom reports."""
    exports.store_reviews(spark, args.reviews, args.warehouse)
    sql_dir = args.sql_dir or exports.BundledReports.REVIEWS
    return exports.run_reports(spark, args.warehouse, args.output, sql_dir)


@_register_command("intake", "input", "warehouse")
def _intake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit and ingest the valid review CSV files in a folder, and reject invalid ones."""
    return review_intake.run_review_intake(spark, args.input, args.warehouse)


@_register_command("forecast", "warehouse", "model", "output", optional=["cutoff"])
def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast each buyer's repurchase probability and spend over the next 180 days."""
    return marketing.run_value_forecast(
        spark, args.warehouse, args.model, args.output, args.cutoff
    )


@_register_command("offers", "warehouse", "output")
def _offers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export three product offers for every one-time buyer."""
    return marketing.run_win_back_offers(spark, args.warehouse, args.output)


@_register_command("extracts", "warehouse", "output")
def _extracts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the order, category and customer tables for the dashboard."""
    return exports.run_extracts(spark, args.warehouse, args.output)


@_register_command("train", "warehouse", "reviews", "model", "output")
def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, evaluate and save the churn model, and export all customer scores."""
    return churn.run_churn_model(
        spark, args.warehouse, args.reviews, args.model, args.output
    )


@_register_command("score", "warehouse", "reviews", "model", "output", "after")
def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score new buyers with the saved churn model."""
    features = churn.read_features(spark, args.warehouse, args.reviews)
    return churn.score_new_buyers(features, args.after, args.model, args.output)


@_register_command(
    "refresh",
    "raw",
    "warehouse",
    "model",
    "output",
    "run-id",
    optional=["until", "sql-dir", "file"],
)
def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run audit, load, reports, extracts and training in order; safe to restart."""
    paths = refresh.RefreshPaths(
        args.raw, args.warehouse, args.model, args.output, args.sql_dir, dict(args.file)
    )
    return refresh.run_refresh(spark, paths, args.run_id, args.until)


@_register_command("sql", "warehouse", "sql-file", "output", optional=["reviews"])
def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a custom SQL file against the warehouse tables and `reviews`, and export the result."""
    tables = Warehouse(spark, args.warehouse).tables()
    if args.reviews:
        tables = override_tables(tables, reviews=read_reviews(spark, args.reviews))
    return exports.export_sql_file(spark, tables, args.sql_file, args.output)


@_register_command("query", "name", "raw", optional=["output"])
def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a built-in query directly on the raw exports, and show or export the result."""
    result = QUERIES[args.name](spark, args.raw)
    if not args.output:
        return result
    export_csv(result, args.output, args.name)
    return None


@_register_command("store-reports", "warehouse")
def _store_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Materialise the monthly report and the customer extract for incremental merges."""
    warehouse = Warehouse(spark, args.warehouse)
    incremental.store_monthly_revenue(warehouse)
    incremental.store_customer_summary(warehouse, _read_star_schema(spark, args))


@_register_command("merge-orders", "warehouse", "feed")
def _merge_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge order updates into the order fact table, the calendar and the stored monthly report."""
    updates = spark.read.schema(RAW_SCHEMAS["raw_order_updates"]).parquet(args.feed)
    incremental.merge_order_updates(Warehouse(spark, args.warehouse), updates)


@_register_command("history", "warehouse", "feed", optional=["raw"])
def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge order updates into the status history; with --raw, reinitialise it first."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.raw:
        order_history.start_history(
            warehouse, read_raw_table(spark, args.raw, "raw_orders")
        )
    updates = spark.read.schema(RAW_SCHEMAS["raw_order_updates"]).parquet(args.feed)
    order_history.merge_into_history(warehouse, updates)
    return warehouse.read(order_history.ORDER_HISTORY)


@_register_command("merge-customers", "warehouse", "feed", "batch")
def _merge_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of previously uncounted raw orders into the stored customer extract."""
    batch = fact_orders(spark.read.schema(RAW_SCHEMAS["raw_orders"]).parquet(args.feed))
    new_sales = sales.filter_star_by_orders(_read_star_schema(spark, args), batch)
    incremental.merge_customer_summary(
        Warehouse(spark, args.warehouse), new_sales, args.batch
    )


@_register_command("compact", "warehouse")
def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact tables that merges and streams have appended to, and list the superseded folders."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.update() as update:
        for name in warehouse.tables():
            update.compact(name)
    print(*warehouse.superseded_folders(), sep="\n")


def _run_stream(
    spark: SparkSession,
    args: argparse.Namespace,
    table: str,
    start_query: Callable,
    *static_inputs: object,
) -> None:
    feed = read_feed(spark, args.feed, table)
    warehouse = Warehouse(spark, args.warehouse)
    start_query(
        feed, *static_inputs, warehouse, interval=args.interval
    ).awaitTermination()


@_register_command("stream-order-states", "feed", "warehouse", optional=["interval"])
def _stream_order_states(spark: SparkSession, args: argparse.Namespace) -> None:
    """Track each order's current status from a stream of order updates."""
    _run_stream(spark, args, "raw_order_updates", orders.track_order_states)


@_register_command("stream-buyers", "feed", "warehouse", optional=["interval"])
def _stream_buyers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Track each customer's order count and buyer type from a stream of orders."""
    _run_stream(spark, args, "raw_orders", orders.track_buyers)


@_register_command(
    "stream-scores", "feed", "warehouse", "reviews", "model", optional=["interval"]
)
def _stream_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a stream of orders with the saved churn model."""
    static_inputs = read_reviews(spark, args.reviews), load_model(spark, args.model)
    _run_stream(spark, args, "raw_orders", orders.score_orders, *static_inputs)


@_register_command("stream-lines", "feed", "warehouse", optional=["interval"])
def _stream_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a stream of order lines to the line fact table, and quarantine invalid rows."""
    _run_stream(spark, args, "raw_order_items", lines.ingest_lines)


@_register_command("stream-revenue", "feed", "warehouse", optional=["interval"])
def _stream_revenue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Track monthly revenue from a stream of order lines."""
    _run_stream(spark, args, "raw_order_items", lines.track_monthly_revenue)


@_register_command("stream-reviews", "feed", "warehouse", optional=["interval"])
def _stream_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a daily audit of a stream of reviews."""
    _run_stream(spark, args, "raw_reviews", reviews.audit_reviews)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all sub-commands."""
    parser = argparse.ArgumentParser(
        prog="tillwright",
        description="Order analytics and churn modelling on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional, "conf"):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one sub-command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwright").setLevel(logging.INFO)
    try:
        result = args.run(
            build_session(f"tillwright {args.command}", dict(args.conf)), args
        )
    except load.KeyViolationError as error:
        raise SystemExit(str(error)) from error
    if result is not None:
        result.show(truncate=60)
