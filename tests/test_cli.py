"""Tests for the CLI, run in-process using the shared test SparkSession."""

from datetime import datetime

import pytest

from tests import shops
from tests.support import read_export, collect_rows
from tillwright import cli
from tillwright.plans import review_intake
from tillwright.sources.raw import RAW_COLUMNS


def run(command: str, **options: object) -> None:
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    cli.main([command, *flags])


@pytest.fixture
def raw_dir(tmp_path) -> str:
    return shops.write_csv(shops.TINY_TABLES, tmp_path / "raw")


def test_loads_updates_and_queries_warehouse(raw_dir, warehouse, tmp_path, capsys):
    root = warehouse.root
    run("load", raw=raw_dir, warehouse=root, broken_keys="refuse")
    run("store-reports", warehouse=root)

    new_order = shops.order("o10", "c7", "2018-03-05 10:00:00")
    update = 1, datetime(2018, 4, 1), *new_order
    shops.write_stream_file(tmp_path / "updates", "raw_order_updates", [update])
    shops.write_stream_file(
        tmp_path / "lines", "raw_order_items", [shops.order_line("o10", "p1", "7.00")]
    )
    shops.write_stream_file(tmp_path / "orders", "raw_orders", [new_order])
    run("merge-orders", warehouse=root, feed=tmp_path / "updates")
    run("stream-lines", warehouse=root, feed=tmp_path / "lines")
    run("merge-customers", warehouse=root, feed=tmp_path / "orders", batch="march")
    capsys.readouterr()
    run("compact", warehouse=root)
    assert capsys.readouterr().out.split() == warehouse.superseded_folders()

    (tmp_path / "unhappy.sql").write_text("""
        SELECT unique_customer_id, total_orders, total_spent
        FROM reviews JOIN fact_orders USING (order_id) JOIN dim_customers USING (customer_id)
        JOIN customer_summary USING (unique_customer_id)
        WHERE review_score = 1
        """)
    file_args = {
        "sql_file": tmp_path / "unhappy.sql",
        "reviews": f"{raw_dir}/raw_reviews.csv",
    }
    run("sql", warehouse=root, output=tmp_path, **file_args)
    records = read_export(tmp_path / "unhappy")
    assert collect_rows(record.values() for record in records) == [("u4", "2", "52.00")]


@pytest.mark.slow
def test_batch_and_streaming_commands_run_individually(raw_dir, warehouse, tmp_path):
    warehouse_args = {"warehouse": warehouse.root}
    export_args = {**warehouse_args, "output": tmp_path / "output"}
    scoring_args = {
        "reviews": f"{raw_dir}/raw_reviews.csv",
        "model": tmp_path / "model",
    }
    run("clean", raw=raw_dir)
    run(
        "refresh",
        raw=raw_dir,
        model=scoring_args["model"],
        run_id="first",
        until="load",
        **export_args,
    )
    run("reports", **export_args)
    run("extracts", **export_args)
    run("train", **export_args, **scoring_args)
    run("score", after="2018-02-01", **export_args, **scoring_args)
    counts = {
        "monthly_revenue": 2,
        "orders_master": 7,
        "churn_scores": 4,
        "new_buyer_scores": 1,
    }
    assert {
        name: len(read_export(tmp_path / "output" / name)) for name in counts
    } == counts

    update = 1, datetime(2018, 4, 1), "o8", "c8", "delivered"
    for table, rows in (shops.TINY_TABLES | {"raw_order_updates": [update]}).items():
        shops.write_stream_file(tmp_path / table, table, rows)
    run("stream-order-states", feed=tmp_path / "raw_order_updates", **warehouse_args)
    run("stream-buyers", feed=tmp_path / "raw_orders", **warehouse_args)
    run("stream-scores", feed=tmp_path / "raw_orders", **warehouse_args, **scoring_args)
    run("stream-revenue", feed=tmp_path / "raw_order_items", **warehouse_args)
    run("stream-reviews", feed=tmp_path / "raw_reviews", **warehouse_args)
    counts = {
        "order_states": 1,
        "buyers": 5,
        "order_churn_scores": 7,
        "running_monthly_revenue": 2,
        "daily_review_audit": 1,
    }
    assert {name: warehouse.read(name).count() for name in counts} == counts


def test_load_exits_with_error_on_foreign_key_violation(tmp_path, warehouse):
    raw_dir = shops.write_csv(shops.TINY_TABLES | {"raw_sellers": []}, tmp_path / "raw")
    with pytest.raises(SystemExit, match="foreign key seller_id"):
        run("load", raw=raw_dir, warehouse=warehouse.root, broken_keys="refuse")


def test_audit_accepts_additional_files(spark, raw_dir, tmp_path):
    (tmp_path / "raw" / "more.csv").write_text("code,value\nA,NA\nA,\n")
    run("audit", raw=raw_dir, output=tmp_path, file="coupons=more.csv")
    coupons = read_export(tmp_path / "audit_raw")[0]
    assert list(coupons.values()) == ["coupons", "2", "2", "2", "50.00", "1"]


def test_audit_includes_undeclared_columns_and_unparseable_values(
    spark, raw_dir, tmp_path
):
    header = "order_id,payment_sequential,payment_type,payment_installments,payment_value,note"
    payments = f"{header}\no1,1,card,1,abc,x\no1,1,card,1,def,x\n"
    (tmp_path / "raw" / "raw_payments.csv").write_text(payments)
    run("audit", raw=raw_dir, output=tmp_path)
    audits = [list(record.values()) for record in read_export(tmp_path / "audit_raw")]
    assert ["raw_payments", "2", "6", "0", "0.00", "0"] in audits


def test_large_totals_are_exported_without_scientific_notation(spark, tmp_path):
    tables = shops.TINY_TABLES | {
        "raw_order_items": [shops.order_line("o1", "p1", "43210987.11")]
    }
    raw_dir = shops.write_parquet(tables, tmp_path / "raw")
    run("query", name="executive_kpis", raw=raw_dir, output=tmp_path)
    assert read_export(tmp_path / "executive_kpis")[0]["total_revenue"] == "43210987.11"


def test_intake_loads_valid_files_once_and_reports_rejected_files(warehouse, tmp_path):
    # Synthetic review files, some deliberately malformed.
    header = ",".join(RAW_COLUMNS["raw_reviews"])
    files = {
        "sound a+b": f'{header},more\r\nr,o,one,NA,"a\r\nb",,,x\nr,o,one,,"a\r\nb",,,x\r\n',
        "bare": f"{header}\n",
        "wide": f"{header}\nr,o,5,,,,\nr,o,5,,,,,x\n",
        "cut": f'{header}\nr,o,5,,,,\nr,o,5,,"never\nclosed',
        "other": "a,b\n1,2\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / f"{name}.csv").write_bytes(text.encode())
    for _ in range(2):
        run("intake", input=tmp_path / "in", warehouse=warehouse.root)
    rejections = [
        ("cut", "open_quote"),
        ("other", "missing_column"),
        ("wide", "surplus_field"),
    ]
    expected = [
        ("sound a+b", "loaded", 8, 6, 1, 2, 0, 12),
        ("bare", "loaded", 7, 0, 0, 0, 0, 0),
        *((*rejection, None, None, None, 0, 0, 0) for rejection in rejections),
    ]
    assert collect_rows(review_intake.intake_report(warehouse)) == collect_rows(
        expected
    )
    assert (
        collect_rows(warehouse.read(review_intake.REFUSED_FILES).drop("file"))
        == rejections
    )


def test_review_offer_forecast_and_history_commands(
    spark, tiny_shop, raw_dir, warehouse, tmp_path
):
    export_args = {"warehouse": warehouse.root, "output": tmp_path}
    run("load", raw=tiny_shop, warehouse=warehouse.root)
    run("review-reports", reviews=f"{raw_dir}/raw_reviews.csv", **export_args)
    first, *_ = collect_rows(
        record.values() for record in read_export(tmp_path / "reviewed_purchases")
    )
    assert first == (
        "r1",
        "o1",
        "5",
        "o1",
        "N/A",
        "",
        "50.00",
        '["Toys","Trail Running"]',
    )
    run("offers", **export_args)
    offers = collect_rows(
        record.values() for record in read_export(tmp_path / "win_back_offers")
    )
    assert offers == [("u3", "1", "p2", "1", "p1"), ("u4", "1", "p1", "1", "p2")]
    run("forecast", model=tmp_path / "model", cutoff="2018-01-31", **export_args)
    (check,) = read_export(tmp_path / "customer_value_check")
    assert (check["buyers"], check["actual_revenue"]) == ("2", "40.00")
    shops.write_stream_file(
        tmp_path / "feed", "raw_order_updates", [(1, datetime(2018, 4, 1), "o8")]
    )
    run("history", warehouse=warehouse.root, feed=tmp_path / "feed", raw=tiny_shop)
    assert warehouse.read("order_history").count() == 10


def test_query_runs_on_csv_and_parquet(spark, raw_dir, tiny_shop, tmp_path, capsys):
    run("query", name="customer_retention", raw=raw_dir)
    assert "One-time buyer" in capsys.readouterr().out
    run("query", name="customer_retention", raw=tiny_shop, output=tmp_path)
    assert len(read_export(tmp_path / "customer_retention")) == 3


@pytest.mark.parametrize(
    "arguments", [[], ["load"], ["clean", "--raw=x", "--file=no-name"]]
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(arguments)
