"""Test that exported reports and extracts exactly match their query results."""

import json

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    force_shuffle_partitions,
    read_export,
)
from tillwright.plans import exports, load
from tillwright.queries.catalogue import get_reference_sql
from tillwright.queries.inputs import load_star_schema


def as_field(value: object) -> str:
    """Format a report value as it appears in a CSV export."""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, float):
        return f"{value:.2f}"
    return "" if value is None else str(value)


def assert_export_matches_sql(output_dir, name: str, shop: str, ordered: bool) -> None:
    result = connect_duckdb(shop).sql(get_reference_sql(name))
    expected = [zip(result.columns, map(as_field, row)) for row in result.fetchall()]
    assert_same_rows(
        [record.items() for record in read_export(output_dir / name)], expected, ordered
    )


def test_reports_and_extracts_share_output_dir_and_match_sql(
    spark, any_shop, warehouse, tmp_path
):
    load.write_star(load_star_schema(spark, any_shop), warehouse)
    with force_shuffle_partitions(spark, 5):
        exports.run_reports(spark, warehouse.root, tmp_path)
    exports.run_extracts(spark, warehouse.root, tmp_path)
    for name in exports.read_manifest(spark):
        assert_export_matches_sql(tmp_path, name, any_shop, ordered=True)
    for name in exports.EXTRACTS:
        assert_export_matches_sql(tmp_path, name, any_shop, ordered=False)


def test_custom_reports_run_only_if_all_queries_are_valid(
    spark, tiny_shop, warehouse, tmp_path
):
    load.write_star(load_star_schema(spark, tiny_shop), warehouse)
    (tmp_path / "states.sql").write_text(
        "-- Where sellers are\nSELECT state FROM dim_sellers;\n"
    )
    (tmp_path / "typo.sql").write_text("SELECT stat FROM dim_sellers")

    def run_custom_reports(*names: str):
        manifest = {name: {"file": f"{name}.sql"} for name in names}
        (tmp_path / exports.MANIFEST).write_text(json.dumps(manifest))
        return exports.run_reports(
            spark, warehouse.root, tmp_path / "out", sql_dir=tmp_path
        )

    with pytest.raises(AnalysisException, match="stat"):
        run_custom_reports("states", "typo")
    assert not (tmp_path / "out").exists()
    assert_same_rows(run_custom_reports("states"), [("states", 2, 1, None)])


def test_sql_file_export_round_trips_edge_case_types_and_column_names(
    spark, tiny_shop, tmp_path
):
    (tmp_path / "top(10).sql").write_text("""
        SELECT *, array(seller_id, 'é"') AS list, 'N/A' AS title, '' AS `a.b`, NULL AS gap,
               named_struct('n', 1) AS nested, X'0AFF' AS bytes, 1e8D + 0.25 AS large, 'x\\r\\ny'
        FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
        WHERE o.order_id = 'o2'
        """)
    star = load_star_schema(spark, tiny_shop)
    result = exports.export_sql_file(spark, star, f"{tmp_path}/top(10).sql", tmp_path)
    fact_dfs = (
        star[name].filter("order_id = 'o2'")
        for name in ("fact_orders", "fact_order_items")
    )
    extra_values = (
        '["s1","é\\""]',
        "N/A",
        "",
        None,
        '{"n":1}',
        "0AFF",
        100000000.25,
        "x\r\ny",
    )
    assert_same_rows(
        result, [(*(value for df in fact_dfs for value in df.first()), *extra_values)]
    )
    (record,) = read_export(tmp_path / "top_10")
    assert (record["order_id_1"], record["large"]) == ("o2", "100000000.25")
