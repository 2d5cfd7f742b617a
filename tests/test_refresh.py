"""Test the full refresh pipeline and its recovery after an interruption."""

import pytest

from tests import shops
from tests.support import assert_same_rows, read_export
from tillwright.plans import churn, exports, intake, load, refresh
from tillwright.sources.models import load_model

pytestmark = pytest.mark.slow

TINY_OUTPUTS = {
    "audit": {"audit_raw": 9},
    "load": {
        "dim_customers": 9,
        "dim_products": 4,
        "dim_sellers": 2,
        "dim_date": 60,
        "fact_orders": 9,
        "fact_order_items": 10,
    },
    "reports": {
        "monthly_revenue": 2,
        "customer_retention": 3,
        "rfm_segments": 4,
        "category_performance": 3,
    },
    "extracts": {"orders_master": 7, "category_summary": 3, "customer_summary": 5},
    "model": {"churn_scores": 4},
}


def stop(*_, **__):
    raise InterruptedError


def test_restart_skips_completed_stages_and_runs_remaining_stages(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"
    paths = refresh.RefreshPaths(
        raw_dir=shops.write_csv(shops.TINY_TABLES, tmp_path / "raw"),
        warehouse_dir=str(tmp_path / "warehouse"),
        model_dir=str(tmp_path / "model"),
        output_dir=str(output_dir),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exports, "run_reports", stop)
        refresh.run_refresh(spark, paths, "monday")
    assert not (output_dir / "orders_master").exists()

    monkeypatch.setattr(intake, "run_audit", stop)
    monkeypatch.setattr(load, "run_load", stop)
    expected = [
        (name, stage, count)
        for stage, row_counts in TINY_OUTPUTS.items()
        for name, count in row_counts.items()
    ]
    assert_same_rows(refresh.run_refresh(spark, paths, "monday"), expected)

    assert load_model(spark, paths.model_dir).stages
    assert (
        tuple(read_export(output_dir / churn.SCORES_EXPORT)[0]) == churn.SCORE_COLUMNS
    )
    assert read_export(output_dir / "churn_rate") == [
        {"row_count": "4", "churn_rate_pct": "25.0"}
    ]
    evaluation_reports = [
        "classification_report",
        "roc_auc",
        "confusion_matrix",
        "feature_importance",
    ]
    assert [
        len(read_export(output_dir / f"churn_{name}")) for name in evaluation_reports
    ] == [5, 1, 4, 8]

    with pytest.raises(InterruptedError):
        refresh.run_refresh(spark, paths, "tuesday")
