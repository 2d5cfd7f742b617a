"""Resumable full refresh pipeline: audit, load, reports, extracts and churn model."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.concurrency import run_concurrently
from tillwright.functions.frames import union_labelled
from tillwright.operators.audit import table_row_counts
from tillwright.plans import churn, exports, intake, load
from tillwright.sources.csv_files import read_export
from tillwright.sources.files import Location
from tillwright.sources.raw import FileNames, resolve_raw_path
from tillwright.sources.tables import Tables
from tillwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("audit", "load", "reports", "extracts", "model")


@dataclass(frozen=True)
class RefreshPaths:
    """Input and output paths for a refresh."""

    raw_dir: str
    warehouse_dir: str
    model_dir: str
    output_dir: str
    sql_dir: str | None = None
    files: FileNames | None = None


def _run_stage(spark: SparkSession, stage: str, paths: RefreshPaths) -> None:
    warehouse_dir = paths.warehouse_dir
    output_dir = paths.output_dir
    match stage:
        case "audit":
            intake.run_audit(spark, paths.raw_dir, output_dir, paths.files)
        case "load":
            checks = load.run_load(
                spark, paths.raw_dir, warehouse_dir, files=paths.files
            )
            for violation in load.describe_violations(checks):
                log.warning(violation)
        case "reports":
            exports.run_reports(spark, warehouse_dir, output_dir, paths.sql_dir)
        case "extracts":
            exports.run_extracts(spark, warehouse_dir, output_dir)
        case "model":
            reviews_path = resolve_raw_path(
                spark, paths.raw_dir, "raw_reviews", paths.files
            )
            churn.run_churn_model(
                spark, warehouse_dir, reviews_path, paths.model_dir, output_dir
            )


def _read_stage_outputs(spark: SparkSession, stage: str, paths: RefreshPaths) -> Tables:
    """Read the output tables of a completed stage."""
    if stage == "load":
        return load.read_star(Warehouse(spark, paths.warehouse_dir))
    names = {
        "audit": [intake.AUDIT_EXPORT],
        "reports": exports.read_manifest(spark, paths.sql_dir),
        "extracts": exports.EXTRACTS,
        "model": [churn.SCORES_EXPORT],
    }[stage]
    return run_concurrently(
        spark, names, lambda name: read_export(spark, f"{paths.output_dir}/{name}")
    )


def run_refresh(
    spark: SparkSession, paths: RefreshPaths, run_id: str, until: str = STAGES[-1]
) -> DataFrame:
    """Run the ``STAGES`` in order through ``until`` and return the row count of each output.

    A failed stage aborts the run. Each completed stage writes a marker under ``run_id``, so a rerun
    with the same ID skips it and restarts the incomplete stage from scratch. Every stage overwrites
    its outputs, so reruns create no duplicates. A new ID refreshes everything.
    """
    progress_dir = Location(spark, paths.output_dir) / "_progress" / run_id
    stages = STAGES[: STAGES.index(until) + 1]
    for stage in stages:
        if (progress_dir / stage).exists():
            log.info("Refresh %s: %s is already done", run_id, stage)
            continue
        log.info("Refresh %s: running %s", run_id, stage)
        _run_stage(spark, stage, paths)
        (progress_dir / stage).create_text("done\n")

    counts = {
        stage: table_row_counts(_read_stage_outputs(spark, stage, paths))
        for stage in stages
    }
    return union_labelled(counts, "stage").selectExpr(
        "table_name AS output", "stage", "row_count"
    )
