"""Ingest a directory of review exports, loading or rejecting each file as a whole."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.functions.joins import join_skewed
from tillwright.sources.csv_files import map_fields_by_header, is_missing
from tillwright.sources.csv_records import CsvRecords
from tillwright.sources.raw import RAW_COLUMNS, RAW_SCHEMAS
from tillwright.sources.scratch import materialized
from tillwright.sources.warehouse import Warehouse

RECEIVED_REVIEWS = "received_reviews"
FILE_AUDITS = "received_files"
REFUSED_FILES = "refused_files"

_REVIEW_COLUMNS = RAW_COLUMNS["raw_reviews"]
_AUDIT_COLUMNS = ("column_count", "nulls", "duplicates")


def _validate_files(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each file's ``outcome`` (its first error or ``loaded``), with audit metrics if loaded."""
    normalized_fields = F.transform(
        "fields", lambda field: F.when(is_missing(field), "").otherwise(field)
    )
    row_hashes = (
        F.xxhash64(F.lit(salt), normalized_fields) for salt in ("high", "low")
    )
    file_stats = records.groupBy("file").agg(
        F.min_by("fault", F.when(F.isnotnull("fault"), F.col("line"))).alias("fault"),
        F.sum(F.size(F.filter("fields", is_missing))).alias("nulls"),
        (F.count("*") - F.count_distinct(*row_hashes)).alias("duplicates"),
    )
    has_required_columns = F.size(
        F.array_except(F.lit(list(_REVIEW_COLUMNS)), "header")
    ).eqNullSafe(0)
    outcome = F.coalesce(
        "fault", F.when(has_required_columns, "loaded").otherwise("missing_column")
    )
    # Paths are URIs, where "+" is literal, so escape it to stop url_decode turning it into a space.
    stem = F.regexp_extract("file", r"([^/]*?)(\.csv(\.\w+)?)?$", 1)
    file_name = F.url_decode(F.replace(stem, F.lit("+"), F.lit("%2B")))
    files = headers.withColumn("column_count", F.size("header")).join(
        file_stats, "file", "left"
    )
    files = files.fillna(0)
    audit_columns = (
        F.when(outcome == "loaded", F.col(metric)).alias(metric)
        for metric in _AUDIT_COLUMNS
    )
    return files.select(
        "file", file_name.alias("file_name"), outcome.alias("outcome"), *audit_columns
    )


def intake_report(warehouse: Warehouse) -> DataFrame:
    """Report each file's outcome, audit metrics, and stored row, score and character counts."""
    stored = warehouse.tables()
    string_columns = [
        name for name, data_type in _REVIEW_COLUMNS.items() if data_type == "string"
    ]
    review_stats = (
        stored[RECEIVED_REVIEWS]
        .groupBy("file_name")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count("review_score").alias("stored_scores"),
            F.sum(F.length(F.concat_ws("", *string_columns))).alias(
                "stored_characters"
            ),
        )
    )
    file_audits = stored[FILE_AUDITS].drop("file")
    return file_audits.join(review_stats, "file_name", "left").fillna(
        0, review_stats.columns
    )


def run_review_intake(
    spark: SparkSession, input_dir: str, warehouse_dir: str
) -> DataFrame:
    """Load reviews from the valid CSV files in a directory, record rejected files, and return a report.

    Validation depends only on file content. The tables are overwritten to mirror the directory,
    so reruns create no duplicates and pick up any corrected files.
    """
    files = CsvRecords(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    schema = StructType.fromDDL(RAW_SCHEMAS["raw_reviews"])
    with materialized(
        files.records, "review-records"
    ) as records, warehouse.update() as update:
        file_audits = update.replace(
            FILE_AUDITS, _validate_files(records, files.headers)
        )
        valid_files = file_audits.filter("outcome = 'loaded'").select(
            "file", "file_name"
        )
        reviews = join_skewed(
            map_fields_by_header(records, files.headers, schema), valid_files, ["file"]
        )
        update.replace(RECEIVED_REVIEWS, reviews.select("row.*", "file_name"))
        rejected_files = file_audits.filter("outcome != 'loaded'")
        update.replace(
            REFUSED_FILES,
            rejected_files.selectExpr("file", "file_name", "outcome AS reason"),
        )
    return intake_report(warehouse)
