"""Helpers for loading query inputs from a directory of raw exports."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.churn.features import churn_features
from tillwright.operators.star import build_star
from tillwright.sources.raw import load_raw_tables, read_raw_table
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import Tables


def load_star_schema(spark: SparkSession, data_dir: str) -> Tables:
    """Build the star schema as lazily evaluated DataFrames over the raw tables."""
    return build_star(load_raw_tables(spark, data_dir))


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reviews table, which is not part of the star schema."""
    return read_raw_table(spark, data_dir, "raw_reviews")


def load_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn features lazily, for queries that read them once."""
    return churn_features(
        load_star_schema(spark, data_dir), load_reviews(spark, data_dir)
    )


def materialize_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the churn features to a scratch table, for queries that read them repeatedly."""
    return materialize(load_churn_features(spark, data_dir), "churn-features")
