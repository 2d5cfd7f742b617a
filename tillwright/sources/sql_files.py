"""Run Spark SQL statements from files."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.sources.files import Location


def run_sql_file(spark: SparkSession, path: str) -> DataFrame:
    """Run a single-statement Spark SQL file against the session's registered tables."""
    return spark.sql(Location(spark, path).read_text())
