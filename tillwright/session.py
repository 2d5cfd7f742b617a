"""SparkSession setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Settings that must be applied before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    # Optimize skewed joins even if it adds a shuffle, since user-supplied SQL may need it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long string IDs are slow to sort, so prefer a shuffled hash join if all partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys not set by the user or the cluster, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session. Master, sizes and ``spark.checkpoint.dir`` are the cluster's."""
    builder = SparkSession.builder.appName(name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    set_defaults(spark, _SQL_DEFAULTS)
    if is_local(spark):
        set_defaults(
            spark, {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
        )
    return spark
