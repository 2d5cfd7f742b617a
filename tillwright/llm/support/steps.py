"""Checkpoint the steps of a long job to limit disk usage and tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwright.session import set_defaults
from tillwright.sources.files import OwnFolder
from tillwright.sources.scratch import create_scratch_folder

# A step's shuffle files are safe to delete once its output is written.
_STEP_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def _temporary_step_conf(spark: SparkSession) -> Iterator[None]:
    changed_keys = set_defaults(spark, _STEP_SPARK_CONF)
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.unset(key)


def _materialize_to_parquet(
    frame: DataFrame, folder: OwnFolder, **options: int
) -> DataFrame:
    spark = frame.sparkSession
    with _temporary_step_conf(spark):
        frame.write.mode("append").options(compression="zstd", **options).parquet(
            str(folder)
        )
    return spark.read.schema(frame.schema).parquet(str(folder))


def stored(frame: DataFrame, label: str) -> DataFrame:
    """A scan of the frame, written to ``spark.checkpoint.dir`` for the rest of the application."""
    return _materialize_to_parquet(
        frame, create_scratch_folder(frame.sparkSession, label)
    )


class Steps:
    """Intermediate tables in ``spark.checkpoint.dir`` that are removed when the block ends."""

    def __init__(self) -> None:
        self._folders: list[OwnFolder] = []

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._folders:
            folder.remove()

    def store(self, frame: DataFrame, label: str, **options: int) -> DataFrame:
        """Write ``frame`` to Parquet with the given writer options and read it back."""
        self._folders.append(create_scratch_folder(frame.sparkSession, label))
        return _materialize_to_parquet(frame, self._folders[-1], **options)
