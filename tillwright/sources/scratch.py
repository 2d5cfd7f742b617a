"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwright.session import is_local
from tillwright.sources.files import Location, OwnFolder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the application ends."""
    folder = Location(spark, _get_checkpoint_dir(spark)).new_folder(label)
    folder.remove_on_exit()
    return folder


def _write_and_read_parquet(
    folder: OwnFolder, frame: DataFrame, compression: str | None = None
) -> DataFrame:
    frame.write.mode("append").parquet(str(folder), compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(str(folder))


def materialize(
    frame: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, it also
    allows column pruning downstream and gives the optimizer accurate size statistics.
    ``compression`` overrides the session's Parquet codec.
    """
    return _write_and_read_parquet(
        create_scratch_folder(frame.sparkSession, label), frame, compression
    )


def iterate_until(
    frame: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
    label: str,
) -> DataFrame:
    """Apply ``step`` until ``is_done``, materializing each result and deleting the previous one."""
    previous_folder = None
    while True:
        folder = create_scratch_folder(frame.sparkSession, label)
        frame = _write_and_read_parquet(folder, step(frame))
        if previous_folder:
            previous_folder.remove()
        if is_done(frame):
            return frame
        previous_folder = folder


@contextmanager
def materialized(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of a ``with`` block, for streaming jobs that never exit."""
    spark = frame.sparkSession
    folder = Location(spark, _get_checkpoint_dir(spark)).new_folder(label)
    try:
        yield _write_and_read_parquet(folder, frame)
    finally:
        folder.remove()
