"""Save and load fitted models."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tillwright.sources.files import Location, VersionedFolder


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save ``model``, including its category encodings, as the latest version in ``folder``.

    The version is assigned only after the write completes, so an interrupted save leaves the previous
    model in place. Earlier versions are kept for rollback; each is a standard MLlib ``PipelineModel``.
    """
    root = Location(spark, folder)
    with root.draft() as staging_path:
        model.write().session(spark).save(str(staging_path))
        versions = VersionedFolder(root)
        staging_path.rename_to(versions.at(versions.current() + 1))


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version from ``folder``."""
    versions = VersionedFolder(Location(spark, folder))
    latest_version = versions.current()
    if not latest_version:
        raise FileNotFoundError(f"No model has been saved in {folder}")
    return PipelineModel.read().session(spark).load(str(versions.at(latest_version)))
