"""Shared fixtures: a local SparkSession, plus sample and synthetic shop datasets."""

import os

import pytest

from tests import shops, support
from tillwright.operators.churn import forest
from tillwright.queries.inputs import materialize_churn_features
from tillwright.sources.scratch import materialize
from tillwright.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return support.create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Path to a realistic dataset with a few thousand orders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    """Path to a small dataset with many nulls, duplicates, orphaned rows, ties and invalid values."""
    return shops.write_parquet(
        shops.generate_dirty_tables(), tmp_path_factory.mktemp("messy")
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    """Path to a dataset whose tables are all empty."""
    return shops.write_parquet({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tiny_shop(tmp_path_factory) -> str:
    """Path to a nine-order dataset, small enough to compute expected results by hand."""
    return shops.write_parquet(shops.TINY_TABLES, tmp_path_factory.mktemp("tiny"))


@pytest.fixture(scope="session", params=["sample_shop", "messy_shop", "empty_shop"])
def any_shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_features(spark, sample_shop):
    return materialize_churn_features(spark, sample_shop)


@pytest.fixture(scope="session")
def messy_features(spark, messy_shop):
    return materialize_churn_features(spark, messy_shop)


@pytest.fixture(scope="session")
def sample_training(sample_features):
    """A forest model trained on the sample dataset, and its materialized scores for all feature rows."""
    model, scores = forest.train_with_holdout(sample_features)
    return model, materialize(scores, "scores")
