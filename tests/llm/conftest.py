"""Fixtures for loading the sample corpus and measuring the near-deduplication workload."""

import os

import pyarrow.parquet as pq
import pytest

from tillwright.llm import near_dedup


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample(corpus_dir):
    """Return a function that reads the rows of a sample table without Spark."""
    return lambda table: pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample("documents")}


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the output row count of each ``in_tiles`` call."""
    row_counts = []
    original_in_tiles = near_dedup.in_tiles

    def in_tiles_spy(*args):
        tiles_df = original_in_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_dedup, "in_tiles", in_tiles_spy)
    return row_counts
