"""Test that results stay exact when the corpus is partitioned as finely as a very large one.

Each block holds a few documents, tasks read partial blocks, and every shard receives its records
in many chunks. A third of the documents are duplicates of one text.
"""

import math
import random

import pytest

from tests import support
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
    split_words,
)
from tests.llm.test_substring_dedup import compute_expected_words
from tests.llm.test_suffix_dedup import deduplicate_brute_force, collect_dedup_results
from tests.llm.test_suffix_tree_lm import ReferenceSuffixTree, get_metrics
from tillwright.llm import grams
from tillwright.llm.substring_dedup import remove_repeated_windows
from tillwright.llm.suffix_dedup import remove_repeated_bytes
from tillwright.llm.suffix_tree_lm import fit_suffix_tree, score_texts
from tillwright.llm.support import texts as text_arrays

TEXTS = [
    *generate_overlapping_texts(5, 200),
    *[generate_text(random.Random(5), 60)] * 100,
]


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(text_arrays, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(text_arrays, "PIECE_BYTES", 700)
    small_split_conf = {
        "parquet.block.row.count.limit": 7,
        "spark.sql.files.maxPartitionBytes": 6000,
    }
    with support.settings(spark, small_split_conf):
        yield create_documents_df(spark, TEXTS)


def test_byte_dedup_matches_brute_force(docs):
    assert collect_dedup_results(
        remove_repeated_bytes(docs)
    ) == deduplicate_brute_force(dict(enumerate(TEXTS)), 100)


def test_window_dedup_matches_brute_force(docs):
    results = collect_by_doc_id(remove_repeated_windows(docs))
    expected = compute_expected_words(dict(enumerate(TEXTS)), 35)
    assert {
        doc_id: split_words(row.kept_text) for doc_id, row in results.items()
    } == expected


def test_language_model_scores_match_reference(docs):
    min_count = math.ceil(0.004 * sum(len(split_words(text)) + 1 for text in TEXTS))
    reference = ReferenceSuffixTree(TEXTS, min_count=min_count)
    model = fit_suffix_tree(docs, min_count=min_count)
    assert model.nodes.count() == len(reference.retained) > 1
    results = collect_by_doc_id(score_texts(docs, model))
    for doc_id, text in enumerate(TEXTS):
        assert get_metrics(results[doc_id]) == pytest.approx(
            reference.scores(text), rel=1e-12
        )


def test_language_model_scores_match_reference_when_split_in_half_with_bitmap_collisions(
    docs, monkeypatch
):
    monkeypatch.setattr(grams, "HALVED_FROM_TOKENS", 1)
    monkeypatch.setattr(grams, "BITMAP_WORDS", 2)
    reference = ReferenceSuffixTree(TEXTS, max_depth=2)
    model = fit_suffix_tree(docs, max_depth=2)
    assert model.nodes.count() == len(reference.retained) > 1
    results = collect_by_doc_id(score_texts(docs, model))
    for doc_id, text in enumerate(TEXTS):
        assert get_metrics(results[doc_id]) == pytest.approx(
            reference.scores(text), rel=1e-12
        )
