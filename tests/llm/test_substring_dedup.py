"""Test word-window deduplication against a brute-force reference."""

import hashlib
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
    split_words,
)
from tillwright.llm import queries
from tillwright.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_windows


def compute_expected_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    def build_ngrams(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    counts = Counter(
        ngram for words in words_by_doc.values() for ngram in build_ngrams(words)
    )
    expected_words = {}
    for doc_id, words in words_by_doc.items():
        duplicate_starts = (
            start
            for start, ngram in enumerate(build_ngrams(words))
            if counts[ngram] > 1
        )
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + window)
        }
        expected_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return expected_words


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 10, 35])
def test_removes_all_occurrences_of_repeated_windows(spark, window):
    texts = generate_overlapping_texts(window, 80)
    results = collect_by_doc_id(
        remove_repeated_windows(create_documents_df(spark, texts), window)
    )
    for doc_id, expected_words in compute_expected_words(
        dict(enumerate(texts)), window
    ).items():
        row = results[doc_id]
        data = bytearray((texts[doc_id] or "").encode())
        assert split_words(row.kept_text) == expected_words
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(split_words(row.text)),
            len(expected_words),
        )
        for start, end in reversed(row.removed_spans):
            del data[start:end]
        assert data.decode() == row.kept_text


def test_removes_window_length_matches_but_not_shorter_ones_at_all_offset_pairs(spark):
    def build_text(
        padding_word: str, offset: int, passage_id: str, n_words: int
    ) -> str:
        return " ".join(
            [*[padding_word] * offset, *(f"{passage_id}.{i}" for i in range(n_words))]
        )

    cases = [
        (a, b, n_words) for a in range(21) for b in range(21) for n_words in (34, 35)
    ]
    texts = [
        build_text(padding_word, offset, f"passage{case_id}", n_words)
        for case_id, (*offsets, n_words) in enumerate(cases)
        for padding_word, offset in zip("xy", offsets)
    ]
    results = collect_by_doc_id(
        remove_repeated_windows(create_documents_df(spark, texts))
    )
    assert [results[doc_id].n_removed for doc_id in range(len(texts))] == [
        0,
        0,
        35,
        35,
    ] * 21 * 21


def test_treats_identical_rows_as_duplicates_and_preserves_whitespace(spark):
    passage = generate_text(random.Random(1), 40)
    texts = [passage, passage, f"a\tb\n\n{passage}\nc  d\n"]
    rows = remove_repeated_windows(
        create_documents_df(spark, texts, [1, 1, None])
    ).collect()
    assert sorted(row.kept_text for row in rows) == ["", "", "a\tb\n\nc  d\n"]


def test_repeated_windows_query_matches_reference_counts_and_digests(
    spark, corpus_dir, sample_texts
):
    results = collect_by_doc_id(queries.repeated_windows(spark, corpus_dir))
    assert results.keys() == sample_texts.keys()
    for doc_id, expected_words in compute_expected_words(sample_texts, 35).items():
        n_words = len(split_words(sample_texts[doc_id]))
        digest = hashlib.sha256(" ".join(expected_words).encode()).hexdigest()
        assert results[doc_id] == (
            doc_id,
            n_words,
            n_words - len(expected_words),
            digest,
        )
