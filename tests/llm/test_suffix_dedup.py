"""Test suffix arrays and byte-level deduplication against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
)
from tillwright.llm import queries
from tillwright.llm.suffix_array import compute_lcp_array, build_suffix_array
from tillwright.llm.suffix_dedup import remove_repeated_bytes


def deduplicate_brute_force(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple[bytes, list]]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            substring = data[start : start + min_length]
            if substring in seen:
                removed_mask[start : start + min_length] = b"x" * min_length
            seen.add(substring)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = kept_bytes, [
            run.span() for run in re.finditer(b"x+", removed_mask)
        ]
    return results


def collect_dedup_results(df) -> dict[int, tuple[bytes, list]]:
    rows = df.collect()
    return {
        row.doc_id: (row.kept_bytes, [*map(tuple, row.removed_spans)]) for row in rows
    }


@given(
    st.lists(st.sampled_from([0, 1, 2, 97, 255]), max_size=70).map(bytes),
    st.integers(1, 80),
)
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    array = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(array, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(array, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize("length", [1, 17, 100])
def test_only_later_occurrences_are_removed(spark, length):
    texts = generate_overlapping_texts(length, 60)
    doc_ids = random.Random(1).sample(range(-500, 500), len(texts))
    deduplicated_df = remove_repeated_bytes(
        create_documents_df(spark, texts, doc_ids), length
    )
    assert collect_dedup_results(deduplicated_df) == deduplicate_brute_force(
        dict(zip(doc_ids, texts)), length
    )


def test_splitting_skewed_anchors_preserves_results(spark):
    rng = random.Random(2)
    line = generate_text(rng, 12)
    passage = generate_text(rng, 40)
    shared_texts = [line, passage, passage[:99], passage[:100]]
    texts = [
        f"{generate_text(rng, 20)}{rng.choice(shared_texts)}{generate_text(rng, 20)}"
        for _ in range(300)
    ]
    deduplicated_df = remove_repeated_bytes(
        create_documents_df(spark, texts), shard_bytes=2048
    )
    assert collect_dedup_results(deduplicated_df) == deduplicate_brute_force(
        dict(enumerate(texts)), 100
    )


def test_null_ids_sort_last_and_duplicate_rows_keep_one_copy_of_text(spark):
    first = generate_text(random.Random(3), 50)
    second = generate_text(random.Random(4), 50)
    deduplicated_df = remove_repeated_bytes(
        create_documents_df(spark, [first, first, second, second], [None, 9, 1, 1])
    )
    actual = sorted(
        (row.doc_id or 0, row.kept_bytes.decode()) for row in deduplicated_df.collect()
    )
    assert actual == [(0, ""), (1, ""), (1, second), (9, first)]


def test_repeated_bytes_query_matches_reference_counts_and_digests(
    spark, corpus_dir, sample_texts
):
    results = collect_by_doc_id(queries.repeated_bytes(spark, corpus_dir))
    assert results.keys() == sample_texts.keys()
    for doc_id, (kept_bytes, spans) in deduplicate_brute_force(
        sample_texts, 100
    ).items():
        n_bytes = len(sample_texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert results[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            digest,
        )
