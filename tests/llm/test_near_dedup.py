"""Tests for Order MinHash near-duplicate clustering, checked against all-pairs edit distance."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_doc_id,
    generate_shared_prefix_pairs,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)
from tillwright.llm import near_dedup, queries
from tillwright.llm.alignment import Sequences, compute_banded_edit_distances
from tillwright.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tillwright.llm.order_minhash import OrderMinHash, compute_profiles


def edit_distance(left: list, right: list) -> int:
    offsets = np.arange(len(right) + 1)
    row = offsets
    right_hashes = np.array([hash(symbol) for symbol in right])
    for symbol in left:
        costs = np.minimum(row[1:] + 1, row[:-1] + (right_hashes != hash(symbol)))
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return int(row[-1])


def compute_reference_classes(texts: dict[int, str | None]) -> dict[int, int]:
    words = {
        i: [word.encode().lower() for word in split_words(text)]
        for i, text in texts.items()
    }
    vocab = {doc_id: set(doc_words) for doc_id, doc_words in words.items()}
    class_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        max_edits = max(len(words[a]), len(words[b])) // 5
        if (
            abs(len(words[a]) - len(words[b])) > max_edits
            or len(vocab[a] - vocab[b]) > max_edits
        ):
            continue
        if 2 * len(vocab[a] & vocab[b]) < max(len(vocab[a]), len(vocab[b])):
            continue
        if (
            class_ids[a] != class_ids[b]
            and edit_distance(words[a], words[b]) <= max_edits
        ):
            min_id, max_id = sorted([class_ids[a], class_ids[b]])
            class_ids = {
                i: min_id if class_id == max_id else class_id
                for i, class_id in class_ids.items()
            }
    return class_ids


def collect_class_ids(df) -> dict[int, int]:
    return {doc_id: row.class_id for doc_id, row in collect_by_doc_id(df).items()}


def packed(sequences: list[list[int]]) -> Sequences:
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int64
    )
    return Sequences(symbols, np.cumsum([0, *map(len, sequences)]))


short_sequences = st.lists(st.integers(0, 2), max_size=14)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.tuples(short_sequences, short_sequences, st.integers(0, 15)), max_size=4
    ),
    st.sampled_from([0, 99]),
)
def test_banded_edit_distance_matches_reference(cases, padding_length):
    left_seqs, right_seqs = (
        [case[side][:3] + [0] * padding_length + case[side][3:] for case in cases]
        for side in (0, 1)
    )
    limits = np.array([limit for *_, limit in cases])
    distances = np.array([*map(edit_distance, left_seqs, right_seqs)])
    actual = compute_banded_edit_distances(
        packed(left_seqs), packed(right_seqs), limits
    )
    assert actual.tolist() == np.where(distances <= limits, distances, -1).tolist()


def test_sketches_are_sensitive_to_shingle_order_and_repetition():
    rng = random.Random(4)
    first = generate_text(rng, 2000)
    second = generate_text(rng, 2000)
    text = f"{first} {second}"
    texts = pa.chunked_array(
        [[text, text.upper(), f"{second} {first}", f"{text} {text}"]]
    )
    sketches = np.array(
        compute_profiles(texts, OrderMinHash(sketches=2000))["sketches"].to_pylist()
    )
    # Two min-hashes keep their order with probability 1/2, and both fall in the first copy with 1/4.
    assert (sketches == sketches[0]).mean(axis=1) == pytest.approx(
        [1, 1, 0.5, 0.25], abs=0.04
    )


def test_clusters_direct_and_transitive_duplicates_without_false_positives(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, rng.randint(30, 300)) for _ in range(30)]
    near_duplicates = [
        apply_random_edits(rng, text, len(text.split()) // 12)
        for text in originals[:20]
    ]
    edit_chain = [generate_text(rng, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 14))
    words = generate_text(rng, 100).split()
    at_threshold = words[:80] + ["x"] * 20
    below_threshold = ["y"] * 21 + words[21:]
    variants = [
        " ".join(tokens)
        for tokens in (words, at_threshold, below_threshold, words[50:] + words[:50])
    ]
    texts = [
        *variants,
        *originals,
        *near_duplicates,
        *edit_chain,
        originals[-1],
        originals[-2].upper(),
        "a",
        "b",
    ]
    texts[4:4] = [generate_text(rng, 50) + " buy now" * 200 for _ in range(2)]
    class_ids = collect_class_ids(
        near_duplicate_classes(create_documents_df(spark, texts))
    )
    assert class_ids == compute_reference_classes(dict(enumerate(texts)))
    assert [class_ids[doc_id] for doc_id in range(6)] == [0, 0, 2, 3, 4, 5]


@pytest.mark.parametrize("crowd", [2, 16])
def test_finds_all_duplicates_in_hot_buckets(spark, crowd):
    rng = random.Random(2)
    passage = generate_text(rng, 90)
    frequent_text = generate_text(rng, 100)
    prefixed = [f"{passage} {generate_text(rng, 50)}" for _ in range(80)]
    near_duplicates = [apply_random_edits(rng, text, 8) for text in prefixed[:25]]
    whitespace_variants = [frequent_text + " " * n_spaces for n_spaces in range(40)]
    texts = [
        *prefixed,
        *near_duplicates,
        *whitespace_variants,
        *(apply_random_edits(rng, frequent_text, 5) for _ in range(120)),
    ]
    classes_df = near_duplicate_classes(
        create_documents_df(spark, texts), OrderMinHash(crowd=crowd)
    )
    assert collect_class_ids(classes_df) == compute_reference_classes(
        dict(enumerate(texts))
    )


def test_clusters_texts_that_share_only_a_long_passage(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 100)
    texts = [
        f"{passage} {generate_text(rng, rng.randrange(10, 60))}" for _ in range(150)
    ]
    class_ids = collect_class_ids(
        near_duplicate_classes(create_documents_df(spark, texts))
    )
    assert class_ids == compute_reference_classes(dict(enumerate(texts)))
    assert 1 < len(set(class_ids.values())) < len(texts)


def test_clusters_duplicate_pairs_that_share_only_boilerplate_shingles(spark):
    passage = generate_text(random.Random(6), 100)
    n_docs = 6 * OrderMinHash().crowd

    # Synthetic 41-word suffixes: every second word is shared within a pair, and none across pairs.
    def build_suffix(doc_id: int) -> str:
        return (
            " ".join(f"a{doc_id}x{pos} b{doc_id // 2}x{pos}" for pos in range(20))
            + f" c{doc_id}"
        )

    texts = [f"{passage} {build_suffix(doc_id)}" for doc_id in range(n_docs)]
    class_ids = collect_class_ids(
        near_duplicate_classes(create_documents_df(spark, texts))
    )
    misclustered_ids = [
        doc_id for doc_id in range(n_docs) if class_ids[doc_id] != doc_id - doc_id % 2
    ]
    assert len(misclustered_ids) == 0


def test_clusters_hot_bucket_members_when_leaders_have_no_matches(spark):
    rng = random.Random(5)
    passages = [generate_text(rng, 70) for _ in range(3)]
    excerpts = [" ".join(pair) for pair in combinations(passages, 2)]
    texts = [
        *excerpts,
        *(" ".join([*passages, generate_text(rng, 30)]) for _ in range(12)),
    ]
    # Every shared sketch forms a hot bucket, and a shorter excerpt is the leader of nearly all of them.
    class_ids = collect_class_ids(
        near_duplicate_classes(create_documents_df(spark, texts), OrderMinHash(crowd=1))
    )
    assert class_ids == compute_reference_classes(dict(enumerate(texts)))
    assert set(class_ids.values()) == {0, 1, 2, 3}


@pytest.fixture
def aligned_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs sent for alignment in each pass."""
    pair_counts = []
    original_links = near_dedup._links

    def links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    return pair_counts


def test_avoids_all_pairs_alignment_when_leaders_have_no_matches(spark, aligned_pairs):
    rng = random.Random(5)
    passages = [generate_text(rng, 70) for _ in range(3)]
    excerpts = [" ".join(pair) for pair in combinations(passages, 2)]
    texts = [
        *excerpts,
        *(" ".join([*passages, generate_text(rng, 30)]) for _ in range(200)),
    ]
    class_ids = collect_class_ids(
        near_duplicate_classes(create_documents_df(spark, texts))
    )
    assert class_ids == {doc_id: min(doc_id, 3) for doc_id in range(len(texts))}
    assert sum(aligned_pairs) < 10 * len(texts)


def test_finds_duplicates_when_initial_candidates_fail_verification(
    spark, aligned_pairs
):
    rng = random.Random(7)
    passages = [generate_text(rng, 30) for _ in range(6)]
    # Synthetic permutations of the same passages, which only alignment can distinguish.
    permuted = [" ".join(rng.sample(passages, 6)) for _ in range(30)]
    texts = [*permuted, *(f"{text} {generate_text(rng, 3)}" for text in permuted)]
    class_ids = collect_class_ids(
        near_duplicate_classes(create_documents_df(spark, texts))
    )
    assert class_ids == compute_reference_classes(dict(enumerate(texts)))
    assert len(aligned_pairs) == 3


@pytest.mark.parametrize(
    "common",
    [generate_text(random.Random(9), 100), "buy now " * 200],
    ids=["passage", "padding"],
)
def test_tile_rows_scale_linearly_with_hot_bucket_size(spark, tile_rows, common):
    for n_docs in (200, 800):
        docs = create_documents_df(spark, generate_shared_prefix_pairs(common, n_docs))
        class_ids = collect_class_ids(
            near_duplicate_classes(docs, OrderMinHash(crowd=20))
        )
        assert class_ids == {doc_id: doc_id - doc_id % 2 for doc_id in range(n_docs)}
    assert tile_rows[1] <= 5 * tile_rows[0]


def test_resolves_a_cluster_with_many_leaders_without_tiling(spark, tile_rows):
    rng = random.Random(10)
    original = generate_text(rng, 150)
    texts = [apply_random_edits(rng, original, 8) for _ in range(600)]
    assert set(
        collect_class_ids(
            near_duplicate_classes(create_documents_df(spark, texts))
        ).values()
    ) == {0}
    assert tile_rows == [0]


def test_aligns_deferred_pairs_in_hot_buckets(spark, aligned_pairs):
    rng = random.Random(11)
    passages = [generate_text(rng, 30) for _ in range(6)]
    # Synthetic permutations of the same passages, which only alignment can distinguish.
    permuted = [" ".join(rng.sample(passages, 6)) for _ in range(60)]
    texts = [*permuted, *(f"{text} {generate_text(rng, 3)}" for text in permuted)]
    class_ids = collect_class_ids(
        near_duplicate_classes(
            create_documents_df(spark, texts), OrderMinHash(crowd=10)
        )
    )
    assert class_ids == compute_reference_classes(dict(enumerate(texts)))
    assert len(aligned_pairs) == 3


def test_candidate_pairs_are_unique_across_shared_sketches():
    rng, minhash = random.Random(8), OrderMinHash()
    original = generate_text(rng, 200)
    texts = pa.chunked_array(
        [[apply_random_edits(rng, original, 3) for _ in range(30)]]
    )
    members = pa.Table.from_pylist(
        [
            {
                **profile,
                "node": node,
                "component": node,
                "side": node,
                "bucket": key,
                "key": key,
            }
            for node, profile in enumerate(compute_profiles(texts, minhash).to_pylist())
            for key in profile["sketches"]
        ]
    ).sort_by([("bucket", "ascending"), ("n_words", "ascending")])
    pairs = pa.Table.from_batches(
        near_dedup._generate_candidate_pairs(minhash, members.to_batches(100))
    )
    actual = sorted(tuple(sorted(pair.values())) for pair in pairs.to_pylist())
    assert actual == list(combinations(range(30), 2))


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    texts = ["a b c", "a b c", "a b c", "d e", "d e", None, "", " \n"]
    docs = create_documents_df(spark, texts, [None, 4, 4, None, None, 7, 8, 9])
    deduped_rows = drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, deduped_rows), key=str) == [
        (4, "a b c"),
        (7, None),
        (None, "d e"),
    ]


def test_near_duplicates_query_matches_reference_on_sample_corpus(
    spark, corpus_dir, sample_texts
):
    actual = collect_by_doc_id(queries.near_duplicates(spark, corpus_dir))
    expected = compute_reference_classes(sample_texts)
    class_sizes = Counter(expected.values())
    assert actual == {
        i: (i, class_id, class_sizes[class_id], i == class_id)
        for i, class_id in expected.items()
    }
