"""Tests for candidate generation in hot buckets, checked against brute-force pair enumeration."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)
from tillwright.llm.crowds import (
    bucket_by_rare_shingles,
    bucket_by_rare_words,
    find_hot_bucket_members,
    assign_bucket_families,
    in_tiles,
    drop_unmatchable_texts,
)
from tillwright.llm.order_minhash import (
    OrderMinHash,
    verify_near_duplicates,
    extract_shingles,
)

ENTRIES_SCHEMA = "node long, component long, bucket long"


def collect_by_bucket(df) -> list[list]:
    buckets = defaultdict(list)
    for row in df.orderBy("node").collect():
        buckets[row.bucket].append(row)
    return list(buckets.values())


def test_only_large_multi_component_buckets_are_hot(spark):
    single_component = [(node, 0, 1) for node in range(4)]
    small_bucket = [(node, node, 2) for node in range(4, 7)]
    hot_buckets = [
        (node, node % 2, bucket) for node in range(7, 11) for bucket in (3, 4)
    ]
    entries_df = spark.createDataFrame(
        single_component + small_bucket + hot_buckets, ENTRIES_SCHEMA
    )
    assert sorted(
        row.node for row in find_hot_bucket_members(entries_df, 3).collect()
    ) == [7, 8, 9, 10]


def test_rare_shingle_buckets_pair_similar_texts_but_not_on_boilerplate_alone(spark):
    rng, minhash = random.Random(1), OrderMinHash()
    passage = generate_text(rng, 150)
    unrelated = [f"{passage} {generate_text(rng, 80)}" for _ in range(20)]
    variants = [
        f"{generate_text(rng, n % 9)} {passage} {generate_text(rng, n)}"
        for n in range(90)
    ]
    texts = [
        *unrelated,
        *variants,
        *(apply_random_edits(rng, text, 8) for text in variants),
        *EDGE_CASE_TEXTS,
    ]
    shingles = [
        set(doc_shingles)
        for doc_shingles in extract_shingles(pa.chunked_array([texts]), minhash)
    ]
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 5 * len(shingles[a] & shingles[b])
        >= 4 * max(len(shingles[a]), len(shingles[b]))
    }
    nodes_df = create_documents_df(spark, texts).selectExpr(
        "doc_id AS node", "doc_id AS component", "text"
    )
    buckets = collect_by_bucket(bucket_by_rare_shingles(nodes_df, minhash))
    candidate_pairs = {
        (a.node, b.node) for members in buckets for a, b in combinations(members, 2)
    }
    assert len(similar_pairs) > 100 and similar_pairs <= candidate_pairs
    unrelated_buckets = {
        row.bucket
        for members in buckets
        for row in members
        if row.node < len(unrelated)
    }
    assert unrelated_buckets and unrelated_buckets.isdisjoint(
        set.intersection(*shingles[: len(unrelated)])
    )


def create_family_members_df(
    spark, texts: list, components: list[int], families: list[int]
):
    word_counts = [len(split_words(text)) for text in texts]
    rows = zip(range(len(texts)), components, families, word_counts, texts)
    schema = "node long, component long, family long, n_words long, text string"
    return spark.createDataFrame(list(rows), schema).repartition(3)


@pytest.mark.parametrize("similarity, vocabulary", [(0.8, 0.5), (0.6, 0), (0.95, 0.9)])
def test_rare_word_buckets_cover_all_near_duplicate_pairs_in_a_family(
    spark, similarity, vocabulary
):
    rng = random.Random(2)
    minhash = OrderMinHash(similarity, vocabulary)
    passage = generate_text(rng, 60)
    words = [f"w{i}" for i in range(100)]
    prefixed = [f"{passage} {generate_text(rng, n)}" for n in range(0, 80, 2)]
    padded = [generate_text(rng, 12) + " buy now" * 40 for _ in range(10)]
    originals = [*prefixed, *padded, *(generate_text(rng, n) for n in range(1, 30))]
    near_duplicates = [
        apply_random_edits(rng, text, len(text.split()) // rng.randint(3, 20))
        for text in originals
    ]
    edited_words = [word if i % 5 != 2 else f"x{i}" for i, word in enumerate(words)]
    at_threshold = [" ".join(tokens) for tokens in (words, words[:80], edited_words)]
    texts = [*originals, *near_duplicates, *at_threshold, *EDGE_CASE_TEXTS]
    pairs = list(combinations(range(len(texts)), 2))
    pair_texts = (
        pa.chunked_array([[texts[i] for i in indices]]) for indices in zip(*pairs)
    )
    duplicate_pairs = {
        pair
        for pair, is_duplicate in zip(
            pairs, verify_near_duplicates(*pair_texts, minhash)
        )
        if is_duplicate
    }
    members_df = create_family_members_df(
        spark, texts, list(range(len(texts))), [0] * len(texts)
    )
    buckets = collect_by_bucket(
        bucket_by_rare_words(drop_unmatchable_texts(members_df, minhash), minhash)
    )
    candidate_pairs = {
        (a.node, b.node) for rows in buckets for a, b in combinations(rows, 2)
    }
    assert len(duplicate_pairs) > 5 and duplicate_pairs <= candidate_pairs


def test_drops_texts_with_no_match_in_another_component_of_their_family(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 20)
    paired_texts = [
        text for _ in range(3) for text in [f"{passage} {generate_text(rng, 100)}"] * 2
    ]
    members_df = create_family_members_df(
        spark, paired_texts, [0, 1, 2, 2, 4, 5], [0, 0, 0, 0, 0, 1]
    )
    assert sorted(
        row.node for row in drop_unmatchable_texts(members_df, OrderMinHash()).collect()
    ) == [0, 1]


def test_only_overlapping_hot_buckets_share_a_family(spark):
    nodes_by_bucket = {1: [0, 1, 2], 2: [1, 3], 3: [1, 2, 4], 4: [5, 6], 5: [6, 7]}
    entries = [
        (node, node, bucket)
        for bucket, nodes in nodes_by_bucket.items()
        for node in nodes
    ]
    families_df = assign_bucket_families(
        find_hot_bucket_members(spark.createDataFrame(entries, ENTRIES_SCHEMA), 1)
    )
    assert dict(families_df.collect()) == {1: 1, 2: 1, 3: 1, 4: 6, 5: 6}


def test_tiles_are_bounded_and_cover_each_cross_component_pair_once(spark):
    components = [0] * 200 + [node // 2 for node in range(200, 260)]
    entries = [(node, component, 7) for node, component in enumerate(components)]
    tiles = collect_by_bucket(
        in_tiles(spark.createDataFrame(entries, ENTRIES_SCHEMA), 20)
    )
    pair_counts = Counter(
        (a.node, b.node)
        for members in tiles
        for a, b in combinations(members, 2)
        if a.side != b.side and components[a.node] != components[b.node]
    )
    assert pair_counts == {
        (a, b): 1
        for a, b in combinations(range(260), 2)
        if components[a] != components[b]
    }
    assert max(map(len, tiles)) < 65


def test_tiling_does_not_replicate_a_large_component_paired_with_a_singleton(spark):
    entries_df = spark.range(5001).selectExpr(
        "id AS node", "id DIV 5000 AS component", "1L AS bucket"
    )
    # Large-component rows land in one tile each. The singleton goes to those 50 tiles plus its own.
    assert in_tiles(entries_df, 100).count() == 5000 + 50 + 1
    assert in_tiles(entries_df.filter("component = 0"), 100).isEmpty()
