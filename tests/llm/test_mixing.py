"""Tests for source mixing, checked against hand-computed budgets and a sequential scan per leaf."""

import random
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from tests import support
from tests.llm.corpora import create_documents_df, generate_text, split_words
from tillwright.llm import queries
from tillwright.llm.mixing import (
    LEVELS,
    Mixture,
    truncate_to_words,
    allocate_leaf_budgets,
    mix_sources,
)

LEAVES = [
    ("web", "en", "big", 1000),
    ("web", "en", "small", 10),
    ("web", "de", "rare", 25),
    ("web", "xx", "banned", 500),
    ("books", None, None, 200),
    ("books", None, "blank", 0),
]
WEIGHTS = {"domain": {"web": 3, "books": 1}, "lang": {"xx": 0}}


def collect_budgets(spark, total_tokens: int) -> dict[str | None, int]:
    leaves_df = spark.createDataFrame(LEAVES, [*LEVELS, "leaf_tokens"])
    budgets_df = allocate_leaf_budgets(
        leaves_df, Mixture(WEIGHTS, total_tokens=total_tokens, max_epochs=2)
    )
    return {row.source: row.budget for row in budgets_df.collect()}


def get_leaf_key(row) -> tuple:
    return row.domain, row.lang, row.source


def test_unused_budget_is_reallocated_to_siblings_before_ancestors(spark):
    assert collect_budgets(spark, 80) == {"big": 15, "small": 15, "rare": 30, None: 20}
    # The small source is exhausted, and its unused budget goes only to its sibling.
    assert collect_budgets(spark, 128) == {"big": 28, "small": 20, "rare": 48, None: 32}
    # German is exhausted too. English covers the shortfall, preserving the domain weights.
    assert collect_budgets(spark, 800) == {
        "big": 530,
        "small": 20,
        "rare": 50,
        None: 200,
    }
    assert collect_budgets(spark, 2000) == {
        "big": 1530,
        "small": 20,
        "rare": 50,
        None: 400,
    }
    assert collect_budgets(spark, 9999) == {
        "big": 2000,
        "small": 20,
        "rare": 50,
        None: 400,
    }
    assert sum(collect_budgets(spark, 7).values()) == 7


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(30)) for _ in range(500)] + [None]
    sources = rng.choices(["hot", "cold", None], [8, 1, 1], k=len(texts))
    langs = rng.choices(["en", "de"], [3, 1], k=len(texts))
    docs = create_documents_df(
        spark, texts, domain=["web"] * len(texts), lang=langs, source=sources
    )
    mixture = Mixture(total_tokens=4001, max_epochs=3)
    all_rows = mix_sources(docs, replace(mixture, total_tokens=10**9)).collect()
    assert len(all_rows) == 3 * sum(map(bool, texts))
    with support.force_shuffle_partitions(spark, 19):
        sampled_rows = mix_sources(docs, mixture).collect()
    remaining_budget = Counter()
    for row in sampled_rows:
        remaining_budget[get_leaf_key(row)] += row.tokens_taken
    assert remaining_budget.total() == 4001
    expected = set()
    for row in sorted(all_rows, key=lambda row: (row.epoch, row.draw)):
        if tokens_taken := min(
            len(split_words(row.text)), remaining_budget[get_leaf_key(row)]
        ):
            expected.add((row.doc_id, row.epoch, tokens_taken))
            remaining_budget[get_leaf_key(row)] -= tokens_taken
    assert sorted(
        (row.doc_id, row.epoch, row.tokens_taken) for row in sampled_rows
    ) == sorted(expected)
    reseeded_rows = mix_sources(docs, replace(mixture, seed=7)).collect()
    assert {row.doc_id for row in reseeded_rows} != {row.doc_id for row in sampled_rows}


def test_duplicate_rows_are_truncated_equally(spark):
    docs = create_documents_df(
        spark, ["a b c d"] * 3, [None] * 3, **dict.fromkeys(LEVELS, [None] * 3)
    )
    sampled_rows = mix_sources(docs, Mixture(total_tokens=7)).collect()
    assert [row.tokens_taken for row in sampled_rows] == [2, 2, 2]


def test_truncate_to_words_preserves_whitespace(spark):
    truncated = truncate_to_words(F.lit("\n a\t🙂  c d"), F.col("id"))
    assert [row[0] for row in spark.range(1, 4).select(truncated).collect()] == [
        "\n a",
        "\n a\t🙂",
        "\n a\t🙂  c",
    ]


def test_source_mixture_query_matches_domain_weights(spark, corpus_dir, sample_texts):
    total_tokens = sum(len(split_words(text)) for text in sample_texts.values())
    sampled_df = queries.source_mixture(spark, corpus_dir)
    tokens_by_domain = dict(sampled_df.groupBy("domain").sum("tokens_taken").collect())
    assert sum(tokens_by_domain.values()) == total_tokens
    for domain, weight in queries.MIXTURE.weights["domain"].items():
        assert abs(tokens_by_domain[domain] - total_tokens * weight / 100) <= 1
