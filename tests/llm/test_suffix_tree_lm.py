"""Test the probabilistic suffix tree against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_overlapping_texts,
    hash_fold,
    split_words,
)
from tillwright.llm import queries
from tillwright.llm.suffix_tree_lm import fit_suffix_tree, score_texts
from tillwright.llm.support.arrays import factorize_hashes

END_TOKEN = ""


def iter_token_contexts(text: str | None, depth: int):
    """Yield each token with its contexts, ordered from empty to longest."""
    tokens = [
        END_TOKEN,
        *(word.encode().lower() for word in split_words(text)),
        END_TOKEN,
    ]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - size : i]) for size in range(min(depth, i) + 1)
        ]


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth=3, min_count=20, penalty=3.0):
        self.depth = max_depth
        self.next = defaultdict(Counter)
        for text in texts:
            for token, contexts in iter_token_contexts(text, max_depth):
                for context in contexts:
                    self.next[context][token] += 1
        self.total = Counter(
            {context: counts.total() for context, counts in self.next.items()}
        )
        self.retained = {()}
        for context, counts in self.next.items():
            total = self.total[context]
            is_frequent = total >= min_count
            if (
                is_frequent
                and len(counts) < total
                and self.divergence(context) > penalty * len(counts)
            ):
                self.retained |= {context[start:] for start in range(len(context))}

    def divergence(self, context) -> float:
        parent = context[1:]
        ratio = self.total[parent] / self.total[context]
        counts = self.next[context].items()
        return sum(
            n * math.log(ratio * n / self.next[parent][token]) for token, n in counts
        )

    def scores(self, text) -> tuple:
        unigram_counts, token_metrics = self.next[()], []
        for token, (_, *contexts) in iter_token_contexts(text, self.depth):
            prob = base_prob = (unigram_counts[token] + 1) / (
                self.total[()] + len(unigram_counts) + 1
            )
            for context in filter(self.retained.__contains__, contexts):
                counts = self.next[context]
                prob = (max(counts[token] - 1, 0) + len(counts) * prob) / self.total[
                    context
                ]
            token_metrics.append(
                (1, token in unigram_counts, math.log10(base_prob), math.log10(prob))
            )
        return tuple(map(sum, zip(*token_metrics)))


def get_metrics(row) -> tuple:
    return row.n_tokens, row.n_known, row.base_score, row.score


def generate_markov_text(rng: random.Random, length: int) -> str:
    """Generate random single-letter words where "a b" is always followed by "c"."""
    words = []
    for _ in range(length):
        words.append("c" if words[-2:] == ["a", "b"] else rng.choice("abcD"))
    return " ".join(words)


def test_retains_only_informative_contexts(spark):
    rng = random.Random(1)
    train_texts = [generate_markov_text(rng, 200) for _ in range(40)] + EDGE_CASE_TEXTS
    model = fit_suffix_tree(create_documents_df(spark, train_texts))
    reference = ReferenceSuffixTree(train_texts)
    assert (b"a", b"b") in reference.retained and (
        b"d",
        b"a",
        b"b",
    ) not in reference.retained
    assert sorted(row.depth for row in model.nodes.collect()) == sorted(
        map(len, reference.retained)
    )
    texts = [generate_markov_text(rng, 50), "A B c", "a b unseen", *EDGE_CASE_TEXTS]
    for doc_id, row in collect_by_doc_id(
        score_texts(create_documents_df(spark, texts), model)
    ).items():
        assert get_metrics(row) == pytest.approx(
            reference.scores(texts[doc_id]), rel=1e-12
        )


def test_min_count_does_not_scale_with_corpus_size(spark):
    # Synthetic data: two million filler tokens plus phrases at and just below min_count.
    train_texts = (
        ["x " * 10_000] * 200 + ["a b c d"] * 20 + ["e b c f"] * 20 + ["g b c h"] * 19
    )
    model = fit_suffix_tree(create_documents_df(spark, train_texts))
    reference = ReferenceSuffixTree(train_texts)
    assert (b"a", b"b", b"c") in reference.retained and (
        b"g",
        b"b",
        b"c",
    ) not in reference.retained
    texts = ["a b c d", "a b c f", "e b c f", "g b c h", "x x"]
    for doc_id, row in collect_by_doc_id(
        score_texts(create_documents_df(spark, texts), model)
    ).items():
        assert get_metrics(row) == pytest.approx(
            reference.scores(texts[doc_id]), rel=1e-12
        )
    assert model.nodes.count() == len(reference.retained)


def test_deep_tree_without_frequency_cutoff_matches_reference(spark):
    texts = generate_overlapping_texts(2, 60)
    params = {"max_depth": 4, "min_count": 1, "penalty": 0.5}
    docs = create_documents_df(spark, texts)
    reference = ReferenceSuffixTree(texts, **params)
    model = fit_suffix_tree(docs, **params)
    assert sorted(row.depth for row in model.nodes.collect()) == sorted(
        map(len, reference.retained)
    )
    for doc_id, row in collect_by_doc_id(score_texts(docs, model)).items():
        assert get_metrics(row) == pytest.approx(
            reference.scores(texts[doc_id]), rel=1e-12
        )


def get_shuffle_write_bytes(spark) -> int:
    scala_sc = spark.sparkContext._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    return scala_sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_ngrams_with_rare_contexts_are_not_shuffled(spark):
    # Synthetic data: random words with no frequent bigrams, plus two variants of a repeated phrase.
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(1000)]
    texts = [" ".join(rng.choices(vocabulary, k=5000)) for _ in range(60)]
    docs = create_documents_df(spark, texts + ["a b c d", "e b c f"] * 20)
    bytes_before = get_shuffle_write_bytes(spark)
    model = fit_suffix_tree(docs)
    assert score_texts(docs, model).filter("score < 0").count() == 100
    # Unpruned cost per token: an 8-byte key x 3 n-gram lengths x 2 passes (fitting and scoring).
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < 0.75 * 48 * model.train_tokens
    )
    assert model.nodes.filter("depth = 3").count() > 0


def test_untrained_model_assigns_probability_one_to_unknown_tokens(spark):
    model = fit_suffix_tree(create_documents_df(spark, []))
    assert model.train_tokens == 0
    assert get_metrics(
        score_texts(create_documents_df(spark, ["a b"]), model).first()
    ) == (3, 0, 0.0, 0.0)


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, corpus_dir, sample_texts
):
    reference = ReferenceSuffixTree(
        text for doc_id, text in sample_texts.items() if hash_fold(doc_id, 7) != 2
    )
    results = collect_by_doc_id(queries.language_model_scores(spark, corpus_dir))
    assert results.keys() == sample_texts.keys()
    for doc_id, row in results.items():
        assert (row.held_out, row.train_tokens) == (
            hash_fold(doc_id, 7) == 2,
            reference.total[()],
        )
        assert get_metrics(row) == pytest.approx(
            reference.scores(sample_texts[doc_id]), rel=1e-10
        )
    assert (
        sum(row.score - row.base_score for row in results.values() if row.held_out) > 0
    )


@pytest.mark.parametrize("size", [0, 1, 2, 1024, 5000])
@pytest.mark.parametrize("variants", [1, 8])
def test_factorize_hashes_is_exact_for_keys_differing_only_in_low_bits(size, variants):
    rng = np.random.default_rng(size)
    keys = rng.choice(rng.integers(0, 1 << 64, 300, np.uint64), size)
    keys ^= rng.integers(0, variants, size, np.uint64)
    for actual, expected in zip(
        factorize_hashes(keys), np.unique(keys, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()
