"""Test the quality rules against a Python reference, and the classifier on held-out documents."""

import random
import re
from collections import Counter

import pytest

from tests import support
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    hash_fold,
    split_words,
)
from tillwright.llm import queries
from tillwright.llm.quality_classifier import fit_rule_ensemble, score_quality
from tillwright.llm.quality_rules import Threshold, apply_quality_rules

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_clean_text(rng: random.Random, n_lines: int = 12) -> str:
    return "\n".join(
        f"The {generate_text(rng, 3)} of {generate_text(rng, 3)}."
        for _ in range(n_lines)
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "🙂#\t", "\r\n", "\x85", "\u2028 "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=size % 40)) for size in range(300)
    ]
    for doc_id, row in collect_by_doc_id(
        apply_quality_rules(create_documents_df(spark, texts))
    ).items():
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_reference_counts(
            texts[doc_id]
        )
        assert "too_short" in row.failed_rules and row.kept is False


def test_each_rule_rejects_violating_text(spark):
    text = generate_clean_text(random.Random(2))
    lines = text.split("\n")
    violations = {
        "too_short": lines[0],
        "repetitive": " ".join([lines[0]] * 9),
        "odd_word_length": text.replace("e", "e" * 20),
        "many_symbols": text.replace(".", "###"),
        "few_stop_words": text.replace("The ", "").replace(" of ", " "),
        "mostly_capitals": text.upper(),
        "mostly_digits": text.replace(".", "1234567890" * 3),
        "repeated_lines": text + "\nmenu" * 15,
        "bullet_list": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": text.replace(".", "…"),
    }
    results = collect_by_doc_id(
        apply_quality_rules(create_documents_df(spark, [text, *violations.values()]))
    )
    assert results[0].kept and results[0].failed_rules == []
    for doc_id, rule in enumerate(violations, 1):
        assert rule in results[doc_id].failed_rules and not results[doc_id].kept


def test_thresholds_are_inclusive_and_empty_rule_set_keeps_all_documents(spark):
    docs = create_documents_df(spark, ["a", "a b", "a b c", "a b c d"])
    verdicts_df = apply_quality_rules(
        docs, [Threshold("length", "n_words", least=2, most=3)]
    )
    assert collect_by_doc_id(verdicts_df.filter("kept")).keys() == {1, 2}
    assert apply_quality_rules(docs, []).filter("kept").count() == 4


def test_quality_verdicts_match_reference_without_shuffle_or_python_udfs(
    spark, corpus_dir, sample_texts
):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    assert not re.findall(
        "Exchange|Python|Arrow|UDF|Generate", support.get_executed_plan(verdicts_df)
    )
    results = collect_by_doc_id(verdicts_df)
    assert results.keys() == sample_texts.keys()
    for doc_id, row in results.items():
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_reference_counts(
            sample_texts[doc_id]
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_quality_verdicts_agree_with_labels(spark, corpus_dir, sample):
    results = collect_by_doc_id(queries.quality_verdicts(spark, corpus_dir))
    labeled_rows = [
        (results[label["doc_id"]], label["quality"]) for label in sample("labels")
    ]
    matches = [
        row.kept == quality for row, quality in labeled_rows if not row.base_failed
    ]
    assert sum(matches) >= 0.98 * len(matches)


def test_sparse_rule_ensemble_learns_conjunction(spark):
    rng = random.Random(3)
    noise_flags = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(400)]
    texts = [
        generate_clean_text(rng) + " #" * 30 * has_symbols + " 42" * 30 * has_digits
        for has_symbols, has_digits in noise_flags
    ]
    labels = [(doc_id, int(not all(flags))) for doc_id, flags in enumerate(noise_flags)]
    docs = create_documents_df(spark, texts)
    train_labels_df = spark.createDataFrame(
        [*labels[:300], (None, 1), (0, None)], "doc_id long, label int"
    )
    ensemble = fit_rule_ensemble(docs, train_labels_df, max_examples=250)
    assert 0 < len(ensemble.weights) < 40 and max(map(len, ensemble.weights)) > 1
    scored_df = score_quality(docs, ensemble)
    support.assert_scalable_plan(scored_df)
    results = collect_by_doc_id(scored_df)
    assert (
        sum(
            round(results[doc_id].quality_score) == label
            for doc_id, label in labels[300:]
        )
        >= 97
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1), (0, 1), (1, 1)], 0.75), ([(0, 1), (0, 0)], 0.5)],
)
def test_uninformative_labels_give_constant_score(spark, labels, score):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    ensemble = fit_rule_ensemble(
        docs, spark.createDataFrame(labels, "doc_id long, label int")
    )
    actual = [row.quality_score for row in score_quality(docs, ensemble).collect()]
    assert actual == pytest.approx([score] * len(EDGE_CASE_TEXTS))


def test_quality_scores_are_accurate_on_held_out_labels(spark, corpus_dir, sample):
    results = collect_by_doc_id(queries.quality_scores(spark, corpus_dir))
    for doc_id, row in results.items():
        assert (row.held_out, row.predicted) == (
            not hash_fold(doc_id, 5),
            row.score >= 0.3,
        )
    labeled_rows = [
        (results[label["doc_id"]], label["quality"]) for label in sample("labels")
    ]
    matches = [
        row.predicted == quality for row, quality in labeled_rows if row.held_out
    ]
    assert sum(matches) >= 0.95 * len(matches)
