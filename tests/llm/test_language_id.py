"""Tests for language identification accuracy on held-out texts."""

import random

from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    hash_fold,
)
from tillwright.llm import queries
from tillwright.llm.language_id import fit_language_identifier, identify_languages


def create_labelled_docs(spark, seed: int, langs: list[str]):
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(10, 80), lang) for lang in langs]
    return create_documents_df(spark, texts, lang=langs)


def collect_predictions(docs, identifier) -> list[tuple[str, float]]:
    rows_by_id = collect_by_doc_id(identify_languages(docs, identifier))
    return [(row.lang_pred, row.lang_score) for _, row in sorted(rows_by_id.items())]


def test_distinguishes_similar_languages_within_a_family(spark):
    train_df = create_labelled_docs(spark, 1, ["en"] * 300 + ["de", "fr", "es"] * 15)
    identifier = fit_language_identifier(train_df, examples_per_language=40)
    assert identifier.families.names == ["Germanic", "Romance"]
    assert [classifier.names for classifier in identifier.languages] == [
        ["de", "en"],
        ["es", "fr"],
    ]
    langs = list(SYLLABLES) * 25
    test_df = create_labelled_docs(spark, 2, langs).drop("lang")
    predictions = collect_predictions(test_df, identifier)
    assert [lang for lang, _ in predictions] == langs
    assert all(0.5 < score <= 1 for _, score in predictions)

    edge_case_predictions = collect_predictions(
        create_documents_df(spark, [None, "", "12 + 3 🙂", "漢字 漢字"]), identifier
    )
    assert edge_case_predictions[:3] == [("und", 0.0)] * 3
    assert (
        edge_case_predictions[3][0] in SYLLABLES and edge_case_predictions[3][1] < 0.5
    )

    refitted_identifier = fit_language_identifier(
        train_df.union(train_df).repartition(7), 40
    )
    assert collect_predictions(test_df, refitted_identifier) == predictions


def test_handles_one_or_zero_training_languages(spark):
    docs = create_documents_df(
        spark, ["abc", "def", "123", None], lang=["xx", None, "yy", "zz"]
    )
    assert (
        collect_predictions(docs, fit_language_identifier(docs))[:2]
        == [("xx", 1.0)] * 2
    )
    assert (
        collect_predictions(docs, fit_language_identifier(docs.limit(0)))
        == [("und", 0.0)] * 4
    )


def test_languages_query_is_accurate_on_held_out_documents(spark, corpus_dir, sample):
    predictions = collect_by_doc_id(queries.languages(spark, corpus_dir))
    labels = {row["doc_id"]: row["lang"] for row in sample("documents")}
    assert {i: row.held_out for i, row in predictions.items()} == {
        i: not hash_fold(i, 5) for i in labels
    }
    is_correct = [
        row.lang_pred == labels[doc_id]
        for doc_id, row in predictions.items()
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in predictions.values())
