"""Tests for all operators and stages on nulls, duplicates, long texts, name collisions and empty input."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tillwright.llm.decontamination import find_contamination
from tillwright.llm.language_id import fit_language_identifier, identify_languages
from tillwright.llm.mixing import Mixture, mix_sources
from tillwright.llm.near_dedup import near_duplicate_classes
from tillwright.llm.quality_classifier import fit_rule_ensemble, score_quality
from tillwright.llm.quality_rules import apply_quality_rules
from tillwright.llm.substring_dedup import remove_repeated_windows
from tillwright.llm.suffix_dedup import remove_repeated_bytes
from tillwright.llm.suffix_tree_lm import fit_suffix_tree, score_texts
from tillwright.llm.support.steps import stored
from tillwright.llm.url_filter import filter_urls

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = """
    address block place size digest key words lines found identity cut site suffix text_hash
    count _carried_0 _right_key Rank a.b `c`
""".split()

# Operators, each keyed by one of its output columns.
OPERATORS = {
    "kept_bytes": remove_repeated_bytes,
    "kept_text": remove_repeated_windows,
    "class_size": near_duplicate_classes,
    "kept": apply_quality_rules,
    "score": lambda docs: score_texts(docs, fit_suffix_tree(docs)),
    "lang_pred": lambda docs: identify_languages(docs, fit_language_identifier(docs)),
    "tokens_taken": lambda docs: mix_sources(
        docs, Mixture(max_epochs=1), tokens=F.lit(1)
    ),
    "quality_score": lambda docs: score_quality(
        docs,
        fit_rule_ensemble(
            docs, docs.selectExpr("doc_id", "doc_id % 2 AS label"), trees=2
        ),
    ),
    "contaminated": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "left(text, 200) AS text")
    ),
    "verdict": lambda docs: filter_urls(
        docs, docs.selectExpr("url", "doc_id > 3 AS bad")
    ),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 150_000)
    typical_text = generate_text(rng, 60, "fr")
    texts = [
        typical_text,
        typical_text,
        typical_text,
        long_text,
        f"{long_text} more",
        "x" * 300_000,
        *EDGE_CASE_TEXTS,
    ]
    ids = [1, 1, None, None, 2, 2, *range(3, 3 + len(EDGE_CASE_TEXTS))]
    langs = [
        "fr",
        "fr",
        None,
        "en",
        "en",
        None,
        *rng.choices(["en", None], k=len(EDGE_CASE_TEXTS)),
    ]
    docs = create_documents_df(
        spark, texts, ids, lang=langs, source=langs, domain=langs[::-1]
    )
    derived_columns = {
        "n_chars": F.length("text").cast("long"),
        "url": F.concat(F.lit("a://"), "text"),
    }
    docs = stored(docs.withColumns(derived_columns), "odd-documents")
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def fingerprint_rows(rows: list, columns: list[str]) -> list[str]:
    return sorted(str([hash(row[name]) for name in columns]) for row in rows)


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_preserves_input_and_overwrites_only_its_output_columns(
    odd_docs, result
):
    output_df = OPERATORS[result](odd_docs.withColumn(result.upper(), F.lit("stale")))
    assert output_df.columns[: len(odd_docs.columns)] == odd_docs.columns
    assert result.upper() not in output_df.columns
    rows = output_df.collect()
    assert fingerprint_rows(rows, odd_docs.columns) == fingerprint_rows(
        odd_docs.collect(), odd_docs.columns
    )
    assert all(row[result] not in (None, "stale") for row in rows)


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(odd_docs, result):
    assert (
        OPERATORS[result](odd_docs.filter("doc_id < 0")).select(result).collect() == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_passes_through_all_input_columns(
    spark, corpus_dir, odd_docs, name, stage
):
    docs = odd_docs.drop("domain")
    output_df = stage(spark, docs, corpus_dir)
    assert output_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert name == "mixing" or output_df.columns == docs.columns
    rows = output_df.collect()
    assert rows and all(
        row[column] == column for row in rows for column in CONFLICTING_COLUMNS
    )
    assert stage(spark, docs.filter("doc_id < 0"), corpus_dir).collect() == []
