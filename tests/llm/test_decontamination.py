"""Tests for benchmark contamination detection. The questions and names are fictional."""

import random
import re

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)
from tillwright.llm import queries
from tillwright.llm.decontamination import find_contamination

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} rides {3} {4} to the harbour. "
    "How many more {4} does {5} cover than {6}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ann", "Bob", 3, 12, "miles", "Bob", "Ann")
SHORT_QUESTION = "name the deepest lake on earth"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "yes or no"),
    (4, None),
    (5, "1 2 3 4 " * 5),
]


def collect_contamination_results(spark, texts, items=BENCHMARK_ITEMS) -> list:
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    rows_by_id = collect_by_doc_id(
        find_contamination(create_documents_df(spark, texts), benchmark_df)
    )
    return [row for _, row in sorted(rows_by_id.items())]


def test_detects_copied_and_reparameterised_questions(spark):
    cases = {
        ORIGINAL_QUESTION: ([1], False),
        ORIGINAL_QUESTION.lower(): ([1], False),
        ORIGINAL_QUESTION.upper().replace(" ", " |\n"): ([1], False),
        QUESTION_TEMPLATE.format(
            "Émile", "Zoe", "seven", "1,200.5", "km", "Zoe", "Émile"
        ): ([1], True),
        ORIGINAL_QUESTION.replace("3 miles", "4miles").replace(
            " and ", " and later on "
        ): ([1], True),
        f"{SHORT_QUESTION}? {ORIGINAL_QUESTION}": ([1, 2], False),
    }
    rng = random.Random(1)
    rows = collect_contamination_results(
        spark,
        [f"{generate_text(rng, 50)}\n{case} {generate_text(rng, 9)}" for case in cases],
    )
    assert [(row.item_ids, row.reparameterised) for row in rows] == list(cases.values())
    assert all(row.contaminated and row.overlap == 1 for row in rows)


def test_does_not_flag_mismatched_entities_fragments_or_generic_text(spark):
    texts = [
        QUESTION_TEMPLATE.format("Cy", "Di", 3, 12, "miles", "Ed", "Flo"),
        QUESTION_TEMPLATE.format("Cy", "Cy", 5, 9, "miles", "Cy", "Cy"),
        " ".join(ORIGINAL_QUESTION.split()[:9]),
        "name the deepest lake",
        "on earth, yes or no",
        "5 6 7 8 " * 5,
        *EDGE_CASE_TEXTS,
    ]
    for row in collect_contamination_results(spark, texts):
        assert (row.contaminated, row.item_ids, row.overlap) == (False, [], 0), row.text


def test_handles_null_item_ids_and_empty_benchmarks(spark):
    (row,) = collect_contamination_results(
        spark, [ORIGINAL_QUESTION], [(None, ORIGINAL_QUESTION)]
    )
    assert row.contaminated and row.item_ids == []
    assert not collect_contamination_results(spark, [ORIGINAL_QUESTION], [])[
        0
    ].contaminated


def test_contamination_query_matches_naive_substring_search(
    spark, corpus_dir, sample, sample_texts
):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = {item["item_id"]: normalize(item["text"]) for item in sample("benchmark")}
    texts = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in texts.items()
    }
    actual = collect_by_doc_id(queries.benchmark_contamination(spark, corpus_dir))
    assert any(expected.values())
    assert {doc_id: row.item_ids for doc_id, row in actual.items()} == expected
