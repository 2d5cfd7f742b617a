"""End-to-end tests that each stage's changes propagate to the final mixture."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    generate_shared_prefix_pairs,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)
from tillwright.llm.__main__ import main
from tillwright.llm.order_minhash import OrderMinHash
from tillwright.llm.support.steps import stored


def test_each_stage_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 10
    clean_texts = [generate_text(rng, 120, lang) for lang in langs]
    passage, benchmark_item, first_suffix, second_suffix = (
        generate_text(rng, n_words) for n_words in (60, 30, 200, 200)
    )
    dirty_texts = {
        100: "12345 !!!",
        101: clean_texts[0],
        102: apply_random_edits(rng, clean_texts[4], 4),
        103: f"{passage} {first_suffix}",
        104: f"{passage} {second_suffix}",
        105: f"{generate_text(rng, 90)} {benchmark_item}",
    }
    ids = [*range(len(clean_texts)), *dirty_texts]
    labels = [*langs, *[None] * len(dirty_texts)]
    docs = create_documents_df(
        spark,
        [*clean_texts, *dirty_texts.values()],
        ids,
        lang=labels,
        source=["s"] * len(ids),
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    create_documents_df(spark, [benchmark_item]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    current_rows = collect_by_doc_id(docs)
    for (name, stage), expected_dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [{100}, {101, 102}, set(), {105}]
    ):
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        previous_rows = current_rows
        current_rows = collect_by_doc_id(docs)
        assert previous_rows.keys() - current_rows.keys() == expected_dropped_ids
    expected_texts = dict(enumerate(clean_texts)) | {
        103: first_suffix,
        104: second_suffix,
    }
    assert current_rows == {
        doc_id: (doc_id, text, lang, "s", len(text))
        for (doc_id, text), lang in zip(expected_texts.items(), [*langs, "en", "en"])
    }

    mixture_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(row.tokens_taken for row in mixture_rows) == len(
        split_words(" ".join(expected_texts.values()))
    )
    for row in mixture_rows:
        assert (
            split_words(row.text)
            == split_words(expected_texts[row.doc_id])[: row.tokens_taken]
        )


def test_deduplicates_hot_buckets_without_tiling_them_in_full(
    spark, tmp_path, tile_rows
):
    texts = generate_shared_prefix_pairs(
        generate_text(random.Random(2), 100), 6 * OrderMinHash().crowd
    )
    deduped_df = corpus_pipeline.keep_one_of_each_copy(
        spark, create_documents_df(spark, texts), str(tmp_path)
    )
    assert sorted(collect_by_doc_id(deduped_df)) == list(range(0, len(texts), 2))
    assert tile_rows[0] < OrderMinHash().sketches * len(texts)


def test_cli_writes_query_output(spark, corpus_dir, sample_texts, tmp_path):
    main(
        ["quality_verdicts", "--tables", corpus_dir, "--output", f"{tmp_path}/verdicts"]
    )
    assert (
        collect_by_doc_id(spark.read.parquet(f"{tmp_path}/verdicts")).keys()
        == sample_texts.keys()
    )
