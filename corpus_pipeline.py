"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.decontamination import find_contamination
from tillwright.llm.language_id import (
    fit_language_identifier,
    has_letter,
    identify_languages,
)
from tillwright.llm.mixing import truncate_to_words, mix_sources
from tillwright.llm.near_dedup import drop_near_duplicates
from tillwright.llm.queries import MIXTURE, domain_of_source, read_table
from tillwright.llm.substring_dedup import remove_repeated_windows
from tillwright.llm.support.columns import PassthroughColumns
from tillwright.llm.support.steps import Steps, stored

# Text in an unknown language scores about 0.25: 0.5 at each of the two classification steps.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop low-confidence documents.

    Null texts and texts with no letters are always dropped. If there are no labelled rows to
    train on, the remaining rows are returned unchanged.
    """
    passthrough = PassthroughColumns(docs, "text", "lang")
    identifier = fit_language_identifier(passthrough.frame)
    if not identifier.languages:
        return docs.filter(has_letter())
    predictions_df = identify_languages(passthrough.frame, identifier)
    confident_df = predictions_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE)
    return passthrough.restore(confident_df.withColumn("lang", F.col("lang_pred")))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word window and drop documents that lose all their words."""
    passthrough = PassthroughColumns(docs, "text", "n_chars")
    deduped_df = remove_repeated_windows(passthrough.frame).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    is_modified = F.col("n_removed") > 0
    updates = {
        "text": F.when(is_modified, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(is_modified, F.length("kept_text")).otherwise(
            F.col("n_chars")
        ),
    }
    return passthrough.restore(deduped_df.withColumns(updates))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    flagged_df = find_contamination(
        passthrough.frame, read_table(spark, sf_dir, "benchmark")
    )
    return passthrough.restore(flagged_df.filter("NOT contaminated"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per sampled document per epoch, truncating at each source's token budget.

    Texts with no words are never sampled. A null language or source is treated as its own group.
    """
    sampled_df = mix_sources(docs.withColumn("domain", domain_of_source()), MIXTURE)
    full_text = F.col("text")
    tokens_taken = F.col("tokens_taken")
    text = F.when(
        tokens_taken < F.col("n_tokens"), truncate_to_words(full_text, tokens_taken)
    ).otherwise(full_text)
    return sampled_df.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = PIPELINE_STAGES
    with Steps() as steps:
        for name, stage in upstream_stages:
            docs = steps.store(stage(spark, docs, sf_dir), name)
        return stored(last_stage(spark, docs, sf_dir), last_name)
