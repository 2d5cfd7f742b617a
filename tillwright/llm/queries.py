"""Queries that run each corpus operator with its production settings on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.frames import looked_up
from tillwright.functions.joins import join_skewed
from tillwright.llm.decontamination import find_contamination
from tillwright.llm.language_id import fit_language_identifier, identify_languages
from tillwright.llm.mixing import LEVELS, Mixture, mix_sources
from tillwright.llm.near_dedup import near_duplicate_classes
from tillwright.llm.quality_classifier import fit_rule_ensemble, score_quality
from tillwright.llm.quality_rules import apply_quality_rules
from tillwright.llm.substring_dedup import remove_repeated_windows
from tillwright.llm.suffix_dedup import remove_repeated_bytes
from tillwright.llm.suffix_tree_lm import fit_suffix_tree, score_texts
from tillwright.llm.support.columns import in_fold, text_or_empty, split_words
from tillwright.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Sources for each curated domain. All other sources default to the "web" domain.
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
}

MIXTURE = Mixture(
    weights={
        "domain": {"web": 50, "news": 30, "books": 20},
        "lang": {"en": 45, "de": 20, "fr": 20, "es": 15},
    },
    max_epochs=2,
)

# Minimum score for a good document. Set low because dropping good text is the costlier error.
GOOD_QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def domain_of_source() -> Column:
    source_to_domain = {
        source: domain for domain, sources in DOMAINS.items() for source in sources
    }
    return F.coalesce(looked_up("source", source_to_domain), F.lit("web"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occurred earlier."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeated_bytes(_read_texts(spark, data_dir), length=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with the target weights, with one row per use of a document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "domain", domain_of_source()
    )
    sampled_docs = mix_sources(docs, MIXTURE)
    return sampled_docs.select(
        "doc_id", *LEVELS, "epoch", "draw", "n_tokens", "tokens_taken"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a fifth of the documents out of training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(5, 0)
    )
    model = fit_language_identifier(docs.filter("NOT held_out"))
    predictions = identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding a seventh of them out of training."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", in_fold(7, 2))
    model = fit_suffix_tree(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).drop("text")


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word windows that occur more than once."""
    normalized_text = F.concat_ws(" ", split_words(F.col("kept_text")))
    return remove_repeated_windows(_read_texts(spark, data_dir), window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and flags for failing either basic rule and passing all rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    fails_basic_rule = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repetitive"])
    )
    return apply_quality_rules(_read_texts(spark, data_dir)).select(
        "doc_id",
        *count_columns,
        fails_basic_rule.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(_read_texts(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out a fifth of the labels."""
    docs = _read_texts(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))
    ensemble = fit_rule_ensemble(
        docs, train_labels.selectExpr("doc_id", "quality AS label")
    )
    return score_quality(docs, ensemble).select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_QUALITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's reputation.

    A page's URL path ends in the ID of its document. The page is known to be bad if that document
    is labelled as toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    labels = labels.agg(F.expr("bool_or(greatest(quality = 0, toxic = 1)) AS bad"))
    doc_id = F.regexp_extract("url", r"\A[^?#]*/([0-9]+)(\.html)?/?([?#]|\z)", 1)
    keyed_pages = pages.withColumn("doc_id", doc_id.try_cast("long"))
    return filter_urls(
        pages, join_skewed(keyed_pages, labels, ["doc_id"]), URL_RULES
    ).drop("url")
