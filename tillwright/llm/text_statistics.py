"""Text statistics (counts and ratios) computed with built-in Spark expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.support.columns import (
    NON_WHITESPACE_PATTERN,
    text_or_empty,
    split_words,
)

# The most common function words in each language.
STOP_WORDS_BY_LANGUAGE = {
    "de": "auf das den der des die ein für im in ist mit nicht sich und von zu",
    "en": "a and are as be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "avec dans de des du en est et la le les par pour que qui sur un une",
}
STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())

# Ratio name -> (numerator column, denominator column).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "sentence_line_ratio": ("n_sentence_lines", "n_lines"),
}

_BULLETS = ("-", "*", "•")
_ELLIPSES = ("...", "…")
_SENTENCE_ENDS = (".", "!", "?", '"')


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a nested lambda references it."""
    return F.transform(F.array(value), func)[0]


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Sort the array and keep the elements whose ``key`` matches that of an adjacent element."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, index + step)) for step in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return _evaluate_once(F.sort_array(values), keep_duplicates)


def _find_repeated_trigram_starts(words: Column) -> Column:
    """Return the start indices of word trigrams that occur more than once, in ascending order.

    Integers sort much faster than strings, so only trigrams with duplicate hashes are compared as
    strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(start)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    packed_trigrams = F.transform(
        F.slice(words, 1, F.size(words) - 2),
        lambda _, start: pack_hash_and_start(start),
    )
    candidates = _filter_duplicates_by_key(
        packed_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    return F.sort_array(
        _filter_duplicates_by_key(
            F.transform(candidates, unpack_trigram), lambda trigram: trigram.text
        ).start
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return F.when(
        F.size(words) > 3,
        _evaluate_once(_find_repeated_trigram_starts(words), count_covered_words),
    ).otherwise(0)


def _build_count_columns(stop_words: Iterable[str]) -> dict[str, Column]:
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def count_matching_lines(
        predicate: Callable[[Column, Column], Column], markers: Iterable[str]
    ) -> Column:
        def has_marker(line: Column) -> Column:
            return F.greatest(
                *(predicate(F.trim(line), F.lit(marker)) for marker in markers)
            )

        return F.size(F.filter(lines, has_marker))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_forms))
        ),
        "n_capitals": count_matches("[A-Z]"),
        "n_digits": count_matches("[0-9]"),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_lines(F.startswith, _BULLETS),
        "n_ellipsis_lines": count_matching_lines(F.endswith, _ELLIPSES),
        "n_sentence_lines": count_matching_lines(F.endswith, _SENTENCE_ENDS),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def with_statistics(df: DataFrame, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Add the ``RATIOS`` of ``text`` and their underlying counts. Spark prunes unused columns.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``word_chars`` counts code
    points, ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by repeated trigrams. Null text is treated as empty, and a ratio with a
    zero denominator is 0.
    """
    text = text_or_empty()
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    ratios = {
        name: F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
        for name, (numerator, denominator) in RATIOS.items()
    }
    tokenized_df = df.withColumns({"words": split_words(text), "lines": lines})
    return (
        tokenized_df.withColumns(_build_count_columns(stop_words))
        .withColumns(ratios)
        .drop("words", "lines")
    )
