"""Heuristic quality rules: a table of thresholds compiled into a single projection.

The query plan is a scan and a projection of built-in expressions, with no UDF or shuffle.
The defaults follow those of Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.support.columns import PassthroughColumns
from tillwright.llm.text_statistics import STOP_WORDS, with_statistics


class Threshold(NamedTuple):
    """A rule that a text passes if its ``statistic`` is between ``least`` and ``most``, inclusive."""

    name: str
    statistic: str
    least: float = float("-inf")
    most: float = float("inf")


THRESHOLDS = (
    Threshold("too_short", "n_words", least=50),
    Threshold("repetitive", "repeat_word_ratio", most=0.5),
    Threshold("odd_word_length", "mean_word_length", least=3, most=10),
    Threshold("many_symbols", "symbol_ratio", most=0.1),
    Threshold("few_stop_words", "stop_word_ratio", least=0.06),
    Threshold("mostly_capitals", "capital_ratio", most=0.3),
    Threshold("mostly_digits", "digit_ratio", most=0.3),
    Threshold("repeated_lines", "dup_line_ratio", most=0.5),
    Threshold("bullet_list", "bullet_line_ratio", most=0.9),
    Threshold("cut_off_lines", "ellipsis_line_ratio", most=0.3),
)


def failed_rules(thresholds: Sequence[Threshold]) -> Column:
    """Return the names of the rules that a row's statistics violate, in ``thresholds`` order."""
    violations = (
        F.when(~F.col(rule.statistic).between(rule.least, rule.most), rule.name)
        for rule in thresholds
    )
    return F.array_compact(F.array(*violations).cast("array<string>"))


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's statistics, its ``failed_rules``, and ``kept``, true if no rule fails.

    The default ``stop_words`` cover English, French, German and Spanish; override them for other
    languages. Null and empty texts have all-zero statistics and fail as too short. Thresholds are
    inclusive. Each row is evaluated independently on its full text, so duplicate rows get the same
    results. Empty input returns an empty result.
    """
    passthrough = PassthroughColumns(docs, "text")
    with_stats = with_statistics(passthrough.frame, stop_words)
    stat_cols = with_stats.columns[len(docs.columns) :]
    evaluated = with_stats.withColumn("failed_rules", failed_rules(thresholds))
    return passthrough.restore(
        evaluated, *stat_cols, "failed_rules", kept=F.size("failed_rules") == 0
    )
