"""Mix sources to target weights over a domain, language and source hierarchy.

The token budget is allocated top-down. Siblings split their parent's budget by weight, each capped
at the supply of its subtree, and any excess is redistributed among the other siblings. A shortfall
therefore spills over to an ancestor's siblings only when the whole subtree is exhausted.

Each leaf then streams its documents over successive epochs, each with its own seeded ordering, and
takes tokens until its budget is met. Only the final, partial epoch needs sorting, and only near the
cutoff. One source can thus dominate the corpus: no task sorts all of it, and no text is shuffled to
find the cutoff.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.frames import looked_up
from tillwright.functions.joins import join_null_safe, join_skewed
from tillwright.llm.support.columns import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    PassthroughColumns,
    text_or_empty,
)
from tillwright.llm.support.steps import Steps, stored
from tillwright.session import get_shuffle_partitions

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Mixture:
    """Target composition of a training set.

    ``weights`` maps any of the ``LEVELS`` to the weights of its values relative to their siblings.
    Null or unlisted values get ``other_weight``, and a weight of 0 excludes a value.
    ``total_tokens`` is the overall token budget and defaults to the size of the corpus. Each
    document is used at most ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    other_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            min(*weights, self.other_weight, self.total_tokens or 0, self.max_epochs)
            < 0
        ):
            raise ValueError("Weights, tokens and epochs cannot be negative")
        if unknown := set(self.weights) - set(LEVELS):
            raise ValueError(
                f"{', '.join(sorted(unknown))} is not one of {', '.join(LEVELS)}"
            )

    def weight(self, level: str) -> Column:
        configured_weight = looked_up(level, self.weights.get(level, {}))
        return F.coalesce(configured_weight, F.lit(self.other_weight)).cast("double")


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(f"{NON_WHITESPACE_PATTERN}+"))


def truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate ``text`` after ``max_words`` words. The text must contain more words than that."""
    parts = F.split(
        text,
        F.lit(f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"),
        max_words.cast("int") + 1,
    )
    return F.left(text, F.length(text) - F.length(F.element_at(parts, -1)))


def _allocate_child_budgets(nodes: DataFrame, path: tuple[str, ...]) -> DataFrame:
    """Split each ``parent_budget`` among the children by ``weight``, capped at their ``supply``.

    Sorting by supply per unit of weight puts the exhausted children first. The others split the
    remaining budget; rounding their running total makes the integer allocations sum exactly.
    """
    sibling_window = Window.partitionBy("parent_budget", *path[:-1])
    ordered_window = sibling_window.orderBy(F.col("supply") / F.col("weight"), path[-1])
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    remaining_budget = (
        F.col("parent_budget") - F.sum("supply").over(running_window) + F.col("supply")
    )
    is_exhausted = F.col("supply") * remaining_weight <= remaining_budget * F.col(
        "weight"
    )
    nodes = nodes.withColumn("runs_out", is_exhausted)
    uncapped_weight = F.when(~F.col("runs_out"), F.col("weight"))
    exhausted_supply = F.sum(
        F.when(F.col("runs_out"), F.col("supply")).otherwise(0)
    ).over(sibling_window)
    cumulative_share = F.sum(uncapped_weight).over(running_window) / F.sum(
        uncapped_weight
    ).over(sibling_window)
    cumulative_budget = F.round(
        (F.col("parent_budget") - exhausted_supply) * cumulative_share
    ).cast("long")
    nodes = nodes.withColumn("reached", cumulative_budget)
    allocation = F.col("reached") - F.coalesce(
        F.lag("reached").over(ordered_window), F.lit(0)
    )
    return nodes.select(*path, F.least(allocation, "supply").alias("parent_budget"))


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``budget`` column to ``leaves``, which has the ``LEVELS`` and ``leaf_tokens`` per leaf.

    Leaves with no tokens, or with a weight of 0 on their path, are dropped. If the remaining leaves
    cannot meet the total, each is allocated its full supply.
    """
    total_tokens = mixture.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("leaf_tokens")).first()[0] or 0
    leaves = leaves.filter(F.least("leaf_tokens", *map(mixture.weight, LEVELS)) > 0)
    budgets = None
    for depth, level in enumerate(LEVELS):
        path = LEVELS[: depth + 1]
        nodes = leaves.groupBy(*path).agg(
            (F.sum("leaf_tokens") * mixture.max_epochs).alias("supply"),
            mixture.weight(level).alias("weight"),
        )
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", F.lit(total_tokens).cast("long"))
        else:
            nodes = join_null_safe(nodes, budgets, path[:-1])
        budgets = _allocate_child_budgets(nodes, path)
    return join_null_safe(
        leaves, budgets.withColumnRenamed("parent_budget", "budget"), LEVELS
    )


def _epoch_sort_key(mixture: Mixture, epoch_col: str) -> Column:
    """Return a seeded 63-bit hash that orders documents within an epoch."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), epoch_col, "identity"), 1
    )


def _find_cutoff_unit(df: DataFrame, unit_col: str) -> DataFrame:
    """Find the ``unit_col`` value at which each leaf exhausts its remaining budget, ``rest``.

    In the result, ``rest`` is the budget left for that unit.
    """
    units = df.groupBy(*LEVELS, "full_epochs", "rest", unit_col).agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy(*LEVELS).orderBy(unit_col)
    )
    units = units.withColumn(
        "rest", F.col("rest") - cumulative_tokens + F.col("tokens")
    )
    return units.filter("rest >= 0 AND rest < tokens").drop("tokens")


def _compute_cutoffs(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and the cutoff in the partial epoch that follows.

    ``cut`` is the sort key at the cutoff, and ``cut_tokens`` is the tokens to take per row there.
    """
    slice_bits = (get_shuffle_partitions(token_counts.sparkSession) - 1).bit_length()
    sort_key = _epoch_sort_key(mixture, "full_epochs")
    slice_id = F.shiftright(sort_key, 63 - slice_bits)
    with Steps() as steps:
        token_counts = steps.store(token_counts, "token-counts")
        leaves = token_counts.groupBy(*LEVELS).agg(
            F.sum("n_tokens").alias("leaf_tokens")
        )
        budgets = allocate_leaf_budgets(
            steps.store(leaves, "leaves"), mixture
        ).selectExpr(
            *LEVELS,
            "budget DIV leaf_tokens AS full_epochs",
            "budget % leaf_tokens AS rest",
        )
        with_budgets = join_skewed(
            token_counts, steps.store(budgets, "budgets"), LEVELS
        )
        cutoff_slices = _find_cutoff_unit(
            with_budgets.withColumn("slice", slice_id), "slice"
        )
        candidates = join_skewed(
            token_counts, steps.store(cutoff_slices.drop("rows"), "slices"), LEVELS
        )
        candidates = candidates.filter(slice_id == F.col("slice")).withColumn(
            "cut", sort_key
        )
        cutoffs = _find_cutoff_unit(candidates, "cut").selectExpr(
            *LEVELS, "full_epochs", "cut", "rest DIV rows AS cut_tokens"
        )
        return stored(cutoffs, "cuts")


def mix_sources(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Sample documents to match ``mixture``, returning one row per use of a document.

    ``docs`` must have ``doc_id``, ``text`` and the ``LEVELS``. ``tokens`` is each row's token count
    and defaults to its word count. Adds:

    - ``epoch`` (zero-based) and ``draw``: the sort keys that give a leaf's stream order;
    - ``n_tokens`` and ``tokens_taken``, which is smaller only for the last row of a leaf's stream.

    A null domain, language or source is treated as a regular node. Rows with no tokens, including
    null and empty texts, are never sampled, and a text that exceeds its leaf's budget is taken in
    part. Rows with the same id and text always tie: at the cutoff they get equal shares, rounded
    down. Otherwise each leaf meets its budget exactly. Empty input returns an empty result.
    """
    with_token_counts = docs.withColumn(
        "n_tokens", (word_count() if tokens is None else tokens).cast("long")
    )
    passthrough = PassthroughColumns(
        with_token_counts, "doc_id", "text", "n_tokens", *LEVELS
    )
    keyed_docs = passthrough.frame.withColumn(
        "identity", F.xxhash64("doc_id", "text", "n_tokens")
    )
    cutoffs = _compute_cutoffs(
        keyed_docs.select(*LEVELS, "identity", "n_tokens"), mixture
    )
    epochs = F.explode(F.sequence(F.lit(0), "full_epochs"))
    samples = join_skewed(keyed_docs, cutoffs, LEVELS).withColumn("epoch", epochs)
    samples = samples.withColumn("draw", _epoch_sort_key(mixture, "epoch"))
    before_cutoff = (F.col("epoch") < F.col("full_epochs")) | (
        F.col("draw") < F.col("cut")
    )
    at_cutoff = F.col("draw") == F.col("cut")
    tokens_taken = F.when(before_cutoff, F.col("n_tokens")).when(
        at_cutoff, F.col("cut_tokens")
    )
    samples = samples.withColumn("tokens_taken", tokens_taken).filter(
        "tokens_taken > 0"
    )
    return passthrough.restore(samples, "epoch", "draw", "n_tokens", "tokens_taken")
