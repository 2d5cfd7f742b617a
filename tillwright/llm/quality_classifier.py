"""A rule ensemble quality classifier: a short list of weighted rules over text statistics.

See Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Every path from the root
of a shallow tree to one of its nodes is a rule: a conjunction of thresholds. A logistic regression
with a lasso penalty selects a few rules, which are compiled into one column expression. Scoring
therefore needs no model object, UDF or shuffle, and the model is human-readable.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.frames import cached
from tillwright.functions.learning import SEED
from tillwright.llm.support.columns import PassthroughColumns
from tillwright.llm.text_statistics import RATIOS, with_statistics

STATISTICS = ("n_words", *RATIOS)


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _rule_indicator(rule: Rule) -> Column:
    return F.expr(f"CAST({' AND '.join(map(str, rule))} AS DOUBLE)")


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        terms = (
            _rule_indicator(rule) * weight for rule, weight in self.weights.items()
        )
        return 1 / (
            1
            + F.exp(-reduce(lambda acc, term: acc + term, terms, F.lit(self.intercept)))
        )


def _extract_rules(node: JavaObject, path: Rule = ()) -> Iterator[Rule]:
    """Yield the rule for every descendant of an MLlib tree node."""
    if not node.numDescendants():
        return
    split = node.split()
    statistic = STATISTICS[split.featureIndex()]
    threshold = split.threshold()
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        # A deeper split on the same statistic and direction is tighter, so drop the earlier one.
        other_conditions = (
            condition for condition in path if condition[:2] != (statistic, above)
        )
        rule = tuple(
            sorted([*other_conditions, Condition(statistic, above, threshold)])
        )
        yield rule
        yield from _extract_rules(child, rule)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return statistics for up to ``max_examples`` labelled rows, partitioned deterministically."""
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    sort_key = F.xxhash64("doc_id")
    sampled_labels = (
        valid_labels.dropna()
        .distinct()
        .orderBy(sort_key, "doc_id", "label")
        .limit(max_examples)
    )
    examples = with_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    examples = examples.select("doc_id", "label", *STATISTICS).distinct()
    return (
        examples.orderBy(sort_key, *examples.columns).limit(max_examples).repartition(4)
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 16,
    max_conditions: int = 3,
    l1_penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a rule ensemble on ``labels``, which maps some ``doc_id`` values to a 0 or 1 ``label``.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their ids. Null ids
    and other labels are ignored, duplicate rows count once, and a document with both labels is an
    example of each class. If either class has no examples, the ensemble has no rules and predicts
    the smoothed positive rate, which is 0.5 if there are no examples at all.
    """
    with cached(_sample_training_examples(docs, labels, max_examples)) as examples:
        num_positive, num_negative = examples.agg(
            *(F.count_if(F.col("label") == label) for label in (1, 0))
        ).first()
        baseline = RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)), {})
        if not num_positive or not num_negative:
            return baseline

        def with_features(columns: list[Column]) -> DataFrame:
            return examples.select(
                "label", array_to_vector(F.array(columns)).alias("features")
            )

        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=max_conditions, seed=SEED
        )
        forest = forest.fit(
            with_features([F.col(name).cast("double") for name in STATISTICS])
        )
        roots = (tree._call_java("rootNode") for tree in forest.trees)
        rules = sorted({rule for root in roots for rule in _extract_rules(root)})
        if not rules:
            return baseline
        # Without standardization, a low-support rule needs a larger effect to get a nonzero weight.
        model = LogisticRegression(
            regParam=l1_penalty,
            elasticNetParam=1.0,
            standardization=False,
            maxIter=50,
            tol=1e-4,
        ).fit(with_features([_rule_indicator(rule) for rule in rules]))
    weights = {
        rule: float(weight) for rule, weight in zip(rules, model.coefficients.toArray())
    }
    return RuleEnsemble(model.intercept, {rule: w for rule, w in weights.items() if w})


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add ``quality_score``: the probability of good quality, based only on the full ``text``.

    Null and empty texts are scored too, with all statistics 0. Duplicate rows get the same score,
    and empty input returns an empty result.
    """
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        with_statistics(passthrough.frame), quality_score=ensemble.probability()
    )
