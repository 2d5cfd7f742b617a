"""Language identification in two steps: first the family, then the language within it.

Both steps are votes among linear support vector machines, one for each pair of candidates. A
machine that only has to tell two close languages apart can spend all its weights on what differs
between them. The features are hashed counts of single letters and of letter triples.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.frames import create_literal_df, looked_up
from tillwright.llm.support.columns import PassthroughColumns, text_or_empty
from tillwright.llm.support.parcels import Batches
from tillwright.llm.support.texts import (
    Texts,
    to_binary_array,
    flatten_binary_column,
    rebatch_by_size,
)

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is a family of its own.
LANGUAGE_FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Uralic": ("et", "fi", "hu"),
}

# Bounds the model, which is sent to every executor: a machine takes 16 kB.
MAX_CLASSIFIERS = 4_000

_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS

# Maps a byte to its lower-case letter or to a space. Bytes beyond ASCII count as letters.
_LETTERS = np.array(
    [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)], "u1"
)
_LETTERS = np.concatenate([_LETTERS, np.arange(128, 256, dtype="u1")])

# A margin of 1, which training aims for, then has a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


def has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _extract_features(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Matrices with a unit row per text: the square roots of its letters' and triples' shares."""
    for _, texts in Texts.of(column).pieces(most_rows=128):
        rows = len(texts.lengths)
        letters = np.pad(_LETTERS.take(texts.data), 1, constant_values=32).astype(
            np.uint32
        )
        middle = letters[1:-1]
        triples = (letters[:-2] << 16 | middle << 8 | letters[2:]) * np.uint32(
            0x9E3779B1
        )
        cells = np.repeat(np.arange(rows) * _NUM_FEATURES, np.diff(texts.bounds))
        counts = sum(
            np.bincount(cells + grams * (middle != 32), minlength=rows * _NUM_FEATURES)
            for grams in (middle, triples >> 32 - _FEATURE_BITS)
        )
        counts = counts.astype(np.float32).reshape(rows, _NUM_FEATURES)
        # Feature 0 has gathered what is centred on a space.
        counts[:, 0] = 0
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """Some candidates, and the weights of a machine for each pair in ``combinations`` order."""

    names: Sequence[str]
    weights: np.ndarray

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's winner, and the confidence of its closest duel, which also breaks ties."""
        size = len(self.names)
        first, second = np.triu_indices(size, 1)
        margins = np.full((len(features), size, size), np.inf)
        margins[:, first, second] = features @ self.weights.T.astype(np.float64)
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(_CONFIDENCE_SLOPE / 2 * margins.min(axis=2))) / 2
        winners = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return winners, confidence[np.arange(len(features)), winners]


@dataclass(frozen=True)
class LanguageIdentifier:
    """The contest among the families, and that among each family's languages."""

    families: _OneVsOneClassifier
    languages: Sequence[_OneVsOneClassifier]

    def predict(self, features: np.ndarray) -> pa.StructArray:
        names = np.full(len(features), UNDETERMINED, object)
        scores = np.zeros(len(features))
        if self.languages:
            families, scores = self.families.vote(features)
            for family in np.unique(families):
                contest = self.languages[family]
                rows = families == family
                winners, confidence = contest.vote(features[rows])
                names[rows] = np.array(contest.names, object)[winners]
                scores[rows] *= confidence
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), scores], ["name", "score"]
        )


def _fit_linear_svm(features: np.ndarray, signs: np.ndarray, cost: float) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Both sides weigh the same, however many examples each has.
    """
    rows = features * signs[:, None].astype(np.float32)
    side_sizes = np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())
    ridge = side_sizes / (cost * len(rows))
    curvature = np.einsum("ij,ij->i", rows, rows) + ridge
    weights = np.zeros(rows.shape[1], np.float32)
    duals = np.zeros(len(rows))
    shuffle = np.random.default_rng(0).permutation
    for _ in range(200):
        slopes = rows @ weights - 1 + ridge * duals
        unsettled = np.flatnonzero(np.where(duals > 0, abs(slopes), -slopes) > 0.01)
        if not len(unsettled):
            break
        for row in shuffle(unsettled):
            slope = rows[row] @ weights - 1 + ridge[row] * duals[row]
            if step := max(-slope / curvature[row], -duals[row]):
                duals[row] += step
                weights += np.float32(step) * rows[row]
    return weights


def _sample_training_examples(
    labelled: DataFrame, sizes: Mapping[str, int], most: int
) -> DataFrame:
    """The features of each language's ``most`` distinct texts with the lowest hashes."""

    def vectorised(batches: Batches) -> Batches:
        for rows in rebatch_by_size(batches, "text"):
            done = 0
            for matrix in _extract_features(rows["text"]):
                vectors = to_binary_array(
                    matrix.ravel(), np.arange(len(matrix) + 1) * _NUM_FEATURES
                )
                labels = rows.select(["lang", "draw"]).slice(done, len(matrix))
                yield from labels.append_column("features", vectors).to_batches()
                done += len(matrix)

    # A generous cut on the hash first, so that few more texts than needed are shuffled.
    shares = {lang: (2 * most + 20) / size for lang, size in sizes.items()}
    likely = labelled.filter(F.col("draw") / 2.0**64 + 0.5 <= looked_up("lang", shares))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    chosen = likely.dropDuplicates(["lang", "draw"]).withColumn("place", place)
    return chosen.filter(F.col("place") <= most).mapInArrow(
        vectorised, "lang string, draw long, features binary"
    )


def _fit_pairwise_classifiers(
    examples: DataFrame, duels: list[tuple], cost: float
) -> np.ndarray:
    """Train a machine for each duel of two sets of languages, each in a task of its own."""

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("lang", "ascending")])
        features = (
            flatten_binary_column(rows["features"])
            .view(np.float32)
            .reshape(-1, _NUM_FEATURES)
        )
        weights = _fit_linear_svm(features, rows["sign"].to_numpy(), cost)
        return pa.table({"duel": rows["duel"][:1], "weights": [weights.tobytes()]})

    weights = np.zeros((len(duels), _NUM_FEATURES), np.float32)
    sides = [
        (number, lang, sign)
        for number, duel in enumerate(duels)
        for side, sign in zip(duel, (1, -1))
        for lang in side
    ]
    if sides:
        sides = create_literal_df(
            examples.sparkSession, sides, "duel int, lang string, sign int"
        )
        groups = examples.join(F.broadcast(sides), "lang").groupBy("duel")
        for number, found in groups.applyInArrow(
            train, "duel int, weights binary"
        ).collect():
            weights[number] = np.frombuffer(found, np.float32)
    return weights


def fit_language_identifier(
    docs: DataFrame,
    examples_per_language: int = 500,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    cost: float = 10.0,
) -> LanguageIdentifier:
    """Learn the values of ``lang`` from ``text``.

    The machines see at most ``examples_per_language`` distinct texts of each language, chosen by
    hash and used whole. Rows with a null ``lang`` or without a letter teach nothing, and a repeated
    text counts once. Without any example, the identifier calls everything undetermined.
    """
    labelled = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & has_letter()
    )
    labelled = labelled.withColumn("draw", F.xxhash64("text"))
    sizes = (
        labelled.groupBy("lang")
        .agg(F.count_distinct("draw"))
        .limit(MAX_CLASSIFIERS + 2)
    )
    sizes = dict(sorted(sizes.collect()))
    family_of = {
        lang: family for family, members in families.items() for lang in members
    }
    members: dict[str, list[str]] = {}
    for lang in sizes:
        members.setdefault(family_of.get(lang, lang), []).append(lang)
    contests = [
        list(members.values()),
        *([[lang] for lang in one] for one in members.values()),
    ]
    machines = [len(sides) * (len(sides) - 1) // 2 for sides in contests]
    if sum(machines) > MAX_CLASSIFIERS:
        raise ValueError(
            "Too many pairs of languages: group the values of lang into families"
        )
    duels = [duel for sides in contests for duel in combinations(sides, 2)]
    weights = _fit_pairwise_classifiers(
        _sample_training_examples(labelled, sizes, examples_per_language), duels, cost
    )
    names = [list(members), *members.values()]
    among_families, *within = map(
        _OneVsOneClassifier, names, np.split(weights, np.cumsum(machines)[:-1])
    )
    return LanguageIdentifier(among_families, within)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, from each whole ``text`` alone and without a shuffle.

    The score, from 0 to 1, multiplies the confidence in the family by that in the language. A text
    that is null or has no letter is ``und`` with a score of 0. Tied votes go to the clearer winner
    and then to the first in the alphabet. Repeated rows get equal results, and an empty table
    gives an empty result.
    """

    @F.arrow_udf("struct<name: string, score: double>")
    def predict(text: pa.Array) -> pa.Array:
        blocks = rebatch_by_size([pa.record_batch({"text": text})], "text")
        matrices = (
            matrix for rows in blocks for matrix in _extract_features(rows["text"])
        )
        return pa.concat_arrays(map(identifier.predict, matrices))

    carried = PassthroughColumns(docs, "text")
    # Marked so, the prediction is not made a second time for a filter on its result.
    predicted = carried.frame.withColumn("found", predict.asNondeterministic()("text"))
    return carried.restore(
        predicted,
        lang_pred=F.when(has_letter(), F.col("found.name")).otherwise(UNDETERMINED),
        lang_score=F.when(has_letter(), F.col("found.score")).otherwise(0.0),
    )
