"""Score a single fitted random forest at several maximum depths by truncating its trees.

Trees are grown level by level, and no split depends on the levels below it. Truncating a deep
forest therefore yields the shallower forests without extra passes over the training data.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.sources.scratch import create_scratch_folder


class _ForestNodes(NamedTuple):
    """A forest's nodes as flat arrays. Both ``children`` of a leaf point to the leaf itself."""

    roots: np.ndarray
    children: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    shares: np.ndarray


def _load_forest_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> _ForestNodes:
    """Save the forest and collect its node table, the only way to access the nodes from Python.

    The table's size is bounded by the hyperparameters.
    """
    scratch_folder = create_scratch_folder(spark, "forest")
    try:
        forest.write().session(spark).save(str(scratch_folder / "model"))
        model_df = spark.read.parquet(str(scratch_folder / "model" / "data"))
        nodes_df = model_df.select("treeID", "nodeData.*").selectExpr(
            "treeID",
            "id",
            "if(leftChild < 0, array(id, id), array(leftChild, rightChild)) AS children",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "impurityStats AS weights",
        )
        table = nodes_df.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
    finally:
        scratch_folder.remove()
    root_offsets = np.arange(len(table)) - table["id"].to_numpy()
    children, weights = (
        _lists_to_matrix(table[name].combine_chunks())
        for name in ("children", "weights")
    )
    return _ForestNodes(
        roots=np.unique(root_offsets),
        children=children + root_offsets[:, None],
        features=table["feature"].to_numpy().astype(np.int64),
        thresholds=table["threshold"].to_numpy(),
        shares=weights / weights.sum(axis=1, keepdims=True).clip(np.finfo(float).tiny),
    )


def _lists_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _class_probabilities_at_depth(nodes: _ForestNodes, depth: int) -> np.ndarray:
    """Return per-node class probabilities for trees truncated at ``depth``.

    As in any fitted tree, sibling leaves that predict the same class are pruned, so they take
    their parent's probabilities.
    """
    is_leaf = nodes.children[:, 0] == nodes.children[:, 1]
    level_nodes, parents_by_level = nodes.roots, []
    for _ in range(depth):
        parents_by_level.append(level_nodes[~is_leaf[level_nodes]])
        level_nodes = nodes.children[parents_by_level[-1]].ravel()
    is_leaf[level_nodes] = True
    predictions = nodes.shares.argmax(axis=1)
    probabilities = nodes.shares.copy()
    for level_nodes in reversed(parents_by_level):
        left, right = nodes.children[level_nodes].T
        is_leaf[level_nodes] = (
            is_leaf[left] & is_leaf[right] & (predictions[left] == predictions[right])
        )
    for level_nodes in parents_by_level:
        collapsed_nodes = level_nodes[is_leaf[level_nodes]]
        probabilities[nodes.children[collapsed_nodes]] = probabilities[
            collapsed_nodes, None
        ]
    return probabilities


def scores_by_depth(
    model: PipelineModel, features: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Add ``scores``, a map from each depth (up to the fitted depth) to the churn probability."""
    *encoder_stages, forest = model.stages
    nodes, depths = _load_forest_nodes(features.sparkSession, forest), sorted(
        set(depths)
    )
    node_probabilities = {
        depth: _class_probabilities_at_depth(nodes, depth) for depth in depths
    }

    @F.arrow_udf("array<double>")
    def predict_probabilities(vectors: pa.Array) -> pa.Array:
        feature_matrix = _lists_to_matrix(vectors)
        row_offsets = np.arange(len(feature_matrix)) * feature_matrix.shape[1]
        probability_sums = {
            depth: np.zeros((len(feature_matrix), 2)) for depth in depths
        }
        for root in nodes.roots:
            current_nodes = np.full(len(feature_matrix), root)
            for previous_depth, depth in zip([0, *depths], depths):
                for _ in range(previous_depth, depth):
                    feature_values = feature_matrix.take(
                        row_offsets + nodes.features.take(current_nodes)
                    )
                    current_nodes = nodes.children.take(
                        2 * current_nodes
                        + (feature_values > nodes.thresholds.take(current_nodes))
                    )
                probability_sums[depth] += node_probabilities[depth].take(
                    current_nodes, axis=0
                )
        scores = np.column_stack(
            [total[:, 1] / total.sum(axis=1) for total in probability_sums.values()]
        )
        list_offsets = np.arange(len(feature_matrix) + 1, dtype=np.int32) * len(depths)
        return pa.ListArray.from_arrays(list_offsets, scores.ravel())

    scores = F.map_from_arrays(
        F.lit(depths), predict_probabilities(vector_to_array("features"))
    )
    encoded = PipelineModel(encoder_stages).transform(features)
    return encoded.select(*features.columns, scores.alias("scores"))
