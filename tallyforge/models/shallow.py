"""Score rows with a random forest truncated to a smaller depth.

MLlib grows trees level by level, so truncating a deep forest gives the same model as training at
that depth with the same data and seed. Comparing depths therefore requires only one fit.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyforge.sources.scratch import allocate_scratch_dir


class _Tree(NamedTuple):
    """A node in MLlib's saved format, with its left and right subtrees (none for a leaf)."""

    node: dict
    branches: tuple = ()


def _prune_tree(nodes: Mapping[int, dict], root_id: int, depth: int) -> _Tree:
    """Prune a tree to ``depth``, merging sibling leaves with the same prediction as MLlib does."""
    node = nodes[root_id]
    if not depth or node["leftChild"] < 0:
        return _Tree(node)
    left, right = (
        _prune_tree(nodes, node[side], depth - 1)
        for side in ("leftChild", "rightChild")
    )
    if (
        left.branches
        or right.branches
        or left.node["prediction"] != right.node["prediction"]
    ):
        return _Tree(node, (left, right))
    return _Tree(node)


def _accumulate_votes(
    tree: _Tree,
    features: Sequence[np.ndarray],
    row_indices: np.ndarray,
    votes: np.ndarray,
) -> None:
    """Add the class probabilities of each given row's leaf to ``votes`` in place."""
    if not tree.branches:
        counts = tree.node["impurityStats"]
        for class_votes, count in zip(votes, counts):
            class_votes[row_indices] += count / (sum(counts) or 1)
        return
    split = tree.node["split"]
    left_mask = (
        features[split["featureIndex"]][row_indices]
        <= split["leftCategoriesOrThreshold"][0]
    )
    for branch, mask in zip(tree.branches, (left_mask, ~left_mask)):
        _accumulate_votes(branch, features, row_indices[mask], votes)


def probability_at_depth(
    spark: SparkSession, model: PipelineModel, depth: int, class_index: int
) -> Column:
    """Return the probability column for ``class_index``, with all trees truncated to ``depth``."""
    stages_by_type = {type(stage): stage for stage in model.stages}
    forest = stages_by_type[RandomForestClassificationModel]
    model_dir = allocate_scratch_dir(spark, "forest")
    forest.save(model_dir)
    nodes_by_tree = defaultdict(dict)
    num_classes = forest.numClasses
    for row in spark.read.parquet(f"{model_dir}/data").toArrow().to_pylist():
        nodes_by_tree[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]
    trees = [
        _prune_tree(nodes_by_tree[tree_id], 0, depth)
        for tree_id in sorted(nodes_by_tree)
    ]

    @arrow_udf("double")
    def probability(*columns: pa.Array) -> pa.Array:
        features = [column.to_numpy(zero_copy_only=False) for column in columns]
        row_indices = np.arange(len(features[0]))
        votes = np.zeros((num_classes, len(row_indices)))
        for tree in trees:
            _accumulate_votes(tree, features, row_indices, votes)
        total = votes.sum(axis=0)
        return pa.array(votes[class_index] / np.where(total, total, 1))

    return probability(*stages_by_type[VectorAssembler].getInputCols())
