"""Wrappers for MLlib boosting internals that PySpark does not expose: binning, feature sampling and model creation."""

import json
from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import Any, NamedTuple

import numpy as np
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame

from reachmill.models.batch_scoring import Model
from reachmill.models.histograms import ROOT


class TreeNode(NamedTuple):
    """A node's user count, total weight, weighted sums of residuals and squared residuals, and optional split."""

    users: float
    weight: float
    total: float
    squares: float
    split: tuple[int, int, float] | None = None
    gain: float = 0.0

    @property
    def mean(self) -> float:
        return self.total / self.weight

    @property
    def variance(self) -> float:
        return max(0.0, self.squares / self.weight - self.mean**2)

    @property
    def is_pure(self) -> bool:
        """Whether all residuals are equal within floating-point tolerance."""
        return self.variance <= 1e-12 * self.mean**2


def _jvm_class(name: str) -> Any:
    return getattr(SparkContext._jvm, name)


def _scala_object(name: str) -> Any:
    return getattr(_jvm_class(f"{name}$"), "MODULE$")


def _json_mapper() -> Any:
    """Create a Jackson mapper for transferring entire arrays to or from the JVM in a single call."""
    field_accessor = _jvm_class(
        "com.fasterxml.jackson.annotation.PropertyAccessor"
    ).FIELD
    any_visibility = _jvm_class(
        "com.fasterxml.jackson.annotation.JsonAutoDetect$Visibility"
    ).ANY
    return _jvm_class("com.fasterxml.jackson.databind.ObjectMapper")().setVisibility(
        field_accessor, any_visibility
    )


def validate_classifier(classifier: GBTClassifier) -> GBTClassifier:
    """Transfer the classifier's params to the JVM, which rejects out-of-range values, and return the classifier."""
    classifier._transfer_params_to_java()
    return classifier


def compute_bin_edges(
    classifier: GBTClassifier, train_df: DataFrame
) -> list[list[float]]:
    """Return the candidate split thresholds for each feature. Raises if MLlib rejects the params or the data."""
    dataset_utils = _scala_object("org.apache.spark.ml.util.DatasetUtils")
    instances = dataset_utils.extractInstances(
        validate_classifier(classifier)._java_obj,
        train_df._jdf,
        _jvm_class("scala.Some")(2),
    )
    strategy = _scala_object(
        "org.apache.spark.mllib.tree.configuration.Strategy"
    ).defaultStrategy("Regression")
    strategy.setMaxBins(classifier.getMaxBins())
    metadata = _scala_object(
        "org.apache.spark.ml.tree.impl.DecisionTreeMetadata"
    ).buildMetadata(instances, strategy)
    splits = _scala_object("org.apache.spark.ml.tree.impl.RandomForest").findSplits(
        instances, metadata, classifier.getSeed()
    )
    return [
        [split["threshold"] for split in feature_splits]
        for feature_splits in json.loads(_json_mapper().writeValueAsString(splits))
    ]


@lru_cache(maxsize=256)
def feature_draws(
    seed: int, node_count: int, feature_count: int, per_node: int
) -> list[np.ndarray]:
    """Sample the candidate features for a tree's first `node_count` nodes, in evaluation order."""
    rng = _jvm_class("java.util.Random")(seed)
    array_to_string = _jvm_class("java.util.Arrays").toString
    features = _scala_object("scala.collection.immutable.Range").apply(0, feature_count)
    reservoir_sample = _scala_object(
        "org.apache.spark.util.random.SamplingUtils"
    ).reservoirSampleAndCount
    int_class_tag = _scala_object("scala.reflect.ClassTag").Int()
    samples = (
        reservoir_sample(
            features.iterator(), per_node, rng.nextLong(), int_class_tag
        )._1()
        for _ in range(node_count)
    )
    return [np.array(json.loads(array_to_string(sample))) for sample in samples]


def build_model_from_nodes(
    classifier: GBTClassifier,
    trees: Sequence[Mapping[int, TreeNode]],
    feature_count: int,
) -> GBTClassificationModel:
    """Build a model with the classifier's params from trees given as mappings of node ID to node."""
    class_names = ("ContinuousSplit", "InternalNode", "LeafNode")
    new_split, new_internal_node, new_leaf = (
        _jvm_class(f"org.apache.spark.ml.tree.{name}") for name in class_names
    )
    new_impurity_stats = _jvm_class(
        "org.apache.spark.mllib.tree.impurity.VarianceCalculator"
    )
    new_tree = _jvm_class("org.apache.spark.ml.regression.DecisionTreeRegressionModel")
    parse_double_array = (
        _json_mapper().readerFor(_jvm_class("java.lang.Class").forName("[D")).readValue
    )

    def build_node(tree: Mapping[int, TreeNode], node_id: int) -> Any:
        node = tree[node_id]
        stats = new_impurity_stats(
            parse_double_array(json.dumps([node.weight, node.total, node.squares])),
            int(node.users),
        )
        if node.split is None:
            return new_leaf(node.mean, node.variance, stats)
        feature, _, threshold = node.split
        children = build_node(tree, 2 * node_id), build_node(tree, 2 * node_id + 1)
        return new_internal_node(
            node.mean,
            node.variance,
            node.gain,
            *children,
            new_split(feature, threshold),
            stats,
        )

    return build_model_from_jvm_trees(
        classifier,
        [new_tree(build_node(tree, ROOT), feature_count) for tree in trees],
        feature_count,
    )


def build_model_from_jvm_trees(
    classifier: GBTClassifier, trees: Sequence[Any], feature_count: int
) -> GBTClassificationModel:
    """Build a model with the classifier's params from JVM trees, weighting the first by 1 and the rest by step size."""
    tree_weights = [1.0] + [classifier.getStepSize()] * (len(trees) - 1)
    model = _jvm_class("org.apache.spark.ml.classification.GBTClassificationModel")(
        classifier.uid,
        classifier._new_java_array(
            trees,
            _jvm_class("org.apache.spark.ml.regression.DecisionTreeRegressionModel"),
        ),
        classifier._new_java_array(tree_weights, _jvm_class("double")),
        feature_count,
        2,
    )
    model = classifier._java_obj.copyValues(model, classifier._empty_java_param_map())
    return classifier._copyValues(GBTClassificationModel(model))


def export_trees(model: GBTClassificationModel) -> Model:
    """Export the model's trees as plain Python objects for scoring in Python workers."""
    to_json = _json_mapper().writeValueAsString
    trees = []
    for tree, tree_weight in zip(model._java_obj.trees(), model.treeWeights):
        splits = {}
        leaves = {}
        stack = [(ROOT, json.loads(to_json(tree.rootNode())))]
        while stack:
            node_id, node = stack.pop()
            if "split" in node:
                splits[node_id] = (
                    node["split"]["featureIndex"],
                    node["split"]["threshold"],
                )
                stack += [
                    (2 * node_id, node["leftChild"]),
                    (2 * node_id + 1, node["rightChild"]),
                ]
            else:
                leaves[node_id] = tree_weight * node["prediction"]
        trees.append((splits, leaves))
    return trees
