"""Gradient-boosted binary classifiers, their hyperparameters, and patience-based early stopping.

`GBTClassifier` keeps a dense copy of the rows for each model and does not support patience. Here all models share
one sparse copy, and each Spark job grows every model's current tree by one level. Binning, feature sampling and
arithmetic follow MLlib, so the resulting models match MLlib's except where floating-point rounding decides a choice.
"""

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, islice
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, unwrap_udt, when

from reachmill.concurrency import Key, run_concurrently
from reachmill.defaults import SEED
from reachmill.models import histograms, mllib
from reachmill.models.histograms import HELD_OUT_NODE, ROOT, BestSplit, LevelRequest
from reachmill.models.mllib import TreeNode
from reachmill.scratch import checkpoint_rdd, release_rdd

# Fits with row subsampling are delegated to `GBTClassifier`, which cannot resume training. A fit that reaches
# `maxIter` before early stopping triggers is retried with twice as many trees.
FIRST_ATTEMPT_TREES = 16

# Each jointly trained model adds nine bytes per user to the cached blocks.
MAX_FITS_PER_PASS = 40

# Each pass re-evaluates the trees added since the last checkpoint. After this many passes they are added to the
# stored margins.
PASSES_PER_CHECKPOINT = 48

# Up to this size, histograms are summed on the driver to avoid a shuffle, which would double the time of a short pass.
MAX_COLLECTED_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters.

    Training stops once `patience` rounds improve the best held-out loss by `min_gain` or less. Every level of every
    tree costs a pass over the training rows, so the defaults favour a few large boosting steps.
    """

    learning_rate: float = 0.3
    num_leaves: int = 8
    min_data_in_leaf: int = 20
    patience: int = 4
    min_gain: float = 0.005
    max_trees: int = 200_000
    feature_fraction: float = 0.3
    row_fraction: float = 1.0
    max_bins: int = 16

    @property
    def max_depth(self) -> int:
        """The maximum depth at which a full tree has no more than `num_leaves` leaves."""
        return self.num_leaves.bit_length() - 1

    def last_round(self, losses: Sequence[float]) -> int | None:
        """Return the 1-based round at which training stops given these held-out losses, or None if it continues."""
        best_losses = list(accumulate(losses, min))
        for round_number, (previous, current) in enumerate(
            zip(best_losses, best_losses[self.patience :]), start=self.patience + 1
        ):
            if previous - current <= self.min_gain:
                return round_number
        return self.max_trees if len(losses) >= self.max_trees else None


class FitResult(NamedTuple):
    """A model truncated to its best round, and the held-out log loss after each round until training stopped."""

    model: GBTClassificationModel
    best_round: int
    losses: list[float]


@dataclass(frozen=True, eq=False)
class BoostingTask:
    """The label, training and held-out row filters, class weights and hyperparameters for one model."""

    is_positive: Column
    is_learning: Column
    is_held_out: Column
    weights: tuple[float, float]
    held_out_weights: tuple[float, float]
    settings: TreeSettings
    seed: int = SEED

    def classifier(self) -> GBTClassifier:
        return GBTClassifier(
            weightCol="weight",
            predictionCol="",
            maxIter=self.settings.max_trees,
            stepSize=self.settings.learning_rate,
            maxDepth=self.settings.max_depth,
            minInstancesPerNode=self.settings.min_data_in_leaf,
            featureSubsetStrategy=str(float(self.settings.feature_fraction)),
            subsamplingRate=self.settings.row_fraction,
            maxBins=self.settings.max_bins,
            seed=self.seed,
        ).setRawPredictionCol("")

    def learning(self, users: DataFrame) -> DataFrame:
        return self._examples(users.filter(self.is_learning), self.weights)

    def held_out(self, users: DataFrame) -> DataFrame:
        return self._examples(users.filter(self.is_held_out), self.held_out_weights)

    def _examples(self, users: DataFrame, weights: tuple[float, float]) -> DataFrame:
        weight = when(self.is_positive, weights[1]).otherwise(weights[0])
        return users.select(
            "features",
            self.is_positive.cast("double").alias("label"),
            weight.alias("weight"),
        )

    def binning(self) -> tuple:
        """Return a cache key of everything the bin edges depend on. Labels matter only through class weights."""
        weighted_by = (
            str(self.is_positive) if self.weights[0] != self.weights[1] else None
        )
        return (
            str(self.is_learning),
            weighted_by,
            self.weights,
            self.settings.max_bins,
            self.seed,
        )

    def role(self) -> Column:
        flags = {
            histograms.POSITIVE: self.is_positive,
            histograms.LEARNING: self.is_learning,
            histograms.HELD_OUT: self.is_held_out,
        }
        return sum(
            when(condition, flag).otherwise(0) for flag, condition in flags.items()
        ).cast("tinyint")


def fit_trees(
    users: DataFrame, tasks: Mapping[Key, BoostingTask]
) -> dict[Key, FitResult]:
    """Fit one model per task by minimising log loss, with early stopping on the task's held-out rows.

    `users` should be materialized and must have a `features` column. The best round is the earliest with the lowest
    held-out loss. The models output a `probability` column only.
    """
    subsampled_keys = [
        key for key, task in tasks.items() if task.settings.row_fraction < 1
    ]
    results = run_concurrently(
        users.sparkSession,
        lambda key: _fit_with_increasing_max_iter(users, tasks[key]),
        subsampled_keys,
    )
    remaining_keys = (key for key in tasks if key not in subsampled_keys)
    while group := list(islice(remaining_keys, MAX_FITS_PER_PASS)):
        results.update(zip(group, _fit_jointly(users, [tasks[key] for key in group])))
    return {key: results[key] for key in tasks}


def _fit_with_increasing_max_iter(users: DataFrame, task: BoostingTask) -> FitResult:
    settings = task.settings
    classifier = task.classifier()
    num_trees = settings.patience * 6 // 5 + max(
        FIRST_ATTEMPT_TREES, round(0.3 / settings.learning_rate)
    )
    while True:
        model = classifier.setMaxIter(min(num_trees, settings.max_trees)).fit(
            task.learning(users)
        )
        losses = [
            deviance / 2
            for deviance in model.evaluateEachIteration(task.held_out(users))
        ]
        if stop_round := settings.last_round(losses):
            best_round = losses.index(min(losses[:stop_round])) + 1
            jvm_trees = list(islice(model._java_obj.trees(), best_round))
            return FitResult(
                mllib.build_model_from_jvm_trees(
                    classifier, jvm_trees, model.numFeatures
                ),
                best_round,
                losses[:stop_round],
            )
        num_trees *= 2


class _FitState:
    """Training state of one model: its completed `trees`, their held-out `losses` and the current tree's open nodes."""

    def __init__(self, task: BoostingTask, edges: list[list[float]]) -> None:
        self.problem = task
        self.settings = task.settings
        self.classifier = mllib.validate_classifier(task.classifier())
        self.edges = edges
        self.zero_bins = np.array(
            [np.searchsorted(feature_edges, 0.0) for feature_edges in self.edges]
        )
        self.trees: list[dict[int, TreeNode]] = []
        self.losses: list[float] = []
        self.stored_trees = 0
        self._begin_tree()

    def _begin_tree(self) -> None:
        self.tree: dict[int, TreeNode] = {}
        self.open_nodes, self.used_draws = [ROOT], 0

    def level(self) -> LevelRequest:
        """Build the request describing what the next pass must compute for this model."""
        features_per_node = math.ceil(self.settings.feature_fraction * len(self.edges))
        node_count = self.used_draws + len(self.open_nodes)
        feature_subsets = mllib.feature_draws(
            self.problem.seed + len(self.trees),
            node_count,
            len(self.edges),
            features_per_node,
        )
        return LevelRequest(
            new_trees=[
                self._step(index) for index in range(self.stored_trees, len(self.trees))
            ],
            is_first_tree=not self.trees,
            splits=_extract_splits(self.tree),
            candidates=dict(zip(self.open_nodes, feature_subsets[self.used_draws :])),
            zero_bins=self.zero_bins,
            weights=self.problem.weights,
            held_out_weights=self.problem.held_out_weights,
            min_users=self.settings.min_data_in_leaf,
        )

    def _step(self, index: int) -> tuple[histograms.Splits, dict[int, float]]:
        tree = self.trees[index]
        tree_weight = self.settings.learning_rate if index else 1.0
        return _extract_splits(tree), {
            node_id: tree_weight * node.mean
            for node_id, node in tree.items()
            if not node.split
        }

    def grow(
        self, level: LevelRequest, node_results: Mapping[int, BestSplit | float]
    ) -> bool:
        """Apply the per-node results of a pass, and return whether training should continue."""
        if HELD_OUT_NODE in node_results:
            self.losses.append(node_results[HELD_OUT_NODE])
            if self.settings.last_round(self.losses):
                return False
        children = []
        for node_id, features in level.candidates.items():
            best_split = node_results[node_id]
            node = self.tree.setdefault(node_id, TreeNode(*best_split.whole.tolist()))
            if best_split.gain > 0 and self._may_split(node_id):
                feature = int(features[best_split.position])
                split = (
                    feature,
                    best_split.last_bin,
                    self.edges[feature][best_split.last_bin],
                )
                self.tree[node_id] = node._replace(split=split, gain=best_split.gain)
                for child, sums in enumerate(
                    (best_split.left, best_split.right), start=2 * node_id
                ):
                    self.tree[child] = TreeNode(*sums.tolist())
                    children.append(child)
        self.used_draws += len(self.open_nodes)
        self.open_nodes = [
            child for child in reversed(children) if self._may_split(child)
        ]
        if not self.open_nodes:
            self.trees.append(self.tree)
            self._begin_tree()
        return True

    def _may_split(self, node_id: int) -> bool:
        return (
            node_id.bit_length() <= self.settings.max_depth
            and not self.tree[node_id].is_pure
        )

    def fit(self) -> FitResult:
        best_round = self.losses.index(min(self.losses)) + 1
        return FitResult(
            mllib.build_model_from_nodes(
                self.classifier, self.trees[:best_round], len(self.edges)
            ),
            best_round,
            self.losses,
        )


def _extract_splits(tree: Mapping[int, TreeNode]) -> histograms.Splits:
    return {node_id: node.split for node_id, node in tree.items() if node.split}


def _fit_jointly(users: DataFrame, tasks: Sequence[BoostingTask]) -> list[FitResult]:
    task_by_binning = {task.binning(): task for task in tasks}
    edges = run_concurrently(
        users.sparkSession,
        lambda key: mllib.compute_bin_edges(
            task_by_binning[key].classifier(), task_by_binning[key].learning(users)
        ),
        task_by_binning,
    )
    states = {
        fit_id: _FitState(task, edges[task.binning()])
        for fit_id, task in enumerate(tasks)
    }
    blocks, active_states = _build_block_rdd(users, list(states.values())).persist(
        StorageLevel.MEMORY_AND_DISK
    ), dict(states)
    try:
        for pass_number in count(1):
            levels = {fit_id: state.level() for fit_id, state in active_states.items()}
            results = _run_pass(
                blocks, levels, max(task.settings.max_bins for task in tasks)
            )
            if pass_number % PASSES_PER_CHECKPOINT == 0:
                stale_blocks, blocks = blocks, checkpoint_rdd(
                    blocks.map(partial(histograms.caught_up, levels=levels))
                )
                release_rdd(stale_blocks)
                for state in active_states.values():
                    state.stored_trees = len(state.trees)
            active_states = {
                fit_id: state
                for fit_id, state in active_states.items()
                if state.grow(levels[fit_id], results[fit_id])
            }
            if not active_states:
                return list(
                    run_concurrently(
                        users.sparkSession, _FitState.fit, states.values()
                    ).values()
                )
    finally:
        release_rdd(blocks)


def _build_block_rdd(users: DataFrame, states: Sequence[_FitState]) -> RDD:
    """Pack the users into an RDD of blocks. Training runs many short passes, and an RDD avoids query planning."""
    bin_count = 1 + max(
        len(feature_edges) for state in states for feature_edges in state.edges
    )
    edges = np.array(
        [
            [
                feature_edges + [math.inf] * (bin_count - len(feature_edges))
                for feature_edges in state.edges
            ]
            for state in states
        ]
    )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in histograms.iter_blocks(batches, edges):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    vector = unwrap_udt("features")
    roles = array(*(state.problem.role() for state in states))
    sparse_rows = users.select(
        vector["indices"].alias("indices"),
        vector["values"].alias("values"),
        roles.alias("roles"),
    )
    return sparse_rows.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _run_pass(
    blocks: RDD, levels: Mapping[int, LevelRequest], bin_count: int
) -> dict[int, dict[int, BestSplit | float]]:
    """Scan all users once, and return each fit's best splits and held-out loss, keyed by node."""
    partition_sums = blocks.flatMap(
        partial(histograms.block_sums, levels=levels)
    ).mapPartitions(histograms.added_up)
    evaluate_node = partial(histograms.outcome, levels=levels)
    total_bins = bin_count * sum(
        len(features)
        for level in levels.values()
        for features in level.candidates.values()
    )
    if (
        histograms.BYTES_PER_HISTOGRAM_BIN * total_bins * blocks.getNumPartitions()
        <= MAX_COLLECTED_BYTES
    ):
        node_results = map(evaluate_node, histograms.added_up(partition_sums.collect()))
    else:
        node_results = (
            partition_sums.reduceByKey(
                add, min(len(levels), blocks.context.defaultParallelism)
            )
            .map(evaluate_node)
            .collect()
        )
    results_by_fit: dict[int, dict[int, BestSplit | float]] = {
        fit_id: {} for fit_id in levels
    }
    for (fit_id, node_id), result in node_results:
        results_by_fit[fit_id][node_id] = result
    return results_by_fit
