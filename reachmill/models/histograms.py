"""Executor-side tree training: aggregates residuals into histograms by node, feature and bin.

A *block* indexes several thousand users by feature, sorted by ascending value, omitting the implicit zeros of sparse
vectors. Every bin of every fit is a contiguous slice of that index, so all fits share it. This module is pickled
by value and shipped with the tasks.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for user indices to fit in 16 bits and for a block's residuals to stay in the CPU cache.
BLOCK_USERS = 16_384

# Each histogram bin holds four doubles.
BYTES_PER_HISTOGRAM_BIN = 32

# Bit flags for a user's role in a fit: positive label, training set, validation set.
POSITIVE, LEARNING, HELD_OUT = 1, 2, 4

# The children of node n are 2n and 2n + 1. Node ID 0 is reserved for the validation set.
HELD_OUT_NODE, ROOT = 0, 1

# Node ID -> (feature, last bin of the left child, upper edge of that bin). Parents precede their children.
Splits = Mapping[int, tuple[int, int, float]]

# The sorted user indices and, per fit, the bin offsets into that array and the users' roles and margins.
Block = tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray, np.ndarray | float]]]


class LevelRequest(NamedTuple):
    """One fit's input to a pass over the data: the `splits` so far and the `candidates` (features per open node).

    `new_trees` holds the splits and leaf values not yet applied to the blocks' margins. `weights` is indexed by label.
    """

    new_trees: Sequence[tuple[Splits, Mapping[int, float]]]
    is_first_tree: bool
    splits: Splits
    candidates: Mapping[int, np.ndarray]
    zero_bins: np.ndarray
    weights: tuple[float, float]
    held_out_weights: tuple[float, float]
    min_users: int


class BestSplit(NamedTuple):
    """A node's best split, with statistics for the node and both children. `position` indexes its candidate features.

    The statistics are the user count, total weight, and weighted sums of the residuals and squared residuals.
    """

    gain: float
    position: int
    last_bin: int
    whole: np.ndarray
    left: np.ndarray
    right: np.ndarray


def iter_blocks(
    batches: Iterable[pa.RecordBatch], bin_edges: np.ndarray
) -> Iterator[Block]:
    """Yield blocks from a partition's `indices`, `values` and `roles`, given upper bin edges by fit and feature."""
    if batches := [batch for batch in batches if len(batch)]:
        table = pa.Table.from_batches(batches)
        for start in range(0, len(table), BLOCK_USERS):
            yield _build_block(
                table.slice(start, BLOCK_USERS).combine_chunks().to_batches()[0],
                bin_edges,
            )


def _build_block(batch: pa.RecordBatch, bin_edges: np.ndarray) -> Block:
    fit_count, feature_count, bin_count = bin_edges.shape
    values = batch["values"].flatten().to_numpy()
    lengths = pc.list_value_length(batch["values"]).to_numpy()
    user_indices = np.repeat(np.arange(len(batch), dtype=np.uint16), lengths)
    features = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    is_sparse = batch["indices"].is_valid().to_numpy(zero_copy_only=False)
    features[np.repeat(is_sparse, lengths)] = batch["indices"].flatten().to_numpy()

    order = np.argsort(
        features.astype(np.min_scalar_type(feature_count)), kind="stable"
    )
    starts = np.searchsorted(features[order], np.arange(feature_count + 1))
    bin_offsets = np.empty((fit_count, feature_count, bin_count + 1), np.int32)
    for feature in range(feature_count):
        feature_order = order[starts[feature] : starts[feature + 1]]
        feature_order[:] = feature_order[
            np.argsort(values[feature_order], kind="stable")
        ]
        bin_offsets[:, feature, 0] = starts[feature]
        bin_offsets[:, feature, 1:] = starts[feature] + np.searchsorted(
            values[feature_order], bin_edges[:, feature], side="right"
        )
    roles = batch["roles"].flatten().to_numpy().reshape(len(batch), fit_count)
    return user_indices[order], {
        fit: (bin_offsets[fit], roles[:, fit].copy(), 0.0) for fit in range(fit_count)
    }


def caught_up(block: Block, levels: Mapping[int, LevelRequest]) -> Block:
    """Return the block restricted to the fits in `levels`, with their new trees' predictions added to the margins."""
    sorted_users, fits = block[0], {}
    for fit, level in levels.items():
        bin_offsets, roles, margins = block[1][fit]
        for splits, leaves in level.new_trees:
            margins = margins + leaf_values(
                _compute_leaf_membership(
                    sorted_users, bin_offsets, np.ones(len(roles), bool), splits
                ),
                leaves,
            )
        fits[fit] = bin_offsets, roles, margins
    return sorted_users, fits


def leaf_values(
    leaf_masks: Mapping[int, np.ndarray], leaves: Mapping[int, float]
) -> np.ndarray:
    """Return the value of the leaf that each user falls into."""
    indices = np.arange(len(leaves), dtype=np.min_scalar_type(len(leaves)))
    return np.take(
        list(leaves.values()),
        sum(leaf_masks[leaf] * index for leaf, index in zip(leaves, indices)),
    )


def _compute_leaf_membership(
    sorted_users: np.ndarray,
    bin_offsets: np.ndarray,
    root_mask: np.ndarray,
    splits: Splits,
) -> dict[int, np.ndarray]:
    """Return a boolean mask of the users in each current leaf node."""
    leaf_masks = {ROOT: root_mask}
    for node, (feature, last_bin, edge) in splits.items():
        start, stop = (0, last_bin + 1) if edge < 0 else (last_bin + 1, -1)
        goes_right = np.full(len(root_mask), edge < 0)
        goes_right[
            sorted_users[
                bin_offsets[feature, start] : bin_offsets[feature, stop]
            ].astype(np.intp)
        ] = (edge >= 0)
        parent_mask = leaf_masks.pop(node)
        leaf_masks[2 * node], leaf_masks[2 * node + 1] = (
            parent_mask & ~goes_right,
            parent_mask & goes_right,
        )
    return leaf_masks


def block_sums(
    block: Block, levels: Mapping[int, LevelRequest]
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield open-node histograms keyed by `(fit, node)`, plus validation loss sums for fits starting another tree."""
    sorted_users, fits = caught_up(block, levels)
    for fit, (bin_offsets, roles, margins) in fits.items():
        level, labels = levels[fit], roles & POSITIVE
        signs = 2.0 * labels - 1
        log_odds = 2 * signs * margins
        if not level.splits and not level.is_first_tree:
            validation_users = np.flatnonzero(roles & HELD_OUT)
            weights = np.take(level.held_out_weights, labels[validation_users])
            yield (fit, HELD_OUT_NODE), np.array(
                [
                    (weights * np.logaddexp(0, -log_odds[validation_users])).sum(),
                    weights.sum(),
                ]
            )
        with np.errstate(over="ignore"):
            residuals = (
                signs if level.is_first_tree else 4 * signs / (1 + np.exp(log_odds))
            )
        weights = np.take(level.weights, labels)
        measures = (weights, weights * residuals, weights * residuals**2)
        leaf_masks = _compute_leaf_membership(
            sorted_users, bin_offsets, roles & LEARNING > 0, level.splits
        )
        for node, features in level.candidates.items():
            yield (fit, node), _build_histogram(
                sorted_users,
                bin_offsets[features],
                level.zero_bins[features],
                leaf_masks[node],
                measures,
            )


def _build_histogram(
    sorted_users: np.ndarray,
    bin_offsets: np.ndarray,
    zero_bins: np.ndarray,
    node_mask: np.ndarray,
    measures: Sequence[np.ndarray],
) -> np.ndarray:
    """Count the node's users and sum each measure by feature and bin. Implicit zeros are added to the zero bin."""
    users = np.concatenate(
        [sorted_users[start:stop] for start, stop in bin_offsets[:, [0, -1]].tolist()],
        dtype=np.intp,
    )
    node_positions = np.flatnonzero(node_mask.take(users, mode="clip"))
    ends = np.cumsum(bin_offsets[:, -1] - bin_offsets[:, 0])
    bounds = np.searchsorted(
        node_positions, bin_offsets + (ends - bin_offsets[:, -1])[:, None]
    )
    users = users.take(node_positions, mode="clip")

    sums = np.zeros((1 + len(measures), len(bin_offsets), bin_offsets.shape[1] - 1))
    sums[0] = np.diff(bounds)
    non_empty = sums[0] > 0
    node_users = np.flatnonzero(node_mask)
    for row, measure in zip(sums[1:], measures):
        row[non_empty] = np.add.reduceat(
            measure.take(users, mode="clip"), bounds[:, :-1][non_empty]
        )
    totals = np.array(
        [len(node_users), *(measure.take(node_users).sum() for measure in measures)]
    )
    implicit_zero_sums = totals[:, None] - sums.sum(axis=2)
    sums[:, np.arange(len(bin_offsets)), zero_bins] += implicit_zero_sums * (
        implicit_zero_sums[0] > 0
    )
    return sums


def added_up(
    sums: Iterable[tuple[tuple[int, int], np.ndarray]],
) -> Iterable[tuple[tuple[int, int], np.ndarray]]:
    """Merge partial sums by `(fit, node)` key."""
    totals = {}
    for key, partial_sum in sums:
        totals[key] = totals.get(key, 0) + partial_sum
    return totals.items()


def outcome(
    entry: tuple[tuple[int, int], np.ndarray], levels: Mapping[int, LevelRequest]
) -> tuple[tuple[int, int], BestSplit | float]:
    """Reduce global sums to the mean validation loss, or to the first split with the largest variance reduction."""
    (fit, node), sums = entry
    if node == HELD_OUT_NODE:
        return (fit, node), float(sums[0] / sums[1])
    left = sums.cumsum(axis=2)
    parent = left[:, 0, -1].copy()
    right = left[:, :, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            (left[2] / left[1] - right[2] / right[1]) ** 2
            * left[1]
            * right[1]
            / parent[1] ** 2
        )
    gains[np.minimum(left[0], right[0]) < levels[fit].min_users] = 0
    position, last_bin = np.argwhere(gains >= gains.max() * (1 - 1e-12))[0].tolist()
    child_stats = (side[:, position, last_bin].copy() for side in (left, right))
    return (fit, node), BestSplit(
        float(gains[position, last_bin]), position, last_bin, parent, *child_stats
    )
