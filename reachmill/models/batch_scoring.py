"""Vectorized scoring of user batches with tree ensembles, one feature column at a time.

This module is pickled by value, so its functions are shipped to the executors with each task.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from reachmill.models.histograms import ROOT, leaf_values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The feature and threshold of each split node (parents first), and each leaf's contribution to the margin.
Tree = tuple[Mapping[int, tuple[int, float]], Mapping[int, float]]
Model = Sequence[Tree]


def mean_probabilities(
    batches: Iterable[pa.RecordBatch], ensembles: Sequence[Sequence[Model]]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `user_id` and `scores`, the mean predicted probability of each ensemble.

    Input batches must have a `user_id` column and feature columns named by feature index.
    """
    for batch in batches:
        features = {
            int(name): batch[name].to_numpy()
            for name in batch.column_names
            if name != "user_id"
        }
        means = [
            sum(_predict_probability(model, features, len(batch)) for model in models)
            / len(models)
            for models in ensembles
        ]
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(means)
        scores = pa.ListArray.from_arrays(offsets, np.column_stack(means).ravel())
        yield pa.record_batch({"user_id": batch["user_id"], "scores": scores})


def _predict_probability(
    model: Model, features: Mapping[int, np.ndarray], user_count: int
) -> np.ndarray:
    margins = np.zeros(user_count)
    for splits, leaves in model:
        node_masks = {ROOT: np.ones(user_count, bool)}
        for node, (feature, threshold) in splits.items():
            in_node = node_masks.pop(node)
            goes_left = features[feature] <= threshold
            node_masks[2 * node], node_masks[2 * node + 1] = (
                in_node & goes_left,
                in_node & ~goes_left,
            )
        margins += leaf_values(node_masks, leaves)
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-2 * margins))
