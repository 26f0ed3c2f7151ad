"""Optimize per-class thresholds when each user can be sold under only one class.

A user who passes several thresholds is assigned to the class with the highest value at the user's probability.
Each class's value curve is discounted by the weight it loses to other classes, and the thresholds are
recomputed until they converge. The value curves, one grid per class, are the only state between iterations;
each iteration runs a single Spark aggregation across all tasks.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    col,
    collect_list,
    from_json,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from reachmill.defaults import POPULATION_SHARES
from reachmill.operators.grids import CLASS_GRID
from reachmill.operators.scaling import (
    collect_bounded,
    broadcast_if_small,
    create_local_table,
)
from reachmill.operators.thresholds import compute_class_curves
from reachmill.scratch import checkpoint

# The iteration limit, and the smoothing term added to each denominator to avoid division by zero.
MAX_ITERATIONS = 101
SMOOTHING = 1e-6

_THRESHOLDS = [pct / 100 for pct in CLASS_GRID.points]
_RESULT_SCHEMA = (
    "task string, cls int, threshold double, global_threshold double, total_value double, rounds int, "
    "value_curve array<double>"
)


@dataclass
class _TaskValues:
    """A task's business values by class and grid point, and its total user weight."""

    values: np.ndarray
    weight: float

    def class_points(self) -> list[int]:
        return self.values.argmax(axis=1).tolist()

    def global_point(self) -> int:
        return int(self.values.sum(axis=0).argmax())

    def discount(self, eligible_weights: np.ndarray, lost_weights: np.ndarray) -> None:
        """Discount the values using histograms of the weight passing each class's threshold and the part lost to others."""
        lost_at_or_above = np.flip(np.flip(lost_weights, axis=1).cumsum(axis=1), axis=1)
        eligible_below = eligible_weights.cumsum(axis=1) - eligible_weights
        self.values = self.values * (
            1
            - lost_at_or_above
            / (SMOOTHING + np.maximum(self.weight - eligible_below, 0))
        )

    def result(self, task: str, iterations: int) -> list[tuple]:
        min_threshold = 1 / len(self.values)
        global_idx = self.global_point()
        total_value = float(self.values.sum(axis=0)[global_idx])
        return [
            (
                task,
                cls,
                max(min_threshold, _THRESHOLDS[idx]),
                _THRESHOLDS[global_idx],
                total_value,
                iterations,
                self.values[cls].tolist(),
            )
            for cls, idx in enumerate(self.class_points())
        ]


def _init_task_values(curves: DataFrame) -> dict[str, _TaskValues]:
    task_states: dict[str, _TaskValues] = {}
    for row in collect_bounded(curves):
        if row.task not in task_states:
            task_states[row.task] = _TaskValues(
                np.zeros((row.class_count, len(_THRESHOLDS))), row.total_weight
            )
        task_states[row.task].values[
            row.cls, row.threshold_pct // CLASS_GRID.step
        ] = row.business_value
    return task_states


def _aggregate_user_profiles(labeled_predictions: DataFrame) -> DataFrame:
    """Group users who are treated identically in every iteration into profiles, and sum their weights.

    No threshold is lower than 1/K, so a profile only needs the grid point and rank of each class with a
    probability of at least 1/K. The number of profiles therefore levels off as the population grows.
    """
    probs = col("probs")

    def build_candidate(p: Column, cls: Column) -> Column:
        point = (CLASS_GRID.highest_passed(p) / CLASS_GRID.step).cast("int")
        negated_rank = -size(F.filter(probs, lambda other: other > p))
        return when(
            p >= 1 / size(probs),
            struct(cls.alias("cls"), point.alias("point"), negated_rank.alias("lead")),
        )

    candidates = array_compact(transform(probs, build_candidate)).alias("contenders")
    return labeled_predictions.groupBy("task", candidates).agg(
        F.sum("weight").alias("weight")
    )


def _compute_competition_weights(
    profiles: DataFrame, task_states: Mapping[str, _TaskValues]
) -> DataFrame:
    """Sum the eligible (`bidding`) and lost (`losing`) weight by task, class and grid point for the current values."""

    def lookup_by_task(mapping: Mapping[str, list], data_type: str) -> Column:
        return from_json(lit(json.dumps(mapping)), f"map<string, {data_type}>")[
            col("task")
        ]

    values = lookup_by_task(
        {task: state.values.tolist() for task, state in task_states.items()},
        "array<array<double>>",
    )
    threshold_points = lookup_by_task(
        {task: state.class_points() for task, state in task_states.items()},
        "array<int>",
    )

    def add_sort_key(candidate: Column) -> Column:
        value = values[candidate.cls][
            least(candidate.point + 1, lit(len(_THRESHOLDS) - 1))
        ]
        return candidate.withField(
            "offer", struct(value.alias("worth"), candidate.lead.alias("lead"))
        )

    eligible_candidates = transform(
        F.filter("contenders", lambda x: x.point >= threshold_points[x.cls]),
        add_sort_key,
    )
    lost_weight = when(col("offer") < col("best_offer"), col("weight")).otherwise(0.0)
    return (
        profiles.filter(col("task").isin(*task_states))
        .withColumn("bids", eligible_candidates)
        .withColumn("best_offer", array_max("bids.offer"))
        .select("task", "weight", "best_offer", inline("bids"))
        .groupBy("task", "cls", "point")
        .agg(F.sum("weight").alias("bidding"), F.sum(lost_weight).alias("losing"))
    )


def compute_competing_thresholds(
    labeled_predictions: DataFrame,
    shares: Mapping[str, Sequence[float]] = POPULATION_SHARES,
    max_iterations: int = MAX_ITERATIONS,
    conversion: float = 1.0,
) -> DataFrame:
    """Compute each class's final threshold, with its task's global threshold, total value and iteration count.

    `value_curve` holds the discounted values the threshold was chosen from. `conversion` scales precision in them.
    """
    task_states = _init_task_values(
        compute_class_curves(labeled_predictions, shares, conversion)
    )
    profiles = checkpoint(_aggregate_user_profiles(labeled_predictions))
    previous_thresholds: dict[str, tuple] = {}
    results: list[tuple] = []
    for iteration in range(1, max_iterations + 1):
        for task, state in list(task_states.items()):
            min_threshold = 1 / len(state.values)
            thresholds = (
                state.global_point(),
                [max(min_threshold, _THRESHOLDS[idx]) for idx in state.class_points()],
            )
            if (
                thresholds == previous_thresholds.get(task)
                or iteration == max_iterations
            ):
                results += task_states.pop(task).result(task, iteration)
            previous_thresholds[task] = thresholds
        if not task_states:
            break
        histograms = {
            task: np.zeros((2, *state.values.shape))
            for task, state in task_states.items()
        }
        for row in collect_bounded(_compute_competition_weights(profiles, task_states)):
            histograms[row.task][:, row.cls, row.point] = row.bidding, row.losing
        for task, state in task_states.items():
            state.discount(*histograms[task])
    return create_local_table(labeled_predictions.sparkSession, results, _RESULT_SCHEMA)


def assign_segments(predictions: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `segment` to each row whose task is in `thresholds`, the output of `compute_competing_thresholds`.

    Among the classes strictly above their threshold, pick the one with the highest value at its probability.
    Ties are broken by higher probability, then by lower class index. `segment` is null if no class qualifies.
    """
    class_thresholds = sort_array(
        collect_list(struct("cls", "threshold", "value_curve"))
    ).alias("classes")

    def build_sort_key(p: Column, class_info: Column) -> Column:
        point = least(
            (CLASS_GRID.highest_passed(p) / CLASS_GRID.step).cast("int") + 1,
            lit(len(_THRESHOLDS) - 1),
        )
        sort_key = struct(
            class_info["value_curve"][point].alias("worth"),
            p.alias("p"),
            (-class_info["cls"]).alias("lead"),
        )
        return when(p > class_info["threshold"], sort_key)

    joined_df = predictions.join(
        broadcast_if_small(thresholds.groupBy("task").agg(class_thresholds)), "task"
    )
    return joined_df.withColumn(
        "segment", -array_max(zip_with("probs", "classes", build_sort_key))["lead"]
    ).drop("classes")
