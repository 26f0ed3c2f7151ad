"""Test threshold selection against hand-computed results and competing thresholds against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reachmill.defaults import POPULATION_SHARES
from reachmill.operators.competition import compute_competing_thresholds
from reachmill.operators.labels import compute_class_weights
from reachmill.operators.scaling import create_local_table
from reachmill.operators.scores import filter_labelled_predictions
from reachmill.operators.thresholds import find_best_binary_thresholds
from reachmill.plans import class_quality
from reachmill.plans.class_quality_sql import LABELLED_PREDICTIONS
from reachmill.plans.decisions_sql import VALID_PREDICTIONS
from reachmill.sources.tables import TableCatalog
from tests.awkward_tables import write_awkward_tables
from tests.support import assert_rows_equal, database, write_tables

THRESHOLD_GRID = np.arange(0, 101, 2) / 100


def test_metric_ties_resolve_to_lowest_threshold(spark):
    scores = create_local_table(
        spark, [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "p double, label int"
    )
    expected = [
        ("f1_score", 0.2, 0.8),
        ("precision", 0.4, 1.0),
        ("recall", 0.2, 1.0),
        ("accuracy", 0.2, 0.75),
    ]
    assert_rows_equal(find_best_binary_thresholds(scores, []), expected)


def test_threshold_is_zero_when_none_selects_a_positive(spark):
    scores = create_local_table(spark, [(0.2, 1), (0.1, 0)], "p double, label int")
    assert_rows_equal(
        find_best_binary_thresholds(scores, []).filter("metric = 'f1_score'"),
        [("f1_score", 0.0, 0.0)],
    )


def test_supports_custom_metrics(spark):
    scores = create_local_table(
        spark, [(0.3, 0), (0.6, 0), (0.5, 1), (0.8, 1)], "p double, label int"
    )
    custom_metrics = {"profit": lambda tp, fp, fn, tn: tp - 2.0 * fp}
    assert_rows_equal(
        find_best_binary_thresholds(scores, [], custom_metrics), [("profit", 0.6, 1.0)]
    )


def test_class_weights_correct_class_imbalance(spark):
    sample = create_local_table(spark, [(0,), (0,), (0,), (1,)], "label int")
    assert_rows_equal(
        compute_class_weights(sample, [], "label", lit([0.5, 0.5])),
        [(0, 0.25), (1, 0.75)],
    )


def optimize_thresholds_in_memory(task, rows, limit):
    """Compute reference competing thresholds on dense (grid point, user, class) arrays, without pre-aggregation."""
    probs, labels, weights = (np.array(column) for column in zip(*rows))
    shares = np.array(POPULATION_SHARES[task])
    classes = np.arange(len(shares))
    passes = probs >= THRESHOLD_GRID[:, None, None]

    def weighted_sum(mask):
        return (mask * weights[:, None]).sum(axis=1)

    selected = weighted_sum(passes)
    true_positives = weighted_sum(passes & (labels[:, None] == classes))
    precision = np.divide(
        true_positives, selected, out=np.zeros_like(true_positives), where=selected > 0
    )
    value = selected / weights.sum() * (precision - shares) / shares
    history = []
    while True:
        cutoffs = np.maximum(THRESHOLD_GRID[value.argmax(axis=0)], 1 / len(classes))
        history.append(
            (float(THRESHOLD_GRID[value.sum(axis=1).argmax()]), cutoffs.tolist())
        )
        if len(history) == limit or history[-2:-1] == history[-1:]:
            overall, total = history[-1][0], float(value.sum(axis=1).max())
            return [
                (task, cls, cutoff, overall, total, len(history))
                for cls, cutoff in enumerate(cutoffs.tolist())
            ]
        active = probs >= cutoffs
        user_value = value[
            np.minimum(passes.sum(axis=0), len(THRESHOLD_GRID) - 1), classes
        ]
        higher = user_value[:, None, :] > user_value[:, :, None]
        tied = user_value[:, None, :] == user_value[:, :, None]
        outranked = active[:, None, :] & (
            higher | (tied & (probs[:, None, :] > probs[:, :, None]))
        )
        value = value * (
            1
            - weighted_sum(passes & active & outranked.any(axis=2))
            / (1e-6 + weighted_sum(passes | ~active))
        )


def compute_expected_thresholds(data_dir, limit=101):
    labelled = (
        database(data_dir)
        .sql(f"SELECT task, probs, true_class, w FROM ({LABELLED_PREDICTIONS})")
        .fetchall()
    )
    by_task = {
        task: [row[1:] for row in labelled if row[0] == task]
        for task in POPULATION_SHARES
    }
    return [
        row
        for task, rows in by_task.items()
        if rows
        for row in optimize_thresholds_in_memory(task, rows, limit)
    ]


def test_competing_thresholds_on_sample_data(spark, data_dir):
    assert_rows_equal(
        class_quality.competing_thresholds(spark, data_dir),
        compute_expected_thresholds(data_dir),
    )


@pytest.mark.parametrize("write", [write_awkward_tables, write_tables])
def test_competing_thresholds_on_edge_case_and_empty_data(spark, tmp_path, write):
    input_dir = write(tmp_path)
    assert_rows_equal(
        class_quality.competing_thresholds(spark, input_dir),
        compute_expected_thresholds(input_dir),
    )


def test_competing_thresholds_stop_at_max_iterations(spark, data_dir):
    labelled_df = filter_labelled_predictions(
        TableCatalog(spark, data_dir)["class_scores"]
    )
    thresholds_df = compute_competing_thresholds(labelled_df, max_iterations=2)
    assert_rows_equal(
        thresholds_df.drop("value_curve"),
        compute_expected_thresholds(data_dir, limit=2),
    )


def test_release_assigns_each_user_the_highest_value_eligible_class(
    spark, data_dir, workspace
):
    released_df = class_quality.release_demographic_segments(
        spark, data_dir, output_dir=workspace.root
    )
    thresholds_df = spark.read.parquet(workspace.output("segment_thresholds").path())
    assert_rows_equal(
        thresholds_df.drop("value_curve"), compute_expected_thresholds(data_dir)
    )
    by_class = {(row.task, row.cls): row for row in thresholds_df.collect()}

    def assign(task, probs):
        def rank_key(cls):
            grid_index = next((i for i in range(51) if 2 * i / 100 > probs[cls]), 50)
            return by_class[task, cls].value_curve[grid_index], probs[cls]

        return max(
            (cls for cls, p in enumerate(probs) if p > by_class[task, cls].threshold),
            key=rank_key,
            default=None,
        )

    scored = (
        database(data_dir)
        .sql(f"SELECT user_id, task, probs FROM ({VALID_PREDICTIONS})")
        .fetchall()
    )
    assert_rows_equal(
        released_df.drop("browser_id"),
        [(user, task, assign(task, probs)) for user, task, probs in scored],
    )
