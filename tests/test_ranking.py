"""Tests for the global ranking operators against brute-force reference implementations."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import format_string, lit, rand

from reachmill.operators import ranking
from reachmill.operators.ordered import assign_stratified_folds
from reachmill.operators.scaling import create_local_table
from reachmill.plans import labels as label_plans
from reachmill.plans.labels_sql import CAMPAIGN_LABELS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    auc,
    collect_sorted_rows,
)

SCHEMA = "campaign string, p double, label int"
SAMPLES = st.lists(
    st.tuples(st.sampled_from([0.0, 0.5, 1.0]) | st.floats(0, 1), st.integers(0, 1)),
    min_size=1,
)


def test_roc_auc_and_pr_curve_match_hand_computed_values(spark):
    scores = create_local_table(
        spark, [("c", 0.1, 0), ("c", 0.4, 0), ("c", 0.35, 1), ("c", 0.8, 1)], SCHEMA
    )
    assert_rows_equal(ranking.compute_roc_auc(scores, []), [(2, 2, 0.75)])
    points = [
        (0, None, 1.0, 0.0),
        (1, 0.8, 1.0, 0.5),
        (2, 0.4, 0.5, 0.5),
        (3, 0.35, 2 / 3, 1.0),
    ]
    assert_rows_equal(
        ranking.compute_pr_curve(scores, [], with_average=True),
        [(*point, 5 / 6) for point in points],
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(SAMPLES, min_size=15, max_size=25))
def test_auc_and_average_precision_match_brute_force(spark, samples):
    expected_auc, expected_precision = [], []
    for i, sample in enumerate(samples):
        positives, negatives = (
            [p for p, label in sample if label == target] for target in (1, 0)
        )
        pair_scores = [
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        ]
        precisions = [
            sum(q >= p for q in positives) / sum(q >= p for q, _ in sample)
            for p in positives
        ]
        expected_auc.append(
            (
                str(i),
                len(positives),
                len(negatives),
                sum(pair_scores) / len(pair_scores) if pair_scores else None,
            )
        )
        avg_precision = sum(precisions) / len(precisions) if precisions else None
        expected_precision.append((str(i), len(sample), len(positives), avg_precision))
    rows = [(str(i), *row) for i, sample in enumerate(samples) for row in sample]
    scores = create_local_table(spark, rows, SCHEMA)
    assert_rows_equal(ranking.compute_roc_auc(scores, ["campaign"]), expected_auc)
    assert_rows_equal(
        ranking.average_precision(scores, ["campaign"]), expected_precision
    )


def test_approx_auc_is_within_tolerance_when_all_scores_share_a_bin(spark):
    rng = random.Random(0)
    labels = [rng.randint(0, 1) for _ in range(2000)]
    spread_scores = [(rng.random() + label / 2) / 1.5 for label in labels]
    samples = {
        "spread": spread_scores,
        "clustered": [0.5 + p * 1e-9 for p in spread_scores],
    }
    rows = [
        (name, p, label)
        for name, sample in samples.items()
        for p, label in zip(sample, labels)
    ]
    estimates = dict(
        collect_sorted_rows(
            ranking.approx_roc_auc(
                create_local_table(spark, rows, SCHEMA), ["campaign"]
            ),
            "campaign",
            "auc",
        )
    )
    assert estimates == pytest.approx(
        dict.fromkeys(samples, auc(labels, spread_scores)), abs=0.005
    )


def test_stratified_folds_preserve_labels_and_are_balanced(spark, data_dir):
    folds = label_plans.stratified_folds(spark, data_dir)
    assert_matches_sql(folds.drop("fold"), CAMPAIGN_LABELS, data_dir)
    fold_sizes = Counter(collect_sorted_rows(folds, "campaign", "label", "fold"))
    assert {fold for _, _, fold in fold_sizes} == set(range(5))
    for campaign, label, _ in fold_sizes:
        stratum_fold_sizes = [fold_sizes[campaign, label, fold] for fold in range(5)]
        assert max(stratum_fold_sizes) - min(stratum_fold_sizes) <= 1


def test_fold_assignment_is_pseudorandom_and_depends_only_on_seed(spark):
    users = spark.range(1003).select(
        format_string("%04d", "id").alias("user_id"), lit(1).alias("label")
    )
    assignments = collect_sorted_rows(assign_stratified_folds(users, ["label"]))
    assert assignments == collect_sorted_rows(
        assign_stratified_folds(users.orderBy(rand(1)).repartition(3), ["label"])
    )
    assert assignments != collect_sorted_rows(
        assign_stratified_folds(users, ["label"], seed=7)
    )
    delta_counts = Counter(
        (curr[2] - prev[2]) % 5 for prev, curr in zip(assignments, assignments[1:])
    )
    assert max(delta_counts.values()) < 0.3 * len(assignments)
