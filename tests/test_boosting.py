"""Tests that batched boosting matches MLlib's models while sharing one Spark job per tree level across fits."""

import random
from dataclasses import replace

import numpy as np
import pytest

from reachmill.models import boosting
from reachmill.models.boosting import TreeSettings, fit_trees
from reachmill.models.training import (
    TrainingConfig,
    TrainingSet,
    train_binary,
    train_multiclass,
)
from reachmill.models.tuning import cross_validate
from reachmill.operators.scaling import create_local_table
from reachmill.scratch import checkpoint

THREE_STUMPS = TreeSettings(num_leaves=2, max_trees=3, feature_fraction=1.0)


@pytest.fixture(scope="module")
def examples(spark):
    """Build a training set with negative and positive features, and enough zeros to mix sparse and dense vectors."""
    rng, rows = random.Random(0), []
    for user_id in range(1_500):
        features = [rng.gauss(0.3, 1) * (rng.random() < 0.5) for _ in range(8)]
        rows.append(
            (
                str(user_id),
                int(features[0] - features[1] + rng.gauss(0, 2.5) > 0.5),
                *features,
            )
        )
    snapshot_df = create_local_table(
        spark,
        rows,
        "user_id string, age_group int" + "".join(f", x{n} double" for n in range(8)),
    )
    stack_args = "'one', age_group, 'other', 1 - age_group, 'classes', int(user_id) % 3"
    labels_df = snapshot_df.selectExpr(
        "user_id", f"stack(3, {stack_args}) as (campaign, label)"
    )
    return TrainingSet.build(snapshot_df, labels_df, ["one", "other", "classes"])


@pytest.fixture
def passes(monkeypatch):
    """Record the number of fits batched into each pass over the data."""
    fits_per_pass = []
    original_run_pass = boosting._run_pass

    def run_pass_spy(blocks, levels, bin_count):
        fits_per_pass.append(len(levels))
        return original_run_pass(blocks, levels, bin_count)

    monkeypatch.setattr(boosting, "_run_pass", run_pass_spy)
    return fits_per_pass


@pytest.mark.parametrize("collected_bytes", [0, boosting.MAX_COLLECTED_BYTES])
def test_models_and_losses_match_mllib(examples, monkeypatch, collected_bytes):
    monkeypatch.setattr(boosting, "MAX_COLLECTED_BYTES", collected_bytes)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 5)
    monkeypatch.setattr("reachmill.models.histograms.BLOCK_USERS", 300)
    users_df = checkpoint(examples.users.repartition(3))
    problems = {
        fold: examples.problem("one", fold, TreeSettings(max_trees=5))
        for fold in (0, 1)
    }
    for fold, fit in fit_trees(users_df, problems).items():
        problem = problems[fold]
        classifier = problem.classifier()
        train_df = problem.learning(users_df)
        deviances = classifier.fit(train_df).evaluateEachIteration(
            problem.held_out(users_df)
        )
        assert fit.losses == pytest.approx(
            [deviance / 2 for deviance in deviances], abs=1e-12
        )
        mllib_model = classifier.setMaxIter(fit.best_round).fit(train_df)
        assert np.allclose(
            fit.model.featureImportances.toArray(),
            mllib_model.featureImportances.toArray(),
        )
        actual, expected = (
            [row.probability[1] for row in model.transform(users_df).collect()]
            for model in (fit.model, mllib_model)
        )
        assert actual == pytest.approx(expected, abs=1e-12)


def test_long_fit_trains_each_tree_once(examples, passes):
    fit = examples.fit(
        "one",
        0,
        replace(
            THREE_STUMPS, learning_rate=0.05, patience=5, min_gain=0.0, max_trees=60
        ),
    )
    assert (
        len(fit.losses) > boosting.FIRST_ATTEMPT_TREES
        and len(passes) == len(fit.losses) + 1
    )


def test_early_stopping_with_row_subsampling_keeps_best_round(examples, monkeypatch):
    monkeypatch.setattr(boosting, "FIRST_ATTEMPT_TREES", 1)
    fit = examples.fit(
        "one",
        0,
        replace(
            THREE_STUMPS, row_fraction=0.5, patience=2, min_gain=0.0, max_trees=100
        ),
    )
    assert (
        fit.model.getNumTrees
        == fit.best_round
        == np.argmin(fit.losses) + 1
        == len(fit.losses) - 2
    )


def test_cross_validation_batches_trials_and_folds(examples, passes):
    scores = cross_validate(
        examples,
        "one",
        {"fast": THREE_STUMPS, "slow": replace(THREE_STUMPS, learning_rate=0.01)},
    )
    assert min(scores.values()) > 0.5 and passes == [10] * 4


def test_multiclass_training_batches_all_classes(examples, passes):
    assert sorted(train_multiclass(examples, "classes", 3, THREE_STUMPS).members) == [
        0,
        1,
        2,
    ]
    assert passes == [15] * 4


def test_binary_training_batches_all_campaigns(examples, passes):
    result = train_binary(
        examples, dict.fromkeys(("one", "other"), TrainingConfig(trees=THREE_STUMPS))
    )
    assert set(result.ensembles) == {"one", "other"} and passes == [10] * 4
