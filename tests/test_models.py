"""Tests for model training, persistence and scoring on a small synthetic snapshot with a known signal."""

import random
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from reachmill.errors import (
    ModelNotFoundError,
    InsufficientTrainingDataError,
    SchemaMismatchError,
)
from reachmill.jobs.evaluation import score_holdout
from reachmill.jobs.prediction import predict_audiences, predict_class_audience
from reachmill.jobs.training import train_on_labels
from reachmill.models.boosting import TreeSettings
from reachmill.models.ensemble import (
    FeatureSpec,
    classify,
    score_binary,
    score_campaigns,
    score_snapshot,
)
from reachmill.models.training import (
    TOO_FEW_USERS_MESSAGE,
    TrainingConfig,
    TrainingSet,
    train_binary,
)
from reachmill.models.tuning import SearchSpace, get_tuned_settings
from reachmill.operators.campaigns import get_best_trials
from reachmill.operators.scaling import create_local_table
from reachmill.streaming.audiences import PopulationScoresJob
from reachmill.streaming.feeds import replay_as_stream
from tests.support import (
    NAN,
    assert_rows_equal,
    auc,
    get_final_plan,
    collect_sorted_rows,
    table,
    read_gzip_lines,
)

DAY = date(2019, 4, 15)
SCHEMA = "user_id string, age_group int, signal double, noise double"
STUMP_SETTINGS = TreeSettings(
    learning_rate=0.5,
    num_leaves=2,
    min_data_in_leaf=1,
    max_trees=3,
    feature_fraction=1.0,
)
OVERFIT_SETTINGS = replace(
    STUMP_SETTINGS, learning_rate=1.0, num_leaves=256, max_trees=20
)


@pytest.fixture(scope="module")
def snapshot(spark):
    rng = random.Random(0)
    users = [
        (str(i), i % 2, i % 2 + rng.gauss(0, 0.3), rng.random()) for i in range(300)
    ]
    return create_local_table(
        spark,
        [*users, *[users[0]] * 150, ("null", 1, None, 0.5), ("nan", 1, NAN, 0.5)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def trained(snapshot):
    label_exprs = {
        "signal": "age_group",
        "random": "int(hash(user_id) > 0)",
        "rare": "int(user_id = '1')",
        "broken": "age_group",
    }
    stack_args = ", ".join(
        f"'{campaign}', {expr}" for campaign, expr in label_exprs.items()
    )
    labels = snapshot.selectExpr(
        "user_id", f"stack({len(label_exprs)}, {stack_args}) as (campaign, label)"
    ).distinct()
    tree_settings = {
        "signal": STUMP_SETTINGS,
        "random": OVERFIT_SETTINGS,
        "rare": STUMP_SETTINGS,
        "broken": replace(STUMP_SETTINGS, learning_rate=-1.0),
    }
    training_set = TrainingSet.build(
        snapshot,
        labels.where("campaign != 'random' or user_id != '7'"),
        list(label_exprs),
    )
    return train_binary(
        training_set,
        {
            campaign: TrainingConfig(trees=settings)
            for campaign, settings in tree_settings.items()
        },
    )


def test_training_failures_are_isolated_per_campaign(trained):
    assert set(trained.ensembles) == {"signal", "random"}
    assert (
        trained.errors["rare"] == TOO_FEW_USERS_MESSAGE
        and "stepSize" in trained.errors["broken"]
    )


def test_out_of_fold_scores_have_no_leakage(trained):
    scores = dict(list(trained.out_of_fold.toPandas().groupby("campaign")))
    assert sorted(scores["signal"].user_id, key=int) == [str(i) for i in range(300)]
    assert set(scores["signal"].user_id) - set(scores["random"].user_id) == {"7"}
    assert auc(scores["signal"].label, scores["signal"].p) > 0.9
    assert auc(scores["random"].label, scores["random"].p) == pytest.approx(
        0.5, abs=0.1
    )


def test_boosting_stops_early_when_validation_loss_increases(trained):
    assert all(
        model.getNumTrees < 5 for model in trained.ensembles["random"].members[1]
    )


def test_early_stopping_keeps_model_from_best_round(trained):
    for fold in range(5):
        fit = trained.fits["random", fold]
        assert fit.best_round < len(fit.losses) < OVERFIT_SETTINGS.max_trees
        assert fit.model.getNumTrees == fit.best_round == np.argmin(fit.losses) + 1


@pytest.mark.parametrize(
    ("losses", "min_gain", "end"),
    [
        ([5, 6, 4, 6, 3, 6], 0, None),
        ([5, 6, 4, 4, 4, 1], 0, 5),
        ([5, 4.9, 4.8, 1], 0.5, 3),
        ([9, 8, 7, 6, 5, 4, 3], 0, 7),
    ],
)
def test_last_round_respects_patience_min_gain_and_max_trees(losses, min_gain, end):
    assert (
        TreeSettings(patience=2, min_gain=min_gain, max_trees=7).last_round(losses)
        == end
    )


def test_slow_fit_exceeds_initial_tree_limit_and_learns_from_single_positive(
    snapshot, monkeypatch
):
    monkeypatch.setattr("reachmill.models.boosting.FIRST_ATTEMPT_TREES", 2)
    labels = snapshot.selectExpr(
        "user_id", "if(user_id = '1', 2, age_group) as label"
    ).distinct()
    training_set = TrainingSet.for_campaign(
        snapshot.withColumn("noise", F.expr("double(user_id = '1')")), labels, "c"
    )
    fit = training_set.fit(
        "c", 0, replace(STUMP_SETTINGS, patience=2, max_trees=100), target=2
    )
    assert (
        2 < fit.best_round < 100
        and fit.model.predictProbability(Vectors.dense(1, 1))[1] > 0.9
    )


def test_insufficient_data_and_fit_failure_raise_different_errors(snapshot):
    with pytest.raises(InsufficientTrainingDataError):
        train_on_labels(
            snapshot,
            snapshot.selectExpr("user_id", "int(user_id = '1') as label").distinct(),
        )
    with pytest.raises(Exception, match="stepSize") as exc_info:
        labels = snapshot.selectExpr("user_id", "age_group as label").distinct()
        train_on_labels(
            snapshot,
            labels,
            TrainingConfig(trees=replace(STUMP_SETTINGS, learning_rate=-1.0)),
        )
    assert not isinstance(exc_info.value, ModelNotFoundError)


def test_label_columns_are_excluded_from_features(trained):
    assert trained.ensembles["signal"].features.names == ("signal", "noise")


def test_scoring_averages_fold_models_and_matches_features_by_name(spark, trained):
    ensemble = trained.ensembles["signal"]

    def mean_probability(*values):
        return float(
            np.mean(
                [
                    model.predictProbability(Vectors.dense(values))[1]
                    for model in ensemble.members[1]
                ]
            )
        )

    rows = [("a", 0.3, 9.0, 1.0), ("null", 0.3, 9.0, None), ("nan", 0.3, 9.0, NAN)]
    population = create_local_table(
        spark, rows, "user_id string, noise double, added double, signal double"
    )
    expected = [
        ("a", mean_probability(1.0, 0.3)),
        ("null", mean_probability(0.0, 0.3)),
        ("nan", mean_probability(0.0, 0.3)),
    ]
    assert_rows_equal(
        score_binary(ensemble.features.vectors(population), {"p": ensemble}), expected
    )
    with pytest.raises(SchemaMismatchError, match="signal"):
        ensemble.features.vectors(population.drop("signal"))


def test_registry_lists_only_committed_versions(trained, workspace, monkeypatch):
    registry, ensemble, name = (
        workspace.models,
        trained.ensembles["signal"],
        "../50% #é",
    )
    registry.save(name, DAY, replace(ensemble, threshold=0.3))
    registry.save(name, DAY, replace(ensemble, threshold=1 / 3))

    def failing_save(model, path):
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(GBTClassificationModel, "save", failing_save)
        registry.save(name, date(2019, 4, 22), ensemble)
    assert_rows_equal(registry.versions(), [(name, DAY, 5, 1 / 3)])
    assert registry.load(name).threshold == 1 / 3
    with pytest.raises(ModelNotFoundError):
        registry.load(name, date(2019, 4, 14))


def test_multiclass_training_with_missing_class(spark, snapshot, workspace):
    labels = snapshot.select(
        "user_id", (col("age_group") * 2).alias("label")
    ).distinct()
    result = train_on_labels(snapshot, labels, TrainingConfig(trees=STUMP_SETTINGS))
    ensemble = result.ensemble
    micro_avg = result.out_of_fold_report().where("row_name = 'micro'").first()
    assert micro_avg.support == 300 and micro_avg.f1 > 0.85
    predictions = classify(
        ensemble.features.vectors(snapshot, ["age_group"]), ensemble
    ).toPandas()
    probs = np.stack(predictions.probs)
    assert (probs[:, 1] == 0).all() and np.allclose(probs.sum(axis=1), 1)
    assert (predictions.predicted == predictions.age_group * 2).mean() > 0.9

    population = create_local_table(
        spark, [("low", 0, 0.0, 0.5), ("high", 0, 1.0, 0.5)], SCHEMA
    )
    identity_map = table(spark, "identity_map", [("low", "L"), ("high", "H")])
    output = workspace.output("classes")
    predict_class_audience(
        population, ensemble, identity_map, output, category_id=8, target_class=2
    )
    assert read_gzip_lines(output.path("8")) == ["H 8"]


def test_training_rejects_invalid_class_label(snapshot):
    with pytest.raises(SchemaMismatchError, match="-1"):
        train_on_labels(
            snapshot,
            snapshot.selectExpr("user_id", "2 * age_group - 1 as label").distinct(),
        )


def test_predict_audiences_supports_ensembles_with_different_feature_specs(
    spark, trained
):
    ensemble = trained.ensembles["signal"]
    ensembles = {
        "by signal": ensemble,
        "by noise": replace(ensemble, features=FeatureSpec(("noise", "signal"))),
    }
    categories = [("by signal", 1, None), ("by noise", 2, 3)]
    audiences = predict_audiences(
        create_local_table(spark, [("a", 0, 1.0, 0.0), ("b", 0, 0.0, 1.0)], SCHEMA),
        ensembles,
        create_local_table(
            spark, categories, "campaign string, category_id int, wider_category_id int"
        ),
        table(spark, "identity_map", [("a", "A"), ("b", "B")]),
    )
    assert_rows_equal(
        audiences, [("by signal", "A", 1), ("by noise", "B", 2), ("by noise", "B", 3)]
    )


def test_multi_scan_scores_match_single_scan_scores(snapshot, trained, monkeypatch):
    labels = trained.out_of_fold.select("campaign", "user_id", "label")
    single_scan_rows = collect_sorted_rows(
        score_holdout(snapshot, labels, trained.ensembles)
    )
    monkeypatch.setattr("reachmill.models.ensemble.MAX_CAMPAIGNS_PER_SCAN", 1)
    assert (
        collect_sorted_rows(score_holdout(snapshot, labels, trained.ensembles))
        == single_scan_rows
        and len(single_scan_rows) == 599
    )


def test_score_snapshot_matches_vector_scoring_without_udfs(snapshot, trained):
    vectors = trained.ensembles["signal"].features.vectors(snapshot)
    expected = score_campaigns(vectors, trained.ensembles).select(
        "user_id", posexplode("scores")
    )
    scores = score_snapshot(snapshot, trained.ensembles).select(
        "user_id", posexplode("scores")
    )
    assert_rows_equal(scores, collect_sorted_rows(expected))
    assert "UDF" not in get_final_plan(scores)


def test_streaming_scores_match_batch_scores(spark, snapshot, trained, tmp_path):
    ensemble = trained.ensembles["signal"]
    shards = snapshot.withColumns(
        {"snapshot_date": lit(DAY), "snapshot_role": lit("demographic")}
    )
    job = PopulationScoresJob(spark, f"{tmp_path}/job", ensemble)
    job.catch_up(replay_as_stream(shards, f"{tmp_path}/landing"))
    job.apply(job.prepare(shards), batch_id=0)
    batch_scores = score_binary(
        ensemble.features.vectors(snapshot), {"p": ensemble}
    ).distinct()
    assert_rows_equal(
        job.result().select("user_id", "p"), collect_sorted_rows(batch_scores)
    )


def test_tuned_settings_come_from_best_trial(workspace):
    best_settings = replace(
        STUMP_SETTINGS,
        learning_rate=0.007,
        num_leaves=20,
        min_data_in_leaf=62,
        patience=SearchSpace.patience,
    )
    workspace.leaderboard.add("1", "c#1", STUMP_SETTINGS, 0.7)
    workspace.leaderboard.add("2", "c#1", best_settings, 0.8)
    assert get_tuned_settings(workspace.leaderboard.read(), STUMP_SETTINGS) == {
        "c#1": best_settings
    }
    assert best_settings.max_depth == 4


def test_proposed_trials_have_distinct_effective_hyperparameters():
    trials = SearchSpace().propose(TreeSettings(), 10)
    assert len({(trial.max_depth, trial.min_data_in_leaf) for trial in trials}) == 10
    assert SearchSpace().propose(TreeSettings(), 4) == trials[:4]


def test_best_trials_ignore_malformed_json_descriptions(spark):
    parameters = '{"learning_rate": 0.01, "num_leaves": 9, "min_data_in_leaf": 52}'
    body = f'"hyperparameters": {{"model_init_params": {parameters}}}'
    valid = [f"{{{body}}}", f' {{"note": 1, "note": 2, "seal": [], {body}}}\n']
    malformed = [
        f"{{{body}}}{suffix}" for suffix in (",1", ",true", ",true]", "]", " x")
    ]
    malformed += [
        f"[{{{body}}}]",
        f"{{'note': 1, {body}}}",
        f'{{"note": NaN, {body}}}',
        f"{{{body}",
    ]
    trials = [(text, text, 0.5, text) for text in (*valid, *malformed)]
    best_trials = get_best_trials(table(spark, "tuning_trials", trials)).drop(
        "experiment_id"
    )
    assert_rows_equal(best_trials, [(text, 0.01, 9, 52) for text in valid])
