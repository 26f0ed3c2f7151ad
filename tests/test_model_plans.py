"""Tests for the modelling plans on sample data: scored population, row-level invariants and holdout quality."""

from datetime import date

import numpy as np
import pytest
from reachmill.models.boosting import TreeSettings
from reachmill.models.ensemble import score_binary
from reachmill.plans import audiences
from reachmill.plans.audiences_sql import USER_BROWSERS, URGENT_REPUBLISH
from reachmill.plans.features_sql import MATCH_LABELS, FEATURE_ARRAYS
from reachmill.plans.labels_sql import CAMPAIGN_LABELS, USER_AGES
from reachmill.sources.tables import TableCatalog
from tests.support import assert_matches_sql, auc, database, read_gzip_lines

DAY = date(2019, 4, 15)

# For tests that cover persistence and resuming, where model quality does not matter.
FEW_TREES = TreeSettings(max_trees=8)


def snapshot_users_sql(role, day=DAY, condition="is_complete"):
    return f"""
    SELECT DISTINCT user_id, age_group, cells FROM ({FEATURE_ARRAYS})
    WHERE snapshot_date = DATE '{day}' AND snapshot_role = '{role}' AND {condition}
    """


TARGET_LABELS_SQL = f"SELECT user_id, CAST(age BETWEEN 30 AND 44 AS INTEGER) AS label FROM ({USER_AGES})"
HOLDOUT_SQL = f"SELECT user_id, label FROM ({snapshot_users_sql('testing')}) JOIN ({TARGET_LABELS_SQL}) USING (user_id)"
UNSEEN_USERS_SQL = f"FROM ({TARGET_LABELS_SQL}) ANTI JOIN ({snapshot_users_sql('training', date(2019, 4, 8))}) USING (user_id)"


def compute_unseen_user_auc(scores, data_dir):
    unseen_scores = scores.merge(
        database(data_dir).sql(UNSEEN_USERS_SQL).df(), on="user_id"
    )
    return auc(unseen_scores.label, unseen_scores.p)


def find_best_threshold(scores, metric):
    def compute_metric(threshold):
        predicted = scores.p > threshold
        actual = scores.label == 1
        true_positives = (predicted & actual).sum()
        return {
            "f1_score": 2 * true_positives / (predicted.sum() + actual.sum()),
            "precision": true_positives / max(predicted.sum(), 1),
            "recall": true_positives / actual.sum(),
            "accuracy": (predicted == actual).mean(),
        }[metric]

    return max((pct / 100 for pct in range(20, 73)), key=compute_metric)


def test_daily_campaign_run_end_to_end(spark, data_dir, workspace):
    published_df = audiences.daily_campaign_run(
        spark, data_dir, output_dir=workspace.root
    )
    lines = published_df.toPandas()
    assert read_gzip_lines(workspace.current_publication()) == sorted(
        lines.browser_id + " " + lines.category_id.astype(str)
    )
    trained_campaigns = tuple(
        row.campaign for row in workspace.models.versions().collect()
    )
    assert (
        set(lines[lines.fresh].campaign) == set(trained_campaigns)
        and len(trained_campaigns) == 6
    )
    republished_sql = (
        f"FROM ({URGENT_REPUBLISH}) WHERE campaign NOT IN {trained_campaigns}"
    )
    assert_matches_sql(
        published_df.where("not fresh").drop("fresh"), republished_sql, data_dir
    )
    assert (
        workspace.status.read().where("status = 0 and error is not null").count() == 6
    )

    campaign = "brindlow_shoes#7101"
    ensemble = workspace.models.load(campaign)
    population = ensemble.features.vectors(
        TableCatalog(spark, data_dir).snapshot(DAY, "demographic")
    )
    browsers = database(data_dir).sql(USER_BROWSERS).df()
    scores = (
        score_binary(population, {"p": ensemble})
        .toPandas()
        .merge(browsers, on="user_id")
    )
    for category_id, cutoff in [
        (42101, ensemble.threshold),
        (42901, ensemble.threshold - 0.05),
    ]:
        assert sorted(lines[lines.category_id == category_id].browser_id) == sorted(
            scores[scores.p > cutoff].browser_id
        )
    labels = database(data_dir).sql(TARGET_LABELS_SQL).df()
    audience_labels = labels.merge(
        browsers[browsers.browser_id.isin(lines[lines.category_id == 42101].browser_id)]
    )
    assert audience_labels.label.mean() >= 1.4 * labels.label.mean()
