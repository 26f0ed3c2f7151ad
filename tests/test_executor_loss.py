"""Tests that results are unchanged when part of every shuffle is recomputed, as happens after executor loss."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reachmill.operators.ordered import assign_stratified_folds
from reachmill.operators.ranking import compute_pr_curve
from reachmill.operators.scaling import lookup


def drop_half_of_shuffle_outputs(spark):
    """Unregister every other map output of each shuffle and return the number of outputs removed."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_statuses = tracker.shuffleStatuses().valuesIterator()
    removed_count = 0
    while shuffle_statuses.hasNext():
        shuffle_status = shuffle_statuses.next()
        for map_index in range(0, shuffle_status.numAvailableMapOutputs(), 2):
            shuffle_status.removeMapOutput(map_index, block_manager_id)
            removed_count += 1
    tracker.incrementEpoch()
    return removed_count


def labels(session):
    return session.range(0, 60_000, 1, 4).selectExpr(
        "string(id) as user_id", "int(id % 7 < id / 1e4) as label"
    )


def salted_join(session):
    scores_df = session.range(0, 60_000, 1, 4).selectExpr(
        "string(if(id % 3 = 0, 0, id)) as user_id", "id / 6e4 as p"
    )
    return lookup(scores_df, labels(session), "user_id")


def curve(session):
    return compute_pr_curve(salted_join(session), [])


def folds(session):
    return assign_stratified_folds(labels(session), ["label"])


@pytest.mark.parametrize("work", [salted_join, curve, folds])
def test_partial_shuffle_recomputation_is_deterministic(cluster, work):
    checksum_df = work(cluster).agg(count("*"), F.sum(F.hash("*")))
    baseline = checksum_df.collect()
    assert drop_half_of_shuffle_outputs(cluster) > 0
    assert checksum_df.collect() == baseline
