"""Tests for snapshot feature profiling."""

from datetime import date

from reachmill.operators.scaling import create_local_table
from reachmill.operators.snapshots import profile_features
from tests.support import NAN, assert_rows_equal, get_final_plan

DAY = date(2019, 4, 15)
SCHEMA = "user_id string, snapshot_date date, snapshot_role string, a double, b double, c double, d double"


def test_profile_scans_once_and_filters_zeros_before_aggregating(spark, tmp_path):
    create_local_table(
        spark, [("u", DAY, "training", 0.0, 1.0, 0.0, 0.0)], SCHEMA
    ).write.parquet(f"{tmp_path}/rows")
    plan = get_final_plan(profile_features(spark.read.parquet(f"{tmp_path}/rows")))
    assert plan.count("FileScan") == 1
    assert "<=> 0.0" in plan.split("partial_max")[-1]


def test_profile_counts_zeros_as_non_missing_in_any_position(spark):
    rows = [
        ("u", DAY, "training", 0.0, 0.0, -2.0, 0.0),
        ("u", DAY, "training", 0.0, 0.0, -2.0, 0.0),
        ("v", DAY, "training", 0.0, 0.0, 0.0, 0.0),
        ("u", DAY, "testing", None, NAN, -1.0, 0.0),
        ("", DAY, "testing", NAN, 0.0, None, 3.0),
        (None, None, None, -5.0, 0.0, 0.0, None),
    ]
    expected = [
        (DAY, "training", "a", 3, 0, 0, 0.0, 0.0),
        (DAY, "training", "b", 3, 0, 0, 0.0, 0.0),
        (DAY, "training", "c", 3, 0, 2, -4.0, 0.0),
        (DAY, "training", "d", 3, 0, 0, 0.0, 0.0),
        (DAY, "testing", "a", 2, 2, 0, None, None),
        (DAY, "testing", "b", 2, 1, 0, 0.0, 0.0),
        (DAY, "testing", "c", 2, 1, 1, -1.0, -1.0),
        (DAY, "testing", "d", 2, 0, 1, 3.0, 3.0),
        (None, None, "a", 1, 0, 1, -5.0, -5.0),
        (None, None, "b", 1, 0, 0, 0.0, 0.0),
        (None, None, "c", 1, 0, 0, 0.0, 0.0),
        (None, None, "d", 1, 1, 0, None, None),
    ]
    assert_rows_equal(
        profile_features(create_local_table(spark, rows, SCHEMA)), expected
    )
    assert_rows_equal(profile_features(create_local_table(spark, [], SCHEMA)), [])
