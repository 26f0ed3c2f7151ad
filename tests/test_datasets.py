"""Tests for the outputs that the feature and threshold plans persist in addition to the rows they return."""

from datetime import date

import pytest

from reachmill.functions.features import FEATURES
from reachmill.jobs import datasets
from reachmill.operators.scaling import create_local_table
from reachmill.plans import class_quality, decisions, features
from reachmill.sources.threshold_store import ThresholdStore
from tests.support import NAN, assert_rows_equal, collect_sorted_rows, write_tables

DAY = date(2019, 4, 15)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def make_feature_row(user_id, **overrides):
        base_row = {
            "user_id": user_id,
            "snapshot_date": DAY,
            "snapshot_role": "training",
            "gender": 1,
        }
        return (
            base_row
            | dict.fromkeys(FEATURES, 0.0)
            | {"td_t_5": 2.0, "aff_mal": 3.0, "aff_a_85": 5.0}
            | overrides
        )

    campaign_defaults = {
        "end_date": "2019-05-01",
        "is_runnable": True,
        "cate_id": "1",
        "metric": "recall",
    }
    return write_tables(
        tmp_path_factory.mktemp("features"),
        user_features=[
            make_feature_row("active", td_read_doc=4.0, aff_num_g=6.0, aff_num_a=20.0),
            make_feature_row("idle"),
            make_feature_row(
                "patchy", td_read_doc=4.0, aff_num_g=NAN, aff_num_a=10.0, aff_fem=NAN
            ),
        ],
        demographics=[(1, "active", 1, "1999"), (2, "patchy", 1, "1999")],
        campaigns=[
            {"campaign": name, "age_range": [name], **campaign_defaults}
            for name in ("18-24", "25-34")
        ],
        class_scores=[
            ("a", "gender", [0.9, 0.1], None, 0, 1.0),
            ("b", "gender", [0.55, 0.45], None, 1, 1.0),
        ],
    )


def test_topic_shares_are_stored_with_full_input_schema(spark, folder, workspace):
    features.normalize_topics(spark, folder, output_dir=workspace.root)
    stored_df = spark.read.parquet(workspace.output("topic_shares").path())
    assert (
        stored_df.schema == spark.read.parquet(f"{folder}/user_features.parquet").schema
    )
    expected = [("active", 1, 4.0, 0.5, 3.0), ("idle", 1, 0.0, 2.0, 3.0)]
    assert_rows_equal(
        stored_df.select("user_id", "gender", "td_read_doc", "td_t_5", "aff_mal"),
        expected,
    )


def test_each_affinity_group_is_normalized_by_its_own_count(spark, folder, workspace):
    features.normalize_affinity(spark, folder, output_dir=workspace.root)
    stored_df = spark.read.parquet(workspace.output("affinity_shares").path())
    expected = [
        ("active", 2.0, 0.5, 0.0, 0.25),
        ("idle", 2.0, 3.0, 0.0, 5.0),
        ("patchy", 2.0, 3.0, None, 0.5),
    ]
    assert_rows_equal(
        stored_df.select("user_id", "td_t_5", "aff_mal", "aff_fem", "aff_a_85"),
        expected,
    )


def test_campaign_datasets_keep_all_features_and_drop_other_labels(
    spark, folder, workspace
):
    features.relabel_snapshots(spark, folder, output_dir=workspace.root)
    stored_df = datasets.read_campaign_datasets(workspace.output("campaign_sets"))
    assert set(FEATURES) <= set(stored_df.columns) and not {
        "gender",
        "age_group",
        "age",
    } & set(stored_df.columns)
    assert_rows_equal(
        stored_df.select("campaign", "user_id", "label"),
        [("18-24", "active", 1), ("25-34", "active", 0)],
    )


def test_labelled_vectors_accept_legacy_join_key_and_ignore_snapshot_labels(
    spark, workspace
):
    rows = [
        ("u", 9, 1.0, 2.0),
        ("u", 9, 1.0, 2.0),
        ("incomplete", 9, None, 2.0),
        ("unlabelled", 9, 1.0, 2.0),
    ]
    snapshot_df = create_local_table(
        spark, rows, "uid string, gender int, y double, x double"
    )
    labels_df = create_local_table(
        spark,
        [("u", 0, 3), ("incomplete", 0, 3)],
        "user_id string, gender int, age_group int",
    )
    matched_rows = datasets.write_labelled_vectors(
        snapshot_df, labels_df, workspace
    ).collect()
    assert [
        (list(row.features), row.gender, row.age_group) for row in matched_rows
    ] == [([1.0, 2.0], 0, 3)] * 2
    assert_rows_equal(workspace.reports.read("label_matching/row_counts"), [(4, 2)])


def test_shadow_split_reports_group_sizes(spark, folder, workspace):
    decisions.shadow_split(spark, folder, output_dir=workspace.root)
    assert_rows_equal(
        workspace.reports.read("shadows/group_sizes"),
        [("gender", False, 1), ("gender", True, 1)],
    )


def test_class_thresholds_round_trip_through_store(spark, folder, workspace):
    applied_df = class_quality.threshold_store(spark, folder, output_dir=workspace.root)
    stored_df = ThresholdStore(spark, workspace.path("class_thresholds")).load()
    expected = [
        ("gender", 0, "gender_model", 0.56, 0.56),
        ("gender", 1, "gender_model", 0.5, 0.12),
    ]
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(applied_df.drop("rows_above"))
        == expected
    )
