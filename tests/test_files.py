"""Tests for the data exchange formats and the jobs that process supplied files. All corrupt files are synthetic."""

import json
import os
from datetime import date, timedelta
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reachmill.errors import EmptyAudienceError
from reachmill.jobs import files, labelling
from reachmill.operators.campaigns import parse_settings
from reachmill.operators.scaling import create_local_table
from reachmill.operators.staged_files import audit_files
from reachmill.scratch import new_scratch_path
from reachmill.sources import audience_files, label_files, snapshot_files
from reachmill.sources.campaign_files import read_campaign_files
from tests.support import (
    NAN,
    assert_rows_equal,
    get_last_executed_plan,
    collect_sorted_rows,
    table,
    read_gzip_lines,
    write_gzip,
)

DAY = date(2019, 4, 15)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from(' "\\\n\r\t,#é0a'), min_size=1, max_size=5),
        min_size=40,
        max_size=80,
    )
)
@example(["007", "null", "a b", "a\r\nb", '""'])
def test_audience_file_round_trips_any_browser_id(spark, browser_ids):
    rows = [
        (browser_id, category_id) for category_id, browser_id in enumerate(browser_ids)
    ]
    path = new_scratch_path(spark, "audience")
    audience_files.write_audience(
        create_local_table(spark, rows, "browser_id string, category_id int"), path
    )
    assert_rows_equal(audience_files.read_audience(spark, path), rows)


def test_valid_ids_are_written_verbatim_and_invalid_ids_are_quarantined(
    spark, workspace, caplog
):
    lines, invalid_rows = ['a"b 1', "#x 2", "é\t,\\ 3"], [
        ("a b", 4),
        ("a\nb", 5),
        ("a\r", 6),
        ("", 7),
    ]
    valid_rows = [(line[:-2], int(line[-1])) for line in lines]
    path = new_scratch_path(spark, "audience")
    audience_files.write_audience(
        create_local_table(
            spark, valid_rows + invalid_rows, "browser_id string, category_id int"
        ),
        path,
    )
    assert read_gzip_lines(path) == sorted(lines) and "4 rows" in caplog.text
    assert_rows_equal(
        spark.read.parquet(f"{path}/{audience_files.QUARANTINE_PATH}"), invalid_rows
    )
    assert_rows_equal(files.merge_files([path], workspace), valid_rows)


def test_campaign_names_are_escaped_to_ascii_directory_names(spark, workspace):
    names = ["shoes#1", "crème + 50%*", "đồng", "a~41", "a+b", "007", ".", "a/b", ""]
    rows = [(name, "b", category_id) for category_id, name in enumerate(names)]
    draft = workspace.staged.write(
        create_local_table(
            spark, rows, "campaign string, browser_id string, category_id int"
        )
    )
    workspace.staged.commit(DAY, draft, names)
    assert all(name.isascii() for name in os.listdir(draft.path))
    assert sorted(draft.campaigns) == sorted(names)
    assert_rows_equal(workspace.staged.read(DAY), rows)


def test_merge_accepts_or_rejects_whole_files(workspace, tmp_path):
    input_dir = tmp_path / "staged 50% [#1]"
    write_gzip(input_dir / "good #é+.gz", "a 1", "", " 2", "A 007")
    write_gzip(input_dir / "{same}*?.gz", "a 1")
    write_gzip(input_dir / "word.gz", "d 1", "e x")
    write_gzip(input_dir / "empty.gz")
    write_gzip(input_dir / "other.txt", "z 1")
    (input_dir / "no_bytes.gz").touch()
    (input_dir / "not_gzip.gz").write_text("f 1\n")
    truncated_file = Path(
        write_gzip(
            input_dir / "cut off #1.gz",
            *(f"{os.urandom(8).hex()} 1" for _ in range(50_000)),
        )
    )
    truncated_file.write_bytes(truncated_file.read_bytes()[:200_000])

    merged_df = files.merge_files(
        [str(input_dir), f"{tmp_path}/absent.gz"], workspace, single_file=True
    )

    assert_rows_equal(merged_df, [("a", 1), ("A", 7), ("a", 1)])
    output_path = workspace.output("merged").path()
    assert read_gzip_lines(output_path) == ["A 7", "a 1", "a 1"]
    assert len(list(Path(output_path).glob("*.gz"))) == 1
    unusable_files = collect_sorted_rows(
        workspace.reports.read("merge/unusable_files"),
        "path",
        "verdict",
        "first_bad_line",
    )
    assert {
        Path(path).name: (verdict, line_no) for path, verdict, line_no in unusable_files
    } == {
        "word.gz": ("rejected", 2),
        "cut off #1.gz": ("rejected", 1),
        "not_gzip.gz": ("rejected", 1),
        "empty.gz": ("empty", None),
        "no_bytes.gz": ("empty", None),
    }
    assert_rows_equal(
        workspace.reports.read("merge/missing_files"), [(f"{tmp_path}/absent.gz",)]
    )


def test_merge_without_usable_files_raises_and_writes_no_audience(workspace, tmp_path):
    with pytest.raises(EmptyAudienceError):
        files.merge_files(
            [write_gzip(tmp_path / "header.gz", "browser_id category_id", "a 1")],
            workspace,
        )
    assert workspace.output("merged").path() is None


def test_empty_upload_supersedes_previous_upload(spark, tmp_path):
    write_gzip(tmp_path / ".shop#1" / "2019-04-14.gz", "a 1")
    write_gzip(tmp_path / ".shop#1" / "2019-04-15.gz")
    write_gzip(tmp_path / ".shop#1" / "notes.gz", "not an audience")
    audit_df = audit_files(audience_files.read_uploads(spark, str(tmp_path))).select(
        "campaign", "file_date", "verdict"
    )
    assert_rows_equal(
        audit_df, [(".shop#1", date(2019, 4, 14), "ok"), (".shop#1", DAY, "empty")]
    )
    assert_rows_equal(
        audience_files.read_uploads(spark, str(tmp_path), date(2019, 4, 20)),
        [(".shop#1", DAY, 1, None)],
    )


def test_converted_files_can_be_merged_and_malformed_lines_are_quarantined(
    spark, workspace
):
    legacy_lines = ["browser_id\tcategory_id", "a\t1", "b c\t2", "", "D\t03"]
    files.convert_legacy(
        table(
            spark,
            "audience_lines",
            [("c#1", DAY, *line) for line in enumerate(legacy_lines)],
        ),
        workspace,
    )
    converted_paths = [
        str(path) for path in Path(workspace.output("converted").path()).rglob("*.gz")
    ]
    assert_rows_equal(
        files.merge_files(converted_paths, workspace), [("a", 1), ("D", 3)]
    )
    assert_rows_equal(
        spark.read.parquet(workspace.output("quarantine").path()),
        [("c#1", DAY, 2, "b c\t2")],
    )


def test_tagging_reports_dropped_ids(spark, workspace, tmp_path):
    write_gzip(tmp_path / "lists" / "new+old #1.gz", "a", "", " b", "a")
    id_lists_df = audience_files.read_id_lists(spark, str(tmp_path / "lists"))
    files.tag_uid_lists(id_lists_df, workspace, {}, default_category=9)
    assert read_gzip_lines(workspace.output("tagged").path()) == ["a 9", "a 9"]
    assert_rows_equal(
        workspace.reports.read("tagging/lost_ids"), [("new+old #1", 4, 2)]
    )


def test_malformed_campaign_files_do_not_block_valid_files(spark, tmp_path):
    valid_config = {
        "name": "shoes#1",
        "end_date": "2019-04-27",
        "is_runnable": True,
        "cateID": 15,
        "low": "22",
        "extra": 1,
    }
    malformed_files = {
        "cut #1.json": '{"name": "cut',
        "empty.json": "",
        "nameless.json": "{}",
        "text.json": "hello",
    }
    for name, content in {
        "shoes #1.json": json.dumps(valid_config, indent=2),
        "notes.txt": "{",
        **malformed_files,
    }.items():
        (tmp_path / name).write_text(content)
    result = read_campaign_files(spark, str(tmp_path))
    assert_rows_equal(
        result.campaigns.select("campaign", "cate_id", "low_age", "metric"),
        [("shoes#1", "15", "22", None)],
    )
    assert result.unreadable == list(malformed_files)


def test_ground_truth_preserves_line_order(spark, tmp_path):
    (tmp_path / "truth.csv").write_text("-42 2 1990-05-17\n007 0 1985\n-42 1 \n")
    ground_truth_df = (
        label_files.read_ground_truth(spark, str(tmp_path / "truth.csv"))
        .orderBy("line_no")
        .drop("line_no")
    )
    assert list(map(tuple, ground_truth_df.collect())) == [
        ("-42", 2, "1990-05-17"),
        ("007", 0, "1985"),
        ("-42", 1, None),
    ]


def test_supplied_labels_are_deduplicated_keeping_first_occurrence(spark, tmp_path):
    lines = ["user_id,age_group", "007,1", "7,0", "007,0", "unknown,"]
    (tmp_path / "plain.csv").write_text("\n".join(lines))
    for path in (
        str(tmp_path / "plain.csv"),
        write_gzip(tmp_path / "packed.gz", *lines),
    ):
        assert_rows_equal(
            label_files.read_supplied_labels(spark, path), [("007", 1), ("7", 0)]
        )


def test_label_jobs_write_files_and_reports(spark, workspace):
    ground_truth_df = table(
        spark,
        "demographics",
        [(1, "007", 1, "1999"), (2, "8", 2, "1960"), (3, "8", 2, "1961")],
    )
    campaign_defaults = {"end_date": "2019-05-01", "is_runnable": True}
    age_ranges = {"young": ["18-25"], "old": ["50+"]}
    campaigns = [
        {"campaign": name, "age_range": age_range, **campaign_defaults}
        for name, age_range in age_ranges.items()
    ]
    labelling.label_campaigns(
        ground_truth_df,
        parse_settings(table(spark, "campaigns", campaigns), DAY),
        workspace,
        DAY,
    )
    assert read_gzip_lines(workspace.labels.path(str(DAY))) == [
        "007,1",
        "8,0",
        "user_id,age_group",
    ]
    assert_rows_equal(
        workspace.reports.read(f"unreadable_ranges/{DAY}"),
        [("old", ["50+"], None, None)],
    )

    labelling.label_range(ground_truth_df, workspace, DAY, 20, 58)
    name = f"{DAY}/ages 20-58"
    assert_rows_equal(
        label_files.read_labels(spark, workspace.labels.path(name)),
        [("007", 1), ("8", 0), ("8", 1)],
    )
    assert_rows_equal(
        workspace.reports.read(f"label_shares/{name}"), [(0, 1, 1 / 3), (1, 2, 2 / 3)]
    )


def test_snapshots_round_trip_through_parquet_and_csv(spark, tmp_path):
    rows = [
        ("007", 0.0, 1e-300),
        ('#a,"b" ', 0.1 + 0.2, None),
        (" é", float("-inf"), NAN),
        ("a\nb\r\n", 1.0, 2.0),
    ]
    snapshot_df = create_local_table(spark, rows, "uid string, x double, y double")
    for name in ("a.parquet", "a.parq", "a.csv"):
        snapshot_files.write_snapshots(snapshot_df, f"{tmp_path}/{name}")
        loaded_df = snapshot_files.read_snapshot(spark, f"{tmp_path}/{name}")
        assert (
            loaded_df.schema.simpleString()
            == "struct<user_id:string,gender:int,age_group:int,x:double,y:double>"
        )
        assert repr(collect_sorted_rows(loaded_df, "user_id", "x", "y")) == repr(
            sorted(rows)
        )
    assert (
        snapshot_files.read_snapshot(
            spark, f"{tmp_path}/a.csv/part-*.gz", row_limit=2
        ).count()
        == 2
    )


def test_partitioned_csv_shards_are_written_without_sort(spark, tmp_path):
    rows = [
        (str(user), DAY, ("training", "testing")[user % 2], user / 2)
        for user in range(40)
    ]
    snapshots_df = create_local_table(
        spark,
        rows,
        "user_id string, snapshot_date date, snapshot_role string, x double",
    )
    snapshot_files.write_snapshots(snapshots_df, f"{tmp_path}/shards")
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    loaded_df = snapshot_files.read_shards(
        spark, f"{tmp_path}/shards", snapshots_df.columns
    )
    assert_rows_equal(loaded_df.select(snapshots_df.columns), rows)


def test_parquet_snapshots_are_written_without_sort(spark, tmp_path):
    rows = [
        (str(user), DAY, ("training", "testing")[user % 2], user / 2)
        for user in range(40)
    ]
    snapshots_df = create_local_table(
        spark,
        rows,
        "user_id string, snapshot_date date, snapshot_role string, x double",
    )
    snapshot_files.write_snapshots(snapshots_df, f"{tmp_path}/a.parquet")
    plan = get_last_executed_plan(spark)
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("dates", [2, 20])
def test_parquet_write_preserves_rows_regardless_of_output_partitions_per_task(
    spark, tmp_path, dates
):
    rows = [
        (str(user), DAY - timedelta(days=user % dates), "training", user / 2)
        for user in range(60)
    ]
    rows += [rows[0], ("", DAY, "training", None), (None, None, None, 0.0)]
    snapshots_df = create_local_table(
        spark,
        rows,
        "user_id string, snapshot_date date, snapshot_role string, x double",
    )
    snapshot_files.write_snapshots(snapshots_df.coalesce(1), f"{tmp_path}/a.parquet")
    loaded_df = snapshot_files.read_snapshot(
        spark, f"{tmp_path}/a.parquet", keys=["snapshot_date", "snapshot_role"]
    )
    assert_rows_equal(
        loaded_df.select(snapshots_df.columns),
        [(user_id or "", *rest) for user_id, *rest in rows],
    )


def test_shard_write_skips_string_conversion_for_zeros(spark, tmp_path):
    snapshot_df = spark.range(2, numPartitions=1).selectExpr(
        "string(id) as user_id", "double(id) as x"
    )
    snapshot_files.write_snapshots(snapshot_df, f"{tmp_path}/shards")
    assert "= 0.0)) null else" in get_last_executed_plan(spark)
    assert read_gzip_lines(tmp_path) == ["0,0", "1,1.0", "user_id,x"]


def test_shards_distinguish_null_ids_labels_and_features_from_zeros(spark, tmp_path):
    rows = [
        (None, None, None, None),
        ("", 0, 0.0, NAN),
        ("0", None, -1.5, 0.0),
        ("0", None, -1.5, 0.0),
    ]
    snapshot_df = create_local_table(
        spark, rows, "user_id string, gender int, x double, y double"
    )
    snapshot_files.write_snapshots(snapshot_df, f"{tmp_path}/shards")
    assert {",,,", "0,,-1.5,0"} <= set(read_gzip_lines(tmp_path))
    loaded_df = snapshot_files.read_shards(
        spark, f"{tmp_path}/shards", snapshot_df.columns
    )
    expected = [(user_id or None, *values) for user_id, *values in rows]
    assert sorted(map(repr, collect_sorted_rows(loaded_df))) == sorted(
        map(repr, expected)
    )


@pytest.mark.parametrize(
    "second_shard", [("user_id,y,x", "2,1,1"), ("user_id,x,y", "2,one,1")]
)
def test_read_shards_fails_on_schema_mismatch(spark, tmp_path, second_shard):
    write_gzip(tmp_path / "1.gz", "user_id,x,y", "1,1,1")
    write_gzip(tmp_path / "2.gz", *second_shard)
    with pytest.raises(Exception, match="2.gz"):
        snapshot_files.read_shards(
            spark, f"{tmp_path}/*.gz", ["user_id", "x", "y"]
        ).collect()


@pytest.mark.parametrize("shards", [1, 16])
@pytest.mark.parametrize("line", ["2,5", "2,5,6,7"])
def test_wrong_field_count_fails_for_every_reader_and_action(
    spark, tmp_path, shards, line
):
    for shard in range(shards):
        write_gzip(
            tmp_path / f"{shard}.gz", "user_id,x,y", "1,1,1", *[line] * (shard == 0)
        )
    explicit_schema_df = snapshot_files.read_shards(
        spark, str(tmp_path), ["user_id", "x", "y"]
    )
    for df in (snapshot_files.read_snapshot(spark, str(tmp_path)), explicit_schema_df):
        for action in (df.collect, df.select("user_id").collect, df.count):
            with pytest.raises(Exception, match="0.gz"):
                action()


def test_read_snapshot_handles_crlf_line_endings(spark, tmp_path):
    path = write_gzip(tmp_path / "windows.gz", "x,user_id\r", "1,a\r")
    assert_rows_equal(
        snapshot_files.read_snapshot(spark, path), [("a", None, None, 1.0)]
    )
