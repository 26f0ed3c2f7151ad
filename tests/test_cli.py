"""End-to-end CLI tests that start from raw files, as a team without prebuilt input tables would."""

import json
import random
from pathlib import Path

import pytest

from reachmill.cli import COMMANDS, main
from reachmill.scratch import checkpoint, get_shared_folder
from reachmill.streaming.labels import UserLabelsJob
from tests.support import assert_rows_equal, read_gzip_lines, write_gzip, write_tables

TREES = [
    "--max-trees",
    "2",
    "--num-leaves",
    "2",
    "--min-data-in-leaf",
    "1",
    "--feature-fraction",
    "1",
]
USERS = range(60)
YOUNG_BROWSER_IDS = [f"b{user}" for user in USERS if user % 2]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """Write raw input files in which users with odd IDs are young and the `signal` feature equals the label.

    Only 2019-04-15 has training and testing snapshots.
    """
    raw_dir = tmp_path_factory.mktemp("raw")
    rng = random.Random(0)
    write_tables(
        raw_dir / "tables", identity_map=[(str(user), f"b{user}|x") for user in USERS]
    )
    (raw_dir / "truth.csv").write_text(
        "".join(f"{user} 1 {1999 if user % 2 else '1960-01-31'}\n" for user in USERS)
    )
    (raw_dir / "labels.csv").write_text(
        "user_id,age_group\n" + "".join(f"{user},{user % 2}\n" for user in USERS)
    )
    for name in (
        "training_2019-04-15",
        "testing_2019-04-15",
        "demographic_2019-04-15",
        "demographic_2019-04-16",
    ):
        rows = (f"{user},{user % 2},{rng.random()}" for user in USERS)
        write_gzip(raw_dir / f"{name}.gz", "user_id,signal,noise", *rows)
    write_gzip(raw_dir / "uploads" / "direct" / "2019-04-01.gz", "x 9")
    (raw_dir / "campaigns").mkdir()
    dates = {"start_date": "2019-04-01", "end_date": "2019-04-30"}
    young_config = {
        "is_runnable": True,
        "cateID": "5",
        "cateID2": "0",
        "metric": "f1_score",
        "age_range": ["18-25"],
    }
    for name, config in {
        "young#1": young_config,
        "direct": {"is_runnable": False},
    }.items():
        (raw_dir / "campaigns" / f"{name}.json").write_text(
            json.dumps({"name": name, **dates, **config})
        )
    return raw_dir


@pytest.fixture
def run(spark, workspace, capsys):
    def invoke(*args, exit_code=0):
        assert main([*map(str, args), "--output", workspace.root]) == exit_code
        return capsys.readouterr().out.strip()

    return invoke


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_daily_trains_then_reuses_model_then_falls_back(run, raw, workspace):
    input_args = [
        *(
            "--input",
            raw / "tables",
            "--campaign-files",
            raw / "campaigns",
            "--ground-truth",
            raw / "truth.csv",
        ),
        *("--uploads", raw / "uploads", "--snapshot-files", raw / "{role}_{date}.gz"),
    ]
    for day in (15, 16, 17):
        published_path = run("daily", *input_args, "--date", f"2019-04-{day}", *TREES)
        assert read_gzip_lines(published_path) == sorted(
            ["x 9", *(f"{browser} 5" for browser in YOUNG_BROWSER_IDS)]
        )
    status_df = (
        workspace.status.read()
        .filter("campaign = 'young#1'")
        .selectExpr("day(run_date)", "status")
    )
    assert_rows_equal(status_df, [(15, 1), (16, 1), (17, 0)])
    assert workspace.models.versions().count() == 1
    assert run("paths", "published").endswith(f"2019-04-17\t{published_path}")
    assert "no population scores" in run("status", "--date", "2019-04-17")
    assert "training_quality/2019-04-15" in run("report")
    run("republish", *input_args, "--date", "2019-05-01", exit_code=1)


def test_tune_fit_evaluate_and_predict_single_model(run, raw, workspace):
    model_args = ["--campaign", "young", "--snapshot", raw / "training_2019-04-15.gz"]
    labelled_args = [*model_args, "--labels", raw / "labels.csv"]
    predict_args = [
        "predict",
        *model_args,
        "--identity-map",
        raw / "tables" / "identity_map.parquet",
        "--category",
        5,
    ]
    run(*predict_args, exit_code=1)
    assert "learning_rate" in run("tune", *labelled_args, "--trials", 1, *TREES)
    run("fit", *labelled_args, *TREES)
    assert workspace.models.load("young").members[1][0].getMinInstancesPerNode() == 42
    run("fit", *labelled_args, *TREES, "--untuned")
    assert "out_of_fold/young" in run("report")
    assert "weighted" in run("evaluate", *labelled_args)
    audience_path = run(*predict_args, "--wider-category", 6, "--balanced")
    assert read_gzip_lines(audience_path) == sorted(
        f"{browser} {category}" for browser in YOUNG_BROWSER_IDS for category in (5, 6)
    )


def test_commands_run_on_input_tables(spark, run, data_root, workspace):
    input_args = ["--input", data_root / "sf0.001"]
    date_args = ["--first-date", "2019-04-15", "--last-date", "2019-04-15"]
    tagged_lines = read_gzip_lines(
        run("tag", *input_args, "--list", "newsletter", 1, "--category", 2)
    )
    assert {line.split(" ")[1] for line in tagged_lines} == {"1", "2"}
    published_path = run("backfill", *input_args, *date_args, "--from-scores")
    assert read_gzip_lines(run("merge", published_path)) == read_gzip_lines(
        workspace.current_publication()
    )
    assert read_gzip_lines(run("convert", *input_args)) and read_gzip_lines(
        run("export-ids", *input_args, *date_args)
    )
    assert (
        spark.read.parquet(
            run("hash-ids", *input_args, "--since", "2019-04-10")
        ).count()
        > 0
    )
    run("label", *input_args, "--date", "2019-04-15", "--high-age", 22)
    assert workspace.labels.path("2019-04-15/ages 0-22")


def test_follow_streams_from_landing_directory(spark, run, tmp_path, workspace):
    input_dir = write_tables(tmp_path / "tables", demographics=[(1, "u", 2, "1990")])
    spark.read.parquet(f"{input_dir}/demographics.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    run(
        "follow", "user-labels", "--landing", tmp_path / "landing", "--input", input_dir
    )
    assert_rows_equal(
        UserLabelsJob(spark, workspace.path("streams/user-labels")).result(),
        [("u", 1, 1, 2)],
    )


def test_plan_saves_result_as_parquet(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "plan",
                "latest_model",
                "--input",
                data_dir,
                "--save",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert list(Path(tmp_path, "result").glob("*.parquet"))


def test_plan_accepts_date_and_output_only_when_supported(run, data_root, workspace):
    input_args = ["--input", data_root / "sf0.001"]
    run("plan", "build_audience", *input_args, "--date", "2019-04-14")
    assert list(workspace.staged.folder.head().parts) == ["2019-04-14"]
    run("plan", "hash_split", *input_args, exit_code=1)


def test_command_cleans_up_only_its_own_checkpoints(spark, run, data_root):
    existing_df = checkpoint(spark.range(3))
    checkpoints_before = set(Path(get_shared_folder(spark)).glob("*/rdd-*"))
    assert read_gzip_lines(
        run(
            "release",
            "--input",
            data_root / "sf0.001",
            "--shares",
            '{"gender": [0.5, 0.5]}',
        )
    )
    assert (
        set(Path(get_shared_folder(spark)).glob("*/rdd-*")) == checkpoints_before
        and existing_df.count() == 3
    )
