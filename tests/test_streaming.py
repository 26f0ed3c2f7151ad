"""Test incremental jobs with late data, out-of-order arrival, and failures before a batch is committed."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reachmill.errors import ReachmillError
from reachmill.operators.audiences import CUTOFF_SCHEMA
from reachmill.operators.scaling import create_local_table
from reachmill.sources.stored_tables import StoredTable
from reachmill.sources.tables import SCHEMAS
from reachmill.streaming.audiences import LatestUploadsJob, IncrementalAudiencesJob
from reachmill.streaming.clicks import (
    MAX_DAY_PREDICATES,
    DailyActiveBrowsersJob,
    ListedUserActivityJob,
)
from reachmill.streaming.feeds import read_parquet_stream, replay_as_stream
from reachmill.streaming.labels import UserLabelsJob
from tests.support import assert_rows_equal, table

OLD, DAY = date(2019, 3, 1), date(2019, 4, 15)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Ingest rows as one micro-batch. With `crash`, fail the job after its first write and restart it."""
    original_write = StoredTable.write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped")

    def run_batch(job, table_name, rows, crash=False):
        table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/landing", SCHEMAS[table_name]
        )
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(StoredTable, "write", write_then_fail)
                job.catch_up(stream_df)
        return job.catch_up(stream_df)

    return run_batch


def make_click(browser_id, event_date, hostname="a.test", request="/"):
    return (
        browser_id,
        event_date,
        datetime(2019, 4, 16, 23, 59, 59, 999_999),
        hostname,
        request,
    )


def test_listed_user_activity_counts_each_click_exactly_once(spark, tmp_path, deliver):
    job = ListedUserActivityJob(
        spark,
        f"{tmp_path}/job",
        table(spark, "uid_lists", [("l", "a"), ("l", "a"), ("l", "")]),
    )
    deliver(
        job,
        "click_log",
        [make_click("a", DAY), make_click("A", DAY), make_click("", DAY)],
    )
    result = deliver(
        job, "click_log", [make_click("a", DAY), make_click("a", OLD)], crash=True
    )
    assert_rows_equal(result, [("l", "a", OLD, DAY, 3)])


def test_late_clicks_update_daily_totals_and_duplicates_are_ignored(
    spark, tmp_path, deliver
):
    job = DailyActiveBrowsersJob(spark, f"{tmp_path}/job")
    near_duplicates = [make_click("a", DAY, None, "x"), make_click("a", DAY, "x", None)]
    deliver(
        job,
        "click_log",
        [*near_duplicates, make_click("a", OLD), make_click(None, DAY)],
    )
    result = deliver(
        job,
        "click_log",
        [make_click("a", OLD), make_click("b", OLD), make_click("b", OLD)],
        crash=True,
    )
    assert_rows_equal(result, [(DAY, 2, 1, 0), (OLD, 2, 2, 2)])


def apply_clicks(job, rows, batch_id):
    job.apply(job.prepare(table(job.spark, "click_log", rows)), batch_id)


def test_batch_does_not_reread_its_own_output(spark, tmp_path, monkeypatch):
    job = DailyActiveBrowsersJob(spark, f"{tmp_path}/job")
    original_read = StoredTable.read_folders
    read_paths = []

    def spy_read_folders(self, paths):
        read_paths.extend(paths)
        return original_read(self, paths)

    monkeypatch.setattr(StoredTable, "read_folders", spy_read_folders)
    apply_clicks(job, [make_click("a", DAY), make_click("a", OLD)], batch_id=0)
    assert not read_paths
    assert_rows_equal(job.result(), [(DAY, 1, 1, 0), (OLD, 1, 1, 1)])


def count_scanned_rows(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .longMetric("numOutputRows")
        .value()
    )


def test_deduplication_skips_stored_clicks_that_cannot_match_the_batch(
    spark, tmp_path, monkeypatch
):
    job = DailyActiveBrowsersJob(spark, f"{tmp_path}/job")
    captured_dfs = []
    original_append_new = job.clicks.append_new

    def spy_append_new(rows, keys, stored, *metrics):
        captured_dfs.append(stored)
        return original_append_new(rows, keys, stored, *metrics)

    duplicate_click = ("a", OLD, datetime(2019, 3, 1, 9), "a.test", "/")
    apply_clicks(
        job,
        [duplicate_click, ("a", DAY, datetime(2019, 4, 15, 9), "a.test", "/")],
        batch_id=0,
    )
    monkeypatch.setattr(job.clicks, "append_new", spy_append_new)
    apply_clicks(job, [duplicate_click, make_click("a", DAY)], batch_id=1)
    assert count_scanned_rows(captured_dfs[0]) == 1
    assert_rows_equal(job.result(), [(DAY, 2, 1, 0), (OLD, 1, 1, 0)])


def test_arrival_times_keep_microsecond_precision_in_non_utc_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    job = DailyActiveBrowsersJob(session, f"{tmp_path}/job")
    pre_epoch_date = date(1969, 12, 29)
    around_midnight = [
        datetime(1969, 12, 31) + timedelta(microseconds=offset) for offset in (-1, 0, 1)
    ]
    around_dst_change = [datetime(2019, 3, 10, hour, 30) for hour in (2, 3)]
    arrivals = [(pre_epoch_date, time) for time in around_midnight] + [
        (OLD, time) for time in around_dst_change
    ]
    for batch_id in (0, 1):
        apply_clicks(
            job, [("a", day, time, None, None) for day, time in arrivals], batch_id
        )
    assert_rows_equal(job.result(), [(pre_epoch_date, 3, 1, 2), (OLD, 2, 1, 2)])


def test_deduplicates_against_clicks_stored_with_timestamp_schema(spark, tmp_path):
    job = DailyActiveBrowsersJob(spark, f"{tmp_path}/job")
    row = job.prepare(table(spark, "click_log", [make_click("a", DAY)])).first()
    schema = "logged_at timestamp_ntz, event_date date, hash_1 bigint, hash_2 bigint, batch_id bigint"
    stored_df = create_local_table(
        spark, [(make_click("a", DAY)[2], DAY, row.hash_1, row.hash_2, 0)], schema
    )
    StoredTable(spark, job.clicks.folder.root, schema, "event_date").write(stored_df)
    apply_clicks(
        job, [make_click("a", DAY), make_click("a", DAY, "b.test")], batch_id=1
    )
    assert job.result().first().click_count == 1


def test_batches_with_only_duplicates_or_missing_ids_leave_counts_unchanged(
    spark, tmp_path, deliver
):
    job = DailyActiveBrowsersJob(spark, f"{tmp_path}/job")
    clicks = [
        make_click("a", DAY, None, None),
        make_click("a", DAY, "", ""),
        make_click("a", OLD),
    ]
    assert_rows_equal(
        deliver(job, "click_log", [make_click(None, DAY), make_click("", DAY)]), []
    )
    for rows in (clicks * 2, clicks):
        assert_rows_equal(
            deliver(job, "click_log", rows), [(DAY, 2, 1, 0), (OLD, 1, 1, 1)]
        )


@pytest.mark.parametrize("day_count", [2, MAX_DAY_PREDICATES + 1])
def test_retry_after_failed_totals_write_counts_clicks_exactly_once(
    spark, tmp_path, monkeypatch, day_count
):
    job = DailyActiveBrowsersJob(spark, f"{tmp_path}/job")
    days = [OLD - timedelta(days=offset) for offset in range(day_count)]
    clicks = [make_click(browser_id, day) for day in days for browser_id in "abb"]

    def fail_write(*args, **kwargs):
        raise RuntimeError("stopped")

    apply_clicks(job, [make_click("a", OLD)], batch_id=0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(job.days, "write", fail_write)
        apply_clicks(job, clicks, batch_id=1)
    for batch_id in (1, 1, 2):
        apply_clicks(job, clicks, batch_id)
        assert_rows_equal(job.result(), [(day, 2, 2, 2) for day in days])


def test_late_row_with_lower_line_number_replaces_label(spark, tmp_path, deliver):
    job = UserLabelsJob(spark, f"{tmp_path}/job")
    deliver(job, "demographics", [(5, "u", 1, "1990"), (6, "v", 1, "1990")])
    result = deliver(
        job,
        "demographics",
        [(3, "u", 2, "1950"), (1, "u", 0, "2010"), (9, "v", 2, "1950")],
        crash=True,
    )
    assert_rows_equal(result, [("u", 3, 1, 5), ("v", 6, 0, 2)])


def test_duplicate_scores_are_kept_but_batch_replay_is_idempotent(
    spark, tmp_path, deliver
):
    cutoffs = create_local_table(spark, [("c#1", 0.5, 7, None)], CUTOFF_SCHEMA)
    job = IncrementalAudiencesJob(
        spark,
        f"{tmp_path}/job",
        cutoffs,
        table(spark, "identity_map", [("u", "b|x")]),
        DAY,
    )
    score = ("c#1", DAY, "demographic", "u", [0.9])
    deliver(job, "fold_scores", [score, ("c#1", OLD, "demographic", "u", [0.9])])
    assert_rows_equal(
        deliver(job, "fold_scores", [score], crash=True), [("c#1", "b", 7)] * 2
    )


def test_newer_file_replaces_older_and_malformed_line_invalidates_file(
    spark, tmp_path, deliver
):
    job = LatestUploadsJob(spark, f"{tmp_path}/job")
    deliver(
        job,
        "audience_lines",
        [
            ("renewed", OLD, 1, "a 1"),
            ("spoiled", DAY, 1, "b 2"),
            ("growing", DAY, 2, "c 3"),
        ],
    )
    valid_lines = [("renewed", DAY, 1, "d 1"), ("growing", DAY, 1, "c 3")]
    second_batch = [
        *valid_lines,
        ("spoiled", DAY, 7, "cut"),
        ("growing", OLD, 1, "cut"),
    ]
    deliver(job, "audience_lines", second_batch, crash=True)
    result = deliver(job, "audience_lines", [("spoiled", DAY, 8, "e 2")])
    assert_rows_equal(
        result,
        [("renewed", DAY, "d", 1), ("growing", DAY, "c", 3), ("growing", DAY, "c", 3)],
    )
    assert_rows_equal(
        job.files().filter("verdict != 'ok'").select("campaign", "first_bad_line"),
        [("spoiled", 7)],
    )


def test_raises_when_output_exists_without_checkpoint(spark, tmp_path, deliver):
    job = UserLabelsJob(spark, f"{tmp_path}/job")
    job.apply(table(spark, "demographics", [(1, "u", 1, "1990")]), batch_id=7)
    with pytest.raises(ReachmillError, match="checkpoint"):
        deliver(job, "demographics", [(2, "v", 1, "1990")])


def test_replay_as_stream_produces_multiple_batches(spark, tmp_path):
    demographics_df = table(
        spark, "demographics", [(i, str(i), 1, "1990") for i in range(50)]
    )
    query = UserLabelsJob(spark, f"{tmp_path}/job").start(
        replay_as_stream(demographics_df, f"{tmp_path}/landing")
    )
    query.awaitTermination()
    assert query.lastProgress.batchId >= 1
