"""Tests for the daily run from stored scores: tiers, fallback, reruns and restarts on a hand-computed example."""

from datetime import date

import pytest

from reachmill.jobs import daily, publishing
from reachmill.jobs.daily import DailyRun, backfill
from reachmill.operators.status import (
    NO_CATEGORY_ERROR,
    NO_MODEL_ERROR,
    NO_SCORES_ERROR,
)
from reachmill.sources.tables import TableCatalog
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    read_gzip_lines,
    write_tables,
)

FIRST, SECOND, THIRD = (date(2019, 4, day) for day in (13, 14, 15))


def campaign(name, cate_id=None, **overrides):
    dates = {"start_date": "2019-04-01", "end_date": "2019-04-15"}
    return {
        "campaign": name,
        "is_runnable": cate_id is not None,
        "cate_id": cate_id,
        **dates,
        **overrides,
    }


def scores(name, snapshot_date, **scores_by_user):
    return [
        (name, snapshot_date, "demographic", user_id, [score])
        for user_id, score in scores_by_user.items()
    ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build the input tables.

    `shoes` has scores on the first day only; `quiet` succeeds on the second day but selects no users.
    """
    input_dir = write_tables(
        tmp_path_factory.mktemp("daily"),
        campaigns=[
            campaign("shoes#1", "1", cate_id2="2"),
            campaign("quiet", "3"),
            campaign("untrained", "4"),
            campaign("typo", "tbd"),
            campaign("direct.csv", start_date="2019-04-15"),
            campaign("ended", end_date="2019-04-12"),
        ],
        model_versions=[
            ("shoes#1", FIRST, 5, 0.6),
            ("quiet", FIRST, 5, 0.6),
            ("untrained", FIRST, 3, 0.6),
        ],
        fold_scores=[
            *scores("shoes#1", FIRST, a=0.61, b=0.60, c=0.56, d=0.54, unmapped=0.9),
            *scores("quiet", SECOND, a=0.1),
        ],
        identity_map=[(user_id, f"{user_id.upper()}|extra") for user_id in "abcd"],
        audience_lines=[
            ("quiet", FIRST, 1, "Q 3"),
            ("direct", FIRST, 1, "X 9"),
            ("ended", FIRST, 1, "E 8"),
            ("shoes#1", FIRST, 1, "SAME_DAY 1"),
            ("shoes#1", THIRD, 1, "NEWER 1"),
        ],
    )
    return TableCatalog(spark, input_dir)


SHOES = ["A 1", "A 2", "B 2", "C 2"]


def test_run_publishes_both_tiers_and_records_campaign_errors(tables, workspace):
    publication = DailyRun(tables, workspace, FIRST).from_scores()
    assert read_gzip_lines(publication.path) == [*SHOES, "Q 3", "X 9"]
    assert_rows_equal(
        workspace.status.read().select(
            "campaign", "status", "active", "error", "config.cate_id"
        ),
        [
            ("shoes#1", 1, 1, None, "1"),
            ("quiet", 0, 1, NO_SCORES_ERROR, "3"),
            ("untrained", 0, 1, NO_MODEL_ERROR, "4"),
            ("typo", 0, 1, NO_CATEGORY_ERROR, "tbd"),
            ("direct.csv", 1, 1, None, None),
            ("ended", 1, 0, None, None),
        ],
    )
    unusable_df = workspace.reports.read(f"unusable_files/{FIRST}").select(
        "campaign", "verdict"
    )
    assert_rows_equal(unusable_df, [("untrained", "missing"), ("typo", "missing")])


def test_publish_is_atomic_and_rerun_is_idempotent(tables, workspace, monkeypatch):
    previous_path = DailyRun(tables, workspace, FIRST).republish().path
    original_write_audience = publishing.write_audience

    def write_partial_and_interrupt(lines, path):
        original_write_audience(lines.limit(1), path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(publishing, "write_audience", write_partial_and_interrupt)
        DailyRun(tables, workspace, FIRST).from_scores()
    assert (
        workspace.current_publication() == previous_path
        and workspace.status.read().isEmpty()
    )

    for _ in range(2):
        DailyRun(tables, workspace, FIRST).from_scores()
    assert read_gzip_lines(workspace.current_publication()) == [*SHOES, "Q 3", "X 9"]
    assert workspace.status.read().count() == 6


def test_keeps_previous_publication_when_no_files_are_usable(tables, workspace):
    previous_path = DailyRun(tables, workspace, THIRD).republish().path
    assert DailyRun(tables, workspace, date(2019, 4, 16)).republish().path is None
    assert workspace.current_publication() == previous_path


def test_wait_for_start_excludes_campaigns_not_yet_started(tables, workspace):
    publication = DailyRun(tables, workspace, FIRST, wait_for_start=True).republish()
    assert read_gzip_lines(publication.path) == ["Q 3", "SAME_DAY 1"]


def test_backfill_applies_daily_fallback_and_resumes_from_incomplete_date(
    tables, workspace, monkeypatch
):
    original_record_status = DailyRun.record_status

    def interrupt_on_second_day(run, outcomes):
        if run.run_date == SECOND:
            raise KeyboardInterrupt
        original_record_status(run, outcomes)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DailyRun, "record_status", interrupt_on_second_day)
        backfill(tables, workspace, FIRST, THIRD)
    first_day_path = workspace.published.path(str(FIRST))
    summary = collect_sorted_rows(backfill(tables, workspace, FIRST, THIRD))

    assert workspace.published.path(str(FIRST)) == first_day_path
    assert read_gzip_lines(workspace.published.path(str(SECOND))) == [*SHOES, "X 9"]
    assert read_gzip_lines(workspace.published.path(str(THIRD))) == ["NEWER 1", "X 9"]
    assert (SECOND, "shoes#1", 2, FIRST, 3, 3) in summary

    parts_before = workspace.published.head().parts
    backfill(tables, workspace, SECOND, SECOND, redo=True)
    replaced_dates = [
        day
        for day, folders in workspace.published.head().parts.items()
        if folders != parts_before[day]
    ]
    assert replaced_dates == [str(SECOND)]
    assert collect_sorted_rows(backfill(tables, workspace, FIRST, THIRD)) == summary
    assert workspace.status.read().count() == 18


def test_default_run_date_is_two_days_ago(tables, workspace):
    assert DailyRun(tables, workspace).run_date == daily.default_run_date()
    assert (date.today() - daily.default_run_date()).days == 2
