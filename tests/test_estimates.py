"""Tests that the approximate plans stay within their documented error bounds of the exact results."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reachmill.operators import sketches
from reachmill.operators.ranking import compute_volume_cutoffs
from reachmill.plans import campaign_quality, class_quality, reach
from reachmill.plans.campaigns_sql import MEAN_SCORES
from reachmill.plans.class_quality_sql import class_rows
from reachmill.plans.staged_files_sql import MERGE_AUDIENCE_FILES
from reachmill.scratch import checkpoint
from tests.support import assert_rows_equal, auc, database, collect_sorted_rows


def load_staged_browsers(tables_dir):
    browser_counts = defaultdict(Counter)
    for browser_id, category_id in (
        database(tables_dir).sql(MERGE_AUDIENCE_FILES).fetchall()
    ):
        browser_counts[category_id][browser_id] += 1
    return dict(sorted(browser_counts.items()))


def test_reach_of_small_categories_is_exact(spark, tables_dir):
    browser_counts = load_staged_browsers(tables_dir)
    if browser_counts:
        browser_counts[sketches.COMBINED] = sum(browser_counts.values(), Counter())
    expected = [
        (category_id, counts.total(), len(counts))
        for category_id, counts in browser_counts.items()
    ]
    assert_rows_equal(reach.approx_audience_reach(spark, tables_dir), expected)


def test_overlap_of_small_categories_is_exact(spark, tables_dir):
    browser_counts = load_staged_browsers(tables_dir)
    expected = [
        (a, b, len(x | y), len(x & y))
        for (a, x), (b, y) in combinations(browser_counts.items(), 2)
    ]
    assert_rows_equal(reach.approx_audience_overlap(spark, tables_dir), expected)


def test_sketches_of_large_categories_have_bounded_size_and_error(spark):
    def make_audience_lines(category_id, start, end):
        line_expr = f"concat('b', id, ' {category_id}') as line_text"
        file_key_exprs = ("'c' as campaign", "date'2019-04-15' as file_date")
        return spark.range(start, end).selectExpr(
            *file_key_exprs, "id as line_no", line_expr
        )

    staged_df = (
        make_audience_lines(1, 0, 300_000)
        .union(make_audience_lines(2, 200_000, 400_000))
        .union(make_audience_lines(3, 0, 5))
    )
    sketches_df = checkpoint(sketches.category_sketches(staged_df))
    assert (
        max(len(row.sketch) for row in sketches_df.collect())
        < 9 * 2**sketches.SIZE_BITS
    )
    reach_by_category = dict(
        collect_sorted_rows(
            sketches.estimate_reach(sketches_df), "category_id", "reach"
        )
    )
    assert reach_by_category == pytest.approx({1: 300_000, 2: 200_000, 3: 5}, rel=0.03)
    combined_reach_df = sketches.estimate_reach(
        sketches.combine_sketches(sketches_df, [2, 3])
    )
    assert combined_reach_df.first().reach == pytest.approx(200_005, rel=0.03)
    assert collect_sorted_rows(sketches.estimate_overlaps(sketches_df))[
        0
    ] == pytest.approx((1, 2, 400_000, 100_000), rel=0.05)


def test_approx_volume_thresholds_are_within_rank_tolerance(spark, tables_dir):
    population_sql = f"FROM ({MEAN_SCORES}) WHERE snapshot_role = 'demographic'"
    sql = f"SELECT campaign, snapshot_date, list(p) {population_sql} GROUP BY ALL"
    scores_by_key = {
        (campaign, day): scores
        for campaign, day, scores in database(tables_dir).sql(sql).fetchall()
    }
    rows = campaign_quality.approx_volume_thresholds(spark, tables_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, pct) for key in scores_by_key for pct in (1, 5, 10, 25, 50)
    )
    for row in rows:
        scores = scores_by_key[row.campaign, row.snapshot_date]
        target_count = len(scores) * row.volume_pct / 100
        tolerance = len(scores) / 1000 + 1
        assert row.row_count == len(scores) and row.cutoff in scores
        assert sum(p > row.cutoff for p in scores) <= target_count + tolerance
        assert sum(p >= row.cutoff for p in scores) >= target_count - tolerance


def test_volume_cutoffs_are_accurate_when_input_exceeds_sketch_size(spark):
    scores_df = spark.range(1_000_000).selectExpr("(id * 7919 % 1000000) / 1e6 as p")
    cutoffs = dict(
        collect_sorted_rows(
            compute_volume_cutoffs(scores_df, [], [1, 50]), "volume_pct", "cutoff"
        )
    )
    assert cutoffs == pytest.approx({1: 0.99, 50: 0.5}, abs=0.001)


def test_approx_class_auc_is_within_tolerance(spark, tables_dir):
    def expected_auc(labels, scores):
        return (
            pytest.approx(auc(labels, scores), abs=0.005)
            if len(set(labels)) == 2
            else None
        )

    sql = f"SELECT task, cls, list(is_positive::INT ORDER BY p), list(p ORDER BY p) FROM ({class_rows()}) GROUP BY ALL"
    expected = [
        (task, cls, labels.count(1), labels.count(0), expected_auc(labels, scores))
        for task, cls, labels, scores in sorted(
            database(tables_dir).sql(sql).fetchall()
        )
    ]
    assert (
        collect_sorted_rows(class_quality.approx_class_auc(spark, tables_dir))
        == expected
    )
