"""Test the reports on a small dataset against hand-computed results."""

from datetime import date, datetime

import pytest

from reachmill.functions.features import FEATURES
from reachmill.plans.catalog import get_all_plans
from reachmill.plans.class_quality import release_demographic_segments
from tests.support import NAN, assert_rows_equal, read_gzip_lines, write_tables

DAY, EVE = date(2019, 4, 15), date(2019, 4, 14)
MEN, WOMEN = 0.493, 0.507


def value(volume, precision, share):
    return volume * (precision - share) / share


def scores(day, role, **scores_by_user):
    return [("young", day, role, user, [p]) for user, p in scores_by_user.items()]


def make_user(user_id, role, documents_read, gender=None):
    base_row = {
        "user_id": user_id,
        "snapshot_date": DAY,
        "snapshot_role": role,
        "gender": gender,
    }
    return base_row | dict.fromkeys(FEATURES, 0.0) | {"td_read_doc": documents_read}


def status(campaign, day, status_code, hour=8, active=1):
    time_fields = {
        "run_date": date(2019, 4, day),
        "logged_at": datetime(2019, 4, day, hour),
    }
    return {
        "campaign": campaign,
        "campaign_type": "Model",
        "status": status_code,
        "active": active,
        **time_fields,
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the example tables and return their directory.

    Users a and b are aged 20 and share browser A; c and d are aged 49. No user is in the `idle` campaign's age range.
    """
    model_config = {
        "start_date": "2019-04-01",
        "end_date": "2019-04-30",
        "is_runnable": True,
        "metric": "f1_score",
    }
    visits = [
        ("A", "www.x.test"),
        ("A", "www.x.test"),
        ("A", "y.test"),
        ("C", "y.test"),
        ("C", "z.test"),
        ("a", "q"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        class_scores=[
            ("a", "gender", [0.25, 0.75], [0, 1], 1, 2.0),
            ("b", "gender", [0.25, 0.75], [1, 0], 0, None),
            ("c", "gender", [0.5, 0.5], [1, 1], 1, 1.0),
            ("d", "gender", [0.875, 0.125], None, 0, 4.0),
            ("a", "age", None, [0, 0, 1, 0, 0, 0], None, None),
            ("b", "age", None, [0, 0, 0, 1], None, None),
            ("c", "age", None, None, None, None),
            ("d", "age", None, [1], None, None),
        ],
        campaigns=[
            {
                "campaign": "young",
                "cate_id": "1",
                "cate_id2": "2",
                "age_range": ["18-25"],
                **model_config,
            },
            {
                "campaign": "idle",
                "cate_id": "3",
                "age_range": ["90-99"],
                **model_config,
            },
        ],
        model_versions=[("young", EVE, 5, 0.6), ("idle", EVE, 5, 0.6)],
        demographics=[
            (1, "a", 1, "1999"),
            (2, "b", 2, "1999"),
            (3, "c", 2, "1970"),
            (4, "a", 1, "1970"),
            (5, "d", 0, "1970"),
        ],
        identity_map=[("a", "A"), ("b", "A|x"), ("c", "C"), ("d", "|x")],
        fold_scores=[
            *scores(DAY, "demographic", a=0.7, b=0.7, c=0.6, d=0.9, e=0.1),
            *scores(EVE, "demographic", c=0.7),
            *scores(DAY, "testing", a=0.7, b=0.3, c=0.7),
            *scores(DAY, "training", a=0.4, b=0.6, c=0.3, d=0.45),
        ],
        audience_lines=[
            *(
                ("young", DAY, *line)
                for line in enumerate(["A 1", "A 1", "C 1", "C 2"])
            ),
            ("idle", DAY, 1, "Z 3"),
        ],
        click_log=[
            (browser, DAY, datetime(2019, 4, 15), host, "/") for browser, host in visits
        ],
        status_log=[
            status("young", 10, 0),
            status("young", 12, 1),
            status("young", 12, 0, hour=9),
            status("young", 13, None),
            status("young", 14, 0),
            status("idle", 10, 1, active=0),
        ],
        user_features=[
            *[make_user("a", "training", 1.0, gender=0)] * 2,
            make_user("b", "training", NAN, gender=0),
            make_user("c", "training", 2.0, gender=1),
            make_user("e", "training", 2.0),
            *(
                make_user(user, "demographic", count)
                for user, count in zip("abde", [2.0, 3.0, float("inf"), 3.0])
            ),
        ],
    )


BEST_TOTAL_VALUE = value(0.5, 1.0, MEN) + value(0.375, 2 / 3, WOMEN)

# Maps each plan name to a SQL filter and the complete set of rows expected to match it.
EXAMPLES = {
    "business_value_curve": (
        "cls = 1 and threshold_pct in (12, 50, 52, 76)",
        [
            ("gender", 1, 12, 1.0, 0.375, 1.0, value(1, 0.375, WOMEN), 2),
            ("gender", 1, 50, 0.5, 0.75, 1.0, value(0.5, 0.75, WOMEN), 3),
            ("gender", 1, 52, 0.375, 2 / 3, 2 / 3, value(0.375, 2 / 3, WOMEN), 2),
            ("gender", 1, 76, 0.0, 0.0, 0.0, 0.0, 2),
        ],
    ),
    "best_f1_thresholds": (
        "true",
        [("gender", 0, 0.52, 8 / 9), ("gender", 1, 0.14, 6 / 7)],
    ),
    "best_value_thresholds": (
        "true",
        [
            (
                "gender",
                0,
                0.52,
                1.0,
                0.8,
                0.5,
                value(0.5, 1.0, MEN),
                0.52,
                BEST_TOTAL_VALUE,
            ),
            (
                "gender",
                1,
                0.5,
                0.75,
                1.0,
                0.5,
                value(0.5, 0.75, WOMEN),
                0.52,
                BEST_TOTAL_VALUE,
            ),
        ],
    ),
    "reweighted_value_thresholds": (
        "true",
        [
            ("gender", 0, 0.52, 1.0, 0.5, 0.2465, 0.2535, 0.52, 0.2535),
            ("gender", 1, 0.5, WOMEN / 0.7535, 1.0, 0.7535, 0.2465, 0.52, 0.2535),
        ],
    ),
    "operating_points": (
        "cls = 0",
        [
            ("gender", 0, "threshold", 0.4, 0.8, 0.8, 0.625),
            ("gender", 0, "precision", 0.0, 0.625, 1.0, 1.0),
            ("gender", 0, "recall", 0.26, 0.8, 0.8, 0.625),
            ("gender", 0, "volume", 0.52, 1.0, 0.8, 0.5),
        ],
    ),
    "confusion_by_threshold": (
        "cls = 1 and threshold_pct in (50, 80)",
        [
            ("gender", 1, pct, outcome, count)
            for pct, counts in [(50, (2, 1, 0, 1)), (80, (0, 0, 2, 2))]
            for outcome, count in zip(("tp", "fp", "fn", "tn"), counts)
        ],
    ),
    "segment_coverage": (
        "true",
        [("gender", cls, 2, 50.0, 2, 50.0, 50.0) for cls in (0, 1)],
    ),
    "threshold_inventory_tradeoff": (
        "threshold_pct in (29, 30, 60, 70)",
        [
            ("young", *row)
            for row in [
                (29, 2 / 3, 1.0, 2),
                (30, 0.5, 0.5, 2),
                (60, 0.5, 0.5, 1),
                (70, 0.0, 0.0, 0),
            ]
        ],
    ),
    "threshold_gain_report": (
        "row_name = '1'",
        [
            ("young", "tuned", "1", 0.3, 2 / 3, 1.0, 0.8, 2, 0.8),
            ("young", "balanced", "1", 0.5, 1.0, 0.5, 2 / 3, 2, 2 / 3),
        ],
    ),
    "score_calibration": (
        "snapshot_role = 'testing' and band in (2, 3, 7)",
        [
            ("young", "testing", 2, 0, 0, None, None, 1.1 / 3),
            ("young", "testing", 3, 1, 1, 0.3, 1.0, 1.1 / 3),
            ("young", "testing", 7, 2, 1, 0.7, 0.5, 1.1 / 3),
        ],
    ),
    "audience_funnel": (
        "true",
        [
            ("young", 1, 1, 5, 3, 2, 1, 60.0),
            ("young", 2, 2, 5, 4, 3, 2, 80.0),
            ("idle", 1, 3, 0, 0, 0, 0, None),
        ],
    ),
    "audience_churn": ("true", [("young", 1, 0, 1, 1), ("young", 2, 1, 1, 0)]),
    "audience_coverage_report": ("true", [("young", 2, 50.0, 4, 80.0, 2, 50.0)]),
    "audience_overlap_matrix": (
        "first_category < 3",
        [
            (1, 2, 1, 1, 100.0),
            (2, 1, 1, 3, 100 / 3),
            (1, 3, 0, 1, 0.0),
            (2, 3, 0, 1, 0.0),
        ],
    ),
    "audience_on_target_rate": (
        "true",
        [
            ("young", 1, 3, 2, 2 / 3, 0.5),
            ("young", 2, 1, 0, 0.0, 0.5),
            ("idle", 3, 0, 0, None, 0.0),
        ],
    ),
    "audience_click_reach": ("true", [(1, DAY, 2, 5, 1.0), (2, DAY, 1, 2, 1.0)]),
    "audience_top_sites": (
        "true",
        [
            *[(1, 1, "y.test", 2, 2), (1, 2, "x.test", 1, 2), (1, 3, "z.test", 1, 1)],
            *[(2, 1, "y.test", 1, 1), (2, 2, "z.test", 1, 1)],
        ],
    ),
    "campaign_health": (
        "true",
        [("young", 4, 4, 3, 2, date(2019, 4, 13)), ("idle", 1, 0, 0, 0, None)],
    ),
    "training_funnel": (
        "true",
        [("young", "training", 5, 4, 3, 2), ("idle", "training", 5, 4, 3, 0)],
    ),
    "snapshot_readiness": (
        "day(calendar_date) in (17, 18)",
        [
            (date(2019, 4, 17), DAY, 5, 0, 4, False, True),
            (date(2019, 4, 18), date(2019, 4, 16), 0, 0, 0, False, False),
        ],
    ),
    "label_distribution": (
        "true",
        [("young", 1, 2, 0.4, 2), ("young", 0, 3, 0.6, 2), ("idle", 0, 5, 1.0, 4)],
    ),
    "gender_age_counts": (
        "true",
        [(0, 1, 1, 1 / 3), (1, 1, 1, 1 / 3), (1, 4, 1, 1 / 3)],
    ),
    "label_conflicts": ("true", [("a", 2, 20, 20, 49)]),
    "identity_coverage": ("true", [(DAY, 4, 2, 1, 2)]),
    "supplier_label_agreement": (
        "attribute = 'gender'",
        [
            (DAY, "training", "gender", supplied, actual, 1, 0.25, agrees)
            for supplied, actual, agrees in [
                (0, 0, True),
                (0, 1, False),
                (1, 1, True),
                (None, None, None),
            ]
        ],
    ),
    "feature_drift": (
        "feature in ('td_read_doc', 'aff_fem')",
        [
            (DAY, DAY, "td_read_doc", 4, 4, 1, 1, 5 / 3, 8 / 3, 2 / 3),
            (DAY, DAY, "aff_fem", 4, 4, 0, 0, 0.0, 0.0, 0.0),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_matches_hand_computed_rows(spark, folder, name):
    condition, expected = EXAMPLES[name]
    assert_rows_equal(get_all_plans()[name](spark, folder).filter(condition), expected)


def test_release_skips_unassigned_and_unmapped_users_and_applies_conversion_factor(
    spark, folder, workspace
):
    released_df = release_demographic_segments(spark, folder, output_dir=workspace.root)
    assert_rows_equal(
        released_df.drop("task"),
        [("a", 1, "A"), ("b", 1, "A"), ("c", None, "C"), ("d", 0, None)],
    )
    assert read_gzip_lines(workspace.output("segments").path()) == ["A 1", "A 1"]
    assert_rows_equal(
        workspace.reports.read("segments/row_counts"), [("gender", 4, 1, 1)]
    )
    half_conversion_df = release_demographic_segments(spark, folder, conversion=0.5)
    assert_rows_equal(
        half_conversion_df.select("user_id", "segment").dropna(), [("d", 0)]
    )
