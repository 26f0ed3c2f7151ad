"""Tests for column expressions, using hand-computed boundary cases."""

import math
import zlib
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from reachmill.functions import ages, ids, measures, probabilities, text
from reachmill.operators.grids import CAMPAIGN_GRID, CLASS_GRID, COARSE_GRID
from reachmill.operators.scaling import create_local_table
from tests.support import NAN


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="string"):
        df = create_local_table(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression(col("x"))).collect()]

    return evaluate


def test_age_uses_average_year_length_at_birthday_boundary(apply):
    expected_ages = {
        "2000-08-30": 17,
        "2000-08-29": 18,
        "2000": 18,
        "2018-08-31": -1,
        "2031": -13,
    }
    assert apply(lambda x: ages.age_as_of(x, date(2018, 8, 30)), expected_ages) == list(
        expected_ages.values()
    )


def test_age_is_null_for_invalid_birth_dates(apply):
    birth_dates = [
        "1990-02-30",
        "n/a",
        "",
        None,
        " 1990",
        "1990\n",
        "１９９０",
        "1990.0",
        "1990-1-1",
        "90",
    ]
    assert apply(lambda x: ages.age_as_of(x, date(2019, 4, 15)), birth_dates) == [
        None
    ] * len(birth_dates)
    assert set(apply(ages.birth_kind, birth_dates)) == {"invalid"}


def test_age_groups_include_their_upper_bound(apply):
    assert apply(ages.age_group, [17, 18, 24, 25, 54, 55, -3, None], "int") == [
        0,
        1,
        1,
        2,
        4,
        5,
        0,
        None,
    ]


def test_in_age_range_supports_open_ranges_and_propagates_nulls(apply):
    assert apply(lambda x: ages.in_age_range(x, 22), [21, 22, 500, None], "int") == [
        0,
        1,
        1,
        None,
    ]
    assert apply(lambda x: ages.in_age_range(x, 0, 22), [-1, 0, 22, 23], "int") == [
        0,
        1,
        1,
        0,
    ]


def test_parse_age_range(apply):
    malformed = ["50+", "1-2-3", "18 -25", "1000-1", "-5", "18-25:", None]
    parsed = apply(
        ages.parse_age_range, ["18-25", "tier:a:045-54", "47-33", *malformed]
    )
    assert list(map(tuple, parsed)) == [
        (18, 25),
        (45, 54),
        (47, 33),
        *[(None, None)] * len(malformed),
    ]


def test_split_handles_signed_and_non_numeric_ids(apply):
    non_numeric_ids = ["anon-1", "+5", " 7", "", "9223372036854775808", "é"]
    buckets = apply(
        ids.split_bucket,
        ["79", "80", "-7", "-21", "-9223372036854775808", "007", *non_numeric_ids],
    )
    assert buckets == [
        79,
        80,
        93,
        79,
        92,
        7,
        *(zlib.crc32(value.encode()) % 100 for value in non_numeric_ids),
    ]
    assert apply(ids.split_side, [0, 79, 80], "int") == ["train", "train", "test"]


def test_site_of_strips_www_prefix(apply):
    normalized = {
        "www.a.test": "a.test",
        "www2.a.b.c": "a.b.c",
        "www.www.a.test": "www.a.test",
        "www..": ".",
    }
    unchanged = ["www.test", "wwwx.a.test", "WWW.a.test", "", None]
    assert apply(text.site_of, [*normalized, *unchanged]) == [
        *normalized.values(),
        *unchanged,
    ]


def test_strip_extension(apply):
    expected_stems = {
        "a.csv": "a",
        "a.b.c": "a.b",
        ".a": ".a",
        "..a.b": "..a",
        "a.": "a",
        "...": "...",
        "a": "a",
    }
    assert apply(text.strip_extension, expected_stems) == list(expected_stems.values())


def test_valid_mean_ignores_invalid_probabilities_in_short_and_long_arrays(apply):
    arrays = [
        [0.25, None, NAN, 0.75, -1.0],
        [1.0] * 6 + [0.0, 0.0, 2.0],
        [NAN],
        [],
        None,
    ]
    assert apply(lambda _: probabilities.valid_mean("x"), arrays, "array<double>") == [
        0.5,
        0.75,
        None,
        None,
        None,
    ]


def test_is_probability_vector(apply):
    invalid = [[0.5], [0.5, None], [0.5, NAN], [-1.0, 0.5], [0.5, 1.5], [], None]
    is_valid = apply(
        lambda x: probabilities.is_probability_vector(x, lit(2)),
        [[0.0, 1.0], *invalid],
        "array<double>",
    )
    assert list(map(bool, is_valid)) == [True] + [False] * len(invalid)


def test_most_probable_breaks_ties_by_lowest_class(apply):
    assert apply(
        probabilities.most_probable, [[0.4, 0.4, 0.2], [0.2, 0.4, 0.4]], "array<double>"
    ) == [0, 1]


def test_count_above_excludes_probabilities_equal_to_threshold(apply):
    counts = apply(
        lambda x: probabilities.count_above(x, [0.5, 0.5]),
        [[0.5, 0.5], [0.6, 0.4]],
        "array<double>",
    )
    assert counts == [0, 1]


def test_wilson_intervals(apply):
    def compute_interval(proportion, n):
        return apply(
            lambda x: array(*measures.wilson_bounds(x, lit(n))), [proportion], "double"
        )[0]

    assert compute_interval(0.5, 100) == pytest.approx([0.403830, 0.596170], abs=1e-6)
    assert compute_interval(0.0, 10) == [0.0, pytest.approx(0.277540, abs=1e-6)]
    assert compute_interval(1.0, 13)[1] == 1.0


def test_business_value(apply):
    values = apply(
        lambda x: measures.business_value(x, lit(0.75), lit(0.5)), [0.4], "double"
    )
    assert values == [pytest.approx(0.2)]


@pytest.mark.parametrize("grid", [CAMPAIGN_GRID, CLASS_GRID, COARSE_GRID])
def test_highest_passed_is_exact_at_threshold_boundaries(apply, grid):
    scores = [
        math.nextafter(pct / 100, towards)
        for pct in range(101)
        for towards in (0, pct / 100, 1)
    ]

    def expected_highest_passed(p):
        passed = [
            pct
            for pct in grid.points
            if p > pct / 100 or (p == pct / 100 and not grid.strict)
        ]
        return max(passed, default=grid.first - grid.step)

    assert apply(grid.highest_passed, scores, "double") == [
        expected_highest_passed(p) for p in scores
    ]
