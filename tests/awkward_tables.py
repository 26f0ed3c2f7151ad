"""Generators for small input tables of edge-case values. All data is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from reachmill.functions.features import FEATURES
from tests.support import NAN, write_tables

INFINITY = float("inf")
DAYS = [date(2019, 4, day) for day in range(12, 17)]
EDGE_CASE_NAMES = [
    "a#1",
    "A#1",
    "50% off",
    "x.y.csv",
    "x.y",
    ".hidden",
    "..dots.txt",
    "crème/é",
    "007",
    "_lead",
    "q=1:2",
    "",
]
USER_IDS = [str(number) for number in range(-12, 12)] + [
    "",
    " 7",
    "007",
    "anon",
    'q"t',
    "a,b",
    "9" * 20,
    "+5",
    "#1",
]
BROWSER_IDS = [
    "b1",
    "B1",
    "b2",
    "00",
    "0",
    "é",
    'q"',
    '"q',
    "#x",
    "a,b",
    "t\tb",
    "back\\slash",
    "null",
]
BIRTH_DATES = [
    *(
        "1990",
        "1975",
        "1985",
        "2001",
        "1997-04-15",
        "1997-04-16",
        "2000-02-29",
        "1960-12-31",
        "0001",
        "2031",
    ),
    *(
        "1900-02-29",
        "1990\n",
        " 1990",
        "1990-1-1",
        "1990-01-01T",
        "１９９０",
        "",
        "n/a",
        'a "b"',
        None,
    ),
]
PROBABILITIES = [
    0.0,
    1.0,
    0.5,
    0.5,
    0.2,
    0.21,
    0.29,
    0.57,
    0.58,
    0.72,
    0.45,
    0.4,
    0.6,
    0.125,
    0.875,
]
HOSTNAMES = [
    "www.a.test",
    "a.test",
    "www2.a.test",
    "WWW.a.test",
    "www.test",
    "www..",
    "www.www.a.test",
    "",
    "é.test",
    None,
]


def _campaigns(rng):
    age_ranges = [
        ["30-44"],
        ["x:18-22", "28-29"],
        ["0-999"],
        [],
        ["44-30"],
        ["18-22", None],
        ["1-2-3"],
        None,
        None,
    ]
    for index, name in enumerate(EDGE_CASE_NAMES):
        is_valid = index < 5
        yield {
            "campaign": name,
            "start_date": rng.choice(["2019-04-01", "2019-05-01", "2019-4-1", None]),
            "end_date": (
                "2019-04-30"
                if is_valid
                else rng.choice(["2019-04-15", "2019-04-14", "2019-04-31"])
            ),
            "is_runnable": index < 4 or rng.choice([True, False, None]),
            "cate_id": (
                str(index)
                if is_valid
                else rng.choice(["0012", "1234567890", "12\n", None])
            ),
            "cate_id2": rng.choice(["90", "91", "0", "00", "x", None]),
            "metric": rng.choice(
                ["f1_score", "precision", "recall", "accuracy", "Recall", None]
            ),
            "age_range": (
                age_ranges[index] if index < len(age_ranges) else rng.choice(age_ranges)
            ),
            "low_age": rng.choice(["20", "a:20", None]),
            "high_age": "40",
        }


def _audience_lines(rng):
    def make_lines(separator):
        return [
            f"{rng.choice(BROWSER_IDS)}{separator}{rng.choice(['1', '02', '3', '90'])}"
            for _ in range(12)
        ]

    file_factories = [
        lambda: make_lines(" "),
        lambda: [*make_lines(" "), "", None, " 5"],
        lambda: make_lines(" "),
        lambda: [None],
        lambda: [" 5", ""],
        lambda: [
            *make_lines(" "),
            rng.choice(["b 1\n", "b  1", "b 1 ", "b x", "b", "b 1234567890", "b -1"]),
        ],
        lambda: [
            "browser_id\tcategory_id",
            *make_lines("\t"),
            "",
            None,
            "a b\t1",
            "\t1",
            "browser_id\tcategory_id",
        ],
        lambda: [None, "browser_id\tcategory_id", *make_lines("\t")],
    ]
    for campaign in [*rng.sample(EDGE_CASE_NAMES, 9), "x", "..dots", "stray"]:
        for day in rng.sample(DAYS, 2):
            yield from (
                (campaign, day, 3 * index - 4, text)
                for index, text in enumerate(rng.choice(file_factories)())
            )


def _generate_class_scores(rng):
    for _ in range(300):
        task = rng.choice(["gender", "age", "age", "income"])
        num_classes = rng.choice([2 if task == "gender" else 6] * 9 + [1])
        values = PROBABILITIES * 8 + [1 / 6, None, NAN, -1.0, INFINITY]
        probs = rng.choice(
            [[rng.choice(values) for _ in range(num_classes)]] * 12 + [None, []]
        )
        flags = rng.choice(
            [None, [0, 1], [rng.choice([0, 0, 1, None]) for _ in range(6)]]
        )
        weight = rng.choice([1.0, 0.5, 2.25, 0.0, -1.0, None, NAN, INFINITY])
        yield rng.choice(USER_IDS), task, probs, flags, rng.choice(
            [0, 1, 1, 2, 3, 4, -1, 6, None]
        ), weight


def _user_features(rng):
    for day in DAYS[2:]:
        for role in ("training", "testing", "demographic", "other role"):
            for user_id in rng.sample(USER_IDS, 20):
                features = dict.fromkeys(FEATURES, 0.0) | {
                    name: rng.random() for name in rng.sample(FEATURES, 9)
                }
                for name in (
                    "td_read_doc",
                    "aff_num_g",
                    "aff_num_a",
                    "aff_mal",
                    "td_t_3",
                ):
                    features[name] = rng.choice([4.0, 3.0, 0.0, -2.0] * 8 + [None, NAN])
                row = (
                    user_id,
                    day,
                    role,
                    rng.choice([0, 1, None]),
                    rng.choice([0, 1, 2, 5, 6, None]),
                    *features.values(),
                )
                yield from [row] * rng.choice([1, 1, 2])


def _generate_trials(rng):
    def make_description(**params):
        return json.dumps({"hyperparameters": {"model_init_params": params}})

    valid_json = make_description(
        learning_rate=0.0071, num_leaves=12, min_data_in_leaf=52
    )
    descriptions = [
        valid_json,
        make_description(learning_rate=1, num_leaves=9, min_data_in_leaf=62),
        make_description(learning_rate=7e-05, num_leaves=9, min_data_in_leaf=62),
        make_description(learning_rate="0.01", num_leaves=9, min_data_in_leaf=62),
        make_description(learning_rate=0.01, num_leaves=9.0, min_data_in_leaf=62),
        make_description(learning_rate=0.01, num_leaves=True, min_data_in_leaf=62),
        make_description(learning_rate=0.01, num_leaves=9),
        *(valid_json[:-1], f"{valid_json} trailing", f"[{valid_json}]", "", None),
    ]
    for index, description in enumerate(descriptions):
        yield f"best-{index}", EDGE_CASE_NAMES[index], 0.9, description
        yield f"other-{index}", EDGE_CASE_NAMES[index], rng.choice(
            [0.9, 0.5, NAN, None]
        ), valid_json


def write_awkward_tables(folder, seed=1):
    rng = random.Random(seed)

    def make_timestamp(day):
        return datetime(day.year, day.month, day.day) + timedelta(
            hours=rng.choice([0, 47.999, 48, 200])
        )

    def make_fold_probs():
        values = PROBABILITIES * 2 + [None, NAN, 1.5]
        return rng.choice(
            [None, []]
            + [[rng.choice(values) for _ in range(size)] for size in (1, 1, 1, 5, 5, 7)]
        )

    roles = ("training", "testing", "demographic")
    return write_tables(
        folder,
        campaigns=_campaigns(rng),
        audience_lines=_audience_lines(rng),
        class_scores=_generate_class_scores(rng),
        user_features=_user_features(rng),
        tuning_trials=_generate_trials(rng),
        click_log=[
            (
                rng.choice([*BROWSER_IDS, "", None]),
                day,
                make_timestamp(day),
                rng.choice(HOSTNAMES),
                rng.choice(["/", "", None]),
            )
            for day in rng.choices(
                [date(2019, 3, 31), date(2019, 4, 1), date(2019, 4, 7), *DAYS[2:4]],
                k=900,
            )
        ],
        demographics=[
            (
                line_no,
                rng.choice([*USER_IDS, None]),
                rng.choice([0, 1, 2, 2, 7, -1, None]),
                rng.choice(BIRTH_DATES),
            )
            for line_no in rng.sample(range(-50, 500), 120)
        ],
        identity_map=[
            (
                user_id,
                rng.choice([*BROWSER_IDS, "", "two words", "line\nbreak"])
                + rng.choice(["", "|x", "|x|y"]),
            )
            for user_id in USER_IDS[3:]
        ],
        fold_scores=[
            (
                rng.choice([*EDGE_CASE_NAMES[:3], *EDGE_CASE_NAMES]),
                day,
                rng.choice(roles),
                rng.choice(USER_IDS),
                make_fold_probs(),
            )
            for day in rng.choices(DAYS, weights=[1, 1, 20, 60, 1], k=1500)
        ],
        model_versions=[
            (
                name,
                day,
                rng.choice([5, 5, 5, 4]),
                rng.choice([0.5, 0.45, 0.25, 0.0, 1.0, None, NAN, 1.5]),
            )
            for name in EDGE_CASE_NAMES
            for day in DAYS
        ],
        status_log=[
            {
                "campaign": rng.choice([*EDGE_CASE_NAMES[:4], "retired"]),
                "run_date": day,
                "logged_at": make_timestamp(day),
                "campaign_type": "Model",
                "status": rng.choice([0, 1, None]),
                "active": rng.choice([0, 1]),
            }
            for day in rng.choices(DAYS, k=90)
        ],
        uid_lists=[
            (
                rng.choice(["newsletter", "Newsletter", "a/b", "", "01"]),
                rng.choice([*BROWSER_IDS, " b1", "", None]),
            )
            for _ in range(60)
        ],
    )
