"""Tests for URL filtering against reference SQL and hand-written cases, and for Bloom filter cascade accuracy."""

import pytest
from pyspark.sql.functions import col, count_if

from reachmill.llm import queries, queries_sql
from reachmill.llm.bloom_cascade import build_cascade
from reachmill.llm.url_filter import apply_url_rules
from reachmill.operators.scaling import create_local_table
from tests.llm.corpus import assert_matches_sql
from tests.support import assert_rows_equal, get_final_plan

RULES = [
    ("org", "/", "allow"),
    ("org", "/", "allow"),
    ("Shop.org", "/a", "block"),
    ("org", "/abcdefgh", "allow"),
    ("both.net", None, "allow"),
    ("both.net", "", "block"),
    (None, "/", "block"),
    ("net", "x", "block"),
    ("net", "/", None),
]

# Each case is a synthetic URL followed by its expected host, path, rule, verdict and blocklist flag.
CASES = [
    (
        "https://WWW.shop.ORG/about?x=/#y",
        "www.shop.org",
        "/about",
        "shop.org/a",
        "block",
        False,
    ),
    (
        "http://shop.org/abcdefghi",
        "shop.org",
        "/abcdefghi",
        "org/abcdefgh",
        "allow",
        False,
    ),
    ("http://myshop.org/a", "myshop.org", "/a", "org/", "allow", False),
    ("http://shop.org/A", "shop.org", "/A", "org/", "allow", False),
    ("http://shop.org?next=http://x/a", "shop.org", "", None, "allow", False),
    ("http://shop.org:80/a", "shop.org:80", "/a", None, "allow", False),
    ("http://both.net", "both.net", "", "both.net", "block", False),
    ("ftp://É.spam.net/\n", "É.spam.net", "/\n", None, "block", True),
    ("http://nospam.net/", "nospam.net", "/", None, "allow", False),
    (
        "http://spam.org/" + "x" * 100_000,
        "spam.org",
        "/" + "x" * 100_000,
        "org/",
        "allow",
        True,
    ),
    *[(url, "", "", None, "allow", False) for url in (None, None, "", "shop.org/a")],
]


def judge(spark, urls, rules, blocked_domains, **settings):
    return apply_url_rules(
        create_local_table(
            spark,
            [("own", url, "old") for url in urls],
            "keys string, url string, host string",
        ),
        create_local_table(spark, rules, "host string, path string, verdict string"),
        create_local_table(spark, zip(blocked_domains), "domain string"),
        **settings,
    )


def test_url_verdicts_match_sql_without_join(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_matches_sql(verdicts_df, queries_sql.URL_RULES, data_dir)
    assert not any(
        node in get_final_plan(verdicts_df) for node in ("Join", "Exchange", "Python")
    )
    unmatched_df = (
        verdicts_df.filter("rule is null")
        .select(col("host").contains("-"), "verdict")
        .distinct()
    )
    assert_rows_equal(unmatched_df, [(True, "block"), (False, "allow")])


@pytest.mark.parametrize("settings", [{}, {"max_cascade_bytes": 0}])
def test_cascade_and_join_strategies_return_expected_verdicts(spark, settings):
    verdicts_df = judge(
        spark,
        [case[0] for case in CASES],
        RULES,
        ["SPAM.net", "spam.org", None, ""],
        **settings,
    )
    assert_rows_equal(verdicts_df, [("own", *case) for case in CASES])


def test_handles_empty_inputs(spark):
    assert_rows_equal(
        judge(spark, ["a://b/c"], [], []),
        [("own", "a://b/c", "b", "/c", None, "allow", False)],
    )
    assert judge(spark, [], RULES, []).isEmpty()


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = build_cascade(universe_df.filter("id % 7 = 0"), universe_df)
    is_member = col("id") % 7 == 0
    in_first_level = cascade.levels[0].admits(col("key"))
    in_cascade = cascade.contains(col("key"))
    error_counts = universe_df.agg(
        count_if(in_first_level != is_member), count_if(in_cascade != is_member)
    ).first()
    assert len(cascade.levels) > 3 and error_counts[0] > 100 and error_counts[1] == 0
