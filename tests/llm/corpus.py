"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
import string
import zlib
from pathlib import Path

import duckdb

from reachmill.operators.scaling import create_local_table
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG_TEXT = " ".join(f"w{number % 50_021}" for number in range(120_000))

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "doc",
    "digest",
    "size",
    "score",
    "kept",
    "words",
    "count",
    "lot",
    "join_salt",
    "a.b",
)

EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, None, 0),
    (3, " \t\n", "en", "web", 3),
    (4, LONG_TEXT, "en", "books", len(LONG_TEXT)),
    (5, "the same row twice over", "en", "web", 23),
    (5, "the same row twice over", "en", "web", 23),
    (5, "another text under that id", "en", None, 26),
    (None, "the same row twice over", "en", "web", 23),
    (None, "Ünïcode 😀 İ\x00 text", "de", "web", 17),
]


def documents(spark, texts):
    """Create a multi-partition DataFrame of the texts, with doc IDs starting at 0."""
    return create_local_table(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    """Create a DataFrame with nulls, duplicates, a very long text and conflicting column names."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    return create_local_table(
        spark,
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows],
        f"{SCHEMA}, {extra_schema}",
    ).coalesce(2)


def tokenize_on_whitespace(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def generate_random_texts(seed, count, vocabulary, max_words):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, max_words)))
        for _ in range(count)
    ]


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame matches the DuckDB query result on the columns the query returns."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "pages", "benchmark"):
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        expected = connection.sql(sql)
        assert_rows_equal(df.select(expected.columns), expected.fetchall())
