"""Test benchmark decontamination against SQL and brute-force references."""

import re

import pytest
from pyspark.sql.functions import col

from reachmill.llm import queries, queries_sql
from reachmill.llm.bloom_cascade import BloomFilter
from reachmill.llm.decontamination import drop_contaminated, find_benchmark_overlap
from reachmill.operators.scaling import create_local_table
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    make_edge_case_documents,
    generate_random_texts,
    tokenize_on_whitespace,
)
from tests.support import assert_rows_equal


def benchmark(spark, items):
    return create_local_table(spark, items, "item_id long, text string")


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(tokenize_on_whitespace(text))
    )


def brute_force_overlap(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        ngram_size = min(len(item), 10)
        ngrams = [
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
            if ngram_size
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir),
        queries_sql.BENCHMARK_OVERLAP,
        data_dir,
    )


@pytest.mark.parametrize(
    "settings", [{}, {"shingle_words": 2, "max_broadcast_bytes": 0}]
)
def test_overlap_matches_brute_force(spark, settings):
    texts = [
        *generate_random_texts(0, 150, ["a", "B,", "b_a"], 30),
        "É x",
        "é x y",
        "q",
        "x",
    ]
    items = list(
        enumerate(
            [
                *generate_random_texts(1, 14, ["A.", "b"], 16),
                "É-X",
                "Q",
                "x y z",
                "?!",
                None,
            ]
        )
    )
    overlap_df = find_benchmark_overlap(
        documents(spark, texts), benchmark(spark, items), **settings
    )
    assert_rows_equal(
        overlap_df.drop("row_key"),
        [
            (doc_id, *brute_force_overlap(text, items))
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(1_000_000, 100), (4_096, 12_000)]
)
def test_bloom_filter_respects_size_limit_with_no_false_negatives(
    spark, max_bytes, most_strangers
):
    keys = spark.range(60_000).select(
        (col("id") < 10_000).alias("listed"), col("id").cast("string").alias("key")
    )
    bloom_filter = BloomFilter.within(keys.filter("listed"), max_bytes)
    positive_counts = dict(
        keys.filter(bloom_filter.admits(col("key"))).groupBy("listed").count().collect()
    )
    assert 8 * len(bloom_filter.words) <= max_bytes
    assert (
        positive_counts[True] == 10_000
        and positive_counts.get(False, 0) < most_strangers
    )


def test_edge_cases(spark):
    passage = " ".join(f"w{number}" for number in range(40_000, 40_012))
    docs = make_edge_case_documents(spark)
    items = benchmark(
        spark, [(1, passage), (1, passage), (None, "Row twice"), (2, None)]
    )
    assert_rows_equal(
        find_benchmark_overlap(docs, items).drop("row_key"),
        [
            *((doc_id, 0, 0, []) for doc_id in (1, 2, 3)),
            *[(4, 120_000, 24, ["1"]), (5, 5, 0, []), (None, 4, 0, [])],
            *[(5, 5, 2, []), (5, 5, 2, []), (None, 5, 2, [])],
        ],
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and clean_df.count() == 5


def test_empty_documents_or_benchmark(spark):
    assert find_benchmark_overlap(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert_rows_equal(
        find_benchmark_overlap(documents(spark, ["a"]), benchmark(spark, [])).drop(
            "row_key"
        ),
        [(0, 1, 0, [])],
    )
