"""Cluster tests for the corpus operators: no unintended Python UDFs, skew handling and fault recovery."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from reachmill.llm import queries
from reachmill.llm.exact_dedup import find_copies
from reachmill.llm.lm_scoring import score_texts
from reachmill.llm.mixing import mix_sources
from tests.support import get_final_plan, collect_sorted_rows
from tests.test_executor_loss import drop_half_of_shuffle_outputs

NATIVE_ONLY_QUERIES = (
    queries.exact_copies,
    queries.benchmark_overlap,
    queries.mixed_corpus,
)
SCORE_IN_SMALL_BLOCKS = partial(score_texts, block_bytes=250_000)


@pytest.mark.parametrize("query", [*NATIVE_ONLY_QUERIES, queries.language_model_scores])
def test_partial_recomputation_returns_same_rows(cluster, data_root, query):
    result = query(cluster, str(data_root / "sf0.001"))
    checksum = result.agg(count("*"), F.sum(F.hash("*")))
    baseline = checksum.collect()
    assert drop_half_of_shuffle_outputs(cluster) > 0
    assert checksum.collect() == baseline
    forbidden_operators = (
        "Cartesian|NestedLoop|Python|Arrow"
        if query in NATIVE_ONLY_QUERIES
        else "Cartesian|NestedLoop"
    )
    assert not re.search(forbidden_operators, get_final_plan(checksum))


@pytest.mark.parametrize(
    ("operator", "hot_id", "most_rows"),
    [
        (mix_sources, "7", 2_500),
        (SCORE_IN_SMALL_BLOCKS, "null", 7_500),
        (find_copies, "null", 5_000),
    ],
)
def test_hot_key_is_spread_across_partitions(cluster, operator, hot_id, most_rows):
    """Mixing spreads rows evenly over 32 tasks, and scoring over its blocks. Join salts are hashed, so a few share a task."""
    docs = cluster.range(0, 60_000, 1, 3).selectExpr(
        f"if(id < 20000, {hot_id}, id) as doc_id",
        "if(id < 20000, 'the same text', concat('text ', id)) as text",
        "'web' as source",
        "true as training",
    )
    task_rows = operator(docs).select(
        spark_partition_id().alias("task"), F.hash("*").alias("content")
    )
    partition_sizes = [
        size
        for _, size, _ in collect_sorted_rows(
            task_rows.groupBy("task").agg(count("*"), F.max("content"))
        )
    ]
    assert sum(partition_sizes) == pytest.approx(60_000, rel=0.02)
    assert max(partition_sizes) < most_rows
