"""Test Poisson sampling against the exact distribution, and source mixing against its target proportions."""

import math
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from reachmill.llm import queries
from reachmill.llm.mixing import (
    MixtureSpec,
    mix_sources,
    poisson_inverse_cdf,
    poisson_cdf_table,
    compute_sampling_rates,
)
from reachmill.operators.scaling import create_local_table
from tests.llm.corpus import make_edge_case_documents
from tests.support import assert_rows_equal


def make_skewed_corpus(spark, num_partitions):
    source_expr = (
        "case when id % 10 < 7 then 'hot' when id % 10 < 9 then 'warm' end as source"
    )
    return spark.range(0, 30_000, 1, num_partitions).selectExpr(
        "id as doc_id", "repeat('x', 1 + id % 7) as text", source_expr
    )


def poisson_quantile(rate, probability):
    pmf = (
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(10_000)
    )
    return (
        next(count for count, cdf in enumerate(accumulate(pmf)) if cdf > probability)
        if rate
        else 0
    )


def test_poisson_inverse_cdf_matches_reference(spark):
    cases = [
        (rate, probability)
        for rate in (0.0, 1e-9, 0.3, 1.0, 7.5, 3_000.0)
        for probability in (1e-9, 0.2, 0.5, 0.9, 0.999999)
    ]
    cases_df = create_local_table(spark, cases, "rate double, draw double").withColumn(
        "table", poisson_cdf_table(col("rate"))
    )
    counts_df = cases_df.select(
        "rate", "draw", poisson_inverse_cdf(col("table"), col("draw"))
    )
    assert_rows_equal(counts_df, [(*case, poisson_quantile(*case)) for case in cases])


def test_mix_meets_target_shares_and_order_is_independent_of_partitioning(
    spark, cluster
):
    mixture = MixtureSpec({"hot": 1, "warm": 2, "absent": 9}, epochs=2)
    mixed = mix_sources(make_skewed_corpus(spark, 2), mixture).toPandas()
    chars_by_source = mixed.text.str.len().groupby(mixed.source.fillna("none")).sum()
    assert dict(chars_by_source / 240_000) == pytest.approx(
        {"hot": 0.25, "warm": 0.5, "none": 0.25}, rel=0.03
    )
    assert (
        mixed.groupby("doc_id")["copy"].nunique()
        == mixed.groupby("doc_id").n_copies.first()
    ).all()
    assert (
        mixed.shuffle_key.is_monotonic_increasing
        and abs(mixed.doc_id.corr(mixed.index.to_series())) < 0.02
    )
    assert mix_sources(make_skewed_corpus(cluster, 7), mixture).toPandas().equals(mixed)
    assert (
        not mix_sources(make_skewed_corpus(spark, 2), mixture, seed=1)
        .toPandas()
        .equals(mixed)
    )


def test_temperature_sampling_shares_are_proportional_to_sqrt_of_size(spark):
    docs = create_local_table(
        spark,
        [("a", "x" * 9), (None, "x"), ("blank", None)],
        "source string, text string",
    )
    expected = [("a", 9, 0.75, 7.5 / 9), (None, 1, 0.25, 2.5), ("blank", 0, 0.0, 0.0)]
    assert_rows_equal(compute_sampling_rates(docs, queries.TEMPERED_MIXTURE), expected)


def test_query_resamples_whole_documents(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    mixed = queries.mixed_corpus(spark, data_dir)
    assert mixed.select(docs.columns).subtract(
        docs
    ).isEmpty() and mixed.count() == pytest.approx(docs.count(), rel=0.1)


def test_edge_cases_and_empty_input(spark):
    docs = (
        make_edge_case_documents(spark)
        .where("doc_id is distinct from 4")
        .withColumn("rate", lit("old"))
    )
    mixed = mix_sources(docs, MixtureSpec(epochs=30))
    assert_rows_equal(
        mixed.drop(*mixed.columns[-5:]).distinct(),
        docs.drop("rate").distinct().collect(),
    )
    assert (
        mix_sources(docs, MixtureSpec(default_weight=0)).isEmpty()
        and mix_sources(docs.limit(0)).isEmpty()
    )
    with pytest.raises(ValueError):
        MixtureSpec({"a": -1})
