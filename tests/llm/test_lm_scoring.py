"""Test the n-gram automaton's scores against the smoothing formula, and the unigram model against SQL."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reachmill.llm import queries, queries_sql
from reachmill.llm.lm_scoring import PRIOR_STRENGTH, score_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    make_edge_case_documents,
    generate_random_texts,
    tokenize_on_whitespace,
)
from tests.support import assert_rows_equal

START, END = "\n", " "


class ReferenceModel:
    """Interpolated n-gram model computed directly from the formula, without automaton states or failure arcs."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for tokens in ((START, *tokenize_on_whitespace(text), END) for text in texts):
            self.counts.update(
                tokens[start : start + n]
                for n in range(1, order + 1)
                for start in range(len(tokens) - n + 1)
            )
        self.words = {
            ngram[0]: count
            for ngram, count in self.counts.items()
            if len(ngram) == 1 and ngram != (START,)
        }
        self.total = sum(self.words.values())

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.total + 0.5 * (len(self.words) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        prior = PRIOR_STRENGTH * math.sqrt(max(context_count, 1))
        return (self.counts[ngram] + prior * self.chance(ngram[1:])) / (
            context_count + prior
        )

    def scores(self, text):
        tokens = (START, *tokenize_on_whitespace(text), END)
        ngrams = [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        unigram_score, ngram_score = (
            sum(math.log10(self.chance(ngram[-n:])) for ngram in ngrams)
            for n in (1, self.order)
        )
        return (
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            self.total,
            unigram_score,
            ngram_score,
        )


def test_query_matches_unigram_sql_and_beats_unigram_on_held_out_texts(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir)
    assert_matches_sql(scores, queries_sql.UNIGRAM_SCORES, data_dir)
    unigram_score, ngram_score = (
        scores.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert unigram_score < ngram_score < 0


@pytest.mark.parametrize(("order", "max_fan_out"), [(1, 100), (3, 100), (4, 3)])
def test_scores_match_reference_across_orders_and_fan_outs(spark, order, max_fan_out):
    texts = [
        *generate_random_texts(order, 40, ["a", "A", "b", "c", "É", "é", "d\te"], 400),
        "a unseen b",
        "b",
    ]
    docs = documents(spark, texts).withColumn("training", col("doc_id") % 4 > 0)
    model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 4], order
    )
    scored_df = score_texts(
        docs, order=order, block_bytes=2_500, max_fan_out=max_fan_out
    )
    assert_rows_equal(
        scored_df,
        [
            (doc_id, doc_id % 4 > 0, *model.scores(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel(generate_random_texts(0, 30, "abc", 6), order=3)
    for context in [(START,), (START, "a"), ("a", "b"), ("c", "unseen")]:
        assert sum(
            model.chance((*context, word)) for word in (*model.words, "unseen")
        ) == pytest.approx(1)


def test_edge_cases(spark):
    training_flags = [row[0] is not None and row[0] > 1 for row in EDGE_CASE_ROWS]
    model = ReferenceModel(
        [
            row[1]
            for row, is_training in zip(EDGE_CASE_ROWS, training_flags)
            if is_training
        ],
        order=3,
    )
    scored_df = score_texts(
        make_edge_case_documents(spark).withColumn("training", col("doc_id") > 1)
    )
    assert_rows_equal(
        scored_df,
        [
            (row[0], is_training, *model.scores(row[1]))
            for row, is_training in zip(EDGE_CASE_ROWS, training_flags)
        ],
    )


def test_no_training_rows_and_empty_input(spark):
    held_out_df = documents(spark, ["a b"]).withColumn("training", lit(False))
    assert_rows_equal(score_texts(held_out_df), [(0, False, 3, 0, 0, 0.0, 0.0)])
    assert score_texts(held_out_df.limit(0)).collect() == []
