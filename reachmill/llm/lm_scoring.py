"""Score texts with an unpruned backoff n-gram automaton trained on the corpus.

The full model is never materialized on one machine. Texts are hash-partitioned into fixed-size blocks; each block
emits its n-gram counts, receives the corpus-wide totals, and builds only the states reachable from its own texts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, struct

from reachmill.llm.automaton import MARKER_KEYS, START, BackoffAutomaton, NgramStates
from reachmill.llm.batches import compressed, decompress_texts
from reachmill.llm.count_exchange import (
    COUNT_MESSAGE_SCHEMA,
    CountExchange,
    MergedCounts,
    build_message_table,
    unpack_totals,
)
from reachmill.llm.rows import with_distribution_hash

# A block's automaton needs about 30x the size of its texts in memory. Each text also adds a fixed overhead.
BLOCK_BYTES = 6 * 1024 * 1024
TEXT_OVERHEAD_BYTES = 32
MAX_FAN_OUT = 1_000

# Strength of smoothing toward the lower-order context; see `BackoffAutomaton`.
PRIOR_STRENGTH = 30.0

SCORES_SCHEMA = "training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    training: str = "training",
    order: int = 3,
    prior_strength: float = PRIOR_STRENGTH,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Train a `BackoffAutomaton` on all rows flagged in the `training` column, and score every row with it.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The result has one row
    per input row: `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability under the add-half unigram model) and `score` (the same under the automaton).
    `block_bytes` and `max_fan_out` only control partitioning and do not affect the scores.

    Null text is treated as empty, so it contains only the end token. Long texts are not truncated. A null training
    flag is treated as false, and IDs are passed through even if null. Duplicate rows are each counted and scored.
    Without training rows, every token maps to the single unknown word, which has probability 1. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(
        "doc_id", "text", coalesce(col(training), lit(False)).alias("training")
    )
    total_bytes = (
        texts.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + TEXT_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    exchange = CountExchange.between(
        max(math.ceil(total_bytes / block_bytes), parallelism), max_fan_out
    )

    def build_states(block: pa.Table) -> NgramStates:
        return NgramStates(
            decompress_texts(block["frame"]), block["training"].to_numpy(), order
        )

    def emit_block_counts(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        states, messages = build_states(block), []
        for length, level in states.levels():
            sorted_indices = states.by_key(level)
            messages += exchange.send(
                key[0].as_py(),
                length,
                states.keys[sorted_indices],
                states.counts[sorted_indices],
            )
        return build_message_table(messages)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        states = build_states(block)
        corpus_stats = responses["corpus"][0].as_py()
        counts = np.zeros(len(states.keys), np.int64)
        for length, level in states.levels():
            counts[states.by_key(level)] = unpack_totals(responses, length)
        automaton = BackoffAutomaton(
            states,
            counts,
            corpus_stats["tokens"],
            corpus_stats["kinds"],
            prior_strength,
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "training": block["training"],
                "n_tokens": states.lengths - 1,
                "n_known": states.text_sums(counts[states.tokens + 1] > 0),
                "train_tokens": np.full(len(block), corpus_stats["tokens"]),
                "base_score": states.text_sums(automaton.word_weights()),
                "score": states.text_sums(automaton.traverse()),
            }
        )

    block_id = pmod("lot", lit(exchange.nodes)).cast("int").alias("block")
    blocks = with_distribution_hash(texts, "lot").select(
        block_id, "doc_id", "training", compressed(col("text")).alias("frame")
    )
    responses, key_ranges = exchange.settle(
        exchange.at_nodes(blocks, "block").applyInArrow(
            emit_block_counts, COUNT_MESSAGE_SCHEMA
        )
    )
    corpus_stats = key_ranges.applyInArrow(
        _aggregate_word_totals, "tokens long, kinds long"
    ).agg(struct(F.sum("tokens").alias("tokens"), F.sum("kinds").alias("kinds")))
    responses = exchange.at_nodes(
        responses.withColumn("corpus", corpus_stats.scalar()), "asker"
    )
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {SCORES_SCHEMA}"
    return (
        exchange.at_nodes(blocks, "block")
        .cogroup(responses)
        .applyInArrow(score_block, schema)
    )


def _aggregate_word_totals(parcels: pa.Table) -> pa.Table:
    """Return the total and distinct training token counts for one key range."""
    unigrams = MergedCounts(parcels, 1)
    counts = unigrams.counts[unigrams.keys != MARKER_KEYS[START]]
    return pa.table(
        {"tokens": [int(counts.sum())], "kinds": [int(np.count_nonzero(counts))]}
    )
