"""Backoff n-gram automaton restricted to the states reachable from one block of texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from reachmill.llm.batches import (
    extend,
    hash_strings,
    ranges,
    split_words,
    start_offsets,
)

ROOT_STATE = 0

# The start and end markers are hashed from whitespace strings, which can never be words.
START, END = 0, 1
MARKER_KEYS = hash_strings(pa.array(["\n", " "]))

# Unigrams keep the full 64-bit hash. Longer n-grams dominate the shuffle, so they are truncated to 56 bits.
NGRAM_KEY_MASK = np.uint64(2**64 - 2**8)

# Tokens are split into lanes of this length and processed in lockstep, so that each step is vectorized.
TOKENS_PER_LANE = 256


class NgramStates:
    """State table for the texts' n-grams up to `order`, numbered shortest first after the empty history `ROOT_STATE`.

    `arcs[state]` encodes the state's only incoming arc as `history * alphabet + token`. `failure[state]` is the
    backoff state: the n-gram without its first token. `keys` are hashes that identify n-grams across blocks, and
    `counts` are their frequencies in the texts flagged for training. A unigram's state is its token id plus one.
    """

    def __init__(self, texts: pa.Array, training: np.ndarray, order: int) -> None:
        words = split_words(texts)
        token_keys = np.concatenate([MARKER_KEYS, hash_strings(words.vocabulary)])
        self.order, self.alphabet = order, len(token_keys)
        self.lengths = words.per_text + 2
        self.starts = start_offsets(self.lengths)
        self.tokens = np.full(self.lengths.sum(), END, np.int32)
        self.tokens[self.starts] = START
        self.tokens[ranges(self.starts + 1, words.per_text)] = words.ids + len(
            MARKER_KEYS
        )

        training_mask = np.repeat(training, self.lengths)
        self.arcs = np.array([-1])
        self.keys = np.zeros(1, np.uint64)
        self.failure = np.zeros(1, np.int32)
        self.counts = np.zeros(1, np.int32)
        self._bounds = [1]
        state_ids = np.full(len(self.tokens), ROOT_STATE)
        positions = np.arange(len(self.tokens))
        for length in range(1, order + 1):
            transitions = (
                state_ids[positions - 1] * self.alphabet + self.tokens[positions]
            )
            codes, arcs = pd.factorize(transitions, sort=length == 1)
            failure = np.empty(len(arcs), np.int32)
            failure[codes] = state_ids[positions]
            state_ids[positions] = codes + len(self.arcs)
            keys = token_keys[arcs % self.alphabet]
            if length > 1:
                keys = extend(self.keys[arcs // self.alphabet], keys) & NGRAM_KEY_MASK
            counts = np.bincount(
                codes[training_mask[positions]], minlength=len(arcs)
            ).astype(np.int32)
            self.arcs, self.keys = np.append(self.arcs, arcs), np.append(
                self.keys, keys
            )
            self.failure, self.counts = np.append(self.failure, failure), np.append(
                self.counts, counts
            )
            self._bounds.append(len(self.arcs))
            positions = positions[self.tokens[positions - length + 1] != START]

    def levels(self) -> Iterator[tuple[int, slice]]:
        """Iterate over each n-gram length and its slice of state ids."""
        return enumerate((slice(*bounds) for bounds in pairwise(self._bounds)), start=1)

    def by_key(self, level: slice) -> np.ndarray:
        """Return the state ids of a level, sorted by key."""
        return level.start + np.argsort(self.keys[level])

    def text_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, including the end marker but not the start marker."""
        return np.add.reduceat(np.where(self.tokens == START, 0, values), self.starts)


class BackoffAutomaton:
    """Weighted automaton with failure (backoff) arcs, built from the corpus-wide `counts` of the states' n-grams.

    Unigrams use add-half smoothing, `(c + 0.5) / (tokens + 0.5 * (kinds + 1))`, where `kinds` is the vocabulary
    size and the extra entry covers out-of-vocabulary words. A longer history `h` uses its backoff history `h'` as
    a Dirichlet prior (MacKay and Peto, 1995): `P(w | h) = (c(hw) + a * P(w | h')) / (c(h) + a)`, with
    `a = prior_strength * sqrt(c(h))` because frequent histories have more distinct continuations. The failure arc
    has weight `a / (c(h) + a)`, so each state's probabilities sum to one.
    """

    def __init__(
        self,
        states: NgramStates,
        counts: np.ndarray,
        tokens: int,
        kinds: int,
        prior_strength: float,
    ) -> None:
        self.states = states
        prior = prior_strength * np.sqrt(np.maximum(counts, 1))
        probs, has_arc = np.ones(len(counts)), counts > 0
        self.targets = np.arange(len(counts), dtype=np.int32)
        for length, level in states.levels():
            if length == 1:
                probs[level], has_arc[level] = (counts[level] + 0.5) / (
                    tokens + 0.5 * (kinds + 1)
                ), True
            else:
                history = states.arcs[level] // states.alphabet
                backoff_probs = probs[states.failure[level]]
                probs[level] = (counts[level] + prior[history] * backoff_probs) / (
                    counts[history] + prior[history]
                )
            if length == states.order:
                self.targets[level] = states.failure[level]
        self.failure_weights = np.log10(prior / (counts + prior))
        self.arcs = pd.Index(states.arcs[has_arc])
        self.weights, self.targets = np.log10(probs[has_arc]), self.targets[has_arc]

    def word_weights(self) -> np.ndarray:
        """Return each token's unigram log10 probability, which is the weight of its arc from the root state."""
        return self.weights[self.states.tokens]

    def traverse(self) -> np.ndarray:
        """Return each token's conditional log10 probability, computed in a single left-to-right pass.

        If a state has no arc for the next token, add its failure weight and retry from its backoff state. A state
        depends only on the last `order - 1` tokens, so overlapping the lanes by that many tokens puts each lane in
        the state where the previous one ended.
        """
        tokens = self.states.tokens
        overlap = self.states.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % TOKENS_PER_LANE), constant_values=START
        )
        lane_starts = np.arange(0, len(tokens), TOKENS_PER_LANE)
        state = np.full(len(lane_starts), ROOT_STATE)
        scores = np.zeros((overlap + TOKENS_PER_LANE, len(lane_starts)))
        for step, score in enumerate(scores):
            token = padded[lane_starts + step]
            pending = np.arange(len(lane_starts))
            while len(pending):
                arcs = self.arcs.get_indexer(
                    state[pending] * self.states.alphabet + token[pending]
                )
                matched, arcs, pending = (
                    pending[arcs >= 0],
                    arcs[arcs >= 0],
                    pending[arcs < 0],
                )
                score[matched] += self.weights[arcs]
                state[matched] = self.targets[arcs]
                score[pending] += self.failure_weights[state[pending]]
                state[pending] = self.states.failure[state[pending]]
        return scores[overlap:].T.ravel()[: len(tokens)]
