"""Count the tokens of a unigram tokenizer with a Viterbi search, without materializing the tokens."""

import math
import os
import re
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_SYMBOL = "▁"
UNKNOWN_PENALTY = 10.0

# Piece log probabilities are never this low. Lower scores indicate a BPE model, whose scores are merge ranks.
MIN_LOG_PROBABILITY = -100.0

# Each task caches token counts per word, and clears the cache once its words exceed this many characters in total.
MAX_CACHED_CHARACTERS = 5_000_000


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def unigram_scores(tokenizer: SentencePieceProcessor) -> dict[str, float]:
    """Return the log probability of each non-special piece.

    A unigram model's scores are used as is. For a BPE model they are estimated from its ranks using Zipf's law,
    so the resulting token counts approximate the model's own but may not match exactly.
    """
    special_checks = (
        tokenizer.is_control,
        tokenizer.is_unknown,
        tokenizer.is_unused,
        tokenizer.is_byte,
    )
    piece_ids = [
        i
        for i in range(tokenizer.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = {tokenizer.id_to_piece(i): tokenizer.get_score(i) for i in piece_ids}
    if min(scores.values()) >= MIN_LOG_PROBABILITY:
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(scores, start=1)
    }


class UnigramTokenCounter:
    """Counts the pieces of the best-scoring segmentation under a SentencePiece model's `unigram_scores`.

    Follows the rules of SentencePiece's unigram encoder. Ties between paths to a position go to the one with the
    longest last piece. An out-of-vocabulary character counts as one token per UTF-8 byte if the model has byte
    fallback; otherwise a run of them counts as one token. Scores are summed per word in double precision.
    """

    def __init__(self, model_proto: bytes) -> None:
        tokenizer = SentencePieceProcessor(model_proto=model_proto)
        scores = unigram_scores(tokenizer)
        self._normalize = tokenizer.normalize
        self._byte_fallback = any(
            map(tokenizer.is_byte, range(tokenizer.get_piece_size()))
        )
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        has_multiword_pieces = any(
            SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in scores
        )
        self._split = re.compile(
            (
                ".+"
                if has_multiword_pieces
                else f"{SPACE_SYMBOL}*[^{SPACE_SYMBOL}]+|{SPACE_SYMBOL}+"
            ),
            re.DOTALL,
        ).findall
        self._counts: dict[str, int] = {}
        self._remembered = 0

    def count(self, text: str) -> int:
        """Return the number of tokens in the full text, excluding BOS and EOS tokens."""
        if self._remembered > MAX_CACHED_CHARACTERS:
            self._counts, self._remembered = {}, 0
        get_cached = self._counts.get
        return sum(
            [
                get_cached(word) or self._count_word(word)
                for word in self._split(self._normalize(text))
            ]
        )

    def _count_word(self, word: str) -> int:
        """Compute and cache the token count of one word.

        Matches are ordered by end position, then longest first, so a later match must score strictly higher to win.
        """
        best_scores = [0.0] + [-float("inf")] * len(word)
        token_counts = [0] * (len(word) + 1)
        matches = self._pieces.iter(word)
        if not self._characters.issuperset(word):
            unknown_matches = [
                (end, (0, self._unknown_score))
                for end, char in enumerate(word)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        unknown_run_end = -1
        for end, (length, score) in matches:
            start = end + 1 - (length or 1)
            if (path_score := best_scores[start] + score) > best_scores[end + 1]:
                num_tokens = 1
                if not length:
                    num_tokens = (
                        len(word[end].encode())
                        if self._byte_fallback
                        else int(unknown_run_end != start)
                    )
                    unknown_run_end = end + 1
                best_scores[end + 1], token_counts[end + 1] = (
                    path_score,
                    token_counts[start] + num_tokens,
                )
        self._counts[word] = token_counts[-1]
        self._remembered += len(word)
        return token_counts[-1]


def count_tokens(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add `n_tokens`, the `UnigramTokenCounter` count of each document's full text under a SentencePiece model.

    The model file is read on the driver and broadcast to the executors. Null and empty texts have 0 tokens. Rows
    are counted independently without a shuffle, so duplicates are kept. An existing `n_tokens` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = UnigramTokenCounter(broadcast_model.value)
        for texts in batches:
            yield pa.array(
                [counter.count(text.as_py() or "") for text in texts], pa.int64()
            )

    return docs.withColumn("n_tokens", arrow_udf(count_batches, "long")("text"))
