"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements the HeLI method of Jauhiainen, Lindén and Jauhiainen (2016). A word found in any language profile is
scored by its log frequency in each language. An out-of-vocabulary word is scored by the mean over its known
n-grams, at the highest order with a match. Features missing from a language get a fixed low frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    create_map,
    lit,
    log10,
    map_keys,
    pmod,
    xxhash64,
)

from reachmill.llm.batches import (
    TokenizedBatch,
    iter_chunks,
    dictionary_encode_lists,
    extend,
    hash_strings,
    ranges,
    split_words,
    start_offsets,
)
from reachmill.llm.rows import repartition_small_input
from reachmill.operators.scaling import collect_bounded
from reachmill.scratch import checkpoint

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1_000

# Sentinel n-gram length that marks whole words in the feature counts.
WHOLE_WORD_ORDER = 0


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained feature frequencies. `entries` has columns `feature`, `language` and `gain`, sorted by feature.

    A feature is the hash of a word or n-gram, and its gain is its log10 frequency minus that of a missing
    feature. `priors` holds each language's log10 share of the labelled documents.
    """

    languages: list[str]
    priors: np.ndarray
    entries: pd.DataFrame
    longest_ngram: int


def train_language_profiles(
    labelled_docs: DataFrame,
    documents_per_language: int = 20_000,
    longest_ngram: int = 5,
    min_share: float = 5e-6,
) -> LanguageProfiles:
    """Train profiles from word and n-gram counts per `lang`. Rows with a null `lang` or `text` are ignored.

    Languages with more than `documents_per_language` rows are downsampled to about that many by text hash.
    Features whose relative frequency within their language and n-gram length is below `min_share` are pruned,
    which caps the profiles at `(longest_ngram + 1) / min_share` entries per language regardless of corpus size.
    """
    labelled_docs = labelled_docs.select("lang", "text").dropna()
    doc_counts = dict(
        sorted(collect_bounded(labelled_docs.groupBy("lang").count(), MAX_LANGUAGES))
    )
    doc_count_map = create_map(
        *(lit(item) for pair in doc_counts.items() for item in pair)
    ).cast("map<string,long>")
    sample = labelled_docs.where(
        pmod(xxhash64("text"), doc_count_map[col("lang")]) < documents_per_language
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    yield from _count_features(language.as_py(), texts, longest_ngram)

    partial_counts = repartition_small_input(sample).mapInArrow(
        count_features, "lang string, length long, feature long, n long"
    )
    counts = checkpoint(
        partial_counts.groupBy("lang", "length", "feature").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
    share = col("n") / col("total")
    entries = (
        counts.join(broadcast(totals), ["lang", "length"])
        .where(share >= min_share)
        .select(
            "feature",
            (array_position(map_keys(doc_count_map), col("lang")) - 1)
            .cast("short")
            .alias("language"),
            (log10(share / min_share) + 1).cast("float").alias("gain"),
        )
    )
    sorted_entries = entries.toArrow().sort_by(
        [("feature", "ascending"), ("language", "ascending")]
    )
    priors = np.log10(
        np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    )
    return LanguageProfiles(
        list(doc_counts), priors, sorted_entries.to_pandas(), longest_ngram
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language `lang_pred` and its posterior probability `score`, using only the full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the profiles are empty.
    Texts with no known features fall back to the priors, and ties are broken by language name.
    Rows are scored independently, so duplicates are preserved. Existing columns with these names are overwritten.
    """
    prediction = _predict_language(docs, profiles)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_confidence(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.65
) -> DataFrame:
    """Keep documents whose language is identified with probability at least `min_score`. No columns are added."""
    prediction = _predict_language(docs, profiles)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED_LANGUAGE)
        & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, profiles: LanguageProfiles) -> Column:
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(vars(profiles))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _LanguageScorer(LanguageProfiles(**broadcast_profiles.value))
        for batch in batches:
            yield pa.concat_arrays(
                [scorer.judge(texts) for texts in iter_chunks(batch)]
            )

    return arrow_udf(predict, "lang_pred string, score double")("text")


def _tokenize_letter_runs(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts into lowercase runs of letters and marks. The regexes run only once per distinct token."""
    tokens = split_words(texts)
    runs = pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), r"[^\p{L}\p{M}]+")
    encoded_runs = dictionary_encode_lists(
        runs, pc.match_substring_regex(runs.flatten(), r"\p{L}")
    )
    runs_per_token = encoded_runs.per_text[tokens.ids]
    ids = encoded_runs.ids[
        ranges(start_offsets(encoded_runs.per_text)[tokens.ids], runs_per_token)
    ]
    return TokenizedBatch(
        encoded_runs.vocabulary,
        ids,
        np.bincount(tokens.owners(), runs_per_token, len(texts)).astype(np.int64),
    )


def _character_ngrams(
    words: pa.Array, max_order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, n-gram hashes) of the space-padded words for each order from 1 to `max_order`."""
    padded = (
        f" {'  '.join(words.to_numpy(zero_copy_only=False))} " if len(words) else ""
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
    )
    features = code_points
    is_letter = code_points != ord(" ")
    ngrams = [(word_indices[is_letter], features[is_letter])]
    for shift in range(1, max_order):
        features = extend(features[:-1], code_points[shift:])
        within_word = word_indices[shift:] == word_indices[:-shift]
        ngrams.append((word_indices[shift:][within_word], features[within_word]))
    return ngrams


def _count_features(
    language: str, texts: pa.Array, max_order: int
) -> Iterator[pa.RecordBatch]:
    words = _tokenize_letter_runs(texts)
    word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
    whole_words = (np.arange(len(word_counts)), hash_strings(words.vocabulary))
    for length, (word_indices, features) in enumerate(
        [whole_words, *_character_ngrams(words.vocabulary, max_order)], WHOLE_WORD_ORDER
    ):
        codes, unique_features = pd.factorize(features.view(np.int64))
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(unique_features)),
                "length": np.full(len(unique_features), length),
                "feature": unique_features,
                "n": np.bincount(
                    codes, word_counts[word_indices], len(unique_features)
                ).astype(np.int64),
            }
        )


class _LanguageScorer:
    """Scores texts against the language profiles, using a feature index built once per task."""

    def __init__(self, profiles: LanguageProfiles) -> None:
        self.profiles = profiles
        features, self.first, self.width = np.unique(
            profiles.entries["feature"], return_index=True, return_counts=True
        )
        self.features = pd.Index(features)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        words = _tokenize_letter_runs(texts)
        if self.profiles.languages:
            text_indices = words.owners()
            has_words = words.per_text > 0
            gain_sums = [
                np.bincount(text_indices, gains[words.ids], len(texts))
                for gains in self._word_gains(words.vocabulary)
            ]
            log_scores = np.stack(gain_sums, axis=1)[has_words] + self.profiles.priors
            labels[has_words] = np.array(self.profiles.languages, object)[
                log_scores.argmax(axis=1)
            ]
            scores[has_words] = 1 / np.power(
                10.0, log_scores - log_scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return each word's gain per language. Out-of-vocabulary words back off to their longest known n-grams."""
        gains, is_scored = self._mean_gains(
            np.arange(len(words)), hash_strings(words), len(words)
        )
        oov_indices = np.flatnonzero(~is_scored)
        for word_indices, features in reversed(
            _character_ngrams(words.take(oov_indices), self.profiles.longest_ngram)
        ):
            needs_backoff = ~is_scored[oov_indices][word_indices]
            backoff_gains, has_match = self._mean_gains(
                oov_indices[word_indices[needs_backoff]],
                features[needs_backoff],
                len(words),
            )
            gains += backoff_gains
            is_scored |= has_match
        return gains

    def _mean_gains(
        self, word_indices: np.ndarray, features: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean gain of each word's known features per language, and a mask of words that have any."""
        feature_indices = self.features.get_indexer(features.view(np.int64))
        word_indices = word_indices[feature_indices >= 0]
        feature_indices = feature_indices[feature_indices >= 0]
        entries = self.profiles.entries.take(
            ranges(self.first[feature_indices], self.width[feature_indices])
        )
        flat_indices = entries["language"].to_numpy(np.int64) * num_words + np.repeat(
            word_indices, self.width[feature_indices]
        )
        num_languages = len(self.profiles.languages)
        match_counts = np.bincount(word_indices, minlength=num_words)
        gain_sums = np.bincount(
            flat_indices, entries["gain"], num_languages * num_words
        ).reshape(num_languages, num_words)
        return gain_sums / np.maximum(match_counts, 1), match_counts > 0
