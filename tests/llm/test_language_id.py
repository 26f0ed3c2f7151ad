"""Test language identification on held-out documents and against a reference implementation."""

import math
from collections import Counter

import regex
from pyspark.sql import functions as F

from reachmill.llm import queries
from reachmill.llm.language_id import (
    identify_languages,
    filter_by_language_confidence,
    train_language_profiles,
)
from reachmill.operators.scaling import create_local_table
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_rows_equal

TRAINING_TEXTS = {
    "de": "Der schnelle Fuchs springt über die Brücke, und der Hund schläft",
    "en": "The quick fox is jumping over the bridge, and the dog is sleeping",
    "ru": "Быстрая лиса прыгает через мост, а собака спит",
}


def make_training_df(spark, rows):
    return create_local_table(spark, rows, "lang string, text string")


def reference_prediction(text, min_share=5e-6):
    def tokenize(text):
        return regex.findall(r"\p{L}+", text.lower())

    def extract_features(word, length):
        if length < 2:
            return list(word) if length else [word]
        return [
            f" {word} "[start : start + length]
            for start in range(len(word) + 3 - length)
        ]

    log_scores = dict.fromkeys(TRAINING_TEXTS, 0.0)
    for word in tokenize(text):
        for length in (0, 5, 4, 3, 2, 1):
            counts_by_lang = {
                lang: Counter(
                    feature
                    for token in tokenize(training_text)
                    for feature in extract_features(token, length)
                )
                for lang, training_text in TRAINING_TEXTS.items()
            }
            if known_features := [
                feature
                for feature in extract_features(word, length)
                if any(feature in counts for counts in counts_by_lang.values())
            ]:
                for lang, counts in counts_by_lang.items():
                    feature_scores = [
                        math.log10(counts[feature] / counts.total() / min_share) + 1
                        for feature in known_features
                        if feature in counts
                    ]
                    log_scores[lang] += sum(feature_scores) / len(known_features)
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, round(
        1 / sum(10 ** (score - log_scores[best_lang]) for score in log_scores.values()),
        4,
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, data_dir).join(labels_df, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == labels_df.count()
        and 0.25 < len(held_out) / len(predictions) < 0.4
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.99 and predictions.score.between(0, 1).all()


def test_prefers_whole_words_and_backs_off_to_character_ngrams(spark):
    texts = [
        "the dog",
        "ÜBER!die",
        "springing",
        "собаками",
        "ee",
        "xu",
        "ck nd",
        "日本",
        "der the",
    ]
    predictions = identify_languages(
        documents(spark, texts),
        train_language_profiles(make_training_df(spark, TRAINING_TEXTS.items())),
    )
    expected = [
        (doc_id, *reference_prediction(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred", F.round("score", 4)), expected
    )


def test_min_share_bounds_profile_size(spark, data_dir):
    labelled_df = queries.read_table(spark, data_dir, "documents")
    profiles = train_language_profiles(
        labelled_df, documents_per_language=30, min_share=0.01
    )
    assert (
        profiles.entries.groupby("language").size().between(1, 600).all()
        and len(profiles.languages) == 4
    )


def test_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    profiles = train_language_profiles(docs)
    predictions = identify_languages(docs, profiles).select(
        "doc_id", "lang_pred", F.round("score")
    )
    undetermined_rows = [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)]
    assert_rows_equal(
        predictions,
        [
            (None, "de", 1.0),
            (None, "en", 1.0),
            *undetermined_rows,
            (4, "en", 1.0),
            *[(5, "en", 1.0)] * 3,
        ],
    )
    assert_rows_equal(
        filter_by_language_confidence(docs, profiles).select("score"), [("score",)] * 6
    )
    assert identify_languages(documents(spark, []), profiles).isEmpty()
    assert filter_by_language_confidence(
        documents(spark, ["12 + 3", "\u0301"]), profiles
    ).isEmpty()


def test_language_is_undetermined_without_training_data(spark):
    predictions = identify_languages(
        documents(spark, ["word"]), train_language_profiles(make_training_df(spark, []))
    )
    assert_rows_equal(predictions, [(0, "word", "und", 0.0)])
