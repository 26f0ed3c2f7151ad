"""Test token counts against the SentencePiece and Hugging Face unigram tokenizers."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from reachmill.llm import queries
from reachmill.llm.token_counts import (
    SPACE_SYMBOL,
    UnigramTokenCounter,
    count_tokens,
    resolve_tokenizer_path,
    unigram_scores,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def merges():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.VOCABULARY_FILE))
    )


@pytest.fixture(scope="module")
def expected_count(merges):
    """Return a reference token counter for the query's model. Both libraries' unigram tokenizers must agree."""
    model = ModelProto.FromString(merges.serialized_model_proto())
    scores = unigram_scores(merges)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for entry in model.pieces:
        entry.score = scores.get(entry.piece, 0)
    sp_tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())
    hf_tokenizer = Tokenizer(
        Unigram([(entry.piece, entry.score) for entry in model.pieces], 0, True)
    )

    def count_reference_tokens(text):
        (token_count,) = {
            len(sp_tokenizer.encode(text or "")),
            len(hf_tokenizer.encode(sp_tokenizer.normalize(text or ""))),
        }
        return token_count

    return count_reference_tokens


def make_unigram_model_with_ties(rng, pieces_span_words):
    """Build a serialized synthetic unigram model whose few distinct scores produce many tied segmentations."""
    model = ModelProto(
        normalizer_spec={"name": "identity", "remove_extra_whitespaces": False}
    )
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    suffixes = (
        "".join(
            rng.choices("abx" + SPACE_SYMBOL * pieces_span_words, k=rng.randint(1, 3))
        )
        for _ in range(40)
    )
    for piece in sorted(
        {
            "a",
            "b",
            SPACE_SYMBOL,
            *(rng.choice(f"ab{SPACE_SYMBOL}") + suffix for suffix in suffixes),
        }
    ):
        model.pieces.add(piece=piece, score=-len(piece) - rng.randint(0, 1))
    return model.SerializeToString()


@pytest.mark.parametrize("seed", range(6))
def test_tie_breaking_and_unknown_characters_match_sentencepiece(seed):
    rng = random.Random(seed)
    model = make_unigram_model_with_ties(rng, pieces_span_words=seed % 2)
    texts = [
        "".join(rng.choices("aaabbbxé ", k=rng.randint(0, 30))) for _ in range(500)
    ]
    encoded = SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1)
    assert list(map(UnigramTokenCounter(model).count, texts)) == list(map(len, encoded))


def test_query_matches_reference_token_counts(spark, data_dir, expected_count, merges):
    texts = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = {doc_id: expected_count(text) for doc_id, text in texts}
    assert_rows_equal(queries.token_counts(spark, data_dir), expected.items())
    assert sum(expected.values()) == pytest.approx(
        sum(len(merges.encode(text)) for _, text in texts), rel=0.02
    )


def test_edge_cases_and_empty_input(spark, expected_count):
    tokenizer_path = resolve_tokenizer_path(queries.VOCABULARY_FILE)
    counts_df = count_tokens(
        make_edge_case_documents(spark).withColumnRenamed("size", "n_tokens"),
        tokenizer_path,
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(row[0], expected_count(row[1])) for row in EDGE_CASE_ROWS],
    )
    assert count_tokens(documents(spark, []), tokenizer_path).collect() == []
