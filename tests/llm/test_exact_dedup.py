"""Test exact deduplication against SQL, with hash collisions and on edge cases."""

from pyspark.sql.functions import length

from reachmill.llm import queries, queries_sql
from reachmill.llm.exact_dedup import drop_exact_duplicates, find_copies
from tests.llm.corpus import assert_matches_sql, documents, make_edge_case_documents
from tests.support import assert_rows_equal

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), queries_sql.EXACT_DUPLICATES, data_dir
    )


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = ["a b", "a\tb", "a \r\n\x0b\x0c b", " a b", "\n a b", "A b", "a\xa0b"]
    result = find_copies(documents(spark, texts)).select("doc_id", "keep_id")
    assert_rows_equal(result, enumerate([0, 0, 0, 3, 3, 5, 6]))


def test_hash_collisions_are_not_merged_with_or_without_salting(spark):
    texts = ["hot", "cat"] * 40 + ["ab", "cd", "ab", "alone"]
    result = find_copies(
        documents(spark, texts), digest=lambda content: length(content).cast("string")
    )
    expected = [
        (doc_id, texts.index(text), texts.count(text), doc_id == texts.index(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(result.select(*DEDUP_RESULT_COLUMNS), expected)


def test_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    unique_rows = [
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (None, None, 1, True),
    ]
    duplicate_rows = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (5, 5, 3, True),
        (5, 5, 3, True),
        (None, 5, 3, False),
    ]
    assert_rows_equal(
        find_copies(docs).select(*DEDUP_RESULT_COLUMNS), unique_rows + duplicate_rows
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "row_key"),
        [(doc_id, "row_key") for doc_id in (1, 3, 4, 5, 5, None)],
    )


def test_empty_input(spark):
    assert find_copies(documents(spark, [])).isEmpty()
