"""Test the Jaccard similarity join against SQL and brute force, and its connected components step."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import raise_error, when

from reachmill.llm import jaccard_join, queries, queries_sql, tiles
from reachmill.llm.components import find_connected_components
from reachmill.llm.jaccard_join import cluster_near_duplicates, link_near_duplicates
from reachmill.llm.shingles import SimilaritySpec
from reachmill.operators.scaling import create_local_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    make_edge_case_documents,
    tokenize_on_whitespace,
)
from tests.support import assert_rows_equal


def generate_near_duplicates(seed):
    """Generate texts by randomly editing earlier ones, so similarities fall on both sides of the threshold."""
    rng = random.Random(seed)
    vocabulary = [*(f"w{number}" for number in range(30)), "É", "é", "W1"]
    texts = [
        rng.choices(vocabulary, k=length) for length in (0, 1, 2, 3, 8, 20, 40, 40, 90)
    ]
    for _ in range(220):
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2])):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


def brute_force_clusters(texts, similarity):
    def build_shingles(words):
        starts = range(max(len(words) - similarity.words + 1, min(len(words), 1)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    def is_similar(left, right):
        return left and 100 * len(left & right) >= similarity.percent * len(
            left | right
        )

    shingle_sets = [build_shingles(tokenize_on_whitespace(text)) for text in texts]
    neighbors = [
        {
            other_id
            for other_id, right in enumerate(shingle_sets)
            if is_similar(left, right)
        }
        - {doc_id}
        for doc_id, left in enumerate(shingle_sets)
    ]
    labels = list(range(len(shingle_sets)))
    while labels != (
        new_labels := [
            min(labels[other_id] for other_id in {doc_id, *neighbors[doc_id]})
            for doc_id in range(len(shingle_sets))
        ]
    ):
        labels = new_labels
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            label,
            len(neighbors[doc_id]),
            label == doc_id,
        )
        for doc_id, label in enumerate(labels)
    ]


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.similar_documents(spark, data_dir),
        queries_sql.SIMILAR_DOCUMENTS,
        data_dir,
    )


@pytest.mark.parametrize(
    ("similarity", "tile_shingles", "common_shingles"),
    [
        (SimilaritySpec(4, 85), 200_000, 1),
        (SimilaritySpec(), 2_000, 400),
        (SimilaritySpec(1, 60), 5_000, 1_000_000),
    ],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, similarity, tile_shingles, common_shingles
):
    monkeypatch.setattr(jaccard_join, "MAX_COMMON_SHINGLES", common_shingles)
    texts = generate_near_duplicates(similarity.percent)
    linked_df = link_near_duplicates(documents(spark, texts), similarity, tile_shingles)
    assert_rows_equal(
        linked_df.drop("row_key"), brute_force_clusters(texts, similarity)
    )


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"),
    [(SimilaritySpec(), 2_000), (SimilaritySpec(1, 90), 5_000)],
)
def test_two_pass_components_match_brute_force(
    spark, monkeypatch, similarity, tile_shingles
):
    monkeypatch.setattr(tiles, "MAX_UNCROWDED_PARTS", 2)
    texts = generate_near_duplicates(similarity.percent)
    clustered_df = cluster_near_duplicates(
        documents(spark, texts), similarity, tile_shingles
    )
    assert_rows_equal(
        clustered_df.drop("row_key"),
        [(*row[:3], row[4]) for row in brute_force_clusters(texts, similarity)],
    )


@pytest.mark.parametrize("tile_shingles", [200_000, 500])
def test_texts_with_incidental_overlap_are_pruned_from_candidates(spark, tile_shingles):
    rng = random.Random(0)
    passages = [
        " ".join(f"p{passage}w{word}" for word in range(40)) for passage in range(100)
    ]
    texts = [" ".join(rng.sample(passages, rng.choice([10, 60]))) for _ in range(200)]
    join = jaccard_join._PrefixFilterJoin(
        documents(spark, [*texts, f"{texts[0]} more"]), SimilaritySpec(), tile_shingles
    )
    assert_rows_equal(
        join.seats.join(join.signatures, "row_key").select("doc_id").distinct(),
        [(0,), (200,)],
    )


def test_drop_near_duplicates_shuffles_only_candidate_texts(spark, monkeypatch):
    near_duplicates = [
        " ".join(f"w{word}" for word in range(length)) for length in (500, 520)
    ]
    unrelated_texts = [
        " ".join(f"t{text}w{word}" for word in range(30)) for text in range(20)
    ]
    original_compress = jaccard_join.compressed

    def compress_candidates_only(text):
        return original_compress(
            when(text.isin(near_duplicates), text).otherwise(
                raise_error("an unrelated text was sent")
            )
        )

    monkeypatch.setattr(jaccard_join, "compressed", compress_candidates_only)
    deduped_df = jaccard_join.drop_near_duplicates(
        documents(spark, near_duplicates + unrelated_texts)
    )
    assert_rows_equal(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in range(22) if doc_id != 1]
    )


def test_component_is_compared_only_with_other_components_in_its_bucket(spark):
    roots_by_bucket = {
        1: [b"a"] * 300 + [b"b"] * 40 + [b"c", b"c", b"d"],
        2: [b"a"] * 300,
    }
    rows = [
        (bucket, str(index).encode(), 500, root)
        for bucket, roots in roots_by_bucket.items()
        for index, root in enumerate(roots)
    ]
    candidates_df = create_local_table(
        spark, rows, "venue long, set_key binary, size long, root binary"
    )
    assignments = (
        tiles.assign_parts_by_component(candidates_df, 20_000)
        .withColumn("others", tiles.other_component_parts())
        .collect()
    )
    assert [row.venue for row in assignments] == [1] * len(roots_by_bucket[1])
    assert {(row.root, len(row.others)) for row in assignments} == {
        (b"a", 5),
        (b"b", 31),
        (b"c", 35),
        (b"d", 35),
    }
    cross_component_pairs = [
        pair for pair in combinations(assignments, 2) if pair[0].root != pair[1].root
    ]
    assert all(
        left.part in right.others and right.part in left.others
        for left, right in cross_component_pairs
    )


def test_edge_cases_and_similarity_at_threshold(spark):
    extra_rows = [
        (6, f"{LONG_TEXT} more"),
        (7, "a b c d e f g h"),
        (8, "a b c d e f g h i"),
        (9, "a b c d e f g"),
    ]
    linked_df = link_near_duplicates(
        make_edge_case_documents(
            spark, EDGE_CASE_ROWS + [(*row, None, None, None) for row in extra_rows]
        )
    )
    assert_rows_equal(
        linked_df.drop("row_key"),
        [
            *((doc_id, 0, doc_id, 0, True) for doc_id in (1, 2, 3)),
            *[(4, 50_021, 4, 1, True), (6, 50_022, 4, 1, False)],
            *[(5, 1, 5, 2, True), (5, 1, 5, 2, True), (None, 1, 5, 2, False)],
            *[(5, 1, 5, 0, True), (None, 1, None, 0, True)],
            *[(7, 4, 7, 1, True), (8, 5, 7, 1, False), (9, 3, 9, 0, True)],
        ],
    )


def test_empty_input(spark):
    assert link_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_label_long_paths_with_smallest_node(spark):
    paths = [list(range(60)), random.Random(0).sample(range(100, 160), 60)]
    edges = create_local_table(
        spark,
        [edge for path in paths for edge in zip(path, path[1:])],
        "node long, peer long",
    )
    assert_rows_equal(
        find_connected_components(edges),
        [(node, min(path)) for path in paths for node in path if node != min(path)],
    )
