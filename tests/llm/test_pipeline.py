"""End-to-end pipeline tests with per-stage test cases, edge cases and empty input."""

import random

import corpus_pipeline
from reachmill.operators.scaling import create_local_table
from reachmill.scratch import checkpoint
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import collect_sorted_rows


def generate_random_text(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(120))


def write_input_dir(spark, input_dir, rows):
    make_edge_case_documents(spark, rows).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    create_local_table(
        spark, [(0, generate_random_text(9))], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, monkeypatch):
    texts = {
        10: generate_random_text(0),
        11: generate_random_text(0).replace(" ", "\n"),
        12: f"{generate_random_text(0)} and more",
        13: f"{generate_random_text(1)} {generate_random_text(9)[:49].upper()}",
        14: f"{generate_random_text(2)} {generate_random_text(9)[:44]}",
        15: "1234 %%%",
    }
    input_dir = write_input_dir(
        spark,
        tmp_path,
        EDGE_CASE_ROWS + [(*row, "en", "web", None) for row in texts.items()],
    )
    docs = original = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_ids_by_stage = {
        "language_id": [None, None, 4, 5, 5, 5, 10, 11, 12, 13, 14],
        "exact_dedup": [None, 4, 5, 5, 10, 12, 13, 14],
        "jaccard_join": [None, 4, 5, 5, 10, 13, 14],
        "decontamination": [None, 4, 5, 5, 10, 14],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, input_dir))
        assert (
            sorted(
                (row.doc_id for row in docs.collect()), key=lambda doc_id: doc_id or 0
            )
            == expected_ids_by_stage[name]
        )
        assert docs.columns == original.columns and set(
            collect_sorted_rows(docs)
        ) <= set(collect_sorted_rows(original))
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out"))
        == collect_sorted_rows(mixed)
        != []
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")
    ) == collect_sorted_rows(mixed)


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_dir(spark, tmp_path, [])).collect() == []
    )
