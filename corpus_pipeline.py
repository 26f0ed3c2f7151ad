"""Build a shuffled training corpus from raw documents in five stages, persisting the output of each.

Every stage takes the Spark session, the previous stage's output, and the input directory. All stages except
the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reachmill.llm.decontamination import drop_contaminated
from reachmill.llm.exact_dedup import drop_exact_duplicates
from reachmill.llm.jaccard_join import drop_near_duplicates
from reachmill.llm.language_id import (
    filter_by_language_confidence,
    train_language_profiles,
)
from reachmill.llm.mixing import mix_sources
from reachmill.llm.queries import TEMPERED_MIXTURE, read_table
from reachmill.llm.rows import repartition_small_input
from reachmill.scratch import new_scratch_path, temporary_checkpoints
from reachmill.session import build_session
from reachmill.sources.versioned import VersionedDataset


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not confidently match a labelled language.

    Documents with a null `lang` are classified like any other. If none is labelled, no language can match.
    """
    return filter_by_language_confidence(
        repartition_small_input(docs), train_language_profiles(docs)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard similarity of five-word shingles).

    Documents with no words are retained.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch using temperature-scaled source weights. Null counts as a separate source."""
    return mix_sources(docs, TEMPERED_MIXTURE)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to `output_dir` or a new shared scratch directory.

    A stage's output is committed only once it is fully written, so rerunning with the same `output_dir`
    resumes from the first incomplete stage.
    """
    output = VersionedDataset(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output.path(name) is None:
            with output.replacing(name) as path:
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(output.path(name))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the path of the final corpus."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder in which the stages keep their results"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with temporary_checkpoints(spark):
        run(spark, args.input, args.output)
    print(VersionedDataset(spark, args.output).path(STAGES[-1][0]))


if __name__ == "__main__":
    main()
