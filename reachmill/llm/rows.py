"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
)

from reachmill.operators.scaling import MAX_BROADCAST_BYTES, find_hot_keys, lookup
from reachmill.scratch import checkpoint

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def row_key() -> Column:
    """Return a 16-byte hash of id and text, so that documents with null or reused ids get distinct keys."""
    text_digest = sha2(col("text"), 256)
    composite_key = concat_ws(
        ":", coalesce(col("doc_id").cast("string"), lit("")), text_digest
    )
    return unhex(substring(sha2(composite_key, 256), 1, 32))


def dedup_sort_key() -> Column:
    """Return the sort key for choosing which duplicate to keep: smallest id first, nulls last, then `row_key`."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")


def with_distribution_hash(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a 64-bit hash column that distributes documents evenly and is stable across task retries.

    The hash is computed from id and text. Thousands of rows with the same id, or a null id, may be exact
    duplicates that no content hash can separate. Rows with such hot keys are hashed by position instead, and the
    result is checkpointed to keep those hashes stable.
    """
    id_hash = xxhash64("doc_id")
    content_hash = xxhash64("doc_id", "text")
    hot_keys = find_hot_keys(docs.select(id_hash.alias("id_hash")), "id_hash")
    if not hot_keys:
        return docs.withColumn(output_col, content_hash)
    position_hash = xxhash64(monotonically_increasing_id())
    return checkpoint(
        docs.withColumn(
            output_col,
            when(id_hash.isin(hot_keys), position_hash).otherwise(content_hash),
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def filter_by_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents against distinct `row_key`s. Small key sets are broadcast to avoid shuffling text."""
    join_key = unique_column_name(docs, "row_key")
    return broadcast_or_salted_join(
        docs.withColumn(join_key, row_key()),
        keys.select(col("row_key").alias(join_key)),
        join_key,
        how,
    ).drop(join_key)


def select_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row, with all columns, for each document marked `kept`. Expects one verdict per input row."""
    verdict_counts = verdicts.groupBy("row_key", "kept").count()
    dropped_or_duplicate_keys = checkpoint(
        verdict_counts.filter(~col("kept") | (col("count") > 1))
    )
    unique_docs = filter_by_row_key(docs, dropped_or_duplicate_keys, "left_anti")
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_row_key(docs, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition the input if it is so small that Spark would scan it with fewer tasks than there are cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    scan_bytes = (
        df._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
    return (
        df.repartition(parallelism)
        if int(str(scan_bytes)) < parallelism * MIN_SPLIT_BYTES
        else df
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, alphabet, alphabet.lower())
    )


def materialize_and_check_size(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Return the checkpointed DataFrame and whether it is small enough to broadcast, as measured on the executors."""
    materialized_df = checkpoint(df)
    size_bytes = materialized_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
        0
    ]
    return materialized_df, (size_bytes or 0) <= max_bytes


def broadcast_or_salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    salt_by: Sequence[str] = (),
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast-join a lookup table if it fits in `max_bytes`; otherwise fall back to a salted shuffle join."""
    materialized_df, can_broadcast = materialize_and_check_size(lookup_df, max_bytes)
    if can_broadcast:
        return fact_df.join(broadcast(materialized_df), join_key, how)
    return lookup(fact_df, materialized_df, join_key, how, salt_by=salt_by)
