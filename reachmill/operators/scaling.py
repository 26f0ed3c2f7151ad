"""Joins and size checks that keep the operators safe on large, skewed tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachmill.defaults import SEED
from reachmill.errors import RowLimitExceededError

# Size limits for control tables, which have one row per campaign, file, date or class.
MAX_CONTROL_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# A join key is hot if it has at least this many rows, as estimated from a sample of this fraction.
HOT_KEY_ROWS = 5_000
HOT_KEY_SAMPLE_FRACTION = 0.01

# Limit the row replication caused by salting. Any further hot key has under 1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 100
MAX_SALTS = 2_000


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so it has exact statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, max_rows: int = MAX_CONTROL_ROWS) -> list[Row]:
    """Collect a control table. Raise if it exceeds `max_rows`, rather than truncate or exhaust driver memory."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise RowLimitExceededError(
            f"more than {max_rows} rows of {', '.join(df.columns)}"
        )
    return rows


def materialize_if_small(df: DataFrame, max_rows: int = MAX_CONTROL_ROWS) -> DataFrame:
    """Materialize a control table as a local relation, or return it unchanged if it is too large."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if len(arrow_table) > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return df
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_CONTROL_ROWS) -> DataFrame:
    """Add a broadcast hint if the table's measured size is within limits; otherwise leave it to a shuffle join."""
    materialized = materialize_if_small(df, max_rows)
    return df if materialized is df else broadcast(materialized)


def prefilter_by_keys(table: DataFrame, batch: DataFrame, join_key: str) -> DataFrame:
    """Filter a large table to the join keys present in `batch`, so unmatched rows are never shuffled.

    The table is returned unfiltered if the batch has too many keys to broadcast.
    """
    keys = batch.select(join_key).distinct()
    materialized = materialize_if_small(keys)
    return (
        table
        if materialized is keys
        else table.join(broadcast(materialized), join_key, "left_semi")
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a narrow projection of a wide snapshot is not broadcast.

    Spark estimates its size from its share of the snapshot's columns, which is a hundred times too low.
    """
    return df.hint("merge")


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        int(partitions) if partitions.isdigit() else 0,
        spark.sparkContext.defaultParallelism,
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return a column's most frequent values. They only affect partitioning, so a sampled estimate is enough."""
    counts = (
        df.select(key)
        .sample(HOT_KEY_SAMPLE_FRACTION, SEED)
        .dropna()
        .groupBy(key)
        .count()
    )
    frequent = counts.where(col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE_FRACTION)
    return [row[0] for row in frequent.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def lookup(
    facts: DataFrame,
    lookup_table: DataFrame,
    join_key: str,
    how: str = "inner",
    source: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, left, semi or anti join of two large tables on a key that may be skewed in `facts`.

    Rows with a hot key are salted, and the matching rows of `lookup_table` are replicated for every salt.
    Adaptive query execution alone is not enough: it measures compressed bytes, and millions of copies of one
    row compress to almost nothing. If given, `source` is sampled for hot keys instead; it should be an
    upstream table of `facts` that is cheaper to scan.

    Salts must be deterministic across task retries. Pass `salt_by` to hash columns that distinguish the
    rows. Otherwise each partition's hot rows are sorted and salted round-robin, which also spreads
    adjacent duplicate rows across salts.
    """
    hot_keys = find_hot_keys(facts if source is None else source, join_key)
    if not hot_keys:
        return facts.join(lookup_table, join_key, how)
    is_hot = col(join_key).isin(hot_keys)
    salt_count = min(get_shuffle_parallelism(facts.sparkSession), MAX_SALTS)
    if salt_by:
        raw_salt = xxhash64(*salt_by)
    else:
        row_hash = when(is_hot, xxhash64(struct("*").cast("string")))
        facts = facts.withColumn("join_salt", row_hash).sortWithinPartitions(
            "join_salt"
        )
        raw_salt = monotonically_increasing_id() + spark_partition_id()
    salted = facts.withColumn(
        "join_salt",
        when(is_hot, pmod(raw_salt, lit(salt_count)).cast("int")).otherwise(0),
    )
    replicated = lookup_table.withColumn(
        "join_salt",
        explode(sequence(lit(0), when(is_hot, salt_count - 1).otherwise(0))),
    )
    return salted.join(replicated, [join_key, "join_salt"], how).drop("join_salt")


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a scan has so few partitions that most cores would be idle, as with a single gzip file."""
    return (
        2 * df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has few splits; otherwise return it unchanged."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_few_splits(df)
        else df
    )
