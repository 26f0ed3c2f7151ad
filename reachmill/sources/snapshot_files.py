"""Read and write feature snapshots as Parquet or as gzip CSV with a header."""

import csv
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reachmill.functions.features import FEATURES, LABEL_COLUMNS, SNAPSHOT_KEY, quoted
from reachmill.operators.scaling import spread
from reachmill.operators.snapshots import feature_columns, with_user_id
from reachmill.sources.delimited import csv_reader, csv_writer

PARQUET_SUFFIXES = ("parquet", "parq")
SHARD_COLUMNS = ("user_id", *LABEL_COLUMNS, *FEATURES)

# Gzip is not splittable, so one task reads a whole shard regardless of how well its rows compress.
ROWS_PER_SHARD = 50_000

# Maximum concurrent output files per task. A task that sees more partitions falls back to sorting its remaining rows.
MAX_OPEN_SHARDS = 64
MAX_OPEN_PARQUET_FILES = 8

# Each open Parquet file buffers a row group plus one page per column. With these sizes, all of a task's open files
# use about as much memory as a single file with the defaults of 128 MB and 20,000 rows.
_PARQUET_BUFFER_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.row.count.limit": 4_000,
}

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_max_writers_lock = threading.Lock()

# How the CSV writer serializes the nulls and empty strings produced by `_cast_features_to_string`.
_SPARSE_CSV_OPTIONS = {"nullValue": "0", "emptyValue": ""}

# Types of the non-feature columns; all features are doubles.
_COLUMN_TYPES = {
    "user_id": "string",
    "uid": "string",
    "snapshot_date": "date",
    "snapshot_role": "string",
    "gender": "int",
    "age_group": "int",
}


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(PARQUET_SUFFIXES)


def _get_column_type(column: str) -> str:
    return _COLUMN_TYPES.get(column, "double")


def _build_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{quoted(name)} {_get_column_type(name)}" for name in columns)


def _cast_features_to_string(snapshots: DataFrame) -> DataFrame:
    """Cast non-key columns to strings for `_SPARSE_CSV_OPTIONS`: zero features become null, missing values empty.

    Most features are 0. A string is copied several times during the write, whereas a null takes only one bit.
    """
    features = set(feature_columns(snapshots))

    def build_column_expr(name: str) -> str:
        if name in SNAPSHOT_KEY:
            return quoted(name)
        string_expr = f"coalesce(string({quoted(name)}), '')"
        return (
            f"if({quoted(name)} = 0, null, {string_expr})"
            if name in features
            else string_expr
        )

    return snapshots.selectExpr(
        *(f"{build_column_expr(name)} as {quoted(name)}" for name in snapshots.columns)
    )


@contextmanager
def _concurrent_writers(spark: SparkSession, open_files: int) -> Iterator[None]:
    """Let tasks keep one file open per output partition. Sorting the wide rows would spill more than the output size.

    Spark only exposes this as a session-level setting, so writes hold a lock and restore the previous value.
    """
    with _max_writers_lock:
        previous_limit = spark.conf.get(_MAX_WRITERS_KEY)
        spark.conf.set(_MAX_WRITERS_KEY, max(int(previous_limit), open_files))
        try:
            yield
        finally:
            spark.conf.set(_MAX_WRITERS_KEY, previous_limit)


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write shards to a new folder, partitioned by date and role. The path suffix determines the format."""
    keys = [name for name in SNAPSHOT_KEY if name in snapshots.columns]
    if _is_parquet(path):
        with _concurrent_writers(snapshots.sparkSession, MAX_OPEN_PARQUET_FILES):
            snapshots.write.options(**_PARQUET_BUFFER_OPTIONS).partitionBy(
                *keys
            ).parquet(path)
    else:
        writer = csv_writer(_cast_features_to_string(snapshots)).options(
            **_SPARSE_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_SHARD
        )
        with _concurrent_writers(snapshots.sparkSession, MAX_OPEN_SHARDS):
            writer.partitionBy(*keys).csv(path, header=True, compression="gzip")


def _read_header(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Return a shard's header line, including any trailing carriage return, and the partition column names."""
    lines = spark.read.text(path, lineSep="\n")
    first_row = lines.first()
    return first_row.value if first_row else "", lines.columns[1:]


def _parse_shards(
    spark: SparkSession, path: str, columns: Sequence[str], header: str
) -> DataFrame:
    """Parse shards for all snapshot CSV reads. Column pruning is off so that every record's field count is checked."""
    reader = csv_reader(spark, _build_schema(columns)).options(
        multiLine=True, columnPruning=False
    )
    return reader.csv(
        path,
        header=True,
        mode="FAILFAST",
        lineSep="\r\n" if header.endswith("\r") else "\n",
    )


def read_shards(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = SHARD_COLUMNS,
    row_limit: int | None = None,
) -> DataFrame:
    """Read a CSV file, a glob of shards or a folder, with `columns` as the explicit schema.

    The read fails on a header mismatch, a record with the wrong field count, or a type mismatch in a selected
    column. Quoted fields may contain line breaks, so each shard is parsed by a single task. `columns` may include
    the snapshot key if the data is partitioned by it.
    """
    df = _parse_shards(spark, path, columns, _read_header(spark, path)[0])
    return df if row_limit is None else df.limit(row_limit)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_shards`, but infer columns from the header and partition folders and repartition across all cores."""
    header, partition_columns = _read_header(spark, path)
    columns = next(csv.reader([header])) or SHARD_COLUMNS
    return spread(_parse_shards(spark, path, [*columns, *partition_columns], header))


def read_snapshot(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] = (),
    row_limit: int | None = None,
) -> DataFrame:
    """Read Parquet if the path ends in `parquet` or `parq`, otherwise CSV, and conform it to a common schema.

    The columns are `user_id`, the snapshot key columns listed in `keys`, the labels and the features.
    Label columns missing from the files are null.
    """
    is_parquet = _is_parquet(path) and spark.read.text(path).inputFiles()
    df = with_user_id(
        spark.read.parquet(path) if is_parquet else _read_csv(spark, path)
    )
    source_columns = set(df.columns)
    conformed_df = df.selectExpr(
        "coalesce(string(user_id), '') as user_id",
        *(
            f"cast({quoted(name) if name in source_columns else 'null'} as {_get_column_type(name)}) as {quoted(name)}"
            for name in (*keys, *LABEL_COLUMNS, *feature_columns(df))
        ),
    )
    return conformed_df if row_limit is None else conformed_df.limit(row_limit)
