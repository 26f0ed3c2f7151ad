"""Audience files: gzip text with one `browser_id category_id` line per entry and no header."""

import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from reachmill.functions.text import full_match, strip_extension
from reachmill.operators.scaling import broadcast_if_small, create_local_table, spread
from reachmill.operators.staged_files import parse_line_fields
from reachmill.scratch import checkpoint
from reachmill.sources import storage
from reachmill.sources.subfolders import (
    list_partition_dirs,
    restore_partition_columns,
    partitioned_writer,
)
from reachmill.sources.versioned import VersionedDataset

log = logging.getLogger(__name__)

# Placeholder line for a file that cannot be decompressed. It fails validation, so the file is rejected.
UNREADABLE_MARKER = "<unreadable>"

# Audience subfolder for rows that the line format cannot represent. Shard readers skip underscore-prefixed paths.
QUARANTINE_PATH = "_set_aside/rows"


def write_audience(
    audience: DataFrame, path: str, by: Sequence[str] = (), single_file: bool = False
) -> None:
    """Write gzip shards to a new folder, partitioned by the `by` columns.

    IDs are written verbatim because the format has no quoting. An ID that is empty or contains a space or line break
    would corrupt its file, so such rows are logged and quarantined as Parquet under `QUARANTINE_PATH`. `single_file`
    is for consumers that cannot read shards; it sends all rows through a single task.
    """
    df = audience.select(*by, "browser_id", "category_id")
    if single_file:
        df = df.repartition(1)
    is_valid = full_match(col("browser_id"), r"[^ \r\n]+").eqNullSafe(True)
    observation = Observation()
    valid_df = df.observe(observation, count_if(~is_valid).alias("rows")).filter(
        is_valid
    )
    partitioned_writer(
        valid_df.select(*by, concat_ws(" ", "browser_id", "category_id")), by
    ).text(path, compression="gzip")
    if invalid_count := observation.get["rows"]:
        log.warning(
            "%d rows of %s have an id that cannot be published; see %s",
            invalid_count,
            path,
            QUARANTINE_PATH,
        )
        df.filter(~is_valid).write.parquet(f"{path}/{QUARANTINE_PATH}")


def read_audience(spark: SparkSession, path: str, **by: str) -> DataFrame:
    """Read `write_audience` output, including quarantined rows. `by` maps partition columns to their types."""
    schema = ", ".join(
        ["line_text string", *(f"{name} {data_type}" for name, data_type in by.items())]
    )
    has_shards = spark.read.text(path).inputFiles()
    lines = (
        spark.read.schema(schema).text(path)
        if has_shards
        else create_local_table(spark, [], schema)
    )
    df = restore_partition_columns(lines, list(by)).select(*by, *parse_line_fields())
    if storage.exists(spark, f"{path}/{QUARANTINE_PATH}"):
        return df.unionByName(spark.read.parquet(f"{path}/{QUARANTINE_PATH}"))
    return df


def _decompress(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[DataFrame], list[str]]:
    """Return checkpointed `(uri, position, line_text)` DataFrames for readable files, and the corrupt files' paths.

    Spark's `ignoreCorruptFiles` would keep the lines that precede the corruption. Instead, a batch that fails is
    bisected recursively, and each readable half is checkpointed so that it is not read again.
    """
    if not paths:
        return [], []
    lines = spark.read.text(list(map(storage.escape_glob, paths))).select(
        col("_metadata.file_path").alias("uri"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    try:
        return [checkpoint(spread(lines))], []
    except Py4JJavaError as exc:
        if "FAILED_READ_FILE" not in str(exc):
            raise
    if len(paths) == 1:
        log.warning("cannot read audience file %s", paths[0])
        return [], list(paths)
    (left_dfs, left_corrupt), (right_dfs, right_corrupt) = _decompress(
        spark, paths[::2]
    ), _decompress(spark, paths[1::2])
    return left_dfs + right_dfs, left_corrupt + right_corrupt


def read_file_lines(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Read external gzip files as `(path, line_no, line_text)`, tolerating empty, corrupt and missing files.

    Line numbers start at 1. An empty file yields one row with null text, a corrupt file yields a single
    `UNREADABLE_MARKER` line, and a missing file yields no rows.
    """
    paths_by_uri = {
        storage.qualified_uri(spark, path): path
        for path in paths
        if storage.exists(spark, path)
    }
    dfs, corrupt_paths = _decompress(spark, list(paths_by_uri.values()))
    lines = reduce(
        DataFrame.union,
        dfs,
        create_local_table(spark, [], "uri string, position bigint, line_text string"),
    )
    files = create_local_table(spark, paths_by_uri.items(), "uri string, path string")
    offsets = files.join(
        lines.groupBy("uri").agg(F.min("position").alias("start")), "uri", "left"
    )
    offsets = broadcast_if_small(offsets)
    line_no = (col("position") - col("start") + 1).alias("line_no")
    placeholder = when(col("path").isin(*corrupt_paths), UNREADABLE_MARKER).alias(
        "line_text"
    )
    placeholder_df = offsets.filter(col("start").isNull()).select(
        "path", lit(1).alias("line_no"), placeholder
    )
    return (
        lines.join(offsets, "uri")
        .select("path", line_no, "line_text")
        .unionByName(placeholder_df)
    )


def _list_dated_files(spark: SparkSession, folder: str, since: date) -> dict[date, str]:
    """Return a campaign's file paths by date, excluding files already superseded as of `since`."""
    files = {}
    for name in storage.list_names(spark, folder):
        try:
            files[datetime.strptime(name, "%Y-%m-%d.gz").date()] = f"{folder}/{name}"
        except ValueError:
            log.warning(
                "ignoring %s in %s, which is not named yyyy-MM-dd.gz", name, folder
            )
    cutoff_date = max((day for day in files if day <= since), default=since)
    return {day: path for day, path in files.items() if day >= cutoff_date}


def read_uploads(spark: SparkSession, folder: str, since: date = date.min) -> DataFrame:
    """Read `<folder>/<campaign>/<yyyy-MM-dd>.gz` files into the `audience_lines` schema.

    Files that no run on or after `since` could publish are skipped.
    """
    files = [
        (path, campaign, day)
        for campaign in storage.list_names(spark, folder)
        for day, path in _list_dated_files(spark, f"{folder}/{campaign}", since).items()
    ]
    file_index = broadcast_if_small(
        create_local_table(spark, files, "path string, campaign string, file_date date")
    )
    lines = read_file_lines(spark, [path for path, _, _ in files])
    return lines.join(file_index, "path").select(
        "campaign", "file_date", "line_no", "line_text"
    )


def read_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read files with one raw ID per line as a `uid_lists` table, naming each list after its file."""
    list_name = strip_extension(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    )
    return spark.read.text(folder).select(
        list_name.alias("list_name"), col("value").alias("browser_id")
    )


class AudienceDraft(NamedTuple):
    """The path of an uncommitted audience write, and the campaigns that have rows in it."""

    path: str
    campaigns: list[str]


class StagedAudiences:
    """Versioned store of the audiences built by daily runs, partitioned by date and campaign."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.folder = VersionedDataset(spark, root)

    def write(self, audiences: DataFrame) -> AudienceDraft:
        """Write the audiences as a draft, which is not visible to readers until committed."""
        path = self.folder.draft()
        write_audience(audiences, path, by=["campaign"])
        return AudienceDraft(
            path, list(list_partition_dirs(self.folder.spark, path, "campaign"))
        )

    def commit(
        self, run_date: date, draft: AudienceDraft, succeeded: Collection[str]
    ) -> None:
        """Overwrite the `run_date` partition with the draft. `succeeded` includes campaigns with empty audiences."""
        partition = run_date.isoformat()
        self.folder.commit(
            {partition: draft.path},
            dropped=[partition],
            notes={partition: sorted(succeeded)},
        )

    def read(self, run_date: date) -> DataFrame:
        return read_audience(
            self.folder.spark, self.folder.path(run_date.isoformat()), campaign="string"
        )

    def last_successes(self, as_of: date) -> dict[str, date]:
        """Return each campaign's latest successful run date on or before `as_of`."""
        runs = sorted(
            (date.fromisoformat(partition), names)
            for partition, names in self.folder.head().notes.items()
        )
        return {name: day for day, names in runs if day <= as_of for name in names}
