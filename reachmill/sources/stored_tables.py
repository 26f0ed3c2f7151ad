"""Parquet tables and reports backed by versioned datasets."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reachmill.errors import ReachmillError
from reachmill.operators.scaling import collect_bounded, create_local_table
from reachmill.sources import storage
from reachmill.sources.subfolders import list_partition_dirs, partitioned_writer
from reachmill.sources.versioned import UNPARTITIONED_KEY, VersionedDataset

# Each append adds a directory. A partition with more than this many is compacted into one directory of larger files.
MAX_FOLDERS_PER_PART = 32


class StoredTable:
    """A Parquet table, optionally partitioned by one column, with atomic appends and partition overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        part_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = VersionedDataset(spark, root)
        self.schema = StructType.fromDDL(schema)
        self.part_column = part_column

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        return self.read_folders(self.folder.paths(partitions))

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def parts(self) -> list[str]:
        return sorted(self.folder.head().parts)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in `rows`."""
        partition_values = rows.select(col(self.part_column).cast("string")).distinct()
        return [row[0] for row in collect_bounded(partition_values)]

    def write(
        self,
        rows: DataFrame,
        replacing: Iterable[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Append `rows`, drop the existing data in the `replacing` partitions, and record `batch_id` if given."""
        staging_path = self.folder.draft()
        rows = rows.select(*self.schema.names)
        if self.part_column is None:
            rows.write.parquet(staging_path)
            added_paths = {UNPARTITIONED_KEY: staging_path}
        else:
            partitioned_writer(
                rows.withColumn("part", col(self.part_column)), ["part"]
            ).parquet(staging_path)
            added_paths = list_partition_dirs(self.spark, staging_path, "part")
        self.folder.commit(
            added_paths, replacing, None if batch_id is None else {"batch_id": batch_id}
        )
        to_compact = [
            partition
            for partition, dirs in self.folder.head().parts.items()
            if len(dirs) > MAX_FOLDERS_PER_PART
        ]
        if to_compact:
            self.write(self.read(to_compact), replacing=to_compact)

    def append_new(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        existing_df: DataFrame,
        metrics: Sequence[Column] = (),
    ) -> dict:
        """Idempotently append one row for each key missing from `existing_df`, a read of this table.

        Returns the named aggregates in `metrics`, observed on the appended rows during the write.
        """
        new_df = rows.dropDuplicates(list(keys)).join(
            existing_df, list(keys), "left_anti"
        )
        if not metrics:
            self.write(new_df)
            return {}
        observation = Observation()
        self.write(new_df.observe(observation, *metrics))
        return observation.get

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, as it may be when replayed after a restart."""
        return batch_id <= self.folder.head().notes.get("batch_id", -1)

    def clear(self) -> None:
        self.folder.commit({}, dropped=self.parts())


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    `combine` reduces rows of the table's schema to one per key, regardless of their order or grouping.
    An upsert therefore only writes the changed keys, which are merged at read time. Once `max_pending`
    upserts have accumulated, the next one compacts the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        max_pending: int = 16,
    ) -> None:
        self.table = StoredTable(spark, root, schema)
        self.combine = combine
        self.max_pending = min(max_pending, MAX_FOLDERS_PER_PART - 1)

    def read(self) -> DataFrame:
        paths = self.table.folder.paths()
        df = self.table.read_folders(paths)
        return self.combine(df) if len(paths) > 1 else df

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `updates_df`, which must have at most one row per key. A replayed micro-batch is skipped."""
        if batch_id is not None and self.table.has_batch(batch_id):
            return
        if len(self.table.folder.paths()) <= self.max_pending:
            self.table.write(updates_df, batch_id=batch_id)
        else:
            merged_df = self.combine(self.table.read().unionByName(updates_df))
            self.table.write(
                merged_df, replacing=[UNPARTITIONED_KEY], batch_id=batch_id
            )


class ReportStore:
    """Named reports for analysts and dashboards, stored as JSON Lines."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = VersionedDataset(spark, root)

    def write(self, name: str, rows: DataFrame) -> None:
        with self.folder.replacing(name) as path:
            rows.write.json(path, ignoreNullFields=False)
            storage.create_json(
                self.spark, f"{path}/_schema.json", rows.schema.jsonValue()
            )

    def read(self, name: str) -> DataFrame:
        path = self.folder.path(name)
        if path is None:
            raise ReachmillError(
                f"there is no report named {name} in {self.folder.root}"
            )
        schema = StructType.fromJson(
            storage.read_json(self.spark, f"{path}/_schema.json")
        )
        return self.spark.read.schema(schema).json(path)

    def names(self) -> list[str]:
        return sorted(self.folder.head().parts)

    def withdraw(self, names: Iterable[str]) -> None:
        """Unpublish the named reports, ignoring any that do not exist."""
        if existing_names := set(names) & set(self.names()):
            self.folder.commit({}, dropped=existing_names)
