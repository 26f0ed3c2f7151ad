"""Versioned datasets with atomic commits.

Spark's overwrite mode deletes before it writes, so a failure can leave partial or no output. Here every
write goes to a new directory and becomes visible only when a small numbered commit file references it:

    root/data/<time>-<id>/...      written by Spark, immutable afterwards
    root/commits/00000007.json     the directories that make up each partition

Readers use the latest commit. Nothing is ever deleted; `superseded` lists the directories that can be expired.
"""

import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from reachmill.sources import storage

# The single partition key of a dataset that is not partitioned by date or name.
UNPARTITIONED_KEY = "all"

_commit_lock = threading.Lock()


@dataclass(frozen=True)
class Commit:
    """One version of a dataset: each partition's directories, relative to the root, and writer metadata."""

    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedDataset:
    """A dataset of named partitions, such as run dates. Only one application may write to it at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:08d}.json"

    def head(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so binary search avoids listing a long commit log."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            Commit(**storage.read_json(self.spark, self._commit_path(latest_version)))
            if latest_version
            else Commit()
        )

    def paths(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the active directories of the given partitions, or of all partitions by default."""
        active_dirs = self.head().parts
        selected = active_dirs if partitions is None else partitions
        return [
            f"{self.root}/{rel_path}"
            for partition in selected
            for rel_path in active_dirs.get(partition, [])
        ]

    def path(self, partition: str = UNPARTITIONED_KEY) -> str | None:
        """Return a partition's most recently written directory, or None if the partition does not exist."""
        paths = self.paths([partition])
        return paths[-1] if paths else None

    def draft(self) -> str:
        """Return a new staging path, which is invisible to readers until it is committed."""
        return f"{self.root}/data/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def commit(
        self,
        added: Mapping[str, str],
        dropped: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically remove the `dropped` partitions, append the staged paths in `added`, and merge in `notes`."""
        with _commit_lock:
            head = self.head()
            dropped_keys = set(dropped)
            partitions = {
                partition: dirs
                for partition, dirs in head.parts.items()
                if partition not in dropped_keys
            }
            for partition, path in added.items():
                partitions[partition] = [
                    *partitions.get(partition, []),
                    path.removeprefix(f"{self.root}/"),
                ]
            new_commit = Commit(
                head.number + 1, partitions, {**head.notes, **(notes or {})}
            )
            storage.create_json(
                self.spark, self._commit_path(new_commit.number), asdict(new_commit)
            )

    @contextmanager
    def replacing(
        self, partition: str = UNPARTITIONED_KEY, notes: Mapping[str, Any] | None = None
    ) -> Iterator[str]:
        """Yield a staging path that replaces the partition if the block exits without an exception."""
        staging_path = self.draft()
        yield staging_path
        self.commit({partition: staging_path}, dropped=[partition], notes=notes)

    def superseded(self) -> list[str]:
        """List replaced and orphaned directories, which a retention policy may expire while no job is running."""
        active_names = {
            rel_path.split("/")[1]
            for dirs in self.head().parts.values()
            for rel_path in dirs
        }
        dir_names = storage.list_names(self.spark, f"{self.root}/data")
        return [
            f"{self.root}/data/{name}" for name in dir_names if name not in active_names
        ]
