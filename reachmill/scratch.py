"""Scratch storage shared by all executors, for checkpoints and for outputs with no explicit path."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reachmill.errors import ReachmillError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.RLock()

# One entry per active `temporary_checkpoints` block, listing the folders `checkpoint` created within it.
_active_scopes: list[list[str]] = []


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="reachmill-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    with _setup_lock:
        folder = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if folder:
            return folder.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise ReachmillError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        return _get_local_folder().name


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    with _setup_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def _remove_checkpoint(spark: SparkSession, folder: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    _ensure_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if _active_scopes:
        _active_scopes[-1].append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def checkpoint_rdd(rdd: RDD) -> RDD:
    """Eagerly cache a new RDD and checkpoint it to the shared folder. Call `release_rdd` to free both."""
    _ensure_checkpoint_dir(SparkSession.active())
    rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    rdd.count()
    return rdd


def release_rdd(rdd: RDD) -> None:
    """Unpersist an RDD and delete the files that `checkpoint_rdd` wrote for it."""
    rdd.unpersist()
    if folder := rdd.getCheckpointFile():
        _remove_checkpoint(SparkSession.active(), folder)


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete the block's checkpoints on exit. Wrap a whole job, since its DataFrames are unusable afterwards."""
    _active_scopes.append([])
    try:
        yield
    finally:
        for folder in _active_scopes.pop():
            _remove_checkpoint(spark, folder)
