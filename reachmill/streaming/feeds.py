"""File stream sources and the base class for incremental jobs."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reachmill.errors import ReachmillError
from reachmill.sources import storage


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with the given schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_as_stream(
    df: DataFrame, path: str, num_batches: int = 3, min_files_per_batch: int = 4
) -> DataFrame:
    """Write a DataFrame to a new directory and stream it back in several micro-batches."""
    spark = df.sparkSession
    rows_per_file = math.ceil(df.count() / (num_batches * min_files_per_batch))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    file_count = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_parquet_stream(
        spark, path, df.schema, math.ceil(file_count / num_batches)
    )


class IncrementalJob(ABC):
    """Base class for jobs that incrementally update a stored result from a stream.

    Arbitrarily late rows are accepted, so no watermark could evict entries from a state store. State is
    kept in Parquet tables instead, next to the stream's checkpoint. Spark may replay the last micro-batch
    after a restart, so `apply` must be idempotent.
    """

    # Whether `apply` reads its micro-batch more than once, making it worth caching.
    rereads_batch = False

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations. Only filters and projections made here are pushed down to the file scan."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of prepared rows into the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that stops after the available data, or keeps running at an `interval` such as '5 minutes'."""
        checkpoint_path = f"{self.root}/checkpoint"
        if (
            not storage.exists(self.spark, checkpoint_path)
            and not self.result().isEmpty()
        ):
            raise ReachmillError(
                f"{checkpoint_path} is gone, so the stored result cannot be continued; use a new folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(stream_df).writeStream.foreachBatch(
            self._apply_cached if self.rereads_batch else self.apply
        )
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            self.apply(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
