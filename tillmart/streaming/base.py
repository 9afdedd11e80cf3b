"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillmart.storage.files import join_path
from tillmart.storage.scratch import discarding_intermediates


class StreamingTable(ABC):
    """A table maintained by a streaming query, with its checkpoint and data files under one location.

    Per-order and per-update state lives in Spark's state store. Spark replays a micro-batch after
    a failure, so applying a batch must be idempotent.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. Without a `trigger`, process all available data and then stop."""
        return (
            self._prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", self._folder("checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the latest micro-batch."""

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query itself and may use its state store."""
        return stream

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        """Apply a micro-batch to the stored table. Batch numbers start at 1."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(self.spark):
            self._apply(batch_df, batch_id + 1)

    def _folder(self, name: str) -> str:
        return join_path(self.location, name)


def batch_time() -> Column:
    """Return the micro-batch timestamp in microseconds, which increases with each batch and is stable on replay."""
    return unix_micros(current_timestamp())


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first micro-batch that contains it.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas partial aggregation
    combines them before the shuffle. The aggregate tracks each row's first and last batch time. Update
    mode emits the rows seen in the current batch, and a row is new if its two timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", batch_time())
        .groupBy(*stream.columns)
        .agg(F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last"))
        .filter(col("_first") == col("_last"))
        .select(*stream.columns)
    )
