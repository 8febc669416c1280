"""Base class for streaming jobs, with a folder for checkpoints and tables and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkwright.session import setting_default, num_shuffle_partitions
from linkwright.sources.scratch import materialize, scratch_scope


class StreamJob(ABC):
    """A streaming job in which batch ``n`` writes table version ``n + 1`` and reads only earlier versions.

    Writes are idempotent: on restart, Spark replays the uncommitted batch with the same rows and overwrites the same
    version, so no data is lost or duplicated. Late data is always accepted, so no job uses a watermark.
    """

    feed = "record_feed"
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is kept in Spark's state store."""

    @abstractmethod
    def store(self, batch_df: DataFrame, version: int) -> None:
        """Write the changes from one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Without a ``trigger``, process available input and stop."""

        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.store(batch_df, batch_id + 1)

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(store_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"availableNow": True}))
        )
        with setting_default(
            self.spark,
            "spark.sql.shuffle.partitions",
            str(num_shuffle_partitions(self.spark)),
        ):
            return writer.start()

    def settled(self, batch_df: DataFrame) -> DataFrame:
        """Materialize the batch and read it back in the job's own session, where skew join optimization applies."""
        return materialize(batch_df, "batch", self.spark)
