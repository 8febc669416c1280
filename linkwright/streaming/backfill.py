"""Replay a stored table through a streaming job, for an initial load or a rebuild from history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from linkwright.sources import files
from linkwright.sources.scratch import create_scratch_folder
from linkwright.streaming.job import StreamJob

BATCHES = 3
BATCHES_PER_SESSION = 2


def backfill(
    history: DataFrame,
    arrival_column: str,
    job_factory: Callable[[str], StreamJob],
    folder: str | None = None,
    num_batches: int = BATCHES,
    batches_per_session: int = BATCHES_PER_SESSION,
) -> DataFrame:
    """Replay ``history`` through a job in ``num_batches`` ranges of ``arrival_column`` and return the result.

    Batches are moved to ``folder/inbox`` in groups of ``batches_per_session``. For each group, a new job
    instance resumes from the checkpoint, processes the available input and stops. A live stream reading
    the same inbox can resume from that checkpoint too.
    """
    spark = history.sparkSession
    folder = folder or create_scratch_folder(spark, "stream")
    files_per_batch = max(history.rdd.getNumPartitions(), 1)
    partitioned_df = history.repartitionByRange(
        num_batches * files_per_batch, arrival_column, xxhash64(*history.columns)
    )
    staging_path = create_scratch_folder(spark, "deliveries")
    delivery_expr = expr(
        f"spark_partition_id() DIV {files_per_batch * batches_per_session}"
    )
    partitioned_df.withColumn("delivery", delivery_expr).write.mode(
        "append"
    ).partitionBy("delivery").parquet(staging_path)

    for delivery_id in range(-(-num_batches // batches_per_session)):
        if files.exists(spark, f"{staging_path}/delivery={delivery_id}"):
            files.move(
                spark,
                f"{staging_path}/delivery={delivery_id}",
                f"{folder}/inbox/backfill-{delivery_id}",
            )
            reader = spark.readStream.schema(history.schema).option(
                "maxFilesPerTrigger", files_per_batch
            )
            job_factory(folder).start(
                reader.parquet(f"{folder}/inbox/*")
            ).awaitTermination()
    return job_factory(folder).result()
