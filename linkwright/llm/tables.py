"""Read corpus tables, sample labelled documents and materialize intermediate results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from linkwright.session import default_parallelism, eager_shuffle_cleanup
from linkwright.sources.files import get_fs_and_path
from linkwright.sources.scratch import materialize, create_scratch_folder, scratch_scope

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single small file may have only one row group, so repartition it across cores."""
    documents = read_table(spark, data_dir, "documents")
    fs, path = get_fs_and_path(spark, f"{data_dir}/documents.parquet")
    status = fs.getFileStatus(path)
    return (
        documents.repartition(default_parallelism(spark))
        if status.isFile() and status.getLen() < _ROW_GROUP_BYTES
        else documents
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_labels: int, quality: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``quality`` for a deterministic sample of up to ``max_labels`` labelled ids.

    Labels with a null id or quality are ignored. If an id has multiple labels, the lowest quality is used.
    If ``quality`` is given, only ids with that quality are sampled.
    """
    quality_df = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    if quality is not None:
        quality_df = quality_df.filter(col("quality") == quality)
    sample_df = quality_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
    return documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and clean up its upstream shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def store_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``job`` like ``store``, then delete the job's intermediate tables."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope(), eager_shuffle_cleanup(spark):
        result_df = job()
        result_df.write.mode("append").parquet(folder)
    return spark.read.schema(result_df.schema).parquet(folder)
