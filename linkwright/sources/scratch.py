"""Intermediate tables, stored in the shared folder set by ``spark.checkpoint.dir``.

Materializing a table truncates lineage, protects against executor loss and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkwright.session import get_parquet_codec, num_shuffle_partitions
from linkwright.sources.files import get_fs_and_path

MAX_LOCAL_ROWS = 10_000

_scope_resources: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` exits, or else when the application does."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    resources = _scope_resources.get()
    if resources is None:
        fs.deleteOnExit(hadoop_path)
    else:
        resources.append((fs, hadoop_path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, so they do not accumulate in long-running streams."""
    resources: list = []
    token = _scope_resources.set(resources)
    try:
        yield
    finally:
        _scope_resources.reset(token)
        for fs, hadoop_path in resources:
            fs.delete(hadoop_path, True)


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure that ``checkpoint()`` has a shared folder to write to."""
    root = _get_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given."""
    spark = spark or df.sparkSession
    path = create_scratch_folder(spark, label)
    df.write.mode("append").parquet(path, compression=get_parquet_codec(spark))
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], label: str, sort: bool = True
) -> DataFrame:
    """Materialize ``df`` bucketed by ``keys``, so that joins on those keys shuffle only the other side.

    Repartition ``df`` by the keys with ``spread`` first, to get one file per shuffle partition. Spark reads bucketing
    metadata only from the catalog, so the table is registered there temporarily and dropped once resolved.
    """
    spark = df.sparkSession
    table_name = f"linkwright_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(num_shuffle_partitions(spark), *keys)
    writer = writer.sortBy(*keys) if sort else writer
    writer.saveAsTable(
        table_name,
        "parquet",
        path=f"{create_scratch_folder(spark, label)}/buckets",
        compression=get_parquet_codec(spark),
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_small(
    df: DataFrame, label: str, max_local_rows: int = MAX_LOCAL_ROWS
) -> DataFrame:
    """Collect a typically small ``df`` into a local relation, or ``materialize`` it if it exceeds ``max_local_rows``."""
    head = df.limit(max_local_rows + 1).toArrow()
    if len(head) > max_local_rows:
        return materialize(df, label)
    return df.sparkSession.createDataFrame(head, df.schema)


class AppendableTable:
    """An append-only scratch table for iterative jobs. All parts are read in a single scan."""

    def __init__(self, spark: SparkSession, label: str, schema: str):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._path = create_scratch_folder(spark, label)
        self._parts = 0

    def add(self, df: DataFrame) -> DataFrame:
        """Append ``df`` as a new part and read that part back."""
        self._parts += 1
        part_path = f"{self._path}/{self._parts}"
        df.select(self._schema.names).write.parquet(part_path)
        return self._spark.read.schema(self._schema).parquet(part_path)

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(self._path)
        )
