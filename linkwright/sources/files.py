"""File utilities for any Hadoop-compatible file system available to the session."""

from __future__ import annotations

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing all missing paths, if there are any."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_completed_folders(spark: SparkSession, path: str, marker: str) -> list[str]:
    """Return the names of the folders under ``path`` that contain the ``marker`` file."""
    return [
        marker_path.split("/")[-2]
        for marker_path in glob_paths(spark, f"{path}/*/{marker}")
    ]


def move(spark: SparkSession, path: str, target: str) -> None:
    fs, source = get_fs_and_path(spark, path)
    destination = get_fs_and_path(spark, target)[1]
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"could not move {path} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write JSON to a temporary file and rename it, so that an interrupted write leaves the old value intact."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder or '.'}/.{name}.draft"
    write_bytes(spark, temp_path, json.dumps(value, indent=2).encode())
    (fs, source), (_, destination) = get_fs_and_path(spark, temp_path), get_fs_and_path(
        spark, path
    )
    if not fs.rename(source, destination):
        _rename(spark, temp_path, path, "OVERWRITE")


def move_if_free(spark: SparkSession, path: str, target: str) -> bool:
    """Move a file unless ``target`` exists, and return whether it moved. Only one concurrent caller succeeds."""
    fs, destination = get_fs_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    try:
        _rename(spark, path, target, "NONE")
    except Py4JJavaError:
        if not fs.exists(destination):
            raise
        return False
    return True


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file unless it exists, and return whether this call created it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    try:
        return fs.createNewFile(hadoop_path)
    except Py4JJavaError:
        if not fs.exists(hadoop_path):
            raise
        return False


def _rename(spark: SparkSession, path: str, target: str, option: str) -> None:
    """Rename a file through ``FileContext``, the only Hadoop API whose rename takes an overwrite option."""
    (fs, source), (_, destination) = get_fs_and_path(spark, path), get_fs_and_path(
        spark, target
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = getattr(hadoop.Options.Rename, option)
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        source, destination, options
    )


def read_json(spark: SparkSession, path: str) -> Any:
    require_paths(spark, path)
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.getScheme() == "file":
        # Bypass local checksum verification, which would fail on a manually edited file.
        fs = fs.getRawFileSystem()
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
