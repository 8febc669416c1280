"""Matcher persistence. A matcher is a model and its threshold, published together atomically."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linkwright.operators.calibration import STEP_SCHEMA
from linkwright.operators.tree_model import TreeModel
from linkwright.session import create_local_df
from linkwright.sources import files
from linkwright.sources.releases import Release, ReleaseStore
from linkwright.sources.tables import SCHEMAS

_NODE_SCHEMA = SCHEMAS["matcher_nodes"]


def save_model(spark: SparkSession, model: TreeModel, path: str) -> None:
    """Write the node table and the ordered feature list to the folder ``path``."""
    create_local_df(spark, model.nodes, _NODE_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/nodes")
    files.write_json(spark, f"{path}/features.json", model.features)


def load_model(spark: SparkSession, path: str) -> TreeModel:
    files.require_paths(spark, f"{path}/nodes/_SUCCESS")
    nodes = spark.read.schema(_NODE_SCHEMA).parquet(f"{path}/nodes")
    return TreeModel.from_table(nodes, files.read_json(spark, f"{path}/features.json"))


def save_threshold(spark: SparkSession, threshold: float, path: str) -> None:
    """Write the threshold as a plain number in a text file."""
    files.write_json(spark, path, threshold)


def load_threshold(spark: SparkSession, path: str) -> float:
    threshold = float(files.read_json(spark, path))
    if not 0 <= threshold <= 1:
        raise ValueError(f"{path} holds {threshold}, which is not a probability")
    return threshold


class Matcher(NamedTuple):
    model: TreeModel
    threshold: float


class MatcherFiles(NamedTuple):
    model_path: str
    threshold_path: str


class MatcherStore:
    """Versioned matcher storage. The model and threshold are updated atomically, even if a job is interrupted."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.releases = ReleaseStore(spark, folder)

    def files(self) -> MatcherFiles:
        """Return the paths of the current model and threshold."""
        return self._files_of(self.releases.get())

    def load(self) -> Matcher:
        model_path, threshold_path = self.files()
        return Matcher(
            load_model(self.spark, model_path),
            load_threshold(self.spark, threshold_path),
        )

    @contextmanager
    def replacing(self) -> Iterator[MatcherFiles]:
        """Yield output paths for a new model and threshold, and publish them only if the block succeeds."""
        with self.releases.publishing() as release:
            release.facts["model_folder"] = release.name
            yield self._files_of(release)

    def save(self, model: TreeModel, threshold: float) -> None:
        with self.replacing() as paths:
            save_model(self.spark, model, paths.model_path)
            save_threshold(self.spark, threshold, paths.threshold_path)

    def retune(self, threshold: float) -> None:
        """Publish a new threshold for the current model without rewriting the model files."""
        with self.releases.publishing() as release:
            release.facts.update(self.releases.get().facts)
            save_threshold(
                self.spark, threshold, self._files_of(release).threshold_path
            )

    def _files_of(self, release: Release) -> MatcherFiles:
        model_folder = f"{self.releases.root}/{release.facts['model_folder']}"
        return MatcherFiles(f"{model_folder}/model", f"{release.folder}/threshold.txt")


def save_calibration(steps: DataFrame, path: str) -> None:
    steps.write.mode("overwrite").parquet(f"{path}/steps")


def load_calibration(spark: SparkSession, path: str) -> DataFrame:
    files.require_paths(spark, f"{path}/steps/_SUCCESS")
    return spark.read.schema(STEP_SCHEMA).parquet(f"{path}/steps")
