"""Access to a directory of input tables and the inputs that jobs commonly derive from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkwright.defaults import MASTER_SOURCE, MATCH_THRESHOLD, SOURCES
from linkwright.operators.blocking import top_candidates
from linkwright.operators.decisions import best_scores, best_scores_at_least
from linkwright.operators.embeddings import NameEncoder
from linkwright.operators.features import pair_features
from linkwright.operators.neighbours import approximate_neighbours, pool_of, queries_of
from linkwright.operators.normalize import (
    TEXT_FIELDS,
    TOKEN_FIELDS,
    prepare_for_features,
    prepare_records,
)
from linkwright.operators.tree_model import TreeModel
from linkwright.operators.truth import (
    label_candidates,
    label_pairs,
    explode_truth_pairs,
)
from linkwright.plans.embedding import build_name_vectors
from linkwright.plans.workspace import Workspace
from linkwright.session import map_concurrently
from linkwright.sources.tables import (
    TRUTH_TABLE,
    read_sources,
    read_table,
    source_table,
)
from linkwright.sources.tsv import tsv_path, write_tsv


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def rows(self, split: str = "train", sources: Sequence[int] = SOURCES) -> DataFrame:
        """Read the raw source rows, including duplicates."""
        return read_sources(self.spark, self.data_dir, split, sources)

    def distinct(
        self, *columns: str, split: str = "train", sources: Sequence[int] = SOURCES
    ) -> DataFrame:
        """Return deduplicated records with ``source``, ``entity_id`` and the raw ``columns``."""
        return (
            self.rows(split, sources).select("source", "entity_id", *columns).distinct()
        )

    def records(
        self, split: str = "train", sources: Sequence[int] = SOURCES
    ) -> DataFrame:
        """Return deduplicated, normalised records, prepared for computing features on capped candidate pairs."""
        return prepare_for_features(self.rows(split, sources))

    def tokens(
        self, *columns: str, split: str = "train", sources: Sequence[int] = SOURCES
    ) -> DataFrame:
        """Return deduplicated records with only the token lists used for blocking and any raw ``columns``."""
        return prepare_records(self.rows(split, sources), (*TOKEN_FIELDS, *columns))

    def texts(self, *columns: str, sources: Sequence[int] = SOURCES) -> DataFrame:
        """Return deduplicated training records with only their normalised text fields and any extra ``columns``."""
        return prepare_records(self.rows("train", sources), (*TEXT_FIELDS, *columns))

    def features(self, split: str = "train") -> DataFrame:
        """Compute features for the top candidates from token blocking."""
        records = self.records(split)
        return pair_features(top_candidates(records), records)

    def labelled_features(self) -> DataFrame:
        """Return the training ``features`` with their ``label``, which is joined first, while rows are still narrow."""
        records = self.records()
        return pair_features(
            label_candidates(top_candidates(records), self.true_pairs()),
            records,
            keep=("label",),
        )

    def encoder(self) -> NameEncoder:
        return NameEncoder(self.table("encoder_grams"))

    def vectors(self) -> DataFrame:
        """Return deduplicated training records with their name ``embedding``."""
        return build_name_vectors(self.rows(), self.encoder())

    def neighbours(self) -> DataFrame:
        """Find each training master record's approximate nearest neighbours by name."""
        vectors = self.vectors()
        return approximate_neighbours(queries_of(vectors), pool_of(vectors))

    def entities(self, split: str = "train") -> DataFrame:
        """Return the ``s1_id`` and ``country`` of every master record."""
        return self.table(source_table(split, MASTER_SOURCE)).selectExpr(
            "entity_id AS s1_id", "country"
        )

    def true_pairs(self) -> DataFrame:
        return explode_truth_pairs(self.table("train_ground_truth"))

    def logged_scores(self) -> DataFrame:
        """Return the external matcher's pairs with their highest ``proba`` and their ``label``."""
        return label_pairs(best_scores(self.table("score_log")), self.true_pairs())

    def logged_matches(self) -> DataFrame:
        """Return the pairs that the external matcher scored as a match at least once."""
        return best_scores_at_least(self.table("score_log"))

    def model(self) -> TreeModel:
        return TreeModel.from_table(self.table("matcher_nodes"))

    def workspace_with_matcher(self) -> Workspace:
        """Create a scratch workspace and save the dataset's model as its matcher, with the default threshold."""
        workspace = Workspace(self.spark)
        workspace.matcher.save(self.model(), MATCH_THRESHOLD)
        return workspace

    def export_tsv(self, table_names: Sequence[str], output_dir: str) -> str:
        """Export tables as TSV input for the file-based jobs, and return ``output_dir``."""
        map_concurrently(
            self.spark,
            lambda name: write_tsv(self.table(name), tsv_path(output_dir, name)),
            table_names,
        )
        return output_dir

    def export_truth(self, output_dir: str) -> str:
        """Export only the ground truth as TSV, and return its path."""
        return tsv_path(self.export_tsv([TRUTH_TABLE], output_dir), TRUTH_TABLE)
