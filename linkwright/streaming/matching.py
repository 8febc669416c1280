"""Streaming linkage jobs: candidates and best matches for incoming records, and match lists from scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, lit, struct

from linkwright.defaults import MATCH_THRESHOLD, PAIR_KEYS
from linkwright.operators.changes import latest_changes, valid_changes
from linkwright.operators.decisions import select_best_master, aggregate_id_lists
from linkwright.operators.features import pair_features
from linkwright.operators.master_index import candidates_for_changes, index_masters
from linkwright.operators.normalize import normalize_records
from linkwright.operators.token_index import WORDY_TAG, record_terms
from linkwright.operators.tree_model import score_pairs
from linkwright.session import spread, union_by_name
from linkwright.sources import files
from linkwright.sources.buckets import BUCKET, Buckets
from linkwright.sources.matchers import load_model
from linkwright.sources.scratch import materialize
from linkwright.sources.versioned import AppendedTable, KeyedTable
from linkwright.streaming.job import StreamJob
from linkwright.streaming.records import deduplicate_changes


class _MasterLookup(StreamJob):
    """Base job that normalizes and indexes the raw master records on first start and reuses them after restarts.

    Both tables are bucketed, so each micro-batch reads only the buckets it needs.
    """

    def __init__(self, spark: SparkSession, folder: str, master_rows: DataFrame):
        super().__init__(spark, folder)
        self.by_id = Buckets.of_folder(spark, folder, "entity_id")
        # The WORDY_TAG terms a batch needs are not known up front, so their few posting lists share a bucket
        # that is always read.
        self.by_term = Buckets.of_folder(
            spark, folder, f"if(startswith(term, '{WORDY_TAG}'), NULL, term)"
        )
        self.masters = self._stored(
            "masters", self.by_id, normalize_records(spread(master_rows, "entity_id"))
        )
        self.index = self._stored(
            "master_index", self.by_term, index_masters(self.masters)
        )

    def _stored(self, table_name: str, buckets: Buckets, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{table_name}"
        if not files.exists(self.spark, f"{path}/_SUCCESS"):
            buckets.write(df, path)
        return self.spark.read.schema(df.withColumn(BUCKET, lit(0)).schema).parquet(
            path
        )

    def candidates_for(self, batch_df: DataFrame) -> DataFrame:
        terms_df = batch_df.select(
            explode(array_append(record_terms(), WORDY_TAG)).alias("term")
        )
        return candidates_for_changes(
            batch_df, self.index.filter(self.by_term.holding(terms_df)).drop(BUCKET)
        )

    def masters_in(self, pairs_df: DataFrame) -> DataFrame:
        ids_df = pairs_df.selectExpr("s1_id AS entity_id")
        return (
            self.masters.filter(self.by_id.holding(ids_df))
            .drop(BUCKET)
            .join(ids_df, "entity_id", "left_semi")
        )


class ArrivalCandidates(_MasterLookup):
    """Appends the top-ranked master candidates for each valid upsert."""

    def __init__(self, spark: SparkSession, folder: str, master_rows: DataFrame):
        super().__init__(spark, folder, master_rows)
        schema = "change_id bigint, s1_id string, o_id string, by_name_token int, by_addr_token int, pair_rank int"
        self.candidates = AppendedTable(spark, f"{folder}/candidates", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return normalize_records(
            deduplicate_changes(
                valid_changes(stream_df).filter("change_kind = 'upsert'")
            )
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.candidates.append(self.candidates_for(self.settled(batch_df)), version)

    def result(self) -> DataFrame:
        return self.candidates.read()


class RecordLinks(_MasterLookup):
    """Maintains the best master match for each changed record. An upsert replaces the link; a delete removes it."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        master_rows: DataFrame,
        model_path: str,
        threshold: float = MATCH_THRESHOLD,
    ):
        super().__init__(spark, folder, master_rows)
        self.model = load_model(spark, model_path)
        self.threshold = threshold
        self.links = KeyedTable(
            spark,
            f"{folder}/links",
            "o_id string, change_id bigint, s1_id string, proba double",
            ["o_id"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return normalize_records(
            latest_changes(valid_changes(stream_df)).drop("changes")
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        batch_df = self.settled(batch_df)
        # Materialize the candidates so Spark knows they are small and can join without shuffling the master table.
        candidates_df = materialize(self.candidates_for(batch_df), "candidates")
        features_df = pair_features(
            candidates_df, union_by_name([self.masters_in(candidates_df), batch_df])
        )
        links_df = select_best_master(
            score_pairs(features_df, self.model), self.threshold
        )
        changed_df = batch_df.selectExpr("entity_id AS o_id", "change_id", "is_deleted")
        self.links.upsert(
            changed_df.join(links_df, "o_id", "left"), version, removed="is_deleted"
        )

    def result(self) -> DataFrame:
        return self.links.read()


class MatchLists(StreamJob):
    """Maintains each master record's match list from the latest score of each of its pairs."""

    feed = "score_log"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = MATCH_THRESHOLD
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.scores = KeyedTable(
            spark,
            f"{folder}/scores",
            "s1_id string, o_id string, proba double",
            PAIR_KEYS,
        )
        schema = "s1_id string, pairs bigint, matches bigint, matched_entity_ids string"
        self.lists = KeyedTable(spark, f"{folder}/lists", schema, ["s1_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # State is keyed by pair, so a master record with many pairs does not cause skew.
        scored_df = stream_df.dropna(subset=["proba", "scored_at"])
        return scored_df.groupBy(PAIR_KEYS).agg(
            F.max(struct("scored_at", "proba"))["proba"].alias("proba")
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        batch_df = self.settled(batch_df)
        self.scores.upsert(batch_df, version)
        scores_df = self.scores.read(
            before=version + 1, among=batch_df.select("s1_id").distinct()
        )
        is_match = col("proba") >= self.threshold
        lists_df = aggregate_id_lists(
            scores_df,
            {"matched_entity_ids": is_match},
            {"pairs": lit(True), "matches": is_match},
        )
        self.lists.upsert(lists_df, version)

    def result(self) -> DataFrame:
        return self.lists.read()
