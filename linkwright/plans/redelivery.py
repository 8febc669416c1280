"""Incremental linking of redelivered source files, using fingerprints to detect changes.

A *unit* is a (noisy source, country) partition that is linked independently. Its capped pairs are reused while its
records, its country's master records and the blocking config are unchanged. Its scores are reused if the model is
also unchanged. Changing the threshold only rebuilds the result lists.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from linkwright.defaults import (
    CANDIDATE_THRESHOLD,
    MASTER_SOURCE,
    PAIR_KEYS,
    SOURCES,
    UNIT_KEYS,
)
from linkwright.operators.blocking import Blocking, top_candidates
from linkwright.operators.decisions import decide_pairs
from linkwright.operators.features import pair_features
from linkwright.operators.fingerprints import (
    extend_fingerprints,
    fingerprint,
    linkable_units,
    filter_records_by_units,
    row_hash,
    table_fingerprint,
)
from linkwright.operators.normalize import masters_of, prepare_for_features
from linkwright.operators.tree_model import score_pairs
from linkwright.plans.preparation import read_source, refuse_repeats
from linkwright.plans.publishing import publish_results
from linkwright.plans.reporting import log_rows
from linkwright.plans.workspace import CAPPED_SCHEMA, Workspace
from linkwright.session import (
    map_concurrently,
    create_local_df,
    union_by_name,
    run_concurrently,
)
from linkwright.sources.matchers import Matcher
from linkwright.sources.releases import Release, ReleaseStore
from linkwright.sources.scratch import materialize, materialize_small
from linkwright.sources.stages import UnitStore, write_table
from linkwright.sources.tables import RECORD_COLUMNS, source_table
from linkwright.sources.tsv import Dialect

_VALUE_COLUMNS = ["business_name", "business_address"]
_COUNT_COLUMNS = ["pairs", "candidates", "matches"]

# Tables saved alongside the scores for a completed run: per-unit counts and a hash of each record.
_RUN_TABLES = {
    "counts": "source int, country string, fingerprint string, pairs bigint, candidates bigint, matches bigint",
    "records": "source int, country string, entity_id string, digest bigint",
}


@dataclass
class UnitLinker:
    """Links one split using the matcher in ``work`` and stores per-unit results under ``work/units/SPLIT``."""

    work: Workspace
    split: str = "test"
    blocking: Blocking = Blocking()
    dialect: Dialect = Dialect()
    max_parts: int | None = None

    def __post_init__(self) -> None:
        self.spark, units_dir = self.work.spark, self.work.path("units", self.split)
        score_schema = (
            "s1_id string, o_id string, source int, country string, proba double"
        )
        self.capped = UnitStore(
            self.spark,
            f"{units_dir}/capped",
            f"{CAPPED_SCHEMA}, country string",
            commits=1,
        )
        self.scores = UnitStore(
            self.spark, f"{units_dir}/scores", score_schema, commits=1
        )
        self.runs = ReleaseStore(self.spark, f"{units_dir}/scores/runs")

    def run(self, input_dir: str, output_dir: str) -> DataFrame:
        """Publish the same results as a full run on the input files, skipping writes if already up to date.

        Returns one row per unit in this run or the last completed run, with its ``action`` ('added', 'removed',
        'kept' or 'recomputed'), ``changed_records``, and current ``pairs``, ``candidates`` and ``matches`` counts.
        """
        matcher, raw_records = run_concurrently(
            self.spark, self.work.matcher.load, lambda: self._read(input_dir)
        )
        units = self._bring_up_to_date(raw_records, matcher)
        entities = masters_of(raw_records).selectExpr("entity_id AS s1_id")
        run_fingerprint = fingerprint(
            *map_concurrently(self.spark, table_fingerprint, [units, entities]),
            matcher.threshold,
        )
        decisions = decide_pairs(self.scores.read(), matcher.threshold)
        if not ReleaseStore(self.spark, output_dir).is_current(
            release_label := fingerprint(run_fingerprint, self.max_parts)
        ):
            publish_results(
                decisions, entities, output_dir, self.max_parts, release_label
            )

        previous_run = self.runs.current()
        if not self.runs.is_current(run_fingerprint):
            self._record_run(run_fingerprint, raw_records, units, decisions)
        summary = materialize_small(
            self._compare(previous_run, self.runs.get()), "unit-summary"
        )
        log_rows(f"{self.split} unit", summary)
        return summary

    def _read(self, input_dir: str) -> DataFrame:
        """Read and materialise all sources so that fingerprinting and linking use the same snapshot."""

        def load_source(source: int) -> DataFrame:
            source_df = read_source(
                self.spark, input_dir, self.split, source, self.dialect
            )
            return source_df.select(lit(source).alias("source"), *RECORD_COLUMNS)

        raw_records = materialize(
            union_by_name(map_concurrently(self.spark, load_source, SOURCES)),
            "delivered-rows",
        )
        refuse_repeats(
            masters_of(raw_records),
            "entity_id",
            source_table(self.split, MASTER_SOURCE),
        )
        return raw_records

    def _bring_up_to_date(self, raw_records: DataFrame, matcher: Matcher) -> DataFrame:
        """Compute capped pairs and scores for new or stale units; return all units with their score fingerprints."""
        min_score = min(CANDIDATE_THRESHOLD, matcher.threshold)
        units = materialize_small(
            linkable_units(raw_records, _VALUE_COLUMNS, self.blocking), "units"
        )
        scored_units = extend_fingerprints(units, matcher.model.nodes, min_score)

        @cache
        def prepare_records() -> DataFrame:
            pending_units = self.capped.pending(units).union(
                self.scores.pending(scored_units)
            )
            return prepare_for_features(
                filter_records_by_units(
                    raw_records, materialize_small(pending_units, "units")
                )
            )

        def score_units(batch: DataFrame) -> DataFrame:
            features = pair_features(
                self.capped.read_units(batch), prepare_records(), keep=("country",)
            )
            return (
                score_pairs(features, matcher.model)
                .filter(col("proba") >= min_score)
                .select(*PAIR_KEYS, *UNIT_KEYS, "proba")
            )

        self.capped.complete(
            units,
            lambda batch: top_candidates(
                filter_records_by_units(prepare_records(), batch), self.blocking
            ),
        )
        self.scores.complete(scored_units, score_units)
        return scored_units

    def _record_run(
        self,
        run_fingerprint: str,
        records: DataFrame,
        units: DataFrame,
        decisions: DataFrame,
    ) -> None:
        count_exprs = count_if("is_candidate").alias("candidates"), count_if(
            "is_match"
        ).alias("matches")
        counts = (
            units.select(*UNIT_KEYS, "fingerprint")
            .join(
                self.capped.ledger().selectExpr(*UNIT_KEYS, "rows AS pairs"), UNIT_KEYS
            )
            .join(decisions.groupBy(UNIT_KEYS).agg(*count_exprs), UNIT_KEYS, "left")
        )
        hashes = records.join(units, UNIT_KEYS, "left_semi").select(
            *UNIT_KEYS, "entity_id", row_hash(*_VALUE_COLUMNS).alias("digest")
        )
        with self.runs.publishing(run_fingerprint) as run:
            run_concurrently(
                self.spark,
                lambda: write_table(
                    counts.fillna(0, _COUNT_COLUMNS), f"{run.folder}/counts"
                ),
                lambda: write_table(hashes, f"{run.folder}/records"),
            )

    def _table(self, run: Release | None, name: str) -> DataFrame:
        if run is None:
            return create_local_df(self.spark, [], _RUN_TABLES[name])
        return self.spark.read.schema(_RUN_TABLES[name]).parquet(f"{run.folder}/{name}")

    def _compare(self, old_run: Release | None, new_run: Release) -> DataFrame:
        action_sql = """CASE
            WHEN earlier IS NULL THEN 'added'
            WHEN fingerprint IS NULL THEN 'removed'
            WHEN fingerprint = earlier THEN 'kept'
            ELSE 'recomputed' END AS action"""
        old_units = self._table(old_run, "counts").selectExpr(
            *UNIT_KEYS, "fingerprint AS earlier"
        )
        units = (
            self._table(new_run, "counts")
            .join(old_units, UNIT_KEYS, "full")
            .selectExpr(*UNIT_KEYS, action_sql, *_COUNT_COLUMNS)
        )
        units = materialize_small(units, "units")
        hashes = union_by_name(
            self._table(run, "records").withColumn("run", lit(i))
            for i, run in enumerate((old_run, new_run))
        )
        change_counts = (
            hashes.join(units.filter("action != 'kept'"), UNIT_KEYS, "left_semi")
            .groupBy(*UNIT_KEYS, "entity_id", "digest")
            .agg((F.min("run") == F.max("run")).alias("in_one_run"))
            .filter("in_one_run")
            .groupBy(UNIT_KEYS)
            .agg(count_distinct("entity_id").alias("changed_records"))
        )
        return (
            units.join(change_counts, UNIT_KEYS, "left")
            .select(*UNIT_KEYS, "action", "changed_records", *_COUNT_COLUMNS)
            .fillna(0)
        )
