"""Working directory for the intermediate results shared between the stages of a linking run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkwright.defaults import MASTER_SOURCE, NOISY_SOURCES
from linkwright.operators.normalize import ADDRESS_FIELDS, NAME_FIELDS
from linkwright.session import create_local_df, spread, union_by_name
from linkwright.sources import files
from linkwright.sources.matchers import MatcherStore
from linkwright.sources.scratch import materialize_bucketed, create_scratch_folder
from linkwright.sources.stages import UnitStore
from linkwright.sources.tables import RECORD_COLUMNS

CANDIDATE_SCHEMA = (
    "s1_id string, o_id string, source int, by_name_token int, by_addr_token int"
)
CAPPED_SCHEMA = f"{CANDIDATE_SCHEMA}, name_ov int, addr_ov int, pair_rank int"
FEATURE_SCHEMA = (
    f"{CANDIDATE_SCHEMA}, name_jw_full double, name_jw_core double, name_lev_sim double, name_tok_jaccard double, "
    "addr_jw_full double, addr_lev_sim double, addr_tok_jaccard double, pin_match int, legal_marker_match int, "
    "name_len_diff bigint"
)

NEIGHBOUR_SCHEMA = (
    "s1_id string, o_id string, source int, country string, embed_score double"
)

_PAIR_TABLES = {
    "candidates": f"{CANDIDATE_SCHEMA}, country string",
    "capped": f"{CAPPED_SCHEMA}, country string",
    "features": FEATURE_SCHEMA,
    "decisions": "s1_id string, o_id string, source int, proba double, is_candidate boolean, is_match boolean",
}


class Workspace:
    def __init__(
        self, spark: SparkSession, root: str | None = None, matcher: str | None = None
    ):
        """Create a workspace at ``root``, defaulting to a new scratch directory with the application's lifetime.

        The model and its threshold are stored in the ``matcher`` directory, which defaults to ``root/matcher``.
        """
        self.spark = spark
        self.root = root or create_scratch_folder(spark, "work")
        self.matcher = MatcherStore(spark, matcher or self.path("matcher"))

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def table(self, *parts: str) -> DataFrame:
        """Read a table produced by a single write, raising if its ``_SUCCESS`` marker is missing."""
        files.require_paths(self.spark, self.path(*parts, "_SUCCESS"))
        return self.spark.read.parquet(self.path(*parts))

    def normalized_path(self, split: str, source: int) -> str:
        return self.path("normalized", split, f"source={source}")

    def normalized(self, split: str, source: int) -> DataFrame:
        """Read the normalised rows of one source, including duplicates and extra columns."""
        return self.table("normalized", split, f"source={source}").withColumn(
            "source", lit(source)
        )

    def rows(self, split: str, sources: Sequence[int] = NOISY_SOURCES) -> DataFrame:
        """Read the raw and normalised columns of the master source and ``sources``, including duplicates."""
        columns = ["source", *RECORD_COLUMNS, *NAME_FIELDS, *ADDRESS_FIELDS]
        return union_by_name(
            self.normalized(split, source).select(columns)
            for source in (MASTER_SOURCE, *sources)
        )

    def records(self, split: str, sources: Sequence[int] = NOISY_SOURCES) -> DataFrame:
        """Return the deduplicated records of the master source and ``sources``, bucketed by ``entity_id``."""
        distinct_records = spread(
            self.rows(split, sources)
            .drop("business_name", "business_address")
            .distinct(),
            "entity_id",
        )
        return materialize_bucketed(distinct_records, ["entity_id"], "records")

    def entities(self, split: str) -> DataFrame:
        return self.normalized(split, MASTER_SOURCE).selectExpr("entity_id AS s1_id")

    def capped_units(self, split: str) -> UnitStore:
        """Return the store for pairs written by the resumable cap stage."""
        return UnitStore(
            self.spark, self.path("capped_units", split), _PAIR_TABLES["capped"]
        )

    def neighbours(self, split: str) -> UnitStore:
        return UnitStore(self.spark, self.path("neighbours", split), NEIGHBOUR_SCHEMA)

    def validation_pairs(self, feature_columns: Sequence[str]) -> DataFrame:
        """Read the labelled validation pairs saved during training, with their ``feature_columns``."""
        files.require_paths(self.spark, self.path("learning_pairs", "_SUCCESS"))
        path = self.path("learning_pairs", "side=validation")
        if not files.exists(self.spark, path):
            feature_schema = ", ".join(f"{name} double" for name in feature_columns)
            return create_local_df(
                self.spark,
                [],
                f"s1_id string, o_id string, label int, {feature_schema}",
            )
        return self.spark.read.parquet(path)

    def pairs(
        self, stage: str, split: str, sources: Sequence[int] = NOISY_SOURCES
    ) -> DataFrame:
        """Read the output of ``stage`` ('candidates', 'capped', 'features' or 'decisions') for ``sources``."""
        path = self.path(stage, split)
        files.require_paths(
            self.spark, *(f"{path}/source={source}/_SUCCESS" for source in sources)
        )
        pairs_df = self.spark.read.schema(_PAIR_TABLES[stage]).parquet(path)
        return pairs_df.filter(col("source").isin(*sources)).drop("country_key")
