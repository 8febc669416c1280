"""Streaming jobs over the change feed: normalization, latest record versions, token frequencies and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from linkwright.defaults import MAX_TOKEN_FREQUENCY
from linkwright.operators.changes import (
    VALUES,
    check_changes,
    feed_quality,
    latest_changes,
    valid_changes,
)
from linkwright.operators.normalize import (
    TOKEN_FIELDS,
    noisy_of,
    normalize_records,
    prepare_records,
)
from linkwright.operators.token_index import (
    BLOCK_KEY,
    as_documents,
    field_and_token,
    record_terms,
    term_frequencies,
)
from linkwright.sources.record_store import RecordStore
from linkwright.sources.scratch import materialize
from linkwright.sources.tables import QUARANTINED_CHANGE_SCHEMA
from linkwright.sources.versioned import AppendedTable, KeyedTable
from linkwright.streaming.job import StreamJob


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate on ``change_id``, no matter how late a duplicate arrives."""
    return changes_df.dropDuplicates(["change_id"])


class NormalizedChanges(StreamJob):
    """Normalizes and appends valid changes, and quarantines invalid ones with their validation error."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "change_id bigint, entity_id string, source int, change_kind string, country string, "
            "name_normalized_full string, name_normalized_core string, name_tokens array<string>, "
            "name_has_devanagari boolean, name_legal_markers array<string>, addr_normalized_full string, "
            "addr_tokens array<string>, addr_pin_candidates array<string>"
        )
        self.changes = AppendedTable(spark, f"{folder}/changes", schema)
        self.quarantine = AppendedTable(
            spark, f"{folder}/quarantine", QUARANTINED_CHANGE_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return check_changes(deduplicate_changes(stream_df))

    def store(self, batch_df: DataFrame, version: int) -> None:
        batch_df = self.settled(batch_df)
        self.changes.append(
            normalize_records(batch_df.filter("problem IS NULL")), version
        )
        self.quarantine.append(batch_df.filter("problem IS NOT NULL"), version)

    def result(self) -> DataFrame:
        return self.changes.read()


class CurrentRecords(StreamJob):
    """Maintains the latest version of each changed record; an out-of-order change only increments its change count."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "entity_id string, change_id bigint, is_deleted boolean, business_name string, "
            "business_address string, country string, changes bigint"
        )
        self.records = KeyedTable(spark, f"{folder}/records", schema, ["entity_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return latest_changes(deduplicate_changes(valid_changes(stream_df)))

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.records.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self.records.read()


class TokenFrequencies(StreamJob):
    """Maintains blocking token frequencies: each change retracts the record's old tokens and adds its new ones."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        starting_rows: DataFrame,
        cap: int = MAX_TOKEN_FREQUENCY,
    ):
        """``starting_rows`` holds the raw rows of all sources and is read only on first start."""
        super().__init__(spark, folder)
        self.cap = cap
        self.records = RecordStore(spark, f"{folder}/records")
        schema = "source int, country string, term string, freq_before bigint, freq_after bigint"
        self.frequencies = KeyedTable(spark, f"{folder}/frequencies", schema, BLOCK_KEY)
        if not self.frequencies.versions():
            records_df = prepare_records(
                starting_rows, ("business_name", "business_address", *TOKEN_FIELDS)
            )
            self.records.seed(noisy_of(records_df))
            counts_df = term_frequencies(as_documents(records_df))
            self.frequencies.upsert(
                counts_df.selectExpr(
                    *BLOCK_KEY, "freq AS freq_before", "freq AS freq_after"
                ),
                0,
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return valid_changes(stream_df)

    def store(self, batch_df: DataFrame, version: int) -> None:
        applied_df = self.records.merge(self.settled(batch_df), version)
        old_cols = ", ".join(f"old.{name}" for name in VALUES)
        new_cols = ", ".join(VALUES)
        signed_df = applied_df.selectExpr(
            "source", f"stack(2, -1, {old_cols}, 1, {new_cols}) AS (sign, {new_cols})"
        )
        deltas_df = (
            normalize_records(signed_df.filter("country IS NOT NULL"))
            .withColumn("term", explode(record_terms()))
            .groupBy(BLOCK_KEY)
            .agg(F.sum("sign").alias("shift"))
        )
        deltas_df = materialize(deltas_df.filter("shift != 0"), "shifts")
        counts_df = deltas_df.join(
            self.frequencies.read(before=version, among=deltas_df.select(BLOCK_KEY)),
            BLOCK_KEY,
            "left",
        ).fillna(0)
        self.frequencies.upsert(
            counts_df.withColumn("freq_after", expr("freq_after + shift")), version
        )

    def result(self) -> DataFrame:
        """Return tokens whose frequency differs from its initial value, flagging those that crossed the cap."""
        crossed_cap = expr(
            f"(freq_before > {self.cap}) != (freq_after > {self.cap}) AS crossed_cap"
        )
        changed_df = self.frequencies.read().filter("freq_before != freq_after")
        return changed_df.select(
            "source",
            "country",
            *field_and_token(),
            "freq_before",
            "freq_after",
            crossed_cap,
        )


class FeedQuality(StreamJob):
    """Maintains a daily data quality report per source, counting invalid, late and incomplete changes."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "received_day date, source int, changes bigint, invalid bigint, upserts bigint, deletes bigint, "
            "late bigint, no_address bigint, no_country bigint"
        )
        self.days = KeyedTable(
            spark, f"{folder}/report", schema, ["received_day", "source"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return feed_quality(deduplicate_changes(stream_df))

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.days.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self.days.read()
