"""Use linked records to enrich master data and mine token aliases for the normaliser."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from linkwright.operators.normalize import attach_records, masters_of, noisy_of
from linkwright.sources.scratch import materialize

MIN_ALIAS_VOTES = 3


def enrich_masters(matches: DataFrame, records: DataFrame) -> DataFrame:
    """Return each master's address and the most frequent postal code and alternative name among its matches.

    A missing or unusable address is filled from the highest-scoring match that has one. Ties go to the lowest value.
    """
    # Join the noisy records last so rows for a skewed master key stay distributed and can be pre-aggregated map-side.
    master_names = masters_of(records).selectExpr(
        "entity_id AS s1_id", "name_normalized_core AS own_name"
    )
    matched = matches.join(master_names, "s1_id").join(
        noisy_of(records).withColumnRenamed("entity_id", "o_id"), "o_id"
    )
    address_struct = "struct(-proba, o_id AS donor_id, business_address AS donated)"
    best_addresses = matched.groupBy("s1_id").agg(
        count("*").alias("copies"),
        expr(f"min(if(addr_normalized_full != '', {address_struct}, NULL)) AS donor"),
    )

    alias_expr = "nullif(name_normalized_core, own_name)"
    unpivot_expr = f"stack(2, 'postal_code', array_distinct(addr_pin_candidates), 'alias_name', array({alias_expr}))"
    most_frequent_values = (
        matched.selectExpr("s1_id", f"{unpivot_expr} AS (topic, choices)")
        .selectExpr("s1_id", "topic", "explode(choices) AS choice")
        .filter("choice != ''")
        .groupBy("s1_id", "topic", "choice")
        .count()
        .groupBy("s1_id")
        .agg(
            *(
                expr(
                    f"min(if(topic = '{field}', struct(-count, choice), NULL)).choice AS {field}"
                )
                for field in ("postal_code", "alias_name")
            )
        )
    )
    return (
        masters_of(records)
        .selectExpr(
            "entity_id AS s1_id",
            "business_address",
            "addr_normalized_full != '' AS has_address",
        )
        .join(best_addresses, "s1_id", "left")
        .join(most_frequent_values, "s1_id", "left")
        .selectExpr(
            "s1_id",
            "nvl(copies, 0) AS copies",
            "if(has_address, business_address, donor.donated) AS address",
            "if(has_address, s1_id, donor.donor_id) AS address_from",
            "postal_code",
            "alias_name",
        )
    )


def mine_token_aliases(
    true_pairs: DataFrame, records: DataFrame, min_votes: int = MIN_ALIAS_VOTES
) -> DataFrame:
    """Find token substitutions in true pairs. A field that differs by one token on each side counts as one vote."""
    token_diff_exprs = ", ".join(
        f"'{field}', array_except(left_{tokens}, right_{tokens}), array_except(right_{tokens}, left_{tokens})"
        for field, tokens in (("name", "name_tokens"), ("address", "addr_tokens"))
    )
    vote_counts = materialize(
        attach_records(true_pairs, records, ["name_tokens", "addr_tokens"])
        .selectExpr(f"stack(2, {token_diff_exprs}) AS (field, only_master, only_noisy)")
        .filter("size(only_master) = 1 AND size(only_noisy) = 1")
        .groupBy(
            "field",
            expr("only_master[0] AS master_token"),
            expr("only_noisy[0] AS noisy_token"),
        )
        .agg(count("*").alias("votes")),
        "votes",
    )
    token_totals = vote_counts.groupBy("field", "noisy_token").agg(
        F.sum("votes").alias("turnout")
    )
    return (
        vote_counts.filter(col("votes") >= min_votes)
        .join(token_totals, ["field", "noisy_token"])
        .selectExpr(
            "field",
            "master_token",
            "noisy_token",
            "votes",
            "votes / turnout AS vote_share",
        )
    )
