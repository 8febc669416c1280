"""An inverted index of rare terms per country, with ranked lookups.

A *document* is a row of ``source, entity_id, country, terms``. A term is *frequent* when it occurs
too often to be a blocking key. Frequent terms are found by a pre-aggregated count before any list is built,
so a posting list never holds more records than the frequency cap, however skewed the terms are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import starmap

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    repeat,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from linkwright.defaults import MASTER_SOURCE, NOISY_SOURCES
from linkwright.functions.ids import hash_bucket
from linkwright.kernels.crowded_terms import SPLIT_SCHEMA, split_terms
from linkwright.kernels.list_loads import (
    LOAD_SCHEMA,
    PostingListLoads,
    aggregate_loads,
    estimate_document_loads,
)
from linkwright.kernels.packed_lists import (
    BYTES_PER_SLICE,
    MAX_VOCABULARY,
    PACKED_SCHEMA,
    split_shard,
    unpack_in_slices,
    pack,
)
from linkwright.kernels.ranking import (
    ADDRESS_TAG,
    NAME_TAG,
    RANKED_SCHEMA,
    WORDY_TAG,
    rank_partners,
)
from linkwright.session import (
    default_parallelism,
    group_round_robin,
    join_summary,
    num_shuffle_partitions,
    spread,
    union_by_name,
    run_concurrently,
)
from linkwright.sources.scratch import materialize, materialize_bucketed

# The most selective key comes first, because Spark sorts fastest on the first one.
BLOCK_KEY = ["term", "country", "source"]

# How much compressed data one task keeps on disk at a time, measured in postings plus their records' frequent terms.
LOAD_PER_SHARD = 32_000_000

# A task also holds a shard's query documents, so cap their number even when their posting lists are short.
OWNERS_PER_SHARD = 40_000

# Load of the shard chunk that is ranked at a time. Its results are emitted before the next chunk starts.
LOAD_PER_PART = 4_000_000

# Number of query documents that one task sorts and splits into shards.
OWNERS_PER_TASK = 200_000

# A record with more frequent terms than this is *wordy*. Repeating them under each of its rare terms would
# be quadratic in its length, so they are stored once, in an overflow list keyed by ``WORDY_TAG`` and the record's id.
MAX_CARRIED_TERMS = 24

# Frequent terms are broadcast up to this total size. Above it, they are joined to the postings.
MAX_BROADCAST_BYTES = 16 << 20

# Maximum number of posting lists whose loads are broadcast. The highest loads take priority.
MAX_WEIGHED_LISTS = 1 << 20

# Frequent terms are dictionary-encoded if they appear in a list with at least this load and fit this length limit.
MIN_SIGNIFICANT_LOAD = 16
MAX_ENCODED_LENGTH = 64


def as_terms(tokens: Column | str, tag: str) -> Column:
    return transform(tokens, lambda token: concat(lit(tag), token))


def is_name_term() -> Column:
    return col("term").startswith(NAME_TAG)


def field_and_token() -> list[Column]:
    """Split a term into its ``field`` ('name' or 'address') and its ``token``."""
    return [
        when(is_name_term(), "name").otherwise("address").alias("field"),
        expr("substr(term, 2) AS token"),
    ]


def record_terms() -> Column:
    """Return a normalised record's name and address tokens as terms, keeping duplicates."""
    return concat(
        as_terms("name_tokens", NAME_TAG), as_terms("addr_tokens", ADDRESS_TAG)
    )


def as_documents(records: DataFrame, terms: Column | None = None) -> DataFrame:
    """Convert normalised records to documents, dropping null countries. ``terms`` defaults to their tokens."""
    terms = record_terms() if terms is None else terms
    return records.where("country IS NOT NULL").select(
        "source", "entity_id", "country", terms.alias("terms")
    )


def postings(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct term."""
    return documents.withColumn("term", explode(array_distinct("terms"))).drop("terms")


def term_frequencies(
    documents: DataFrame, sources: Sequence[int] = NOISY_SOURCES
) -> DataFrame:
    """Count occurrences and documents on each side, and the total ``freq``, per noisy source, country and term."""
    # posexplode_outer keeps Spark from computing every document's terms a second time to skip empty arrays.
    occurrences = documents.selectExpr(
        "*", "posexplode_outer(terms) AS (place, term)"
    ).where("term IS NOT NULL")
    count_exprs = [
        count_expr
        for source in (MASTER_SOURCE, *sources)
        for count_expr in (
            f"count_if(source = {source}) AS count{source}",
            f"count_if(source = {source} AND array_position(terms, term) = place + 1) AS holders{source}",
        )
    ]
    source_structs = ", ".join(
        f"struct({n} AS source, count{n} AS right_count, holders{n} AS right_holders)"
        for n in sources
    )
    return (
        occurrences.groupBy("country", "term")
        .agg(*map(expr, count_exprs))
        .selectExpr(
            "country",
            "term",
            f"count{MASTER_SOURCE} AS left_count",
            f"holders{MASTER_SOURCE} AS left_holders",
            f"inline(array({source_structs}))",
        )
        .withColumn("freq", expr("left_count + right_count"))
        .where("freq > 0")
    )


def find_frequent_terms(documents: DataFrame, max_frequency: int) -> DataFrame:
    """Return the terms that occur more than ``max_frequency`` times in one source and country."""
    occurrences = documents.withColumn("term", explode("terms"))
    return (
        occurrences.groupBy(BLOCK_KEY)
        .count()
        .where(col("count") > max_frequency)
        .select(BLOCK_KEY)
    )


def build_posting_lists(entries: DataFrame) -> DataFrame:
    """Collect, per block, the ``ids`` of records with its rare term and their ``frequent`` terms, one line each.

    ``wordy`` holds the keys of those records' overflow lists, and ``load`` is the cost of ranking the list for one query.
    Lists are ordered by hash. Ordered by term, long lists such as those of house numbers would fill whole batches.
    """
    return (
        spread(entries, "term", "country")
        .groupBy(xxhash64(*BLOCK_KEY).alias("place"), *BLOCK_KEY)
        .agg(
            sort_array(collect_list(struct("entity_id", "frequent"))).alias("entries"),
            collect_list("own_list").alias("wordy"),
            F.sum("load").alias("load"),
        )
        .withColumns(
            {
                "ids": col("entries.entity_id"),
                "frequent": concat_ws("\n", "entries.frequent"),
            }
        )
        .drop("entries", "place")
    )


def build_index(documents: DataFrame, frequent_terms: DataFrame) -> DataFrame:
    """Build posting lists for all terms except ``frequent_terms``, which are stored with each document instead.

    Frequent terms are few, so they can usually be broadcast to split documents map-side and shuffle only rare-term postings.
    """
    frequent_terms = materialize(frequent_terms.select(BLOCK_KEY), "crowded-terms")
    keys = frequent_terms.select(concat_ws(" ", *BLOCK_KEY).alias("key"))
    if (keys.agg(F.sum(octet_length("key"))).first()[0] or 0) > MAX_BROADCAST_BYTES:
        frequent_flags = frequent_terms.selectExpr(*BLOCK_KEY, "true AS is_crowded")
        return index_postings(
            join_summary(postings(documents), frequent_flags, BLOCK_KEY, "left")
        )
    broadcast_keys = documents.sparkSession.sparkContext.broadcast(
        keys.toArrow()["key"].combine_chunks()
    )

    @arrow_udf(SPLIT_SCHEMA)
    def split_by_frequency(terms: pa.Array, units: pa.Array) -> pa.Array:
        return split_terms(terms, units, broadcast_keys.value)

    parts = split_by_frequency.asNondeterministic()(
        array_distinct("terms"), concat_ws(" ", *BLOCK_KEY[1:])
    )
    return _index_documents(
        documents.withColumn("parts", parts).select(
            "entity_id", "source", "country", "parts.*"
        )
    )


def index_postings(marked: DataFrame) -> DataFrame:
    """Build the same index as ``build_index`` from postings whose ``is_crowded`` flag is true or null."""
    per_document = marked.groupBy("entity_id", "source", "country").agg(
        expr("collect_list(if(is_crowded, NULL, term)) AS rare"),
        expr("concat_ws(' ', collect_list(if(is_crowded, term, NULL))) AS frequent"),
        expr("count(is_crowded) AS carried"),
    )
    return _index_documents(per_document)


def _index_documents(per_document: DataFrame) -> DataFrame:
    """Build posting lists from each document's ``rare`` terms, ``frequent`` terms and frequent-term count (``carried``)."""
    overflow_key_expr = f"if(carried > {MAX_CARRIED_TERMS}, '{WORDY_TAG}' || entity_id, NULL) AS own_list"
    per_document = per_document.selectExpr(
        "*", "1 + carried AS load", overflow_key_expr
    )
    entries = per_document.withColumn(
        "term", expr("explode(if(own_list IS NULL, rare, rare || array(own_list)))")
    )
    return build_posting_lists(
        entries.withColumn("frequent", expr("if(term != own_list, '', frequent)"))
    )


def store_index(index: DataFrame) -> DataFrame:
    """Store the posting lists bucketed by term and country, so that lookups do not shuffle them."""
    return materialize_bucketed(index, ["term", "country"], "index", sort=False)


def build_plain_index(documents: DataFrame, frequent_terms: DataFrame) -> DataFrame:
    """Build posting lists for all terms except ``frequent_terms``, which are discarded."""
    entries = postings(documents).join(frequent_terms, BLOCK_KEY, "left_anti")
    return build_posting_lists(
        entries.selectExpr(
            "*", "'' AS frequent", "1 AS load", "string(NULL) AS own_list"
        )
    )


def as_plain_index(blocks: DataFrame, load_per_id: int = 1) -> DataFrame:
    """Convert blocks of ``ids`` to an index whose records have no frequent terms."""
    return blocks.where("size(ids) > 0").withColumns(
        {
            "frequent": repeat(lit("\n"), size("ids") - 1),
            "wordy": array().cast("array<string>"),
            "load": size("ids").cast("long") * load_per_id,
        }
    )


def summarize_list_loads(index: DataFrame) -> PostingListLoads:
    """Return a bounded-size summary that never underestimates a term's load and is exact for a small index."""
    load_histogram = index.groupBy(expr("length(bin(load)) AS bits")).agg(
        count("*"), collect_set("source")
    )
    bins = sorted(load_histogram.collect(), reverse=True)
    remaining_capacity = MAX_WEIGHED_LISTS
    load_threshold = 0
    for bits, list_count, _ in bins:
        if (remaining_capacity := remaining_capacity - list_count) < 0:
            load_threshold = (1 << bits) - 1
            break
    top_loads = (
        index.where(col("load") > load_threshold)
        .select(xxhash64("term", "country"), "load")
        .toArrow()
    )
    sources = {source for *_, bin_sources in bins for source in bin_sources}
    return aggregate_loads(
        *(column.to_numpy() for column in top_loads.columns),
        slack=load_threshold * len(sources),
    )


def assign_shards(queries: DataFrame, index: DataFrame, tasks: int) -> DataFrame:
    """Return the query documents with their distinct terms, ``load``, ``heaviest`` list and a ``shard`` of bounded load.

    Queries are clustered by country and heaviest posting list, so each list is replicated to few shards.
    Loads are estimated per document from ``summarize_list_loads``, which avoids shuffling individual terms.
    """
    # Broadcast a plain tuple, which workers can deserialise without the library installed.
    broadcast_loads = queries.sparkSession.sparkContext.broadcast(
        tuple(summarize_list_loads(index))
    )

    @arrow_udf(LOAD_SCHEMA)
    def estimate_load(hashes: pa.Array) -> pa.Array:
        return estimate_document_loads(hashes, PostingListLoads(*broadcast_loads.value))

    load_estimate = estimate_load.asNondeterministic()(
        transform("terms", lambda term: xxhash64(term, "country"))
    )
    queries_with_load = (
        queries.groupBy("entity_id", "country")
        .agg(array_distinct(flatten(collect_list("terms"))).alias("terms"))
        .withColumn("weight", load_estimate)
        .select("entity_id", "country", "terms", "weight.*")
        .where("load > 0")
    )
    task_id = hash_bucket(tasks, "heaviest")
    task_window = Window.partitionBy(task_id).orderBy(
        "country", "heaviest", "entity_id"
    )
    effective_load = greatest("load", lit(LOAD_PER_SHARD // OWNERS_PER_SHARD))
    preceding_load = (
        F.sum(effective_load).over(
            task_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - effective_load
    )
    return queries_with_load.withColumn(
        "shard", (floor(preceding_load / LOAD_PER_SHARD) * tasks + task_id).cast("int")
    )


def select_shard_posting_lists(
    sharded_queries: DataFrame, index: DataFrame, payload: Column | None = None
) -> DataFrame:
    """Return one copy per shard of the posting lists for its query terms and the overflow lists they reference.

    If given, the fields of the ``payload`` struct replace a list's ``ids`` and ``frequent`` terms before replication.
    """

    def lookup_lists(shard_terms: DataFrame, posting_lists: DataFrame) -> DataFrame:
        shards_by_term = shard_terms.groupBy("term", "country").agg(
            collect_set("shard").alias("shards")
        )
        return posting_lists.join(
            shards_by_term.hint("shuffle_hash"), ["term", "country"]
        )

    def replicate_to_shards(posting_lists: DataFrame) -> DataFrame:
        return posting_lists.withColumn("shard", explode_outer("shards")).drop("shards")

    posting_lists = lookup_lists(postings(sharded_queries), index)
    lists_with_overflow = index.where("size(wordy) > 0")
    if not lists_with_overflow.isEmpty():
        overflow_terms = replicate_to_shards(
            lookup_lists(postings(sharded_queries), lists_with_overflow)
        ).withColumn("term", explode("wordy"))
        posting_lists = posting_lists.union(
            lookup_lists(overflow_terms, index.where(col("term").startswith(WORDY_TAG)))
        )
    if payload is not None:
        posting_lists = (
            posting_lists.withColumn("form", payload)
            .drop("ids", "frequent")
            .select("*", "form.*")
            .drop("form")
        )
    return replicate_to_shards(posting_lists).drop("wordy", "load")


def common_terms(index: DataFrame) -> pa.Array:
    """Return the most common frequent terms, estimated from the first record of each list with significant load."""
    sample_lines = index.where(f"load >= {MIN_SIGNIFICANT_LOAD}").select(
        substring_index("frequent", "\n", 1).alias("line")
    )
    terms = sample_lines.select(explode(split("line", " ")).alias("term"))
    counts = (
        terms.where(length("term").between(1, MAX_ENCODED_LENGTH))
        .groupBy("term")
        .count()
    )
    return (
        counts.orderBy(desc("count"), "term")
        .limit(MAX_VOCABULARY)
        .toArrow()["term"]
        .combine_chunks()
    )


def map_shards(
    queries: DataFrame,
    index: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``work`` to each batch of ``queries`` and the posting lists it needs from a stored index.

    Each list is compressed once before replication to its shards, and stays compressed until its queries are processed.
    """
    spark = queries.sparkSession
    max_bytes = BYTES_PER_SLICE
    max_load = LOAD_PER_PART
    query_count, terms = run_concurrently(
        spark, queries.count, lambda: common_terms(index)
    )
    vocabulary = spark.sparkContext.broadcast(terms if len(terms) else None)

    def split_queries_and_lists(
        batch: pa.RecordBatch,
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        is_list = batch["term"].is_valid()
        return batch.select(query_columns).filter(pc.invert(is_list)), batch.select(
            list_columns
        ).filter(is_list)

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_shard(map(split_queries_and_lists, batches), max_load):
            for result in starmap(
                work, unpack_in_slices(*chunk, max_bytes, vocabulary.value)
            ):
                yield from result.combine_chunks().to_batches()
                pa.default_memory_pool().release_unused()

    @arrow_udf(PACKED_SCHEMA)
    def pack_list(ids: pa.Array, frequent: pa.Array) -> pa.Array:
        return pack(ids, frequent, vocabulary.value)

    tasks = default_parallelism(spark) * max(
        -(-query_count // (OWNERS_PER_TASK * default_parallelism(spark))), 1
    )
    sharded_queries = materialize(assign_shards(queries, index, tasks), "shards")
    packed_lists = select_shard_posting_lists(
        sharded_queries, index, pack_list("ids", "frequent")
    )
    query_columns = sharded_queries.columns
    list_columns = packed_lists.columns
    shards = group_round_robin(
        union_by_name([sharded_queries, packed_lists]),
        "shard",
        max(tasks, num_shuffle_partitions(spark)),
    )
    return shards.applyInArrow(process_shard, from_arrow_schema(schema))


def search_index(
    queries: DataFrame,
    index: DataFrame,
    top_k: int | None,
    keep: pc.Expression | None = None,
) -> DataFrame:
    """Rank, for each document in ``queries``, the records of a stored index that share a rare term with it.

    Pairs exist only inside the task that ranks them, one batch of queries at a time. Only the ``top_k`` per
    query and source (all of them for ``None``) that satisfy the ``keep`` predicate are emitted as rows.
    """
    return map_shards(
        queries,
        index,
        lambda query_batch, posting_lists: rank_partners(
            query_batch, posting_lists, top_k, keep
        ),
        RANKED_SCHEMA,
    )
