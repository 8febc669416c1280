"""Self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

The n-gram sets are deduplicated first, so later steps process each set once. Sets whose signatures match in a
band share a bucket, where they are compared exactly. An oversized bucket is split into bounded-size tiles that
together cover all its pairs, so no pairs are dropped and no single task processes the whole bucket.

A large group of near-duplicates produces an oversized bucket in every band. Its sets share a ``crowd`` id, and
their pairs are compared once in a dedicated bucket and skipped in all others. Pairs within a proven clique are
counted without being compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    nvl,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from linkwright.functions.ids import hash_bucket
from linkwright.kernels.arrays import start_offsets, to_lists
from linkwright.kernels.graphs import label_components
from linkwright.llm.buffers import pack_slices
from linkwright.llm.cliques import find_cliques
from linkwright.llm.tables import store
from linkwright.llm.words import extend, mix64, hash_shingles, rebatch_by_text_size
from linkwright.operators.components import connected_components
from linkwright.session import join_summary, spread

_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for the Jaccard similarity join.

    ``recall`` is the minimum probability of finding a pair whose similarity equals ``threshold``. More similar
    pairs are more likely to be found. ``max_hashes`` limits the signature length. ``sets_per_chunk`` and
    ``grams_per_chunk`` size one side of a tile and do not affect the result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 160
    sets_per_chunk: int = 1024
    grams_per_chunk: int = 500_000

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` that meet the target recall, maximizing rows per band to minimize false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach recall {self.recall} at {self.threshold}"
        )


def similarity_classes(
    documents: DataFrame, settings: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their word n-gram sets (A-Z lowercased) meets the threshold.
    A class is a connected component, identified by its smallest ``doc_id``. ``n_links`` counts the other rows
    linked to a row, including duplicates.

    A text with fewer than ``n`` words is a single n-gram. A null or blank text has no n-grams and forms a
    singleton class. Repeated rows count as duplicates, and ``class_id`` is null only if all ids in the class are
    null. Texts are not truncated, other columns are ignored, and an empty input produces an empty result.
    """
    return _classify(documents, settings).select("doc_id", "class_id", "n_links")


def similar_pairs(
    documents: DataFrame, settings: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return similar pairs of distinct texts: ``left_id``, ``right_id`` (the larger id) and their exact ``jaccard``.

    Duplicate texts are represented by their smallest id. Edge cases are handled as in ``similarity_classes``.
    """
    sets = _deduplicate_sets(_compute_signatures(documents, settings))
    return _tiles(documents, _find_candidates(sets, settings)).applyInArrow(
        lambda tile: _list_links(tile, settings),
        "left_id long, right_id long, jaccard double",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each similarity class, preserving all columns.

    Repeated rows are deduplicated. Rows without words form singleton classes, so all distinct ones are kept.
    """
    classes = _classify(documents, settings)
    class_key = coalesce(col("component"), to_json("origin").cast("binary"))
    min_row_key = F.min(struct(col("doc_id").isNull(), "origin"))["origin"]
    representatives = (
        classes.groupBy(class_key).agg(min_row_key.alias("origin")).select("origin")
    )
    rows = documents.select(_row_key(), struct("*").alias("row"))
    return (
        rows.join(representatives, "origin", "left_semi")
        .dropDuplicates(["origin"])
        .select("row.*")
    )


def _row_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("digest")
    ).alias("origin")


def _compute_signatures(documents: DataFrame, settings: JaccardJoin) -> DataFrame:
    schema = "origin struct<doc_id: long, digest: long>, set_key binary, grams long, buckets array<long>"
    hash_fn = partial(_hash_batches, n=settings.n, banding=settings.banding())
    return store(
        documents.select(_row_key(), "text").mapInArrow(hash_fn, schema), "signatures"
    )


def _hash_batches(
    batches: Iterator[pa.RecordBatch], n: int, banding: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's LSH bucket in every band and a 128-bit deduplication key."""
    bands, rows = banding
    multipliers = mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    for batch in rebatch_by_text_size(batches):
        grams, counts = hash_shingles(batch["text"], n)
        non_empty = counts > 0
        offsets, low_bits = start_offsets(counts)[non_empty], grams.astype(np.uint32)
        minhashes = np.zeros((bands * rows, len(batch)), np.uint64)
        minhashes[:, non_empty] = [
            np.minimum.reduceat(low_bits * multiplier, offsets)
            for multiplier in multipliers
        ]
        buckets = np.arange(1, bands + 1, dtype=np.uint64)[:, None]
        for row in minhashes.reshape(rows, bands, -1):
            buckets = extend(buckets, row)
        hash_sums = np.zeros((len(batch), 2), np.uint64)
        hash_sums[non_empty] = np.transpose(
            [np.add.reduceat(hashes, offsets) for hashes in (grams, mix64(grams))]
        )
        yield pa.record_batch(
            {
                "origin": batch["origin"].cast(
                    pa.struct({"doc_id": pa.int64(), "digest": pa.int64()})
                ),
                "set_key": pc.if_else(
                    non_empty,
                    pack_slices(hash_sums.ravel(), 2 * np.arange(len(batch) + 1)),
                    None,
                ),
                "grams": counts,
                "buckets": to_lists(buckets.T.ravel().view(np.int64), bands),
            }
        )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    deduplicated = (
        signatures.filter("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            count("*").alias("copies"),
            F.min("origin.doc_id").alias("doc_id"),
            F.min("origin").alias("origin"),
            first("grams").alias("grams"),
            first("buckets").alias("buckets"),
        )
    )
    return store(deduplicated, "sets")


def _chunk_count(sets: Column, grams: Column, settings: JaccardJoin) -> Column:
    chunks_needed = greatest(
        sets / settings.sets_per_chunk, grams / settings.grams_per_chunk
    )
    return ceil(least(chunks_needed, sets)).cast("int")


def _shared_buckets(entries: DataFrame, settings: JaccardJoin) -> DataFrame:
    """Return buckets with at least two sets, along with the number of ``chunks`` each is split into.

    Near-duplicates collide in many bands, so buckets with identical members are deduplicated to the earliest band.
    A bucket with multiple chunks also gets a ``crowd`` id, the minimum hash of its members.
    """
    member_hash = xxhash64("set_key")
    member_aggs = (
        count("*").alias("sets"),
        F.sum("grams").alias("grams"),
        bit_xor(member_hash).alias("who"),
    )
    return (
        entries.groupBy("band", "bucket")
        .agg(*member_aggs, F.min(member_hash).alias("crowd"))
        .filter("sets > 1")
        .groupBy("sets", "grams", "who", "crowd")
        .agg(min_by("bucket", "band").alias("bucket"))
        .withColumn("chunks", _chunk_count(col("sets"), col("grams"), settings))
        .select(
            "bucket", "chunks", when(col("chunks") > 1, col("crowd")).alias("crowd")
        )
    )


def _bucket_assignments(chunk: Column, num_partner_chunks: Column) -> Column:
    """Collect a set's bucket assignments. Its ``chunk`` is compared with each bucket's first ``num_partner_chunks``.

    Sets with the same ``team`` id in a bucket are not compared there, because their pairs are handled elsewhere.
    """
    assignment = struct(
        "band",
        "bucket",
        "team",
        chunk.alias("chunk"),
        num_partner_chunks.alias("partners"),
    )
    return collect_list(assignment).alias("seats")


def _find_candidates(sets: DataFrame, settings: JaccardJoin) -> DataFrame:
    """Return the sets that share a bucket, with chunk assignments covering every pair in it.

    Each set takes its minimum ``crowd`` id, so that near-duplicates end up with the same one.
    """
    entries = sets.select(
        "set_key", "grams", posexplode("buckets").alias("band", "bucket")
    )
    assignments = (
        join_summary(entries, _shared_buckets(entries, settings), "bucket")
        .withColumn("team", lit(None).cast("long"))
        .groupBy("set_key")
        .agg(
            _bucket_assignments(hash_bucket(col("chunks"), "set_key"), col("chunks")),
            F.min("crowd").alias("crowd"),
        )
    )
    return store(sets.join(assignments, "set_key"), "candidates").withColumn(
        "clique", lit(None).cast("long")
    )


def _with_texts(sets: DataFrame, documents: DataFrame) -> DataFrame:
    return sets.join(documents.select(_row_key(), "text"), "origin").dropDuplicates(
        ["origin"]
    )


def _with_cliques(
    documents: DataFrame, candidates: DataFrame, settings: JaccardJoin
) -> DataFrame:
    """Add each candidate's ``clique``, if any, and reassign buckets so that each ``crowd`` group is compared once."""
    skewed_sets = candidates.filter("crowd IS NOT NULL").select(
        "set_key", "crowd", "origin"
    )
    if skewed_sets.isEmpty():
        return candidates
    cliques = find_cliques(
        store(_with_texts(skewed_sets, documents), "crowds"),
        settings.n,
        settings.threshold,
    )
    labeled = candidates.drop("clique").join(cliques, "set_key", "left")
    return store(
        labeled.drop("seats").join(
            _assign_groups(labeled, settings), "set_key", "left"
        ),
        "candidates",
    )


def _bucket_layouts(assignments: DataFrame, settings: JaccardJoin) -> DataFrame:
    """Return each bucket's chunk counts and ``core``, the id of its largest ``team`` group.

    Buckets with no sets outside that group are dropped. ``core`` is null unless chunking the group separately
    reduces the number of texts shuffled to tiles.
    """
    sets, grams = col("sets"), col("grams")
    largest_group = F.max(when(col("team").isNotNull(), struct(sets, grams, "team")))
    core_sets, core_grams = (
        nvl(f"largest.{field}", lit(0)) for field in ("sets", "grams")
    )
    baseline_chunks = _chunk_count(sets, grams, settings)
    core_chunks = _chunk_count(core_sets, core_grams, settings)
    other_chunks = _chunk_count(sets - core_sets, grams - core_grams, settings)
    reduces_shuffle = (
        sets * other_chunks + (sets - core_sets) * core_chunks < sets * baseline_chunks
    )
    return (
        assignments.groupBy("bucket", "team")
        .agg(count("*").alias("sets"), F.sum(grams).alias("grams"))
        .groupBy("bucket")
        .agg(
            F.sum(sets).alias("sets"),
            F.sum(grams).alias("grams"),
            largest_group.alias("largest"),
        )
        .filter(sets > core_sets)
        .select(
            "bucket",
            when(reduces_shuffle, col("largest.team")).alias("core"),
            when(reduces_shuffle, core_chunks).otherwise(0).alias("core_chunks"),
            when(reduces_shuffle, other_chunks)
            .otherwise(baseline_chunks)
            .alias("other_chunks"),
        )
    )


def _assign_groups(candidates: DataFrame, settings: JaccardJoin) -> DataFrame:
    """Assign sets to chunks, setting ``team`` to the ``crowd`` id in LSH buckets and the clique in dedicated buckets.

    A bucket's ``core`` group goes in its last chunks, which are compared with the other chunks but not each other.
    """
    band_assignments = candidates.select("set_key", "grams", "crowd", inline("seats"))
    assignments = band_assignments.selectExpr(
        "set_key", "grams", "band", "bucket", "crowd AS team"
    ).union(
        candidates.filter("crowd IS NOT NULL").selectExpr(
            "set_key", "grams", "0", "crowd", "clique"
        )
    )
    in_core = col("team") == col("core")
    core_chunks = col("core_chunks")
    other_chunks = col("other_chunks")
    chunk = when(in_core, other_chunks + hash_bucket(core_chunks, "set_key")).otherwise(
        hash_bucket(other_chunks, "set_key")
    )
    num_partner_chunks = when(in_core, other_chunks).otherwise(
        other_chunks + core_chunks
    )
    return (
        join_summary(assignments, _bucket_layouts(assignments, settings), "bucket")
        .groupBy("set_key")
        .agg(_bucket_assignments(chunk, num_partner_chunks))
    )


def _tiles(documents: DataFrame, candidates: DataFrame) -> GroupedData:
    """Group each shared bucket's texts into tiles, one per (``low``, ``high``) pair of chunks to compare."""
    tiled = (
        _with_texts(candidates.filter("seats IS NOT NULL"), documents)
        .select("set_key", "doc_id", "copies", "text", "buckets", inline("seats"))
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .select(
            *("set_key", "doc_id", "copies", "team", "text", "chunk", "bucket"),
            F.slice("buckets", 1, col("band")).alias("earlier_buckets"),
            least("chunk", "other").alias("low"),
            greatest("chunk", "other").alias("high"),
        )
    )
    return spread(tiled, "bucket", "low", "high").groupBy("bucket", "low", "high")


def _jaccard_similarities(
    texts: pa.ChunkedArray, left: np.ndarray, right: np.ndarray, n: int
) -> np.ndarray:
    """Compute exact Jaccard similarities of ``left`` and ``right`` texts by multiplying n-gram membership matrices."""
    grams, counts = hash_shingles(texts, n)
    encoded_grams = np.unique(grams, return_inverse=True)[1]
    flat_indices = np.sort(
        encoded_grams * len(texts) + np.repeat(np.arange(len(texts)), counts)
    )
    gram_ids, text_indices = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_indices)
    is_shared = np.bincount(gram_ids)[gram_ids] > 1
    col_indices = np.cumsum(np.diff(gram_ids[is_shared], prepend=-1) > 0) - 1
    text_indices = text_indices[is_shared]
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, col_indices.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        block = slice(
            *np.searchsorted(col_indices, [start, start + _COLUMNS_PER_PRODUCT])
        )
        membership = np.zeros(
            (len(texts), col_indices[block][-1] - start + 1), np.float32
        )
        membership[text_indices[block], col_indices[block] - start] = 1
        intersection_sizes += membership[left] @ membership[right].T
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )


def _find_links(
    tile: pa.Table, settings: JaccardJoin
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarities of a tile's linked pairs.

    Pairs with the same ``team`` id are skipped, and the rest are compared only in the first band where they
    collide. Only texts that have a pair to compare in this tile are read.
    """
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    chunk = tile["chunk"].to_numpy()
    left = np.flatnonzero(chunk == low)
    right = np.flatnonzero(chunk == high)
    group_ids = (
        tile["team"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    should_compare = (group_ids[left, None] != group_ids[right]) | (
        group_ids[right] < 0
    )
    should_compare = np.triu(should_compare, 1) if low == high else should_compare
    for bucket in (
        pc.list_flatten(tile["earlier_buckets"]).to_numpy().reshape(len(tile), -1).T
    ):
        should_compare &= bucket[left, None] != bucket[right]
    left_mask = should_compare.any(axis=1)
    right_mask = should_compare.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    should_compare = should_compare[left_mask][:, right_mask]
    if not len(left):
        return left, right, np.empty(0)
    text_indices = np.union1d(left, right)
    similarity = _jaccard_similarities(
        tile["text"].take(text_indices),
        text_indices.searchsorted(left),
        text_indices.searchsorted(right),
        settings.n,
    )
    a, b = np.nonzero(should_compare & (similarity >= settings.threshold))
    return left[a], right[b], similarity[a, b]


def _list_links(tile: pa.Table, settings: JaccardJoin) -> pa.Table:
    a, b, similarity = _find_links(tile, settings)
    pair_ids = tile["doc_id"].take(a), tile["doc_id"].take(b)
    min_ids = pc.min_element_wise(*pair_ids)
    max_ids = pc.max_element_wise(*pair_ids, skip_nulls=False)
    return pa.table({"left_id": min_ids, "right_id": max_ids, "jaccard": similarity})


def _aggregate_links(tile: pa.Table, settings: JaccardJoin) -> pa.Table:
    """Aggregate a tile's pairs into one row per linked set, with its linked row count and component representative."""
    a, b, _ = _find_links(tile, settings)
    keys = tile["set_key"]
    copies = tile["copies"].to_numpy()
    if not len(a):
        return pa.table({"set_key": keys[:0], "leader": keys[:0], "links": copies[:0]})
    link_counts = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    nodes, representatives = (
        column.to_numpy()
        for column in label_components(pa.table({"a": a, "b": b})).columns
    )
    return pa.table(
        {
            "set_key": keys.take(nodes),
            "leader": keys.take(representatives),
            "links": link_counts[nodes].astype(np.int64),
        }
    )


def _clique_links(candidates: DataFrame) -> DataFrame:
    """Count links within cliques, in the ``_aggregate_links`` schema. Each member links to all other members' rows."""
    members = candidates.filter("clique IS NOT NULL").select(
        "set_key", "clique", "copies"
    )
    totals = members.groupBy("clique").agg(
        F.min("set_key").alias("leader"), F.sum("copies").alias("rows")
    )
    return join_summary(members, totals, "clique").selectExpr(
        "set_key", "leader", "rows - copies AS links"
    )


def _classify(documents: DataFrame, settings: JaccardJoin) -> DataFrame:
    signatures = _compute_signatures(documents, settings)
    sets = _deduplicate_sets(signatures)
    candidates = _with_cliques(documents, _find_candidates(sets, settings), settings)
    tile_links = _tiles(documents, candidates).applyInArrow(
        lambda tile: _aggregate_links(tile, settings),
        "set_key binary, leader binary, links long",
    )
    links = tile_links.unionByName(_clique_links(candidates))
    links = store(
        links.groupBy("set_key", "leader").agg(F.sum("links").alias("links")), "links"
    )
    components = connected_components(
        links.filter("set_key != leader").select("set_key", "leader")
    )
    members = (
        sets.join(components.toDF("set_key", "component"), "set_key", "left")
        .join(
            links.groupBy("set_key").agg(F.sum("links").alias("links")),
            "set_key",
            "left",
        )
        .selectExpr(
            "set_key",
            "doc_id",
            "nvl(component, set_key) AS component",
            "copies - 1 + nvl(links, 0) AS links",
        )
    )
    members = store(members, "members")
    class_ids = members.groupBy("component").agg(F.min("doc_id").alias("name"))
    classes = join_summary(members.drop("doc_id"), class_ids, "component")
    return signatures.join(classes, "set_key", "left").selectExpr(
        "origin.doc_id",
        "nvl(name, origin.doc_id) AS class_id",
        "nvl(links, 0) AS n_links",
        "component",
        "origin",
    )
