"""Exact top-k BM25 search over a stored index, using score bounds from its stored term pairs.

Term weights and the mean document length come from the whole corpus. Each query block is cogrouped with each index
segment, which supplies its pair lists and only the block's posting lists. The per-segment top results are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
)

from linkwright.functions.ids import hash_bucket
from linkwright.llm.bm25 import WEIGHT_SORT_KEYS, Bm25, term_weights
from linkwright.llm.inverted_index import (
    SEGMENT_KEYS,
    InvertedIndex,
    group_by_segment,
    split_terms,
)
from linkwright.llm.max_score import PairBoundSearch
from linkwright.llm.tables import store
from linkwright.llm.term_pairs import TermPairs, load_pair_lists
from linkwright.session import join_summary

QUERY_TERMS_PER_BLOCK = 200_000


def search_index(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    terms_per_block: int = QUERY_TERMS_PER_BLOCK,
    pairs: TermPairs | None = None,
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0: ``item_id``, ``rank`` (1-based), ``doc_id``, ``score``.

    ``queries`` has ``item_id`` and ``text``; other columns are ignored. Let N be the number of documents with terms
    and L their total length. A term with document frequency df has weight ``w = floor(1000 ln((2N + 2) / (2df + 1)))``,
    and a document of n terms has length norm ``m = 100 - b + b n N div L``. Each distinct query term with term
    frequency tf adds ``w (10^9 tf div (1000 tf + k1 m))``.

    Ties are broken by ascending ``doc_id``, nulls last, and duplicate documents are ranked separately. Rows with the
    same ``item_id``, which may be null, form one query. Texts are not truncated; a null or empty query, or an empty
    index, gives no results. ``terms_per_block`` bounds memory per task and never changes the result.

    ``pairs`` must have been built from this index for this ``scoring``. If omitted, they are built first.
    """
    segments = (pairs or TermPairs.build(index, scoring)).segments_for(index, scoring)
    query_terms = store(_extract_query_terms(queries), "query-terms")
    totals = index.totals()
    num_blocks = max(-(-query_terms.count() // terms_per_block), 1)
    query_terms = query_terms.withColumn("block", hash_bucket(num_blocks, "item_id"))
    postings = index.lists().join(
        store(_query_term_weights(index, query_terms, totals[0]), "term-weights"),
        "term",
    )
    postings = postings.select(
        *SEGMENT_KEYS,
        "term",
        "weight",
        "places",
        "counts",
        explode("blocks").alias("block"),
    )

    per_query = query_terms.groupBy("block", "item_id").agg(
        collect_list("term").alias("terms")
    )
    per_block = per_query.groupBy("block").agg(
        collect_list(struct("item_id", "terms")).alias("queries")
    )
    tiles = segments.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    tiles = group_by_segment(join_summary(tiles, per_block, "block"), "block")
    hits = tiles.cogroup(group_by_segment(postings, "block")).applyInArrow(
        lambda tile, tile_postings: _search_tile(
            tile, tile_postings, k, scoring, totals
        ),
        query_terms.select("item_id").schema.add("doc_id", "long").add("score", "long"),
    )
    rank = row_number().over(
        Window.partitionBy("item_id").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, row_indices = split_terms(batch["text"])
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(row_indices), "term": terms}
            )

    schema = queries.select("item_id").schema.add("term", "string")
    return queries.select("item_id", "text").mapInArrow(tokenize, schema).distinct()


def _query_term_weights(
    index: InvertedIndex, query_terms: DataFrame, num_docs: int
) -> DataFrame:
    """Return the query terms with a positive ``weight``, along with the query ``blocks`` that contain them."""
    term_blocks = query_terms.groupBy("term").agg(collect_set("block").alias("blocks"))
    return term_blocks.join(
        term_weights(index.lists().join(query_terms, "term", "left_semi"), num_docs),
        "term",
    )


def _search_tile(
    tile: pa.Table, postings: pa.Table, k: int, scoring: Bm25, totals: tuple[int, int]
) -> pa.Table:
    """Return one segment's top ``k`` documents for each query in one block."""
    (item_ids, query_terms), doc_ids = (
        tile["queries"][0].values.flatten(),
        tile["doc_ids"][0].values,
    )
    if not len(postings):
        return pa.table(
            {"item_id": item_ids[:0], "doc_id": doc_ids[:0], "score": doc_ids[:0]}
        )
    postings = postings.sort_by(WEIGHT_SORT_KEYS)
    term_ids = (
        pc.index_in(query_terms.flatten(), postings["term"]).fill_null(-1).to_numpy()
    )
    end_offsets = pc.list_value_length(query_terms).to_numpy().cumsum()
    queries = [
        np.sort(terms[terms >= 0]).tolist()
        for terms in np.split(term_ids, end_offsets[:-1])
    ]

    slots = (
        pc.index_in(postings["term"], tile["paired_terms"][0].values)
        .fill_null(-1)
        .to_numpy()
    )
    searcher = PairBoundSearch(
        len(doc_ids),
        scoring.postings(tile, postings, totals),
        load_pair_lists(tile),
        slots,
    )
    doc_indices, scores = zip(*(searcher.search(terms, k) for terms in queries))
    query_idx = np.repeat(np.arange(len(queries)), [len(hits) for hits in doc_indices])
    return pa.table(
        {
            "item_id": item_ids.take(query_idx),
            "doc_id": doc_ids.take(np.hstack(doc_indices)),
            "score": np.hstack(scores),
        }
    )
