"""Built-in corpus jobs. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from linkwright.llm import warc
from linkwright.llm.deleted_interpolation import score_documents
from linkwright.llm.hard_negatives import mine_hard_negatives
from linkwright.llm.integer_vectors import quantize
from linkwright.llm.inverted_index import InvertedIndex
from linkwright.llm.jaccard import similarity_classes
from linkwright.llm.kneser_ney import train_kneser_ney
from linkwright.llm.lexical_search import search_index
from linkwright.llm.licences import scan_licences
from linkwright.llm.mixing import cycled_weights, plan_mix
from linkwright.llm.packing import CAPACITY, pack_pieces
from linkwright.llm.perplexity_filter import (
    MAX_TRUSTED_DOCUMENTS,
    classify_by_perplexity,
)
from linkwright.llm.pivot_search import top_inner_products
from linkwright.llm.quality_rules import evaluate_documents, learn_rules
from linkwright.llm.secrets import PATTERNS, RANDOM, find_secrets, train_scanner
from linkwright.llm.tables import sample_labelled_documents, read_documents, read_table
from linkwright.llm.tokens import (
    default_tokenizer_file,
    tokenize_into_chunks,
    with_checksums,
)
from linkwright.llm.url_filter import evaluate_urls, build_rule_table
from linkwright.sources.scratch import create_scratch_folder, scratch_scope

# DuckDB reference queries that define the expected output of some of the jobs.
BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id % 20 = 0 AND query.vec_id != other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, if(vec_id % 7 = 0, (label + 1) % 10, label) AS label,
        [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
        list_inner_product(anchor.v, other.v)::BIGINT AS score
    FROM vectors anchor JOIN vectors other ON anchor.vec_id % 100 = 0 AND anchor.vec_id != other.vec_id
), positives AS (
    FROM scores WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS size,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n, sum(tf) AS l FROM postings
), scores AS (
    SELECT item_id, doc_id, sum(floor(1000 * ln((2 * n + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * size * n) // l))))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return similarity_classes(read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = tokenize_into_chunks(
        read_documents(spark, data_dir), default_tokenizer_file(), CAPACITY
    )
    return pack_pieces(with_checksums(chunks))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the full pattern matches."""
    documents = read_documents(spark, data_dir)
    scanner = train_scanner(documents, read_table(spark, data_dir, "labels"))
    scanned = find_secrets(documents, scanner, whole_matches=True)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scanned.select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM),
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by per-language perplexity thresholds, using a trigram model of high-quality documents."""
    documents = read_documents(spark, data_dir)
    trusted = sample_labelled_documents(
        documents,
        read_table(spark, data_dir, "labels"),
        MAX_TRUSTED_DOCUMENTS,
        quality=1,
    )
    return classify_by_perplexity(documents, train_kneser_ney(trusted))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model of the corpus, with a 20% held-out split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_documents(spark, data_dir), is_held_out)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document, with source weights cycling 5, 2, 1 and a 150% corpus-size budget."""
    documents = read_documents(spark, data_dir)
    plan = plan_mix(documents, cycled_weights(documents))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, quantized to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and the rules learned from labels."""
    documents = read_documents(spark, data_dir)
    evaluated = evaluate_documents(
        documents, learn_rules(documents, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions, detected licences, and licence or notice coverage score."""

    def format_labels(findings: Column) -> Column:
        return array_join(array_sort(array_distinct(findings["label"])), ",")

    mentions = F.filter("findings", lambda finding: finding["phrase"])
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(col("findings")).alias("labels"),
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read back each page's record metadata."""
    seekable_dir = create_scratch_folder(spark, "seekable-archives")
    with scratch_scope():
        staging_dir = create_scratch_folder(spark, "archives")
        warc.write_archives(read_table(spark, data_dir, "pages"), staging_dir)
        if (
            failure := warc.normalize_archives(spark, staging_dir, seekable_dir)
            .filter("error IS NOT NULL")
            .first()
        ):
            raise OSError(f"{failure.archive} is damaged: {failure.error}")
    return warc.describe_payloads(warc.read_archives(spark, seekable_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest match among four site rules, falling back to URL keywords."""
    rules = build_rule_table(
        spark, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"]
    )
    evaluated = evaluate_urls(read_table(spark, data_dir, "pages"), rules)
    return evaluated.withColumns(
        {name: array_join(name, ",") for name in ("strict_terms", "soft_terms")}
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets for every hundredth embedding, quantized to 1/256; every seventh label is shifted by 1."""
    label = expr("if(vec_id % 7 = 0, (bigint(label) + 1) % 10, label) AS label")
    vector = quantize(col("embedding"), 256).alias("vector")
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", label, vector
    )
    return mine_hard_negatives(embeddings.filter("vec_id % 100 = 0"), embeddings)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item, to detect benchmark contamination."""
    index = InvertedIndex.build(read_documents(spark, data_dir))
    return search_index(index, read_table(spark, data_dir, "benchmark"))
