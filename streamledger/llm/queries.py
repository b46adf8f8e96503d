"""Queries that run each operator with production settings, given a session and a data directory."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    crc32,
    length,
    regexp_replace,
    rint,
    sha2,
    size,
    transform,
    try_divide,
)

from streamledger.llm import personal_rules, secret_rules, url_filter
from streamledger.llm.corpus import assign_fold, read_table
from streamledger.llm.decontamination import compute_contamination
from streamledger.llm.jaccard_join import cluster_near_duplicates
from streamledger.llm.language_id import fit_language_model, identify_languages
from streamledger.llm.packing import place_pieces
from streamledger.llm.personal_data import find_personal_data
from streamledger.llm.positional_index import build_index
from streamledger.llm.secret_scan import find_secrets
from streamledger.llm.secret_training import fit_secret_model, label_findings
from streamledger.llm.spans import count_spans, format_spans
from streamledger.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from streamledger.llm.toxicity import fit_toxicity, score_toxicity
from streamledger.llm.url_filter import Rule, classify_urls
from streamledger.llm.vector_search import top_k
from streamledger.plans.joins import broadcast_if_small

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
JUNK_SHARE = 0.08
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every twentieth embedding.

    Components are quantized to integer steps of 1/64. Scores that overflow a bigint are null.
    """

    def quantize(component: Column) -> Column:
        # Floor in double precision to preserve NaN and infinite components.
        scaled = component.cast("double") * 64
        return rint(scaled) - (rint(scaled) > scaled).cast("double")

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    neighbors = top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, 20)
    return neighbors.withColumn("score", col("score").try_cast("long"))


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY query.vec_id
        ORDER BY list_inner_product(query.steps, other.steps) DESC, other.vec_id
    )::INT AS rank,
    other.vec_id, list_inner_product(query.steps, other.steps)::BIGINT AS score
FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
WHERE query.vec_id % 20 = 0
QUALIFY rank <= 20
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold(4).eqNullSafe(2)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "rejected"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and checksum."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        end_id=END_ID,
        capacity=SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return place_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, *, count_links: bool = True
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.75.
    """
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), count_links=count_links
    )


NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(greatest(len(words) - 4, 1)), lambda n: array_to_string(words[n + 1:n + 5], ' ')
        )) AS shingle
        FROM split WHERE len(words) > 0
    )
),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(origin) AS component_id,
    coalesce(max(partners), 0) AS n_links
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
LEFT JOIN (
    SELECT doc_id, count(*) AS partners FROM links WHERE partner <> doc_id GROUP BY doc_id
) USING (doc_id)
GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark."""
    index = build_index(read_table(spark, data_dir, "documents"), "doc_id")
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return compute_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule matches."""
    findings = find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, personal_rules.KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule matches."""
    docs = read_table(spark, data_dir, "documents")
    findings = find_secrets(docs, fit_secret_model(label_findings(docs)))
    return _build_span_report(findings, secret_rules.KINDS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to whether its URL template serves junk.

    A fetched page is labelled as junk if the ratio of symbols in its text exceeds ``JUNK_SHARE``.
    """
    text = regexp_replace("html", "<[^<>]*+>", "")
    symbols = regexp_replace(text, r"[\p{L}\p{M}\p{N}\s.,]+", "")
    is_junk = try_divide(length(symbols), length(text)) > JUNK_SHARE
    classified_pages = classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, label=is_junk
    )
    return classified_pages.select("page_id", *url_filter.RESULT_COLUMNS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    held_out = assign_fold(5).eqNullSafe(0)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    model = fit_toxicity(docs.join(broadcast_if_small(labels), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_hits",
        "n_misspelled",
        "n_quoted",
    )


def _build_span_report(findings: DataFrame, kinds: Sequence[str]) -> DataFrame:
    rule_spans = F.filter("spans", lambda span: span.by_rule)
    return findings.select(
        "doc_id",
        *(count_spans(rule_spans, kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
