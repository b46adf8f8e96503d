"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Exact duplicates are collapsed into one canonical document with a copy count.
2. Shingles are sorted by ascending frequency for prefix filtering: two similar sets must share a
   prefix token.
3. Documents with the same leading prefix token form a family and are compared within its blocks.
4. A join on all prefix tokens finds the remaining pairs. It skips pairs that are already connected,
   so the cost of a large near-duplicate cluster is roughly linear rather than quadratic.
5. The similarity edges are merged into connected components.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    octet_length,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from streamledger.llm.block_pairs import (
    OPEN_SIDE,
    find_intra_family_edges,
    find_remaining_edges,
    assign_blocks,
)
from streamledger.llm.corpus import (
    deduplicate_by_id,
    stored,
    sanitize_text,
    exclude_doc_ids,
)
from streamledger.llm.shingles import build_ordered_sets
from streamledger.plans.components import connected_components
from streamledger.plans.folds import min_agg, total
from streamledger.plans.joins import hash_salt, salted_join, with_group_aggregates
from streamledger.plans.probes import EVERY_KEY
from streamledger.plans.scratch import materialize

# Minimum size counted for each text when sharding, which also caps the documents per shard.
MIN_BYTES = 64
# Join side for documents that can only be the longer member of a similar pair.
LONGER_SIDE = "longer"


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
    shard_bytes: int = 4 << 20,
    block_tokens: int = 1 << 18,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``doc_id, text`` document.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A document's shingle set contains
    its distinct n-grams of ``words`` words, or a single shingle if it has fewer words. Two
    documents share an edge if the Jaccard similarity of their sets is at least ``threshold``.
    ``n_links`` is a document's degree, including exact duplicates; ``component_id`` is the lowest
    id in its connected component. Shingles are compared by 57-bit hashes. Computing degrees
    requires enumerating every edge; ``count_links=False`` omits ``n_links`` and skips edges within
    a known component.

    Null or blank texts have an empty set and no edges. Rows with a null id are dropped, and the
    lexicographically greatest text is used for duplicate ids. Other columns are ignored, and empty
    input returns no rows. ``shard_bytes`` and ``block_tokens`` control task size and do not affect
    the result.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be positive, and the threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )

    members = _with_canonical_ids(texts)
    canonical_docs = members.filter(col("doc_id") == col("original"))
    distinct_texts = exclude_doc_ids(
        texts, members.filter(col("doc_id") != col("original"))
    )
    text_bytes = canonical_docs.agg(F.sum("bytes")).first()[0] or 0
    shingle_sets = stored(
        build_ordered_sets(distinct_texts, text_bytes, words, min_jaccard, shard_bytes),
        "shingles",
    )

    edges = _find_similarity_edges(
        shingle_sets, canonical_docs, min_jaccard, block_tokens, count_links
    )
    components = connected_components(edges, "doc_id", "root").toDF(
        "doc_id", "component"
    )
    clusters = materialize(
        shingle_sets.select("doc_id", "size")
        .unionByName(components, allowMissingColumns=True)
        .unionByName(edges, allowMissingColumns=True)
        .groupBy(col("doc_id").alias("original"))
        .agg(F.max("size"), F.min("component"), coalesce(F.sum("links"), lit(0)))
        .toDF("original", "n_shingles", "component", "links")
    )
    has_words = col("n_shingles") > 0
    component = when(has_words, coalesce("component", "original")).otherwise(
        col("doc_id")
    )
    n_links = when(has_words, col("links") + col("copies") - 1).otherwise(0)
    result = salted_join(
        members, clusters, ["original"], "inner", hash_salt("doc_id")
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        n_links.alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, *, words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, preserving all columns.

    Texts without words are never treated as duplicates. Rows with a null id are dropped, and rows
    are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    clusters = cluster_near_duplicates(
        docs, words=words, threshold=threshold, count_links=False
    )
    return exclude_doc_ids(docs, clusters.filter(col("doc_id") != col("component_id")))


def _with_canonical_ids(texts: DataFrame) -> DataFrame:
    """Map each id to the lowest id with identical text and the number of copies of that text."""
    digests = materialize(
        texts.select(
            "doc_id",
            unhex(sha2("text", 256)).alias("digest"),
            greatest(octet_length("text"), lit(MIN_BYTES)).alias("bytes"),
        )
    )
    aggs = {"original": min_agg(col("doc_id")), "copies": total(lit(1))}
    members = with_group_aggregates(
        digests, ["digest"], aggs, hash_salt("doc_id"), hot=EVERY_KEY
    )
    return materialize(members.drop("digest"))


def _find_similarity_edges(
    shingle_sets: DataFrame,
    canonical_docs: DataFrame,
    threshold: Fraction,
    block_tokens: int,
    count_links: bool,
) -> DataFrame:
    """Return enough ``(doc_id, root, links)`` edges to connect each cluster.

    If ``count_links`` is set, the ``links`` counts cover every similar pair.
    """
    shingle_sets = shingle_sets.filter(col("prefix_length") > 0)
    # The shorter of two similar sets must share at least this fraction of its shingles. This prunes
    # pairs of texts that consist mostly of a common passage but fall short of that overlap.
    min_overlap = 2 * threshold / (1 + threshold)
    n_shared = size("tokens").cast("long")
    can_be_shorter = (
        n_shared * min_overlap.denominator >= col("size") * min_overlap.numerator
    )
    side = when(can_be_shorter, OPEN_SIDE).otherwise(LONGER_SIDE).alias("side")
    members = shingle_sets.select("doc_id", "size", "family", side).join(
        canonical_docs.select("doc_id", "copies"), "doc_id"
    )
    is_open_side = col("side") == OPEN_SIDE
    members = materialize(
        assign_blocks(materialize(members), ["family", "side"], block_tokens)
        .withColumn("first_part", when(is_open_side, col("part")))
        .drop("part")
    )
    family_edges = materialize(
        find_intra_family_edges(shingle_sets, members.filter(is_open_side), threshold)
    )

    if count_links:
        block_id = xxhash64("family", "side", "first_part")
        members = members.withColumn("known", block_id)
    else:
        components = materialize(
            connected_components(family_edges, "doc_id", "root").toDF("doc_id", "root")
        )
        members = _with_components(members, components, block_tokens)
        family_edges = components
    remaining_edges = materialize(
        find_remaining_edges(shingle_sets, members, threshold, block_tokens)
    )
    return remaining_edges.unionByName(family_edges, allowMissingColumns=True)


def _with_components(
    members: DataFrame, components: DataFrame, block_tokens: int
) -> DataFrame:
    """Label documents by component, giving each multi-block component its own join side."""
    labelled = members.join(components, "doc_id", "left").withColumn(
        "known", least("root", "doc_id")
    )
    side = when(col("parts") > 1, col("known").cast("string")).otherwise(col("side"))
    with_blocks = assign_blocks(materialize(labelled), ["known"], block_tokens)
    return materialize(with_blocks.withColumn("side", side))
