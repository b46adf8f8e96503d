"""Candidate generation and verification for pairs of document blocks.

Each task takes two bounded-size blocks, filters their document pairs and verifies the remaining
candidates. It emits only each document's link count and the minimum ID connected to it, so pairs
are never materialized as a table, even for large groups. No pair is verified twice, either within
a pass or across the two passes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from streamledger.llm.corpus import get_shuffle_partitions
from streamledger.llm.set_filters import SetBlock, find_component_roots
from streamledger.plans.folds import total
from streamledger.plans.joins import hash_salt, salted_join, with_group_aggregates
from streamledger.plans.probes import EVERY_KEY
from streamledger.plans.scratch import materialize
from streamledger.plans.sequences import explode_between

# Every document counts as at least this many tokens, which also bounds the documents per block.
LEAST_TOKENS = 512
# The only side whose documents still need to be compared with each other.
OPEN_SIDE = "open"
# Per-document metadata columns that a task needs in addition to the token set.
_DETAILS = ("doc_id", "copies", "family", "first_part", "known")


def room() -> Column:
    return greatest("size", lit(LEAST_TOKENS))


def assign_blocks(docs: DataFrame, keys: list[str], block_tokens: int) -> DataFrame:
    """Hash each group into ``parts`` blocks of about ``block_tokens``, indexed by ``part``."""
    aggregates = {"room": total(room())}
    sized_docs = with_group_aggregates(
        docs, keys, aggregates, hash_salt("doc_id"), hot=EVERY_KEY
    )
    num_parts = ceil(col("room") / block_tokens)
    part = pmod(xxhash64(lit("part"), "doc_id"), num_parts)
    return sized_docs.withColumns({"parts": num_parts, "part": part}).drop("room")


def find_intra_family_edges(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Run the first pass: compare each ``first_part`` of a family with itself and with part 0.

    This takes linear time and already connects nearly all documents in a near-duplicate group.
    """
    part = col("first_part")
    last_index = when(part == 0, col("parts") - 1).otherwise(1)
    partner_part = when(part == 0, col("visit")).otherwise(col("visit") * part)
    assignments = explode_between(members, "visit", lit(0), last_index).select(
        "doc_id",
        "copies",
        xxhash64("family", part).alias("block"),
        xxhash64("family", partner_part).alias("partner"),
    )
    return _compare_block_pairs(sets, assignments, threshold)


def find_remaining_edges(
    sets: DataFrame, members: DataFrame, threshold: Fraction, block_tokens: int
) -> DataFrame:
    """Run the second pass: join on prefix tokens to compare the unresolved pairs.

    A pair is skipped if its documents share a ``known`` label, or a ``side`` other than
    ``OPEN_SIDE``.
    """
    block = xxhash64("family", "side", "part").alias("block")
    prefixes = sets.select(
        "doc_id", F.slice("tokens", 1, col("prefix_length")).alias("prefix")
    )
    doc_blocks = assign_blocks(members, ["family", "side"], block_tokens).select(
        *_DETAILS, "side", block
    )
    postings = materialize(doc_blocks.join(prefixes, "doc_id")).select(
        *doc_blocks.columns, explode("prefix").alias("token")
    )
    candidates = materialize(_find_candidate_blocks(postings))
    assignments = salted_join(
        postings,
        candidates,
        ["token", "side"],
        "inner",
        hash_salt("block"),
        force_shuffle=True,
    )
    return _compare_block_pairs(
        sets, assignments.select(*_DETAILS, "block", "partner").distinct(), threshold
    )


def _find_candidate_blocks(postings: DataFrame) -> DataFrame:
    """Return ``(token, side, partner)`` rows: the candidate blocks for each token and side."""
    label_ranges = postings.groupBy("token", "side", "block").agg(
        F.min("known").alias("lowest"), F.max("known").alias("highest")
    )
    has_multiple_labels = F.min("lowest") < F.max("highest")
    sides = (
        label_ranges.groupBy("token")
        .agg(collect_set("side").alias("sides"), has_multiple_labels.alias("unsettled"))
        .filter("unsettled")
        .select("token", explode("sides").alias("side"))
    )
    blocks = label_ranges.select("token", "side", "block").toDF(
        "token", "other_side", "partner"
    )
    is_candidate = (col("side") == OPEN_SIDE) | (col("side") != col("other_side"))
    return (
        sides.join(blocks.hint("merge"), "token")
        .filter(is_candidate)
        .drop("other_side")
    )


def _compare_block_pairs(
    sets: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, root, links)`` for each document and block pair in which it has links."""

    def compare(rows: pa.Table) -> pa.Table:
        return _compare_blocks(rows, threshold)

    return (
        assignments.join(sets.drop("family").hint("merge"), "doc_id")
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .repartition(get_shuffle_partitions(sets.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(compare, "doc_id bigint, root bigint, links bigint")
    )


def _compare_blocks(rows: pa.Table, threshold: Fraction) -> pa.Table:
    rows = rows.sort_by("block")
    block, ids, copies = (
        rows[name].to_numpy() for name in ("block", "doc_id", "copies")
    )
    sets = SetBlock(
        pc.list_flatten(rows["tokens"]).to_numpy(),
        pc.list_value_length(rows["tokens"]).to_numpy(),
        rows["prefix_length"].to_numpy(),
        rows["size"].to_numpy(),
    )
    left, right = (
        np.flatnonzero(block == rows[key][0].as_py()) for key in ("low", "high")
    )
    x, y, overlap = sets.joined_on_prefixes(left, right)
    candidates = (
        _needs_comparison(rows, x, y) if "known" in rows.column_names else slice(None)
    )
    x, y = sets.similar_pairs(
        x[candidates], y[candidates], overlap[candidates], threshold
    )
    links = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
    summary = {
        "doc_id": ids,
        "root": find_component_roots(ids, x, y),
        "links": links.astype(np.int64),
    }
    return pa.table({name: values[links > 0] for name, values in summary.items()})


def _needs_comparison(rows: pa.Table, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that the first pass neither compared nor connected."""
    family = rows["family"].to_numpy()
    labels = rows["known"].to_numpy()
    part = rows["first_part"].fill_null(-1).to_numpy()
    min_part = np.minimum(part[x], part[y])
    compared = (family[x] == family[y]) & (
        (min_part == 0) | (min_part > 0) & (part[x] == part[y])
    )
    return ~compared & (labels[x] != labels[y])
