"""Pack document chunks into training sequences with little padding.

The packing plan is computed from the length histogram, whose size is independent of the corpus
(Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). The plan is a list
of patterns, each giving the chunk lengths that share a sequence and the number of such sequences.
Spark then ranks the chunks of each length and maps each rank to a sequence and offset.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
)

from streamledger.llm.corpus import stored
from streamledger.llm.tokenizing import TOKEN
from streamledger.plans.joins import broadcast_if_small
from streamledger.plans.scratch import materialize
from streamledger.plans.sequences import with_row_numbers


class Pattern(NamedTuple):
    """A layout of ``(length, count)`` runs shared by ``sequences`` sequences of ``used`` tokens."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, n_chunks: int, n_sequences: int) -> "Pattern":
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + n_chunks
        return Pattern(self.used + length * n_chunks, tuple(runs.items()), n_sequences)


class Slot(NamedTuple):
    """Placement of the chunks of one length with ranks in ``[first_rank, end_rank)``."""

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack chunks in descending length order into the least-filled sequences that fit them.

    Each length adds at most two patterns. Chunks that fit no existing sequence are packed as
    densely as possible into new ones.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    patterns: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_packed = min(n_remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, 1, n_packed))
            if n_packed < shortest.sequences:
                heapq.heappush(
                    patterns, shortest._replace(sequences=shortest.sequences - n_packed)
                )
            n_remaining -= n_packed
        n_full, remainder = divmod(n_remaining, capacity // length)
        for n_chunks, n_sequences in ((capacity // length, n_full), (remainder, 1)):
            if n_chunks and n_sequences:
                heapq.heappush(
                    patterns,
                    Pattern(length * n_chunks, ((length, n_chunks),), n_sequences),
                )
    return sorted(patterns, reverse=True)


def _iter_slots(patterns: list[Pattern]) -> Iterator[Slot]:
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, n_chunks in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += n_chunks * pattern.sequences
            yield Slot(
                length, first_rank, next_rank[length], n_chunks, sequence_id, offset
            )
            offset += length * n_chunks
        sequence_id += pattern.sequences


def place_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``doc_id, start, length`` rows, keeping other columns.

    Sequences are numbered from 0 and filled contiguously. Chunks of equal length are ordered by
    ``doc_id`` and ``start``, so the result does not depend on partitioning. Duplicate rows are
    placed separately, and empty input returns no rows. Existing ``sequence_id`` and ``offset``
    columns are replaced, and ``_piece`` is dropped. Rows with a null length are dropped; any other
    length outside 1 to ``capacity`` raises ``ValueError``.
    """
    chunks = stored(
        chunks.filter(col("length").isNotNull())
        .drop("sequence_id", "offset")
        .withColumn("_piece", monotonically_increasing_id()),
        "pieces",
    )
    histogram = dict(chunks.groupBy("length").count().take(capacity + 1))
    # At most 2 * capacity patterns, each with fewer than sqrt(2 * capacity) distinct lengths.
    plan = np.array(
        list(_iter_slots(shortest_pack_first(histogram, capacity))), np.int64
    )
    columns = dict(zip(Slot._fields, plan.reshape(-1, len(Slot._fields)).T))
    # Use Arrow: a list of rows would make each executor start a second set of Python workers.
    slots = chunks.sparkSession.createDataFrame(pa.table(columns))
    order_cols = ["doc_id", "start", "_piece"]
    rank_in_slot = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_slot, col("per_sequence")
    )
    offset = col("first_offset") + rank_in_slot % col("per_sequence") * col("length")
    placements = (
        with_row_numbers(
            chunks.select("length", *order_cols), "rank", ["length"], order_cols
        )
        .join(broadcast(slots), "length")
        .filter((rank_in_slot >= 0) & (col("rank") < col("end_rank")))
        .select("_piece", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )
    # Broadcasting is only worthwhile when it avoids shuffling the large token id column.
    has_token_ids = "ids" in chunks.columns
    placements = (
        broadcast_if_small(materialize(placements))
        if has_token_ids
        else placements.hint("merge")
    )
    return chunks.join(placements, "_piece").drop("_piece")


def assemble_sequences(
    placed_chunks: DataFrame, capacity: int, *, pad_id: int = 0
) -> DataFrame:
    """Build ``(sequence_id, n_tokens, doc_ids, starts, lengths, ids)`` from placed chunks.

    The input must have an ``ids`` column. The three arrays describe the chunks in order, for
    building attention masks. ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of
    two, in which case the sequence can be batched without padding.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(TOKEN.itemsize, "little"))
    return (
        # A sequence's chunks rarely share an input partition, so skip map-side aggregation.
        placed_chunks.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.start").alias("starts"),
            col("pieces.length").alias("lengths"),
            rpad(
                token_ids, (padded_length * TOKEN.itemsize).cast("int"), padding
            ).alias("ids"),
        )
    )
