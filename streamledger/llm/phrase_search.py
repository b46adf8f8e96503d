"""Phrase and proximity search for the n-grams of one positional index in another.

The two indexes are joined on term. Each task then processes the posting lists shared by one corpus
segment and one item segment. For each n-gram it takes the shortest posting list, subtracts that
term's offset in the n-gram, and intersects it with the other lists in ascending frequency order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from streamledger.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from streamledger.llm.corpus import get_shuffle_partitions
from streamledger.llm.positional_index import BOUNDARY_TERM
from streamledger.plans.joins import LookupTable, hash_salt
from streamledger.plans.probes import fits_broadcast

# Maximum number of candidate positions a task holds in memory at once.
BATCH_SIZE = 1 << 19
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1


def find_passages(
    corpus: DataFrame, items: DataFrame, *, window: int = 10, slop: int = 2
) -> DataFrame:
    """Find the corpus passages that match an item, given a positional index of each.

    Each item is split into n-grams of ``window`` words; a shorter item is used whole. An exact
    match has those words consecutively in a document. A proximity match has them in order, with 1
    to ``slop`` other words in between. Overlapping or adjacent matches of the same type and item
    are merged into a passage covering word offsets ``[start, end)``.

    Returns ``(segment, ordinal, doc_id, item_id, start, end, exact)``.
    """
    if window < 1 or slop < 0:
        raise ValueError("the window must be positive, and the slop not negative")

    def search_group(postings: pa.Table) -> pa.Table:
        return _search_segment(postings, window, slop)

    doc_id_type, item_id_type = (
        index.schema["ids"].dataType.elementType for index in (corpus, items)
    )
    item_postings = items.select(
        "term",
        col("segment").alias("item_segment"),
        col("positions").alias("item_positions"),
        col("ids").alias("item_ids"),
    )
    can_broadcast = fits_broadcast(item_postings)
    if can_broadcast:
        # Shuffling after the join would write the item posting lists once per corpus segment.
        filtered_corpus = corpus.join(
            broadcast(item_postings.select("term")), "term", "left_semi"
        )
        corpus = filtered_corpus.repartition(
            get_shuffle_partitions(corpus.sparkSession), "segment"
        )
    return (
        LookupTable(item_postings, ["term"], can_broadcast)
        .join(corpus, "inner", hash_salt("segment"))
        .groupBy("segment", "item_segment")
        .applyInArrow(
            search_group,
            f"segment bigint, ordinal int, doc_id {doc_id_type.simpleString()}, "
            f"item_id {item_id_type.simpleString()}, start int, end int, exact boolean",
        )
    )


class _Postings:
    """The posting lists of one segment, indexed by term ID."""

    def __init__(
        self, posting_lists: pa.ChunkedArray, boundaries: pa.ListScalar
    ) -> None:
        self.counts = pc.list_value_length(posting_lists).to_numpy().astype(np.int64)
        self.terms = parent_indices(self.counts)
        self.positions = pc.list_flatten(posting_lists).to_numpy()
        self.text_starts = boundaries.values.to_numpy().astype(np.int64)
        self._firsts = sizes_to_offsets(self.counts)
        self._keys = np.append(
            self.terms << POSITION_BITS | self.positions, np.iinfo(np.int64).max
        )

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return self.positions[concat_ranges(self._firsts[terms], self.counts[terms])]

    def seek(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the result is past the end of the segment.
        """
        base = terms << POSITION_BITS
        return (
            self._keys[self._keys.searchsorted(base + np.maximum(positions, 0))] - base
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return self.text_starts.searchsorted(positions, "right") - 1


def _search_segment(postings: pa.Table, window: int, slop: int) -> pa.Table:
    is_header = pc.equal(postings["term"], BOUNDARY_TERM)
    header = postings.filter(is_header)
    postings = postings.filter(pc.invert(is_header))
    corpus = _Postings(postings["positions"], header["positions"][0])
    items = _Postings(postings["item_positions"], header["item_positions"][0])

    passages = np.zeros((5, 0), np.int64)
    for phrases, item_offsets, item_ordinals in _iter_windows(items, window):
        for phrase_ids, start, end in _find_phrase_matches(corpus, phrases, slop):
            item_counts = np.diff(item_offsets)[phrase_ids]
            phrase_matches = np.stack(
                [corpus.text_at(start), end - start == phrases.shape[1], start, end]
            )
            for batch in bounded_slices(item_counts, BATCH_SIZE):
                item = item_ordinals[
                    concat_ranges(item_offsets[phrase_ids[batch]], item_counts[batch])
                ]
                matches = np.vstack(
                    [
                        item,
                        np.repeat(phrase_matches[:, batch], item_counts[batch], axis=1),
                    ]
                )
                passages = _merge_spans(np.hstack([passages, matches]))

    item, document, exact, start, end = passages
    return pa.table(
        {
            "segment": pa.repeat(header["segment"][0], len(item)),
            "ordinal": document.astype(np.int32),
            "doc_id": header["ids"][0].values.take(document),
            "item_id": header["item_ids"][0].values.take(item),
            "start": (start - corpus.text_starts[document]).astype(np.int32),
            "end": (end - corpus.text_starts[document]).astype(np.int32),
            "exact": exact.astype(bool),
        }
    )


def _iter_windows(items: _Postings, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each width, yield the distinct n-grams as rows of term IDs and the items containing each.

    N-grams with a word missing from the corpus segment cannot match and are skipped.
    """
    term_ids = np.full(items.text_starts[-1], -1)
    term_ids[items.positions] = items.terms
    lengths = np.diff(items.text_starts)
    widths = np.minimum(lengths, window)
    for width in np.unique(widths[widths > 0]):
        counts = np.where(widths == width, lengths - width + 1, 0)
        ngrams = term_ids[
            concat_ranges(items.text_starts[:-1], counts)[:, None] + np.arange(width)
        ]
        can_match = (ngrams >= 0).all(axis=1)
        phrases, phrase_ids = np.unique(ngrams[can_match], axis=0, return_inverse=True)
        pairs = np.unique(
            phrase_ids.reshape(-1) << POSITION_BITS | parent_indices(counts)[can_match]
        )
        yield phrases, sizes_to_offsets(
            np.bincount(pairs >> POSITION_BITS)
        ), pairs & POSITION_MASK


def _find_phrase_matches(
    corpus: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ``(phrase ID, start, end)`` with the shortest match from each start."""
    rarest_first = np.argsort(corpus.counts[phrases], axis=1)
    terms = np.take_along_axis(phrases, rarest_first, axis=1)
    anchor_counts = corpus.counts[terms[:, 0]]
    for batch in bounded_slices(anchor_counts * (slop + 1), BATCH_SIZE):
        phrase_ids = batch.start + parent_indices(anchor_counts[batch])
        start = corpus.of(terms[batch, 0]) - rarest_first[phrase_ids, 0]
        for rank in range(1, phrases.shape[1]):
            expected = start + rarest_first[phrase_ids, rank]
            within_slop = (
                corpus.seek(terms[phrase_ids, rank], expected - slop) <= expected + slop
            )
            phrase_ids = phrase_ids[within_slop]
            start = start[within_slop]

        # Extra words before the anchor (the rarest term) shift the actual start earlier.
        starts = np.maximum(start[:, None] - np.arange(slop + 1), 0)
        candidates = np.unique(phrase_ids[:, None] << POSITION_BITS | starts)
        yield _filter_ordered_matches(
            corpus,
            phrases,
            candidates >> POSITION_BITS,
            candidates & POSITION_MASK,
            slop,
        )


def _filter_ordered_matches(
    corpus: _Postings,
    phrases: np.ndarray,
    phrase_ids: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, ...]:
    """Keep candidates whose words occur in order, within ``slop`` and in a single document."""
    end = start
    for offset in range(phrases.shape[1]):
        position = corpus.seek(phrases[phrase_ids, offset], end)
        within_slop = position <= start + offset + (slop if offset else 0)
        phrase_ids = phrase_ids[within_slop]
        start = start[within_slop]
        end = position[within_slop] + 1
    same_document = corpus.text_at(start) == corpus.text_at(end - 1)
    return phrase_ids[same_document], start[same_document], end[same_document]


def _merge_spans(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans with the same item, document and match type.

    Each column of ``matches`` is ``(item, document, exact, start, end)``.
    """
    matches = matches[:, np.lexsort(matches[3::-1])]
    item, document, exact, start, end = matches
    group_offset = (
        np.cumsum(
            run_start_mask(item) | run_start_mask(document) | run_start_mask(exact)
        )
        << POSITION_BITS
    )
    running_max_end = np.maximum.accumulate(group_offset + end)
    first_indices = np.flatnonzero(
        np.append(True, (group_offset + start)[1:] > running_max_end[:-1])
    )
    return np.vstack(
        [matches[:4, first_indices], np.maximum.reduceat(end, first_indices)]
    )
