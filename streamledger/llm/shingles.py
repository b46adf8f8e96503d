"""Build each document's set of word shingles, ordered by ascending corpus frequency.

Counting shingles row by row would shuffle several times the corpus size. Instead, documents are
hash-partitioned into shards. Each shard pre-aggregates its counts and sends one packed list to each
counting bucket, which returns the totals for shingles that occur in more than one document. However
frequent a shingle is, it appears once per shard in that shuffle. The lists get shorter as the
number of buckets grows, until at several terabytes each holds a single shingle.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from streamledger.llm.arrays import (
    sizes_to_offsets,
    from_blobs,
    parent_indices,
    concat_ranges,
    run_start_mask,
    to_blobs,
    to_lists,
)
from streamledger.llm.corpus import group_by_balanced
from streamledger.llm.words import split_words, iter_text_slices

# A token packs a frequency class (high bits) and a shingle hash (low bits), so rarest sorts first.
HASH_BITS = 57
# Counter keys are the hash's leading bits: the bucket id followed by this many more. Collisions
# overestimate a shingle's frequency, which costs a little extra work but does not affect results.
COUNTER_BITS = 32
MAX_BUCKET_BITS = HASH_BITS - COUNTER_BITS
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
COUNTS_SCHEMA = "shard int, bucket int, counters binary, counts binary"
SETS_SCHEMA = (
    "doc_id bigint, size bigint, tokens array<bigint>, prefix_length int, family bigint"
)


def build_ordered_sets(
    texts_df: DataFrame,
    total_bytes: int,
    shingle_size: int,
    threshold: Fraction,
    shard_bytes: int,
) -> DataFrame:
    """Return one row per document, given ``doc_id, text`` with unique ids and ``total_bytes``:

    ``size``           the number of distinct shingles
    ``tokens``         the shingles shared with other documents, as sorted 64-bit integers
    ``prefix_length``  the number of those tokens in the prefix that any similar set must overlap
    ``family``         the first of the most frequent prefix tokens, often shared by near-duplicates

    A document with no shared prefix shingles cannot match another, so its ``tokens`` are empty.
    """
    spark = texts_df.sparkSession
    num_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / shard_bytes)
    )
    bucket_bits = min(MAX_BUCKET_BITS, (num_shards - 1).bit_length())

    def count_shard(rows: pa.Table) -> pa.Table:
        return _count_shard_shingles(rows, shingle_size, bucket_bits)

    def order_shard(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_ordered_shard(rows, totals, shingle_size, bucket_bits, threshold)

    shard = pmod(xxhash64("doc_id"), lit(num_shards)).cast("int").alias("shard")
    sharded = group_by_balanced(
        texts_df.select(shard, "doc_id", "text"), "shard", num_shards
    )
    counts_df = sharded.applyInArrow(count_shard, COUNTS_SCHEMA)
    totals_df = group_by_balanced(counts_df, "bucket", 1 << bucket_bits).applyInArrow(
        _sum_counts_across_shards, COUNTS_SCHEMA
    )
    return sharded.cogroup(
        group_by_balanced(totals_df, "shard", num_shards)
    ).applyInArrow(order_shard, SETS_SCHEMA)


def shingle_sets(texts: pa.ChunkedArray, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct shingle hashes. A text shorter than a shingle has one."""
    for batch in iter_text_slices(texts):
        words = split_words(texts[batch])
        vocabulary = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

        # Zero-pad each text so that shingles do not cross document boundaries.
        word_counts = words.counts
        starts = sizes_to_offsets(word_counts + shingle_size)
        padded = np.zeros(starts[-1] + shingle_size, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[words.codes]
        hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(shingle_size):
            hashes ^= hashes >> np.uint64(29)
            hashes += padded[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
        hashes = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)

        shingle_counts = np.maximum(
            word_counts - shingle_size + 1, np.minimum(word_counts, 1)
        )
        for start, count in zip(starts.tolist(), shingle_counts.tolist()):
            doc_hashes = np.sort(hashes[start : start + count])
            yield doc_hashes[run_start_mask(doc_hashes)]


def _counter_keys(hashes: np.ndarray, bucket_bits: int) -> np.ndarray:
    return hashes >> (MAX_BUCKET_BITS - bucket_bits)


def _count_shard_shingles(
    rows: pa.Table, shingle_size: int, bucket_bits: int
) -> pa.Table:
    hashes = np.concatenate(list(shingle_sets(rows["text"], shingle_size)))
    keys = np.sort(_counter_keys(hashes, bucket_bits))
    key_starts = np.flatnonzero(run_start_mask(keys))
    keys, counts = keys[key_starts], np.diff(key_starts, append=len(keys))
    buckets = (keys >> COUNTER_BITS).astype(np.int32)
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(bucket_starts, len(keys))
    return pa.table(
        {
            "shard": pa.repeat(rows["shard"][0], len(bucket_starts)),
            "bucket": buckets[bucket_starts],
            "counters": to_blobs(keys.astype(np.uint32), offsets),
            "counts": to_blobs(counts.astype(np.float32), offsets),
        }
    )


def _sum_counts_across_shards(rows: pa.Table) -> pa.Table:
    """Replace the per-shard counts in one bucket with global totals, dropping totals of 1."""
    counters, sizes = from_blobs(rows["counters"], np.uint32)
    counts, _ = from_blobs(rows["counts"], np.float32)
    codes = _factorize(counters)
    totals = np.bincount(codes, counts)[codes]
    is_shared = totals > 1
    offsets = sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)]
    columns = {
        "shard": rows["shard"],
        "bucket": rows["bucket"],
        "counters": to_blobs(counters[is_shared], offsets),
        "counts": to_blobs(totals[is_shared].astype(np.float32), offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _factorize(counters: np.ndarray) -> np.ndarray:
    """Give equal counters the same code. Sorting with packed indices is faster than argsort."""
    indices = np.arange(len(counters), dtype=np.uint64)
    packed = np.sort(counters.astype(np.uint64) << np.uint64(32) | indices)
    codes = np.empty(len(counters), np.int64)
    codes[packed.astype(np.uint32)] = np.cumsum(run_start_mask(packed >> np.uint64(32)))
    return codes


def _build_ordered_shard(
    rows: pa.Table,
    totals: pa.Table,
    shingle_size: int,
    bucket_bits: int,
    threshold: Fraction,
) -> pa.Table:
    totals = totals.sort_by("bucket")
    counters, lengths = from_blobs(totals["counters"], np.uint32)
    buckets = totals["bucket"].to_numpy().astype(np.int64)[parent_indices(lengths)]
    shared_keys = np.append(buckets << COUNTER_BITS | counters, np.iinfo(np.int64).max)
    freq_classes = np.log2(from_blobs(totals["counts"], np.float32)[0]).astype(np.int64)

    sizes = []
    sets = []
    prefix_lengths = []
    families = []
    for hashes in shingle_sets(rows["text"], shingle_size):
        keys = _counter_keys(hashes, bucket_bits)
        indices = shared_keys.searchsorted(keys)
        is_shared = shared_keys[indices] == keys
        min_overlap = max(
            1, -(-len(hashes) * threshold.numerator // threshold.denominator)
        )
        prefix_length = max(0, np.count_nonzero(is_shared) - min_overlap + 1)
        tokens, family = hashes[:0], None
        if prefix_length:
            tokens = np.sort(
                freq_classes[indices[is_shared]] << HASH_BITS | hashes[is_shared]
            )
            last_class = tokens[prefix_length - 1] >> HASH_BITS
            family = tokens[tokens.searchsorted(last_class << HASH_BITS)]
        sizes.append(len(hashes))
        sets.append(tokens)
        prefix_lengths.append(prefix_length)
        families.append(family)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "size": pa.array(sizes, pa.int64()),
            "tokens": to_lists(
                np.concatenate(sets), sizes_to_offsets([len(tokens) for tokens in sets])
            ),
            "prefix_length": pa.array(prefix_lengths, pa.int32()),
            "family": pa.array(families, pa.int64()),
        }
    )
