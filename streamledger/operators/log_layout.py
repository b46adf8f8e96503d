"""Analyze how records are distributed across partitions and offsets, without parsing payloads."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    struct,
    try_divide,
    xxhash64,
)

from streamledger.functions import bitmaps
from streamledger.functions.times import BATCH_SECONDS, batch_time
from streamledger.plans.folds import max_agg, min_agg, total
from streamledger.plans.joins import hash_salt, with_group_aggregates
from streamledger.plans.log_joins import join_log
from streamledger.plans.packing import (
    WORD_KEY,
    count_records,
    pack_offsets,
    packed_record_count,
)
from streamledger.plans.running import with_running_aggregates
from streamledger.plans.scratch import materialize
from streamledger.plans.sequences import explode_partitions
from streamledger.schemas import PARTITION_KEY, RANGE_COLUMNS

KEY_BUCKETS = 256


def get_partition_bounds(records: DataFrame) -> DataFrame:
    """Return each partition's ``log_start``, ``log_end``, ``record_count`` and ``first_arrived_at``."""
    offset = col("log_offset")
    aggregates = {
        "log_start": min_agg(offset),
        "log_end": max_agg(offset + 1),
        "first_arrived_at": min_agg(col("arrived_at")),
    }
    return count_records(records, PARTITION_KEY, folds=aggregates)


def batch_offset_ranges(
    records: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Return the offset range that each batch covers in each partition.

    Offset gaps make ``record_count`` smaller than ``range_length``.
    """
    offset = col("log_offset")
    ranges = count_records(
        records.withColumn("batch_time", batch_time(col("arrived_at"), batch_seconds)),
        [*PARTITION_KEY, "batch_time"],
        folds={"from_offset": min_agg(offset), "until_offset": max_agg(offset + 1)},
    )
    return ranges.select(
        *PARTITION_KEY,
        "batch_time",
        *RANGE_COLUMNS,
        _range_length().alias("range_length"),
        "record_count"
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the offset gaps in each partition, with the arrival times before and after each gap.

    Gaps are detected from the offset bitmaps. Only records adjacent to a gap are looked up.
    """
    word, mask = col("word"), col("mask")
    bitmap_words = with_running_aggregates(
        materialize(pack_offsets(records)),
        PARTITION_KEY,
        "word",
        {"earlier_offset": max_agg(bitmaps.highest_offset(word, mask))},
    )
    is_contiguous = (mask == -1) & col("earlier_offset").eqNullSafe(
        bitmaps.first_offset(word) - 1
    )
    run_starts = bitmaps.clear_bits(mask, shiftleft(mask, 1))
    previous_offset = bitmaps.highest_offset(
        word, bitmaps.mask_below(word, mask, col("until_offset"))
    )
    adjacent_offsets = array(col("from_offset") - 1, "until_offset")
    gap_boundaries = materialize(
        bitmap_words.filter(~is_contiguous)
        .withColumn("run", explode(sequence(lit(0), bit_count(run_starts) - 1)))
        .withColumn("until_offset", bitmaps.nth_offset(word, run_starts, col("run")))
        .withColumn("from_offset", coalesce(previous_offset, "earlier_offset") + 1)
        .filter(_range_length() > 0)
        .select(
            *PARTITION_KEY, *RANGE_COLUMNS, explode(adjacent_offsets).alias("neighbour")
        )
        .withColumn("word", bitmaps.word_index(col("neighbour")))
    )
    word_index = bitmaps.word_index(col("log_offset"))
    return (
        join_log(records.withColumn("word", word_index), gap_boundaries, WORD_KEY)
        .filter(col("log_offset") == col("neighbour"))
        .groupBy(
            *PARTITION_KEY, *RANGE_COLUMNS, _range_length().alias("missing_offsets")
        )
        .agg(
            min_by("arrived_at", "log_offset").alias("before_arrived_at"),
            max_by("arrived_at", "log_offset").alias("after_arrived_at"),
        )
    )


def find_multi_partition_keys(records: DataFrame) -> DataFrame:
    """Find keys that appear in multiple partitions of a topic.

    ``home_partition`` is the partition with the most records for the key.
    """
    key_counts = count_records(
        _drop_null_keys(records), [*PARTITION_KEY, "record_key"], "placed"
    )
    return (
        key_counts.groupBy("topic", "record_key")
        .agg(
            count("*").alias("partitions_used"),
            F.sum("placed").alias("record_count"),
            min_by("partition_no", struct(-col("placed"), "partition_no")).alias(
                "home"
            ),
            F.max("placed").alias("at_home"),
        )
        .filter(col("partitions_used") > 1)
        .select(
            "topic",
            F.hex("record_key").alias("key_hex"),
            "partitions_used",
            "record_count",
            col("home").alias("home_partition"),
            (col("record_count") - col("at_home")).alias("stray_records"),
        )
    )


def hot_keys(
    records: DataFrame, min_share: float = 0.02, min_records: int = 10
) -> DataFrame:
    """Find keys with at least ``min_share`` of a topic's keyed records and at least ``min_records``.

    To avoid shuffling every key, rows are first counted per hash bucket: a key cannot be hot
    unless its bucket is. The keys in the few hot buckets are then counted exactly.
    """
    keyed_records = _drop_null_keys(records).withColumn(
        "bucket", pmod(xxhash64("record_key"), lit(KEY_BUCKETS))
    )
    share_threshold = col("keyed_records") * lit(Decimal(str(min_share)))
    threshold = greatest(share_threshold, lit(min_records))
    hot_buckets = materialize(
        keyed_records.groupBy("topic", "bucket")
        .agg(count("*").alias("bucket_rows"))
        .filter(col("bucket_rows") >= min_records)
        .join(count_records(keyed_records, ["topic"], "keyed_records"), "topic")
        .filter(col("bucket_rows") >= threshold)
        .drop("bucket_rows")
    )
    candidates = join_log(keyed_records, hot_buckets, ["topic", "bucket"])
    return (
        count_records(
            candidates, ["topic", "record_key", "keyed_records"], "estimated_records"
        )
        .filter(col("estimated_records") >= threshold)
        .select(
            "topic",
            F.hex("record_key").alias("key_hex"),
            "estimated_records",
            "keyed_records",
        )
    )


def compute_partition_balance(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute the record count, bytes and peak batch size of every partition, including empty ones.

    ``load_ratio`` is a partition's record count divided by the mean for its topic.
    """
    records_with_size = records.withColumns(
        {
            "batch_time": batch_time(col("arrived_at")),
            "size": coalesce(octet_length("record_value"), lit(0)),
        }
    )
    batch_stats = (
        pack_offsets(records_with_size, ["batch_time", "size"])
        .groupBy(*PARTITION_KEY, "batch_time")
        .agg(
            F.sum(packed_record_count()).alias("records"),
            F.sum(packed_record_count() * col("size")).alias("bytes"),
        )
        .drop("batch_time")
    )
    declared_partitions = explode_partitions(topics, col("partition_count")).select(
        *PARTITION_KEY, lit(0).alias("records"), lit(0).alias("bytes")
    )
    partition_stats = materialize(
        batch_stats.unionByName(declared_partitions)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("bytes").alias("value_bytes"),
            F.max("records").alias("peak_batch_records"),
        )
    )
    topic_aggregates = {
        "topic_records": total(col("record_count")),
        "partitions": total(lit(1)),
    }
    mean_records = col("topic_records") / col("partitions")
    return with_group_aggregates(
        partition_stats, ["topic"], topic_aggregates, hash_salt("partition_no")
    ).select(
        *partition_stats.columns,
        try_divide("record_count", mean_records).alias("load_ratio")
    )


def _drop_null_keys(records: DataFrame) -> DataFrame:
    return records.filter(col("record_key").isNotNull())


def _range_length() -> Column:
    return col("until_offset") - col("from_offset")
