"""Renumber log offsets contiguously from 0 within each partition, preserving their order.

An *offset map* has one row per bitmap word of the original log, with its ``mask`` and the new
offset of its first record, ``new_first``. This avoids sorting the records themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from streamledger.functions import bitmaps
from streamledger.plans.folds import max_agg, total
from streamledger.plans.log_joins import join_log
from streamledger.plans.packing import WORD_KEY, pack_offsets, packed_record_count
from streamledger.plans.running import with_running_aggregates
from streamledger.plans.scratch import materialize
from streamledger.schemas import GROUP_PARTITION_KEY, PARTITION_KEY, RANGE_COLUMNS


def build_offset_map(records: DataFrame) -> DataFrame:
    aggregates = {"new_first": total(packed_record_count())}
    offset_map = with_running_aggregates(
        materialize(pack_offsets(records)), PARTITION_KEY, "word", aggregates
    )
    return offset_map.fillna({"new_first": 0})


def renumber_records(records: DataFrame, offset_map: DataFrame) -> DataFrame:
    """Return the deduplicated records covered by ``offset_map``, with their new ``log_offset``."""
    offset = col("log_offset")
    return (
        join_log(
            records.withColumn("word", bitmaps.word_index(offset)), offset_map, WORD_KEY
        )
        .filter(col("mask").bitwiseAND(bitmaps.bit_mask(offset)) != 0)
        .withColumn(
            "log_offset",
            _count_records_below(offset, struct("word", "mask", "new_first")),
        )
        .select(*records.columns)
        .distinct()
    )


def translate_ranges(ranges: DataFrame, offset_map: DataFrame) -> DataFrame:
    """Translate each group's range by replacing each bound with the number of records below it.

    The new range covers the same records, even if a bound had expired, fell in an offset gap or
    was past the log end. ``old_offset`` is the original end offset.
    """
    bounds = ranges.select(
        *GROUP_PARTITION_KEY, explode(array(*RANGE_COLUMNS)).alias("old_offset")
    )
    old_offset = col("old_offset")
    map_entry = when(old_offset.isNull(), struct("word", "mask", "new_first"))
    combined = offset_map.unionByName(
        bounds.withColumn("word", bitmaps.word_index(old_offset)), True
    )
    filled = with_running_aggregates(
        combined, PARTITION_KEY, "word", {"last": max_agg(map_entry)}, ties=[old_offset]
    )
    new_offset = coalesce(_count_records_below(old_offset, col("last")), lit(0))
    return (
        filled.filter(old_offset.isNotNull())
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(
            F.max(old_offset).alias("old_offset"),
            F.min(new_offset).alias("from_offset"),
            F.max(new_offset).alias("until_offset"),
        )
    )


def _count_records_below(offset: Column, map_entry: Column) -> Column:
    """Count records below ``offset``, given the last map entry at or before its bitmap word."""
    lower_bits = bitmaps.mask_below(map_entry["word"], map_entry["mask"], offset)
    return map_entry["new_first"] + bitmaps.count_offsets(lower_bits)
