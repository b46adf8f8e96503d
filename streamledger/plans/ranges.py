"""Range joins against the log, and operations on overlapping offset ranges.

Joining on the partition key alone would compare every range with every record of that partition
in a single task. Fixed-size bucketing also fails, since a range may span billions of offsets or
be unbounded. The cost of these plans is roughly proportional to their input and output size.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from streamledger.plans.folds import max_agg, total
from streamledger.plans.joins import LookupTable, hash_salt
from streamledger.plans.log_joins import join_log
from streamledger.plans.probes import find_hot_keys, fits_broadcast
from streamledger.plans.running import with_running_aggregates
from streamledger.plans.scratch import materialize
from streamledger.plans.sequences import repartition_across_cores
from streamledger.schemas import PARTITION_KEY

UNBOUNDED_OFFSET = 2**63 - 1

BLOCK_BITS = 8
SEGMENT_BITS = 20
MAX_LISTED_SEGMENTS = 16

_BLOCK_KEY = [*PARTITION_KEY, "_block"]


def drop_empty_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.filter(col("from_offset") < col("until_offset"))


def range_contains(offset: Column) -> Column:
    return (col("from_offset") <= offset) & (offset < col("until_offset"))


def join_records(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each log record to the ranges in its partition that contain its offset."""
    return _filter_in_range(
        join_log(
            _with_block(records), _explode_range_blocks(records, ranges), _BLOCK_KEY
        )
    )


def join_parsed_records(
    records: DataFrame, ranges: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join the rows of ``parse(records)`` to the ranges that contain them.

    ``parse`` must preserve topic, partition and offset. Each record is parsed once, however many
    ranges contain it. Records in blocks that overlap no range are dropped before parsing, if that
    is possible without shuffling the log.
    """
    range_blocks = _explode_range_blocks(records, ranges)
    block_keys = range_blocks.select(*_BLOCK_KEY).distinct()
    if fits_broadcast(block_keys):
        records = (
            _with_block(records)
            .join(broadcast(block_keys), _BLOCK_KEY, "left_semi")
            .drop("_block")
        )
    return _filter_in_range(
        join_log(
            _with_block(records),
            range_blocks,
            _BLOCK_KEY,
            parse=lambda raw_df: _with_block(parse(raw_df)),
        )
    )


def compute_coverage(
    ranges: DataFrame, keys: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Split the span of each key's non-empty ranges into disjoint intervals.

    ``output_col`` is the total ``weight`` of the ranges covering an interval, or 0 for a gap.
    Adjacent ranges of equal weight are merged into one interval.
    """

    def build_boundary(offset_col: str, sign: int) -> Column:
        return struct(
            col(offset_col).alias("until_offset"),
            lit(sign).alias("_ranges"),
            (weight * sign).alias("_weight"),
        )

    boundaries = array(
        build_boundary("from_offset", 1), build_boundary("until_offset", -1)
    )
    deltas = (
        drop_empty_ranges(ranges)
        .select(*keys, inline(boundaries))
        .groupBy(*keys, "until_offset")
        .agg(F.sum("_ranges").alias("_ranges"), F.sum("_weight").alias("_weight"))
        .filter((col("_ranges") != 0) | (col("_weight") != 0))
    )
    running_aggs = {
        "from_offset": max_agg(col("until_offset")),
        output_col: total(col("_weight")),
    }
    return (
        with_running_aggregates(materialize(deltas), keys, "until_offset", running_aggs)
        .filter(col("from_offset").isNotNull())
        .select(*keys, "from_offset", "until_offset", output_col)
    )


def make_disjoint(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping ranges that cover the same offsets for each key."""
    return (
        compute_coverage(ranges, keys, lit(1), "_depth")
        .filter(col("_depth") > 0)
        .drop("_depth")
    )


def with_islands(
    ranges: DataFrame, keys: Sequence[str], label: Column, *, join_touching: bool
) -> DataFrame:
    """Add ``island``: the ``label`` of the first range in each chain of overlapping ranges.

    The ranges must be non-empty, with at most one row per key and ``from_offset``.
    """
    ranges = materialize(ranges)
    start = col("from_offset")
    hot_keys = find_hot_keys(ranges, keys)
    add_running_aggs = partial(
        with_running_aggregates, keys=keys, position="from_offset", hot=hot_keys
    )
    max_end_df = add_running_aggs(
        ranges, folds={"_reach": max_agg(col("until_offset"))}
    )
    continues_island = (
        start <= col("_reach") if join_touching else start < col("_reach")
    )
    island_start = when(
        ~coalesce(continues_island, lit(False)), struct(start, label.alias("label"))
    )
    return (
        add_running_aggs(
            max_end_df, folds={"island": max_agg(island_start)}, inclusive=True
        )
        .withColumn("island", col("island.label"))
        .drop("_reach")
    )


def _with_block(records: DataFrame) -> DataFrame:
    return records.withColumn("_block", shiftright("log_offset", BLOCK_BITS))


def _filter_in_range(candidates: DataFrame) -> DataFrame:
    return candidates.filter(range_contains(col("log_offset"))).drop("_block")


def _explode_range_blocks(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per 256-offset block, skipping empty regions of the log.

    Ranges are first clipped to the log's non-empty segments of about a million offsets. Most
    ranges list the few segments they overlap. Wider ones are checked against every segment in
    their partition.
    """
    first_offset = col("from_offset")
    last_offset = col("until_offset") - 1
    wildcard_segment = lit(UNBOUNDED_OFFSET)
    segment = shiftright("_block", SEGMENT_BITS - BLOCK_BITS)
    segments = (
        _with_block(records)
        .groupBy(*PARTITION_KEY, segment.alias("_segment"))
        .agg(F.min("_block").alias("_low"), F.max("_block").alias("_high"))
        .withColumn("_segment", explode(array("_segment", wildcard_segment)))
    )

    first_segment, last_segment = (
        shiftright(offset, SEGMENT_BITS) for offset in (first_offset, last_offset)
    )
    segment_ids = when(
        last_segment - first_segment < MAX_LISTED_SEGMENTS,
        sequence(first_segment, last_segment),
    ).otherwise(array(wildcard_segment))
    first_block = greatest("_low", shiftright(first_offset, BLOCK_BITS))
    last_block = least("_high", shiftright(last_offset, BLOCK_BITS))
    range_segments = drop_empty_ranges(ranges).withColumn(
        "_segment", explode(segment_ids)
    )
    can_broadcast = fits_broadcast(range_segments)
    clipped_ranges = (
        LookupTable(range_segments, [*PARTITION_KEY, "_segment"], can_broadcast)
        .join(
            (
                repartition_across_cores(segments)
                if can_broadcast
                else materialize(segments)
            ),
            "inner",
            hash_salt("_low"),
        )
        .filter(first_block <= last_block)
    )
    blocks = explode(sequence(first_block, last_block)).alias("_block")
    return materialize(
        repartition_across_cores(clipped_ranges).select(*ranges.columns, blocks)
    )
