"""Pushdown filters on offsets and timestamps that let scans skip irrelevant row groups.

A join cannot prune row groups, since Parquet pushdown only supports literals. These filters use
few predicates regardless of the partition count, so they may keep extra rows but never drop a
required one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log2,
    when,
)

from streamledger.plans.probes import (
    FILTER_TERMS,
    compute_bounding_boxes,
    sql_string_literal,
)
from streamledger.schemas import PARTITION_KEY, RANGE_COLUMNS


def start_offsets_filter(start_offsets: DataFrame, topics: DataFrame) -> Column:
    """Build a filter for reading ``topics`` from each partition's ``start_offset``.

    Partitions without a start offset are read in full. Those with the highest start offsets get
    individual bounds. For the rest, each range of adjacent topics uses its minimum start offset,
    applied only to the partition numbers that have a start offset in all of those topics.
    """
    start_offsets = start_offsets.filter(col("start_offset") > 0).select(
        *PARTITION_KEY, "start_offset"
    )
    highest_offsets = start_offsets.orderBy(desc("start_offset"), *PARTITION_KEY).take(
        FILTER_TERMS + 1
    )
    predicates = [
        f"log_offset >= {start} OR partition_no != {partition_no} OR topic != {sql_string_literal(topic)}"
        for topic, partition_no, start in highest_offsets[:FILTER_TERMS]
    ]
    if len(highest_offsets) > FILTER_TERMS:
        bounding_boxes = compute_bounding_boxes(
            _get_topic_lower_bounds(start_offsets, topics)
        )
        predicates += [
            f"log_offset >= {start} OR partition_no NOT BETWEEN 0 AND {covered_partitions - 1}"
            f" OR topic NOT BETWEEN {sql_string_literal(min_topic)} AND {sql_string_literal(max_topic)}"
            for (min_topic, max_topic), (covered_partitions, _), (
                start,
                _,
            ) in bounding_boxes
            if covered_partitions
        ]
    return expr(" AND ".join(f"({predicate})" for predicate in predicates) or "true")


def offset_ranges_filter(ranges: DataFrame) -> Column:
    """Build a filter covering offset ranges with a few bounding boxes, one per range if possible."""
    valid_ranges = ranges.dropna(subset=PARTITION_KEY).filter(
        col("from_offset") < col("until_offset")
    )
    bounding_boxes = compute_bounding_boxes(
        valid_ranges.select(*PARTITION_KEY, *RANGE_COLUMNS)
    )
    predicates = (
        f"log_offset >= {start} AND log_offset < {end} AND partition_no BETWEEN {min_partition} AND {max_partition}"
        f" AND topic BETWEEN {sql_string_literal(min_topic)} AND {sql_string_literal(max_topic)}"
        for (min_topic, max_topic), (min_partition, max_partition), (start, _), (
            _,
            end,
        ) in bounding_boxes
    )
    return expr(" OR ".join(predicates) or "false")


def get_covering_time_spans(
    df: DataFrame, start_col: str, end_col: str, now: int
) -> list[tuple[int, int]]:
    """Return at most 64 time spans that cover every row's span.

    Input spans must start no later than ``now``. Rows are grouped only if their ages are within a
    factor of two, so a few old outliers do not extend one span all the way to the present.
    """
    age_bucket = floor(log2(now - col(start_col) + 1))
    spans = df.groupBy(age_bucket).agg(F.min(start_col), F.max(end_col))
    return [(start, end) for _, start, end in spans.collect()]


def overlaps(start_col: str, end_col: str, spans: Sequence[tuple[int, int]]) -> Column:
    """Return whether ``[start_col, end_col]`` overlaps any of ``spans``, with inclusive bounds."""
    predicates = (
        f"{end_col} >= {start} AND {start_col} <= {end}" for start, end in spans
    )
    return expr(" OR ".join(predicates) or "false")


def _get_topic_lower_bounds(start_offsets: DataFrame, topics: DataFrame) -> DataFrame:
    """Return each topic's count of partitions with a start offset, and its minimum start offset.

    The count is 0 unless those partitions are numbered contiguously from 0.
    """
    partition_count = count("partition_no")
    is_contiguous = (F.min("partition_no") == 0) & (
        F.max("partition_no") == partition_count - 1
    )
    return (
        start_offsets.unionByName(
            topics.select("topic").dropna(), allowMissingColumns=True
        )
        .groupBy("topic")
        .agg(
            when(is_contiguous, partition_count).otherwise(0),
            coalesce(F.min("start_offset"), lit(0)),
        )
        .toDF("topic", "covered", "start_offset")
    )
