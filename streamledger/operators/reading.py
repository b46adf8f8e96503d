"""Filter log records by subscription, start offset or requested offset range."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, greatest, when

from streamledger.functions.payloads import decode_text, is_invalid_utf8
from streamledger.plans.log_joins import join_log
from streamledger.plans.probes import fits_broadcast, scan_filter
from streamledger.plans.pruning import start_offsets_filter, offset_ranges_filter
from streamledger.plans.ranges import join_records
from streamledger.schemas import RECORD_ID_COLUMNS, PARTITION_KEY, RANGE_COLUMNS


def filter_topics(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Keep records whose topic is in ``topics``, which may contain duplicates."""
    pruned = records.filter(scan_filter(topics, "topic"))
    return join_log(pruned, topics.select("topic").distinct(), ["topic"], "left_semi")


def prefilter_topics(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Approximate ``filter_topics`` without a shuffle. Records from other topics may remain."""
    topic_names = topics.select("topic")
    records = records.filter(scan_filter(topic_names, "topic"))
    return (
        records.join(broadcast(topic_names), "topic", "semi")
        if fits_broadcast(topic_names)
        else records
    )


def filter_from_start_offsets(
    records: DataFrame, start_offsets: DataFrame
) -> DataFrame:
    """Keep records at or above their partition's ``start_offset``, or all if it has none."""
    return (
        join_log(
            records,
            start_offsets.select(*PARTITION_KEY, "start_offset"),
            PARTITION_KEY,
            "left",
        )
        .filter(col("log_offset") >= coalesce("start_offset", "log_offset"))
        .drop("start_offset")
    )


def resume_topics(
    records: DataFrame, topics: DataFrame, start_offsets: DataFrame
) -> DataFrame:
    """Read ``topics`` from their start offsets, pushing offset bounds down to the scan."""
    pruned = records.filter(start_offsets_filter(start_offsets, topics))
    return filter_from_start_offsets(filter_topics(pruned, topics), start_offsets)


def prefilter_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Apply pushdown filters for the offset ranges. Records outside the ranges may remain."""
    return records.filter(scan_filter(ranges, "topic") & offset_ranges_filter(ranges))


def decode_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, decode keys and values as text, and flag invalid UTF-8."""
    key = col("record_key")
    value = col("record_value")
    return records.distinct().select(
        *RECORD_ID_COLUMNS,
        "arrived_at",
        decode_text(key).alias("key_text"),
        decode_text(value).alias("value_text"),
        (is_invalid_utf8(key) | is_invalid_utf8(value)).alias("bad_bytes"),
    )


def replay_ranges(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per replay request and record in its range, with the value decoded as text."""
    return (
        join_records(prefilter_ranges(records, requests), requests)
        .select("replay_id", *RECORD_ID_COLUMNS, "arrived_at", "record_value")
        .distinct()
        .withColumn("value_text", decode_text(col("record_value")))
        .drop("record_value")
    )


def find_invalid_replay_requests(requests: DataFrame) -> DataFrame:
    """Return requests that have a null required field or an inverted range, with a ``reason``."""
    has_null_field = greatest(
        *[col(name).isNull() for name in [*PARTITION_KEY, *RANGE_COLUMNS]]
    )
    reason = when(has_null_field, "null_field").when(
        col("from_offset") > col("until_offset"), "inverted_range"
    )
    return requests.withColumn("reason", reason).dropna(subset="reason")
