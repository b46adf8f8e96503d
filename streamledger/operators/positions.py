"""Consumer offset management: resume, seek, reset and restore positions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    floor,
    lit,
    map_from_entries,
    max_by,
    struct,
    when,
)

from streamledger.operators.log_layout import get_partition_bounds
from streamledger.operators.nodes import (
    union_nodes,
    build_empty_ranges,
    get_stored_positions,
    get_topic_nodes,
)
from streamledger.plans.sequences import explode_partitions
from streamledger.schemas import (
    GROUP_PARTITION_KEY,
    GROUP_TOPIC_KEY,
    PARTITION_KEY,
    RANGE_COLUMNS,
)

PARTITIONS_PER_DOCUMENT = 1024


def with_start_offsets(partitions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each group's stored position per partition as ``start_offset``, defaulting to 0."""
    positions = get_stored_positions(nodes, "start_offset")
    return partitions.join(positions, GROUP_PARTITION_KEY, "left").fillna(
        {"start_offset": 0}
    )


def get_min_start_offsets(
    subscriptions: DataFrame, start_offsets: DataFrame
) -> DataFrame:
    """Return each partition's minimum start offset across all groups subscribed to its topic.

    A partition is omitted if any of those groups has no ``start_offset`` and needs a full scan.
    """
    return (
        start_offsets.groupBy(*PARTITION_KEY)
        .agg(
            F.min("start_offset").alias("start_offset"),
            count("start_offset").alias("count"),
        )
        .join(subscriptions.groupBy("topic").count(), ["topic", "count"], "left_semi")
        .drop("count")
    )


def get_resume_positions(subscriptions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``start_offset`` of every declared partition: the end of its stored range, or 0.

    ``new_range`` and ``new_topic`` flag ranges and topics that are not in the store yet.
    """
    topics = subscriptions.join(
        get_topic_nodes(nodes).withColumnRenamed("partition_count", "stored_count"),
        GROUP_TOPIC_KEY,
        "left",
    )
    return (
        explode_partitions(topics, col("partition_count"))
        .join(get_stored_positions(nodes, "position"), GROUP_PARTITION_KEY, "left")
        .select(
            *GROUP_PARTITION_KEY,
            coalesce("position", lit(0)).alias("start_offset"),
            col("position").isNull().alias("new_range"),
            col("stored_count").isNull().alias("new_topic"),
        )
    )


def find_unregistered_nodes(subscriptions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes to insert for unregistered topics and declared partitions without a range."""
    valid_subscriptions = subscriptions.filter(col("partition_count") >= 1)
    new_topics = valid_subscriptions.join(
        get_topic_nodes(nodes), GROUP_TOPIC_KEY, "left_anti"
    )
    new_partitions = explode_partitions(
        valid_subscriptions, col("partition_count")
    ).join(nodes, GROUP_PARTITION_KEY, "left_anti")
    return union_nodes(new_topics, build_empty_ranges(new_partitions, lit(0)))


def build_start_offset_documents(positions: DataFrame) -> DataFrame:
    """Build each group's start offsets as nested ``{topic: {partition: offset}}`` maps.

    Returns one row per group and topic, or several for topics with many partitions. Merged and
    serialized as JSON, a group's maps form the Kafka source's ``startingOffsets`` option.
    """
    entries = array_sort(collect_list(struct("partition_no", "start_offset")))
    return (
        positions.groupBy(
            *GROUP_TOPIC_KEY, floor(col("partition_no") / PARTITIONS_PER_DOCUMENT)
        )
        .agg(map_from_entries(entries).cast("map<string, bigint>").alias("offsets"))
        .select("consumer_group", create_map("topic", "offsets").alias("start_offsets"))
    )


def get_log_end_offsets(
    records: DataFrame, before: datetime | None = None
) -> DataFrame:
    """Return each partition's ``log_end`` (max offset + 1), optionally ``before`` a cutoff time."""
    if before is not None:
        records = records.filter(col("arrived_at") < lit(before))
    return records.groupBy(*PARTITION_KEY).agg(
        (F.max("log_offset") + 1).alias("log_end")
    )


def seek_to_time(
    nodes: DataFrame, records: DataFrame, target_time: datetime
) -> DataFrame:
    """Compute each stored position's ``new_offset``: the first offset at or after ``target_time``.

    Falls back to the log end offset, or to the stored position if the partition has no records.
    """
    offset = col("log_offset")
    first_matching_offset = F.min(when(col("arrived_at") >= lit(target_time), offset))
    target_offsets = records.groupBy(*PARTITION_KEY).agg(
        coalesce(first_matching_offset, F.max(offset) + 1).alias("target")
    )
    new_offset = coalesce("target", "old_offset")
    return (
        get_stored_positions(nodes, "old_offset")
        .join(target_offsets, PARTITION_KEY, "left")
        .select(
            *GROUP_PARTITION_KEY,
            "old_offset",
            new_offset.alias("new_offset"),
            (new_offset - col("old_offset")).alias("moved_by"),
        )
    )


def reset_out_of_range(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """Check stored positions against the retained log and reset out-of-range ones to its end."""
    old_offset = col("old_offset")
    is_expired = old_offset < col("log_start")
    is_ahead = old_offset > col("log_end")
    status = (
        when(col("log_end").isNull(), "no_records")
        .when(is_expired, "expired")
        .when(is_ahead, "ahead")
        .otherwise("in_range")
    )
    return (
        get_stored_positions(nodes, "old_offset")
        .join(get_partition_bounds(records), PARTITION_KEY, "left")
        .select(
            *GROUP_PARTITION_KEY,
            "old_offset",
            "log_start",
            "log_end",
            status.alias("status"),
            when(is_expired | is_ahead, col("log_end"))
            .otherwise(old_offset)
            .alias("new_offset"),
            when(is_expired, col("record_count")).otherwise(0).alias("skipped_records"),
        )
    )


def get_latest_commits(commits: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest commit and the commit count per group and partition at time ``as_of``."""
    commit_columns = ["commit_seq", *RANGE_COLUMNS, "committed_at"]
    return (
        commits.filter(col("committed_at") <= lit(as_of))
        .select(*GROUP_PARTITION_KEY, *commit_columns)
        .distinct()
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(
            *[max_by(name, "commit_seq").alias(name) for name in commit_columns],
            count("*").alias("commit_count"),
        )
    )
