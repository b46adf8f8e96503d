"""The offset store as a table of nodes, and its JSON serialization.

A *topic node* holds the number of partitions that a consumer group declared for a topic. A
*range node* holds the offset range that the group last consumed in one partition; its end
offset is the group's *position* in that partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, size, split, struct, when

from streamledger.functions import formats
from streamledger.functions.payloads import with_json_object
from streamledger.schemas import GROUP_PARTITION_KEY, GROUP_TOPIC_KEY, RANGE_COLUMNS

NODE_COLUMNS = [*GROUP_PARTITION_KEY, "partition_count", *RANGE_COLUMNS]

_NODE_PATH_PATTERN = rf"\A{formats.STORE_ROOT}/[^/]+/[^/]+(?:/(?:0|[1-9][0-9]*))?\z"


def get_topic_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter(col("partition_no").isNull()).select(
        *GROUP_TOPIC_KEY, "partition_count"
    )


def get_range_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter(col("partition_no").isNotNull()).select(
        *GROUP_PARTITION_KEY, *RANGE_COLUMNS
    )


def get_stored_positions(nodes: DataFrame, output_column: str) -> DataFrame:
    """Return each group's position as ``output_column`` for partitions that have a range node."""
    return get_range_nodes(nodes).select(
        *GROUP_PARTITION_KEY, col("until_offset").alias(output_column)
    )


def union_nodes(topic_nodes: DataFrame, range_nodes: DataFrame) -> DataFrame:
    """Union topic nodes and range nodes into one table."""
    return (
        topic_nodes.select(*GROUP_TOPIC_KEY, "partition_count")
        .unionByName(
            range_nodes.select(*GROUP_PARTITION_KEY, *RANGE_COLUMNS),
            allowMissingColumns=True,
        )
        .select(*NODE_COLUMNS)
    )


def upsert_ranges(nodes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Upsert ``ranges`` into the node table. Expects one range per group and partition."""
    unchanged_nodes = nodes.join(
        ranges.select(*GROUP_PARTITION_KEY), GROUP_PARTITION_KEY, "left_anti"
    )
    return unchanged_nodes.unionByName(
        ranges.select(*GROUP_PARTITION_KEY, *RANGE_COLUMNS), allowMissingColumns=True
    )


def diff_nodes(old_nodes: DataFrame, new_nodes: DataFrame) -> DataFrame:
    """Return the nodes inserted or updated in ``new_nodes``, plus deleted nodes with null values."""
    values = struct("partition_count", *RANGE_COLUMNS)
    node_versions = old_nodes.select(
        *GROUP_PARTITION_KEY, values.alias("old")
    ).unionByName(
        new_nodes.select(*GROUP_PARTITION_KEY, values.alias("new")),
        allowMissingColumns=True,
    )
    return (
        node_versions.groupBy(*GROUP_PARTITION_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*GROUP_PARTITION_KEY, "new.*")
    )


def build_empty_ranges(partitions: DataFrame, offset: Column) -> DataFrame:
    """Build an empty range for each group and partition that sets its position to ``offset``."""
    return partitions.select(
        *GROUP_PARTITION_KEY,
        *[offset.cast("long").alias(name) for name in RANGE_COLUMNS],
    )


def is_valid_range() -> Column:
    """Check whether a row's group, topic, partition and offsets are valid for a range node."""
    valid_group, valid_topic = (
        col(name).rlike(r"\A[^/]+\z") for name in GROUP_TOPIC_KEY
    )
    valid_offsets = col("from_offset").between(0, col("until_offset"))
    return (
        valid_group & valid_topic & (col("partition_no") >= 0) & valid_offsets
    ).eqNullSafe(True)


def with_node_path(nodes: DataFrame) -> DataFrame:
    return nodes.select(formats.node_path().alias("node_path"), *NODE_COLUMNS)


def parse_dump(dump: DataFrame) -> DataFrame:
    """Add the node columns to each dumped document, and a ``reason`` that is null if valid."""
    node_data = col("node_data")
    path_segments = split("node_path", "/")
    is_range = size(path_segments) == 5
    with_path_fields = dump.select(
        "node_path",
        "node_data",
        get(path_segments, 2).alias("consumer_group"),
        get(path_segments, 3).alias("topic"),
        get(path_segments, 4).try_cast("int").alias("partition_no"),
    )
    parsed = with_json_object(
        with_path_fields, "_topic", when(~is_range, node_data), formats.TOPIC_FIELDS
    )
    parsed = with_json_object(
        parsed, "_range", when(is_range, node_data), formats.RANGE_FIELDS
    )
    flattened = parsed.withColumns(
        {
            "partition_count": col("_topic.partitionNum"),
            "from_offset": col("_range.fromOffset"),
            "until_offset": col("_range.untilOffset"),
        }
    )
    reason = _first_failed_check(
        bad_path=col("node_path").rlike(_NODE_PATH_PATTERN),
        no_document=node_data != "",
        unreadable_document=col("_topic").isNotNull() | col("_range").isNotNull(),
        wrong_topic=coalesce("_topic.topic", "_range.topic") == col("topic"),
        wrong_partition=~is_range | (col("_range.partition") == col("partition_no")),
        bad_range=~is_range | col("from_offset").between(0, col("until_offset")),
        bad_partition_count=is_range | (col("partition_count") >= 1),
    )
    return flattened.select(
        "node_path", "node_data", *NODE_COLUMNS, reason.alias("reason")
    )


def parse_valid_nodes(dump: DataFrame) -> DataFrame:
    """Parse a dump into a node table, dropping invalid documents."""
    return parse_dump(dump).filter(col("reason").isNull()).select(*NODE_COLUMNS)


def dump_nodes(nodes: DataFrame) -> DataFrame:
    """Serialize nodes as paths and JSON documents; the inverse of ``parse_valid_nodes``."""
    return nodes.select(
        formats.node_path().alias("node_path"),
        formats.node_document().alias("node_data"),
    )


def _first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that evaluates to false or null."""
    return coalesce(
        *[when(~condition.eqNullSafe(True), name) for name, condition in checks.items()]
    )
