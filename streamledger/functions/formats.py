"""Serialization for external readers: offset store paths and documents, counts and result lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    struct,
    to_json,
    when,
)

STORE_ROOT = "/offsets"
NULL_KEY = "null"

# DDL schemas for parsing the stored JSON documents.
TOPIC_FIELDS = "topic string, partitionNum int"
PARTITION_FIELDS = "topic string, partition int"
RANGE_FIELDS = "topic string, partition int, fromOffset bigint, untilOffset bigint"

# Mappings from JSON field to source column, in serialization order.
_TOPIC_FIELD_MAP = {"topic": "topic", "partitionNum": "partition_count"}
_PARTITION_FIELD_MAP = {"partition": "partition_no", "topic": "topic"}
_RANGE_FIELD_MAP = {
    **_PARTITION_FIELD_MAP,
    "untilOffset": "until_offset",
    "fromOffset": "from_offset",
}
_COUNT_FIELD_MAP = {"timestamp": "minute_key", "count": "message_count"}
_MESSAGE_FIELD_MAP = {
    "id": "message_id",
    "msg": "msg",
    "timestamp": "message_timestamp",
}


def node_path() -> Column:
    """Build the path ``/offsets/GROUP/TOPIC``, with ``/PARTITION`` appended for a range node."""
    return concat_ws("/", lit(STORE_ROOT), "consumer_group", "topic", "partition_no")


def node_document() -> Column:
    """Serialize a topic node or range node as JSON for the offset store."""
    is_topic = col("partition_no").isNull()
    return when(is_topic, to_json(_fields(_TOPIC_FIELD_MAP))).otherwise(
        to_json(_fields(_RANGE_FIELD_MAP))
    )


def commit_document() -> Column:
    """Serialize a commit's sequence number, node path, partition and offset range as JSON."""
    return to_json(
        struct(
            "commit_seq",
            node_path().alias("node_path"),
            _fields(_PARTITION_FIELD_MAP).alias("partition_json"),
            _fields(_RANGE_FIELD_MAP).alias("range_json"),
        )
    )


def count_document() -> Column:
    return to_json(_fields(_COUNT_FIELD_MAP))


def message_document() -> Column:
    return to_json(_fields(_MESSAGE_FIELD_MAP))


def format_result_line(key: Column, count: Column) -> Column:
    """Format a result as ``(KEY,COUNT)``, escaping line breaks to keep it on one line."""
    text = coalesce(key, lit(NULL_KEY))
    for line_break, escaped in (("\n", r"\n"), ("\r", r"\r")):
        text = replace(text, lit(line_break), lit(escaped))
    return concat(lit("("), text, lit(","), count.cast("string"), lit(")"))


def _fields(field_map: dict[str, str]) -> Column:
    return struct(*[col(column).alias(field) for field, column in field_map.items()])
