"""Bulk operations on the offset store, one request kind at a time.

Each function takes the store's nodes and a table of requests, and ignores requests of other
kinds. Write requests are deduplicated to one row per node before being joined to the store. For
a queue that mixes kinds, see ``request_queue``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, when

from streamledger.operators.nodes import (
    union_nodes,
    build_empty_ranges,
    upsert_ranges,
    get_range_nodes,
    get_topic_nodes,
)
from streamledger.plans.joins import hash_salt, salted_join
from streamledger.plans.sequences import explode_partitions
from streamledger.schemas import GROUP_PARTITION_KEY, GROUP_TOPIC_KEY, RANGE_COLUMNS

REGISTER = "register"
GET_TOPIC = "get_topic"
DELETE_TOPIC = "delete_topic"
ADD = "add"
UPDATE = "update"
GET_RANGE = "get_range"
DELETE_RANGE = "delete_range"

MALFORMED = "malformed"
UNKNOWN_TOPIC = "unknown_topic"
UNKNOWN_RANGE = "unknown_range"
RANGE_EXISTS = "range_exists"

REQUEST_COLUMNS = [
    "request_id",
    "request_kind",
    *GROUP_PARTITION_KEY,
    *RANGE_COLUMNS,
    "partition_count",
]


class StoreChange(NamedTuple):
    """The updated store nodes and the request outcomes, with a ``reason`` for each rejection."""

    nodes: DataFrame
    outcomes: DataFrame


def is_kind(*kinds: str) -> Column:
    return col("request_kind").isin(*kinds)


def is_well_formed() -> Column:
    """Check that a request has a known kind and valid arguments for that kind."""
    valid_group, valid_topic = (
        col(name).rlike(r"\A[^/]+\z") for name in GROUP_TOPIC_KEY
    )
    valid_partition = col("partition_no") >= 0
    valid_offsets = col("from_offset").between(0, col("until_offset"))
    valid_arguments = (
        when(is_kind(GET_TOPIC, DELETE_TOPIC), True)
        .when(is_kind(REGISTER), col("partition_count") >= 1)
        .when(is_kind(GET_RANGE, DELETE_RANGE), valid_partition)
        .when(is_kind(ADD, UPDATE), valid_partition & valid_offsets)
    )
    return coalesce(valid_group & valid_topic & valid_arguments, lit(False))


def register_topics(nodes: DataFrame, requests: DataFrame) -> StoreChange:
    """Upsert each topic's latest partition count and initialize missing ranges to ``[0, 0)``."""
    requests = _filter_by_kind(requests, REGISTER)
    registrations = (
        requests.filter(is_well_formed())
        .groupBy(*GROUP_TOPIC_KEY)
        .agg(
            max_by("partition_count", "request_id").alias("partition_count"),
            F.max("partition_count").alias("widest"),
        )
    )
    unchanged_topics = get_topic_nodes(nodes).join(
        registrations, GROUP_TOPIC_KEY, "left_anti"
    )
    ranges = get_range_nodes(nodes)
    new_partitions = explode_partitions(registrations, col("widest")).join(
        ranges, GROUP_PARTITION_KEY, "left_anti"
    )
    return StoreChange(
        union_nodes(
            unchanged_topics.unionByName(registrations.drop("widest")),
            ranges.unionByName(build_empty_ranges(new_partitions, lit(0))),
        ),
        requests.withColumn("reason", when(~is_well_formed(), MALFORMED)),
    )


def add_ranges(nodes: DataFrame, requests: DataFrame) -> StoreChange:
    """Create ranges under registered topics. The first request for a partition wins."""
    requests = _filter_by_kind(requests, ADD)
    first_requests = _deduplicate_by_node(requests, GROUP_PARTITION_KEY, last=False)
    known_topic_requests = first_requests.join(
        get_topic_nodes(nodes), GROUP_TOPIC_KEY, "left_semi"
    )
    inserts = known_topic_requests.join(
        get_range_nodes(nodes), GROUP_PARTITION_KEY, "left_anti"
    )

    node_results = known_topic_requests.select(
        *GROUP_PARTITION_KEY, lit(True).alias("known")
    ).join(inserts.select(*GROUP_PARTITION_KEY, "winner"), GROUP_PARTITION_KEY, "left")
    rejection_reason = when(col("known").isNull(), UNKNOWN_TOPIC).when(
        _is_not_winner(), RANGE_EXISTS
    )
    return StoreChange(
        nodes.unionByName(inserts.drop("winner"), allowMissingColumns=True),
        _build_outcomes(requests, node_results, GROUP_PARTITION_KEY, rejection_reason),
    )


def update_ranges(nodes: DataFrame, requests: DataFrame) -> StoreChange:
    """Replace stored ranges. The last request for a partition wins, even if it rewinds the offset."""
    requests = _filter_by_kind(requests, UPDATE)
    updates = _deduplicate_by_node(requests, GROUP_PARTITION_KEY, last=True).join(
        get_range_nodes(nodes), GROUP_PARTITION_KEY, "left_semi"
    )
    rejection_reason = when(col("winner").isNull(), UNKNOWN_RANGE)
    return StoreChange(
        upsert_ranges(nodes, updates),
        _build_outcomes(
            requests,
            updates.drop(*RANGE_COLUMNS),
            GROUP_PARTITION_KEY,
            rejection_reason,
        ),
    )


def delete_ranges(nodes: DataFrame, requests: DataFrame) -> StoreChange:
    """Delete the ranges of individual partitions, regardless of their offsets."""
    requests = _filter_by_kind(requests, DELETE_RANGE)
    return _delete(
        nodes, requests, get_range_nodes(nodes), GROUP_PARTITION_KEY, UNKNOWN_RANGE
    )


def delete_topics(nodes: DataFrame, requests: DataFrame) -> StoreChange:
    """Delete registered topics together with all their ranges."""
    requests = _filter_by_kind(requests, DELETE_TOPIC)
    return _delete(
        nodes, requests, get_topic_nodes(nodes), GROUP_TOPIC_KEY, UNKNOWN_TOPIC
    )


def lookup_topics(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested topic's ``registered`` flag and partition count, null if malformed."""
    lookups = _filter_by_kind(requests, GET_TOPIC).select(
        "request_id", *GROUP_TOPIC_KEY, is_well_formed().alias("well_formed")
    )
    joined = salted_join(
        lookups,
        get_topic_nodes(nodes),
        GROUP_TOPIC_KEY,
        "left",
        hash_salt("request_id"),
    )
    partition_count = col("partition_count")
    return joined.select(
        "request_id",
        *GROUP_TOPIC_KEY,
        when(col("well_formed"), partition_count.isNotNull()).alias("registered"),
        when(col("well_formed"), partition_count).alias("partition_count"),
    )


def lookup_ranges(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested partition's stored range and a ``status``: found, absent or malformed."""
    lookups = _filter_by_kind(requests, GET_RANGE).select(
        "request_id", *GROUP_PARTITION_KEY, is_well_formed().alias("well_formed")
    )
    joined = salted_join(
        lookups,
        get_range_nodes(nodes),
        GROUP_PARTITION_KEY,
        "left",
        hash_salt("request_id"),
    )
    status = (
        when(~col("well_formed"), MALFORMED)
        .when(col("until_offset").isNull(), "absent")
        .otherwise("found")
    )
    return joined.select(
        "request_id",
        *GROUP_PARTITION_KEY,
        status.alias("status"),
        *RANGE_COLUMNS,
        (col("until_offset") - col("from_offset")).alias("range_length"),
    )


def _filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(is_kind(kind)).select(*REQUEST_COLUMNS).distinct()


def _deduplicate_by_node(
    requests: DataFrame, node_key: Sequence[str], *, last: bool
) -> DataFrame:
    """Return the range and id (``winner``) of each node's first or last well-formed request."""
    agg_func = max_by if last else min_by
    return (
        requests.filter(is_well_formed())
        .groupBy(*node_key)
        .agg(
            agg_func("request_id", "request_id").alias("winner"),
            *[agg_func(bound, "request_id").alias(bound) for bound in RANGE_COLUMNS],
        )
    )


def _is_not_winner() -> Column:
    return ~col("winner").eqNullSafe(col("request_id"))


def _delete(
    nodes: DataFrame,
    requests: DataFrame,
    target_nodes: DataFrame,
    node_key: list[str],
    rejection_reason: str,
) -> StoreChange:
    deletes = (
        _deduplicate_by_node(requests, node_key, last=False)
        .join(target_nodes, node_key, "left_semi")
        .drop(*RANGE_COLUMNS)
    )
    return StoreChange(
        nodes.join(deletes, node_key, "left_anti"),
        _build_outcomes(
            requests, deletes, node_key, when(_is_not_winner(), rejection_reason)
        ),
    )


def _build_outcomes(
    requests: DataFrame,
    node_results: DataFrame,
    node_key: Sequence[str],
    rejection_reason: Column,
) -> DataFrame:
    joined = salted_join(
        requests, node_results, node_key, "left", hash_salt("request_id")
    )
    reason = when(is_well_formed(), rejection_reason).otherwise(MALFORMED)
    return joined.select(*REQUEST_COLUMNS, reason.alias("reason"))
