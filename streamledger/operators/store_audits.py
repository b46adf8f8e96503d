"""Audit the offset store for internal consistency and against subscriptions, broker and commits."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, when

from streamledger.functions.formats import node_path
from streamledger.operators.log_layout import get_partition_bounds
from streamledger.operators.nodes import (
    get_range_nodes,
    get_stored_positions,
    get_topic_nodes,
)
from streamledger.plans.probes import scan_filter
from streamledger.plans.sequences import explode_partitions
from streamledger.schemas import GROUP_PARTITION_KEY, GROUP_TOPIC_KEY, PARTITION_KEY


def find_inconsistencies(nodes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Report inconsistencies that would affect the next startup, as a ``finding`` per node path.

    ``missing_range``  a declared partition has no range
    ``beyond_count``   a range's partition is outside its topic's declared partition count
    ``orphan_range``   a range has no topic node
    ``unsubscribed``   the group no longer subscribes to a stored topic
    ``count_differs``  the subscription and the store have different partition counts
    """
    topics = get_topic_nodes(nodes)
    ranges = get_range_nodes(nodes)
    partition_count = col("partition_count")
    subscribed_counts = subscriptions.withColumnRenamed(
        "partition_count", "subscribed_count"
    )

    def select_findings(df: DataFrame, finding: Column) -> DataFrame:
        return df.select(
            node_path().alias("node_path"), finding.alias("finding"), *GROUP_TOPIC_KEY
        )

    checks = [
        select_findings(
            explode_partitions(topics, partition_count).join(
                ranges, GROUP_PARTITION_KEY, "left_anti"
            ),
            lit("missing_range"),
        ),
        select_findings(
            ranges.join(topics, GROUP_TOPIC_KEY, "left"),
            when(partition_count.isNull(), "orphan_range").when(
                col("partition_no") >= partition_count, "beyond_count"
            ),
        ),
        select_findings(
            topics.join(subscribed_counts, GROUP_TOPIC_KEY, "left").withColumn(
                "partition_no", lit(None)
            ),
            when(col("subscribed_count").isNull(), "unsubscribed").when(
                col("subscribed_count") != partition_count, "count_differs"
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, checks).dropna(subset="finding")


def compute_offset_drift(nodes: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the drift between each stored position and the latest commit logged by applications."""
    drift = col("stored_until") - col("committed_until")
    status = (
        when(drift.isNull(), "missing")
        .when(drift == 0, "same")
        .when(drift < 0, "behind")
        .otherwise("ahead")
    )
    return (
        commits.groupBy(*GROUP_PARTITION_KEY)
        .agg(
            F.max("commit_seq").alias("commit_seq"),
            max_by("until_offset", "commit_seq").alias("committed_until"),
        )
        .join(get_stored_positions(nodes, "stored_until"), GROUP_PARTITION_KEY, "left")
        .withColumns({"drift": drift, "status": status})
    )


def find_undeclared_partitions(
    subscriptions: DataFrame, topics: DataFrame, records: DataFrame
) -> DataFrame:
    """Return partitions missed by a subscription's stale partition count, with record counts."""
    declared_count = col("declared_count")
    actual_count = col("actual_count")
    stale_subscriptions = (
        subscriptions.withColumnRenamed("partition_count", "declared_count")
        .join(
            topics.select("topic", col("partition_count").alias("actual_count")),
            "topic",
        )
        .filter(declared_count < actual_count)
    )
    partition_bounds = get_partition_bounds(
        records.filter(scan_filter(stale_subscriptions, "topic"))
    )
    return (
        explode_partitions(
            stale_subscriptions, actual_count, first=greatest(declared_count, lit(0))
        )
        .join(partition_bounds, PARTITION_KEY, "left")
        .fillna({"record_count": 0})
        .select(
            *GROUP_PARTITION_KEY,
            declared_count,
            actual_count,
            "record_count",
            "first_arrived_at"
        )
    )
