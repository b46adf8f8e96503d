"""Queries that look up, commit, reset and audit consumer group offsets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from streamledger.jobs import positions
from streamledger.operators import store_audits
from streamledger.queries import sql_terms as sql
from streamledger.queries.inputs import (
    MIDNIGHT,
    SEEK_TARGET,
    Workspace,
    load_dumped_nodes,
)
from streamledger.sources.tables import read_table, read_tables
from streamledger.streaming.records import CommitOffsetsJob


def resume_positions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Register new topics and return the starting offset of each subscribed partition."""
    workspace = Workspace(spark, data_dir, output)
    return positions.initialize_offsets(
        workspace.seeded_store(), workspace.table("subscriptions")
    )


RESUME_POSITIONS_SQL = f"""
WITH {sql.STORE}
SELECT consumer_group, topic, partition_no, coalesce(until_offset, 0) AS start_offset,
    until_offset IS NULL AS new_range, partition_count IS NULL AS new_topic
FROM (
    SELECT consumer_group, topic, unnest(range(partition_count))::INT AS partition_no
    FROM subscriptions
)
LEFT JOIN range_nodes USING (consumer_group, topic, partition_no)
LEFT JOIN topic_nodes USING (consumer_group, topic)
"""


def commit_offsets_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Consume the log for every group and commit each batch's offset range per partition."""
    workspace = Workspace(spark, data_dir, output)
    job = CommitOffsetsJob(spark, workspace.results, workspace.consumer())
    workspace.drain(job)
    return job.summary()


# The commit counts assume the log is read in a single micro-batch.
COMMIT_OFFSETS_JOB_SQL = f"""
WITH {sql.RECORDS}, {sql.STORE}
SELECT consumer_group, topic, partition_no, start_offset, max(log_offset) + 1 AS until_offset,
    count(*) AS record_count, 1::BIGINT AS commit_count
FROM {sql.backlog("records")} GROUP BY ALL
"""


def seek_to_time(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    moment: datetime = SEEK_TARGET,
) -> DataFrame:
    """Reset every stored offset to the given timestamp, so the log is reprocessed from there."""
    workspace = Workspace(spark, data_dir, output)
    return positions.seek_to_time(
        workspace.seeded_store(), workspace.table("log_records"), moment
    )


SEEK_TO_TIME_SQL = f"""
WITH {sql.RECORDS}, {sql.STORE}
SELECT consumer_group, topic, partition_no, until_offset AS old_offset,
    coalesce(min(log_offset) FILTER (arrived_at >= {sql.timestamp(SEEK_TARGET)}),
        max(log_offset) + 1, old_offset) AS new_offset,
    new_offset - old_offset AS moved_by
FROM range_nodes LEFT JOIN records USING (topic, partition_no)
GROUP BY consumer_group, topic, partition_no, until_offset
"""


def reset_out_of_range_positions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Reset offsets outside the retained log to the log end offset, and count skipped records."""
    workspace = Workspace(spark, data_dir, output)
    return positions.reset_out_of_range(
        workspace.seeded_store(), workspace.table("log_records")
    )


RESET_OUT_OF_RANGE_POSITIONS_SQL = f"""
WITH {sql.RECORDS}, {sql.STORE}
SELECT consumer_group, topic, partition_no, until_offset AS old_offset,
    min(log_offset) AS log_start, max(log_offset) + 1 AS log_end,
    CASE WHEN log_end IS NULL THEN 'no_records' WHEN old_offset < log_start THEN 'expired'
        WHEN old_offset > log_end THEN 'ahead' ELSE 'in_range' END AS status,
    if(status IN ('expired', 'ahead'), log_end, old_offset) AS new_offset,
    if(status = 'expired', count(*), 0) AS skipped_records
FROM range_nodes LEFT JOIN records USING (topic, partition_no)
GROUP BY consumer_group, topic, partition_no, until_offset
"""


def restore_store_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    moment: datetime = MIDNIGHT,
) -> DataFrame:
    """Restore the offset store to a point in time from the commit history."""
    workspace = Workspace(spark, data_dir, output)
    return positions.restore_offsets(
        workspace.store(), workspace.table("offset_commits"), moment
    )


RESTORE_STORE_AS_OF_SQL = f"""
WITH {sql.COMMITS}
SELECT consumer_group, topic, partition_no, commit_seq, from_offset, until_offset, committed_at,
    count(*) OVER same_partition AS commit_count
FROM commits WHERE committed_at <= {sql.timestamp(MIDNIGHT)}
WINDOW same_partition AS (PARTITION BY consumer_group, topic, partition_no)
QUALIFY commit_seq = max(commit_seq) OVER same_partition
"""


def store_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, extra and orphaned ranges, and topics that do not match the subscriptions."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return store_audits.find_inconsistencies(
        load_dumped_nodes(spark, data_dir), subscriptions
    )


STORE_CONSISTENCY_AUDIT_SQL = f"""
WITH {sql.STORE},
findings AS (
    SELECT consumer_group, topic, partition_no, 'missing_range' AS finding
    FROM (SELECT *, unnest(range(partition_count)) AS partition_no FROM topic_nodes)
    ANTI JOIN range_nodes USING (consumer_group, topic, partition_no)
    UNION ALL
    SELECT consumer_group, topic, partition_no, 'beyond_count'
    FROM range_nodes JOIN topic_nodes USING (consumer_group, topic)
    WHERE partition_no >= partition_count
    UNION ALL
    SELECT consumer_group, topic, partition_no, 'orphan_range'
    FROM range_nodes ANTI JOIN topic_nodes USING (consumer_group, topic)
    UNION ALL
    SELECT consumer_group, topic, NULL, 'unsubscribed'
    FROM topic_nodes ANTI JOIN subscriptions USING (consumer_group, topic)
    UNION ALL
    SELECT consumer_group, topic, NULL, 'count_differs'
    FROM topic_nodes JOIN subscriptions USING (consumer_group, topic)
    WHERE topic_nodes.partition_count <> subscriptions.partition_count
)
SELECT {sql.NODE_PATH} AS node_path, finding, consumer_group, topic FROM findings
"""


def store_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored offset with the latest commit to detect edits and lost writes."""
    commits = read_table(spark, data_dir, "offset_commits")
    return store_audits.compute_offset_drift(
        load_dumped_nodes(spark, data_dir), commits
    )


STORE_DRIFT_AUDIT_SQL = f"""
WITH {sql.COMMITS}, {sql.STORE}
SELECT consumer_group, topic, partition_no, commit_seq, commits.until_offset AS committed_until,
    range_nodes.until_offset AS stored_until, stored_until - committed_until AS drift,
    CASE WHEN drift IS NULL THEN 'missing' WHEN drift = 0 THEN 'same' WHEN drift < 0 THEN 'behind'
        ELSE 'ahead' END AS status
FROM commits LEFT JOIN range_nodes USING (consumer_group, topic, partition_no)
QUALIFY commit_seq = max(commit_seq) OVER (PARTITION BY consumer_group, topic, partition_no)
"""


def undeclared_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions missed by a subscription's stale partition count, and count their records."""
    tables = read_tables(spark, data_dir, "subscriptions", "topics", "log_records")
    return store_audits.find_undeclared_partitions(*tables)


UNDECLARED_PARTITIONS_SQL = f"""
WITH {sql.RECORDS},
left_out AS (
    SELECT consumer_group, topic, subscriptions.partition_count AS declared_count,
        topics.partition_count AS actual_count,
        unnest(range(greatest(declared_count, 0), actual_count))::INT AS partition_no
    FROM subscriptions JOIN topics USING (topic)
)
SELECT consumer_group, topic, partition_no, declared_count, actual_count,
    count(log_offset) AS record_count, min(arrived_at) AS first_arrived_at
FROM left_out LEFT JOIN records USING (topic, partition_no) GROUP BY ALL
"""
