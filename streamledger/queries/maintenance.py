"""Maintenance jobs that archive, reprocess or migrate a log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from streamledger.jobs.ingest import ScheduledIngest
from streamledger.jobs.migration import migrate
from streamledger.queries import sql_terms as sql
from streamledger.queries.inputs import MIDNIGHT, SEEK_TARGET, Workspace
from streamledger.sources.ledger import Ledger
from streamledger.sources.tables import get_table_source
from streamledger.streaming.rewind import RewindableCountJob


def scheduled_ingest_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    moment: datetime = MIDNIGHT,
) -> DataFrame:
    """Archive every group's topics in two batch runs: up to ``moment``, then to the log end."""
    workspace = Workspace(spark, data_dir, output)
    ingest = ScheduledIngest(workspace.seeded_store(), workspace.results)
    source = get_table_source(data_dir, "log_records")
    topics = workspace.table("topics")
    subscriptions = workspace.table("subscriptions")
    for run_no, started_at in ((1, moment), (2, None)):
        ingest.run(source, topics, subscriptions, run_no=run_no, started_at=started_at)
    return ingest.summary()


SCHEDULED_INGEST_JOB_SQL = f"""
WITH {sql.RECORDS}, {sql.STORE},
real_partitions AS (
    SELECT consumer_group, topic, unnest(range(topics.partition_count))::INT AS partition_no
    FROM subscriptions JOIN topics USING (topic)
),
cuts AS (
    SELECT consumer_group, topic, partition_no, coalesce(until_offset, 0) AS stored,
        greatest(stored, max(log_offset + 1) FILTER (arrived_at < {sql.timestamp(MIDNIGHT)}))
            AS early,
        greatest(stored, max(log_offset + 1)) AS late
    FROM real_partitions
    LEFT JOIN range_nodes USING (consumer_group, topic, partition_no)
    LEFT JOIN records USING (topic, partition_no)
    GROUP BY consumer_group, topic, partition_no, until_offset
),
runs AS (
    SELECT unnest([1, 2]) AS run_no, consumer_group, topic, partition_no,
        unnest([stored, early]) AS from_offset, unnest([early, late]) AS until_offset
    FROM cuts
)
SELECT runs.*, count(log_offset) AS record_count,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM runs LEFT JOIN records ON runs.topic = records.topic
    AND runs.partition_no = records.partition_no
    AND from_offset <= log_offset AND log_offset < until_offset
GROUP BY ALL
"""


def rewind_reprocess_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    moment: datetime = SEEK_TARGET,
) -> DataFrame:
    """Count per minute, rewind all groups to ``moment``, and reprocess into the same table."""
    workspace = Workspace(spark, data_dir, output)
    job = RewindableCountJob(spark, workspace.results, workspace.consumer())
    if not job.was_rewound():
        workspace.drain(job)
        job.rewind(get_table_source(data_dir, "log_records"), moment)
    workspace.drain(job)
    return job.reconciliation()


REWIND_REPROCESS_JOB_SQL = f"""
WITH {sql.MESSAGES}, {sql.STORE},
targets AS (
    SELECT topic, partition_no, min(log_offset) AS target
    FROM records WHERE arrived_at >= {sql.timestamp(SEEK_TARGET)} GROUP BY ALL
),
passes AS (
    SELECT consumer_group, topic, minute_key, log_offset >= coalesce(until_offset, 0) AS at_first,
        log_offset >= target AS again
    FROM timed JOIN subscriptions USING (topic)
    LEFT JOIN range_nodes USING (consumer_group, topic, partition_no)
    LEFT JOIN targets USING (topic, partition_no)
)
SELECT consumer_group, topic, minute_key, count(*) FILTER (at_first) AS first_count,
    count(*) FILTER (at_first AND again) AS withdrawn_count,
    count(*) FILTER (again) AS redone_count, count(*) AS message_count
FROM passes WHERE at_first OR again GROUP BY ALL
"""


def migrate_log_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Copy all topics to a new log with new offsets, and translate the stored offsets to match."""
    workspace = Workspace(spark, data_dir, output)
    records = workspace.table("log_records")
    store_dump = workspace.table("store_nodes")
    return migrate(
        records, store_dump, Ledger(spark, workspace.results), workspace.store()
    )


MIGRATE_LOG_JOB_SQL = f"""
WITH {sql.RECORDS}, {sql.STORE}
SELECT consumer_group, topic, partition_no, nodes.until_offset AS old_offset,
    count(*) FILTER (log_offset < nodes.from_offset) AS from_offset,
    count(*) FILTER (log_offset < nodes.until_offset) AS until_offset,
    count(*) FILTER (log_offset >= nodes.until_offset) AS waiting_records,
    arg_min(arrived_at, log_offset) FILTER (log_offset >= nodes.until_offset) AS next_arrived_at
FROM range_nodes AS nodes LEFT JOIN records USING (topic, partition_no)
GROUP BY ALL
"""
