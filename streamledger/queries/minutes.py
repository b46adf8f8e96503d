"""Per-minute message counts by event time."""

from pyspark.sql import DataFrame, SparkSession

from streamledger.operators import counts
from streamledger.queries import sql_terms as sql
from streamledger.queries.inputs import Workspace
from streamledger.sources.tables import read_table, get_table_source
from streamledger.streaming.checkpointed import CheckpointedCount
from streamledger.streaming.minute_counts import (
    DeduplicatedMinuteCountJob,
    MinuteCountJob,
)
from streamledger.streaming.watermarked import SLOT_ORDER, WatermarkedMinuteCountJob


def minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamped messages per topic and minute across the entire log."""
    return counts.minute_counts(read_table(spark, data_dir, "log_records"))


MINUTE_COUNTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, minute_key, count(*) AS message_count FROM timed GROUP BY ALL
"""


def minute_count_stored_offsets_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain per-minute counts for each consumer group, tracking progress in the offset store."""
    workspace = Workspace(spark, data_dir, output)
    job = MinuteCountJob(spark, workspace.results, workspace.consumer())
    workspace.drain(job)
    return job.counts()


MINUTE_COUNT_STORED_OFFSETS_JOB_SQL = f"""
WITH {sql.MESSAGES}, {sql.STORE}
SELECT consumer_group, topic, minute_key, count(*) AS message_count
FROM {sql.backlog("timed")} GROUP BY ALL
"""


def minute_counts_deduplicated(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain per-minute counts, deduplicating redelivered records and producer retries."""
    workspace = Workspace(spark, data_dir, output)
    job = DeduplicatedMinuteCountJob(spark, workspace.results)
    workspace.drain(job)
    return job.counts().drop("consumer_group")


MINUTE_COUNTS_DEDUPLICATED_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, minute_key,
    count(DISTINCT [message_id, message_timestamp]) FILTER (message_id IS NOT NULL)
        + count(*) FILTER (message_id IS NULL) AS message_count
FROM timed GROUP BY ALL
"""


def minute_counts_watermarked(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    wait_seconds: int = 60,
) -> DataFrame:
    """Close minute windows using a per-topic watermark, and count late messages separately."""
    workspace = Workspace(spark, data_dir, output)
    job = WatermarkedMinuteCountJob(spark, workspace.results, wait_seconds=wait_seconds)
    workspace.drain(job, order=SLOT_ORDER)
    return job.minutes()


MINUTE_COUNTS_WATERMARKED_SQL = f"""
WITH {sql.MESSAGES},
judged AS (
    SELECT topic, minute_key, date_trunc('minute', event_time) + INTERVAL 120 SECOND AS closes_at,
        max(least(event_time, arrived_at)) OVER (PARTITION BY topic) AS progress,
        max(least(event_time, arrived_at)) OVER (
            PARTITION BY topic ORDER BY {sql.SLOT_START}
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 10 SECOND PRECEDING
        ) AS watermark
    FROM timed
)
SELECT topic, minute_key, count(*) - count(*) FILTER (closes_at <= watermark) AS message_count,
    count(*) FILTER (closes_at <= watermark) AS late_count, closes_at <= progress AS closed
FROM judged GROUP BY ALL
"""


def minute_counts_checkpointed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count all timestamped messages per minute, using only the stream checkpoint for recovery."""
    workspace = Workspace(spark, data_dir, output)
    job = CheckpointedCount.per_minute(spark, workspace.results)
    return job.drain(
        get_table_source(data_dir, "log_records"), workspace.checkpoint
    ).counts()


MINUTE_COUNTS_CHECKPOINTED_SQL = MINUTE_COUNTS_SQL
