"""Queries that publish to, consume and audit output topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from streamledger.jobs.publishing import audit_output_topics, publish_events
from streamledger.operators.messages import MESSAGE_FIELDS, parse_messages
from streamledger.operators.reading import filter_topics
from streamledger.queries import sql_terms as sql
from streamledger.queries.inputs import Workspace
from streamledger.queries.minutes import MINUTE_COUNTS_WATERMARKED_SQL
from streamledger.schemas import RECORD_ID_COLUMNS
from streamledger.sources.logs import FileSource
from streamledger.streaming.final_counts import FinalCountPublishJob
from streamledger.streaming.minute_counts import OUTPUT_SUFFIX, MinuteCountPublishJob
from streamledger.streaming.published import UpsertCountsJob
from streamledger.streaming.watermarked import SLOT_ORDER


def publish_table_to_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the events as JSON messages to partitioned topics, and read them back."""
    workspace = Workspace(spark, data_dir, output)
    log = publish_events(workspace.table("events"), workspace.results)
    return parse_messages(log).select(
        *RECORD_ID_COLUMNS, col("record_key").cast("string"), *MESSAGE_FIELDS
    )


PUBLISH_TABLE_TO_LOG_SQL = """
SELECT if(event_type IN ('click', 'view'), 'traffic', 'actions') AS topic,
    ((event_id % 5 + 5) % 5)::INT AS partition_no,
    row_number() OVER (
        PARTITION BY topic, partition_no ORDER BY event_id, ts NULLS LAST, props NULLS LAST
    ) - 1 AS log_offset,
    event_id::TEXT AS record_key, event_id::TEXT AS message_id, props AS msg,
    strftime(ts, '%Y-%m-%d %H:%M:%S') AS message_timestamp
FROM events
"""


def minute_count_publish_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count each topic's messages per minute, and publish the counts as JSON records."""
    workspace = Workspace(spark, data_dir, output)
    job = MinuteCountPublishJob(spark, workspace.results)
    workspace.drain(job)
    return job.current().select(
        col("topic").alias("output_topic"),
        col("record_key").cast("string"),
        col("record_value").cast("string"),
        "partition_no",
        "log_offset",
    )


# The offsets assume the log is read in a single micro-batch.
MINUTE_COUNT_PUBLISH_JOB_SQL = f"""
WITH {sql.MESSAGES},
outgoing AS (
    SELECT topic || '-counts' AS output_topic, minute_key AS record_key,
        '{{"timestamp":"' || minute_key || '","count":' || count(*) || '}}' AS record_value,
        (('0x' || md5(minute_key)[:8])::BIGINT % 5)::INT AS partition_no
    FROM timed GROUP BY topic, minute_key
)
SELECT *, row_number() OVER (PARTITION BY output_topic, partition_no ORDER BY record_key) - 1
    AS log_offset
FROM outgoing
"""


def upsert_published_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Consume the output topics and upsert the latest count for each topic and minute."""
    workspace = Workspace(spark, data_dir, output)
    job = UpsertCountsJob(spark, workspace.results)
    workspace.drain(job, "output_records")
    return job.counts()


UPSERT_PUBLISHED_COUNTS_SQL = f"""
WITH {sql.PUBLISHED}
SELECT topic, minute_key,
    last(published_count ORDER BY arrived_at, partition_no, log_offset)::BIGINT AS last_count,
    max(arrived_at) AS published_at, count(*) AS publications,
    count(DISTINCT published_count) > 1 AS conflicting
FROM published GROUP BY ALL
"""


def acceptance_audit_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Check that output topics have the expected count in all minutes except the first and last."""
    workspace = Workspace(spark, data_dir, output)
    return audit_output_topics(
        workspace.table("output_records"), workspace.table("topics"), workspace.results
    )


ACCEPTANCE_AUDIT_JOB_SQL = f"""
WITH {sql.PUBLISHED}
SELECT topic, {sql.minute_key("minute_start")} AS minute_key,
    count(published_count) AS publications,
    coalesce(sum(published_count), 0)::BIGINT AS message_count,
    60 * greatest(sends_per_second, 1)::BIGINT AS expected_count,
    {sql.count_status("message_count")} AS status
FROM {sql.interior_minutes("published")}
LEFT JOIN published USING (topic, minute_start) LEFT JOIN topics USING (topic)
GROUP BY topic, minute_start, sends_per_second
"""


def end_to_end_acceptance(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish each minute's count once on window close, and audit output for fixed-rate feeds."""
    workspace = Workspace(spark, data_dir, output)
    output_log = FileSource(f"{workspace.results}-sent")
    job = FinalCountPublishJob(spark, workspace.results, send=output_log.write)
    # The output topics must exist even if nothing is published.
    output_log.write(job.published().limit(0))
    workspace.drain(job, order=SLOT_ORDER)
    job.finish()
    fixed_rate_topics = workspace.table("topics").filter(col("sends_per_second") > 0)
    output_topics = fixed_rate_topics.withColumn(
        "topic", concat("topic", lit(OUTPUT_SUFFIX))
    )
    records = filter_topics(output_log.read(spark), output_topics)
    return audit_output_topics(records, output_topics, f"{workspace.results}-audit")


END_TO_END_ACCEPTANCE_SQL = f"""
WITH {sql.RECORDS},
counts AS (
    SELECT topic, (minute_key || ':00')::TIMESTAMP AS minute_start, message_count AS sent
    FROM ({MINUTE_COUNTS_WATERMARKED_SQL}) JOIN topics USING (topic)
    WHERE sends_per_second > 0 AND sent > 0
        AND minute_start <= (SELECT max({sql.SLOT_START}) + INTERVAL 10 SECOND FROM records)
)
SELECT topic || '-counts' AS topic, {sql.minute_key("minute_start")} AS minute_key,
    (sent IS NOT NULL)::BIGINT AS publications, coalesce(sent, 0) AS message_count,
    60 * sends_per_second::BIGINT AS expected_count, {sql.count_status("message_count")} AS status
FROM {sql.interior_minutes("counts")}
LEFT JOIN counts USING (topic, minute_start) JOIN topics USING (topic)
"""
