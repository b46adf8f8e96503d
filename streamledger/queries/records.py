"""Queries that read, parse and clean log records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from streamledger.functions.payloads import decode_text
from streamledger.jobs import messages as message_jobs
from streamledger.operators import messages, reading
from streamledger.operators.nodes import get_stored_positions
from streamledger.operators.positions import get_log_end_offsets
from streamledger.plans.scratch import materialize
from streamledger.queries import sql_terms as sql
from streamledger.queries.inputs import (
    COUNTING_GROUP,
    MIDNIGHT,
    Workspace,
    load_dumped_nodes,
)
from streamledger.schemas import RECORD_ID_COLUMNS
from streamledger.sources.tables import read_table, read_tables
from streamledger.streaming.records import (
    CleanLogJob,
    UserTransform,
    UserLogicJob,
    archive_fields,
)


def read_subscribed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from all subscribed topics, decoding keys and values as text."""
    records, subscriptions = read_tables(
        spark, data_dir, "log_records", "subscriptions"
    )
    return reading.decode_records(reading.filter_topics(records, subscriptions))


_DECODED_COLUMNS = f"""topic, partition_no, log_offset, arrived_at,
    {sql.decode_utf8("record_key")} AS key_text, {sql.decode_utf8("record_value")} AS value_text,
    coalesce(encode(key_text) <> record_key OR encode(value_text) <> record_value, false)
        AS bad_bytes"""

READ_SUBSCRIBED_LOG_SQL = f"""
WITH {sql.RECORDS}
SELECT {_DECODED_COLUMNS} FROM records WHERE topic IN (SELECT topic FROM subscriptions)
"""


def read_from_offsets(
    spark: SparkSession, data_dir: str, *, group: str = COUNTING_GROUP
) -> DataFrame:
    """Read and decode records starting from a consumer group's stored offsets."""
    records, subscriptions = read_tables(
        spark, data_dir, "log_records", "subscriptions"
    )
    group_filter = col("consumer_group") == group
    start_offsets = get_stored_positions(
        load_dumped_nodes(spark, data_dir), "start_offset"
    ).filter(group_filter)
    backlog = reading.resume_topics(
        records, subscriptions.filter(group_filter), materialize(start_offsets)
    )
    return reading.decode_records(backlog)


READ_FROM_OFFSETS_SQL = f"""
WITH {sql.RECORDS}, {sql.STORE}
SELECT {_DECODED_COLUMNS} FROM {sql.backlog("records")} WHERE consumer_group = '{COUNTING_GROUP}'
"""


def read_from_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = COUNTING_GROUP,
    moment: datetime = MIDNIGHT,
) -> DataFrame:
    """Read and decode a consumer group's records from the latest offsets as of ``moment``."""
    records, subscriptions = read_tables(
        spark, data_dir, "log_records", "subscriptions"
    )
    topics = subscriptions.filter(col("consumer_group") == group)
    end_offsets = get_log_end_offsets(
        reading.prefilter_topics(records, topics), before=moment
    )
    start_offsets = materialize(
        end_offsets.withColumnRenamed("log_end", "start_offset")
    )
    return reading.decode_records(reading.resume_topics(records, topics, start_offsets))


READ_FROM_LATEST_SQL = f"""
WITH {sql.RECORDS}
SELECT {_DECODED_COLUMNS} FROM {sql.after_latest_offsets("records", COUNTING_GROUP, MIDNIGHT)}
"""


def replay_ranges(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the records in each requested offset range and report invalid requests."""
    workspace = Workspace(spark, data_dir, output)
    records = workspace.table("log_records")
    requests = workspace.table("replay_requests")
    return message_jobs.replay(records, requests, workspace.results)


REPLAY_RANGES_SQL = f"""
WITH {sql.RECORDS}
SELECT replay_id, topic, partition_no, log_offset, arrived_at,
    {sql.decode_utf8("record_value")} AS value_text
FROM replay_requests JOIN records USING (topic, partition_no)
WHERE from_offset <= log_offset AND log_offset < until_offset
"""


def parse_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write parsed messages to a typed table, with event time and minute key where available."""
    workspace = Workspace(spark, data_dir, output)
    return message_jobs.write_message_table(
        workspace.table("log_records"), workspace.results, strict=strict
    )


PARSE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_no, log_offset, arrived_at, message_id, msg, message_timestamp,
    event_time, minute_key
FROM messages
"""


def quarantine_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine records without a valid event time, recording the reason for each."""
    workspace = Workspace(spark, data_dir, output)
    quarantined = message_jobs.quarantine_untimed_records(
        workspace.table("log_records"), workspace.results
    )
    return quarantined.select(
        *RECORD_ID_COLUMNS,
        "reason",
        decode_text(col("record_value")).alias("value_text"),
    )


QUARANTINE_RECORDS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_no, log_offset,
    CASE WHEN record_value IS NULL THEN 'null_value'
        WHEN octet_length(record_value) = 0 THEN 'empty_value'
        WHEN document IS NULL THEN 'not_an_object'
        WHEN message_timestamp IS NULL THEN 'no_timestamp'
        ELSE 'bad_timestamp' END AS reason,
    value_text
FROM parsed WHERE event_time IS NULL
"""


def drop_redeliveries(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the log into a deduplicated copy and return metadata for its records."""
    workspace = Workspace(spark, data_dir, output)
    job = CleanLogJob(spark, workspace.results)
    workspace.drain(job)
    return job.records().select(
        *RECORD_ID_COLUMNS,
        "arrived_at",
        octet_length("record_key").alias("key_bytes"),
        octet_length("record_value").alias("value_bytes"),
    )


DROP_REDELIVERIES_SQL = f"""
WITH {sql.RECORDS}
SELECT topic, partition_no, log_offset, arrived_at,
    octet_length(record_key)::INT AS key_bytes, octet_length(record_value)::INT AS value_bytes
FROM records
"""


def drop_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first message per topic and message ID, with counts of copies and variants."""
    return messages.deduplicate_messages(read_table(spark, data_dir, "log_records"))


DROP_REPEATED_IDS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, partition_no, log_offset, message_id, message_timestamp,
    count(*) OVER same_id AS copies,
    count(DISTINCT [msg, message_timestamp]) OVER same_id AS variants
FROM messages
WINDOW same_id AS (
    PARTITION BY topic, message_id, if(message_id IS NULL, [partition_no, log_offset], NULL)
)
QUALIFY row_number() OVER (same_id ORDER BY arrived_at, partition_no, log_offset) = 1
"""


def user_transform_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    group: str = COUNTING_GROUP,
    logic: UserTransform = archive_fields,
) -> DataFrame:
    """Apply a user transform exactly once to a group's messages (default: archive fields)."""
    workspace = Workspace(spark, data_dir, output)
    job = UserLogicJob(spark, workspace.results, workspace.consumer(group), logic=logic)
    workspace.drain(job)
    return job.results()


USER_TRANSFORM_JOB_SQL = f"""
WITH {sql.MESSAGES}, {sql.STORE}
SELECT topic, partition_no, log_offset, message_id, msg, message_timestamp
FROM {sql.backlog("messages")} WHERE consumer_group = '{COUNTING_GROUP}'
"""
