"""Jobs that publish events to the output log and audit published counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, pmod, substring_index, when

from streamledger.functions.formats import message_document
from streamledger.jobs.messages import QUARANTINE
from streamledger.operators.published import (
    audit_published_counts,
    pack_published_counts,
)
from streamledger.plans.scratch import materialize
from streamledger.sources.ledger import Ledger, Table
from streamledger.sources.output_log import OUTPUT_LOG, PARTITION_COUNT, append_records

TRAFFIC_EVENTS = ("click", "view")

AUDIT_REPORT = Table(
    "report",
    """topic string, minute_key string, publications bigint, message_count bigint,
    expected_count bigint, status string""",
)


def publish_events(
    events: DataFrame, output: str, partition_count: int = PARTITION_COUNT
) -> DataFrame:
    """Append one JSON message per event to the log in ``output`` and return the full log.

    Clicks and views are routed to the ``traffic`` topic, all other events to ``actions``. The
    event ID is the record key and determines the partition. Unlike the other jobs, this one is
    not idempotent: identical events are distinct messages, so every call appends.
    """
    event_id = col("event_id")
    is_traffic = col("event_type").isin(*TRAFFIC_EVENTS)
    message_fields = {
        "message_id": event_id.cast("string"),
        "msg": col("props"),
        "message_timestamp": substring_index(col("ts").cast("string"), ".", 1),
    }
    records = events.withColumns(message_fields).select(
        "event_id",
        "ts",
        "props",
        when(is_traffic, "traffic").otherwise("actions").alias("topic"),
        pmod(event_id, lit(partition_count)).cast("int").alias("partition_no"),
        col("message_id").cast("binary").alias("record_key"),
        message_document().cast("binary").alias("record_value"),
    )
    sort_order = [event_id, asc_nulls_last("ts"), asc_nulls_last("props")]

    ledger = Ledger(events.sparkSession, output)
    with ledger.commit() as commit:
        append_records(commit, records, sort_order)
    return ledger.read(OUTPUT_LOG)


def audit_output_topics(
    records: DataFrame, topics: DataFrame, output: str
) -> DataFrame:
    """Report missing and duplicate counts, and quarantine records that are not valid counts."""
    ledger = Ledger(records.sparkSession, output)
    packed_counts = materialize(pack_published_counts(records))
    with ledger.commit() as commit:
        commit.replace(
            QUARANTINE, packed_counts.select("rejected.*").dropna(subset="reason")
        )
        commit.replace(AUDIT_REPORT, audit_published_counts(packed_counts, topics))
    return ledger.read(AUDIT_REPORT)
