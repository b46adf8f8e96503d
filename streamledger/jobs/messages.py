"""Jobs that transform a log into tables of messages, rejected records and counts."""

from pyspark.sql import DataFrame

from streamledger import schemas
from streamledger.functions.times import LAST_MINUTE, SlidingWindow
from streamledger.operators import counts, messages, reading
from streamledger.schemas import RECORD_ID_COLUMNS
from streamledger.sources.ledger import Ledger, Table

QUARANTINE = Table("quarantine", schemas.QUARANTINE)
# Rejected records are also stored here and filtered out on read, so each payload is parsed once.
MESSAGES = Table(
    "messages",
    f"""topic string, partition_no int, log_offset bigint, arrived_at timestamp, message_id string,
    msg string, message_timestamp string, event_time timestamp, minute_key string,
    rejected struct<{schemas.QUARANTINE}>""",
    visible="rejected.reason IS NULL",
)
SLIDING_COUNTS = Table(
    "sliding_counts",
    "window_end timestamp, message_timestamp string, message_count bigint",
)
INVALID_REPLAY_REQUESTS = Table(
    "invalid_requests", f"{schemas.REPLAY_REQUESTS}, reason string"
)


def write_message_table(
    records_df: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Write parsed messages and quarantine invalid records.

    In ``strict`` mode, an invalid record raises ``InvalidRecordError`` and nothing is committed.
    """
    ledger = Ledger(records_df.sparkSession, output)
    with ledger.commit() as commit:
        commit.replace(MESSAGES, messages.build_message_table(records_df))
        rejected_df = (
            commit.written(MESSAGES).select("rejected.*").dropna(subset="reason")
        )
        if strict:
            messages.raise_if_rejected(rejected_df)
        commit.replace(QUARANTINE, rejected_df)
    return ledger.read(MESSAGES).drop("rejected")


def quarantine_untimed_records(records_df: DataFrame, output: str) -> DataFrame:
    """Quarantine records without an event time, skipping those already quarantined."""
    ledger = Ledger(records_df.sparkSession, output)
    rejected_df = messages.get_rejected_records(
        messages.parse_timed_payloads(records_df)
    )
    with ledger.commit() as commit:
        existing_ids_df = commit.before.read(QUARANTINE).select(*RECORD_ID_COLUMNS)
        commit.append(
            QUARANTINE,
            rejected_df.join(existing_ids_df, RECORD_ID_COLUMNS, "left_anti"),
        )
    return ledger.read(QUARANTINE)


def backfill_sliding_counts(
    records_df: DataFrame, output: str, window: SlidingWindow = LAST_MINUTE
) -> DataFrame:
    """Recompute sliding window counts for the entire log, overwriting any previous results."""
    ledger = Ledger(records_df.sparkSession, output)
    return ledger.replace(
        SLIDING_COUNTS, counts.count_by_sliding_window(records_df, window)
    )


def replay(records_df: DataFrame, requests_df: DataFrame, output: str) -> DataFrame:
    """Return the requested records and write a report of invalid replay requests."""
    ledger = Ledger(records_df.sparkSession, output)
    ledger.replace(
        INVALID_REPLAY_REQUESTS, reading.find_invalid_replay_requests(requests_df)
    )
    return reading.replay_ranges(records_df, requests_df)
