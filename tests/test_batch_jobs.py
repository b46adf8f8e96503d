"""Tests for batch job side outputs and reruns."""

import pytest

from streamledger import schemas
from streamledger.jobs import history, messages, publishing
from tests.builders import at, make_df, make_message
from tests.compare import rows

# Synthetic payload that is neither valid UTF-8 nor valid JSON.
MALFORMED_RECORD = make_message(1, 1)._replace(record_value=b"\x00\xff")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_quarantine_rerun_appends_only_new_records(spark, output):
    messages.quarantine_untimed_records(make_df(spark, [MALFORMED_RECORD]), output)
    extended_log_df = make_df(
        spark, [MALFORMED_RECORD, MALFORMED_RECORD._replace(log_offset=2)]
    )
    assert rows(
        messages.quarantine_untimed_records(extended_log_df, output), "log_offset"
    ) == [(1,), (2,)]


def test_backfill_overwrites_previous_output(spark, output):
    messages.backfill_sliding_counts(make_df(spark, [make_message(0, 0)]), output)
    counts_df = messages.backfill_sliding_counts(
        make_df(spark, [make_message(1, 1)]), output
    )
    assert (
        rows(counts_df, "message_timestamp", "message_count")
        == [("2024-01-01 00:00:01", 1)] * 6
    )


def test_new_events_are_appended_at_partition_end_offset(spark, output):
    def publish(*event_ids):
        events = [(event_id, None, "view", None) for event_id in event_ids]
        return publishing.publish_events(make_df(spark, events, schemas.EVENTS), output)

    publish(10, 5, -4)
    assert rows(publish(0, 2), "partition_no", "log_offset", "record_key") == [
        (0, 0, b"5"),
        (0, 1, b"10"),
        (0, 2, b"0"),
        (1, 0, b"-4"),
        (2, 0, b"2"),
    ]


def test_rebuild_overwrites_only_requested_batches(spark, output):
    def rebuild(batch_ids, log_records):
        batches = [
            (batch_id, batch_id, "g", at(10), at(10), None) for batch_id in batch_ids
        ]
        commits = [(n, n, n, "g", "feed", 0, 0, 9, at(10)) for n in batch_ids]
        return history.rebuild_batches(
            make_df(spark, log_records),
            make_df(spark, batches, schemas.APP_BATCHES),
            make_df(spark, commits, schemas.OFFSET_COMMITS),
            output,
        )

    rebuild([1, 2], [make_message(0, 0)])
    rebuilt_df = rebuild([2], [make_message(1, 1), make_message(2, 1)])
    assert rows(rebuilt_df, "batch_id", "message_timestamp", "message_count") == [
        (1, "2024-01-01 00:00:00", 1),
        (2, "2024-01-01 00:00:01", 2),
    ]
