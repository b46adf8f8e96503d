"""End-to-end tests that inject crashes and check the output visible to external readers."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from streamledger import schemas
from streamledger.jobs.publishing import audit_output_topics
from streamledger.operators.counts import sum_panes
from streamledger.operators.messages import parse_messages
from streamledger.operators.result_files import audit_window_sums
from streamledger.sources.logs import FileSource
from streamledger.sources.result_folders import read_result_folders
from streamledger.streaming.checkpointed import CheckpointedCount
from streamledger.streaming.final_counts import FinalCountPublishJob
from streamledger.streaming.sliding import SlidingCountJob
from streamledger.streaming.user_windows import UserWindowJob
from tests.builders import (
    START,
    START_MS,
    Inbox,
    at,
    make_df,
    make_message,
    format_timestamp,
)
from tests.compare import assert_same, rows
from tests.crashes import InjectedCrash, inject_crash


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


def drain_with_crashes(build_job, source, checkpoint):
    for crash_point, batch_no in (("before the commit", 1), ("after the commit", 1)):
        job = build_job()
        with inject_crash(job, crash_point, batch_no):
            job.drain(source, str(checkpoint))
    return build_job().drain(source, str(checkpoint))


def test_sliding_and_user_window_jobs_assign_each_message_to_six_windows(
    spark, inbox, tmp_path
):
    def count_timestamps(windows_df):
        grouped = parse_messages(windows_df).groupBy("window_end", "message_timestamp")
        return grouped.agg(F.count("*").alias("message_count"))

    messages = [make_message(n, 7 * n) for n in range(24)]
    late_record = make_message(24, 0, arrived=3)
    source = inbox.add(messages[:8], messages[8:16], [*messages[15:], late_record])
    root = tmp_path / "results"
    job = drain_with_crashes(
        lambda: SlidingCountJob(spark, f"{root}/job"), source, tmp_path / "a"
    )

    counts = Counter(
        (START_MS + (7 * n // 10 + window_offset) * 10_000, format_timestamp(at(7 * n)))
        for n in [*range(24), 0]
        for window_offset in range(1, 7)
    )
    expected = sorted(
        (batch_ms, f"({key},{count})") for (batch_ms, key), count in counts.items()
    )
    written_lines = [
        (int(file.parent.name.removeprefix("counts-")), line)
        for file in root.glob("job/counts-*/part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(written_lines) == rows(job.lines()) == expected
    audit_df = audit_window_sums(read_result_folders(spark, str(root)))
    assert rows(audit_df, "consistent") == [(True,)] * 24

    def build_user_job():
        return UserWindowJob(spark, str(tmp_path / "user"), logic=count_timestamps)

    assert_same(
        drain_with_crashes(build_user_job, source, tmp_path / "b").results(),
        job.windows(),
    )


def test_late_record_can_clear_user_window_results(spark, inbox, tmp_path):
    def find_single_record_windows(windows_df):
        return windows_df.groupBy("window_end").count().filter("count = 1")

    job = UserWindowJob(
        spark, str(tmp_path / "output"), logic=find_single_record_windows
    )
    assert job.drain(inbox.add([make_message(0, 0)])).results().count() == 6
    assert (
        job.drain(inbox.add([make_message(1, 1)._replace(record_value=None)]))
        .results()
        .count()
        == 0
    )


def test_constant_rate_feeds_publish_each_minute_once_and_audit_flags_duplicates(
    spark, inbox, tmp_path
):
    rates = {"slow": 1, "fast": 10}
    batches = (
        [
            make_message(n, n / rate, topic=topic, partition_no=n % 5)
            for topic, rate in rates.items()
            for n in range(start_second * rate, (start_second + 10) * rate)
        ]
        for start_second in range(50, 190, 10)
    )
    source = inbox.add(*batches)
    sink = FileSource(str(tmp_path / "sent"))

    def build_job():
        return FinalCountPublishJob(
            spark, str(tmp_path / "job"), wait_seconds=10, send=sink.write
        )

    def run_audit() -> list[tuple]:
        topics_df = make_df(
            spark, [(f"{t}-counts", 5, rates[t]) for t in rates], schemas.TOPICS
        )
        report_df = audit_output_topics(
            sink.read(spark), topics_df, str(tmp_path / "audit")
        )
        return rows(report_df, "message_count", "publications", "status")

    drain_with_crashes(build_job, source, tmp_path / "checkpoint").finish()
    assert sink.read(spark).count() == 8
    assert run_audit() == [(60, 1, "ok")] * 2 + [(600, 1, "ok")] * 2

    duplicates_df = sink.read(spark).filter("topic = 'slow-counts'")
    sink.write(duplicates_df.withColumn("log_offset", expr("log_offset + 9")))
    assert run_audit() == [(120, 2, "duplicated")] * 2 + [(600, 1, "ok")] * 2


@pytest.mark.parametrize(
    "build", [CheckpointedCount.per_minute, CheckpointedCount.per_pane]
)
def test_checkpointed_count_accounts_for_every_record(spark, inbox, tmp_path, build):
    future_record = make_message(1, 86_400, arrived=1)
    epoch_record = make_message(2, -START.timestamp(), arrived=2)
    # Intentionally truncated JSON payload.
    malformed_record = make_message(3, 3)._replace(record_value=b"{")
    late_record = make_message(5, 4)
    inbox.add([make_message(0, 0), future_record, epoch_record, malformed_record])
    source = inbox.add(
        [make_message(4, 7200), malformed_record], [late_record, epoch_record]
    )
    job = build(spark, str(tmp_path / "output"))
    checkpoint = str(tmp_path / "checkpoint")
    assert rows(job.counts()) == []
    original_append = job.append

    def append_and_crash(batch, batch_id):
        original_append(batch, batch_id)
        if batch_id == 1:
            raise InjectedCrash

    with patch.object(job, "append", append_and_crash), pytest.raises(
        StreamingQueryException
    ):
        job.drain(source, checkpoint)
    counts_df = job.drain(source, checkpoint).counts()

    assert rows(job.quarantine(), "log_offset", "reason") == [(3, "not_an_object")]
    assert rows(job.counts(since=at(7200)), "message_count") == [(1,)]
    if "pane_ms" in counts_df.columns:
        assert rows(sum_panes(counts_df), "message_count") == [(1,)] * 5 * 6
    else:
        assert dict(rows(counts_df, "minute_key", "message_count")) == {
            "1970-01-01 00:00": 1,
            "2024-01-01 00:00": 2,
            "2024-01-01 02:00": 1,
            "2024-01-02 00:00": 1,
        }
