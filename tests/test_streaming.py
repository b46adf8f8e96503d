"""Tests for the runtime behavior of individual streaming jobs, including manual intervention."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error, regexp_extract

from streamledger import schemas
from streamledger.functions.times import SlidingWindow
from streamledger.operators.messages import InvalidRecordError
from streamledger.operators.nodes import get_range_nodes
from streamledger.operators.requests import update_ranges
from streamledger.queries.records import USER_TRANSFORM_JOB_SQL
from streamledger.queries.sliding import sliding_count_wall_clock_job
from streamledger.sources.logs import FileSource
from streamledger.sources.offset_store import NODES, OffsetStore
from streamledger.streaming.consumer import Consumer
from streamledger.streaming.minute_counts import MinuteCountJob, MinuteCountPublishJob
from streamledger.streaming.published import UpsertCountsJob
from streamledger.streaming.records import UserLogicJob
from streamledger.streaming.sliding import DistinctIdsJob, SlidingCountJob
from streamledger.streaming.wall_clock import WallClockCountJob
from streamledger.streaming.watermarked import WatermarkedMinuteCountJob
from tests.builders import START, START_MS, Inbox, make_df, make_message
from tests.compare import rows, run_sql

FIRST_MINUTE = "2024-01-01 00:00"


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def consumer(spark, tmp_path):
    subscriptions = make_df(spark, [("g", "feed", 1)], schemas.SUBSCRIPTIONS)
    return Consumer(OffsetStore(spark, str(tmp_path / "store")), subscriptions)


def read_stored_range(consumer):
    return rows(get_range_nodes(consumer.store.nodes()), "from_offset", "until_offset")


def list_completed_ticks(output_dir):
    markers = output_dir.glob("counts-*/_SUCCESS")
    return sorted(int(marker.parent.name.removeprefix("counts-")) for marker in markers)


def test_live_run_writes_closed_windows_and_drain_flushes_open_windows(
    spark, inbox, output, checkpoint
):
    def get_window_ends(job, line):
        return [
            (ms - START_MS) // 1000 for ms, text in rows(job.lines()) if text == line
        ]

    job = SlidingCountJob(spark, output)
    source = inbox.add([make_message(0, 0), make_message(1, 25)])
    query = job.start(source, checkpoint, batch_seconds=0, idle_seconds=None)
    try:
        query.processAllAvailable()
        assert get_window_ends(job, f"({FIRST_MINUTE}:00,1)") == [10, 20]

        inbox.add([make_message(2, 0, arrived=15), make_message(3, 31)])
        query.processAllAvailable()
        assert get_window_ends(job, f"({FIRST_MINUTE}:00,1)") == [10]
        assert get_window_ends(job, f"({FIRST_MINUTE}:00,2)") == [20, 30]
    finally:
        query.stop()

    job = SlidingCountJob(spark, output).drain(inbox.source, checkpoint)
    assert get_window_ends(job, f"({FIRST_MINUTE}:00,2)") == [20, 30, 40, 50, 60]
    assert get_window_ends(job, f"({FIRST_MINUTE}:00,1)") == [10, 70]
    assert get_window_ends(job, f"({FIRST_MINUTE}:31,1)") == [40, 50, 60, 70, 80, 90]


def test_missing_log_raises_path_not_found(spark, output, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        MinuteCountJob(spark, output).drain(
            FileSource(str(tmp_path / "absent.parquet"))
        )


def test_sliding_count_requires_single_consumer_group(spark, output, consumer):
    with pytest.raises(ValueError, match="must name one"):
        SlidingCountJob(spark, output, consumer)


def test_strict_mode_fails_until_invalid_offset_is_skipped(
    spark, inbox, output, consumer
):
    # The payload at offset 1 is deliberately truncated.
    source = inbox.add(
        [make_message(0, 0)],
        [make_message(1, 1)._replace(record_value=b"{"), make_message(2, 2)],
    )
    job = MinuteCountJob(spark, output, consumer, strict=True)
    with pytest.raises(InvalidRecordError, match="offset 1 of feed/0"):
        job.drain(source)
    assert read_stored_range(consumer) == [(0, 1)]

    skip_request = make_df(
        spark, [(1, "update", "g", "feed", 0, 2, 2, None)], schemas.STORE_REQUESTS
    )
    consumer.store.apply(skip_request, update_ranges)
    assert rows(job.drain(source).counts()) == [("g", "feed", FIRST_MINUTE, 2)]
    assert read_stored_range(consumer) == [(2, 3)]


def test_from_latest_applies_only_on_first_start(spark, inbox, output, consumer):
    from_latest_consumer = Consumer(
        consumer.store, consumer.subscriptions, from_latest=START + timedelta(days=1)
    )
    job = MinuteCountJob(spark, output, from_latest_consumer)
    assert rows(job.drain(inbox.add([make_message(7, 0)])).counts()) == []
    assert read_stored_range(consumer) == [(8, 8)]
    assert rows(
        job.drain(inbox.add([make_message(8, 1)])).counts(), "message_count"
    ) == [(1,)]


@pytest.mark.parametrize("keeps_checkpoint", [False, True])
def test_newly_subscribed_group_reads_from_its_stored_offset(
    spark, inbox, output, consumer, checkpoint, keeps_checkpoint
):
    checkpoint = checkpoint if keeps_checkpoint else None
    stored_nodes = make_df(spark, [("h", "feed", 0, None, 0, 1)], schemas.NODES)
    consumer.store.ledger.replace(NODES, stored_nodes)
    source = inbox.add([make_message(0, 0), make_message(1, 1), make_message(2, 2)])
    MinuteCountJob(spark, output, consumer).drain(source, checkpoint)

    subscriptions = make_df(
        spark, [("g", "feed", 1), ("h", "feed", 1)], schemas.SUBSCRIPTIONS
    )
    job = MinuteCountJob(spark, output, Consumer(consumer.store, subscriptions)).drain(
        source, checkpoint
    )
    assert rows(job.counts(), "consumer_group", "message_count") == [("g", 3), ("h", 2)]


def test_restart_resumes_from_checkpoint(spark, inbox, output, consumer, checkpoint):
    source = inbox.add([make_message(0, 0), make_message(0, 0, partition_no=7)])
    job = MinuteCountJob(spark, output, consumer).drain(source, checkpoint)
    with patch.object(job, "process") as mock_process:
        job.drain(source, checkpoint)
    mock_process.assert_not_called()


def test_concurrent_consumer_groups_share_offset_store(
    spark, inbox, consumer, tmp_path
):
    groups = ["a", "b", "c"]
    subscriptions = make_df(
        spark, [(group, "feed", 1) for group in groups], schemas.SUBSCRIPTIONS
    )
    source = inbox.add([make_message(0, 0)], [make_message(1, 1)])

    def run_count_job(group: str):
        group_consumer = Consumer(
            OffsetStore(spark, consumer.store.ledger.path), subscriptions, group
        )
        return rows(
            MinuteCountJob(spark, str(tmp_path / group), group_consumer)
            .drain(source)
            .counts()
        )

    with ThreadPoolExecutor() as pool:
        counts = list(pool.map(run_count_job, groups))
    assert counts == [[(group, "feed", FIRST_MINUTE, 2)] for group in groups]
    assert read_stored_range(consumer) == [(1, 2)] * 3


def test_failed_user_logic_commits_no_results_or_offsets(
    spark, inbox, output, consumer
):
    def count_records(records):
        return records.groupBy("topic").agg(count("*").alias("records"))

    def count_and_fail(records):
        return count_records(records).withColumn(
            "records", raise_error("a bug").cast("long")
        )

    source = inbox.add([make_message(0, 0), make_message(0, 0), make_message(1, 0)])
    failing_job = UserLogicJob(spark, output, consumer, logic=count_and_fail)
    with pytest.raises(Exception, match="a bug"):
        failing_job.drain(source)
    assert rows(failing_job.results()) == []
    assert read_stored_range(consumer) == [(0, 0)]

    fixed_job = UserLogicJob(spark, output, consumer, logic=count_records)
    assert rows(fixed_job.drain(source).results()) == [("feed", 2)]


def test_downstream_job_deduplicates_republished_counts(
    spark, inbox, output, checkpoint, tmp_path
):
    topic = FileSource(str(tmp_path / "topic"))

    def send_with_lost_ack(records):
        topic.write(records)
        raise ConnectionError

    source = inbox.add([make_message(0, 0)], [make_message(1, 1)])
    with pytest.raises(ConnectionError):
        MinuteCountPublishJob(spark, output, send=send_with_lost_ack).drain(
            source, checkpoint
        )
    MinuteCountPublishJob(spark, output, send=topic.write).drain(source, checkpoint)
    assert rows(topic.read(spark), "log_offset") == [(0,), (0,), (1,)]

    downstream_job = UpsertCountsJob(spark, str(tmp_path / "table")).drain(topic)
    assert rows(
        downstream_job.counts(), "topic", "minute_key", "last_count", "publications"
    ) == [("feed-counts", FIRST_MINUTE, 2, 2)]


def test_out_of_order_records_do_not_update_closed_minute(spark, inbox, output):
    future_dated_message = make_message(1, 9000, arrived=1)
    source = inbox.add(
        [
            make_message(0, 0),
            future_dated_message,
            make_message(2, 5, arrived=119),
            make_message(3, 120),
        ],
        [make_message(4, 6, arrived=129), make_message(5, 7, arrived=130)],
        [make_message(6, 8, arrived=8)],
    )
    job = WatermarkedMinuteCountJob(spark, output).drain(source)
    assert rows(job.closed_minutes()) == [("feed", FIRST_MINUTE, 3)]
    assert rows(job.late_messages(), "log_offset") == [(5,), (6,)]


@pytest.mark.parametrize(
    "build, result, size",
    [
        (SlidingCountJob, SlidingCountJob.lines, 12),
        (WatermarkedMinuteCountJob, WatermarkedMinuteCountJob.closed_minutes, 1),
    ],
)
def test_idle_timeout_closes_open_windows(spark, inbox, output, build, result, size):
    job = build(spark, output)
    settled_event = threading.Event()
    original_settle = job.settle
    with patch.object(
        job,
        "settle",
        lambda moment_ms: (original_settle(moment_ms), settled_event.set()),
    ):
        query = job.start(
            inbox.add([make_message(0, 0), make_message(1, 125)]),
            None,
            1,
            idle_seconds=0.2,
        )
        try:
            assert settled_event.wait(120)
        finally:
            query.stop()
    job.wait_for(query)
    assert result(job).count() == size


def test_settle_does_not_close_windows_before_their_end_time(spark, inbox, output):
    job = SlidingCountJob(spark, output)
    query = job.start(
        inbox.add([make_message(0, 0)]), batch_seconds=0, idle_seconds=None
    )
    query.processAllAvailable()
    query.stop()
    job.settle(START_MS + 29_999)
    assert rows(job.lines(), "batch_ms") == [(START_MS + 10_000,), (START_MS + 20_000,)]


def test_raw_mode_passes_unparseable_payloads_to_user_logic(spark, inbox, output):
    source = inbox.add([make_message(0, 0)._replace(record_value=b"plain words")])
    job = UserLogicJob(
        spark, output, logic=lambda batch: batch.select("record_value"), raw=True
    )
    assert rows(job.drain(source).results()) == [(b"plain words",)]


def test_ids_are_aggregated_into_sketches_before_shuffle(spark, inbox, output):
    job = DistinctIdsJob(spark, output)
    shuffled_row_counts = []
    original_write = job.write

    def count_and_write(batch, commit):
        shuffled_row_counts.append(batch.packed.count())
        original_write(batch, commit)

    with patch.object(job, "write", count_and_write):
        job.drain(inbox.add([make_message(offset, 0) for offset in range(640)]))
    assert shuffled_row_counts == [10]
    assert set(rows(job.windows(), "message_count", "distinct_ids")) == {(640, 640)}


def test_wall_clock_job_backfills_pending_ticks_after_restart(spark, inbox, tmp_path):
    output_dir = tmp_path / "live"
    window = SlidingWindow(length_seconds=6, slide_seconds=2)
    source = inbox.add([make_message(0, 0), make_message(0, 0), make_message(1, 0)])
    WallClockCountJob(spark, str(output_dir), window=window).run(source, ticks=1)
    time.sleep(window.length_seconds)
    job = WallClockCountJob(spark, str(output_dir), window=window).run(source, ticks=3)

    ticks = list_completed_ticks(output_dir)
    expected_line = f"({FIRST_MINUTE}:00,2)"
    assert rows(job.lines()) == [
        (ticks[0] + elapsed_ms, expected_line) for elapsed_ms in (0, 2000, 4000)
    ]
    assert len(ticks) >= 6
    assert ticks[3:] == list(range(ticks[3], ticks[-1] + 1, 2000))


def test_wall_clock_job_backfills_ticks_missed_during_slow_batch(
    spark, inbox, tmp_path
):
    output_dir = tmp_path / "live"
    job = WallClockCountJob(spark, str(output_dir), window=SlidingWindow(3, 1))
    original_write = job.write

    def write_with_delay(batch, commit):
        time.sleep(3)
        original_write(batch, commit)

    with patch.object(job, "write", write_with_delay):
        job.run(inbox.add([make_message(0, 0)]), ticks=2)
    ticks = list_completed_ticks(output_dir)
    assert len(ticks) > 3
    assert ticks == list(range(ticks[0], ticks[-1] + 1, 1000))
    assert rows(job.lines(), "batch_ms") == [(tick,) for tick in ticks[:3]]


def test_wall_clock_query_counts_full_backlog_in_each_of_six_windows(
    spark, awkward_dir
):
    backlog_count = run_sql(awkward_dir, USER_TRANSFORM_JOB_SQL).num_rows
    count_col = regexp_extract("line_text", r"(\d+)\)$", 1).cast("long")
    lines = sliding_count_wall_clock_job(spark, awkward_dir)
    totals = rows(lines.groupBy("batch_ms").agg(F.sum(count_col)))
    first_tick = totals[0][0]
    assert len(totals) == 6 and first_tick % 10_000 == 0
    assert totals == [
        (first_tick + 10_000 * tick, backlog_count) for tick in range(len(totals))
    ]
