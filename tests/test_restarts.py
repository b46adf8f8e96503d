"""Test that streaming job results are independent of micro-batch boundaries and crash points."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamledger.operators.commit_audits import audit_offsets, audit_restarts
from streamledger.operators.store_audits import compute_offset_drift
from streamledger.queries.catalog import statement_of
from streamledger.queries.inputs import COUNTING_GROUP, MIDNIGHT, Workspace
from streamledger.queries.sliding import EXACT_DISTINCT_IDS_SQL
from streamledger.schemas import RECORD_ID_COLUMNS
from streamledger.sources.offset_store import NODES
from streamledger.sources.tables import SCHEMAS
from streamledger.streaming import minute_counts, records
from streamledger.streaming.consumer import Consumer
from streamledger.streaming.published import UpsertCountsJob
from streamledger.streaming.runner import StreamJob
from streamledger.streaming.sliding import DistinctIdsJob, SlidingCountJob
from streamledger.streaming.store_requests import StoreRequestJob
from streamledger.streaming.user_windows import UserWindowJob, find_duplicate_payloads
from streamledger.streaming.watermarked import WatermarkedMinuteCountJob
from tests.builders import Inbox
from tests.compare import assert_same, rows, run_sql
from tests.crashes import inject_crash


class RestartCase(NamedTuple):
    build: Callable[..., StreamJob]
    result: Callable[[StreamJob], DataFrame]
    table: str = "log_records"
    order: Callable | None = None


def read_published_texts(job) -> DataFrame:
    string_columns = [
        col(name).cast("string") for name in ("record_key", "record_value")
    ]
    return job.current().select(
        col("topic").alias("output_topic"), *string_columns, "partition_no"
    )


CASES = {
    "sliding_count_job": RestartCase(
        lambda spark, workspace: SlidingCountJob(
            spark, workspace.results, workspace.consumer(COUNTING_GROUP)
        ),
        SlidingCountJob.lines,
    ),
    "sliding_count_from_latest_job": RestartCase(
        lambda spark, workspace: SlidingCountJob(
            spark,
            workspace.results,
            Consumer(
                workspace.seeded_store(),
                workspace.table("subscriptions"),
                COUNTING_GROUP,
                MIDNIGHT,
            ),
        ),
        SlidingCountJob.windows,
    ),
    "sliding_distinct_ids": RestartCase(
        lambda spark, workspace: DistinctIdsJob(spark, workspace.results),
        DistinctIdsJob.windows,
    ),
    "minute_count_stored_offsets_job": RestartCase(
        lambda spark, workspace: minute_counts.MinuteCountJob(
            spark, workspace.results, workspace.consumer()
        ),
        minute_counts.MinuteCountJob.counts,
    ),
    "minute_counts_deduplicated": RestartCase(
        lambda spark, workspace: minute_counts.DeduplicatedMinuteCountJob(
            spark, workspace.results
        ),
        lambda job: job.counts().drop("consumer_group"),
    ),
    "minute_count_publish_job": RestartCase(
        lambda spark, workspace: minute_counts.MinuteCountPublishJob(
            spark, workspace.results
        ),
        read_published_texts,
    ),
    "minute_counts_watermarked": RestartCase(
        lambda spark, workspace: WatermarkedMinuteCountJob(spark, workspace.results),
        WatermarkedMinuteCountJob.minutes,
        order=lambda record: record.arrived_at,
    ),
    "user_transform_job": RestartCase(
        lambda spark, workspace: records.UserLogicJob(
            spark,
            workspace.results,
            workspace.consumer(COUNTING_GROUP),
            logic=records.archive_fields,
        ),
        records.UserLogicJob.results,
    ),
    "user_window_job": RestartCase(
        lambda spark, workspace: UserWindowJob(
            spark,
            workspace.results,
            workspace.consumer(COUNTING_GROUP),
            logic=find_duplicate_payloads,
        ),
        UserWindowJob.results,
    ),
    "drop_redeliveries": RestartCase(
        lambda spark, workspace: records.CleanLogJob(spark, workspace.results),
        lambda job: job.records().select(*RECORD_ID_COLUMNS, "arrived_at"),
    ),
    "commit_offsets_job": RestartCase(
        lambda spark, workspace: records.CommitOffsetsJob(
            spark, workspace.results, workspace.consumer()
        ),
        lambda job: job.summary().drop("commit_count"),
    ),
    "upsert_published_counts": RestartCase(
        lambda spark, workspace: UpsertCountsJob(spark, workspace.results),
        UpsertCountsJob.counts,
        "output_records",
    ),
    "serve_store_requests": RestartCase(
        lambda spark, workspace: StoreRequestJob(workspace.seeded_store()),
        StoreRequestJob.answers,
        "store_requests",
        order=itemgetter(0),
    ),
}


def run_with_crashes(
    spark, data_dir: str, table_rows: list, case: RestartCase, folder: Path
) -> StreamJob:
    """Run three micro-batches with three injected crashes, restarting with and without the checkpoint."""
    table_rows = sorted(table_rows, key=case.order) if case.order else table_rows
    batch_size = len(table_rows) // 3
    source = Inbox(folder / "inbox", SCHEMAS[case.table]).add(
        table_rows[:batch_size],
        table_rows[batch_size : 2 * batch_size],
        table_rows[2 * batch_size :] + table_rows[:9],
    )
    workspace = Workspace(spark, data_dir, str(folder))
    crash_points = [
        ("before the commit", 1, "first"),
        ("after the commit", 0, "first"),
        ("before any write", 1, "second"),
    ]
    for phase, batch_no, checkpoint in crash_points:
        job = case.build(spark, workspace)
        with inject_crash(job, phase, batch_no):
            job.drain(source, str(folder / checkpoint))
    return case.build(spark, workspace).drain(source, str(folder / "second"))


@pytest.fixture(scope="module")
def survivor(request, spark, awkward_dir, awkward_rows, tmp_path_factory):
    """Yield a function that returns a case's job after crash recovery. Selected cases run concurrently."""
    pool, futures = ThreadPoolExecutor(4), {}

    def submit_case(name: str):
        if name not in futures:
            case = CASES[name]
            folder = tmp_path_factory.mktemp(name)
            args = (spark, awkward_dir, awkward_rows[case.table], case, folder)
            futures[name] = pool.submit(run_with_crashes, *args)
        return futures[name]

    for item in request.session.items:
        if item.function is test_cuts_and_crashes_do_not_change_the_result:
            submit_case(item.callspec.params["name"])
    yield lambda name: submit_case(name).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_cuts_and_crashes_do_not_change_the_result(survivor, awkward_dir, name):
    result_df = CASES[name].result(survivor(name))
    # Sketches are exact at this low ID cardinality.
    expected = run_sql(awkward_dir, statement_of(name) or EXACT_DISTINCT_IDS_SQL)
    assert_same(result_df, expected.select(result_df.columns))


def test_committed_ranges_are_contiguous_and_end_at_stored_offsets(survivor):
    job = survivor("commit_offsets_job")
    commits_df = job.commits()
    assert set(rows(audit_offsets(commits_df), "status")) == {
        ("first",),
        ("contiguous",),
    }
    assert set(rows(audit_restarts(commits_df), "verdict")) == {("resumed",)}
    assert set(
        rows(compute_offset_drift(job.ledger.read(NODES), commits_df), "status")
    ) == {("same",)}
    counts = rows(job.summary(), "commit_count", "record_count")
    assert all(
        1 <= commit_count <= min(record_count, 3)
        for commit_count, record_count in counts
    )


def test_idle_partitions_retain_offset_ranges(survivor):
    job = survivor("commit_offsets_job")
    join_keys = ["consumer_group", "topic", "partition_no"]
    idle_partitions_df = (
        job.ledger.snapshot(0).read(NODES).join(job.commits(), join_keys, "left_anti")
    )
    assert set(rows(job.ledger.read(NODES))) > set(rows(idle_partitions_df)) != set()


def test_invalid_records_are_quarantined_exactly_once(survivor, awkward_dir):
    quarantine_df = (
        survivor("minute_counts_deduplicated")
        .quarantine()
        .select(*RECORD_ID_COLUMNS, "reason")
    )
    expected = run_sql(awkward_dir, statement_of("quarantine_records"))
    assert_same(quarantine_df, expected.select(quarantine_df.columns))


def test_deduplicated_log_preserves_raw_bytes(survivor, awkward_dir):
    expected = run_sql(awkward_dir, "SELECT DISTINCT * FROM log_records")
    assert_same(survivor("drop_redeliveries").records(), expected)


def test_published_counts_have_no_duplicates_or_offset_gaps(survivor):
    published_df = survivor("minute_count_publish_job").published()
    messages = rows(published_df, "topic", "record_value")
    assert len(set(messages)) == len(messages)
    record_ids = set(rows(published_df, *RECORD_ID_COLUMNS))
    assert len(record_ids) == len(messages)
    assert all(
        (*topic_partition, max(offset - 1, 0)) in record_ids
        for *topic_partition, offset in record_ids
    )


def test_closed_minute_is_appended_once_with_final_count(survivor):
    job = survivor("minute_counts_watermarked")
    closed_rows = rows(job.closed_minutes())
    final_counts_df = job.minutes().filter("closed AND message_count > 0")
    assert (
        closed_rows
        == rows(final_counts_df, "topic", "minute_key", "message_count")
        != []
    )
