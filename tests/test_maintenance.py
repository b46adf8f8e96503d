"""Tests for archive, rewind and migration jobs, including crash recovery at every commit."""

import json
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from streamledger import schemas
from streamledger.jobs.ingest import ScheduledIngest
from streamledger.jobs.positions import (
    UNRESTORED_COMMITS,
    restore_offsets,
    initialize_offsets,
    get_starting_offsets,
)
from streamledger.operators.nodes import get_range_nodes
from streamledger.queries.catalog import QUERIES, statement_of
from streamledger.sources.markers import CommitLog
from streamledger.sources.offset_store import NODES, OffsetStore
from streamledger.streaming.consumer import Consumer
from streamledger.streaming.minute_counts import MinuteCountJob
from streamledger.streaming.rewind import RewindableCountJob
from tests.builders import START, Inbox, at, make_df, make_message
from tests.compare import assert_same, rows, run_sql
from tests.crashes import InjectedCrash


@pytest.fixture
def store(spark, tmp_path):
    return OffsetStore(spark, str(tmp_path / "store"))


def test_crash_at_every_commit_does_not_change_results(spark, awkward_dir, tmp_path):
    original_publish = CommitLog.publish
    attempted_steps = set()

    def crash_on_first_attempt(commit_log, commit_no, tables):
        written_tables = frozenset(
            key for key, parts in tables.items() if parts[0].commit_no == commit_no
        )
        if (step := (written_tables, frozenset(tables))) not in attempted_steps:
            attempted_steps.add(step)
            raise InjectedCrash
        return original_publish(commit_log, commit_no, tables)

    def run_with_retries(name: str):
        while True:
            try:
                return QUERIES[name](spark, awkward_dir, output=str(tmp_path / name))
            except InjectedCrash:
                continue

    job_names = ["scheduled_ingest_job", "rewind_reprocess_job", "migrate_log_job"]
    with patch.object(
        CommitLog, "publish", crash_on_first_attempt
    ), ThreadPoolExecutor() as pool:
        results = list(pool.map(run_with_retries, job_names))
    for name, result in zip(job_names, results):
        assert_same(result, run_sql(awkward_dir, statement_of(name)))


def test_ingest_resumes_from_stored_offsets_and_reports_inconsistencies(
    spark, store, tmp_path
):
    nodes = [("g", "feed", 0, None, 0, 1), ("g", "feed", 5, None, 0, 1)]
    store.ledger.replace(NODES, make_df(spark, nodes, schemas.NODES))
    topics_df = make_df(spark, [("feed", 2, None)], schemas.TOPICS)
    subscriptions_df = make_df(
        spark, [("g", "feed", 1), ("g", "Feed", 1)], schemas.SUBSCRIPTIONS
    )
    inbox = Inbox(tmp_path / "log")
    ingest = ScheduledIngest(store, str(tmp_path / "archive"))
    ingest.run(
        inbox.add([make_message(0, 0), make_message(1, 1), make_message(1, 1)]),
        topics_df,
        subscriptions_df,
    )
    ingest.run(
        inbox.add([make_message(7, 2, partition_no=n) for n in (1, 5)]),
        topics_df,
        subscriptions_df,
    )

    assert rows(ingest.archive(), "run_no", "partition_no", "log_offset") == [
        (1, 0, 1),
        (2, 1, 7),
    ]
    assert rows(
        ingest.findings().filter("run_no = 1"), "topic", "partition_no", "finding"
    ) == [
        ("Feed", None, "unknown_topic"),
        ("feed", 1, "missing_range"),
        ("feed", 5, "surplus_range"),
    ]


def test_rewind_retracts_only_processed_records(spark, store, tmp_path):
    consumer = Consumer(
        store, make_df(spark, [("g", "feed", 1)], schemas.SUBSCRIPTIONS)
    )
    inbox = Inbox(tmp_path / "log")
    checkpoint = str(tmp_path / "checkpoint")
    source = inbox.add(
        [
            make_message(0, 0),
            make_message(1, 60),
            make_message(2, 61)._replace(record_value=None),
        ]
    )
    job = RewindableCountJob(spark, str(tmp_path / "output"), consumer).drain(
        source, checkpoint
    )

    job.rewind(inbox.add([make_message(3, 62)]), at(30))
    assert (
        rows(job.counts(), "message_count") == [(1,)] and job.quarantine().count() == 0
    )
    assert rows(get_range_nodes(store.nodes()), "until_offset") == [(1,)]

    job.drain(source, checkpoint)
    assert [row[3:] for row in rows(job.reconciliation())] == [
        (1, 0, 0, 1),
        (1, 1, 2, 2),
    ]
    assert job.quarantine().count() == 1


def test_restore_reports_commits_that_produce_no_node(spark, store):
    ranges = [("g", 0, 9, 4), ("g", 1, -1, 4), ("g", -1, 0, 4), ("a/b", 0, 0, 4)]
    commits = [
        (n, n, 1, group, "feed", *rest, START)
        for n, (group, *rest) in enumerate(ranges)
    ]
    assert (
        restore_offsets(
            store, make_df(spark, commits, schemas.OFFSET_COMMITS), START
        ).count()
        == 4
    )
    assert rows(store.nodes()) == [
        ("g", "feed", None, 1, None, None),
        ("g", "feed", 0, None, 4, 4),
    ]
    assert rows(store.ledger.read(UNRESTORED_COMMITS), "commit_seq") == [
        (1,),
        (2,),
        (3,),
    ]


def test_group_starting_offset_chunks_merge_into_one_json_document(spark, store):
    subscriptions = [("g", "wide", 2000), ("g", "narrow", 1), ("h", "other", 1)]
    initialize_offsets(store, make_df(spark, subscriptions, schemas.SUBSCRIPTIONS))
    assert json.loads(get_starting_offsets(store, "g")) == {
        "narrow": {"0": 0},
        "wide": {str(n): 0 for n in range(2000)},
    }


def test_rewind_is_repeatable_and_does_not_parse_payloads(spark, store, tmp_path):
    consumer = Consumer(
        store, make_df(spark, [("g", "feed", 1)], schemas.SUBSCRIPTIONS)
    )
    source = Inbox(tmp_path / "log").add(
        [make_message(0, 0), make_message(1, 60), make_message(70, 61)]
    )
    job = RewindableCountJob(spark, str(tmp_path / "output"), consumer).drain(source)
    for target_second, expected_counts in ((61, [(1,), (1,)]), (30, [(1,)])):
        with patch.object(RewindableCountJob, "parse", side_effect=AssertionError):
            job.rewind(source, at(target_second))
        assert rows(job.counts(), "message_count") == expected_counts
        job.drain(source)
    assert [row[3:] for row in rows(job.reconciliation())] == [
        (1, 0, 0, 1),
        (2, 2, 2, 2),
    ]


def test_rewind_also_retracts_counts_written_by_minute_count_job(
    spark, store, tmp_path
):
    consumer = Consumer(
        store, make_df(spark, [("g", "feed", 1)], schemas.SUBSCRIPTIONS)
    )
    inbox = Inbox(tmp_path / "log")
    output = str(tmp_path / "output")
    for n, job_class in enumerate(
        (RewindableCountJob, MinuteCountJob, RewindableCountJob)
    ):
        source = inbox.add([make_message(n, 10 * n)])
        job = job_class(spark, output, consumer).drain(
            source, str(tmp_path / "checkpoint")
        )
    assert [row[3:] for row in rows(job.rewind(source, at(5)).reconciliation())] == [
        (3, 2, 0, 1)
    ]
