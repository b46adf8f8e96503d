"""Small examples with hand-computed results that illustrate the semantics of the reports."""

import pytest

from streamledger import schemas
from streamledger.operators import backlog, commit_audits, deliveries
from streamledger.operators.request_queue import apply_requests
from tests.builders import at, make_df, make_message
from tests.compare import rows


def make_commit_trace(spark, *commits):
    """Build one group's offset commits from (batch, run, partition, from, until, second) tuples."""
    return make_df(
        spark,
        [
            (seq, batch_id, run_id, "g", "feed", *partition_range, at(second))
            for seq, (batch_id, run_id, *partition_range, second) in enumerate(commits)
        ],
        schemas.OFFSET_COMMITS,
    )


def make_log_df(spark, offsets):
    return make_df(spark, [make_message(offset, 0) for offset in offsets])


def make_stored_range_df(spark, from_offset, until_offset):
    return make_df(
        spark, [("g", "feed", 0, None, from_offset, until_offset)], schemas.NODES
    )


def test_restart_audit_classifies_each_restart_type(spark):
    verdict_by_offset = {
        33408: "resumed",
        1195: "replayed",
        32213: "length",
        40000: "skipped",
        7: "rewound",
    }
    first_run = [(1, 1, partition_no, 1195, 33408, 0) for partition_no in range(5)]
    second_run = [
        (2, 2, partition_no, start, 50000, 1.5)
        for partition_no, start in enumerate(verdict_by_offset)
    ]
    audit = commit_audits.audit_restarts(
        make_commit_trace(spark, *first_run, *second_run)
    )
    assert dict(rows(audit, "start_offset", "verdict")) == verdict_by_offset
    assert set(rows(audit, "downtime_ms")) == {(1500,)}


def test_reread_count_equals_from_offset_when_resuming_at_range_length(spark):
    log = make_log_df(spark, range(32000, 33500))
    impact = backlog.length_resume_impact(log, make_stored_range_df(spark, 1195, 33408))
    assert rows(impact, "right_offset", "wrong_offset", "reread_records") == [
        (33408, 32213, 1195)
    ]


def test_catch_up_slices_are_contiguous_across_offset_gaps(spark):
    log = make_log_df(spark, [1, 5, 6, 6, 2**40, 2**40 + 1, 2**40 + 9])
    tables = (
        log,
        make_df(spark, [("g", "feed", 1)], schemas.SUBSCRIPTIONS),
        make_stored_range_df(spark, 0, 3),
    )
    assert [
        row[3:] for row in rows(backlog.catch_up_plan(*tables, slice_records=2))
    ] == [
        (0, 3, 7, 2),
        (1, 7, 2**40 + 2, 2),
        (2, 2**40 + 2, 2**40 + 10, 1),
    ]
    with pytest.raises(ValueError):
        backlog.catch_up_plan(*tables, slice_records=0)


def test_runs_sharing_only_a_boundary_timestamp_are_concurrent(spark):
    commit_times = [(1, 0), (1, 10), (2, 10), (2, 20), (3, 21)]
    commits = make_commit_trace(
        spark, *[(0, run_id, 0, 0, 0, second) for run_id, second in commit_times]
    )
    assert rows(commit_audits.concurrent_runs(commits), "run_id", "other_run_id") == [
        (1, 2)
    ]


def test_overlap_groups_are_transitive_across_partitions_and_exclude_adjacent_ranges(
    spark,
):
    ranges = [(1, 0, 0, 10), (2, 0, 9, 20), (2, 1, 0, 5), (3, 1, 4, 6), (4, 1, 6, 9)]
    commits = make_commit_trace(
        spark,
        *[(batch_id, 1, *partition_range, 0) for batch_id, *partition_range in ranges]
    )
    groups = commit_audits.group_overlapping_batches(commits)
    assert rows(groups) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_lost_and_replayed_records_are_reported_when_net_error_is_zero(spark):
    # Batch 2 commits but never writes. The next run skips an offset, and then replays three.
    ranges = {1: (0, 3), 2: (3, 5), 3: (6, 10), 4: (7, 10)}
    commits = make_commit_trace(
        spark, *[(batch_id, 1, 0, *bounds, 0) for batch_id, bounds in ranges.items()]
    )
    batch_rows = [(n, 1, "g", at(0), at(0), None if n == 2 else at(1)) for n in ranges]
    tables = (
        make_log_df(spark, range(12)),
        make_df(spark, batch_rows, schemas.APP_BATCHES),
        commits,
    )

    assert [
        row[3:] for row in rows(deliveries.compute_minute_count_errors(*tables))
    ] == [(10, 10, 3, 3)]
    lost_ranges = deliveries.find_lost_ranges(*tables)
    assert rows(lost_ranges, "from_offset", "until_offset", "record_count") == [
        (3, 6, 3)
    ]


def test_delete_topic_removes_orphaned_range_only_after_registration(spark):
    steps = [
        ("delete_topic", "unknown_topic", None),
        ("get_range", None, 9),
        ("register", None, None),
        ("get_range", None, 9),
        ("delete_topic", None, None),
        ("get_range", "unknown_range", None),
        ("register", None, None),
        ("get_range", None, 0),
    ]
    requests = [
        (n, kind, "g", "feed", 0, None, None, 1) for n, (kind, *_) in enumerate(steps)
    ]
    result = apply_requests(
        make_stored_range_df(spark, 5, 9),
        make_df(spark, requests, schemas.STORE_REQUESTS),
    )
    outcomes = rows(
        result.outcomes, "request_id", "request_kind", "reason", "read_until"
    )
    assert [row[1:] for row in outcomes] == steps
